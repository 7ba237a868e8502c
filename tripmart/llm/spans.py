"""Helpers for arrays of half-open ``[start, stop)`` spans over a document's lines or words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from tripmart.llm.frames import let


def empty_spans() -> Column:
    return array().cast("array<struct<start: long, stop: long>>")


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent.

    Starts and stops are sorted independently; a gap occurs where a start exceeds the previous stop.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, stops = bounds["starts"], bounds["stops"]

        def has_gap_before(i: Column) -> Column:
            return coalesce(get(starts, i) > get(stops, i - 1), lit(True))

        return zip_with(
            F.filter(starts, lambda _, i: has_gap_before(i)),
            F.filter(stops, lambda _, i: has_gap_before(i + 1)),
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    starts = sort_array(spans["start"])
    stops = sort_array(spans["stop"])
    return let(
        struct(starts.alias("starts"), stops.alias("stops")), merge_sorted_bounds
    )


def total_span_length(spans: Column) -> Column:
    """Return the number of items covered by ``spans``, which must already be merged."""
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["stop"] - span["start"]
    )


def remove_spans(items: Column, spans: Column) -> Column:
    """Return the array items not covered by ``spans``, which must already be merged."""
    gap_starts = array_prepend(spans["stop"].cast("array<int>"), 0)
    gap_ends = array_append(spans["start"].cast("array<int>"), size(items))
    return flatten(
        zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(items, start + 1, end - start),
        )
    )
