"""Deduplication of repeated runs of lines, using a suffix array over line hashes.

A unique line cannot be part of a repeat, so documents are first reduced to segments of repeated
lines, and identical segments are indexed only once. In the suffix array, occurrences of the same
run are adjacent and form a longest common prefix (LCP) interval. The first occurrence in each
interval is kept and the rest are removed. Only built-in DataFrame functions are used, and lines
are shuffled as hashes, never as text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tripmart.llm.frames import (
    join_on_doc_id,
    let,
    deduplicate_by_id,
    materialize,
    stores_result,
    unique_column_name,
)
from tripmart.llm.spans import merge_spans, empty_spans, total_span_length, remove_spans
from tripmart.llm.suffix_array import build_suffix_array, lcp_intervals
from tripmart.llm.words import has_word, lines

MIN_LINES = 2
# Footers and menu entries can be any length, so every line containing a word counts as a run.
MIN_CHARS = 1


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate runs of lines across the corpus, keeping the first occurrence.

    A run is at least ``min_lines`` lines, or one line of at least ``min_chars`` characters, so by
    default every duplicate line containing a word is removed. Occurrences are ordered by document
    ID, then by position. Lines are matched exactly, using a 64-bit hash. Lines without words
    neither count toward a run nor break it. They are removed when inside a removed run, unless
    ``min_lines`` is 1, in which case lines are evaluated individually and all of them are kept.
    Returns one row per document with:

    - ``doc_id`` and the remaining ``text``;
    - ``n_lines`` before deduplication, and ``n_removed``;
    - ``removed``: the removed lines, as half-open ``[start, stop)`` spans;
    - ``longest_repeat``: the line count of the document's longest repeated run, including first
      occurrences; 0 if there is none.

    Null text stays null and has no lines; empty text counts as one empty line. Runs and texts have
    no length limit. Rows with a null ID are dropped, and one row is kept per ID (see
    ``deduplicate_by_id``). Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    removed_spans = coalesce("removed", empty_spans())
    n_lines = when(col("text").isNotNull(), size(lines("text"))).otherwise(0)
    return join_on_doc_id(docs, find_repeated_runs(docs, min_lines, min_chars)).select(
        "doc_id",
        _remaining_text(removed_spans).alias("text"),
        n_lines.cast("long").alias("n_lines"),
        total_span_length(removed_spans).alias("n_removed"),
        removed_spans.alias("removed"),
        coalesce("longest_repeat", lit(0)).cast("long").alias("longest_repeat"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, preserving all input columns.

    Documents left without words are dropped. Those that had none to begin with are unchanged.
    """
    docs = deduplicate_by_id(docs)
    removed_col = unique_column_name(docs, "removed")
    runs = find_repeated_runs(docs, min_lines, min_chars)
    return (
        join_on_doc_id(docs, runs.select("doc_id", col("removed").alias(removed_col)))
        .withColumn("text", _remaining_text(col(removed_col)))
        .filter(col(removed_col).isNull() | has_word("text"))
        .drop(removed_col)
    )


@stores_result
def find_repeated_runs(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return ``doc_id``, ``removed`` and ``longest_repeat`` for documents with a repeated run."""
    if min_lines < 1:
        raise ValueError(f"A run has at least one line, not {min_lines}")
    segments = _find_repeated_segments(docs, min_lines, min_chars)
    first_occurrences = _find_first_occurrences(segments, depths=sorted({1, min_lines}))
    # Positions that share a suffix array entry match through to the end of their segments.
    repeat_length = coalesce("shared", "remaining")
    duplicate_span = when(col("stays").isNull(), struct("start", "stop"))
    return (
        _find_minimal_runs(segments, min_lines)
        .join(first_occurrences, ["doc_id", "place", "depth"], "left")
        .filter(repeat_length >= col("depth"))
        .groupBy("doc_id")
        .agg(
            merge_spans(collect_list(duplicate_span)).alias("removed"),
            F.max(repeat_length).alias("longest_repeat"),
        )
    )


def _find_repeated_segments(
    docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Find each document's contiguous segments of ``lines`` that are repeated in the corpus.

    Each line holds its ``number`` in the text, its hash as ``symbol``, and an ``is_long`` flag.
    ``place`` is the segment's start position, counting only lines that contain a word.
    """

    def encode_line(line: Column, line_number: Column) -> Column:
        line_hash = xxhash64(line)
        is_long = length(line) >= min_chars
        fields = (
            line_number.alias("number"),
            line_hash.alias("symbol"),
            is_long.alias("is_long"),
        )
        return when(has_word(line), struct(*fields))

    encoded_lines = array_compact(transform(lines("text"), encode_line))
    exploded = docs.select("doc_id", posexplode(encoded_lines).alias("place", "line"))
    all_lines = materialize(exploded.select("doc_id", "place", "line.*"))
    repeated_hashes = materialize(
        all_lines.groupBy("symbol").count().filter(col("count") > 1)
    )
    doc_window = Window.partitionBy("doc_id").orderBy("place")
    segment_id = col("place") - row_number().over(doc_window)
    return materialize(
        all_lines.join(repeated_hashes, "symbol", "left_semi")
        .withColumn("stretch", segment_id)
        .groupBy("doc_id", "stretch")
        .agg(
            F.min("place").alias("place"),
            sort_array(collect_list(struct("number", "symbol", "is_long"))).alias(
                "lines"
            ),
        )
        .filter((size("lines") >= min_lines) | array_contains("lines.is_long", True))
        .drop("stretch")
    )


def _find_first_occurrences(segments: DataFrame, depths: list[int]) -> DataFrame:
    """Return the first ``doc_id`` and ``place`` of each suffix array entry, for each ``depth``.

    ``stays`` flags the first occurrence in each LCP interval at that depth. For entries that occur
    only once, ``shared`` is the longest common prefix with any other entry, in lines. Later
    occurrences are duplicates and need no row, so results join back by position without key skew.
    """
    distinct_segments = materialize(
        segments.groupBy(col("lines.symbol").alias("symbols"))
        .agg(
            F.min(struct("doc_id", "place")).alias("first"), count("*").alias("copies")
        )
        .withColumn("sequence", xxhash64("symbols"))
    )
    symbols = distinct_segments.select(
        "sequence", posexplode("symbols").alias("offset", "symbol")
    )
    suffixes, entries = build_suffix_array(symbols)

    position = struct(
        "first.doc_id", (col("first.place") + col("offset")).alias("place")
    )
    occurrences = (
        suffixes.join(distinct_segments, "sequence")
        .groupBy("rank")
        .agg(F.min(position).alias("first"), F.sum("copies").alias("copies"))
    )
    next_lcps = entries.select(
        (col("index") - 1).alias("index"), col("lcp").alias("next_lcp")
    )
    max_lcp = when(col("copies") == 1, greatest("lcp", "next_lcp"))
    intervals = materialize(
        lcp_intervals(entries, depths)
        .join(next_lcps, "index", "left")
        .join(occurrences, "rank")
        .select("first", "depth", "interval", max_lcp.alias("shared"))
    )
    first_per_interval = intervals.groupBy("depth", "interval").agg(
        F.min("first").alias("first"), lit(True).alias("stays")
    )
    flagged = intervals.join(first_per_interval, ["first", "depth"], "left")
    return flagged.select("first.*", "depth", "shared", "stays")


def _find_minimal_runs(segments: DataFrame, min_lines: int) -> DataFrame:
    """Return the span of every long line and every window of ``min_lines`` consecutive lines.

    Longer runs are unions of these. ``remaining`` is the line count to the end of the segment.
    """
    segment, n_lines = col("lines"), size("lines")

    def build_run(offset: Column, depth: int) -> Column:
        return struct(
            (col("place") + offset).alias("place"),
            lit(depth).alias("depth"),
            segment[offset]["number"].cast("long").alias("start"),
            (segment[offset + depth - 1]["number"] + 1).cast("long").alias("stop"),
            (n_lines - offset).alias("remaining"),
        )

    runs = transform(
        segment, lambda _, i: when(i + min_lines <= n_lines, build_run(i, min_lines))
    )
    if min_lines > 1:
        single_line_runs = transform(
            segment, lambda line, i: when(line["is_long"], build_run(i, 1))
        )
        runs = concat(runs, single_line_runs)
    return segments.select("doc_id", inline(array_compact(runs)))


def _remaining_text(removed_spans: Column) -> Column:
    remaining = let(
        lines("text"), lambda text_lines: remove_spans(text_lines, removed_spans)
    )
    return when(size(removed_spans) > 0, array_join(remaining, "\n")).otherwise(
        col("text")
    )
