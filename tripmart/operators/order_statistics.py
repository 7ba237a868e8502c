"""Exact medians, percentiles, trimmed means and cumulative counts for groups of any size.

Spark's built-in ``percentile`` holds all distinct values of a group in one task's memory. This
module first builds a histogram using map-side aggregation, then sorts only the histogram.

With a group's ``n`` values sorted in ascending order, the i-th covers the rank interval from
``i - 1`` to ``i``. Each statistic is the weighted mean over one rank interval, called a span.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    log1p,
    signum,
    try_divide,
    when,
)

from tripmart.functions.values import ColumnOrName
from tripmart.operators.lookup import lookup
from tripmart.runtime import checkpoint

Span = Callable[[Column], tuple[Column, Column]]

# Gives a bucket width of about 0.2% for values above 1, and about 0.002 near zero.
_BAND_RESOLUTION = 512


def percentile(fraction: float) -> Span:
    """Return the span for a linearly interpolated percentile; 0.5 is the median."""
    return lambda n: (fraction * (n - 1), fraction * (n - 1) + 1)


def trimmed_mean(percent: int) -> Span:
    """Return the span that trims ``percent`` percent of values (rounded down) from each tail."""
    return lambda n: (floor(n * percent / 100), n - floor(n * percent / 100))


MEDIAN = percentile(0.5)
MEAN = trimmed_mean(0)


def log_bucket(value: ColumnOrName) -> Column:
    """Map a value to an order-preserving, log-scale bucket index."""
    return floor(signum(value) * log1p(F.abs(value)) * _BAND_RESOLUTION)


def discrete_statistics(
    rows: DataFrame, keys: Sequence[str], value: Column, spans: Mapping[str, Span]
) -> DataFrame:
    """Compute order statistics in one pass for a low-cardinality value, such as whole seconds.

    Returns the keys, the non-null count ``n`` and one column per span. A task sorts at most one
    row per distinct value in each group.
    """
    value_counts = (
        _select_non_null_values(rows, keys, value)
        .groupBy(*keys, "_value")
        .agg(count("*").alias("_count"))
    )
    return _span_means(_with_run_offsets(value_counts, keys, "_value"), keys, spans)


def continuous_statistics(
    rows: DataFrame, keys: Sequence[str], value: Column, spans: Mapping[str, Span]
) -> DataFrame:
    """Compute order statistics in two passes for a high-cardinality value.

    The first pass computes the count and mean per group and bucket, which is sufficient for buckets
    that lie entirely inside or outside every span. The second pass reads exact values only for
    buckets that contain a span boundary, so very few rows are shuffled.

    Returns the same columns as ``discrete_statistics``.
    """
    values = _select_non_null_values(rows, keys, value).withColumn(
        "_band", log_bucket("_value")
    )
    bucket_keys = [*keys, "_band"]
    buckets = values.groupBy(*bucket_keys).agg(
        count("*").alias("_count"), avg("_value").alias("_value")
    )
    buckets = checkpoint(_with_run_offsets(buckets, keys, "_band"))

    start = col("_before")
    end = col("_before") + col("_count")
    bounds = [bound for span in spans.values() for bound in span(col("n"))]
    has_boundary = reduce(or_, ((start < bound) & (bound < end) for bound in bounds))

    boundary_buckets = buckets.filter(has_boundary).select(
        *(col(c).alias(f"_cut_{c}") for c in bucket_keys), "_before", "n"
    )
    join_condition = reduce(
        and_, (col(c).eqNullSafe(col(f"_cut_{c}")) for c in bucket_keys)
    )
    exact_counts = (
        lookup(values, boundary_buckets, join_condition, "inner")
        .groupBy(*bucket_keys, "_before", "n", "_value")
        .agg(count("*").alias("_count"))
        .withColumn(
            "_before",
            start + _exclusive_cumulative_sum("_count", bucket_keys, "_value"),
        )
    )
    return _span_means(
        buckets.filter(~has_boundary).unionByName(exact_counts), keys, spans
    )


def cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add cumulative counts to a histogram with one row per non-null keys and value.

    For each count column ``c``, adds ``c_through`` (the inclusive running total) and ``c_total``
    (the group total). Running totals are computed per bucket in parallel, then offset by the
    totals of the preceding buckets, so no task holds a whole group.
    """
    bucket_keys = [*keys, "_band"]
    bucketed = checkpoint(histogram.withColumn("_band", log_bucket(value)))
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(*(F.sum(c).alias(c) for c in count_cols))
        .select(
            *bucket_keys,
            *(
                _exclusive_cumulative_sum(c, keys, "_band").alias(f"{c}_through")
                for c in count_cols
            ),
            *(
                F.sum(c).over(Window.partitionBy(*keys)).alias(f"{c}_total")
                for c in count_cols
            ),
        )
    )
    running_totals = {
        f"{c}_through": col(f"{c}_through")
        + _exclusive_cumulative_sum(c, bucket_keys, value)
        + col(c)
        for c in count_cols
    }
    return bucketed.join(offsets, bucket_keys).withColumns(running_totals).drop("_band")


def _select_non_null_values(
    rows: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    return rows.select(*keys, value.alias("_value")).filter(isnotnull("_value"))


def _exclusive_cumulative_sum(
    count_col: str, keys: Sequence[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(count_col).over(window) - col(count_col)


def _with_run_offsets(
    histogram: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add each histogram row's rank offset in its group (``_before``) and group size (``n``)."""
    return histogram.withColumns(
        {
            "_before": _exclusive_cumulative_sum("_count", keys, order_col),
            "n": F.sum("_count").over(Window.partitionBy(*keys)),
        }
    )


def _span_means(
    histogram: DataFrame, keys: Sequence[str], spans: Mapping[str, Span]
) -> DataFrame:
    def weighted_mean(span: Span) -> Column:
        low, high = span(col("n"))
        overlap = least(high, col("_before") + col("_count")) - greatest(low, "_before")
        weight = when(overlap > 0, overlap)
        return try_divide(F.sum(weight * col("_value")), F.sum(weight))

    means = (weighted_mean(span).alias(name) for name, span in spans.items())
    return histogram.groupBy(*keys, "n").agg(*means)
