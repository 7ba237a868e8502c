"""Sorting and top-N selection with explicit null ordering and tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number


def sort_by_period(df: DataFrame, period_col: str) -> DataFrame:
    """Sort by a month, date or hour column in ascending order, nulls last."""
    return df.orderBy(asc_nulls_last(period_col))


def top_k(df: DataFrame, measure_col: str, key: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows by ``measure_col`` descending, then ``key`` ascending, nulls last.

    Each task keeps a heap of ``k`` rows, which avoids a full sort.
    """
    return df.orderBy(desc_nulls_last(measure_col), asc_nulls_last(key)).limit(k)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows (schema only if 0). Nondeterministic without ``order_by``."""
    ordered = df.orderBy(*map(asc_nulls_last, order_by)) if order_by else df
    return ordered.limit(n)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group in ascending order, numbered in ``position``.

    Spark also applies this limit before the shuffle, so each task shuffles at most ``n`` rows per
    group regardless of group size.
    """
    window = Window.partitionBy(*keys).orderBy(*map(asc_nulls_last, order_by))
    return df.withColumn("position", row_number().over(window)).filter(
        col("position") <= n
    )
