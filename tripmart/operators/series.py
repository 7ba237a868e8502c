"""Gap filling and lag/lead columns for daily and monthly time series."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_add, explode, lit, sequence, when

from tripmart.runtime import checkpoint


def fill_calendar(daily: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Zero-fill missing dates for every key across the full ``date`` range of the series."""
    daily = checkpoint(daily.select(*keys, "date", count_col))
    dates = daily.agg(sequence(F.min("date"), F.max("date")).alias("_dates"))
    if keys:
        dates = daily.select(*keys).distinct().withColumn("_dates", dates.scalar())
    date_spine = dates.select(
        *keys, explode("_dates").alias("date"), lit(0).alias(count_col)
    )
    return (
        daily.unionByName(date_spine)
        .groupBy(*keys, "date")
        .agg(F.sum(count_col).alias(count_col))
    )


def with_lags(
    series: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    lags: Mapping[str, int],
    shift: Callable[[str, Column], Column] = date_add,
) -> DataFrame:
    """Add a lagged ``value_col`` column for each named lag, null where that period has no row.

    Expects one row per keys and period. Lags count calendar periods rather than rows, and a
    negative lag is a lead. Each row is exploded into the periods that reference it, which scans
    the series once and avoids both a self-join and a global sort.
    """
    lag = col("_lag")
    passthrough_cols = [
        name for name in series.columns if name not in (*keys, period_col)
    ]
    return (
        series.withColumn("_lag", explode(lit(sorted({0, *lags.values()}))))
        .withColumn(period_col, shift(period_col, lag))
        .groupBy(*keys, period_col)
        .agg(
            bool_or(lag == 0).alias("_exists"),
            *(
                F.max(when(lag == 0, col(name))).alias(name)
                for name in passthrough_cols
            ),
            *(
                F.max(when(lag == n, col(value_col))).alias(name)
                for name, n in lags.items()
            ),
        )
        .filter("_exists")
        .select(*series.columns, *lags)
    )
