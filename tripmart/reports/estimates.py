"""Approximate aggregations with stated error bounds, based on sketches and sampling."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    substring_index,
    xxhash64,
)

from tripmart.dashboard.tally import incident_percentage, roll_up, select_measures
from tripmart.functions.trips import trip_minutes
from tripmart.operators.facts import select_months
from tripmart.schema import PICKUP_MONTH, ROUTE

# 2**14 registers take 8 KB per month and give a standard error of 0.8%.
_SKETCH_LOG_REGISTERS = 14


def trip_quantiles(
    facts: DataFrame, percents: Sequence[int] = (50, 90, 99), rank_error: float = 0.001
) -> DataFrame:
    """Estimate monthly duration, distance and total quantiles in one pass with mergeable sketches.

    Each estimate is one of the month's ``n`` values, with a rank within ``rank_error * n`` of the
    exact quantile.
    """
    fractions = [percent / 100 for percent in percents]
    # Reserve half of the error tolerance for merging sketches across tasks.
    accuracy = math.ceil(2 / rank_error)

    def summarize_measure(measure: str) -> Column:
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("n_values"),
            percentile_approx(measure, fractions, accuracy).alias("estimates"),
        )

    summaries = array(
        *map(summarize_measure, ["trip_minutes", "trip_distance", "total_amount"])
    )
    estimates_by_percentile = map_from_arrays(lit(list(percents)), "estimates")
    return (
        select_months(facts)
        .withColumn("trip_minutes", trip_minutes())
        .groupBy(col(PICKUP_MONTH).alias("month"))
        .agg(summaries.alias("summaries"))
        .select("month", inline("summaries"))
        .select("*", explode(estimates_by_percentile).alias("percent", "estimate"))
        .select("month", "measure", "percent", "n_values", "estimate")
    )


def route_sketches(facts: DataFrame) -> DataFrame:
    """Return one compact row per month with its trip count and a HyperLogLog sketch of routes."""
    sketch = hll_sketch_agg(xxhash64(*ROUTE), _SKETCH_LOG_REGISTERS)
    return (
        select_months(facts.dropna(subset=list(ROUTE)))
        .groupBy(PICKUP_MONTH)
        .agg(count("*").alias("trips"), sketch.alias("sketch"))
    )


def distinct_routes(
    sketches: DataFrame, months: Iterable[str] | None = None
) -> DataFrame:
    """Merge sketches to estimate distinct routes by month, year and ``all`` selected months."""
    periods = array(PICKUP_MONTH, substring_index(PICKUP_MONTH, "-", 1), lit("all"))
    return (
        select_months(sketches, months)
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("routes"),
        )
    )


def busiest_routes(facts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return routes accounting for at least ``min_share`` of the trips with non-null zones.

    Counts are exact. Per-task aggregation state is bounded by the number of zone pairs, so exact
    counting uses less memory and is faster here than a frequent-items sketch.
    """
    routes = (
        facts.select(*ROUTE)
        .dropna()
        .groupBy(*ROUTE)
        .agg(count("*").alias("trips_estimate"))
    )
    total_trips = routes.agg(F.sum("trips_estimate")).scalar()
    return routes.filter(col("trips_estimate") / total_trips >= min_share)


def sample_trips(facts: DataFrame, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Sample each dated trip with probability ``fraction``. Deterministic across task retries."""
    return select_months(facts).sample(fraction=fraction, seed=seed)


def kpis_from_sample(facts: DataFrame, sample: DataFrame) -> DataFrame:
    """Return each month's exact trip count, sample size and estimated incident rate."""
    estimates = (
        select_measures(sample, None, PICKUP_MONTH, "trips", "incidents")
        .groupBy(PICKUP_MONTH)
        .agg(
            F.sum("trips").alias("sample_trips"),
            incident_percentage().alias("incidence_rate"),
        )
    )
    return (
        roll_up(facts, [PICKUP_MONTH], ["trips"])
        .join(estimates, PICKUP_MONTH, "left")
        .fillna({"sample_trips": 0})
        .withColumnRenamed(PICKUP_MONTH, "month")
    )
