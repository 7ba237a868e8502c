"""Additive measures (sums and counts) from which every dashboard metric is derived.

Means and rates are not additive, but their numerators and denominators are. Keeping those, per trip
or rolled up to any coarser grain, lets the same panel code run on the fact table, a summary table
or streaming state.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, isnotnull, lit, trunc, try_divide, when

from tripmart.functions.clock import calendar_date, month_key
from tripmart.functions.money import cents, sum_cents_as_dollars
from tripmart.functions.trips import cost_per_mile, incident_flag
from tripmart.operators.facts import select_months
from tripmart.schema import DROPOFF, PICKUP, PICKUP_MONTH, PICKUP_ZONE


def _valid_cost_per_mile() -> Column:
    return when((col("trip_distance") > 0) & (col("total_amount") > 0), cost_per_mile())


def _duration_seconds() -> Column:
    return (col(DROPOFF) - col(PICKUP)).cast("long")


_KEY_EXPRESSIONS = {
    PICKUP_MONTH: lambda: col(PICKUP_MONTH),
    "month_start": lambda: trunc(calendar_date(PICKUP), "month"),
    "date": lambda: calendar_date(PICKUP),
    "hour_of_day": lambda: hour(PICKUP),
    PICKUP_ZONE: lambda: col(PICKUP_ZONE),
}
_MEASURE_EXPRESSIONS = {
    "trips": lambda: lit(1),
    "cents": lambda: cents("total_amount"),
    "seconds": _duration_seconds,
    "timed_trips": lambda: isnotnull(DROPOFF).cast("int"),
    "incidents": incident_flag,
    "cost": _valid_cost_per_mile,
    "costed_trips": lambda: _valid_cost_per_mile().isNotNull().cast("int"),
}
MEASURES = tuple(_MEASURE_EXPRESSIONS)
KPI_MEASURES = ("trips", "cents", "seconds", "timed_trips", "incidents")


def select_measures(
    source: DataFrame, months: Iterable[str] | None, *columns: str
) -> DataFrame:
    """Select the named keys and measures for the given months (``None`` for all).

    ``source`` is either the fact table, which yields one row per trip, or a rollup of it.
    """
    if PICKUP not in source.columns:
        return (source if months is None else select_months(source, months)).select(
            *columns
        )
    expressions = _KEY_EXPRESSIONS | _MEASURE_EXPRESSIONS
    return select_months(source, months).select(
        *(expressions[c]().alias(c) for c in columns)
    )


def sum_measures(measures: Sequence[str]) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.sum(measure).alias(measure) for measure in measures]


def roll_up(
    source: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Group by ``keys`` and sum ``measures``, including all months."""
    if PICKUP_MONTH in keys and PICKUP_MONTH not in source.columns:
        # Formatting the month string costs more than all other per-row work, so do it per group.
        group_keys = ["month_start" if key == PICKUP_MONTH else key for key in keys]
        monthly_df = roll_up(source, group_keys, measures).withColumn(
            PICKUP_MONTH, month_key("month_start")
        )
        return monthly_df.select(*keys, *measures)
    return (
        select_measures(source, None, *keys, *measures)
        .groupBy(*keys)
        .agg(*sum_measures(measures))
    )


def avg_duration_minutes() -> Column:
    """Aggregate the measures into the mean duration in minutes, ignoring trips without one."""
    return try_divide(F.sum("seconds") / 60, F.sum("timed_trips"))


def incident_percentage() -> Column:
    """Aggregate the measures into the percentage of trips flagged as incidents."""
    return try_divide(F.sum("incidents") * 100.0, F.sum("trips"))


def monthly_kpis(source: DataFrame) -> DataFrame:
    """Compute the trip count, revenue, mean duration and incident rate for each pickup month."""
    return (
        select_measures(source, None, PICKUP_MONTH, *KPI_MEASURES)
        .groupBy(col(PICKUP_MONTH).alias("month"))
        .agg(
            F.sum("trips").alias("trips"),
            sum_cents_as_dollars("cents").alias("revenue"),
            avg_duration_minutes().alias("avg_minutes"),
            incident_percentage().alias("incidence_rate"),
        )
    )
