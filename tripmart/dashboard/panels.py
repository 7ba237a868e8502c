"""Aggregations for the dashboard panels.

Each panel takes the fact table, or a rollup with the required columns, and the months to include
(``None`` for all). Map-side partial aggregation means only a few rows per task are shuffled.
"""

import logging
from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tripmart.dashboard.tally import (
    incident_percentage,
    avg_duration_minutes,
    roll_up,
    select_measures,
)
from tripmart.functions.clock import month_key
from tripmart.functions.money import cents_to_dollars
from tripmart.months import validate_months
from tripmart.operators.dimensions import add_zone_names
from tripmart.operators.ranking import sort_by_period, top_k
from tripmart.schema import PICKUP_MONTH, PICKUP_ZONE

log = logging.getLogger(__name__)

Months = Iterable[str] | None


def available_months(source: DataFrame) -> DataFrame:
    """Return the months that have trips, in ascending order, to populate the month filter."""
    months_df = roll_up(source, [PICKUP_MONTH], ["trips"]).select(
        col(PICKUP_MONTH).alias("month")
    )
    return sort_by_period(months_df, "month")


def monthly_trips(source: DataFrame, months: Months = None) -> DataFrame:
    """Count trips per pickup month, in chronological order. Months without trips are omitted."""
    by_month = select_measures(source, months, "date", "trips").groupBy(
        month_key("date").alias("month")
    )
    return sort_by_period(by_month.agg(F.sum("trips").alias("trips")), "month")


def period_summary(source: DataFrame, months: Months = None) -> DataFrame:
    """Return one row with the first and last pickup dates and the trip count."""
    return select_measures(source, months, "date", "trips").agg(
        *_period_aggregates(lit(True))
    )


def compare_periods(source: DataFrame, selections: Mapping[str, Months]) -> DataFrame:
    """Compute the period summary for each named selection of months in a single scan."""

    def build_summary_struct(name: str, months: list[str] | None) -> Column:
        is_selected = lit(True) if months is None else month_key("date").isin(months)
        return struct(lit(name).alias("selection"), *_period_aggregates(is_selected))

    month_lists = [
        None if months is None else validate_months(months)
        for months in selections.values()
    ]
    required_months = None if None in month_lists else chain.from_iterable(month_lists)
    summaries = array(*map(build_summary_struct, selections, month_lists))
    daily_df = roll_up(
        select_measures(source, required_months, "date", "trips"), ["date"], ["trips"]
    )
    return daily_df.agg(summaries.alias("summaries")).select(inline("summaries"))


def _period_aggregates(is_selected: Column) -> list[Column]:
    date = when(is_selected, col("date"))
    return [
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
        zeroifnull(F.sum(when(is_selected, col("trips")))).alias("total_trips"),
    ]


def daily_trips(source: DataFrame, months: Months = None) -> DataFrame:
    """Count trips per pickup date, in chronological order. Days without trips are omitted."""
    by_date = select_measures(source, months, "date", "trips").groupBy("date")
    return sort_by_period(by_date.agg(F.sum("trips").alias("trips")), "date")


def top_zones(
    source: DataFrame, zones: DataFrame | None, months: Months = None, k: int = 10
) -> DataFrame:
    """Return the top ``k`` pickup zones by revenue, with their names and boroughs.

    Revenue is aggregated before the zone join to avoid joining trip-level rows. Without the zone
    dimension, the ranking is the same but uses placeholder names.
    """
    if zones is None:
        log.warning(
            "The zone dimension is not loaded; zones are shown by their ids only"
        )
    revenue_df = (
        select_measures(source, months, PICKUP_ZONE, "cents")
        .groupBy(col(PICKUP_ZONE).alias("location_id"))
        .agg(cents_to_dollars(F.sum("cents")).alias("total_revenue"))
    )
    enriched_df = add_zone_names(revenue_df, zones, "location_id").select(
        "location_id", "zone_name", "borough", "total_revenue", "zone_label"
    )
    return top_k(enriched_df, "total_revenue", "location_id", k)


def avg_trip_minutes(source: DataFrame, months: Months = None) -> DataFrame:
    """Return one row with the mean duration in minutes (null if no trip has a duration)."""
    return select_measures(source, months, "seconds", "timed_trips").agg(
        avg_duration_minutes().alias("avg_minutes")
    )


def incident_rate(source: DataFrame, months: Months = None) -> DataFrame:
    """Return one row with the percentage of trips flagged as incidents (null if no trips)."""
    measures_df = select_measures(source, months, "incidents", "trips")
    return measures_df.agg(incident_percentage().alias("incidence_rate"))


def cost_per_mile_by_hour(source: DataFrame, months: Months = None) -> DataFrame:
    """Return the mean per-trip cost per mile for each pickup hour, ordered by hour.

    Only trips with a positive distance and total amount are included.
    """
    hourly_df = (
        select_measures(source, months, "hour_of_day", "cost", "costed_trips")
        .groupBy("hour_of_day")
        .agg(
            try_divide(F.sum("cost"), F.sum("costed_trips")).alias("avg_cost_per_mile")
        )
    )
    return sort_by_period(
        hourly_df.filter(isnotnull("avg_cost_per_mile")), "hour_of_day"
    )
