"""Refresh all dashboard panels in a single scan of the selected months."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, format_string, isnotnull, isnull, lit

from tripmart.dashboard import panels
from tripmart.dashboard.tally import MEASURES, sum_measures, select_measures
from tripmart.operators.columns import union_all
from tripmart.runtime import checkpoint
from tripmart.schema import PICKUP_ZONE


@dataclass(frozen=True)
class Dashboard:
    """DataFrames for the month list and each panel, derived from rollups instead of trip rows."""

    months: DataFrame
    period: DataFrame
    daily: DataFrame
    zones: DataFrame
    minutes: DataFrame
    incidents: DataFrame
    cost_per_mile: DataFrame

    @classmethod
    def from_tallies(
        cls, hourly_df: DataFrame, zone_totals_df: DataFrame, zones: DataFrame | None
    ) -> "Dashboard":
        """Build the dashboard from two rollups: one by date and hour, and one by pickup zone."""
        return cls(
            months=panels.monthly_trips(hourly_df),
            period=panels.period_summary(hourly_df),
            daily=panels.daily_trips(hourly_df),
            zones=panels.top_zones(zone_totals_df, zones),
            minutes=panels.avg_trip_minutes(zone_totals_df),
            incidents=panels.incident_rate(zone_totals_df),
            cost_per_mile=panels.cost_per_mile_by_hour(hourly_df),
        )

    def as_table(self, zone_item_col: str = "zone_label") -> DataFrame:
        """Union all panels in long format (``panel``, ``item``, ``value``) for a charting tool.

        ``zone_item_col`` is the zone panel column to use as ``item``.
        """

        def to_long_format(panel: str, item: Column, value_col: str) -> DataFrame:
            return getattr(self, panel).select(
                lit(panel).alias("panel"),
                item.cast("string").alias("item"),
                col(value_col).cast("double").alias("value"),
            )

        min_date = col("min_date").cast("string")
        max_date = col("max_date").cast("string")
        return union_all(
            [
                to_long_format(
                    "period", concat(min_date, lit("/"), max_date), "total_trips"
                ),
                to_long_format("daily", col("date"), "trips"),
                to_long_format("zones", col(zone_item_col), "total_revenue"),
                to_long_format("minutes", lit("all"), "avg_minutes"),
                to_long_format("incidents", lit("all"), "incidence_rate"),
                to_long_format(
                    "cost_per_mile",
                    format_string("%02d", "hour_of_day"),
                    "avg_cost_per_mile",
                ),
            ]
        )


def refresh_dashboard(
    facts_df: DataFrame, zones: DataFrame | None, months: panels.Months = None
) -> Dashboard:
    """Compute every panel for the given months (default: all).

    Grouping sets aggregate the trips by time and by zone in a single scan. The result has one row
    per hour and one per zone regardless of trip volume, and is checkpointed for reuse across panels.
    """
    time_keys = ["date", "hour_of_day"]
    zone_keys = [PICKUP_ZONE]
    totals_df = checkpoint(
        select_measures(facts_df, months, *time_keys, *zone_keys, *MEASURES)
        .groupingSets([time_keys, zone_keys], *time_keys, *zone_keys)
        .agg(*sum_measures(MEASURES))
    )
    hourly_df = totals_df.filter(isnotnull("date"))
    zone_totals_df = totals_df.filter(isnull("date"))
    return Dashboard.from_tallies(hourly_df, zone_totals_df, zones)
