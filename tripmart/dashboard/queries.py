"""Predefined queries that compute dashboard metrics from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.dashboard import panels
from tripmart.dashboard.refresh import refresh_dashboard
from tripmart.dashboard.summary import SUMMARY_TABLE, summarize_raw_trips
from tripmart.functions.money import cents_to_dollars
from tripmart.schema import PICKUP_ZONE
from tripmart.sources import tables
from tripmart.sources.tables import read_bundle, read_facts, read_zones
from tripmart.sources.warehouse import Warehouse
from tripmart.storage import Storage


def available_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pickup months available in the month filter."""
    return panels.available_months(read_facts(spark, data_dir))


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and trip count for all months, three months and an unloaded month."""
    selections = {
        "all": None,
        "some": ["2023-02", "2024-01", "2024-05"],
        "early": ["2019-06"],
    }
    return panels.compare_periods(read_facts(spark, data_dir), selections)


def daily_trips(
    spark: SparkSession, data_dir: str, months: panels.Months = None
) -> DataFrame:
    """Count trips per pickup date."""
    return panels.daily_trips(read_facts(spark, data_dir), months)


def top_zones(
    spark: SparkSession, data_dir: str, months: panels.Months = None
) -> DataFrame:
    """Rank the ten pickup zones with the highest revenue."""
    return panels.top_zones(
        read_facts(spark, data_dir), read_zones(spark, data_dir), months
    )


def top_zones_fallback(
    spark: SparkSession, data_dir: str, months: panels.Months = None
) -> DataFrame:
    """Rank the ten best pickup zones for a warehouse whose zone dimension is not loaded yet."""
    return panels.top_zones(
        read_facts(spark, data_dir), Warehouse.scratch(spark).zones(), months
    )


def avg_trip_minutes(
    spark: SparkSession, data_dir: str, months: panels.Months = None
) -> DataFrame:
    """Return the mean trip duration in minutes."""
    return panels.avg_trip_minutes(read_facts(spark, data_dir), months)


def incident_rate(
    spark: SparkSession, data_dir: str, months: panels.Months = None
) -> DataFrame:
    """Return the percentage of trips that were disputed, had no fare or were untipped card trips."""
    return panels.incident_rate(read_facts(spark, data_dir), months)


def cost_per_mile_by_hour(
    spark: SparkSession, data_dir: str, months: panels.Months = None
) -> DataFrame:
    """Return the mean cost per mile by pickup hour."""
    return panels.cost_per_mile_by_hour(read_facts(spark, data_dir), months)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    months: panels.Months = ("2023-02", "2024-01", "2024-02", "2024-05"),
) -> DataFrame:
    """Compute every panel for the selected months as a single table."""
    has_zones = Storage(spark).exists(tables.table_path(data_dir, tables.ZONE_LOOKUP))
    zones_df = read_zones(spark, data_dir) if has_zones else None
    return refresh_dashboard(read_facts(spark, data_dir), zones_df, months).as_table()


def kpi_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily zone summary, refresh it for the re-sent months and read it back."""
    warehouse = Warehouse.scratch(spark)
    for source_table in (tables.YELLOW, tables.YELLOW_RESENT):
        summarize_raw_trips(warehouse, read_bundle(spark, data_dir, source_table))
    return warehouse.read(SUMMARY_TABLE).select(
        "date",
        PICKUP_ZONE,
        "trips",
        cents_to_dollars("cents").alias("revenue"),
        "seconds",
        "incidents",
    )
