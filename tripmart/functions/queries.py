"""Predefined trip-level drill-down queries that apply the column expressions to a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tripmart.functions import clock, trips
from tripmart.schema import (
    DROPOFF,
    PICKUP,
    PICKUP_MONTH,
    PICKUP_ZONE,
    SOURCE_FILE,
    SOURCE_MONTH,
)
from tripmart.sources.tables import YELLOW, read_bundle, read_facts


def trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stored trip's calendar fields, duration, cost per mile and incident flag."""
    pickup_parts = clock.date_parts(PICKUP)
    return read_facts(spark, data_dir).select(
        PICKUP,
        PICKUP_ZONE,
        pickup_parts["year"].alias("pickup_year"),
        clock.month_key(PICKUP).alias(PICKUP_MONTH),
        pickup_parts["date"].alias("pickup_date"),
        pickup_parts["hour"].alias("pickup_hour"),
        trips.trip_minutes().alias("trip_minutes"),
        trips.cost_per_mile().alias("cost_per_mile"),
        trips.incident_flag().alias("incident"),
    )


def month_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source file with its row count and the month parsed from its name."""
    return (
        read_bundle(spark, data_dir, YELLOW)
        .groupBy(SOURCE_FILE)
        .agg(count("*").alias("n_rows"))
        .withColumn(SOURCE_MONTH, clock.month_from_path(SOURCE_FILE))
    )


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source month's valid time range and count the pickups before and after it."""
    start, end = clock.month_bounds(SOURCE_MONTH)
    return (
        read_bundle(spark, data_dir, YELLOW)
        .withColumn(SOURCE_MONTH, clock.month_from_path(SOURCE_FILE))
        .withColumns({"month_start": start, "next_month_start": end})
        .groupBy(SOURCE_MONTH, "month_start", "next_month_start")
        .agg(
            count_if(col(PICKUP) < col("month_start")).alias("too_early"),
            count_if(col(PICKUP) >= col("next_month_start")).alias("too_late"),
        )
    )


def truncate_to_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's timestamps, both raw and truncated to seconds as in the fact table."""
    return read_bundle(spark, data_dir, YELLOW).select(
        PICKUP,
        DROPOFF,
        clock.truncate_to_second(PICKUP).alias("stored_pickup"),
        clock.truncate_to_second(DROPOFF).alias("stored_dropoff"),
    )
