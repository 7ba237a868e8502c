"""Queries that run individual cleaning and modelling steps against a data directory.

Each query returns the output of a single step, so its effect can be inspected in isolation.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import cleaning, columns, dimensions, facts, ranking
from tripmart.schema import FACT_COLUMNS, PICKUP
from tripmart.sources.tables import (
    GREEN,
    YELLOW,
    YELLOW_OLD,
    read_bundle,
    read_facts,
    read_zones,
)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the column names of the raw trips."""
    return columns.normalize_columns(read_bundle(spark, data_dir, YELLOW))


def fill_surcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing surcharges with 0 in the legacy schema, which has only two of the three."""
    legacy_trips = columns.normalize_columns(read_bundle(spark, data_dir, YELLOW_OLD))
    return cleaning.fill_surcharges(legacy_trips)


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw trips that have a passenger count and a pickup time."""
    return cleaning.drop_missing_required(normalize_columns(spark, data_dir))


def filter_positive_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw trips with a positive distance."""
    return cleaning.filter_positive_distance(normalize_columns(spark, data_dir))


def filter_positive_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw trips with a positive fare."""
    return cleaning.filter_positive_fare(normalize_columns(spark, data_dir))


def filter_positive_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw trips with a positive total."""
    return cleaning.filter_positive_total(normalize_columns(spark, data_dir))


def filter_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw trips with a duration between one minute and ten hours."""
    return cleaning.filter_duration(normalize_columns(spark, data_dir))


def filter_source_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw trips whose pickup month matches the month in the source file name."""
    return cleaning.filter_source_month(normalize_columns(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean green taxi trips using the same rules as yellow taxi trips."""
    return cleaning.clean_trips(read_bundle(spark, data_dir, GREEN))


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project cleaned legacy-schema trips onto the fact schema."""
    return facts.project_fact(
        cleaning.clean_trips(read_bundle(spark, data_dir, YELLOW_OLD))
    )


def select_months(
    spark: SparkSession,
    data_dir: str,
    months: Iterable[str] | None = (
        "2024-05",
        "2023-02",
        "2024-01",
        "2024-05",
        "2019-06",
    ),
) -> DataFrame:
    """Return the stored trips for the given months, which need not be contiguous."""
    return facts.select_months(read_facts(spark, data_dir), months)


def join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored trips with the pickup zone's name, borough and label."""
    return dimensions.join_pickup_zone(
        read_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest stored trips."""
    return ranking.preview(
        read_facts(spark, data_dir), order_by=[PICKUP, *FACT_COLUMNS]
    )
