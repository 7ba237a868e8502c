"""Predefined queries that run the readers and writers against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.columns import normalize_columns, union_all
from tripmart.operators.literals import empty_like
from tripmart.runtime import scratch_folder
from tripmart.schema import SOURCE_FILE
from tripmart.sources import trip_files
from tripmart.sources.bundles import unpack_to_landing
from tripmart.sources.tables import (
    GREEN_OLD,
    YELLOW,
    YELLOW_OLD,
    read_bundle,
    read_facts,
)
from tripmart.storage import join


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yellow fleet's raw trips without transformation."""
    return read_bundle(spark, data_dir, YELLOW)


def scan_year(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Read one year of the green fleet's monthly files, adding ``source_month`` to each row."""
    return _unpack_and_scan([read_bundle(spark, data_dir, GREEN_OLD)], [year], "green")


def union_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union two years of monthly files with different schemas into one DataFrame."""
    bundles = [read_bundle(spark, data_dir, name) for name in (YELLOW_OLD, YELLOW)]
    return _unpack_and_scan(bundles, [2022, 2025], "yellow")


def _unpack_and_scan(
    bundles: list[DataFrame], years: list[int], fleet: str
) -> DataFrame:
    """Unpack and read ``years``, keeping every bundle's columns even if months are missing."""
    trips = trip_files.scan_year(
        bundles[0].sparkSession, unpack_to_landing(*bundles), *years, fleet=fleet
    )
    empty_dfs = (
        empty_like(normalize_columns(bundle.drop(SOURCE_FILE))) for bundle in bundles
    )
    return union_all([trips, *empty_dfs])
