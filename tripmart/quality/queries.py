"""Query entry points that run the data quality reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmart.operators.columns import normalize_columns, union_all
from tripmart.operators.dimensions import dim_payment_type, dim_ratecode
from tripmart.quality import billing, drift, profiling, rejections
from tripmart.runtime import run_in_parallel
from tripmart.sources.bundles import unpack_to_landing
from tripmart.sources.tables import (
    FLEETS,
    YELLOW,
    YELLOW_OLD,
    YELLOW_RESENT,
    read_bundle,
    read_facts,
    read_fleet_bundles,
    read_zones,
)
from tripmart.sources.trip_files import list_trip_files


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the raw trips for each fleet and schema version."""
    return profiling.dataset_shape(read_fleet_bundles(spark, data_dir))


def explore_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and pickup time range of each raw file."""
    bundles = read_fleet_bundles(spark, data_dir)
    files = run_in_parallel(
        spark,
        lambda raw: list_trip_files(spark, unpack_to_landing(raw)),
        bundles.values(),
    )
    return profiling.describe_files(spark, dict(zip(bundles, files, strict=True)))


def preview_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest rows of each raw file."""
    return profiling.preview_files(read_fleet_bundles(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw columns across fleets and schema versions, counting null and NaN separately."""
    return profiling.column_profile(read_fleet_bundles(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fleet's old schema (left) with its current schema (right)."""
    bundles = read_fleet_bundles(spark, data_dir)
    return union_all(
        drift.schema_drift(bundles[old], bundles[new]).select(
            lit(fleet).alias("fleet"), "*"
        )
        for fleet, (old, new) in FLEETS.items()
    )


def value_drift_between_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in distance, fare, total and duration between the old and new files."""
    return drift.value_drift(
        read_bundle(spark, data_dir, YELLOW_OLD), read_bundle(spark, data_dir, YELLOW)
    )


def resent_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row-level differences between re-sent files and the originals."""
    return drift.delivery_diff(
        read_bundle(spark, data_dir, YELLOW),
        read_bundle(spark, data_dir, YELLOW_RESENT),
    )


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows before and after cleaning per source month, across both schema versions."""
    bundles = (
        normalize_columns(read_bundle(spark, data_dir, name))
        for name in FLEETS["yellow"]
    )
    return rejections.row_count_audit(union_all(bundles))


def rejected_rows_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per file and cleaning rule."""
    return rejections.rejected_rows_by_rule(read_bundle(spark, data_dir, YELLOW))


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips delivered in the wrong month's file, and how many pass all other rules."""
    return rejections.misfiled_trips(read_bundle(spark, data_dir, YELLOW))


def total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per file and vendor whether billed totals equal the sum of their charges."""
    return billing.total_reconciliation(read_bundle(spark, data_dir, YELLOW))


def reversed_trip_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue of clean trips whose reversal records are dropped during cleaning."""
    return billing.reversed_trip_revenue(read_bundle(spark, data_dir, YELLOW))
