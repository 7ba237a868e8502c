"""Load cleaned trips and dimension tables into the warehouse."""

import logging
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tripmart.dashboard.summary import (
    changing_facts,
    invalidate_summaries,
    has_summaries,
)
from tripmart.operators.columns import normalize_columns, union_all
from tripmart.operators.dimensions import dim_payment_type, dim_ratecode, dim_taxi_zone
from tripmart.operators.facts import (
    cluster_fact,
    project_fact,
    select_months,
    with_time_keys,
)
from tripmart.operators.literals import literal_table
from tripmart.plans.clean import CleaningReport, CleanMonth, clean_files
from tripmart.plans.receipts import (
    LOADED,
    MonthResult,
    new_run_id,
    write_receipt,
    write_receipts,
)
from tripmart.runtime import run_in_parallel
from tripmart.schema import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    FACT_TABLE,
    PAYMENT_TABLE,
    PICKUP_DATE,
    PICKUP_MONTH,
    RATECODE_TABLE,
    ZONE_TABLE,
)
from tripmart.sources.csv_files import scan_zone_csv
from tripmart.sources.modes import check_mode
from tripmart.sources.trip_files import check_all_rows_read, scan_trips
from tripmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def replace_fact(warehouse: Warehouse, facts: DataFrame) -> None:
    """Overwrite the entire fact table, across all years, with ``facts``."""
    with changing_facts(warehouse):
        warehouse.replace(FACT_TABLE, _to_storage_schema(facts))


def append_fact(warehouse: Warehouse, facts: DataFrame) -> None:
    """Append ``facts`` to the fact table, creating it if needed. Does not upsert or deduplicate."""
    with changing_facts(
        warehouse, trips_per_month(facts) if has_summaries(warehouse) else ()
    ):
        warehouse.append(FACT_TABLE, _to_storage_schema(facts))


def trips_per_month(facts: DataFrame) -> dict[str, int]:
    """Count trips per non-null pickup month. One row per month is small enough to collect."""
    return dict(select_months(facts).groupBy(PICKUP_MONTH).count().collect())


def ensure_fact_table(warehouse: Warehouse) -> None:
    """Create an empty fact table if it does not exist."""
    if not warehouse.has(FACT_TABLE):
        replace_fact(warehouse, literal_table(warehouse.spark, [], FACT_SCHEMA))


def _to_storage_schema(facts: DataFrame) -> DataFrame:
    return with_time_keys(facts).select(*FACT_COLUMNS, PICKUP_DATE, PICKUP_MONTH)


def load_code_dimensions(warehouse: Warehouse) -> None:
    """Overwrite the payment type and rate code dimensions, each a single file of six rows."""
    spark = warehouse.spark
    dimensions = {
        PAYMENT_TABLE: dim_payment_type(spark),
        RATECODE_TABLE: dim_ratecode(spark),
    }
    run_in_parallel(
        spark,
        lambda table: warehouse.replace(table, dimensions[table].coalesce(1)),
        dimensions,
    )


def load_zones(warehouse: Warehouse, csv_path: str) -> None:
    """Overwrite the zone dimension from the zone lookup CSV if it passes validation."""
    warehouse.replace(ZONE_TABLE, read_zone_dimension(warehouse.spark, csv_path))


def read_zone_dimension(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read and validate the zone lookup. Duplicate IDs would double-count trips in reports."""
    zones = dim_taxi_zone(scan_zone_csv(spark, csv_path))
    row_count, distinct_id_count = zones.agg(
        count("*"), count_distinct("location_id")
    ).first()
    if distinct_id_count != row_count:
        raise ValueError(
            f"{csv_path} has {row_count} zones but only {distinct_id_count} different ids"
        )
    log.info("Read %d zones", row_count)
    return zones


def read_as_facts(spark: SparkSession, cleaned_paths: Sequence[str]) -> DataFrame:
    """Read each cleaned file with its own schema and union them under the fact schema."""
    if not cleaned_paths:
        raise ValueError("There are no cleaned files to load")
    trip_dfs = (normalize_columns(scan_trips(spark, path)) for path in cleaned_paths)
    return union_all(map(project_fact, trip_dfs))


def load_star(
    warehouse: Warehouse,
    cleaned_paths: Sequence[str],
    mode: str = "replace",
    load_dimensions: bool = True,
    cluster: bool = True,
) -> None:
    """Load cleaned files into the fact table in replace or append mode.

    ``load_dimensions`` also overwrites the two code dimensions. ``cluster`` clusters the new rows
    for lookups, which is the load's only shuffle. A corrupt file fails the load without changes.
    """
    write_facts = {"replace": replace_fact, "append": append_fact}[check_mode(mode)]
    facts = read_as_facts(warehouse.spark, cleaned_paths)
    monthly_counts = dict(facts.groupBy(PICKUP_MONTH).count().collect())
    row_count = sum(monthly_counts.values())
    check_all_rows_read(warehouse.spark, cleaned_paths, row_count)
    write_facts(
        warehouse, cluster_fact(facts, row_count=row_count) if cluster else facts
    )
    if mode == "replace":
        write_receipts(warehouse, monthly_counts)
    if load_dimensions:
        load_code_dimensions(warehouse)


def build_clustered_facts(
    spark: SparkSession, cleaned_months: Sequence[CleanMonth]
) -> DataFrame:
    """Build fact rows from the cleaned months, clustered for lookups."""
    facts = union_all(project_fact(month.read(spark)) for month in cleaned_months)
    return cluster_fact(
        facts, row_count=sum(month.rows_kept for month in cleaned_months)
    )


def overwrite_fact_months(
    warehouse: Warehouse, cleaned_months: Sequence[CleanMonth]
) -> None:
    """Overwrite each cleaned month's partition in the existing fact table.

    Missing partitions are created. Unlike appending, this is idempotent, and different months can
    be overwritten concurrently. Their summaries are invalidated for the calling job to rebuild.
    """
    invalidate_summaries(warehouse, [month.month for month in cleaned_months])
    warehouse.replace_months(
        FACT_TABLE,
        build_clustered_facts(warehouse.spark, cleaned_months),
        filled=[month.month for month in cleaned_months if month.rows_kept],
        emptied=[month.month for month in cleaned_months if not month.rows_kept],
    )


def merge_delivery(
    warehouse: Warehouse, source: str, staging_dir: str, fleet: str = "yellow"
) -> CleaningReport:
    """Merge raw files into the fact table: overwrite re-sent months, add new ones, keep the rest.

    Files that do not match the warehouse's ``fleet`` are rejected and reported. The rest are
    cleaned into ``staging_dir`` before any partition is modified. Years are loaded sequentially,
    which limits each query plan to twelve files regardless of delivery size. A load receipt is
    written for each month so that a resumed backfill does not restore an older file.
    """
    report = clean_files(warehouse.spark, source, staging_dir, fleet=fleet)
    run_id = new_run_id()
    ensure_fact_table(warehouse)
    with changing_facts(warehouse, months=()):
        for _, months in groupby(report.months, lambda cleaned: cleaned.month[:4]):
            overwrite_fact_months(warehouse, year_batch := list(months))
            for cleaned in year_batch:
                row_counts = cleaned.rows_in, cleaned.rows_kept
                write_receipt(
                    warehouse, MonthResult(cleaned.month, LOADED, *row_counts, run_id)
                )
    return report
