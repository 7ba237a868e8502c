"""Queries that run the load and maintenance jobs against a data directory.

Each query runs its job in scratch space and reads back the result, so the data directory is never
modified. Queries that accept a ``url`` default to an embedded database. Passing a URL overwrites
that database's star schema, so only use a disposable database.
"""

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tripmart.functions.money import sum_dollars
from tripmart.operators import facts as fact_rows
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.columns import normalize_columns, union_all
from tripmart.operators.literals import literal_table, empty_like
from tripmart.plans import load, upkeep
from tripmart.plans.publish import publish_delivery
from tripmart.runtime import checkpoint, run_in_parallel, scratch_folder
from tripmart.schema import (
    FACT_COLUMNS,
    FACT_TABLE,
    PAYMENT_TABLE,
    PICKUP,
    PICKUP_DATE,
    PICKUP_MONTH,
    PICKUP_ZONE,
    RATECODE_TABLE,
    SOURCE_FILE,
    SOURCE_MONTH,
    STAR_TABLES,
    ZONE_TABLE,
)
from tripmart.sources.bundles import unpack_to_landing
from tripmart.sources.tables import (
    YELLOW,
    YELLOW_OLD,
    YELLOW_RESENT,
    read_bundle,
    read_facts,
    read_raw_zone_lookup,
    read_zones,
)
from tripmart.sources.warehouse import Warehouse
from tripmart.storage import join


def backfill_both_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one legacy-schema year and one current-schema year into the same fact table."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = unpack_to_landing(
        read_bundle(spark, data_dir, YELLOW_OLD), read_bundle(spark, data_dir, YELLOW)
    )
    load.merge_delivery(warehouse, landing_dir, _create_staging_dir(spark))
    return warehouse.facts().select(*FACT_COLUMNS)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an existing fact table from cleaned files and return the new fact rows."""
    warehouse = _create_warehouse_with_facts(read_facts(spark, data_dir))
    load.load_star(warehouse, [_write_clean_bundle(spark, data_dir, YELLOW)], "replace")
    return warehouse.facts().select(*FACT_COLUMNS)


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a loaded warehouse twice; return each table's prior row count and whether it exists."""
    warehouse = _create_warehouse_with_facts(read_facts(spark, data_dir))
    load.load_code_dimensions(warehouse)
    warehouse.replace(ZONE_TABLE, read_zones(spark, data_dir))
    row_counts = checkpoint(
        union_all(
            warehouse.read(table).select(
                lit(table).alias("table_name"), count("*").alias("rows_before")
            )
            for table in STAR_TABLES
        )
    )
    upkeep.reset_warehouse(warehouse)
    upkeep.reset_warehouse(warehouse)
    remaining_tables = [table for table in STAR_TABLES if warehouse.has(table)]
    return row_counts.withColumn(
        "exists_after", col("table_name").isin(remaining_tables)
    )


def cluster_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a clustered copy of the fact table per lookup key and aggregate each by that key."""
    warehouse = Warehouse.scratch(spark)
    facts = read_facts(spark, data_dir)
    row_count = facts.count()
    cluster_keys = {
        "pickup_date": PICKUP,
        "pickup_zone": PICKUP_ZONE,
        "payment_type": "payment_type_id",
        "rate_code": "ratecode_id",
    }

    def write_and_aggregate(lookup_name: str) -> DataFrame:
        key = cluster_keys[lookup_name]
        table = f"{FACT_TABLE}_by_{lookup_name}"
        warehouse.replace(table, fact_rows.cluster_fact(facts, key, row_count))
        return (
            warehouse.read(table)
            .groupBy(col(PICKUP_DATE if key == PICKUP else key).alias("value"))
            .agg(
                count("*").alias("trips"), sum_dollars("total_amount").alias("revenue")
            )
            .withColumn("value", col("value").cast("string"))
            .select(lit(lookup_name).alias("lookup"), "*")
        )

    return union_all(run_in_parallel(spark, write_and_aggregate, cluster_keys))


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by month and return each month's file count and size."""
    return upkeep.storage_footprint(
        _create_warehouse_with_facts(read_facts(spark, data_dir))
    )


def _create_staging_dir(spark: SparkSession) -> str:
    return scratch_folder(spark, "cleaned")


def _create_warehouse_with_facts(facts: DataFrame) -> Warehouse:
    warehouse = Warehouse.scratch(facts.sparkSession)
    load.replace_fact(
        warehouse, fact_rows.with_pickup_month(facts).hint("rebalance", PICKUP_MONTH)
    )
    return warehouse


def _snapshot_after_each_step(
    steps: Iterable[Callable[[], object]], read_state: Callable[[], DataFrame]
) -> DataFrame:
    """Run the steps in order and snapshot ``read_state()`` after each, numbered in ``step``."""
    snapshots = []
    for step_number, step in enumerate(steps, 1):
        step()
        snapshots.append(
            checkpoint(read_state().select(lit(step_number).alias("step"), "*"))
        )
    return union_all(snapshots)


def _read_clean_facts(spark: SparkSession, data_dir: str, bundle: str) -> DataFrame:
    return fact_rows.project_fact(clean_trips(read_bundle(spark, data_dir, bundle)))


def _write_clean_bundle(spark: SparkSession, data_dir: str, bundle: str) -> str:
    path = join(_create_staging_dir(spark), f"{bundle}.parquet")
    clean_trips(read_bundle(spark, data_dir, bundle)).drop(SOURCE_MONTH).write.parquet(
        path
    )
    return path
