"""Readers for the data folder, the input to the predefined queries.

A data folder holds one Parquet table per name. The raw tables are bundles: they combine many
monthly files and record each row's file name in ``source_file``.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.dimensions import dim_taxi_zone
from tripmart.schema import FACT_SCHEMA
from tripmart.sources.trip_files import scan_trips
from tripmart.storage import join

YELLOW = "yellow_trips"
YELLOW_OLD = "yellow_trips_old"
YELLOW_RESENT = "yellow_trips_resent"
GREEN = "green_trips"
GREEN_OLD = "green_trips_old"
FACTS = "warehouse_trips"
ZONE_LOOKUP = "zone_lookup"

# Bundle names for each fleet, as (legacy schema, current schema).
FLEETS = {"yellow": (YELLOW_OLD, YELLOW), "green": (GREEN_OLD, GREEN)}

_ZONE_LOOKUP_SCHEMA = (
    "LocationID bigint, Borough string, Zone string, service_zone string"
)


def table_path(data_dir: str, name: str) -> str:
    return join(data_dir, f"{name}.parquet")


def read_bundle(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a bundle of raw trips, including its ``source_file`` column."""
    return scan_trips(spark, table_path(data_dir, name))


def read_fleet_bundles(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the bundles for both fleets and schema versions, keyed by table name."""
    return {
        name: read_bundle(spark, data_dir, name)
        for names in FLEETS.values()
        for name in names
    }


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table populated by previous loads."""
    return scan_trips(spark, table_path(data_dir, FACTS), FACT_SCHEMA)


def read_raw_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup without transformation."""
    return spark.read.schema(_ZONE_LOOKUP_SCHEMA).parquet(
        table_path(data_dir, ZONE_LOOKUP)
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup and conform it to the zone dimension schema."""
    return dim_taxi_zone(read_raw_zone_lookup(spark, data_dir))
