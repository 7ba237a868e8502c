"""Builders for test trips, files and tables. Tests override only the values they care about."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart.schema import DROPOFF, FACT_SCHEMA, PICKUP, YELLOW_FILE_SCHEMA

NAN = float("nan")

FACT_ARROW_SCHEMA = to_arrow_schema(FACT_SCHEMA)
NEW_YELLOW_ARROW_SCHEMA = to_arrow_schema(YELLOW_FILE_SCHEMA)
OLD_YELLOW_ARROW_SCHEMA = pa.schema(
    (
        field.name.replace("Airport_fee", "airport_fee"),
        pa.float64() if field.name in ("passenger_count", "RatecodeID") else field.type,
    )
    for field in NEW_YELLOW_ARROW_SCHEMA
    if field.name != "cbd_congestion_fee"
)
GREEN_ARROW_SCHEMA = pa.schema(
    f.with_name(f.name.replace("tpep_", "lpep_")) for f in NEW_YELLOW_ARROW_SCHEMA
)
ZONE_ARROW_SCHEMA = pa.schema(
    {
        "LocationID": pa.int64(),
        "Borough": "string",
        "Zone": "string",
        "service_zone": "string",
    }
)


def to_datetime(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def make_trip(pickup="2025-01-15 08:00", seconds: float | None = 600, **values) -> dict:
    """Build a trip that is valid by default, keyed by lowercase raw and fact column names."""
    pickup_time = to_datetime(pickup)
    return {
        "source_file": f"yellow_tripdata_{pickup_time or to_datetime('2025-01-01'):%Y-%m}.parquet",
        "vendorid": 1,
        PICKUP: pickup_time,
        DROPOFF: (
            None
            if None in (pickup_time, seconds)
            else pickup_time + timedelta(seconds=seconds)
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "ratecode_id": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "payment_type_id": 1,
        "fare_amount": 8.0,
        "extra": 0.0,
        "mta_tax": 0.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.0,
        "total_amount": 10.0,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "cbd_congestion_fee": 0.0,
    } | values


def with_source_file_field(layout: pa.Schema) -> pa.Schema:
    return layout.insert(0, pa.field("source_file", pa.string()))


def make_arrow_table(rows: list[dict], layout: pa.Schema) -> pa.Table:
    """Build a table with the given schema from rows keyed by lowercase yellow taxi column names."""
    row_keys = {name: name.lower().replace("lpep_", "tpep_") for name in layout.names}
    return pa.table(
        {name: [row.get(key) for row in rows] for name, key in row_keys.items()}, layout
    )


def make_facts_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, FACT_ARROW_SCHEMA), FACT_SCHEMA)


def make_raw_trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    schema = f"source_file string, {YELLOW_FILE_SCHEMA.toDDL()}"
    return spark.createDataFrame(
        make_arrow_table(rows, with_source_file_field(NEW_YELLOW_ARROW_SCHEMA)), schema
    )


def write_parquet_file(
    path: Path, rows: list[dict], layout: pa.Schema = NEW_YELLOW_ARROW_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, layout), path)
    return str(path)


def write_month_file(
    directory: Path,
    month: str,
    trips: int = 1,
    layout=NEW_YELLOW_ARROW_SCHEMA,
    **values,
) -> str:
    """Write a monthly file under its published name, with valid trips plus one invalid trip."""
    valid_trips = [
        make_trip(f"{month}-{1 + day:02d} 08:00", **values) for day in range(trips)
    ]
    rows = [*valid_trips, make_trip(f"{month}-01 09:00", trip_distance=0.0)]
    return write_parquet_file(
        directory / f"yellow_tripdata_{month}.parquet", rows, layout
    )


def corrupt_data_pages(path: str) -> None:
    """Overwrite a Parquet file's data pages with invalid bytes, leaving its footer readable."""
    content = Path(path).read_bytes()
    footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    Path(path).write_bytes(
        content[:4] + b"\xff" * (footer_start - 4) + content[footer_start:]
    )


def write_month_without_pages(directory: Path, month: str) -> str:
    """Write a corrupt monthly file with no data pages and a footer that declares 3,000 rows."""
    rows = [
        make_trip(f"{month}-15 08:00", 600 + n, fare_amount=8 + n / 7)
        for n in range(3000)
    ]
    path = write_parquet_file(directory / f"yellow_tripdata_{month}.parquet", rows)
    content = Path(path).read_bytes()
    Path(path).write_bytes(
        content[:4] + content[-8 - int.from_bytes(content[-8:-4], "little") :]
    )
    return path
