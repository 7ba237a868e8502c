"""Synthetic test datasets: one with many edge cases and one with empty tables.

Values are sampled from short lists so that ties, duplicates and boundary values occur frequently.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa

from tests.builders import (
    FACT_ARROW_SCHEMA,
    NAN,
    NEW_YELLOW_ARROW_SCHEMA,
    OLD_YELLOW_ARROW_SCHEMA,
    ZONE_ARROW_SCHEMA,
    to_datetime,
    with_source_file_field,
    make_trip,
    write_parquet_file,
)
from tripmart.schema import DROPOFF, PICKUP


def _build_green_schema(
    yellow_schema: pa.Schema, ehail_fee_type: pa.DataType, code_type: pa.DataType
) -> pa.Schema:
    shared_fields = [
        (field.name.replace("tpep_", "lpep_"), field.type)
        for field in yellow_schema
        if field.name.lower() not in ("airport_fee", "payment_type")
    ]
    types = dict(
        shared_fields,
        ehail_fee=ehail_fee_type,
        payment_type=code_type,
        trip_type=code_type,
    )
    column_order = """VendorID lpep_pickup_datetime lpep_dropoff_datetime store_and_fwd_flag RatecodeID
        PULocationID DOLocationID passenger_count trip_distance fare_amount extra mta_tax tip_amount
        tolls_amount ehail_fee improvement_surcharge total_amount payment_type trip_type
        congestion_surcharge cbd_congestion_fee"""
    return pa.schema(
        (name, types[name]) for name in column_order.split() if name in types
    )


TABLE_SCHEMAS = {
    "yellow_trips": with_source_file_field(NEW_YELLOW_ARROW_SCHEMA),
    "yellow_trips_resent": with_source_file_field(NEW_YELLOW_ARROW_SCHEMA),
    "yellow_trips_old": with_source_file_field(OLD_YELLOW_ARROW_SCHEMA),
    "green_trips": with_source_file_field(
        _build_green_schema(NEW_YELLOW_ARROW_SCHEMA, pa.float64(), pa.int64())
    ),
    "green_trips_old": with_source_file_field(
        _build_green_schema(OLD_YELLOW_ARROW_SCHEMA, pa.int32(), pa.float64())
    ),
    "warehouse_trips": FACT_ARROW_SCHEMA,
    "zone_lookup": ZONE_ARROW_SCHEMA,
}

ZONES = [
    (1, "North", 'Quay, "Old" Café', "Inner"),
    (2, "North", "Twin", "n/a"),
    (3, "north ", "Twin", ""),
    (4, "N/A", "Back\\slash\\", None),
    (5, None, "Two\nLines", "Outer"),
    (6, "South", "NULL", "Outer"),
    (7, "South", " N/A", "Outer"),
    (8, "", None, "#N/A N/A"),
    (9, "Île", "港" * 300, "Outer"),
    (40, "Unvisited", "Nan", "Outer"),
]

_COLUMN_VALUE_CHOICES = {
    "vendorid": [1, 2, 2, 2, 7],
    "passenger_count": [0, 1, 1, 2],
    "trip_distance": [0.01, 0.5, 1.0, 1.0, 2.5, 7.25, 100.0, 150_000.0, 0.0, -1.0],
    "ratecodeid": [1, 1, 1, 2, 6, 99],
    "store_and_fwd_flag": ["N", "N", "Y", "y", " N", ""],
    "pulocationid": [1] * 6 + list(range(2, 14)) + [-5],
    "dolocationid": [1, 1, 1, 2, 2, 3, 6, 9, 12, 77],
    "payment_type": [0, 1, 1, 1, 2, 4, 5],
    "fare_amount": [3.0, 8.0, 8.0, 12.45, 52.1, 70.0, 0.0, -8.0],
    "extra": [0.0, -0.0, 0.5],
    "tip_amount": [0.0, -0.0, 2.0, 2.0, -1.0],
    "total_amount": [10.0, 10.0, 10.5, 0.01, 19.99, 64.35, 0.0, -10.0],
    "congestion_surcharge": [0.0, 2.5],
    "airport_fee": [0.0, 1.75],
    "cbd_congestion_fee": [0.0, 0.75],
    "trip_type": [1, 2],
}
_DURATION_SECONDS = [
    60,
    61,
    300,
    600,
    600,
    601,
    1800,
    3600,
    36_000,
    59,
    36_001,
    0,
    -300,
    400_000,
]
_PICKUP_OFFSET_SECONDS = [
    0,
    0,
    1,
    599,
    600,
    601,
    1200,
    3599,
    3600,
    7200,
    21_599,
    21_600,
    -1,
    -600,
    -36_000,
]

# Covers day, month and year boundaries, a leap day, and hours skipped or repeated by DST changes.
_FACT_BASE_TIMESTAMPS = """2023-01-01T00:00 2023-02-01T00:00 2023-02-08T12:00 2023-02-15T12:00
    2023-03-12T02:00 2023-11-05T01:00 2024-01-01T00:00 2024-01-31T12:00 2024-02-29T23:50
    2024-03-10T01:50 2024-05-07T00:00 2024-05-14T08:00 2024-05-21T08:00 2024-05-28T08:00
    2024-06-04T08:00 2024-06-11T08:00 2024-07-01T00:00 2024-12-04T00:00 2025-01-01T00:00"""


def _make_edge_case_trip(
    rng: random.Random, base_timestamp: str, missing_values: list
) -> dict:
    pickup = to_datetime(base_timestamp) + timedelta(
        seconds=rng.choice(_PICKUP_OFFSET_SECONDS)
    )
    row = make_trip(
        pickup,
        rng.choice(_DURATION_SECONDS),
        **{k: rng.choice(v) for k, v in _COLUMN_VALUE_CHOICES.items()},
    )
    for name, value in row.items():
        if rng.random() < 0.04:
            row[name] = rng.choice(missing_values) if isinstance(value, float) else None
    return row | {
        "ratecode_id": row["ratecodeid"],
        "payment_type_id": row["payment_type"],
    }


def _add_duplicates_and_reversals(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Append exact duplicates and reversals (negated totals), sampled with replacement."""
    candidates = rows[: len(rows) // 5]
    billed_rows = [
        row for row in rng.choices(candidates, k=len(candidates)) if row["total_amount"]
    ]
    reversals = [row | {"total_amount": -row["total_amount"]} for row in billed_rows]
    return rows + rng.choices(candidates, k=len(candidates)) + reversals


def _make_file_rows(
    rng: random.Random, name: str, month: str, size: int = 60, **overrides
) -> list[dict]:
    base_timestamps = [f"{month}-01T00:00", f"{month}-09T02:00", f"{month}-28T23:50"]
    base_timestamps += [rng.choice(base_timestamps)] * 4 + ["2025-07-31T23:00"]
    rows = [
        _make_edge_case_trip(rng, rng.choice(base_timestamps), [None, NAN])
        for _ in range(size)
    ]
    for row in rows:
        for column in (PICKUP, DROPOFF):
            if row[column] and rng.random() < 0.2:
                row[column] += timedelta(microseconds=rng.choice([1, 500_000, 999_999]))
    return [
        row | overrides | {"source_file": name}
        for row in _add_duplicates_and_reversals(rng, rows)
    ]


def _make_monthly_rows(
    rng: random.Random, fleet: str, *months: str, **overrides
) -> list[dict]:
    rows_per_file = (
        _make_file_rows(rng, f"{fleet}_tripdata_{month}.parquet", month, **overrides)
        for month in months
    )
    return [row for file_rows in rows_per_file for row in file_rows]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    yellow_rows = [
        *_make_monthly_rows(
            rng, "yellow", "2025-01", "2025-03", "2025-06", "2025-07", "2024-12"
        ),
        *_make_monthly_rows(rng, "yellow", "2025-02", passenger_count=None),
        *_make_file_rows(rng, "copy [2] of 100%+ {yellow}_2025-03.parquet", "2025-03"),
        *_make_file_rows(rng, "yellow_tripdata_2025-07 (1).parquet", "2025-07"),
        *_make_file_rows(rng, "yellow_tripdata_2025-13.parquet", "2025-01", 10),
        *_make_file_rows(rng, "YELLOW_TRIPDATA_2025-08.PARQUET", "2025-08", 10),
    ]
    march_rows = [
        row
        for row in yellow_rows
        if row["source_file"] == "yellow_tripdata_2025-03.parquet"
    ]
    fact_rows = [
        _make_edge_case_trip(rng, timestamp, [None])
        for timestamp in _FACT_BASE_TIMESTAMPS.split()
        for _ in range(70)
    ]
    return {
        "yellow_trips": yellow_rows,
        "yellow_trips_resent": [
            *march_rows[10:],
            *(row | {"extra": None} for row in march_rows[:20]),
            *(row | {"extra": NAN} for row in march_rows[:20]),
            *_make_monthly_rows(rng, "yellow", "2025-12"),
            *_make_monthly_rows(rng, "yellow", "2025-06", fare_amount=NAN),
        ],
        "yellow_trips_old": [
            *_make_monthly_rows(rng, "yellow", "2022-03"),
            *_make_monthly_rows(
                rng, "yellow", "2022-04", passenger_count=1.9, ratecodeid=NAN
            ),
            *_make_monthly_rows(rng, "yellow", "2022-05", passenger_count=NAN),
        ],
        "green_trips": _make_monthly_rows(
            rng, "green", "2025-03", "2025-04", ehail_fee=NAN
        ),
        "green_trips_old": _make_monthly_rows(rng, "green", "2022-03", "2021-12"),
        "warehouse_trips": _add_duplicates_and_reversals(
            rng, rng.sample(fact_rows, len(fact_rows))
        ),
        "zone_lookup": [
            dict(zip(map(str.lower, ZONE_ARROW_SCHEMA.names), zone, strict=True))
            for zone in ZONES
        ],
    }


def write_edge_case_dataset(output_dir: Path) -> str:
    for name, rows in make_edge_case_tables().items():
        write_parquet_file(output_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(output_dir)


def write_empty_dataset(output_dir: Path) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(output_dir / f"{name}.parquet", [], schema)
    return str(output_dir)
