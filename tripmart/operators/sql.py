"""DuckDB reference SQL for the individual cleaning and modelling steps."""

from tripmart.sql import (
    DROPOFF,
    FILE_MONTH,
    MONTH,
    PICKUP,
    RULES,
    as_yellow,
    borough,
    clean,
    facts_of,
    unchanged,
    without_nan,
    yellow_columns,
    zero_filled,
    zone_name,
)

NORMALIZE_COLUMNS = f"SELECT source_file, {yellow_columns()} FROM yellow_trips"

FILL_SURCHARGES = f"""
WITH padded AS (SELECT *, 0.0 AS cbd_congestion_fee FROM yellow_trips_old)
SELECT * EXCLUDE (cbd_congestion_fee)
FROM (SELECT source_file, {yellow_columns(fees=zero_filled)} FROM padded)
"""

DROP_MISSING_REQUIRED = f"{NORMALIZE_COLUMNS} WHERE {RULES['missing_required']}"

FILTER_POSITIVE_DISTANCE = f"{NORMALIZE_COLUMNS} WHERE {RULES['distance']}"

FILTER_POSITIVE_FARE = f"{NORMALIZE_COLUMNS} WHERE {RULES['fare']}"

FILTER_POSITIVE_TOTAL = f"{NORMALIZE_COLUMNS} WHERE {RULES['total']}"

FILTER_DURATION = f"{NORMALIZE_COLUMNS} WHERE {RULES['duration']}"

FILTER_SOURCE_MONTH = f"""
SELECT *, {FILE_MONTH} AS source_month FROM ({NORMALIZE_COLUMNS}) WHERE {RULES["month"]}
"""

CLEAN_TRIPS = f"""
SELECT source_file, vendorid AS vendorid, {PICKUP}, {DROPOFF}, store_and_fwd_flag,
       {unchanged("ratecodeid", "pulocationid", "dolocationid", "passenger_count")},
       {without_nan("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount")},
       {without_nan("tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount")},
       payment_type, trip_type, {zero_filled("congestion_surcharge", "cbd_congestion_fee")},
       {FILE_MONTH} AS source_month
FROM {clean(as_yellow("green_trips"))}
"""

PROJECT_FACT = f"SELECT *, {MONTH} AS pickup_month FROM {facts_of('yellow_trips_old')}"

SELECT_MONTHS = f"""
SELECT *, {MONTH} AS pickup_month FROM warehouse_trips
WHERE {MONTH} IN ('2019-06', '2023-02', '2024-01', '2024-05')
"""

JOIN_PICKUP_ZONE = f"""
SELECT *, zone_name || ' (' || pulocationid || ')' AS zone_label
FROM (SELECT *, {zone_name("pulocationid")} AS zone_name, {borough("pulocationid")} AS borough
      FROM warehouse_trips)
"""

PREVIEW = f"SELECT * FROM warehouse_trips ORDER BY {PICKUP}, COLUMNS(*) LIMIT 5"
