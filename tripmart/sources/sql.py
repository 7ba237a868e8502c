"""DuckDB reference SQL for the read and export queries."""

from tripmart.sql import (
    DROPOFF,
    FILE_MONTH,
    PICKUP,
    unchanged,
    without_nan,
    yellow_columns,
)

SCAN_TRIPS = "SELECT * FROM yellow_trips"

SCAN_YEAR = f"""
SELECT {FILE_MONTH} AS source_month, vendorid AS vendorid,
       lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, {without_nan("ratecodeid")},
       {unchanged("pulocationid", "dolocationid")},
       {without_nan("passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax")},
       {without_nan("tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge")},
       {without_nan("total_amount", "payment_type", "trip_type", "congestion_surcharge")}
FROM green_trips_old
WHERE source_file = 'green_tripdata_' || source_month || '.parquet' AND source_month LIKE '2022-%'
"""

UNION_MONTHS = f"""
SELECT {FILE_MONTH} AS source_month, {yellow_columns(without_nan, without_nan)}
FROM (SELECT * FROM yellow_trips_old UNION ALL BY NAME SELECT * FROM yellow_trips)
WHERE source_file = 'yellow_tripdata_' || source_month || '.parquet'
  AND left(source_month, 4) IN ('2022', '2025')
"""

EXPORT_FACT_CSV = f"""
SELECT * REPLACE (strftime({PICKUP}, '%Y-%m-%d %H:%M:%S') AS {PICKUP},
                  strftime({DROPOFF}, '%Y-%m-%d %H:%M:%S') AS {DROPOFF})
FROM warehouse_trips
"""
