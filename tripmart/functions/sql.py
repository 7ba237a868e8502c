"""DuckDB SQL equivalents of the per-trip queries."""

from tripmart.sql import (
    DATE,
    DROPOFF,
    FILE_MONTH,
    HOUR,
    INCIDENT,
    MONTH,
    PICKUP,
    DURATION_SECONDS,
    count_where,
)

TRIP_MEASURES = f"""
SELECT {PICKUP}, pulocationid, CAST(year({PICKUP}) AS INT) AS pickup_year, {MONTH} AS pickup_month,
       {DATE} AS pickup_date, {HOUR} AS pickup_hour, {DURATION_SECONDS} / 60 AS trip_minutes,
       total_amount / nullif(trip_distance, 0) AS cost_per_mile, {INCIDENT} AS incident
FROM warehouse_trips
"""

MONTH_FROM_PATH = f"""
SELECT source_file, count(*) AS n_rows, {FILE_MONTH} AS source_month FROM yellow_trips GROUP BY ALL
"""

MONTH_BOUNDS = f"""
WITH filed AS (
    SELECT {PICKUP}, {FILE_MONTH} AS source_month,
           CAST(source_month || '-01' AS TIMESTAMP) AS month_start,
           month_start + INTERVAL 1 MONTH AS next_month_start
    FROM yellow_trips)
SELECT source_month, month_start, next_month_start,
       {count_where(f"{PICKUP} < month_start")} AS too_early,
       {count_where(f"{PICKUP} >= next_month_start")} AS too_late
FROM filed GROUP BY ALL
"""

TRUNCATE_TO_SECOND = f"""
SELECT {PICKUP}, {DROPOFF}, date_trunc('second', {PICKUP}) AS stored_pickup,
       date_trunc('second', {DROPOFF}) AS stored_dropoff
FROM yellow_trips
"""
