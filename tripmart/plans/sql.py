"""DuckDB reference SQL for the load and maintenance queries."""

from tripmart.sql import (
    DATE,
    FILE_MONTH,
    IS_CLEAN,
    MONTH,
    PICKUP,
    REVENUE,
    RULES,
    with_resent_months,
    clean,
    count_where,
    facts_of,
    top_zones,
    total,
    without_nan,
    yellow_columns,
    zero_filled,
)

_IS_CLEAN_FOR_JULY = " AND ".join((RULES | {"month": f"{MONTH} = '2025-07'"}).values())

CLEAN_MONTHLY_FILES = f"""
SELECT {FILE_MONTH} AS source_month, {yellow_columns(without_nan, zero_filled)}
FROM {clean("yellow_trips")}
"""

CLEAN_WITH_EXPLICIT_MONTH = f"""
SELECT source_file, count(*) AS rows_in, count(kept) AS rows_kept,
       min(kept) AS first_pickup, max(kept) AS last_pickup
FROM (SELECT source_file, CASE WHEN {_IS_CLEAN_FOR_JULY} THEN {PICKUP} END AS kept FROM yellow_trips)
GROUP BY ALL
"""

BACKFILL_YEAR = f"""
WITH months AS (SELECT printf('2025-%02d', number) AS month FROM range(1, 13) numbers(number))
SELECT month, CASE WHEN count(source_file) > 0 THEN 'loaded' ELSE 'skipped' END AS status,
       count(source_file) AS rows_in, {count_where(IS_CLEAN)} AS rows_loaded,
       {total(f"CASE WHEN {IS_CLEAN} THEN total_amount END")} AS revenue
FROM months LEFT JOIN yellow_trips ON source_file = 'yellow_tripdata_' || month || '.parquet'
GROUP BY month
"""

BACKFILL_BOTH_LAYOUTS = f"""
SELECT * FROM {facts_of("yellow_trips_old")} UNION ALL SELECT * FROM {facts_of("yellow_trips")}
"""

LOAD_STAR_SCHEMA = f"SELECT * FROM {facts_of('yellow_trips')}"

LOAD_FACT_TO_DATABASE = f"SELECT * FROM {facts_of('yellow_trips_resent')}"

IMPORT_DATABASE_WAREHOUSE = f"SELECT *, {MONTH} AS pickup_month FROM warehouse_trips"

ENSURE_DATABASE_INDEXES = f"""
WITH added AS {facts_of("yellow_trips_resent")},
     facts AS (SELECT 1 AS since, * FROM warehouse_trips
               UNION ALL SELECT 1, * FROM added UNION ALL SELECT 2, * FROM added),
     counts AS (
         SELECT step, count(payment_type_id) AS payment_type_id, count(ratecode_id) AS ratecode_id,
                count({PICKUP}) AS {PICKUP}, count(pulocationid) AS pulocationid
         FROM (VALUES (1), (2), (3)) steps(step) LEFT JOIN facts ON since <= step GROUP BY step),
     names(column_name, name) AS (VALUES
         ('payment_type_id', 'idx_payment_type'), ('ratecode_id', 'idx_ratecode'),
         ('{PICKUP}', 'idx_pickup_time'), ('pulocationid', 'idx_pickup_location'))
SELECT step, column_name, CAST(step > 1 AS INT) AS n_indexes,
       CASE WHEN step > 1 THEN name END AS index_name, n_values
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE step) INTO NAME column_name VALUE n_values)
JOIN names USING (column_name)
"""

DATABASE_DELETE_YEAR_AND_RESET = f"""
WITH steps(step, deleted) AS (VALUES (1, [2025]), (2, [2025, 2023])),
     standing AS (
         SELECT step, 'fact_trips' AS table_name, true AS present, count(year) AS n_rows,
                {REVENUE} AS revenue
         FROM steps LEFT JOIN (SELECT *, coalesce(year({PICKUP}), 0) AS year FROM warehouse_trips)
              ON NOT list_contains(deleted, year)
         GROUP BY step
         UNION ALL SELECT step, unnest(['dim_payment_type', 'dim_ratecode']), true, 6, NULL
         FROM steps
         UNION ALL SELECT step, 'dim_taxi_zone', true, (SELECT count(*) FROM zone_lookup), NULL
         FROM steps)
SELECT * FROM standing UNION ALL SELECT step + 2, table_name, false, NULL, NULL FROM standing
"""

APPEND_TO_FACT = f"""
WITH added AS {facts_of("yellow_trips_resent")},
     once AS (SELECT * FROM warehouse_trips UNION ALL SELECT * FROM added),
     twice AS (SELECT * FROM once UNION ALL SELECT * FROM added)
SELECT load_number, {MONTH} AS month, count(*) AS trips, {REVENUE} AS revenue
FROM (SELECT 1 AS load_number, * FROM once UNION ALL SELECT 2, * FROM twice) GROUP BY ALL
"""

LOAD_CODE_DIMENSIONS = """
WITH codes(code, payment, rate) AS (VALUES
    (1, 'Credit card', 'Standard rate'), (2, 'Cash', 'JFK'), (3, 'No charge', 'Newark'),
    (4, 'Dispute', 'Nassau/Westchester'), (5, 'Unknown', 'Negotiated fare'),
    (6, 'Voided trip', 'Group ride'))
SELECT 'payment_type' AS dimension, CAST(code AS BIGINT) AS code, payment AS description,
       (SELECT count(*) FROM warehouse_trips WHERE payment_type_id = code) AS trips
FROM codes
UNION ALL
SELECT 'ratecode', code, rate, (SELECT count(*) FROM warehouse_trips WHERE ratecode_id = code)
FROM codes
"""

RAW_FILES_TO_DASHBOARD = top_zones(clean("yellow_trips"))

RELOAD_RESENT_MONTHS = f"""
WITH earlier AS (SELECT {MONTH} AS month, count(*) AS n FROM {clean("yellow_trips")} GROUP BY ALL),
     later AS (SELECT {MONTH} AS month, count(*) AS n, {REVENUE} AS revenue
               FROM {with_resent_months(clean)} GROUP BY ALL)
SELECT month, month IN (SELECT coalesce({FILE_MONTH}, '') FROM yellow_trips_resent) AS resent,
       coalesce(earlier.n, 0) AS trips_before, coalesce(later.n, 0) AS trips_after,
       coalesce(revenue, 0) AS revenue_after
FROM earlier FULL JOIN later USING (month)
"""

DELETE_YEAR = f"""
SELECT {MONTH} AS month, count(*) AS trips_before,
       {count_where(f"year({PICKUP}) IS DISTINCT FROM 2025")} AS trips_after
FROM (SELECT * FROM warehouse_trips UNION ALL SELECT * FROM {facts_of("yellow_trips")})
GROUP BY ALL
"""

RESET_WAREHOUSE = """
SELECT 'fact_trips' AS table_name, count(*) AS rows_before, false AS exists_after
FROM warehouse_trips
UNION ALL SELECT 'dim_taxi_zone', count(*), false FROM zone_lookup
UNION ALL SELECT 'dim_payment_type', 6, false
UNION ALL SELECT 'dim_ratecode', 6, false
"""

REMOVE_REPEATED_FACTS = f"""
WITH months AS (
    SELECT {MONTH} AS month, count(*) AS facts, count(*) FILTER (copies > 1) AS repeated
    FROM (SELECT *, count(*) AS copies FROM warehouse_trips GROUP BY ALL)
    WHERE {PICKUP} IS NOT NULL GROUP BY ALL
), usual AS (
    SELECT least(greatest(min(rate), 0.004), 0.05) AS rate
    FROM (SELECT repeated / facts AS rate FROM months
          QUALIFY 4 * sum(facts) OVER (ORDER BY repeated / facts) >= sum(facts) OVER ())
), doubled AS (
    SELECT month FROM months, usual WHERE repeated > 2 * rate * facts + 5 * sqrt(rate * facts) + 1
)
SELECT {MONTH} AS month, count(*) AS trips, {REVENUE} AS revenue
FROM (SELECT DISTINCT * FROM warehouse_trips SEMI JOIN doubled ON {MONTH} = doubled.month
      UNION ALL SELECT * FROM warehouse_trips ANTI JOIN doubled ON {MONTH} = doubled.month)
GROUP BY ALL
"""

CLUSTER_FACT = " UNION ALL ".join(
    f"""SELECT '{lookup_name}' AS lookup, CAST({key} AS VARCHAR) AS value, count(*) AS trips,
               {REVENUE} AS revenue
        FROM warehouse_trips GROUP BY {key}"""
    for lookup_name, key in {
        "pickup_date": DATE,
        "pickup_zone": "pulocationid",
        "payment_type": "payment_type_id",
        "rate_code": "ratecode_id",
    }.items()
)
