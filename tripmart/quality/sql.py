"""DuckDB reference SQL defining the expected results of the data quality queries."""

from tripmart.sql import (
    DATE,
    DROPOFF,
    FILE_MONTH,
    IS_CLEAN,
    MONTH,
    OUTCOME,
    PICKUP,
    RULES,
    DURATION_SECONDS,
    as_yellow,
    clean,
    count_where,
    known,
    total,
    without_nan,
    yellow_columns,
)

_DATASETS = {
    "yellow_trips_old": "yellow_trips_old",
    "yellow_trips": "yellow_trips",
    "green_trips_old": as_yellow("green_trips_old"),
    "green_trips": as_yellow("green_trips"),
}
_FAILED_RULES = " + ".join(
    f"CAST(({rule}) IS NOT TRUE AS INT)" for rule in RULES.values()
)
_IS_CLEAN_IGNORING_MONTH = " AND ".join(
    rule for name, rule in RULES.items() if name != "month"
)
_CHARGES = (
    "fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge "
    "congestion_surcharge airport_fee cbd_congestion_fee"
)
_TOTAL_DISCREPANCY = " - ".join(
    ["total_amount", *(f"coalesce({known(c)}, 0)" for c in _CHARGES.split())]
)


def _table_columns(table: str) -> str:
    return f"""(
        SELECT column_name,
               CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                                WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                                ELSE lower(column_type) END AS kind
        FROM (DESCRIBE {table}) WHERE column_name <> 'source_file')"""


def _column_count(table: str) -> str:
    return f"(SELECT CAST(count(*) AS INT) FROM {_table_columns(table)})"


DATASET_SHAPE = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS n_rows, {_column_count(name)} AS n_columns FROM {name}"
    for name in _DATASETS
)

EXPLORE_TRIP_FILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, source_file, count(*) AS n_rows, {_column_count(name)} AS n_columns,
               min({PICKUP}) AS first_pickup, max({PICKUP}) AS last_pickup
        FROM {relation} GROUP BY source_file"""
    for name, relation in _DATASETS.items()
)

PREVIEW_TRIP_FILES = " UNION ALL ".join(f"""SELECT '{name}' AS dataset, source_file,
               CAST(row_number() OVER (
                   PARTITION BY source_file
                   ORDER BY pickup, dropoff, pulocationid, trip_distance, total_amount
               ) AS INT) AS position,
               pickup, dropoff, pulocationid, trip_distance, total_amount
        FROM (SELECT source_file, {PICKUP} AS pickup, {DROPOFF} AS dropoff,
                     pulocationid AS pulocationid, {without_nan("trip_distance", "total_amount")}
              FROM {relation})
        QUALIFY position <= 5""" for name, relation in _DATASETS.items())

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, column_name, (SELECT count(*) FROM {name}) AS n_rows,
               (SELECT count(*) FROM {name}) - count(cell) AS n_null,
               {count_where("isnan(number)")} AS n_nan,
               count(DISTINCT CASE WHEN number = 0 THEN '0'
                                   WHEN isnan(number) IS NOT TRUE THEN cell END) AS n_distinct,
               min({known("number")}) AS min_value, max({known("number")}) AS max_value
        FROM (SELECT column_name, cell,
                     CASE WHEN kind IN ('int', 'bigint', 'double')
                          THEN CAST(cell AS DOUBLE) END AS number
              FROM {_table_columns(name)}
              LEFT JOIN (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {name})
                         ON COLUMNS(*) INTO NAME column_name VALUE cell) USING (column_name))
        GROUP BY column_name"""
    for name in _DATASETS
)

SCHEMA_DRIFT_REPORT = " UNION ALL ".join(
    f"""SELECT '{fleet}' AS fleet, column_name,
               CASE WHEN newer.kind IS NULL THEN 'left_only'
                    WHEN older.kind IS NULL THEN 'right_only' ELSE 'both' END AS presence,
               older.kind AS left_type, newer.kind AS right_type
        FROM {_table_columns(f"{fleet}_trips_old")} older
        FULL JOIN {_table_columns(f"{fleet}_trips")} newer USING (column_name)"""
    for fleet in ("yellow", "green")
)

VALUE_DRIFT_BETWEEN_YEARS = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, avg(older) AS old_mean, avg(newer) AS new_mean,
               max(abs(gap)) AS ks_distance
        FROM (SELECT older, newer,
                     count(older) OVER so_far / nullif(count(older) OVER (), 0)
                     - count(newer) OVER so_far / nullif(count(newer) OVER (), 0) AS gap
              FROM (SELECT {expr} AS older, NULL AS newer FROM {clean("yellow_trips_old")}
                    UNION ALL SELECT NULL, {expr} FROM {clean("yellow_trips")})
              WINDOW so_far AS (ORDER BY coalesce(older, newer)))"""
    for measure, expr in {
        "trip_distance": "trip_distance",
        "fare_amount": "fare_amount",
        "total_amount": "total_amount",
        "trip_seconds": DURATION_SECONDS,
    }.items()
)

RESENT_FILE_DIFF = f"""
WITH earlier AS (SELECT source_file, {yellow_columns(without_nan, without_nan)} FROM yellow_trips),
     later AS (SELECT source_file, {yellow_columns(without_nan, without_nan)}
               FROM yellow_trips_resent),
     changes AS (
         SELECT 0 AS sign, * FROM (FROM earlier INTERSECT ALL FROM later)
         UNION ALL SELECT -1, * FROM (FROM earlier EXCEPT ALL FROM later)
         UNION ALL SELECT 1, * FROM (FROM later EXCEPT ALL FROM earlier))
SELECT source_file, {count_where("sign = 0")} AS rows_unchanged,
       {count_where("sign < 0")} AS rows_removed, {count_where("sign > 0")} AS rows_added,
       {total("sign * total_amount")} AS revenue_change
FROM changes WHERE source_file IN (SELECT source_file FROM later) GROUP BY ALL
"""

ROW_COUNT_AUDIT = f"""
SELECT {FILE_MONTH} AS source_month, count(*) AS rows_in, {count_where(IS_CLEAN)} AS rows_kept,
       rows_kept / rows_in AS kept_share
FROM (SELECT * FROM yellow_trips_old UNION ALL BY NAME SELECT * FROM yellow_trips)
GROUP BY source_month
"""

REJECTED_ROWS_BY_RULE = " UNION ALL ".join(f"""SELECT source_file, '{name}' AS rule,
               {count_where(f"{OUTCOME} = '{name}'")} AS rows_dropped,
               {count_where(f"({rule}) IS NOT TRUE")} AS rows_failing,
               {count_where(f"({rule}) IS NOT TRUE AND {_FAILED_RULES} = 1")} AS rows_failing_only
        FROM yellow_trips GROUP BY source_file""" for name, rule in RULES.items())

MISFILED_TRIPS = f"""
SELECT {FILE_MONTH} AS source_month, {MONTH} AS pickup_month,
       CAST(date_diff('month', {DATE}, CAST({FILE_MONTH} || '-01' AS DATE)) AS INT) AS months_late,
       count(*) AS trips, {count_where(_IS_CLEAN_IGNORING_MONTH)} AS otherwise_clean
FROM yellow_trips WHERE {FILE_MONTH} <> {MONTH} GROUP BY ALL
"""

TOTAL_RECONCILIATION = f"""
SELECT source_file, vendorid AS vendorid, count(*) AS trips, {count_where("gap > 0")} AS overbilled,
       {count_where("gap < 0")} AS underbilled, {total("gap")} AS net_gap
FROM (SELECT *, round({_TOTAL_DISCREPANCY}, 2) AS gap FROM yellow_trips WHERE NOT isnan(total_amount))
GROUP BY ALL
"""

REVERSED_TRIP_REVENUE = f"""
WITH kept AS (SELECT vendorid, {PICKUP}, {DROPOFF}, pulocationid, dolocationid, total_amount
              FROM {clean("yellow_trips")}),
     cancelled AS (
         FROM kept INTERSECT ALL
         SELECT vendorid, {PICKUP}, {DROPOFF}, pulocationid, dolocationid, -total_amount
         FROM yellow_trips WHERE total_amount < 0)
SELECT {MONTH} AS month, count(*) - count(lost) AS trips, count(lost) AS reversed_trips,
       {total("lost")} AS reversed_revenue
FROM (SELECT {PICKUP}, total_amount AS lost FROM cancelled
      UNION ALL SELECT {PICKUP}, NULL FROM kept)
GROUP BY ALL
"""

REPEATED_FACTS = f"""
SELECT {DATE} AS date, CAST(sum(copies) AS BIGINT) AS stored_rows,
       CAST(sum(copies - 1) AS BIGINT) AS surplus_rows, max(copies) AS max_copies,
       {total("(copies - 1) * total_amount")} AS surplus_revenue
FROM (SELECT *, count(*) AS copies FROM warehouse_trips GROUP BY ALL) GROUP BY ALL
"""

ORPHAN_CODES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS code, count(*) AS trips,
               min({DATE}) AS first_seen, max({DATE}) AS last_seen
        FROM warehouse_trips WHERE ({column} IN ({valid_codes})) IS NOT TRUE GROUP BY {column}"""
    for column, valid_codes in {
        "payment_type_id": "1, 2, 3, 4, 5, 6",
        "ratecode_id": "1, 2, 3, 4, 5, 6",
        "pulocationid": "SELECT LocationID FROM zone_lookup",
        "dolocationid": "SELECT LocationID FROM zone_lookup",
    }.items()
)

VENDOR_REPORTING_GAPS = f"""
SELECT *, date_diff('second', gap_start, gap_end) / 3600 AS gap_hours
FROM (SELECT vendorid, lag({PICKUP}) OVER (PARTITION BY vendorid ORDER BY {PICKUP}) AS gap_start,
             {PICKUP} AS gap_end
      FROM warehouse_trips WHERE vendorid IS NOT NULL AND {PICKUP} IS NOT NULL)
WHERE gap_hours >= 6
"""
