"""Shared fragments for the ``sql`` modules, which define expected query results in DuckDB SQL.

The statements are reference implementations, written for clarity rather than speed, and the tests
compare the Spark code against them. They read views named after the tables in a data directory.
"""

from collections.abc import Callable

from tripmart.functions.zones import MISSING_MARKERS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DATE = f"CAST({PICKUP} AS DATE)"
HOUR = f"CAST(hour({PICKUP}) AS INT)"
MONTH = f"strftime({PICKUP}, '%Y-%m')"
DURATION_SECONDS = f"((epoch_us({DROPOFF}) - epoch_us({PICKUP})) / 1e6)"
IS_PLAUSIBLE_DURATION = f"{DURATION_SECONDS} BETWEEN 60 AND 36000"
FILE_MONTH = (
    r"nullif(regexp_extract(source_file, '(\d{4}-(0[1-9]|1[0-2]))\.parquet', 1), '')"
)
INCIDENT = """CASE
    WHEN payment_type_id = 4 OR fare_amount <= 0 OR (payment_type_id = 1 AND tip_amount = 0) THEN 1
    ELSE 0 END"""


def known(column: str) -> str:
    """Return SQL that converts NaN to null in a numeric column."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def sum_money(amount: str) -> str:
    """Return SQL for the exact sum of an amount, rounded to cents; null if there are no values."""
    return f"CAST(round(sum(CAST({amount} AS DECIMAL(30, 6))), 2) AS DOUBLE)"


def total(amount: str) -> str:
    """Return SQL like ``sum_money``, but defaulting to 0 if there are no values."""
    return f"coalesce({sum_money(amount)}, 0)"


REVENUE = total("total_amount")

RULES = {
    "missing_required": f"{known('passenger_count')} IS NOT NULL AND {PICKUP} IS NOT NULL",
    "distance": f"{known('trip_distance')} > 0",
    "fare": f"{known('fare_amount')} > 0",
    "total": f"{known('total_amount')} > 0",
    "duration": IS_PLAUSIBLE_DURATION,
    "month": f"{MONTH} = {FILE_MONTH}",
}
IS_CLEAN = " AND ".join(RULES.values())
OUTCOME = "CASE {} ELSE 'kept' END".format(
    " ".join(f"WHEN ({rule}) IS NOT TRUE THEN '{name}'" for name, rule in RULES.items())
)


def as_yellow(green_table: str) -> str:
    """Return a subquery that renames green taxi timestamp columns to match the yellow schema."""
    return f"""(
        SELECT * RENAME (lpep_pickup_datetime AS {PICKUP}, lpep_dropoff_datetime AS {DROPOFF})
        FROM {green_table})"""


def clean(table: str) -> str:
    """Return a subquery that filters a raw table to the rows passing every validation rule."""
    return f"(SELECT * FROM {table} WHERE {IS_CLEAN})"


def unchanged(*names: str) -> str:
    return ", ".join(f"{name} AS {name}" for name in names)


def without_nan(*numbers: str) -> str:
    return ", ".join(f"{known(name)} AS {name}" for name in numbers)


def zero_filled(*numbers: str) -> str:
    return ", ".join(f"coalesce({known(name)}, 0) AS {name}" for name in numbers)


def facts_of(table: str) -> str:
    """Return a subquery that selects the fifteen fact columns from a raw table's valid rows."""
    return f"""(
        SELECT vendorid AS vendorid,
               date_trunc('second', {PICKUP}) AS {PICKUP},
               date_trunc('second', {DROPOFF}) AS {DROPOFF},
               CAST(trunc(passenger_count) AS BIGINT) AS passenger_count,
               trip_distance,
               CAST(trunc({known("ratecodeid")}) AS BIGINT) AS ratecode_id,
               pulocationid AS pulocationid,
               dolocationid AS dolocationid,
               payment_type AS payment_type_id,
               {without_nan("fare_amount", "tip_amount", "tolls_amount", "total_amount")},
               {zero_filled("congestion_surcharge", "airport_fee")}
        FROM {clean(table)})"""


def with_resent_months(build_subquery: Callable[[str], str]) -> str:
    """Union ``build_subquery`` over both deliveries, with re-sent months replacing originals."""
    return f"""(
        SELECT * FROM {build_subquery("yellow_trips")}
        WHERE {MONTH} NOT IN (SELECT coalesce({FILE_MONTH}, '') FROM yellow_trips_resent)
        UNION ALL SELECT * FROM {build_subquery("yellow_trips_resent")})"""


DATED_FACTS = f"(SELECT * FROM warehouse_trips WHERE {PICKUP} IS NOT NULL)"


def _zone_attribute(column: str, zone_id: str, default: str) -> str:
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"""coalesce((
        SELECT listed."{column}" FROM zone_lookup listed
        WHERE listed.LocationID = {zone_id} AND listed."{column}" NOT IN ({markers})
    ), '{default}')"""


def zone_name(zone_id: str) -> str:
    return _zone_attribute("Zone", zone_id, "Zona desconocida")


def borough(zone_id: str) -> str:
    return _zone_attribute("Borough", zone_id, "N/A")


def top_zones(trips: str) -> str:
    """Return a query for the top ten pickup zones in ``trips`` by revenue."""
    return f"""
        SELECT location_id, {zone_name("location_id")} AS zone_name,
               {borough("location_id")} AS borough, total_revenue,
               {zone_name("location_id")} || ' (' || location_id || ')' AS zone_label
        FROM (SELECT pulocationid AS location_id, {sum_money("total_amount")} AS total_revenue
              FROM {trips} GROUP BY ALL)
        ORDER BY total_revenue DESC NULLS LAST, location_id NULLS LAST
        LIMIT 10"""


def monthly_kpis(facts: str) -> str:
    return f"""
        SELECT {MONTH} AS month, count(*) AS trips, {REVENUE} AS revenue,
               avg({DURATION_SECONDS} / 60) AS avg_minutes, 100 * avg({INCIDENT}) AS incidence_rate
        FROM {facts} GROUP BY ALL"""


def yellow_columns(
    numbers: Callable[..., str] = unchanged, fees: Callable[..., str] = unchanged
) -> str:
    """Return the lowercase yellow taxi select list, with transforms for numbers and surcharges."""
    charges = "fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge total_amount"
    return f"""
        vendorid AS vendorid, {PICKUP}, {DROPOFF},
        {numbers("passenger_count", "trip_distance", "ratecodeid")}, store_and_fwd_flag,
        pulocationid AS pulocationid, dolocationid AS dolocationid, payment_type,
        {numbers(*charges.split())},
        {fees("congestion_surcharge", "airport_fee", "cbd_congestion_fee")}"""
