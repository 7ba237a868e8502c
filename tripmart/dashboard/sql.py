"""DuckDB reference SQL defining the expected results of the dashboard queries."""

from tripmart.sql import (
    DATE,
    DATED_FACTS,
    HOUR,
    INCIDENT,
    MONTH,
    REVENUE,
    DURATION_SECONDS,
    with_resent_months,
    facts_of,
    top_zones,
)

_PERIOD_AGGREGATES = (
    f"min({DATE}) AS min_date, max({DATE}) AS max_date, count(*) AS total_trips"
)

AVAILABLE_MONTHS = f"SELECT DISTINCT {MONTH} AS month FROM {DATED_FACTS} ORDER BY month"

PERIOD_SUMMARY = f"""
SELECT 'all' AS selection, {_PERIOD_AGGREGATES} FROM {DATED_FACTS}
UNION ALL
SELECT 'some', {_PERIOD_AGGREGATES} FROM warehouse_trips WHERE {MONTH} IN ('2023-02', '2024-01', '2024-05')
UNION ALL
SELECT 'early', {_PERIOD_AGGREGATES} FROM warehouse_trips WHERE {MONTH} = '2019-06'
"""

DAILY_TRIPS = f"""
SELECT {DATE} AS date, count(*) AS trips FROM {DATED_FACTS} GROUP BY ALL ORDER BY date
"""

TOP_ZONES = top_zones(DATED_FACTS)

TOP_ZONES_FALLBACK = f"""
SELECT location_id, 'Zona desconocida' AS zone_name, 'N/A' AS borough, total_revenue,
       'Zona desconocida (' || location_id || ')' AS zone_label
FROM ({TOP_ZONES})
ORDER BY total_revenue DESC NULLS LAST, location_id NULLS LAST
"""

AVG_TRIP_MINUTES = (
    f"SELECT avg({DURATION_SECONDS} / 60) AS avg_minutes FROM {DATED_FACTS}"
)

INCIDENT_RATE = f"SELECT 100 * avg({INCIDENT}) AS incidence_rate FROM {DATED_FACTS}"

COST_PER_MILE_BY_HOUR = f"""
SELECT {HOUR} AS hour_of_day, avg(total_amount / trip_distance) AS avg_cost_per_mile
FROM {DATED_FACTS} WHERE trip_distance > 0 AND total_amount > 0
GROUP BY ALL ORDER BY hour_of_day
"""

DASHBOARD_REFRESH = f"""
WITH selected AS (
    SELECT * FROM warehouse_trips WHERE {MONTH} IN ('2023-02', '2024-01', '2024-02', '2024-05'))
SELECT 'period' AS panel, min({DATE}) || '/' || max({DATE}) AS item,
       CAST(count(*) AS DOUBLE) AS value
FROM selected
UNION ALL SELECT 'daily', CAST({DATE} AS VARCHAR), count(*) FROM selected GROUP BY ALL
UNION ALL SELECT 'zones', zone_label, total_revenue FROM ({top_zones("selected")})
UNION ALL SELECT 'minutes', 'all', avg({DURATION_SECONDS} / 60) FROM selected
UNION ALL SELECT 'incidents', 'all', 100 * avg({INCIDENT}) FROM selected
UNION ALL SELECT 'cost_per_mile', printf('%02d', {HOUR}), avg(total_amount / trip_distance)
FROM selected WHERE trip_distance > 0 AND total_amount > 0 GROUP BY ALL
"""

KPI_SUMMARY_REFRESH = f"""
SELECT {DATE} AS date, pulocationid, count(*) AS trips, {REVENUE} AS revenue,
       CAST(sum({DURATION_SECONDS}) AS BIGINT) AS seconds, CAST(sum({INCIDENT}) AS BIGINT) AS incidents
FROM {with_resent_months(facts_of)} GROUP BY ALL
"""
