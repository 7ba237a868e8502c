"""DuckDB reference SQL for the streaming queries' results once every file has been processed."""

from tripmart.sql import (
    DATE,
    MONTH,
    OUTCOME,
    PICKUP,
    REVENUE,
    clean,
    facts_of,
    monthly_kpis,
    top_zones,
    without_nan,
    yellow_columns,
)

STREAM_INGEST_NEW_MONTHS = (
    f"SELECT *, {MONTH} AS pickup_month FROM {facts_of('yellow_trips')}"
)

STREAM_QUALITY_MONITOR = f"""
SELECT source_file, {OUTCOME} AS outcome, count(*) AS n_rows FROM yellow_trips GROUP BY ALL
"""

STREAM_DROP_RESENT_REPEATS = f"""
SELECT {DATE} AS date, count(*) AS trips, {REVENUE} AS revenue
FROM (SELECT DISTINCT {yellow_columns(without_nan, without_nan)}
      FROM {clean("(FROM yellow_trips UNION ALL FROM yellow_trips_resent)")})
GROUP BY ALL
"""

STREAM_MONTHLY_KPIS = monthly_kpis(facts_of("yellow_trips"))

STREAM_TOP_ZONES = top_zones(clean("yellow_trips"))

STREAM_ZONE_HOURLY_DEMAND = f"""
SELECT pulocationid AS pulocationid, date_trunc('hour', {PICKUP}) AS hour_start, count(*) AS trips,
       {REVENUE} AS revenue
FROM {clean("yellow_trips")} GROUP BY ALL
"""
