"""DuckDB reference SQL for the reports that have exact results."""

from tripmart.schema import PAYMENT_TYPES, RATE_CODES
from tripmart.sql import (
    DATE,
    DATED_FACTS,
    DROPOFF,
    HOUR,
    INCIDENT,
    MONTH,
    PICKUP,
    IS_PLAUSIBLE_DURATION,
    REVENUE,
    DURATION_SECONDS,
    as_yellow,
    borough,
    clean,
    count_where,
    sum_money,
    monthly_kpis,
    total,
    zero_filled,
    zone_name,
)

_HAS_ROUTE = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
_CALENDAR = f"""(
    SELECT CAST(unnest(generate_series(min({DATE}), max({DATE}), INTERVAL 1 DAY)) AS DATE) AS date
    FROM warehouse_trips)"""


def _code_description(column: str, descriptions: dict[int, str]) -> str:
    cases = " ".join(
        f"WHEN {code} THEN '{text}'" for code, text in descriptions.items()
    )
    return f"CASE {column} {cases} ELSE 'Unlisted' END"


DAILY_TRIPS_TREND = f"""
SELECT date, trips,
       CASE WHEN count(*) OVER past_week = 7 THEN avg(trips) OVER past_week END AS avg_7d,
       CAST(sum(trips) OVER (PARTITION BY year(date), month(date) ORDER BY date) AS BIGINT)
           AS month_to_date,
       lag(trips, 364) OVER (ORDER BY date) AS trips_year_ago
FROM (SELECT date, count({PICKUP}) AS trips
      FROM {_CALENDAR} LEFT JOIN warehouse_trips ON date = {DATE} GROUP BY date)
WINDOW past_week AS (ORDER BY date ROWS 6 PRECEDING)
"""

WEEKDAY_HOUR_DEMAND = f"""
WITH slots AS (
    SELECT CAST(slot // 24 + 1 AS INT) AS weekday, CAST(slot % 24 AS INT) AS hour_of_day
    FROM range(168) week(slot))
SELECT *, trips / nullif((SELECT count(*) FROM {_CALENDAR} WHERE isodow(date) = weekday), 0)
              AS avg_trips,
       CAST(rank() OVER (ORDER BY trips DESC) AS INT) AS peak_rank
FROM (SELECT weekday, hour_of_day, count({PICKUP}) AS trips
      FROM slots LEFT JOIN warehouse_trips ON weekday = isodow({PICKUP}) AND hour_of_day = {HOUR}
      GROUP BY ALL)
"""

UNUSUAL_DEMAND_DAYS = f"""
WITH pickups AS (SELECT {borough("pulocationid")} AS borough, {DATE} AS date FROM {DATED_FACTS}),
     grid AS (SELECT borough, unnest((SELECT list(date) FROM {_CALENDAR})) AS date
              FROM (SELECT DISTINCT borough FROM pickups)),
     daily AS (SELECT grid.borough, grid.date, count(pickups.date) AS trips
               FROM grid LEFT JOIN pickups USING (borough, date) GROUP BY ALL)
SELECT *, trips / baseline AS ratio
FROM (SELECT own.borough, own.date, own.trips, median(other.trips) AS baseline
      FROM daily own JOIN daily other
        ON own.borough = other.borough AND abs(own.date - other.date) IN (7, 14, 21, 28)
      GROUP BY ALL)
WHERE baseline > 0 AND (trips < 0.5 * baseline OR trips > 1.5 * baseline)
"""

ZONE_BUSIEST_HOUR = f"""
SELECT *
FROM (SELECT pulocationid,
             count(*) OVER (PARTITION BY pulocationid ORDER BY {PICKUP} RANGE
                            BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING) AS peak_trips,
             {PICKUP} AS span_start
      FROM {DATED_FACTS} WHERE pulocationid IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY peak_trips DESC, span_start) = 1
"""

SHAREABLE_TRIPS = f"""
SELECT pulocationid, count(*) AS trips, {count_where("partners > 0")} AS with_partner,
       CAST(sum(partners) // 2 AS BIGINT) AS partner_pairs
FROM (SELECT pulocationid,
             count(*) OVER (
                 PARTITION BY pulocationid, dolocationid ORDER BY {PICKUP} RANGE
                 BETWEEN INTERVAL 600 SECONDS PRECEDING AND INTERVAL 600 SECONDS FOLLOWING
             ) - 1 AS partners
      FROM {DATED_FACTS} WHERE {_HAS_ROUTE})
GROUP BY ALL
"""

FLEET_SHARE_BY_BOROUGH = f"""
WITH trips AS (
    SELECT {PICKUP}, pulocationid, 0 AS green FROM {clean("yellow_trips_old")}
    UNION ALL SELECT {PICKUP}, pulocationid, 0 FROM {clean("yellow_trips")}
    UNION ALL SELECT {PICKUP}, pulocationid, 1 FROM {clean(as_yellow("green_trips_old"))}
    UNION ALL SELECT {PICKUP}, pulocationid, 1 FROM {clean(as_yellow("green_trips"))})
SELECT month, borough, {count_where("green = 0")} AS yellow_count,
       {count_where("green = 1")} AS green_count, avg(green) AS green_share
FROM (SELECT {MONTH} AS month, {borough("pulocationid")} AS borough, green FROM trips) GROUP BY ALL
"""

MONTHLY_KPI_COMPARISON = f"""
WITH months AS (
    SELECT *, CAST(month || '-01' AS DATE) AS first_day FROM ({monthly_kpis(DATED_FACTS)}))
SELECT own.* EXCLUDE (first_day), own.trips / month_ago.trips AS vs_prior_month,
       own.trips / year_ago.trips AS vs_prior_year
FROM months own
LEFT JOIN months month_ago ON month_ago.first_day = own.first_day - INTERVAL 1 MONTH
LEFT JOIN months year_ago ON year_ago.first_day = own.first_day - INTERVAL 1 YEAR
"""

PAYMENT_RATE_CUBE = f"""
SELECT coalesce(paid_by, 'All') AS payment, coalesce(rate, 'All') AS ratecode, count(*) AS trips,
       {REVENUE} AS revenue, {total("tip_amount")} AS tips
FROM (SELECT *, {_code_description("payment_type_id", PAYMENT_TYPES)} AS paid_by,
             {_code_description("ratecode_id", RATE_CODES)} AS rate
      FROM warehouse_trips)
GROUP BY CUBE (paid_by, rate)
"""

ZONE_REVENUE_ROLLUP = f"""
WITH trips AS (SELECT {MONTH} AS month, {borough("pulocationid")} AS borough, pulocationid,
                      total_amount
               FROM {DATED_FACTS}),
     zones AS (SELECT month, borough, pulocationid, count(*) AS trips, {REVENUE} AS revenue
               FROM trips GROUP BY ALL),
     boroughs AS (SELECT month, borough, count(*) AS trips, {REVENUE} AS revenue
                  FROM trips GROUP BY ALL),
     city AS (SELECT month, count(*) AS trips, {REVENUE} AS revenue FROM trips GROUP BY ALL)
SELECT month, 'zone' AS level, borough, pulocationid AS location_id, zones.trips, zones.revenue,
       zones.revenue / nullif(boroughs.revenue, 0) AS revenue_share
FROM zones JOIN boroughs USING (month, borough)
UNION ALL
SELECT month, 'borough', borough, NULL, boroughs.trips, boroughs.revenue,
       boroughs.revenue / nullif(city.revenue, 0)
FROM boroughs JOIN city USING (month)
UNION ALL
SELECT month, 'city', NULL, NULL, trips, revenue, revenue / nullif(revenue, 0) FROM city
"""

TOP_ZONES_PER_MONTH = f"""
WITH ranked AS (
    SELECT *, CAST(row_number() OVER (
                  PARTITION BY first_day ORDER BY revenue DESC, location_id) AS INT) AS rank
    FROM (SELECT date_trunc('month', {PICKUP}) AS first_day, pulocationid AS location_id,
                 {REVENUE} AS revenue
          FROM {DATED_FACTS} WHERE pulocationid IS NOT NULL GROUP BY ALL))
SELECT strftime(own.first_day, '%Y-%m') AS month, own.rank, own.location_id,
       {zone_name("own.location_id")} AS zone_name, {borough("own.location_id")} AS borough,
       own.revenue, earlier.rank AS previous_rank
FROM ranked own LEFT JOIN ranked earlier
  ON earlier.location_id = own.location_id AND earlier.first_day = own.first_day - INTERVAL 1 MONTH
WHERE own.rank <= 10
"""

BOROUGH_FLOW_MATRIX = f"""
SELECT pickup_borough, dropoff_borough, count(*) AS trips, {REVENUE} AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share_of_pickups
FROM (SELECT {borough("pulocationid")} AS pickup_borough,
             {borough("dolocationid")} AS dropoff_borough, total_amount
      FROM warehouse_trips)
GROUP BY pickup_borough, dropoff_borough
"""

INCIDENT_CAUSES_BY_ZONE = f"""
SELECT pulocationid, count(*) AS trips, {count_where("payment_type_id = 4")} AS disputes,
       {count_where("fare_amount <= 0")} AS bad_fares,
       {count_where("payment_type_id = 1 AND tip_amount = 0")} AS untipped_cards,
       {count_where(f"{INCIDENT} = 1")} AS incidents, 100 * avg({INCIDENT}) AS incidence_rate
FROM warehouse_trips GROUP BY ALL
"""

ROBUST_COST_PER_MILE = f"""
SELECT hour_of_day, count(*) AS trips, median(cost) AS median_cost,
       avg(cost) FILTER (WHERE place > n // 100 AND place <= n - n // 100) AS trimmed_cost
FROM (SELECT {HOUR} AS hour_of_day, total_amount / trip_distance AS cost,
             row_number() OVER (PARTITION BY hour_of_day ORDER BY cost) AS place,
             count(*) OVER (PARTITION BY hour_of_day) AS n
      FROM {DATED_FACTS} WHERE trip_distance > 0 AND total_amount > 0)
GROUP BY hour_of_day
"""

SURCHARGES_BY_MONTH = f"""
SELECT {MONTH} AS month, count(*) AS trips, {sum_money("congestion_surcharge")} AS congestion_surcharge,
       {sum_money("airport_fee")} AS airport_fee, {sum_money("cbd_congestion_fee")} AS cbd_congestion_fee
FROM (SELECT {PICKUP}, {zero_filled("congestion_surcharge", "airport_fee")}
      FROM {clean("yellow_trips_old")}
      UNION ALL BY NAME
      SELECT {PICKUP}, {zero_filled("congestion_surcharge", "airport_fee", "cbd_congestion_fee")}
      FROM {clean("yellow_trips")})
GROUP BY ALL
"""

ROUTE_DURATION_PERCENTILES = f"""
SELECT pulocationid, dolocationid, count(*) AS trips, avg({DURATION_SECONDS} / 60) AS avg_minutes,
       quantile_cont({DURATION_SECONDS} / 60, 0.5) AS p50_minutes,
       quantile_cont({DURATION_SECONDS} / 60, 0.9) AS p90_minutes
FROM warehouse_trips WHERE {_HAS_ROUTE} AND {IS_PLAUSIBLE_DURATION} GROUP BY ALL
"""

SPEED_BY_HOUR = f"""
SELECT borough, hour_of_day, count(*) AS trips, median(mph) AS median_mph,
       median(mph) / max(median(mph)) OVER (PARTITION BY borough) AS share_of_best
FROM (SELECT {borough("pulocationid")} AS borough, {HOUR} AS hour_of_day,
             trip_distance / ({DURATION_SECONDS} / 3600) AS mph
      FROM warehouse_trips WHERE trip_distance > 0 AND {IS_PLAUSIBLE_DURATION})
GROUP BY borough, hour_of_day
"""

PEAK_CONCURRENT_TRIPS = f"""
WITH trips AS (SELECT {PICKUP}, {DROPOFF} FROM warehouse_trips WHERE {IS_PLAUSIBLE_DURATION}),
     changes(instant, change) AS (
         SELECT {PICKUP}, 1 FROM trips
         UNION ALL SELECT {DROPOFF}, -1 FROM trips
         UNION ALL SELECT date_trunc('day', {DROPOFF}), 0 FROM trips)
SELECT *
FROM (SELECT CAST(instant AS DATE) AS date,
             CAST(sum(change) OVER (ORDER BY instant) AS BIGINT) AS peak_trips, instant AS peak_at
      FROM changes)
WHERE peak_trips > 0
QUALIFY row_number() OVER (PARTITION BY date ORDER BY peak_trips DESC, peak_at) = 1
"""

ZONE_NET_FLOW_BY_HOUR = f"""
WITH ends(location_id, hour_of_day, change) AS (
         SELECT pulocationid, hour({PICKUP}), -1 FROM warehouse_trips
         UNION ALL SELECT dolocationid, hour({DROPOFF}), 1 FROM warehouse_trips),
     grid AS (SELECT location_id, CAST(unnest(range(24)) AS INT) AS hour_of_day
              FROM (SELECT DISTINCT location_id FROM ends
                    WHERE location_id IS NOT NULL AND hour_of_day IS NOT NULL))
SELECT *, arrivals - departures AS net_inflow,
       CAST(sum(arrivals - departures) OVER (PARTITION BY location_id ORDER BY hour_of_day)
            AS BIGINT) AS running_inflow
FROM (SELECT grid.location_id, grid.hour_of_day, {count_where("change < 0")} AS departures,
             {count_where("change > 0")} AS arrivals
      FROM grid LEFT JOIN ends USING (location_id, hour_of_day) GROUP BY ALL)
"""

WAIT_FOR_NEXT_PICKUP = f"""
SELECT location_id, count(*) AS dropoffs, count(waited) AS matched, avg(waited) AS avg_wait_seconds,
       CAST(max(waited) AS DOUBLE) AS max_wait_seconds
FROM (SELECT ended.dolocationid AS location_id,
             date_diff('second', ended.{DROPOFF}, started.{PICKUP}) AS waited
      FROM warehouse_trips ended ASOF LEFT JOIN {DATED_FACTS} started
        ON ended.dolocationid = started.pulocationid AND ended.{DROPOFF} < started.{PICKUP}
      WHERE ended.dolocationid IS NOT NULL AND ended.{DROPOFF} IS NOT NULL)
GROUP BY ALL
"""

ZONE_CATCHMENTS = """
WITH RECURSIVE
    routes AS (SELECT pulocationid AS origin, dolocationid AS destination, count(*) AS trips
               FROM warehouse_trips WHERE pulocationid <> dolocationid GROUP BY ALL),
    main AS (SELECT origin, first(destination ORDER BY trips DESC, destination) AS destination
             FROM routes GROUP BY origin),
    ties(near, far) AS (FROM main UNION SELECT destination, origin FROM main),
    reach(location_id, other) AS (
        SELECT id, id FROM (SELECT origin AS id FROM routes UNION SELECT destination FROM routes)
        UNION SELECT location_id, far FROM reach JOIN ties ON other = near)
SELECT location_id, destination AS main_destination, min(other) AS catchment_id,
       count(*) AS catchment_size
FROM reach LEFT JOIN main ON location_id = origin GROUP BY ALL
"""
