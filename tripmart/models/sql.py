"""DuckDB reference SQL for the fare model, the only model with an exact solution."""

from tripmart.sql import PICKUP, IS_PLAUSIBLE_DURATION, DURATION_SECONDS

# Each slope is a simple regression on one predictor after partialling out the other.
FARE_MODEL_BY_RATE_CODE = f"""
WITH trips AS (
    SELECT CAST(year({PICKUP}) AS INT) AS year, ratecode_id, fare_amount AS fare,
           trip_distance AS miles, {DURATION_SECONDS} / 60 AS mins
    FROM warehouse_trips
    WHERE ratecode_id IS NOT NULL AND fare_amount > 0 AND trip_distance > 0
      AND trip_distance <= 100 AND {IS_PLAUSIBLE_DURATION}),
isolated AS (
    SELECT *, miles - regr_slope(miles, mins) OVER tariff * mins AS own_miles,
           mins - regr_slope(mins, miles) OVER tariff * miles AS own_mins
    FROM trips WINDOW tariff AS (PARTITION BY year, ratecode_id)),
fits AS (
    SELECT year, ratecode_id, regr_slope(fare, own_miles) AS mile_price,
           regr_slope(fare, own_mins) AS minute_price
    FROM isolated WHERE isfinite(own_miles) AND isfinite(own_mins) GROUP BY ALL
    HAVING count(*) >= 10 AND var_pop(own_miles) > 1e-12 * var_pop(miles))
SELECT year, ratecode_id, count(*) AS trips,
       round(avg(fare - mile_price * miles - minute_price * mins), 4) AS base_fare,
       round(mile_price, 4) AS per_mile, round(minute_price, 4) AS per_minute,
       round(stddev_pop(fare - mile_price * miles - minute_price * mins), 4) AS rmse
FROM trips LEFT JOIN fits USING (year, ratecode_id) GROUP BY ALL
"""
