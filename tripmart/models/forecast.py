"""Forecast daily pickups per zone.

Daily counts for a single zone are noisy, so the forecast is top-down: citywide demand is forecast
and then allocated to zones by their shares, computed separately for weekdays and weekends. The full
history is used, with exponentially decaying weights. The citywide series has one row per date, so
window functions over it are bounded by the number of dates.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tripmart.dashboard.tally import roll_up
from tripmart.functions.clock import DAYS_IN_52_WEEKS, is_weekend
from tripmart.runtime import checkpoint
from tripmart.schema import PICKUP_ZONE

HORIZON_DAYS = 28

# Half-lives of the exponential decay weights, in recorded days.
_LEVEL_HALF_LIFE = 12
_PATTERN_HALF_LIFE = 180
# Longer gaps without any trips are treated as missing data rather than zero demand.
_MAX_GAP_DAYS = 7
# Each day is compared with the same weekday up to this many weeks before and after.
_COMPARISON_WEEKS = 4
_SEASON_BASE_DAYS = 28

# Shrinkage priors: the trip count at which an observed effect gets 50% weight.
_SEASON_PRIOR_TRIPS = 2000
_WEEKDAY_PRIOR_TRIPS = 30
_WEEKEND_PRIOR_TRIPS = 8


def daily_pickups(facts: DataFrame) -> DataFrame:
    """Aggregate ``trips`` by zone and ``date`` to build the history used for forecasting."""
    return roll_up(
        facts.filter(isnotnull(PICKUP_ZONE)), [PICKUP_ZONE, "date"], ["trips"]
    )


def backtest_zone_demand(facts: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``days`` stored dates from earlier data and join the actual counts."""
    daily = checkpoint(daily_pickups(facts))
    start = _collect_date(daily.agg(F.max("date"))) - timedelta(days - 1)
    return (
        forecast_zone_demand(daily, start, days)
        .join(
            daily.withColumnRenamed("trips", "actual_trips"),
            [PICKUP_ZONE, "date"],
            "left",
        )
        .fillna({"actual_trips": 0})
        .select(PICKUP_ZONE, "date", "actual_trips", "forecast_trips")
    )


def zone_demand_outlook(facts: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the ``days`` dates after the end of the history, for fleet planning.

    A run of fewer than seven dates after a data gap is treated as misdated trips and does not
    extend the history's end date.
    """
    daily = checkpoint(daily_pickups(facts))
    date_window = Window.orderBy("date")
    is_after_gap = datediff("date", lag("date").over(date_window)) > _MAX_GAP_DAYS + 1
    date_runs = (
        daily.select("date")
        .distinct()
        .withColumn("stretch", count_if(is_after_gap).over(date_window))
        .groupBy("stretch")
        .agg((count("*") >= 7).alias("is_long"), F.max("date").alias("last"))
    )
    last_date = _collect_date(date_runs.agg(F.max(struct("is_long", "last"))["last"]))
    return forecast_zone_demand(daily, last_date + timedelta(1), days)


def forecast_zone_demand(
    daily: DataFrame, start: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast ``days`` dates beginning at ``start`` for every zone with an earlier pickup.

    ``daily`` is a stored or checkpointed result of ``daily_pickups``. Rows dated on or after
    ``start`` are ignored.
    """
    if not 0 < days <= DAYS_IN_52_WEEKS:
        raise ValueError(f"The horizon must be between 1 and {DAYS_IN_52_WEEKS} days")
    history = daily.filter(col("date") < lit(start))
    city_stats = checkpoint(_city_daily_stats(history))
    forecast = _city_forecast(city_stats, start, days).withColumn(
        "weekend", is_weekend("date")
    )
    by_day_type = forecast.groupBy("weekend").agg(
        collect_list(struct("date", "city")).alias("days")
    )
    weighted = history.join(city_stats.select("date", "share_weight"), "date")
    return (
        _zone_shares(weighted.withColumn("trips", col("trips") * col("share_weight")))
        .join(by_day_type, "weekend")
        .select(PICKUP_ZONE, "share", inline("days"))
        .select(
            PICKUP_ZONE, "date", (col("city") * col("share")).alias("forecast_trips")
        )
    )


def _collect_date(df: DataFrame) -> date:
    """Collect a single date. Null means no zones to forecast, so the fallback is arbitrary."""
    return df.first()[0] or date(2000, 1, 1)


def _city_daily_stats(history: DataFrame) -> DataFrame:
    """Return citywide ``trips`` per recorded ``date``, with the day-of-week ``factor`` and weights.

    ``ordinary`` is false for outliers such as outages or duplicate loads. These days are excluded
    from the level estimate, and their contribution to zone shares is capped at a typical day's.
    """
    day = col("date")
    trips = col("trips")
    median_trips = col("usual")
    gap_days = datediff(lead(day).over(Window.orderBy(day)), day) - 1
    weekday_window = Window.partitionBy(weekday(day))
    rolling_window = weekday_window.orderBy(day).rowsBetween(
        -_COMPARISON_WEEKS, _COMPARISON_WEEKS
    )
    outlier_tolerance = 0.35 * median_trips + 3 * sqrt(median_trips + 1)

    weight = when(col("ordinary"), _decay_weight(_PATTERN_HALF_LIFE)).otherwise(0)
    global_window = Window.partitionBy()
    mean = try_divide(
        F.sum(weight * trips).over(global_window), F.sum(weight).over(global_window)
    )
    factor = (F.sum(weight * trips).over(weekday_window) + _WEEKDAY_PRIOR_TRIPS) / (
        F.sum(weight).over(weekday_window) * mean + _WEEKDAY_PRIOR_TRIPS
    )
    return (
        history.groupBy(day)
        .agg(F.sum(trips).alias("trips"))
        .withColumn("lull", when(gap_days <= _MAX_GAP_DAYS, gap_days).otherwise(0))
        .withColumn("later", explode(sequence(lit(0), "lull")))
        .select(
            date_add(day, "later").alias("date"),
            when(col("later") == 0, trips).otherwise(0).alias("trips"),
        )
        .withColumn("age", row_number().over(Window.orderBy(day.desc())))
        .withColumn("usual", percentile_approx(trips, 0.5).over(rolling_window))
        .withColumn("ordinary", F.abs(trips - median_trips) <= outlier_tolerance)
        .withColumn("factor", factor)
        .withColumn(
            "share_weight",
            _decay_weight(_PATTERN_HALF_LIFE)
            * when(col("ordinary") | (trips < median_trips), 1).otherwise(
                (median_trips + 1) / trips
            ),
        )
    )


def _decay_weight(half_life: int) -> Column:
    return F.pow(0.5, col("age") / half_life)


def _city_forecast(city_stats: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast citywide trips (``city``) per ``date``: level * seasonal factor * weekday factor."""
    inliers = city_stats.filter("ordinary")
    weight = _decay_weight(_LEVEL_HALF_LIFE)
    level = inliers.agg(
        try_divide(F.sum(weight * col("trips")), F.sum(weight * col("factor")))
    )
    factors = city_stats.groupBy(weekday("date").alias("weekday")).agg(
        F.max("factor").alias("factor")
    )
    expected = (
        zeroifnull(level.scalar()) * _seasonal_factors(inliers, start, days).scalar()
    )
    return (
        city_stats.sparkSession.range(days, numPartitions=1)
        .select(date_add(lit(start), col("id").cast("int")).alias("date"))
        .join(factors, weekday("date") == col("weekday"), "left")
        .select("date", (expected * coalesce("factor", lit(1.0))).alias("city"))
    )


def _seasonal_factors(city_stats: DataFrame, start: date, days: int) -> DataFrame:
    """Estimate the horizon's level relative to the preceding weeks from previous years.

    Each year gets half the weight of the year after it.
    """

    def compute_yearly_level(start_offset: int, n_days: int, name: str) -> DataFrame:
        offset = datediff("date", lit(start)) - start_offset
        return (
            city_stats.filter(
                (offset < 0) & (pmod(offset, lit(DAYS_IN_52_WEEKS)) < n_days)
            )
            .groupBy(floor(offset / DAYS_IN_52_WEEKS).alias("year"))
            .agg((_SEASON_BASE_DAYS * F.sum("trips") / F.sum("factor")).alias(name))
        )

    def smoothed_total(name: str) -> Column:
        weight = F.pow(2.0, col("year") + 1)
        return zeroifnull(F.sum(weight * col(name))) + _SEASON_PRIOR_TRIPS

    baseline = col("before")
    return (
        compute_yearly_level(-_SEASON_BASE_DAYS, _SEASON_BASE_DAYS, "before")
        .join(compute_yearly_level(0, days, "after"), "year")
        # A change too large to be seasonal indicates missing or duplicate data in that year.
        .filter(col("after").between(0.7 * baseline, 1.4 * baseline))
        .agg(smoothed_total("after") / smoothed_total("before"))
    )


def _zone_shares(history: DataFrame) -> DataFrame:
    """Return each zone's share of weekday trips and of weekend trips.

    Shares of low-volume zones are shrunk towards the zone's share over the whole week.
    """
    day_type_trips = when(col("on_weekend") == col("weekend"), col("trips"))
    counts = (
        history.groupBy(PICKUP_ZONE, is_weekend("date").alias("on_weekend"))
        .agg(F.sum("trips").alias("trips"))
        .withColumn("weekend", explode(lit([False, True])))
        .groupBy(PICKUP_ZONE, "weekend")
        .agg(F.sum(day_type_trips).alias("seen"), F.sum("trips").alias("all_week"))
        .fillna(0, subset=["seen", "all_week"])
    )
    day_type_window = Window.partitionBy("weekend")
    weekly_share = zeroifnull(
        try_divide("all_week", F.sum("all_week").over(day_type_window))
    )
    expected = weekly_share * F.sum("seen").over(day_type_window)
    lift = (col("seen") + _WEEKEND_PRIOR_TRIPS) / (expected + _WEEKEND_PRIOR_TRIPS)
    return counts.select(PICKUP_ZONE, "weekend", (weekly_share * lift).alias("share"))
