"""Taxi demand reports by time and location.

Every report first aggregates trips to counts per zone, day or hour, so downstream data volume is
bounded by the number of periods and zones rather than by the number of trips.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    array_compact,
    col,
    count_if,
    datediff,
    explode,
    floor,
    get,
    hour,
    isnotnull,
    lit,
    map_from_entries,
    map_values,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    trunc,
    try_divide,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from tripmart.dashboard.tally import roll_up
from tripmart.functions.clock import (
    SECONDS_PER_HOUR,
    DAYS_IN_52_WEEKS,
    seconds_to_timestamp,
    iso_weekday,
    month_key,
)
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.columns import union_all
from tripmart.operators.dimensions import with_borough
from tripmart.operators.series import fill_calendar, with_lags
from tripmart.operators.timeline import count_events_in_window, find_peak_per_key
from tripmart.schema import PICKUP, PICKUP_ZONE, ROUTE


def daily_trips_trend(facts: DataFrame) -> DataFrame:
    """Return daily trips with a 7-day moving average, month-to-date total and year-ago count."""
    daily = fill_calendar(roll_up(facts, ["date"], ["trips"]), [], "trips")
    week_lags = {f"_{days}_days_ago": days for days in range(1, 7)}
    month_to_date_window = Window.partitionBy(trunc("date", "month")).orderBy("date")
    lagged = with_lags(
        daily, [], "date", "trips", week_lags | {"trips_year_ago": DAYS_IN_52_WEEKS}
    )
    return lagged.select(
        "date",
        "trips",
        (sum(map(col, week_lags), col("trips")) / 7).alias("avg_7d"),
        F.sum("trips").over(month_to_date_window).alias("month_to_date"),
        "trips_year_ago",
    )


def weekday_hour_demand(facts: DataFrame) -> DataFrame:
    """Return total pickups, average pickups and rank for each of the 168 hours of the week."""
    hour_of_week = weekday(PICKUP) * 24 + hour(PICKUP)
    hourly_summary = (
        facts.filter(isnotnull(PICKUP))
        .groupBy(hour_of_week.alias("slot"))
        .agg(
            F.count("*").alias("trips"),
            F.min(PICKUP).alias("first"),
            F.max(PICKUP).alias("last"),
        )
        .agg(
            # At most one entry per hour of the week.
            map_from_entries(array_agg(struct("slot", "trips"))).alias("counts"),
            F.min("first").cast("date").alias("first"),
            F.max("last").cast("date").alias("last"),
        )
    )
    slot, trips = col("slot"), col("trips")
    days_until_weekday = pmod(col("weekday") - iso_weekday("first"), lit(7))
    occurrences = floor((datediff("last", "first") - days_until_weekday) / 7) + 1
    busier_hour_count = F.size(
        F.filter(map_values("counts"), lambda count: count > trips)
    )
    return (
        hourly_summary.withColumn("slot", explode(sequence(lit(0), lit(7 * 24 - 1))))
        .withColumns(
            {
                "weekday": (slot / 24).cast("int") + 1,
                "hour_of_day": slot % 24,
                "trips": zeroifnull(try_element_at("counts", slot)),
            }
        )
        .select(
            "weekday",
            "hour_of_day",
            "trips",
            try_divide(trips, occurrences).alias("avg_trips"),
            (busier_hour_count + 1).alias("peak_rank"),
        )
    )


def unusual_demand_days(
    facts: DataFrame,
    zones: DataFrame,
    low: float = 0.5,
    high: float = 1.5,
    weeks: int = 4,
) -> DataFrame:
    """Find days when a borough's pickups were below ``low`` or above ``high`` times its baseline.

    The baseline is the median for the same weekday over the ``weeks`` before and after, so it
    tracks seasonality and is robust to a nearby outlier.
    """
    by_zone = roll_up(facts, ["date", PICKUP_ZONE], ["trips"])
    daily = fill_calendar(
        roll_up(with_borough(by_zone, zones), ["borough", "date"], ["trips"]),
        ["borough"],
        "trips",
    )
    offsets = [7 * week for week in range(-weeks, weeks + 1) if week]
    baseline_lags = {f"_neighbour_{i}": days for i, days in enumerate(offsets)}
    trips = col("trips")
    baseline = col("baseline")
    return (
        with_lags(daily, ["borough"], "date", "trips", baseline_lags)
        .select(
            "borough",
            "date",
            "trips",
            _row_median(list(baseline_lags)).alias("baseline"),
        )
        .filter((baseline > 0) & ~trips.between(low * baseline, high * baseline))
        .withColumn("ratio", trips / baseline)
    )


def _row_median(columns: Sequence[str]) -> Column:
    """Return the row-wise median of the given columns, ignoring nulls."""
    values = sort_array(array_compact(array(*columns)))
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def zone_busiest_hour(facts: DataFrame) -> DataFrame:
    """Find each zone's 60-minute sliding window with the most pickups, the earliest if tied."""
    pickups = facts.filter(isnotnull(PICKUP_ZONE))
    window_counts = count_events_in_window(
        pickups, [PICKUP_ZONE], PICKUP, before=0, after=SECONDS_PER_HOUR - 1
    )
    return find_peak_per_key(window_counts, [PICKUP_ZONE], "nearby").select(
        PICKUP_ZONE,
        col("nearby").alias("peak_trips"),
        seconds_to_timestamp("second").alias("span_start"),
    )


def shareable_trips(facts: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Count shareable trips and candidate ride-sharing pairs per pickup zone.

    Two trips match if they have the same route and pickups at most ``within_seconds`` apart. Pairs
    are never materialized: the pair count is half the sum of the per-trip match counts.
    """
    trips_with_route = facts.dropna(subset=list(ROUTE))
    event_count = col("events")
    match_count = col("nearby") - 1
    return (
        count_events_in_window(
            trips_with_route, ROUTE, PICKUP, within_seconds, within_seconds
        )
        .groupBy(PICKUP_ZONE)
        .agg(
            F.sum(event_count).alias("trips"),
            F.sum(when(match_count > 0, event_count).otherwise(0)).alias(
                "with_partner"
            ),
            shiftright(F.sum(event_count * match_count), 1).alias("partner_pairs"),
        )
    )


def fleet_share_by_borough(
    yellow: Sequence[DataFrame], green: Sequence[DataFrame], zones: DataFrame
) -> DataFrame:
    """Clean both fleets' raw bundles and compare their trip counts by month and pickup borough."""

    def get_pickups(raw: DataFrame, is_green: bool) -> DataFrame:
        month = month_key(PICKUP).alias("month")
        return clean_trips(raw).select(
            month, PICKUP_ZONE, lit(is_green).alias("is_green")
        )

    pickups = [get_pickups(raw, False) for raw in yellow] + [
        get_pickups(raw, True) for raw in green
    ]
    by_zone = (
        union_all(pickups)
        .groupBy("month", PICKUP_ZONE)
        .agg(F.count("*").alias("trips"), count_if("is_green").alias("green"))
    )
    trips = F.sum("trips")
    green_trips = F.sum("green")
    return (
        with_borough(by_zone, zones)
        .groupBy("month", "borough")
        .agg(
            (trips - green_trips).alias("yellow_count"),
            green_trips.alias("green_count"),
            (green_trips / trips).alias("green_share"),
        )
    )
