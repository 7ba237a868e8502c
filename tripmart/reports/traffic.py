"""Traffic reports: trip durations, speeds, concurrent trips, net flow and wait times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hour,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tripmart.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    calendar_date,
    timestamp_to_seconds,
    seconds_to_timestamp,
    floor_to_multiple,
)
from tripmart.functions.trips import trip_minutes, trip_seconds
from tripmart.operators.cleaning import filter_duration, filter_positive_distance
from tripmart.operators.dimensions import join_pickup_zone
from tripmart.operators.order_statistics import (
    MEAN,
    MEDIAN,
    continuous_statistics,
    discrete_statistics,
    percentile,
)
from tripmart.operators.timeline import find_peak_per_key, match_next_event
from tripmart.schema import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE, ROUTE


def route_duration_percentiles(facts: DataFrame) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of trip duration for each route.

    Valid durations are whole seconds up to ten hours, so even the busiest route has fewer than
    36,000 distinct values to sort.
    """
    trips = filter_duration(facts).dropna(subset=list(ROUTE))
    statistics = {
        "avg_minutes": MEAN,
        "p50_minutes": MEDIAN,
        "p90_minutes": percentile(0.9),
    }
    return discrete_statistics(
        trips, ROUTE, trip_minutes(), statistics
    ).withColumnRenamed("n", "trips")


def speed_by_hour(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact median speed by pickup borough and hour, and its ratio to the fastest hour."""
    trips = join_pickup_zone(filter_positive_distance(filter_duration(facts)), zones)
    mph = col("trip_distance") / (trip_seconds() / SECONDS_PER_HOUR)
    hourly_stats = continuous_statistics(
        trips.withColumn("hour_of_day", hour(PICKUP)),
        ["borough", "hour_of_day"],
        mph,
        {"median_mph": MEDIAN},
    )
    max_median_mph = F.max("median_mph").over(Window.partitionBy("borough"))
    return hourly_stats.withColumnRenamed("n", "trips").withColumn(
        "share_of_best", try_divide("median_mph", max_median_mph)
    )


def peak_concurrent_trips(facts: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it was first reached.

    Uses a running sum of +1 pickup and -1 dropoff events. A trip that spans midnight emits an
    extra +1 event at the start of the new day, so the window can be partitioned by day.
    """

    def make_event(second: Column, delta: Column | int) -> Column:
        return struct(second.alias("second"), lit(delta).alias("change"))

    start, end = col("start"), col("end")
    midnight = floor_to_multiple(end, SECONDS_PER_DAY)
    trip_events = [make_event(start, 1), make_event(end, -1)]
    events = when(
        start < midnight, array(*trip_events, make_event(midnight, 1))
    ).otherwise(array(*trip_events))
    cumulative_window = Window.partitionBy("day").orderBy("second")
    concurrency = (
        filter_duration(facts)
        .select(
            timestamp_to_seconds(PICKUP).alias("start"),
            timestamp_to_seconds(DROPOFF).alias("end"),
        )
        .select(inline(events))
        .groupBy("second")
        .agg(F.sum("change").alias("change"))
        .withColumn("day", floor_to_multiple("second", SECONDS_PER_DAY))
        .withColumn("under_way", F.sum("change").over(cumulative_window))
    )
    return find_peak_per_key(
        concurrency.filter(col("under_way") > 0), ["day"], "under_way"
    ).select(
        calendar_date(seconds_to_timestamp("day")).alias("date"),
        col("under_way").alias("peak_trips"),
        seconds_to_timestamp("second").alias("peak_at"),
    )


def zone_net_flow_by_hour(facts: DataFrame) -> DataFrame:
    """Count departures and arrivals by zone and hour of day, with cumulative net inflow."""

    def make_event(zone_col: str, time_col: str, is_arrival: bool) -> Column:
        return struct(
            col(zone_col).alias("location_id"),
            hour(time_col).alias("hour"),
            lit(is_arrival).alias("arrives"),
        )

    def count_events_in_hour(condition: Column) -> Column:
        in_hour = col("hour") == col("hour_of_day")
        return F.sum(when(in_hour & condition, col("count")).otherwise(0))

    trip_events = array(
        make_event(PICKUP_ZONE, PICKUP, False), make_event(DROPOFF_ZONE, DROPOFF, True)
    )
    cumulative_window = Window.partitionBy("location_id").orderBy("hour_of_day")
    return (
        facts.select(inline(trip_events))
        .dropna()
        .groupBy("location_id", "hour", "arrives")
        .count()
        # Explode across all 24 hours to zero-fill gaps. Each zone has at most 48 rows here.
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .groupBy("location_id", "hour_of_day")
        .agg(
            count_events_in_hour(~col("arrives")).alias("departures"),
            count_events_in_hour(col("arrives")).alias("arrivals"),
        )
        .withColumn("net_inflow", col("arrivals") - col("departures"))
        .withColumn("running_inflow", F.sum("net_inflow").over(cumulative_window))
    )


def wait_for_next_pickup(facts: DataFrame) -> DataFrame:
    """Summarize, per zone, the wait from each dropoff to the next pickup in the same zone."""
    dropoffs = facts.select(DROPOFF_ZONE, DROPOFF).toDF("location_id", "time")
    pickups = facts.select(PICKUP_ZONE, PICKUP).toDF("location_id", "time")
    wait_stats = match_next_event(dropoffs, pickups, "location_id", "time")
    return wait_stats.withColumnRenamed("waiting", "dropoffs")
