"""Time-window counts and next-event matching without range joins.

Windows are partitioned by key and day, and events are pre-aggregated per second, at least on skewed
days. This limits a window partition to ``ROWS_PER_DAY`` rows regardless of the key's trip count.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tripmart.functions.clock import (
    SECONDS_PER_DAY,
    timestamp_to_seconds,
    floor_to_multiple,
)

# One row per second for each of two event types. A (key, day) with more events counts as skewed.
ROWS_PER_DAY = 2 * SECONDS_PER_DAY
# Target number of events sorted per task, regardless of input size.
EVENTS_PER_TASK = 250_000


def count_events_in_window(
    events: DataFrame, keys: Sequence[str], time_col: str, before: int, after: int
) -> DataFrame:
    """Count a key's events from ``before`` seconds earlier to ``after`` seconds later, inclusive.

    Returns one row per key and ``second`` (see ``timestamp_to_seconds``) that has events.
    ``events`` is the count for that second; ``nearby`` is the window count, including that second.
    """
    if not (0 <= before <= SECONDS_PER_DAY and 0 <= after <= SECONDS_PER_DAY):
        raise ValueError(
            "The reach in each direction must be between 0 seconds and a day"
        )
    second = col("second")
    per_second = (
        events.filter(isnotnull(time_col))
        .groupBy(*keys, timestamp_to_seconds(time_col).alias("second"))
        .agg(count("*").alias("events"))
    )
    # Replicate rows near midnight into the adjacent day so windows can cross the day boundary.
    overlapping_days = sequence(
        floor_to_multiple(second - after, SECONDS_PER_DAY),
        floor_to_multiple(second + before, SECONDS_PER_DAY),
        lit(SECONDS_PER_DAY),
    )
    # Subtract two running totals, each O(1) per row; a sliding frame would be re-summed per row.
    day_window = Window.partitionBy(*keys, "_day").orderBy("second")
    count_through_end = F.sum("events").over(
        day_window.rangeBetween(Window.unboundedPreceding, after)
    )
    count_before_start = F.sum("events").over(
        day_window.rangeBetween(Window.unboundedPreceding, -before - 1)
    )
    return (
        per_second.withColumn("_day", explode(overlapping_days))
        .withColumn("nearby", count_through_end - coalesce(count_before_start, lit(0)))
        .filter(col("_day") == floor_to_multiple(second, SECONDS_PER_DAY))
        .drop("_day")
    )


def match_next_event(
    waiting: DataFrame, awaited: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Match each ``waiting`` event to the first strictly later ``awaited`` event for its key.

    Both inputs need the columns ``key`` and ``time_col``; rows where either is null are ignored.
    Returns one row per key in ``waiting``, with the event count (``waiting``), the match count
    (``matched``), and the ``avg_wait_seconds`` and ``max_wait_seconds`` of the matched events.
    """

    def tag_events(events: DataFrame, waiting_flag: int) -> DataFrame:
        return events.filter(isnotnull(key) & isnotnull(time_col)).select(
            key,
            timestamp_to_seconds(time_col).alias("second"),
            lit(waiting_flag).alias("waiting"),
        )

    events = _partition_by_day(
        tag_events(waiting, 1).unionByName(tag_events(awaited, 0)), key
    )

    # Measure each wait to the day's next awaited event, or to midnight if there is none. Awaited
    # events sort first within a second, so events in the same second never match.
    second = col("second")
    waiting_count = col("waiting")
    awaited_at = when(waiting_count == 0, second)
    rest_of_day_window = _following_rows_window([key, "day_end"], "second", "waiting")
    wait_seconds = when(waiting_count > 0, coalesce("next", "day_end") - second).cast(
        "double"
    )
    is_open = isnull("next")
    per_day = (
        events.withColumn("next", F.min(awaited_at).over(rest_of_day_window))
        .groupBy(key, "day_end")
        .agg(
            F.min(awaited_at).alias("first_awaited"),
            F.sum(waiting_count).alias("waiting"),
            F.sum(when(is_open, waiting_count).otherwise(0)).alias("open"),
            F.sum(when(is_open, wait_seconds * waiting_count)).alias("open_seconds"),
            F.max(when(is_open, wait_seconds)).alias("open_longest"),
            F.sum(when(~is_open, wait_seconds * waiting_count)).alias("closed_seconds"),
            F.max(when(~is_open, wait_seconds)).alias("closed_longest"),
        )
    )

    # Extend waits still open at midnight to the first awaited event on any later day.
    next_awaited = F.min("first_awaited").over(_following_rows_window([key], "day_end"))
    overnight_seconds = col("overnight")
    matched_count = F.sum(
        waiting_count - when(overnight_seconds.isNull(), col("open")).otherwise(0)
    )
    total_wait_seconds = zeroifnull("closed_seconds") + zeroifnull(
        col("open_seconds") + overnight_seconds * col("open")
    )
    max_wait_seconds = greatest(
        "closed_longest", col("open_longest") + overnight_seconds
    )
    return (
        per_day.withColumn("overnight", (next_awaited - col("day_end")).cast("double"))
        .filter(waiting_count > 0)
        .groupBy(key)
        .agg(
            F.sum(waiting_count).alias("waiting"),
            matched_count.alias("matched"),
            try_divide(F.sum(total_wait_seconds), matched_count).alias(
                "avg_wait_seconds"
            ),
            F.max(max_wait_seconds).alias("max_wait_seconds"),
        )
    )


def _partition_by_day(events: DataFrame, key: str) -> DataFrame:
    """Repartition events by key and day, and add ``day_end``.

    Few events share a second, so pre-aggregation usually costs a shuffle for no benefit. It is
    applied only to skewed days, where it keeps duplicate events from overloading a task.
    Detecting those days takes an extra scan, but shuffles only one row per key and day.
    """
    day_end = floor_to_multiple("second", SECONDS_PER_DAY) + SECONDS_PER_DAY
    skewed_day_hash = when(col("count") > ROWS_PER_DAY, xxhash64(key, "day_end"))
    event_count, skewed_hashes = (
        events.groupBy(key, day_end.alias("day_end"))
        .count()
        .agg(zeroifnull(F.sum("count")), collect_list(skewed_day_hash))
        .first()
    )
    if skewed_hashes:
        is_skewed = xxhash64(key, day_end).isin(skewed_hashes)
        aggregated = (
            events.filter(is_skewed)
            .groupBy(key, "second", "waiting")
            .count()
            .select(key, "second", (col("waiting") * col("count")).alias("waiting"))
        )
        events = events.filter(~is_skewed).unionByName(aggregated)
    default_parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(event_count / EVENTS_PER_TASK), default_parallelism)
    return events.repartition(num_partitions, key, day_end).withColumn(
        "day_end", day_end
    )


def _following_rows_window(keys: Sequence[str], *order_cols: str):
    """Return a window over all following rows.

    Uses an expanding frame in descending order, which Spark evaluates in a single pass.
    """
    descending_window = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    return descending_window.rowsBetween(Window.unboundedPreceding, -1)


def find_peak_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's maximum ``value_col`` and the earliest ``second`` at which it occurs."""
    first_occurrences = df.groupBy(*keys, value_col).agg(
        F.min("second").alias("second")
    )
    return first_occurrences.groupBy(*keys).agg(
        F.max(value_col).alias(value_col), max_by("second", value_col).alias("second")
    )
