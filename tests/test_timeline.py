"""Tests for timeline and series operators against brute-force pairwise comparisons."""

from collections import Counter
from datetime import date, timedelta
from statistics import fmean

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.builders import to_datetime
from tests.comparing import assert_rows_equal
from tripmart.functions.clock import seconds_to_timestamp
from tripmart.operators import timeline
from tripmart.operators.literals import literal_table
from tripmart.operators.series import fill_calendar, with_lags
from tripmart.operators.timeline import (
    count_events_in_window,
    find_peak_per_key,
    match_next_event,
)

MIDNIGHT = to_datetime("2024-03-10 00:00")
DAY = 86_400

seconds_near_midnight = st.builds(
    lambda days, offset: days * DAY + offset,
    st.sampled_from([0, 0, 1, 5]),
    st.sampled_from([-601, -600, -300, -1, 0, 1, 300, 599, 600, 601, 9000]),
)
events = st.lists(
    st.tuples(st.sampled_from([1, 1, 2]), seconds_near_midnight),
    min_size=10,
    max_size=40,
)


def offset_to_timestamp(offset_seconds):
    return (
        None if offset_seconds is None else MIDNIGHT + timedelta(seconds=offset_seconds)
    )


def make_events_df(spark, rows):
    timestamped_rows = [(key, offset_to_timestamp(offset)) for key, offset in rows]
    return literal_table(spark, timestamped_rows, "key bigint, time timestamp_ntz")


@pytest.mark.parametrize(("before", "after"), [(600, 600), (0, 599), (DAY, 0)])
@given(rows=events)
def test_count_events_in_window(spark, before, after, rows):
    expected = [
        (
            key,
            offset_to_timestamp(offset),
            n,
            sum(k == key and -before <= s - offset <= after for k, s in rows),
        )
        for (key, offset), n in Counter(rows).items()
    ]
    counts_df = count_events_in_window(
        make_events_df(spark, [*rows, (1, None)]), ["key"], "time", before, after
    )
    assert_rows_equal(
        counts_df.select("key", seconds_to_timestamp("second"), "events", "nearby"),
        expected,
    )


def test_rejects_window_bound_over_one_day(spark):
    with pytest.raises(ValueError, match="reach"):
        count_events_in_window(make_events_df(spark, []), ["key"], "time", 0, DAY + 1)


@given(source_events=events, target_events=events)
@example(
    source_events=[(1, 0), (1, 0), (2, 5), (3, -1)],
    target_events=[(1, 0), (1, 90 * DAY), (3, 0), (4, 0)],
)
def test_match_next_event(spark, source_events, target_events):
    expected = []
    for key, n in Counter(key for key, _ in source_events).items():
        starts = [offset for k, offset in source_events if k == key]
        candidate_waits = [
            [s - start for k, s in target_events if k == key and s > start]
            for start in starts
        ]
        waits = [float(min(candidates)) for candidates in candidate_waits if candidates]
        mean_wait, max_wait = (fmean(waits), max(waits)) if waits else (None, None)
        expected.append((key, n, len(waits), mean_wait, max_wait))
    rows_with_nulls = [(None, 0), (1, None)]
    event_dfs = (
        make_events_df(spark, rows + rows_with_nulls)
        for rows in (source_events, target_events)
    )
    assert_rows_equal(match_next_event(*event_dfs, "key", "time"), expected)


@pytest.mark.parametrize("rows_per_day", [0, 3, 100])
def test_wait_times_are_independent_of_skew_threshold(spark, monkeypatch, rows_per_day):
    monkeypatch.setattr(timeline, "ROWS_PER_DAY", rows_per_day)
    rows_with_nulls = [(None, 0), (1, None)] * 4
    source_df = make_events_df(
        spark, [(1, 0), (1, 0), (1, 0), (1, 60), (1, -30), (2, 5), *rows_with_nulls]
    )
    target_df = make_events_df(
        spark, [(1, 0), (1, 0), (1, 60), (1, DAY + 60), (3, 9), *rows_with_nulls]
    )
    empty_df = make_events_df(spark, [])
    unmatched = [(1, 5, 0, None, None), (2, 1, 0, None, None)]
    matched = [(1, 5, 5, fmean([60, 60, 60, DAY, 30]), float(DAY)), unmatched[1]]
    assert_rows_equal(match_next_event(source_df, target_df, "key", "time"), matched)
    assert_rows_equal(match_next_event(source_df, empty_df, "key", "time"), unmatched)
    assert_rows_equal(match_next_event(empty_df, empty_df, "key", "time"), [])


def test_duplicate_events_do_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr(timeline, "EVENTS_PER_TASK", 10_000)
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    skewed_df = (
        spark.range(400_000)
        .select(key, lit(7), lit(1))
        .toDF("key", "second", "waiting")
    )
    by_partition = timeline._partition_by_day(skewed_df, "key").groupBy(
        spark_partition_id()
    )
    _, row_counts, waiting_counts = zip(
        *by_partition.agg(count("*"), F.sum("waiting")).collect()
    )
    assert max(row_counts) <= 10_000 and sum(waiting_counts) == 400_000


def test_find_peak_per_key_breaks_ties_by_earliest_time(spark):
    rows = [(1, 30, 5), (1, 20, 5), (1, 10, 4), (2, 99, 1)]
    levels_df = literal_table(spark, rows, "key int, second bigint, level bigint")
    assert_rows_equal(
        find_peak_per_key(levels_df, ["key"], "level"), [(1, 5, 20), (2, 1, 99)]
    )


def test_fill_calendar_adds_missing_dates_for_each_key(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    rows = [("a", days[0], 3), (None, days[2], 5)]
    daily_df = literal_table(spark, rows, "key string, date date, n bigint")
    filled_df = fill_calendar(daily_df, ["key"], "n")
    assert_rows_equal(
        filled_df, [*zip("aaa", days, [3, 0, 0]), *zip([None] * 3, days, [0, 0, 5])]
    )


def test_lags_count_days_rather_than_rows(spark):
    rows = [(date(2024, 1, day), day * 10) for day in (1, 2, 4)]
    series_df = literal_table(spark, rows, "date date, n bigint")
    lagged_df = with_lags(
        series_df, [], "date", "n", {"yesterday": 1, "in_two_days": -2}
    )
    assert_rows_equal(
        lagged_df.drop("date"), [(10, None, None), (20, 10, 40), (40, None, None)]
    )
