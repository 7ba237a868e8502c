"""Tests for streaming jobs across restarts, replayed batches and late-arriving files."""

import os
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NAN,
    OLD_YELLOW_ARROW_SCHEMA,
    to_datetime,
    corrupt_data_pages,
    make_trip,
    write_parquet_file,
    write_month_file,
    write_month_without_pages,
)
from tests.comparing import as_tuples, assert_rows_equal
from tripmart.sources.trip_files import CorruptFileError, scan_trips
from tripmart.streaming import ingest, live_figures
from tripmart.streaming.feed import SMALL_STATE_PARTITIONS, Feed

JOBS = {
    "facts": (ingest.ingest_new_months, ingest.read_ingested_facts),
    "distinct": (ingest.ingest_without_repeats, ingest.read_distinct_trips),
    "quality": (ingest.monitor_quality, ingest.read_quality_counts),
    "monthly": (live_figures.track_monthly_kpis, live_figures.read_monthly_kpis),
    "zones": (
        partial(live_figures.track_top_zones, zones=None),
        live_figures.read_top_zones,
    ),
    "hourly": (live_figures.track_hourly_demand, live_figures.read_hourly_demand),
}


@pytest.fixture
def landing(tmp_path):
    """A landing directory with a month, space and plus in its name, which must not affect jobs."""
    landing_dir = tmp_path / "in box+ 2025-01.parquet.d"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def feed(spark, landing):
    return Feed(spark, str(landing))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def run(name, feed, output):
    start_job, read_output = JOBS[name]
    start_job(feed, output).awaitTermination()
    return read_output(feed, output)


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_and_rerun_are_idempotent(name, feed, landing, output):
    write_month_file(landing, "2025-01", trips=2)
    late_trips = [make_trip("2025-01-01 08:30"), make_trip("2025-01-02 08:00")]
    write_parquet_file(landing / "late_2025-01.parquet", late_trips)
    per_file_feed = replace(feed, batch_bytes=1)
    expected = as_tuples(run(name, per_file_feed, output))
    assert_rows_equal(run(name, feed, f"{output}-at-once"), expected)

    # Simulate a crash after the second batch is written but before it is committed.
    for commit_file in ("1", ".1.crc"):
        Path(output, "progress", "commits", commit_file).unlink()
    assert_rows_equal(run(name, per_file_feed, output), expected)
    assert Path(output, "progress", "commits", "1").exists()
    assert_rows_equal(run(name, per_file_feed, output), expected)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_first_file(name, feed, landing, output):
    write_parquet_file(landing / "empty_2025-01.parquet", [])
    assert run(name, feed, output).count() == 0
    write_parquet_file(landing / "full_2025-01.parquet", [make_trip()])
    assert run(name, feed, output).count() == 1


@pytest.mark.parametrize("name", ["monthly", "zones"])
def test_state_stays_small_and_session_config_is_unchanged(
    spark, name, feed, landing, output
):
    write_month_file(landing, "2025-01", trips=20)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    query = JOBS[name][0](feed, output)
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numShufflePartitions) == (
        1,
        SMALL_STATE_PARTITIONS,
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_reads_only_unprocessed_files_regardless_of_age(feed, landing, output):
    write_month_file(landing, "2025-02", trips=2)
    assert run("facts", feed, output).count() == 2
    old_file = write_month_file(landing, "2025-01", trips=3)
    os.utime(old_file, (0, os.path.getmtime(old_file) - 365 * 86_400))
    write_parquet_file(landing / "unnamed.parquet", [make_trip("2025-01-10")])

    query = ingest.ingest_new_months(feed, output)
    query.awaitTermination()

    assert sum(batch.numInputRows for batch in query.recentProgress) <= 5
    monthly_counts_df = (
        ingest.read_ingested_facts(feed, output).groupBy("pickup_month").count()
    )
    assert_rows_equal(monthly_counts_df, [("2025-01", 3), ("2025-02", 2)])


def test_feed_accepts_legacy_schema(spark, feed, landing, output):
    path = write_month_file(
        landing, "2022-01", layout=OLD_YELLOW_ARROW_SCHEMA, passenger_count=2.0
    )
    facts_df = run(
        "facts", replace(feed, schema=scan_trips(spark, path).schema), output
    )
    assert_rows_equal(
        facts_df.select("pickup_month", "passenger_count"), [("2022-01", 2)]
    )


def test_job_with_trigger_interval_keeps_running(feed, landing, output, tmp_path):
    query = live_figures.track_monthly_kpis(replace(feed, interval="1 second"), output)
    try:
        for month_count, month in enumerate(["2025-01", "2025-02"], 1):
            staged_file = Path(write_month_file(tmp_path, month))
            staged_file.rename(landing / staged_file.name)
            query.processAllAvailable()
            query.processAllAvailable()
            assert live_figures.read_monthly_kpis(feed, output).count() == month_count
    finally:
        query.stop()


def test_late_row_updates_its_hour_without_rewriting_other_partitions(
    feed, landing, output
):
    write_parquet_file(
        landing / "a_2025-03.parquet",
        [make_trip("2025-03-09 02:00"), make_trip("2025-03-09 03:00")],
    )
    write_month_file(landing, "2025-11")
    run("hourly", feed, output)
    november_files = set(Path(output, "totals", "pickup_month=2025-11").iterdir())
    write_parquet_file(
        landing / "b_2025-03.parquet",
        [make_trip("2025-03-09 02:59:59.9", total_amount=0.25)],
    )

    expected = [
        (1, to_datetime("2025-03-09 02:00"), 2, 10.25),
        (1, to_datetime("2025-03-09 03:00"), 1, 10.0),
        (1, to_datetime("2025-11-01 08:00"), 1, 10.0),
    ]
    assert_rows_equal(run("hourly", feed, output), expected)
    assert (
        set(Path(output, "totals", "pickup_month=2025-11").iterdir()) == november_files
    )


def test_unranked_zone_can_enter_top_zones(feed, landing, output):
    initial_trips = [
        make_trip(pulocationid=zone, total_amount=100.0 - zone) for zone in range(1, 12)
    ]
    write_parquet_file(landing / "a_2025-01.parquet", initial_trips)
    assert [row.location_id for row in run("zones", feed, output).collect()] == [
        *range(1, 11)
    ]
    write_parquet_file(
        landing / "b_2025-01.parquet", [make_trip(pulocationid=11, total_amount=11.0)]
    )
    assert [row.location_id for row in run("zones", feed, output).collect()] == [
        11,
        *range(1, 10),
    ]


def test_deduplication_compares_raw_values(feed, landing, output):
    write_parquet_file(landing / "a_2025-01.parquet", [make_trip(airport_fee=None)] * 2)
    assert run("distinct", feed, output).count() == 1
    write_parquet_file(landing / "b_2025-01.parquet", [make_trip(airport_fee=NAN)])
    assert run("distinct", feed, output).count() == 1
    distinct_trips = [
        make_trip(airport_fee=0.0),
        make_trip(airport_fee=None, store_and_fwd_flag="n"),
        make_trip("2025-01-15 08:00:00.000001", airport_fee=None),
    ]
    write_parquet_file(landing / "c_2025-01.parquet", distinct_trips)
    assert_rows_equal(run("distinct", feed, output).select("airport_fee"), [(0.0,)] * 4)


def test_rejected_rows_are_quarantined_unmodified(spark, feed, landing, output):
    file_name = "50% + more_2025-01.parquet"
    rows = [
        make_trip(),
        make_trip("2025-01-15 08:00:00.5", 5, fare_amount=NAN, airport_fee=None),
    ]
    valid_row, invalid_row = as_tuples(
        scan_trips(spark, write_parquet_file(landing / file_name, rows))
    )
    assert_rows_equal(
        run("quality", feed, output), [(file_name, "kept", 1), (file_name, "fare", 1)]
    )
    assert_rows_equal(ingest.read_kept(feed, output), [(*valid_row, file_name)])
    assert_rows_equal(
        ingest.read_quarantine(feed, output), [(*invalid_row, file_name, "fare")]
    )


@pytest.mark.parametrize("small_batch_rows", [0, 10])
def test_late_batch_reads_only_affected_date_partitions(
    feed, landing, output, monkeypatch, small_batch_rows
):
    monkeypatch.setattr(ingest, "SMALL_BATCH_ROWS", small_batch_rows)
    write_month_file(landing, "2025-01", trips=3)
    run("distinct", feed, output)
    (unaffected_file,) = Path(output, "rows", "pickup_date=2025-01-03").rglob(
        "*.parquet"
    )
    corrupt_data_pages(str(unaffected_file))
    write_parquet_file(
        landing / "late_2025-01.parquet",
        [make_trip("2025-01-01 08:00"), make_trip("2025-01-01")],
    )
    assert (
        run("distinct", feed, output).filter("pickup_date < '2025-01-03'").count() == 3
    )


@pytest.mark.parametrize("small_batch_rows", [0, 10_000])
def test_large_date_partition_is_deduplicated_in_bounded_tasks(
    feed, landing, output, monkeypatch, small_batch_rows
):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(ingest, "SMALL_BATCH_ROWS", small_batch_rows)
    rows = [make_trip(fare_amount=float(fare)) for fare in range(1, 1501)]
    write_parquet_file(landing / "a_2025-01.parquet", rows[:1000])
    run("distinct", feed, output)
    write_parquet_file(
        landing / "b_2025-01.parquet", [row | {"extra": -0.0} for row in rows[500:]]
    )

    assert_rows_equal(
        run("distinct", feed, output).select("fare_amount"), zip(range(1, 1501))
    )
    task_output_files = Path(output, "rows").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in task_output_files) <= 150


def test_duplicates_are_pre_aggregated_before_repartitioning(
    feed, landing, output, monkeypatch
):
    original_spread_by_day = ingest._spread_by_day
    shuffled_row_counts = []

    def spy_spread_by_day(df, *args):
        shuffled_row_counts.append(df.count())
        return original_spread_by_day(df, *args)

    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(ingest, "_spread_by_day", spy_spread_by_day)
    write_parquet_file(
        landing / "a_2025-01.parquet",
        [make_trip()] * 2000 + [make_trip(fare_amount=9.0)] * 2,
    )
    assert_rows_equal(
        run("distinct", feed, output).select("fare_amount"), [(8.0,), (9.0,)]
    )
    assert shuffled_row_counts == [3]


def test_failed_batch_preserves_previous_ranking(spark, feed, landing, output):
    write_month_file(landing, "2025-01")
    previous_ranking = as_tuples(run("zones", feed, output))
    write_month_file(landing, "2025-02")
    failing_zones_df = spark.range(3).selectExpr(
        "id AS location_id",
        "string(raise_error('lost')) AS zone_name",
        "'North' AS borough",
    )
    with pytest.raises(Exception, match="lost"):
        live_figures.track_top_zones(feed, output, failing_zones_df).awaitTermination()
    assert_rows_equal(live_figures.read_top_zones(feed, output), previous_ranking)


def test_stream_uses_isolated_session_with_inherited_config(feed, session_setting):
    session_setting("spark.sql.parquet.compression.codec", "zstd")
    stream_session = feed.for_small_state().spark
    assert (
        stream_session is not feed.spark
        and stream_session.conf.get("spark.sql.parquet.compression.codec") == "zstd"
    )


def test_running_totals_do_not_reread_earlier_batches(feed, landing, output):
    write_parquet_file(landing / "a_2025-01.parquet", [make_trip()])
    run("hourly", feed, output)
    (partials_file,) = Path(output, "partials").rglob("*.parquet")
    corrupt_data_pages(str(partials_file))
    write_parquet_file(landing / "b_2025-01.parquet", [make_trip()])
    assert_rows_equal(
        run("hourly", feed, output), [(1, to_datetime("2025-01-15 08:00"), 2, 20.0)]
    )


@pytest.mark.parametrize("name", JOBS)
def test_missing_data_pages_fail_job_until_file_is_replaced(
    name, feed, landing, output
):
    write_month_without_pages(landing, "2025-01")
    with pytest.raises(
        CorruptFileError, match="0 of 3000 rows .* yellow_tripdata_2025-01"
    ):
        run(name, feed, output)
    write_parquet_file(landing / "yellow_tripdata_2025-01.parquet", [make_trip()])
    assert run(name, feed, output).count() == 1


def test_missing_data_pages_fail_running_job_and_restart_reads_replacement(
    feed, landing, output, tmp_path
):
    query = live_figures.track_monthly_kpis(replace(feed, interval="1 second"), output)
    try:
        corrupt_file = Path(write_month_without_pages(tmp_path, "2025-01"))
        corrupt_file.rename(landing / corrupt_file.name)
        with pytest.raises(StreamingQueryException, match="0 of 3000 rows"):
            query.awaitTermination(120)
    finally:
        query.stop()
    write_month_file(landing, "2025-01", trips=2)
    assert_rows_equal(
        run("monthly", feed, output).select("month", "trips"), [("2025-01", 2)]
    )
