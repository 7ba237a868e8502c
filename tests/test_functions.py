from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, when

from tests.builders import to_datetime, make_facts_df, make_trip
from tests.comparing import assert_rows_equal
from tripmart.functions import clock, money, trips, zones
from tripmart.operators.literals import literal_table
from tripmart.schema import DROPOFF, PICKUP


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_in_dst_gap_is_not_shifted(spark, session_setting, zone):
    session_setting("spark.sql.session.timeZone", zone)
    result_df = make_facts_df(
        spark, [make_trip("2025-03-09 01:50:00", 2400.75)]
    ).select(
        trips.trip_minutes(),
        clock.date_parts(DROPOFF)["hour"],
        clock.truncate_to_second(DROPOFF),
        clock.truncate_to_hour(DROPOFF),
    )
    assert_rows_equal(
        result_df,
        [
            (
                40.0125,
                2,
                to_datetime("2025-03-09 02:30"),
                to_datetime("2025-03-09 02:00"),
            )
        ],
    )


def test_date_skipped_by_session_time_zone_keeps_its_month(spark, session_setting):
    session_setting("spark.sql.session.timeZone", "Pacific/Kiritimati")
    facts_df = make_facts_df(spark, [make_trip("1994-12-31 12:00")])
    result_df = facts_df.select(clock.month_key(PICKUP), clock.calendar_date(PICKUP))
    assert_rows_equal(result_df, [("1994-12", date(1994, 12, 31))])


def test_truncate_to_second_floors_pre_epoch_timestamps(spark):
    truncated_df = make_facts_df(spark, [make_trip("1969-12-31 23:59:58.9")]).select(
        clock.truncate_to_second(PICKUP)
    )
    assert_rows_equal(truncated_df, [(to_datetime("1969-12-31 23:59:58"),)])


def test_month_arithmetic_crosses_year_boundaries(spark):
    december = lit("2024-12")
    result_df = spark.range(1).select(
        *clock.month_bounds(december),
        clock.shift_month(december, 2),
        clock.calendar_months_between(lit("2023-11"), december),
    )
    assert_rows_equal(
        result_df,
        [(to_datetime("2024-12-01"), to_datetime("2025-01-01"), "2025-02", -13)],
    )


def test_strict_month_from_path_includes_file_name_in_error(spark):
    with pytest.raises(PySparkException, match="trips.parquet"):
        spark.range(1).select(
            clock.month_from_path(lit("trips.parquet"), strict=True)
        ).collect()


def test_incident_flag(spark):
    cases = [
        ({"payment_type_id": 4}, 1),
        ({"fare_amount": 0.0, "payment_type_id": None}, 1),
        ({"tip_amount": 0.0}, 1),
        ({"payment_type_id": 4, "fare_amount": -1.0}, 1),
        ({"tip_amount": None}, 0),
        ({"tip_amount": -1.0}, 0),
        ({"payment_type_id": 2, "tip_amount": 0.0}, 0),
        ({"payment_type_id": 5}, 0),
        ({"payment_type_id": None, "fare_amount": None, "tip_amount": None}, 0),
    ]
    flags_df = make_facts_df(
        spark, [make_trip(**overrides) for overrides, _ in cases]
    ).select(trips.incident_flag())
    assert_rows_equal(flags_df, [(flag,) for _, flag in cases], ordered=True)


def test_cost_per_mile_is_null_for_zero_or_null_distance(spark):
    facts_df = make_facts_df(
        spark, [make_trip(trip_distance=miles) for miles in (4.0, 0.0, -2.0, None)]
    )
    assert_rows_equal(
        facts_df.select(trips.cost_per_mile()),
        zip([2.5, None, -5.0, None]),
        ordered=True,
    )


def test_sum_dollars_preserves_precision_in_large_totals(spark):
    amounts_df = spark.range(1_000_001, numPartitions=1).select(
        when(col("id") == 0, 4e13).otherwise(0.07).alias("amount")
    )
    assert amounts_df.agg(money.sum_dollars("amount")).first()[0] == 4e13 + 70_000


def test_sum_dollars_rounds_after_aggregation(spark):
    amounts_df = spark.range(10).select(lit(0.004).alias("amount"))
    assert amounts_df.agg(money.sum_dollars("amount")).first()[0] == 0.04


def test_marker_to_null_requires_exact_match(spark):
    non_markers = [" N/A", "Nan", "none", "N/A "]
    cells_df = literal_table(
        spark, zip([*zones.MISSING_MARKERS, *non_markers]), "cell string"
    )
    assert_rows_equal(
        cells_df.select(zones.marker_to_null("cell").alias("text")).dropna(),
        zip(non_markers),
    )
