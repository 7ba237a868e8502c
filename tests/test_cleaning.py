import pytest
from pyspark.sql.functions import lit

from tests.builders import NAN, to_datetime, make_raw_trips_df, make_trip
from tests.comparing import as_tuples, assert_rows_equal
from tripmart.functions import rules
from tripmart.operators import cleaning
from tripmart.operators.columns import normalize_columns
from tripmart.operators.facts import project_fact
from tripmart.schema import DROPOFF, FACT_COLUMNS, PICKUP
from tripmart.sources.tables import YELLOW, read_bundle

JANUARY_FILE = "yellow_tripdata_2025-01.parquet"

CLEANING_CASES = [
    (make_trip("2025-01-01 00:00:00", 60), "kept"),
    (make_trip("2025-01-31 23:59:59.999999", 36_000), "kept"),
    (make_trip(passenger_count=0, tip_amount=-1.0, ratecodeid=99), "kept"),
    (make_trip(airport_fee=NAN, tip_amount=None, pulocationid=None), "kept"),
    (make_trip(passenger_count=None, trip_distance=0.0), "missing_required"),
    (make_trip(None), "missing_required"),
    (make_trip(trip_distance=0.0), "distance"),
    (make_trip(trip_distance=NAN), "distance"),
    (make_trip(trip_distance=None), "distance"),
    (make_trip(fare_amount=-8.0, total_amount=-10.0), "fare"),
    (make_trip(fare_amount=NAN), "fare"),
    (make_trip(total_amount=0.0), "total"),
    (make_trip(total_amount=NAN), "total"),
    (make_trip(seconds=59.999999), "duration"),
    (make_trip("2025-01-10 10:00:00.9", 59.2), "duration"),
    (make_trip(seconds=36_000.000001), "duration"),
    (make_trip(seconds=-600), "duration"),
    (make_trip(seconds=None), "duration"),
    (make_trip("2024-12-31 23:59:59.999999"), "month"),
    (make_trip("2025-02-01 00:00:00"), "month"),
    (make_trip("2024-01-15 08:00"), "month"),
]


@pytest.fixture
def january(spark):
    """Return ``CLEANING_CASES`` as rows of the January file, with the case index in ``VendorID``."""
    rows = [
        row | {"source_file": JANUARY_FILE, "vendorid": i}
        for i, (row, _) in enumerate(CLEANING_CASES)
    ]
    return make_raw_trips_df(spark, rows)


def test_outcome_reports_first_failed_rule(january):
    outcomes_df = cleaning.conform(january).select("vendorid", rules.outcome())
    assert_rows_equal(outcomes_df, enumerate(outcome for _, outcome in CLEANING_CASES))


def test_clean_trips_matches_chained_filters(january):
    expected = [
        (i,) for i, (_, outcome) in enumerate(CLEANING_CASES) if outcome == "kept"
    ]
    filtered_df = (
        normalize_columns(january)
        .transform(cleaning.drop_missing_required)
        .transform(cleaning.filter_positive_distance)
        .transform(cleaning.filter_positive_fare)
        .transform(cleaning.filter_positive_total)
        .transform(cleaning.filter_duration)
        .transform(cleaning.filter_source_month)
    )
    assert_rows_equal(filtered_df.select("vendorid"), expected)
    assert_rows_equal(cleaning.clean_trips(january).select("vendorid"), expected)


def test_explicit_month_overrides_file_name(january):
    cleaned_df = cleaning.clean_trips(january, "2025-02").select(PICKUP, "source_month")
    assert_rows_equal(cleaned_df, [(to_datetime("2025-02-01"), "2025-02")])


def test_clean_trips_rejects_missing_or_invalid_month(january):
    with pytest.raises(ValueError, match="Give a month"):
        cleaning.clean_trips(january.drop("source_file"))
    with pytest.raises(ValueError, match="YYYY-MM"):
        cleaning.clean_trips(january, "2025-1")


def test_duration_limits_are_configurable(spark):
    trips_df = make_raw_trips_df(
        spark, [make_trip(seconds=s, vendorid=s) for s in (29, 30, 120, 121)]
    )
    assert_rows_equal(
        cleaning.filter_duration(trips_df, 0.5, 2).select("vendorid"), [(30,), (120,)]
    )


def test_preserves_unknown_columns_and_does_not_add_missing_surcharges(spark):
    raw_df = make_raw_trips_df(
        spark, [make_trip(airport_fee=NAN, tip_amount=NAN)] * 2
    ).drop("cbd_congestion_fee")
    cleaned_df = cleaning.clean_trips(raw_df.withColumn("Battery.Level", lit(0.5)))
    assert "cbd_congestion_fee" not in cleaned_df.columns
    result_df = cleaned_df.select("`battery.level`", "airport_fee", "tip_amount")
    assert_rows_equal(result_df, [(0.5, 0.0, None)] * 2)


def test_schema_without_surcharges_preserves_nulls_in_other_columns(spark):
    raw_df = make_raw_trips_df(spark, [make_trip(tip_amount=None)])
    no_surcharges_df = raw_df.drop(
        "congestion_surcharge", "Airport_fee", "cbd_congestion_fee"
    )
    facts = project_fact(cleaning.clean_trips(no_surcharges_df))
    result_df = facts.select("tip_amount", "congestion_surcharge", "airport_fee")
    assert_rows_equal(result_df, [(None, 0.0, 0.0)])


def test_clean_trips_is_idempotent(spark, odd_dir):
    cleaned_df = cleaning.clean_trips(read_bundle(spark, odd_dir, YELLOW))
    assert_rows_equal(cleaning.clean_trips(cleaned_df), as_tuples(cleaned_df))


def test_clean_trips_works_in_case_sensitive_session(spark, session_setting):
    session_setting("spark.sql.caseSensitive", "true")
    raw_df = make_raw_trips_df(spark, [make_trip()])
    uppercase_df = raw_df.toDF(*(name.upper() for name in raw_df.columns))
    assert project_fact(cleaning.clean_trips(uppercase_df)).count() == 1


def test_rejects_column_names_that_differ_only_in_case(spark):
    with pytest.raises(ValueError, match="fee"):
        normalize_columns(
            spark.range(1).select(lit(1).alias("Fee"), lit(2).alias("fee"))
        )


def test_project_fact_truncates_timestamps_and_casts_codes_to_integers(spark):
    cleaned_df = cleaning.clean_trips(
        make_raw_trips_df(spark, [make_trip("2025-01-10 10:00:00.9", 60.2)])
    )
    doubles_df = cleaned_df.withColumns(
        {"passenger_count": lit(2.9), "ratecodeid": lit(NAN)}
    )
    facts = project_fact(doubles_df)
    assert facts.columns == [*FACT_COLUMNS, "pickup_month"]
    assert_rows_equal(
        facts.select(PICKUP, DROPOFF, "passenger_count", "ratecode_id"),
        [
            (
                to_datetime("2025-01-10 10:00:00"),
                to_datetime("2025-01-10 10:01:01"),
                2,
                None,
            )
        ],
    )


def test_project_fact_error_lists_missing_columns(january):
    with pytest.raises(ValueError, match="vendorid.*tolls_amount"):
        project_fact(cleaning.clean_trips(january).drop("vendorid", "tolls_amount"))
