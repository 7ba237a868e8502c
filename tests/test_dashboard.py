from datetime import date

import pytest

from tests.builders import make_raw_trips_df, make_facts_df, make_trip
from tests.comparing import as_tuples, assert_rows_equal
from tripmart.dashboard import panels, queries, summary
from tripmart.dashboard.refresh import refresh_dashboard
from tripmart.dashboard.summary import (
    SUMMARY_TABLE,
    summarize_raw_trips,
    summarize_facts,
)
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.facts import project_fact, with_time_keys
from tripmart.operators.literals import literal_table
from tripmart.plans.load import append_fact, merge_delivery, replace_fact
from tripmart.schema import FACT_TABLE
from tripmart.sources.tables import YELLOW, read_bundle

UNKNOWN_ZONE_NAME = "Zona desconocida"


@pytest.fixture
def facts(spark):
    january_trips = [
        make_trip("2025-01-01 00:00", 60, trip_distance=1.0),
        make_trip(
            "2025-01-31 23:59:59",
            36_000,
            trip_distance=50.0,
            total_amount=200.0,
            pulocationid=2,
        ),
        make_trip("2025-01-15 08:00", 600, tip_amount=0.0, total_amount=12.0),
        make_trip("2025-01-15 08:30", 1200, trip_distance=10.0, total_amount=30.0)
        | {"payment_type_id": 4, "pulocationid": 999},
        make_trip("2025-01-15 09:00", 1140, trip_distance=4.0, total_amount=20.0)
        | {"tip_amount": None, "pulocationid": 264},
    ]
    return make_facts_df(
        spark, [*january_trips, make_trip("2025-03-01 10:00"), make_trip(None)]
    )


@pytest.fixture
def zones(spark):
    rows = [(1, "North", "Harbor"), (2, "South", None)]
    return literal_table(
        spark, rows, "location_id bigint, borough string, zone_name string"
    )


def test_single_month_panels_match_hand_calculated_values(facts, zones):
    dashboard = refresh_dashboard(facts, zones, ["2025-01"])
    jan_1, jan_15, jan_31 = (date(2025, 1, day) for day in (1, 15, 31))
    assert_rows_equal(dashboard.period, [(jan_1, jan_31, 5)])
    assert_rows_equal(
        dashboard.daily, [(jan_1, 1), (jan_15, 3), (jan_31, 1)], ordered=True
    )
    expected_ranking = [
        (2, UNKNOWN_ZONE_NAME, "South", 200.0, f"{UNKNOWN_ZONE_NAME} (2)"),
        (999, UNKNOWN_ZONE_NAME, "N/A", 30.0, f"{UNKNOWN_ZONE_NAME} (999)"),
        (1, "Harbor", "North", 22.0, "Harbor (1)"),
        (264, UNKNOWN_ZONE_NAME, "N/A", 20.0, f"{UNKNOWN_ZONE_NAME} (264)"),
    ]
    assert_rows_equal(dashboard.zones, expected_ranking, ordered=True)
    assert_rows_equal(dashboard.minutes, [(130.0,)])
    assert_rows_equal(dashboard.incidents, [(40.0,)])
    # Cost per mile averages per-trip ratios; a ratio of sums would give 3.5 for hour 8.
    assert_rows_equal(
        dashboard.cost_per_mile,
        [(0, 10.0), (8, 4.5), (9, 5.0), (23, 4.0)],
        ordered=True,
    )


def test_defaults_to_all_months_and_excludes_null_pickups(facts, zones):
    assert refresh_dashboard(facts, zones).period.first().total_trips == 6


def test_compare_periods_supports_overlapping_selections(facts):
    comparison_df = panels.compare_periods(
        facts, {"march": ["2025-03"], "both": ["2025-03", "2025-01"]}
    )
    assert_rows_equal(
        comparison_df.select("selection", "total_trips"), [("march", 1), ("both", 6)]
    )


def test_selection_without_trips_still_returns_scalar_metrics(facts, zones):
    metrics_df = refresh_dashboard(facts, zones, ["2019-06"]).as_table()
    expected = [
        ("period", None, 0.0),
        ("minutes", "all", None),
        ("incidents", "all", None),
    ]
    assert_rows_equal(metrics_df, expected)


@pytest.mark.parametrize("months", [[], ["2025/01"], ["2025-01", "2025-13"]])
def test_rejects_invalid_month_selection(facts, zones, months):
    with pytest.raises(ValueError):
        refresh_dashboard(facts, zones, months)


def test_top_zones_breaks_ties_by_lowest_id_with_nulls_last(spark):
    revenue = [(None, 0.3), (9, 0.1), (9, 0.2), (7, 0.3), (3, None), (5, -1.0)]
    facts = make_facts_df(
        spark,
        [make_trip(pulocationid=zone, total_amount=amount) for zone, amount in revenue],
    )
    ranking_df = panels.top_zones(facts, None).select("location_id", "total_revenue")
    assert_rows_equal(
        ranking_df,
        [(7, 0.3), (9, 0.3), (None, 0.3), (5, -1.0), (3, None)],
        ordered=True,
    )


def test_missing_zone_lookup_logs_warning_and_uses_placeholders(
    spark, facts, tmp_path, caplog
):
    facts.write.parquet(str(tmp_path / "warehouse_trips.parquet"))
    metrics_df = queries.dashboard_refresh(spark, str(tmp_path), ["2025-03"])
    assert_rows_equal(
        metrics_df.filter("panel = 'zones'"),
        [("zones", f"{UNKNOWN_ZONE_NAME} (1)", 10.0)],
    )
    assert "zone dimension is not loaded" in caplog.text


@pytest.mark.parametrize("months", [None, ["2025-01", "2025-06"]])
def test_panels_from_summary_match_panels_from_trips(
    spark, warehouse, odd_dir, zones, months
):
    raw_df = read_bundle(spark, odd_dir, YELLOW)
    summarize_raw_trips(warehouse, raw_df)
    summary_df = warehouse.read(SUMMARY_TABLE)
    trips_df = project_fact(clean_trips(raw_df))
    for panel in (
        panels.period_summary,
        panels.daily_trips,
        panels.avg_trip_minutes,
        panels.incident_rate,
        lambda df, selected_months: panels.top_zones(df, zones, selected_months),
    ):
        assert_rows_equal(
            panel(summary_df, months), as_tuples(panel(trips_df, months)), ordered=True
        )


def test_summary_refresh_overwrites_whole_months_and_is_idempotent(spark, warehouse):
    initial_dates = ["2025-01-05", "2025-02-05", "2025-02-06", "2025-03-05"]
    summarize_raw_trips(
        warehouse, make_raw_trips_df(spark, [make_trip(day) for day in initial_dates])
    )
    updates_df = make_raw_trips_df(
        spark, [make_trip("2025-02-07"), make_trip("2025-03-05", fare_amount=0.0)]
    )
    for _ in range(2):
        summarize_raw_trips(warehouse, updates_df)
        daily_df = warehouse.read(SUMMARY_TABLE).select("date", "trips")
        assert_rows_equal(daily_df, [(date(2025, 1, 5), 1), (date(2025, 2, 7), 1)])


def test_summarize_facts_rebuilds_selected_months_from_fact_table(spark, warehouse):
    def reload_and_get_summary_dates(pickup_dates, months):
        # Overwrite the table directly, bypassing the load jobs, to simulate an external writer.
        warehouse.replace(
            FACT_TABLE,
            with_time_keys(
                make_facts_df(spark, [make_trip(day) for day in pickup_dates])
            ),
        )
        summarize_facts(warehouse, months)
        return sorted(str(row.date) for row in warehouse.read(SUMMARY_TABLE).collect())

    initial_dates = ["2025-01-05", "2025-02-05", "2025-03-05"]
    assert reload_and_get_summary_dates([*initial_dates, None], None) == initial_dates
    assert reload_and_get_summary_dates(["2025-02-09"], ["2025-02", "2025-03"]) == [
        "2025-01-05",
        "2025-02-09",
    ]
    assert reload_and_get_summary_dates(["2025-02-09"], None) == ["2025-02-09"]


def list_summary_files(warehouse, month):
    files = (
        file
        for table in summary.SUMMARY_TABLES
        for file in warehouse.read(table).inputFiles()
    )
    return {file for file in files if f"={month}/" in file}


def test_job_interrupted_before_summary_refresh_leaves_no_stale_metrics(
    spark, warehouse, monkeypatch
):
    replace_fact(warehouse, make_facts_df(spark, [make_trip()]))
    summary.complete_summaries(warehouse)
    with monkeypatch.context() as patch:
        patch.setattr(summary, "complete_summaries", lambda _: None)
        append_fact(warehouse, make_facts_df(spark, [make_trip()]))
    assert_rows_equal(summary.load_dashboard(warehouse).months, [("2025-01", 2)])
