"""Tests that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.builders import make_facts_df, make_trip
from tests.comparing import as_tuples, assert_rows_equal, run_duckdb_sql
from tripmart import sql
from tripmart.reports import estimates, queries
from tripmart.sources.tables import read_facts

HAS_ROUTE_FILTER = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    sorted_values_sql = f"""
        SELECT month, measure, list(value ORDER BY value)
        FROM (UNPIVOT (SELECT {sql.MONTH} AS month, {sql.DURATION_SECONDS} / 60 AS trip_minutes,
                              trip_distance, total_amount FROM {sql.DATED_FACTS})
              ON COLUMNS(* EXCLUDE (month)) INTO NAME measure VALUE value)
        GROUP BY ALL"""
    exact = {
        (month, name): values
        for month, name, values in as_tuples(
            run_duckdb_sql(sorted_values_sql, data_dir)
        )
    }
    rows = as_tuples(queries.approx_trip_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*k, p) for k in exact for p in (50, 90, 99)
    )
    for month, measure, percentile, n, estimate in rows:
        values = exact[month, measure]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * n + 1
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_all_null_measure_has_no_quantiles(spark):
    quantiles_df = estimates.trip_quantiles(
        make_facts_df(spark, [make_trip(seconds=None, trip_distance=None)])
    )
    assert_rows_equal(
        quantiles_df, [("2025-01", "total_amount", p, 1, 10.0) for p in (50, 90, 99)]
    )


def test_distinct_routes_are_within_five_percent(spark, data_dir):
    route_counts_sql = f"""
        SELECT period, count(*), count(DISTINCT (pulocationid, dolocationid))
        FROM (SELECT *, unnest([{sql.MONTH}, left({sql.MONTH}, 4), 'all']) AS period
              FROM {sql.DATED_FACTS} WHERE {HAS_ROUTE_FILTER})
        GROUP BY ALL ORDER BY ALL"""
    estimated = sorted(as_tuples(queries.approx_distinct_routes(spark, data_dir)))
    for actual, expected in zip(
        estimated, as_tuples(run_duckdb_sql(route_counts_sql, data_dir)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert abs(actual[2] - expected[2]) <= max(2, 0.05 * expected[2])


def test_sketches_merge_across_selected_months(spark):
    routes_by_month = {
        "2024-01": [(1, 2), (2, 1)],
        "2024-02": [(7, 7)],
        "2025-03": [(1, 2), (1, 2), (3, 3)],
    }
    trips = [
        make_trip(f"{month}-01", pulocationid=origin, dolocationid=destination)
        for month, routes in routes_by_month.items()
        for origin, destination in routes
    ]
    sketches = estimates.route_sketches(make_facts_df(spark, trips))
    route_counts_df = estimates.distinct_routes(sketches, ["2024-01", "2025-03"])
    assert_rows_equal(route_counts_df.filter("period = 'all'"), [("all", 5, 3)])


def test_busiest_routes_returns_routes_meeting_share_threshold(spark, data_dir):
    busiest_routes_sql = f"""SELECT pulocationid, dolocationid, count(*) FROM warehouse_trips WHERE {HAS_ROUTE_FILTER}
                  GROUP BY 1, 2 QUALIFY count(*) * 500 >= sum(count(*)) OVER ()"""
    expected = as_tuples(run_duckdb_sql(busiest_routes_sql, data_dir))
    assert_rows_equal(queries.approx_busiest_routes(spark, data_dir), expected)


def test_sample_estimates_are_within_sampling_error(spark, data_dir):
    monthly_kpis_sql = f"SELECT month, trips, incidence_rate FROM ({sql.monthly_kpis(sql.DATED_FACTS)})"
    exact = sorted(as_tuples(run_duckdb_sql(monthly_kpis_sql, data_dir)))
    estimated = sorted(as_tuples(queries.approx_kpis_from_sample(spark, data_dir)))
    for (month, trip_count, sample_size, rate), expected in zip(
        estimated, exact, strict=True
    ):
        assert (month, trip_count) == expected[:2]
        assert abs(sample_size - trip_count / 10) <= 2 + 1.5 * math.sqrt(trip_count)
        assert (
            rate is None
            if sample_size == 0
            else abs(rate - expected[2]) <= 250 / math.sqrt(sample_size)
        )


def test_sample_is_deterministic_subset_of_trips(spark, sample_dir):
    facts = read_facts(spark, sample_dir)
    sample_df = estimates.sample_trips(facts).drop("pickup_month")
    assert_rows_equal(
        estimates.sample_trips(facts).drop("pickup_month"), as_tuples(sample_df)
    )
    assert sample_df.exceptAll(facts).count() == 0
