"""Evaluate models on held-out trips or on synthetic data with known ground truth."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.builders import to_datetime, make_facts_df, make_trip
from tests.comparing import (
    as_tuples,
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_sql,
)
from tripmart import sql
from tripmart.models import (
    durations,
    forecast,
    incidents,
    outliers,
    queries,
    tariffs,
    zone_types,
)
from tripmart.operators.literals import literal_table
from tripmart.schema import PICKUP
from tripmart.sources.tables import read_facts

TEST_PERIOD_FILTER = f"{PICKUP} >= '2024-07-01'"
VALID_TRIP_FILTER = f"trip_distance > 0 AND {sql.IS_PLAUSIBLE_DURATION}"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(
    scope="module", params=["as it is", "with a third of all trips in one cell"]
)
def training_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "as it is":
        return sample_dir
    skewed_dir = tmp_path_factory.mktemp("flooded")
    hot_key_trips = [
        make_trip(
            f"{day} 17:00",
            9000,
            vendorid=2,
            pulocationid=114,
            payment_type_id=payment_type,
        )
        for day in ("2023-05-02", "2023-10-03", "2024-03-05", "2024-09-03")
        for payment_type in (1, 4)
    ]
    skewed_df = read_facts(spark, sample_dir).union(
        make_facts_df(spark, hot_key_trips * 1500)
    )
    skewed_df.write.parquet(str(skewed_dir / "warehouse_trips.parquet"))
    return str(skewed_dir)


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_fit_tariffs_recovers_coefficients_only_with_sufficient_data(spark):
    def make_priced_trip(rate_code, miles, minutes):
        fare = 3 + 2.5 * miles + 0.4 * minutes
        return make_trip(
            seconds=minutes * 60,
            ratecode_id=rate_code,
            trip_distance=miles,
            fare_amount=fare,
        )

    trips = [
        *(make_priced_trip(1, 0.7 * n, 5 + n * n % 7) for n in range(1, 11)),
        *(make_priced_trip(2, 0.7 * n, 5 + n * n % 7) for n in range(1, 10)),
        *(make_priced_trip(3, 0.1 * n, 2 + 3 * n) for n in range(1, 21)),
        *(make_priced_trip(4, 0.1, n) for n in range(1, 21)),
        make_trip(ratecode_id=1, trip_distance=100.01, fare_amount=1.0),
    ]
    unfitted = [
        (2025, rate_code, n, None, None, None, None)
        for rate_code, n in [(2, 9), (3, 20), (4, 20)]
    ]
    tariffs_df = tariffs.fit_tariffs(make_facts_df(spark, trips))
    assert_rows_equal(tariffs_df, [(2025, 1, 10, 3.0, 2.5, 0.4, 0.0), *unfitted])


def test_predicts_plausible_duration_for_every_valid_holdout_trip(spark, data_dir):
    predictions_df = queries.predict_trip_minutes(spark, data_dir)
    holdout_sql = f"""SELECT {PICKUP}, pulocationid, dolocationid, trip_distance,
                       {sql.DURATION_SECONDS} / 60 AS actual_minutes
                FROM warehouse_trips WHERE {VALID_TRIP_FILTER} AND {TEST_PERIOD_FILTER}"""
    assert_matches_sql(predictions_df.drop("predicted_minutes"), holdout_sql, data_dir)
    result_pdf = to_pandas(predictions_df)
    assert result_pdf.predicted_minutes.between(1, 600).all()
    assert (
        result_pdf.groupby(predictions_df.columns[:4], dropna=False)
        .predicted_minutes.nunique()
        .max()
        == 1
    )


def test_duration_model_outperforms_median_baseline(spark, sample_dir, training_dir):
    training_median_sql = f"""SELECT median({sql.DURATION_SECONDS}) / 60 FROM warehouse_trips
                  WHERE {VALID_TRIP_FILTER} AND NOT {TEST_PERIOD_FILTER}"""
    [(median,)] = as_tuples(run_duckdb_sql(training_median_sql, sample_dir))
    result_pdf = to_pandas(queries.predict_trip_minutes(spark, training_dir))
    mae = (result_pdf.predicted_minutes - result_pdf.actual_minutes).abs().mean()
    assert mae <= 0.6 * (result_pdf.actual_minutes - median).abs().mean()


def test_duration_prediction_requires_at_least_one_valid_training_trip(spark):
    unseen_df = make_facts_df(
        spark, [make_trip("2030-01-01", pulocationid=None, dolocationid=555)]
    )
    for training_trips, expected_minutes in [
        ([make_trip(seconds=720)], 12.0),
        ([make_trip(seconds=5)], None),
    ]:
        model = durations.fit_duration_model(make_facts_df(spark, training_trips))
        predictions_df = durations.predict_minutes(model, unseen_df).select(
            "predicted_minutes"
        )
        assert_rows_equal(predictions_df, [(expected_minutes,)])


def test_predicts_incident_risk_for_every_holdout_trip(spark, data_dir):
    scored_df = queries.predict_incidents(spark, data_dir)
    holdout_sql = f"""SELECT {PICKUP}, vendorid, ratecode_id, pulocationid, {sql.INCIDENT} AS incident
                FROM warehouse_trips WHERE {TEST_PERIOD_FILTER}"""
    assert_matches_sql(scored_df.drop("risk"), holdout_sql, data_dir)
    assert to_pandas(scored_df).risk.between(0, 1).all()


def test_incident_model_meets_auc_threshold_and_is_calibrated(spark, training_dir):
    # Cleaning uses the Observation API, so scoring must still work in a session that has used it.
    spark.range(1).observe(Observation(), count("*")).collect()
    scored_pdf = to_pandas(queries.predict_incidents(spark, training_dir))
    n_pos = scored_pdf.incident.sum()
    n_neg = (1 - scored_pdf.incident).sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.incident == 1].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.68
    assert scored_pdf.risk.mean() == pytest.approx(
        scored_pdf.incident.mean(), abs=0.015
    )


@pytest.mark.parametrize(
    ("training", "risk"),
    [([make_trip()], 0.0), ([make_trip(payment_type_id=4)], 1.0), ([], None)],
)
def test_incident_model_handles_single_class_or_empty_training_data(
    spark, training, risk
):
    model = incidents.fit_incident_model(make_facts_df(spark, training))
    scored_df = incidents.predict_risk(
        model, make_facts_df(spark, [make_trip(vendorid=None)])
    )
    assert_rows_equal(scored_df.select("risk"), [(risk,)])


def get_daily_pickup_counts(data_dir):
    """Return pickup counts with one row per date and one column per zone, filling gaps with 0."""
    counts_sql = f"""SELECT pulocationid AS zone, {sql.DATE} AS day, count(*) AS trips
                 FROM {sql.DATED_FACTS} WHERE pulocationid IS NOT NULL GROUP BY ALL"""
    counts_pdf = (
        run_duckdb_sql(counts_sql, data_dir)
        .to_pandas()
        .pivot(index="day", columns="zone", values="trips")
    )
    return counts_pdf.reindex(
        pd.date_range(counts_pdf.index.min(), counts_pdf.index.max()).date
    ).fillna(0)


def test_forecast_covers_every_known_zone_and_horizon_date(spark, data_dir):
    counts_pdf = get_daily_pickup_counts(data_dir)
    horizon_pdf = counts_pdf.iloc[-28:].loc[:, counts_pdf.iloc[:-28].any()]
    expected = [
        (zone, day, int(trips)) for (day, zone), trips in horizon_pdf.stack().items()
    ]
    rows = as_tuples(queries.forecast_zone_demand(spark, data_dir))
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(row[3] >= 0 for row in rows)


@pytest.mark.parametrize(
    "last_day", ["2023-05-31", "2024-02-10", "2024-06-30", "2024-12-31"]
)
def test_forecast_error_is_within_tolerance_of_naive_baselines(
    spark, sample_dir, last_day
):
    counts = get_daily_pickup_counts(sample_dir).loc[: date.fromisoformat(last_day)]
    counts = counts.loc[:, counts.iloc[:-28].any()].to_numpy()
    history, actual = counts[:-28], counts[-28:]
    baselines = [np.tile(history[-7:], (4, 1)), history[-84:].mean(axis=0)]
    facts_df = read_facts(spark, sample_dir).where(col(PICKUP).cast("date") <= last_day)
    backtest_pdf = to_pandas(forecast.backtest_zone_demand(facts_df))
    squared_error = (
        (backtest_pdf.forecast_trips - backtest_pdf.actual_trips) ** 2
    ).sum()
    assert squared_error <= 1.02 * min(
        ((actual - baseline) ** 2).sum() for baseline in baselines
    )


def test_backtest_matches_outlook_as_of_cutoff_date(spark, sample_dir):
    facts_df = read_facts(spark, sample_dir)
    backtest_df = forecast.backtest_zone_demand(facts_df).drop("actual_trips")
    cutoff_date = backtest_df.agg(F.min("date")).first()[0]
    history_df = facts_df.where(col(PICKUP).cast("date") < cutoff_date)
    assert_rows_equal(forecast.zone_demand_outlook(history_df), as_tuples(backtest_df))


@pytest.mark.parametrize("stray", ["2025-01-25", "2026-05-31"])
def test_forecast_is_robust_to_future_dated_trip(spark, sample_dir, stray):
    facts_df = read_facts(spark, sample_dir)
    expected = as_tuples(forecast.zone_demand_outlook(facts_df))
    misdated_df = facts_df.union(make_facts_df(spark, [make_trip(stray)]))
    assert_rows_equal(forecast.zone_demand_outlook(misdated_df), expected)
    start = date.fromisoformat(stray) + timedelta(1)
    forecast_df = forecast.forecast_zone_demand(
        forecast.daily_pickups(misdated_df), start
    )
    expected_total = sum(row[2] for row in expected)
    assert to_pandas(forecast_df).forecast_trips.sum() == pytest.approx(
        expected_total, rel=0.15
    )


def test_forecast_uses_full_history(spark):
    start = date(2024, 7, 1)
    rows = [
        (1 if days_ago < 500 else 2, start - timedelta(days_ago), 100)
        for days_ago in range(1, 800)
    ]
    daily_df = literal_table(
        spark, rows, "pulocationid bigint, date date, trips bigint"
    )
    forecast_df = forecast.forecast_zone_demand(daily_df, start, 1).drop("date")
    trips_by_zone = dict(as_tuples(forecast_df))
    assert 1 < trips_by_zone[2] < 25 and trips_by_zone[1] + trips_by_zone[
        2
    ] == pytest.approx(100, rel=0.01)


def test_single_day_of_history_is_carried_forward(spark):
    facts_df = make_facts_df(
        spark,
        [make_trip("2024-02-28")] * 3 + [make_trip(None), make_trip(pulocationid=None)],
    )
    expected = [(1, date(2024, 2, 29) + timedelta(offset), 3.0) for offset in range(4)]
    assert_rows_equal(forecast.zone_demand_outlook(facts_df, days=4), expected)


@pytest.mark.parametrize(
    "strays", [[], [(1, date(2009, 1, 1), 1)]], ids=["plain", "stray trip"]
)
def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark, strays
):
    start = date(2024, 7, 1)

    def get_typical_demand(zone, day):
        return {1: (900, 200), 2: (100, 400)}[zone][day.weekday() >= 5]

    outlier_multipliers = {-3: 50, -9: 0, 2: 1000}
    rows = [
        (zone, day, get_typical_demand(zone, day) * outlier_multipliers.get(offset, 1))
        for offset in range(-70, 7)
        for day in [start + timedelta(offset)]
        for zone in (1, 2)
    ]
    daily_df = literal_table(
        spark, rows + strays, "pulocationid bigint, date date, trips bigint"
    )
    for zone, day, trips in as_tuples(
        forecast.forecast_zone_demand(daily_df, start, 7)
    ):
        assert trips == pytest.approx(get_typical_demand(zone, day), rel=0.02)


def test_zone_clustering_converges(spark, data_dir):
    hourly_sql = f"""SELECT pulocationid AS zone, {sql.HOUR} AS hour, count(*) AS trips
                 FROM {sql.DATED_FACTS} WHERE pulocationid IS NOT NULL GROUP BY ALL"""
    counts_pdf = (
        run_duckdb_sql(hourly_sql, data_dir)
        .to_pandas()
        .pivot(index="zone", columns="hour")
        .fillna(0)
    )
    profiles_pdf = counts_pdf.div(counts_pdf.sum(axis=1), axis=0)
    zones_pdf = to_pandas(queries.cluster_zones_by_hourly_profile(spark, data_dir))
    zones_pdf = zones_pdf.set_index("pulocationid").sort_index()

    assert zones_pdf.trips.to_dict() == counts_pdf.sum(axis=1).to_dict()
    assert zones_pdf.cluster.drop_duplicates().tolist() == [1, 2, 3, 4]
    centroids = profiles_pdf.groupby(zones_pdf.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles_pdf.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        zones_pdf.distance,
        distances[np.arange(len(zones_pdf)), zones_pdf.cluster - 1],
        atol=1e-12,
    )
    assert np.allclose(zones_pdf.distance, distances.min(axis=1), atol=1e-6)


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [([8, 8, 8], [1, 1, 1]), ([22, 8, 22, 3, 8], [1, 2, 1, 3, 2])],
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, hours, clusters):
    trips = [
        make_trip(f"2025-01-01 {h:02d}:00", pulocationid=zone)
        for zone, h in enumerate(hours)
    ]
    expected = [(zone, 1, cluster, 0.0) for zone, cluster in enumerate(clusters)]
    assert_rows_equal(zone_types.cluster_zones(make_facts_df(spark, trips)), expected)


def test_detects_multivariate_outliers(spark):
    rng = random.Random(3)

    def make_noisy_trip(zone, miles, pace=4.0, price=4.0, **overrides):
        jittered_miles = miles * rng.uniform(0.9, 1.1)
        return (
            make_trip(
                to_datetime("2024-03-01 09:00") + timedelta(days=rng.randrange(60)),
                round(jittered_miles * pace * 60 * rng.uniform(0.85, 1.15)),
                dolocationid=zone,
                trip_distance=jittered_miles,
                fare_amount=jittered_miles * price * rng.uniform(0.95, 1.05),
            )
            | overrides
        )

    normal_trips = [
        make_noisy_trip(zone, miles)
        for zone, miles in [(2, 1.2), (3, 20.0)]
        for _ in range(150)
    ]
    incomplete_trips = [
        make_noisy_trip(None, 1.2),
        make_noisy_trip(2, 1.2, fare_amount=None),
        {},
    ]
    # Each injected outlier value would be typical for the other route.
    outlier_trips = [
        make_noisy_trip(2, 20.0, vendorid=101),
        make_noisy_trip(2, 1.2, pace=66, vendorid=102),
        make_noisy_trip(3, 20.0, price=0.24, vendorid=103),
        make_noisy_trip(3, 20.0, trip_distance=1.2, vendorid=104),
    ]
    reversal = make_noisy_trip(3, 20.0, fare_amount=-80.0, vendorid=105)
    facts_df = make_facts_df(
        spark, [*normal_trips, *incomplete_trips, *outlier_trips, reversal, reversal]
    )

    ranked_pdf = to_pandas(outliers.rank_suspicious_trips(facts_df))

    assert sorted(
        zip(
            ranked_pdf.vendorid,
            ranked_pdf.reason,
            ranked_pdf.rank_in_reason,
            ranked_pdf.copies,
        )
    ) == [
        (101, "distance", 2, 1),
        (102, "minutes", 1, 1),
        (103, "fare", 1, 1),
        (104, "distance", 1, 1),
        (105, "not_positive", 1, 2),
    ]
    assert ranked_pdf.score.is_monotonic_decreasing
    assert ranked_pdf.set_index("vendorid").typical_distance[101] == pytest.approx(
        1.2, abs=0.05
    )


def test_detects_outliers_on_rare_routes(spark, sample_dir):
    def make_route_trip(zone, miles):
        route = {"pulocationid": 114, "dolocationid": zone}
        measures = {"trip_distance": miles, "fare_amount": 3 + 4 * miles}
        return make_trip("2024-03-05 12:00", round(miles * 240), **route, **measures)

    rare_df = make_facts_df(
        spark,
        [
            make_route_trip(901, 1.1),
            make_route_trip(901, 1.3),
            make_route_trip(901, 22.0),
            make_route_trip(902, 2.0),
        ],
    )
    scored_df = outliers.score_trips(read_facts(spark, sample_dir).union(rare_df))
    complete_df = scored_df.dropna(subset=rare_df.columns).where("trip_distance > 0")
    assert complete_df.where("distance_offset IS NULL").isEmpty()
    is_suspicious = col("distance_offset") >= outliers.REVIEW_SCORE_THRESHOLD
    result_df = scored_df.where("dolocationid IN (901, 902)").select(
        "trip_distance", is_suspicious
    )
    assert_rows_equal(
        result_df, [(1.1, False), (1.3, False), (22.0, True), (2.0, False)]
    )


def test_review_list_is_small_and_includes_most_invalid_trips(spark, sample_dir):
    facts_df = read_facts(spark, sample_dir)
    flagged_df = queries.score_suspicious_trips(spark, sample_dir).select(
        facts_df.columns
    )
    invalid_df = (
        facts_df.dropna().where("trip_distance > 1000 OR fare_amount < 0").distinct()
    )
    assert invalid_df.count() > 10
    assert invalid_df.exceptAll(flagged_df).count() <= invalid_df.count() / 20
    assert flagged_df.count() < facts_df.count() / 50
