"""Query entry points that run the models against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripmart.functions.clock import month_bounds
from tripmart.functions.trips import incident_flag, trip_minutes
from tripmart.models import (
    durations,
    forecast,
    incidents,
    outliers,
    tariffs,
    zone_types,
)
from tripmart.months import validate_month
from tripmart.schema import PICKUP, PICKUP_ZONE, ROUTE
from tripmart.sources.tables import read_facts

FIRST_HELD_OUT_MONTH = "2024-07"


def fare_model_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, price per mile and price per minute by year and rate code."""
    return tariffs.fit_tariffs(read_facts(spark, data_dir))


def predict_trip_minutes(
    spark: SparkSession, data_dir: str, from_month: str = FIRST_HELD_OUT_MONTH
) -> DataFrame:
    """Train on trips before ``from_month`` and predict durations from that month onward."""
    train_df, test_df = _train_test_split(read_facts(spark, data_dir), from_month)
    trips = durations.filter_eligible_trips(test_df).select(
        PICKUP, *ROUTE, "trip_distance", trip_minutes().alias("actual_minutes")
    )
    return durations.predict_minutes(durations.fit_duration_model(train_df), trips)


def predict_incidents(
    spark: SparkSession, data_dir: str, from_month: str = FIRST_HELD_OUT_MONTH
) -> DataFrame:
    """Train on trips before ``from_month`` and predict incident risk from that month onward."""
    train_df, test_df = _train_test_split(read_facts(spark, data_dir), from_month)
    trips = test_df.select(
        PICKUP,
        "vendorid",
        "ratecode_id",
        PICKUP_ZONE,
        incident_flag().alias("incident"),
    )
    return incidents.predict_risk(incidents.fit_incident_model(train_df), trips)


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each zone's pickup forecast against actuals for the last four weeks of data."""
    return forecast.backtest_zone_demand(read_facts(spark, data_dir))


def zone_demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's pickups for the four weeks after the end of the data."""
    return forecast.zone_demand_outlook(read_facts(spark, data_dir))


def cluster_zones_by_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return zone_types.cluster_zones(read_facts(spark, data_dir))


def score_suspicious_trips(
    spark: SparkSession,
    data_dir: str,
    min_score: float = outliers.REVIEW_SCORE_THRESHOLD,
) -> DataFrame:
    """Rank trips with inconsistent zones, distance, duration and fare for review."""
    return outliers.rank_suspicious_trips(read_facts(spark, data_dir), min_score)


def _train_test_split(
    facts: DataFrame, cutoff_month: str
) -> tuple[DataFrame, DataFrame]:
    cutoff, _ = month_bounds(lit(validate_month(cutoff_month)))
    return facts.filter(col(PICKUP) < cutoff), facts.filter(col(PICKUP) >= cutoff)
