"""Query entry points that run the reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.dimensions import dim_payment_type, dim_ratecode
from tripmart.reports import demand, estimates, network, revenue, traffic
from tripmart.runtime import scratch_folder
from tripmart.sources.tables import (
    FLEETS,
    read_bundle,
    read_facts,
    read_fleet_bundles,
    read_zones,
)
from tripmart.storage import join


def daily_trips_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily trips with a 7-day average and month-to-date and year-ago counts."""
    return demand.daily_trips_trend(read_facts(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the week by pickup count."""
    return demand.weekday_hour_demand(read_facts(spark, data_dir))


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a borough's pickup count was an outlier for that weekday."""
    return demand.unusual_demand_days(
        read_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pickup zone's busiest 60-minute window."""
    return demand.zone_busiest_hour(read_facts(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that started within ten minutes of another trip on the same route."""
    return demand.shareable_trips(read_facts(spark, data_dir))


def fleet_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the yellow and green fleets' trips per month and pickup borough."""
    bundles = read_fleet_bundles(spark, data_dir)
    yellow, green = (
        [bundles[name] for name in FLEETS[fleet]] for fleet in ("yellow", "green")
    )
    return demand.fleet_share_by_borough(yellow, green, read_zones(spark, data_dir))


def monthly_kpi_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs with month-over-month and year-over-year growth."""
    return revenue.monthly_kpi_comparison(read_facts(spark, data_dir))


def payment_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and tips by payment type and rate code, with all subtotals."""
    return revenue.payment_rate_cube(
        read_facts(spark, data_dir), dim_payment_type(spark), dim_ratecode(spark)
    )


def zone_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly trips and revenue from pickup zone to borough to city."""
    return revenue.zone_revenue_rollup(
        read_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def top_zones_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten pickup zones with their rank in the previous month."""
    return revenue.top_zones_per_month(
        read_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by pickup and dropoff borough."""
    return revenue.borough_flow_matrix(
        read_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def incident_causes_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the incident rate by pickup zone and cause."""
    return revenue.incident_causes_by_zone(read_facts(spark, data_dir))


def robust_cost_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and trimmed mean cost per mile by hour."""
    return revenue.robust_cost_per_mile(read_facts(spark, data_dir))


def surcharges_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum surcharges per month, distinguishing fees not yet introduced from zero amounts."""
    return revenue.surcharges_by_month(
        [read_bundle(spark, data_dir, name) for name in FLEETS["yellow"]]
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and upper-percentile trip durations for each zone pair."""
    return traffic.route_duration_percentiles(read_facts(spark, data_dir))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median speed by pickup borough and hour of day."""
    return traffic.speed_by_hour(
        read_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent trips per day."""
    return traffic.peak_concurrent_trips(read_facts(spark, data_dir))


def zone_net_flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net flow of cabs by zone and hour of day."""
    return traffic.zone_net_flow_by_hour(read_facts(spark, data_dir))


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the wait time from a dropoff to the next pickup within each zone."""
    return traffic.wait_for_next_pickup(read_facts(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank in the trip graph."""
    return network.zone_flow_rank(read_facts(spark, data_dir))


def zone_travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix of shortest travel times between zones."""
    return network.zone_travel_time_matrix(read_facts(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchments by following each zone's most common destination."""
    return network.zone_catchments(read_facts(spark, data_dir))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and upper percentiles of duration, distance and total amount."""
    return estimates.trip_quantiles(read_facts(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly route sketches and use them to estimate distinct routes per period."""
    sketches = _materialize_as_parquet(
        estimates.route_sketches(read_facts(spark, data_dir)), "route_sketches"
    )
    return estimates.distinct_routes(sketches)


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes whose share of all trips meets a minimum threshold."""
    return estimates.busiest_routes(read_facts(spark, data_dir))


def approx_kpis_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a 10% random sample of trips and use it to estimate monthly incident rates."""
    facts = read_facts(spark, data_dir)
    return estimates.kpis_from_sample(
        facts, _materialize_as_parquet(estimates.sample_trips(facts), "trip_sample")
    )


def _materialize_as_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to Parquet in a scratch directory and read it back."""
    spark = df.sparkSession
    path = join(scratch_folder(spark, "estimates"), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
