"""Revenue reports.

Trips are pre-aggregated by zone, route or code before dimension joins and window functions, so
even a zone with a third of all trips causes no data skew in those steps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping,
    hour,
    isnotnull,
    lag,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from tripmart.dashboard.tally import KPI_MEASURES, monthly_kpis, roll_up
from tripmart.functions.clock import month_key, calendar_months_between, shift_month
from tripmart.functions.money import cents, cents_to_dollars, sum_cents_as_dollars
from tripmart.functions.trips import cost_per_mile, incident_causes, incident_flag
from tripmart.operators.cleaning import (
    clean_trips,
    filter_positive_distance,
    filter_positive_total,
)
from tripmart.operators.columns import union_all
from tripmart.operators.dimensions import add_zone_names, with_borough
from tripmart.operators.literals import literal_table
from tripmart.operators.order_statistics import (
    MEDIAN,
    continuous_statistics,
    trimmed_mean,
)
from tripmart.operators.series import with_lags
from tripmart.schema import (
    DROPOFF_ZONE,
    PICKUP,
    PICKUP_MONTH,
    PICKUP_ZONE,
    ROUTE,
    SURCHARGES,
)

UNLISTED = "Unlisted"
SUBTOTAL = "All"


def monthly_kpi_comparison(facts: DataFrame) -> DataFrame:
    """Return monthly KPIs with month-over-month and year-over-year trip count ratios."""
    lag_offsets = {"vs_prior_month": 1, "vs_prior_year": 12}
    kpis = monthly_kpis(roll_up(facts, [PICKUP_MONTH], KPI_MEASURES))
    lagged_kpis = with_lags(kpis, [], "month", "trips", lag_offsets, shift_month)
    return lagged_kpis.withColumns(
        {name: col("trips") / col(name) for name in lag_offsets}
    )


def payment_rate_cube(
    facts: DataFrame, payment_types: DataFrame, rate_codes: DataFrame
) -> DataFrame:
    """Aggregate trips, revenue and tips by payment type and rate code, with ``All`` subtotals."""
    labeled_totals = (
        facts.groupBy("payment_type_id", "ratecode_id")
        .agg(
            count("*").alias("trips"),
            F.sum(cents("total_amount")).alias("revenue"),
            F.sum(cents("tip_amount")).alias("tips"),
        )
        .join(payment_types, "payment_type_id", "left")
        .join(rate_codes, "ratecode_id", "left")
        .withColumnsRenamed(
            {"payment_description": "payment", "ratecode_description": "ratecode"}
        )
        .fillna(UNLISTED)
    )
    cube = (
        labeled_totals.cube("payment", "ratecode")
        .agg(
            F.sum("trips").alias("trips"),
            *(sum_cents_as_dollars(c).alias(c) for c in ("revenue", "tips")),
        )
        .fillna(SUBTOTAL)
    )
    # Spark's cube omits the grand total row when the input is empty.
    grand_total = literal_table(
        facts.sparkSession, [(SUBTOTAL, SUBTOTAL)], "payment string, ratecode string"
    )
    return cube.join(grand_total, ["payment", "ratecode"], "full").fillna(0)


def zone_revenue_rollup(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up monthly trips and revenue by zone, borough and city, with share of parent revenue."""
    zone_totals = with_borough(
        _aggregate_by_month_and_zone(facts), zones, "location_id"
    )
    city_keys = ["month"]
    borough_keys = ["month", "borough"]
    zone_keys = ["month", "borough", "location_id"]
    level_name = (
        when(grouping("borough") == 1, "city")
        .when(grouping("location_id") == 1, "borough")
        .otherwise("zone")
    )
    rollup = zone_totals.groupingSets(
        [zone_keys, borough_keys, city_keys], *zone_keys
    ).agg(
        level_name.alias("level"),
        F.sum("trips").alias("trips"),
        sum_cents_as_dollars("cents").alias("revenue"),
    )

    def get_level_revenue(level: str, keys: Sequence[str]) -> Column:
        level_revenue = when(col("level") == level, col("revenue"))
        return F.max(level_revenue).over(Window.partitionBy(*keys))

    parent_revenue = when(
        col("level") != "zone", get_level_revenue("city", city_keys)
    ).otherwise(get_level_revenue("borough", borough_keys))
    return rollup.select(
        "month",
        "level",
        "borough",
        "location_id",
        "trips",
        "revenue",
        try_divide("revenue", parent_revenue).alias("revenue_share"),
    )


def top_zones_per_month(facts: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` pickup zones by revenue, with overall prior-month rank."""
    rank_window = Window.partitionBy("month").orderBy(desc("revenue"), "location_id")
    lag_window = Window.partitionBy("location_id").orderBy("month")
    is_consecutive_month = (
        calendar_months_between("month", lag("month").over(lag_window)) == 1
    )
    top_zones = (
        _aggregate_by_month_and_zone(facts.filter(isnotnull(PICKUP_ZONE)))
        .withColumn("revenue", cents_to_dollars(zeroifnull("cents")))
        .withColumn("rank", row_number().over(rank_window))
        .withColumn(
            "previous_rank", when(is_consecutive_month, lag("rank").over(lag_window))
        )
        .filter(col("rank") <= k)
    )
    return add_zone_names(top_zones, zones, "location_id").select(
        "month",
        "rank",
        "location_id",
        "zone_name",
        "borough",
        "revenue",
        "previous_rank",
    )


def _aggregate_by_month_and_zone(facts: DataFrame) -> DataFrame:
    totals = roll_up(facts, [PICKUP_MONTH, PICKUP_ZONE], ["trips", "cents"])
    return totals.withColumnsRenamed(
        {PICKUP_MONTH: "month", PICKUP_ZONE: "location_id"}
    )


def borough_flow_matrix(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by borough pair, with its share of the pickup borough's trips."""
    route_totals = facts.groupBy(*ROUTE).agg(
        count("*").alias("trips"), F.sum(cents("total_amount")).alias("cents")
    )
    borough_pickups = F.sum("trips").over(Window.partitionBy("pickup_borough"))
    return (
        route_totals.transform(with_borough, zones, PICKUP_ZONE, "pickup_borough")
        .transform(with_borough, zones, DROPOFF_ZONE, "dropoff_borough")
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.sum("trips").alias("trips"),
            sum_cents_as_dollars("cents").alias("revenue"),
        )
        .withColumn("share_of_pickups", col("trips") / borough_pickups)
    )


def incident_causes_by_zone(facts: DataFrame) -> DataFrame:
    """Count incidents by pickup zone and cause. A trip with several causes is one incident."""
    return (
        facts.groupBy(PICKUP_ZONE)
        .agg(
            count("*").alias("trips"),
            *(
                count_if(condition).alias(name)
                for name, condition in incident_causes().items()
            ),
            F.sum(incident_flag()).alias("incidents"),
        )
        .withColumn("incidence_rate", col("incidents") * 100.0 / col("trips"))
    )


def robust_cost_per_mile(facts: DataFrame, trim_percent: int = 1) -> DataFrame:
    """Compute the exact median and trimmed mean of cost per mile by pickup hour.

    Unlike the dashboard's simple mean, these are robust to outliers such as a 0.01-mile trip.
    """
    trips = (
        facts.filter(isnotnull(PICKUP))
        .transform(filter_positive_distance)
        .transform(filter_positive_total)
        .withColumn("hour_of_day", hour(PICKUP))
    )
    statistics = {"median_cost": MEDIAN, "trimmed_cost": trimmed_mean(trim_percent)}
    hourly_stats = continuous_statistics(
        trips, ["hour_of_day"], cost_per_mile(), statistics
    )
    return hourly_stats.withColumnRenamed("n", "trips")


def surcharges_by_month(bundles: Sequence[DataFrame]) -> DataFrame:
    """Clean raw bundles of any schema version and sum each surcharge by month.

    A total is null, not 0, for months whose files predate that surcharge column.
    """
    trips = union_all(clean_trips(bundle) for bundle in bundles)
    null_fee = lit(None).cast("double")
    trips = trips.withColumns(
        {fee: null_fee for fee in SURCHARGES if fee not in trips.columns}
    )
    return trips.groupBy(month_key(PICKUP).alias("month")).agg(
        count("*").alias("trips"),
        *(cents_to_dollars(F.sum(cents(fee))).alias(fee) for fee in SURCHARGES),
    )
