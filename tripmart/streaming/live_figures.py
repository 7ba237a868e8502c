"""Streaming aggregations that update dashboard metrics as raw trips arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_last, lit
from pyspark.sql.streaming import StreamingQuery

from tripmart.dashboard.panels import top_zones
from tripmart.dashboard.tally import KPI_MEASURES, monthly_kpis, roll_up
from tripmart.functions.clock import month_key, truncate_to_hour
from tripmart.functions.money import cents, cents_to_dollars
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.facts import project_fact
from tripmart.schema import PICKUP, PICKUP_MONTH, PICKUP_ZONE
from tripmart.streaming.feed import Feed
from tripmart.streaming.stores import (
    BATCH_ID_COLUMN,
    update_running_totals,
    overwrite_partitions,
    read_latest_batch,
    read_output,
    get_totals_path,
)


def track_monthly_kpis(feed: Feed, output: str) -> StreamingQuery:
    """Maintain one output row of KPIs per month.

    The state holds one aggregate per month, and a batch overwrites only the months it updated.
    """

    def write_batch(updated_df: DataFrame, _batch_id: int) -> None:
        overwrite_partitions(monthly_kpis(updated_df), get_totals_path(output), "month")

    feed = feed.for_small_state()
    aggregates_df = roll_up(_read_fact_stream(feed), [PICKUP_MONTH], KPI_MEASURES)
    return feed.start_batches(
        aggregates_df.writeStream.outputMode("update"), output, write_batch
    )


def read_monthly_kpis(feed: Feed, output: str) -> DataFrame:
    """Read the KPIs written by ``track_monthly_kpis``."""
    kpi_fields = (
        "trips bigint, revenue double, avg_minutes double, incidence_rate double"
    )
    return read_output(
        feed.spark, get_totals_path(output), f"month string, {kpi_fields}"
    )


def track_top_zones(
    feed: Feed, output: str, zones: DataFrame | None, k: int = 10
) -> StreamingQuery:
    """Write the top ``k`` pickup zones by revenue after every batch.

    The state holds the revenue of every zone, since any of them may later enter the ranking. Each
    batch commits its ranking to a new partition, so readers always see a complete snapshot.
    """

    def write_batch(revenue_df: DataFrame, batch_id: int) -> None:
        ranking_df = top_zones(revenue_df, zones, k=k).withColumn(
            BATCH_ID_COLUMN, lit(batch_id)
        )
        overwrite_partitions(ranking_df, get_totals_path(output), BATCH_ID_COLUMN)

    feed = feed.for_small_state()
    aggregates_df = roll_up(_read_fact_stream(feed), [PICKUP_ZONE], ["cents"])
    return feed.start_batches(
        aggregates_df.writeStream.outputMode("complete"), output, write_batch
    )


def read_top_zones(feed: Feed, output: str) -> DataFrame:
    """Read the latest ranking written by ``track_top_zones``, highest revenue first."""
    schema = (
        "location_id bigint, zone_name string, borough string, total_revenue double, "
        "zone_label string"
    )
    ranking_df = read_latest_batch(feed.spark, get_totals_path(output), schema)
    return ranking_df.orderBy(
        desc_nulls_last("total_revenue"), asc_nulls_last("location_id")
    )


def track_hourly_demand(feed: Feed, output: str) -> StreamingQuery:
    """Maintain pickup counts and revenue per zone and hour, by event time.

    The number of hourly windows is unbounded and none ever closes, so their sums are kept in the
    output rather than in streaming state. A late row causes its month to be reaggregated.
    """

    def write_batch(trips_df: DataFrame, batch_id: int) -> None:
        partial_sums_df = (
            trips_df.groupBy(PICKUP_ZONE, truncate_to_hour(PICKUP).alias("hour_start"))
            .agg(count("*").alias("trips"), F.sum(cents("total_amount")).alias("cents"))
            .withColumn(PICKUP_MONTH, month_key("hour_start"))
        )
        update_running_totals(
            partial_sums_df, batch_id, output, PICKUP_MONTH, ["trips", "cents"]
        )

    return feed.start_batches(_read_fact_stream(feed).writeStream, output, write_batch)


def read_hourly_demand(feed: Feed, output: str) -> DataFrame:
    """Read the hourly aggregates written by ``track_hourly_demand``."""
    schema = (
        f"{PICKUP_ZONE} bigint, hour_start timestamp_ntz, trips bigint, cents double, "
        f"{PICKUP_MONTH} string"
    )
    hourly_df = read_output(feed.spark, get_totals_path(output), schema)
    return hourly_df.select(
        PICKUP_ZONE, "hour_start", "trips", cents_to_dollars("cents").alias("revenue")
    )


def _read_fact_stream(feed: Feed) -> DataFrame:
    return project_fact(clean_trips(feed.rows()))
