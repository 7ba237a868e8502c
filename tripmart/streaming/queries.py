"""Query entry points that run the streaming jobs over a data directory.

A bundle's files are moved to a scratch landing directory in several deliveries. The job is
restarted for each one, so only its checkpoint and output carry over between deliveries.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.clock import calendar_date
from tripmart.functions.money import sum_dollars
from tripmart.runtime import scratch_folder
from tripmart.schema import PICKUP
from tripmart.sources.bundles import move_to_landing, unpack
from tripmart.sources.tables import YELLOW, YELLOW_RESENT, read_bundle, read_zones
from tripmart.streaming import ingest, live_figures
from tripmart.streaming.feed import Feed

Job = Callable[[Feed, str], StreamingQuery]
Delivery = list[tuple[str, str]]


def stream_ingest_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each new file's cleaned trips to the facts exactly once; return the facts."""
    deliveries = [*_split_into_two_deliveries(spark, data_dir), []]
    return ingest.read_ingested_facts(
        *_replay(spark, deliveries, ingest.ingest_new_months)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming rows and quarantine failures; return the counts per file and outcome."""
    deliveries = _split_into_two_deliveries(spark, data_dir)
    return ingest.read_quality_counts(
        *_replay(spark, deliveries, ingest.monitor_quality)
    )


def stream_drop_resent_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate two overlapping deliveries; return the daily totals."""
    original, resent = (
        unpack(read_bundle(spark, data_dir, name)) for name in (YELLOW, YELLOW_RESENT)
    )
    # The file source reads each path only once, so re-sent files need distinct names.
    deliveries = [
        list(original.items()),
        [(f"resent_{name}", path) for name, path in resent.items()],
    ]
    trips_df = ingest.read_distinct_trips(
        *_replay(spark, deliveries, ingest.ingest_without_repeats)
    )
    return trips_df.groupBy(calendar_date(PICKUP).alias("date")).agg(
        count("*").alias("trips"), sum_dollars("total_amount").alias("revenue")
    )


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each month's trip count, revenue, mean duration and incident rate."""
    job = live_figures.track_monthly_kpis
    return live_figures.read_monthly_kpis(
        *_replay(spark, _split_into_two_deliveries(spark, data_dir), job)
    )


def stream_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the top ten pickup zones by revenue."""
    job = partial(live_figures.track_top_zones, zones=read_zones(spark, data_dir))
    return live_figures.read_top_zones(
        *_replay(spark, _split_into_two_deliveries(spark, data_dir), job)
    )


def stream_zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute pickups and revenue per zone and hour, including out-of-order trips."""
    job = live_figures.track_hourly_demand
    return live_figures.read_hourly_demand(
        *_replay(spark, _split_into_two_deliveries(spark, data_dir), job)
    )


def _split_into_two_deliveries(spark: SparkSession, data_dir: str) -> list[Delivery]:
    """Split the files by alternating months, so that the second delivery arrives out of order."""
    files = list(unpack(read_bundle(spark, data_dir, YELLOW)).items())
    return [files[0::2], files[1::2]]


def _replay(
    spark: SparkSession, deliveries: Iterable[Delivery], job: Job
) -> tuple[Feed, str]:
    feed = Feed(spark, scratch_folder(spark, "landing"))
    output = scratch_folder(spark, "stream")
    for files in deliveries:
        move_to_landing(spark, files, feed.landing)
        job(feed, output).awaitTermination()
    return feed, output
