"""Streaming trip ingestion: fact loading, deduplication and quarantine of invalid rows."""

from collections import Counter
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    floor,
    lit,
    pmod,
    rand,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.functions import rules
from tripmart.functions.clock import calendar_date
from tripmart.functions.values import as_column
from tripmart.operators.cleaning import clean_trips, conform, fill_surcharges
from tripmart.operators.columns import nans_to_null
from tripmart.operators.facts import project_fact
from tripmart.operators.literals import literal_table
from tripmart.schema import (
    FACT_SCHEMA,
    PICKUP,
    PICKUP_DATE,
    PICKUP_MONTH,
    SOURCE_FILE,
    SOURCE_MONTH,
)
from tripmart.storage import join
from tripmart.streaming.feed import Feed
from tripmart.streaming.stores import (
    BATCH_ID_COLUMN,
    BatchLog,
    update_running_totals,
    read_output,
    get_totals_path,
)

OUTCOME = "outcome"
# Maximum batch size, in rows, for which row hashes are broadcast.
SMALL_BATCH_ROWS = 1_000_000
# Target number of rows per deduplication task, regardless of batch size or existing output size.
ROWS_PER_TASK = 250_000
_TASK = "_task"


def ingest_new_months(feed: Feed, output: str) -> StreamingQuery:
    """Clean each new file and append its facts, partitioned by month, exactly once.

    The file sink's commit log hides the files of an uncommitted batch from readers. Using this sink
    also means that no other job may write to the directory, and that file integrity is checked only
    at startup. If files may be corrupt, schedule the job rather than setting a trigger interval.
    """
    facts_df = project_fact(clean_trips(feed.rows()))
    writer = facts_df.writeStream.format("parquet").option("path", _rows_path(output))
    return feed.start(writer.partitionBy(PICKUP_MONTH), output)


def read_ingested_facts(feed: Feed, output: str) -> DataFrame:
    """Read the facts committed by ``ingest_new_months``, including ``pickup_month``."""
    return read_output(
        feed.spark, _rows_path(output), _with_string_fields(FACT_SCHEMA, PICKUP_MONTH)
    )


def ingest_without_repeats(feed: Feed, output: str) -> StreamingQuery:
    """Ingest valid rows, deduplicating across all files and batches.

    Rows are compared on their raw values, except that NaN equals null. They are deduplicated
    against the output itself: a state store would grow without bound, whereas duplicates share a
    pickup date, so a batch only needs to read the date partitions it touches. A small batch also
    prefilters those with a broadcast semi join on its row hashes before the shuffle.

    Rows are shuffled once, into fixed-size tasks that deduplicate and write them. A larger batch
    therefore needs more tasks, but no more memory per task.
    """
    batch_log = BatchLog(
        feed.spark, _rows_path(output), _deduplicated_schema(feed), PICKUP_DATE
    )

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        incoming_df = (
            nans_to_null(conform(raw_df).filter(rules.is_clean()))
            .drop(SOURCE_FILE)
            .withColumnRenamed(SOURCE_MONTH, PICKUP_MONTH)
            .withColumn(PICKUP_DATE, calendar_date(PICKUP))
        )
        columns = list(map(as_column, incoming_df.columns))
        row_hash = xxhash64(*columns)
        per_day, hot_hashes = _count_days_and_find_hot_hashes(incoming_df, row_hash)
        existing_df = batch_log.read(per_day).filter(col(BATCH_ID_COLUMN) < batch_id)
        if per_day.total() <= SMALL_BATCH_ROWS:
            hashes_df = broadcast(incoming_df.select(row_hash.alias("_hash")))
            existing_df = existing_df.join(
                hashes_df, row_hash == col("_hash"), "left_semi"
            )
            # Each incoming row has at most one duplicate in the existing output.
            existing_per_day = per_day
        else:
            counts_df = existing_df.groupBy(PICKUP_DATE).count()
            existing_per_day = Counter(
                dict(counts_df.select(_pickup_date_string(), "count").collect())
            )
        incoming_df = _deduplicate_hot_rows(incoming_df, row_hash, hot_hashes)
        combined_df = incoming_df.withColumn(
            BATCH_ID_COLUMN, lit(batch_id)
        ).unionByName(existing_df)
        first_seen_df = (
            _spread_by_day(combined_df, row_hash, per_day + existing_per_day)
            .groupBy(_TASK, *columns)
            .agg(F.min(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN))
        )
        batch_log.write(
            first_seen_df.filter(col(BATCH_ID_COLUMN) == batch_id).drop(_TASK), batch_id
        )

    return feed.start_batches(feed.rows().writeStream, output, write_batch)


def read_distinct_trips(feed: Feed, output: str) -> DataFrame:
    """Read the output of ``ingest_without_repeats`` as cleaned trips.

    Null surcharges are filled only on read, because deduplication must distinguish null from 0.
    """
    return fill_surcharges(
        read_output(feed.spark, _rows_path(output), _deduplicated_schema(feed))
    )


def monitor_quality(feed: Feed, output: str) -> StreamingQuery:
    """Write every raw row partitioned by validation outcome, and maintain counts per file.

    The outcome is ``kept`` or the first rule that the row fails. Each has its own partition, so
    readers of valid rows never scan the quarantined ones. Counts are computed from the written
    rows, which audits the output and avoids evaluating the rules twice.
    """
    batch_log = BatchLog(
        feed.spark, _rows_path(output), _quality_outcome_schema(feed), OUTCOME
    )

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        classified_df = (
            conform(raw_df).withColumn(OUTCOME, rules.outcome()).drop(SOURCE_MONTH)
        )
        batch_log.write(classified_df.toDF(*raw_df.columns, OUTCOME), batch_id)
        written_df = batch_log.read(batch_log.partitions_of(batch_id), batch_id)
        counts_df = written_df.groupBy(SOURCE_FILE, OUTCOME).agg(
            count("*").alias("n_rows")
        )
        update_running_totals(counts_df, batch_id, output, OUTCOME, ["n_rows"])

    return feed.start_batches(feed.rows().writeStream, output, write_batch)


def read_quality_counts(feed: Feed, output: str) -> DataFrame:
    """Read the row counts per file and outcome maintained by ``monitor_quality``."""
    schema = f"{SOURCE_FILE} string, {OUTCOME} string, n_rows bigint"
    return read_output(feed.spark, get_totals_path(output), schema)


def read_kept(feed: Feed, output: str) -> DataFrame:
    """Read the raw rows that passed validation in ``monitor_quality``."""
    classified_df = read_output(
        feed.spark, _rows_path(output), _quality_outcome_schema(feed)
    )
    return classified_df.filter(col(OUTCOME) == rules.KEPT).drop(OUTCOME)


def read_quarantine(feed: Feed, output: str) -> DataFrame:
    """Read the raw rows quarantined by ``monitor_quality``, with the rule each one failed."""
    classified_df = read_output(
        feed.spark, _rows_path(output), _quality_outcome_schema(feed)
    )
    return classified_df.filter(col(OUTCOME) != rules.KEPT)


def _count_days_and_find_hot_hashes(
    rows: DataFrame, row_hash: Column
) -> tuple[Counter[str], list[int]]:
    """Count rows per day and, in the same pass, sample for hot hashes that would cause skew.

    About 20 of every ``ROWS_PER_TASK`` rows are sampled, so a hash sampled five times fills about a
    quarter of a task. Sampling affects only where duplicates are removed, never the result.
    """
    sampled_hash = when(rand(0) < 20 / ROWS_PER_TASK, row_hash).alias("_hash")
    hot_hashes = collect_list(when(col("count") >= 5, col("_hash")))
    daily_stats = (
        rows.select(PICKUP_DATE, sampled_hash)
        .groupBy(PICKUP_DATE, "_hash")
        .count()
        .groupBy(_pickup_date_string())
        .agg(F.sum("count"), hot_hashes)
        .collect()
    )
    return Counter({day: n for day, n, _ in daily_stats}), [
        h for *_, hashes in daily_stats for h in hashes
    ]


def _deduplicate_hot_rows(
    rows: DataFrame, row_hash: Column, hot_hashes: list[int]
) -> DataFrame:
    """Deduplicate the rows matching ``hot_hashes``, relying on map-side partial aggregation."""
    if not hot_hashes:
        return rows
    # Use a join: a filter on this many columns makes Spark infer exponentially many constraints.
    hashes_df = broadcast(
        literal_table(rows.sparkSession, zip(hot_hashes), "_hash bigint")
    )
    join_condition = row_hash == col("_hash")
    deduplicated_df = rows.join(hashes_df, join_condition, "left_semi").distinct()
    return rows.join(hashes_df, join_condition, "left_anti").unionByName(
        deduplicated_df
    )


def _spread_by_day(
    rows: DataFrame, row_hash: Column, per_day: Counter[str]
) -> DataFrame:
    """Repartition rows evenly by an added task ID column, co-locating duplicates.

    Days are assigned consecutive ranges sized by row count, and the hash gives each row its offset
    within its day's range. Each task covers a contiguous range, so a large day is split across
    tasks and a small one is written to few files.
    """
    spark = rows.sparkSession
    total_rows = per_day.total()
    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = max(ceil(total_rows / ROWS_PER_TASK), min(parallelism, len(per_day)), 1)
    days = sorted(per_day)
    row_counts = [per_day[day] for day in days]
    ranges_df = literal_table(
        spark,
        zip(days, accumulate(row_counts, initial=0), row_counts),
        f"{PICKUP_DATE} string, _start bigint, _length bigint",
    ).withColumn(PICKUP_DATE, col(PICKUP_DATE).cast("date"))
    position = col("_start") + pmod(row_hash, col("_length"))
    return (
        rows.join(broadcast(ranges_df), PICKUP_DATE, "left")
        .withColumn(_TASK, floor(position * num_tasks / max(total_rows, 1)).cast("int"))
        .drop("_start", "_length")
        .repartitionById(num_tasks, _TASK)
    )


def _pickup_date_string() -> Column:
    return col(PICKUP_DATE).cast("string")


def _rows_path(output: str) -> str:
    return join(output, "rows")


def _deduplicated_schema(feed: Feed) -> StructType:
    lowercase_schema = StructType(
        [StructField(f.name.lower(), f.dataType) for f in feed.schema]
    )
    return _with_string_fields(lowercase_schema, PICKUP_MONTH).add(PICKUP_DATE, "date")


def _quality_outcome_schema(feed: Feed) -> StructType:
    return _with_string_fields(feed.schema, SOURCE_FILE, OUTCOME)


def _with_string_fields(schema: StructType, *names: str) -> StructType:
    return StructType([*schema, *(StructField(name, StringType()) for name in names)])
