"""Idempotent Parquet sinks for micro-batches.

After a failure Spark replays the last batch with the same batch ID. Rows are partitioned by that ID
and written in overwrite mode, so the retry replaces the first attempt.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import LongType, StructField, StructType

from tripmart.functions.values import as_column
from tripmart.operators.literals import literal_table
from tripmart.storage import Storage, escape_glob, join

BATCH_ID_COLUMN = "batch"


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite the partitions present in ``df``, leaving all others untouched."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path)


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's output with ``schema``, or return an empty DataFrame if there is none yet."""
    empty_df = literal_table(spark, [], schema)
    if not Storage(spark).exists(path):
        return empty_df
    output_df = spark.read.schema(schema).parquet(escape_glob(path))
    return output_df.select(*map(as_column, empty_df.columns))


def read_latest_batch(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the latest batch of an output that is partitioned only by batch ID."""
    storage = Storage(spark)
    names = storage.names_in(path) if storage.exists(path) else []
    latest_id = max(
        (int(name.removeprefix(f"{BATCH_ID_COLUMN}=")) for name in names), default=0
    )
    return read_output(spark, join(path, f"{BATCH_ID_COLUMN}={latest_id}"), schema)


@dataclass(frozen=True)
class BatchLog:
    """A log of every batch's rows, partitioned by a string or date column and then by batch ID."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        batch_df = df.withColumn(BATCH_ID_COLUMN, lit(batch_id))
        overwrite_partitions(batch_df, self.path, self.partition, BATCH_ID_COLUMN)

    def partitions_of(self, batch_id: int) -> list[str]:
        """Return the partition values that a batch wrote rows for."""
        storage = Storage(self.spark)
        values = (name.partition("=")[2] for name in storage.names_in(self.path))
        return [
            value for value in values if storage.exists(self._folder(value, batch_id))
        ]

    def read(
        self, partition_values: Iterable[str], batch_id: int | None = None
    ) -> DataFrame:
        """Read the given partitions for one or all batches, without listing other directories."""
        schema = StructType([*self.schema, StructField(BATCH_ID_COLUMN, LongType())])
        candidate_paths = (self._folder(value, batch_id) for value in partition_values)
        existing_paths = list(filter(Storage(self.spark).exists, candidate_paths))
        if not existing_paths:
            return literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(escape_glob, existing_paths))

    def _folder(self, value: str, batch_id: int | None) -> str:
        directory = join(self.path, f"{self.partition}={value}")
        return (
            directory
            if batch_id is None
            else join(directory, f"{BATCH_ID_COLUMN}={batch_id}")
        )


def update_running_totals(
    partial_sums_df: DataFrame,
    batch_id: int,
    output: str,
    partition_col: str,
    measures: Sequence[str],
) -> None:
    """Add one batch's partial sums to the running totals in ``output``.

    The partial sums are logged. Each partition's totals record the last batch ID applied, and only
    later logged sums are added: none for a replayed batch, and all if the totals were lost.
    Nothing is held in memory between batches, so state cannot exhaust executor memory and there is
    no cutoff for late data.
    """
    spark = partial_sums_df.sparkSession
    path = get_totals_path(output)
    batch_log = BatchLog(
        spark, join(output, "partials"), partial_sums_df.schema, partition_col
    )
    batch_log.write(partial_sums_df, batch_id)
    affected_partitions = batch_log.partitions_of(batch_id)
    logged_df = batch_log.read(affected_partitions)
    existing_df = read_output(spark, path, logged_df.schema).filter(
        col(partition_col).isin(affected_partitions) & isnotnull(BATCH_ID_COLUMN)
    )
    is_applied = lit(False)
    for value, last_batch_id in (
        existing_df.groupBy(partition_col).max(BATCH_ID_COLUMN).collect()
    ):
        is_applied |= (col(partition_col) == value) & (
            col(BATCH_ID_COLUMN) <= last_batch_id
        )
    group_keys = [name for name in partial_sums_df.columns if name not in measures]
    totals_df = (
        existing_df.unionByName(logged_df.filter(~is_applied))
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    overwrite_partitions(
        totals_df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("long")),
        path,
        partition_col,
    )


def get_totals_path(output: str) -> str:
    """Return the path where a job stores its current aggregates."""
    return join(output, "totals")
