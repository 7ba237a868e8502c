"""Streaming source that reads raw trips from the landing directory."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index, url_decode, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tripmart.runtime import create_isolated_session
from tripmart.schema import SOURCE_FILE, YELLOW_FILE_SCHEMA
from tripmart.sources.trip_files import check_file_integrity
from tripmart.storage import Storage, escape_glob, join

# By default Spark ignores files more than a week older than the newest one it has seen.
_NO_AGE_LIMIT = "36500d"

SMALL_STATE_PARTITIONS = 4


@dataclass(frozen=True)
class Feed:
    """A landing directory of files with a common schema, and the trigger settings for reading it.

    Without an ``interval``, such as ``"10 minutes"``, a job processes the available files and
    stops. Files must appear atomically, for instance by being moved into the directory. A corrupt
    file fails the job, which can resume from its checkpoint once the file has been replaced.
    """

    spark: SparkSession
    landing: str
    schema: StructType = field(default_factory=lambda: YELLOW_FILE_SCHEMA, repr=False)
    interval: str | None = None
    batch_bytes: int = 256 * 2**30

    def rows(self) -> DataFrame:
        """Stream the raw rows of unprocessed files, adding the source file name."""
        return (
            self.spark.readStream.schema(self.schema)
            .options(
                recursiveFileLookup=True,
                maxBytesPerTrigger=self.batch_bytes,
                maxFileAge=_NO_AGE_LIMIT,
                ignoreCorruptFiles=False,
            )
            .parquet(escape_glob(self.landing))
            .select(self._file_name().alias(SOURCE_FILE), "*")
        )

    def start(self, writer: DataStreamWriter, output: str) -> StreamingQuery:
        """Start a streaming query, storing its checkpoint with its output to keep them in sync."""
        self.check_arrivals(output)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", join(output, "progress"))
            .trigger(**trigger)
            .start()
        )

    def start_batches(
        self,
        writer: DataStreamWriter,
        output: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that validates new files, then calls ``write_batch``, per micro-batch."""

        def validate_and_write(batch_df: DataFrame, batch_id: int) -> None:
            self.check_arrivals(output)
            write_batch(batch_df, batch_id)

        return self.start(writer.foreachBatch(validate_and_write), output)

    def check_arrivals(self, output: str) -> None:
        """Validate unchecked files, raising ``CorruptFileError`` if Parquet pages are missing.

        The stream would otherwise treat such a file as empty and never read its path again.
        """
        storage = Storage(self.spark)
        marker_dir = join(output, "checked")
        storage.make_folder(marker_dir)
        new_files = sorted(
            set(storage.names_in(self.landing)) - set(storage.names_in(marker_dir))
        )
        check_file_integrity(
            self.spark, [join(self.landing, name) for name in new_files]
        )
        for name in new_files:
            storage.write_line(join(marker_dir, name), "whole")

    def for_small_state(self) -> "Feed":
        """Copy this feed into an isolated session tuned for a few hundred rows of state.

        A stream inherits its session's shuffle partition count at startup and commits one state
        file per partition per batch. With the thousands that suit batch jobs, overhead dominates.
        """
        session = create_isolated_session(
            self.spark, {"spark.sql.shuffle.partitions": SMALL_STATE_PARTITIONS}
        )
        return replace(self, spark=session)

    def _file_name(self) -> Column:
        """Return the name of the top-level landing file or part-file directory a row came from."""
        depth = Storage(self.spark).qualified(self.landing).rstrip("/").count("/")
        entry_path = substring_index("_metadata.file_path", "/", depth + 2)
        encoded_name = substring_index(entry_path, "/", -1)
        # The path is a URI, so a plus sign is literal and must not be decoded as a space.
        decoded_name = url_decode(F.replace(encoded_name, lit("+"), lit("%2B")))
        return when(encoded_name.contains("%"), decoded_name).otherwise(encoded_name)
