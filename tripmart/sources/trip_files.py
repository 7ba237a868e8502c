"""Read and write monthly trip files. A "file" is a Parquet file or a folder of Parquet part files.

Schemas drift over the years in ways that schema merging rejects, such as a count stored as a
double in one year and as an integer in the next. Every file is therefore read with its own schema.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tripmart.months import (
    validate_month,
    parse_file_month,
    monthly_file_name,
    months_in_year,
)
from tripmart.operators.columns import union_months
from tripmart.operators.literals import literal_table
from tripmart.runtime import run_in_parallel
from tripmart.schema import PICKUP, SOURCE_FILE, SOURCE_MONTH
from tripmart.storage import Storage, base_name, escape_glob, join

# The name of the pickup timestamp column identifies a file's fleet.
FLEET_PICKUP_COLUMNS = {"yellow": PICKUP, "green": "lpep_pickup_datetime"}

_MAX_CONCURRENT_FOOTER_READS = 32


class CorruptFileError(OSError):
    """The number of rows read does not match the row count in the Parquet footer."""


@dataclass(frozen=True)
class TripFile:
    """A source trip file, identified by its path."""

    path: str

    @property
    def name(self) -> str:
        return base_name(self.path)

    @property
    def month(self) -> str | None:
        """The month parsed from the file name, or None if there is none."""
        return parse_file_month(self.name)


def list_trip_files(spark: SparkSession, source: str) -> list[TripFile]:
    """List the files in a landing folder, or just ``source`` if it is itself a trip file."""
    storage = Storage(spark)
    if not storage.exists(source):
        raise FileNotFoundError(source)
    if base_name(source).endswith(".parquet") or not storage.is_folder(source):
        return [TripFile(source)]
    return [TripFile(join(source, name)) for name in storage.names_in(source)]


def list_year(
    spark: SparkSession, folder: str, year: int, fleet: str = "yellow"
) -> list[TripFile]:
    """List the files that match the year's twelve standard monthly names, ignoring all others."""
    expected_names = {monthly_file_name(month, fleet) for month in months_in_year(year)}
    return [
        file for file in list_trip_files(spark, folder) if file.name in expected_names
    ]


def scan_trips(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read one raw or cleaned file without transformation.

    Corrupt pages raise an error regardless of the session config. Missing pages can go undetected,
    so jobs that persist what they read also call ``check_all_rows_read``.
    """
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    return (reader.schema(schema) if schema else reader).parquet(escape_glob(path))


def detect_fleet(trips: DataFrame) -> str | None:
    """Detect the fleet from a raw file's column names, or return None if no fleet matches."""
    columns = {name.lower() for name in trips.columns}
    return next(
        (
            fleet
            for fleet, pickup_col in FLEET_PICKUP_COLUMNS.items()
            if pickup_col in columns
        ),
        None,
    )


def check_all_rows_read(
    spark: SparkSession, paths: Sequence[str], rows_read: int
) -> None:
    """Raise ``CorruptFileError`` unless the files' footer row counts sum to ``rows_read``.

    Spark assigns a row group to the task whose split contains its midpoint. If a file has lost so
    many bytes that the midpoint is past the end of the file, the row group is silently skipped.
    """
    expected_rows = sum(
        run_in_parallel(spark, lambda path: _read_footer_row_count(spark, path), paths)
    )
    if expected_rows != rows_read:
        names = ", ".join(map(base_name, paths))
        raise CorruptFileError(
            f"Only {rows_read} of {expected_rows} rows can be read from {names}"
        )


def check_file_integrity(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise ``CorruptFileError`` for a file with missing pages. Only footers are read."""

    def check_file(path: str) -> None:
        reader = spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=False)
        readable_rows = reader.schema("unread int").parquet(escape_glob(path)).count()
        check_all_rows_read(spark, [path], readable_rows)

    run_in_parallel(spark, check_file, paths)


def _read_footer_row_count(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = Storage(spark).resolve(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_conf.setInt(
        "parquet.metadata.read.parallelism", _MAX_CONCURRENT_FOOTER_READS
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footers = reader.readAllFootersInParallel(
        hadoop_conf, file_system.getFileStatus(hadoop_path)
    )
    parts = (
        footer.getParquetMetadata().getBlocks().toArray()
        for footer in footers.toArray()
    )
    return sum(
        row_group.getRowCount() for row_groups in parts for row_group in row_groups
    )


def scan_files(spark: SparkSession, files: Iterable[TripFile]) -> DataFrame:
    """Union raw files of any schema, adding ``source_file`` and ``source_month`` for lineage."""

    def scan_file(file: TripFile) -> DataFrame:
        return scan_trips(spark, file.path).select(
            lit(file.name).alias(SOURCE_FILE),
            lit(file.month).cast("string").alias(SOURCE_MONTH),
            "*",
        )

    empty_df = literal_table(spark, [], f"{SOURCE_FILE} string, {SOURCE_MONTH} string")
    return union_months(run_in_parallel(spark, scan_file, files) or [empty_df])


def scan_year(
    spark: SparkSession, folder: str, *years: int, fleet: str = "yellow"
) -> DataFrame:
    """Read the monthly files of one or more years with ``source_month``, skipping missing ones."""
    files = [file for year in years for file in list_year(spark, folder, year, fleet)]
    return scan_files(spark, files).drop(SOURCE_FILE)


def clean_copy_path(folder: str, month: str) -> str:
    """Return the path of a month's cleaned copy. Like any trip file, it is named by month."""
    return join(folder, f"clean_{validate_month(month)}.parquet")


def write_clean(
    clean_df: DataFrame,
    folder: str,
    month: str,
    validate: Callable[[], None] = lambda: None,
) -> str:
    """Write a month's cleaned rows, overwriting any existing copy, and return the output path.

    Rows are first written to a hidden staging folder next to the output, then ``validate`` may
    reject them by raising. An existing copy is untouched until staging and validation succeed.
    """
    storage = Storage(clean_df.sparkSession)
    output_df = clean_df.drop(SOURCE_MONTH)
    path = clean_copy_path(folder, month)
    staging_dir = join(folder, f".draft-{uuid.uuid4().hex}")
    staged_path = join(staging_dir, base_name(path))
    try:
        output_df.write.parquet(staged_path)
        validate()
    except BaseException:
        _delete_temp_output(storage, staging_dir)
        raise
    if storage.exists(path):
        scan_trips(storage.spark, staged_path, output_df.schema).write.mode(
            "overwrite"
        ).parquet(path)
    else:
        storage.move(staged_path, path)
    _delete_temp_output(storage, staging_dir)
    return path


def _delete_temp_output(storage: Storage, staging_dir: str) -> None:
    file_system, hadoop_path = storage.resolve(staging_dir)
    file_system.delete(hadoop_path, True)
