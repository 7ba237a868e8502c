"""Helpers for bundles: tables that combine many monthly files, identified by ``source_file``."""

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.clock import month_from_path
from tripmart.runtime import run_in_parallel, create_isolated_session, scratch_folder
from tripmart.schema import SOURCE_FILE
from tripmart.storage import Storage, join

# Maximum concurrent output writers per task. Beyond this, the task sorts remaining rows by file.
_OPEN_FILES = 32


def delivered_months(bundle: DataFrame) -> set[str]:
    """Return the distinct months in a bundle's file names. Low cardinality makes collect safe."""
    months = (
        bundle.select(SOURCE_FILE)
        .distinct()
        .select(month_from_path(SOURCE_FILE))
        .distinct()
    )
    return {month for (month,) in months.collect() if month is not None}


def unpack(bundle: DataFrame) -> dict[str, str]:
    """Write a bundle to scratch space partitioned by source file; return the paths by file name.

    Runs in one pass without a shuffle: each task writes its own part files, so a large source file
    becomes a folder of many parts. Concurrent output writers let tasks stream rows out; by default
    Spark would buffer all of them, uncompressed, to sort by the partition column.
    """
    spark = bundle.sparkSession
    folder = join(scratch_folder(spark, "unpacked"), "files")
    write_session = create_isolated_session(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES}
    )
    temp_db = spark.conf.get("spark.sql.globalTempDatabase")
    view_name = f"bundle_{uuid.uuid4().hex}"
    bundle.createGlobalTempView(view_name)
    try:
        write_session.table(f"{temp_db}.{view_name}").write.partitionBy(
            SOURCE_FILE
        ).parquet(folder)
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    return {
        unquote(partition_dir.removeprefix(f"{SOURCE_FILE}=")): join(
            folder, partition_dir
        )
        for partition_dir in Storage(spark).names_in(folder)
    }


def move_to_landing(
    spark: SparkSession, files: Iterable[tuple[str, str]], landing: str
) -> None:
    """Move each unpacked file, given as a ``(name, path)`` pair, to ``landing/name``."""
    storage = Storage(spark)
    for name, path in files:
        if "/" in name or name.startswith(("_", ".")):
            raise ValueError(f"{name!r} cannot be the name of a trip file")
        storage.move(path, join(landing, name))


def unpack_to_landing(*bundles: DataFrame) -> str:
    """Unpack bundles into one new landing folder in scratch space and return its path."""
    spark = bundles[0].sparkSession
    landing = scratch_folder(spark, "landing")
    for files in run_in_parallel(spark, unpack, bundles):
        move_to_landing(spark, files.items(), landing)
    return landing
