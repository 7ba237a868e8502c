"""Spark runtime helpers for shared scratch space, reliable checkpoints and parallel jobs."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripmart.storage import Storage, join

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARALLEL_JOBS = 6


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting the checkpoint directory if unset.

    The folder must be configured explicitly on a cluster. Only local mode, where executors are
    threads on one machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            configured_dir
            or _register_exit_cleanup(spark, tempfile.mkdtemp(prefix="tripmart-"))
        )
    return configured_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted on application exit."""
    path = join(shared_folder(spark), f"tripmart-{purpose}-{uuid.uuid4().hex}")
    Storage(spark).make_folder(path)
    return _register_exit_cleanup(spark, path)


def _register_exit_cleanup(spark: SparkSession, new_folder: str) -> str:
    """Register a newly created folder for deletion on application exit and return its path."""
    file_system, hadoop_path = Storage(spark).resolve(new_folder)
    file_system.deleteOnExit(hadoop_path)
    return new_folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides that affect no other job."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def run_in_parallel[Item, Result](
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = PARALLEL_JOBS,
) -> list[Result]:
    """Run one Spark job per item concurrently and return the results in input order.

    Overlapping the jobs keeps the cluster busy while any one of them plans, commits or waits for
    a straggler task. After a failure, running jobs finish and pending jobs are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Each wrapper holds its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
