"""Helpers for inspecting warehouse contents and scan metrics."""

from pathlib import Path
from urllib.parse import urlparse

from tripmart.schema import FACT_TABLE


def count_trips_by_month(warehouse):
    return dict(warehouse.facts().groupBy("pickup_month").count().collect())


def get_fact_dir(warehouse):
    return Path(urlparse(warehouse.location(FACT_TABLE)).path)


def list_fact_files(warehouse, month_pattern="*"):
    """Map each data file in the matching month partitions to its modification time."""
    files = get_fact_dir(warehouse).glob(f"pickup_month={month_pattern}/*.parquet")
    return {file: file.stat().st_mtime_ns for file in files}


def count_scanned_rows(collected_df):
    """Return the Parquet scan's output row count for an already collected, shuffle-free query."""
    scan = collected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
