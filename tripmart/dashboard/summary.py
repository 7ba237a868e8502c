"""Summary tables that serve the month list and every panel without scanning the fact table.

One table is aggregated by date and pickup zone, the other by date and hour. Once they exist, every
job that modifies the fact table maintains them: it drops the summary partitions for the affected
months first, then rebuilds any missing months afterwards. An interrupted job can leave missing
partitions, which the next reader or job rebuilds, but never stale data.
"""

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from tripmart.dashboard.refresh import Dashboard, refresh_dashboard
from tripmart.dashboard.tally import (
    KPI_MEASURES,
    MEASURES,
    roll_up,
    sum_measures,
    select_measures,
)
from tripmart.functions.clock import month_key
from tripmart.months import validate_months
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.facts import project_fact, select_months
from tripmart.operators.literals import literal_table
from tripmart.runtime import checkpoint, run_in_parallel
from tripmart.schema import FACT_SCHEMA, FACT_TABLE, PICKUP_MONTH, PICKUP_ZONE
from tripmart.sources.bundles import delivered_months
from tripmart.sources.warehouse import Warehouse, month_folder
from tripmart.storage import Storage

SUMMARY_TABLE = "daily_zone_summary"
HOURLY_TABLE = "daily_hour_summary"
SUMMARY_TABLES = (SUMMARY_TABLE, HOURLY_TABLE)


def load_dashboard(
    warehouse: Warehouse, months: Iterable[str] | None = None
) -> Dashboard:
    """Build the dashboard from the summary tables for the given months (default: all).

    The summary tables are created on first use. Without a fact table, the dashboard is empty.
    """
    months = None if months is None else validate_months(months)
    if not warehouse.has(FACT_TABLE):
        return refresh_dashboard(
            literal_table(warehouse.spark, [], FACT_SCHEMA), warehouse.zones()
        )
    complete_summaries(warehouse)
    zone_totals_df, hourly_df = (
        select_months(warehouse.read(table), months) for table in SUMMARY_TABLES
    )
    return Dashboard.from_tallies(hourly_df, zone_totals_df, warehouse.zones())


def list_stored_months(
    warehouse: Warehouse, months: Iterable[str] | None = None
) -> DataFrame:
    """Return the sorted months that have trips, listing partition folders without opening files."""
    storage = Storage(warehouse.spark)
    table_path = warehouse.location(FACT_TABLE)
    partition_months = warehouse.months(FACT_TABLE)
    selected_months = (
        partition_months
        if months is None
        else partition_months.intersection(validate_months(months))
    )
    rows = [
        (month,)
        for month in sorted(selected_months)
        if storage.names_in(month_folder(table_path, month))
    ]
    return literal_table(warehouse.spark, rows, "month string")


def has_summaries(warehouse: Warehouse) -> bool:
    return any(map(warehouse.has, SUMMARY_TABLES))


@contextmanager
def changing_facts(
    warehouse: Warehouse, months: Collection[str] | None = None
) -> Iterator[None]:
    """Invalidate any summaries for ``months`` (default: all) on entry and rebuild them on success."""
    invalidate_summaries(warehouse, months)
    yield
    if has_summaries(warehouse):
        complete_summaries(warehouse)


def invalidate_summaries(warehouse: Warehouse, months: Collection[str] | None) -> None:
    """Drop the summary partitions for months whose facts are about to change (``None`` for all)."""
    for table in filter(warehouse.has, SUMMARY_TABLES):
        if stale_months := warehouse.months(table) if months is None else months:
            warehouse.drop_months(table, stale_months)


def complete_summaries(warehouse: Warehouse) -> None:
    """Build summaries for the fact table months that lack one, based on catalog metadata."""
    if not all(map(warehouse.has, SUMMARY_TABLES)):
        summarize_facts(warehouse)
        return
    summarized_months = set.intersection(*map(warehouse.months, SUMMARY_TABLES))
    if missing_months := warehouse.months(FACT_TABLE) - summarized_months:
        summarize_facts(warehouse, missing_months)


def summarize_facts(
    warehouse: Warehouse, months: Collection[str] | None = None
) -> None:
    """Rebuild both summary tables for the given months (default: all) in one fact table scan."""
    zone_keys = ["date", PICKUP_ZONE]
    hour_keys = ["date", "hour_of_day"]
    keys = [*zone_keys, "hour_of_day"]
    totals_df = checkpoint(
        select_measures(warehouse.facts(), months, *keys, *MEASURES)
        .groupingSets([zone_keys, hour_keys], *keys)
        .agg(*sum_measures(MEASURES))
    )
    summaries = {
        SUMMARY_TABLE: totals_df.filter(isnull("hour_of_day")).select(
            *zone_keys, *KPI_MEASURES
        ),
        HOURLY_TABLE: totals_df.filter(isnotnull("hour_of_day")).select(
            *hour_keys, *MEASURES
        ),
    }
    run_in_parallel(
        warehouse.spark,
        lambda t: _write_summary(warehouse, t, summaries[t], months),
        summaries,
    )


def summarize_raw_trips(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Refresh the daily zone summary from raw trips, for a warehouse without a fact table.

    Each month in the source file names is fully overwritten, so dates and zones that no longer
    occur are removed and the refresh is idempotent. Other months are left unchanged.
    """
    months = delivered_months(raw_df) if warehouse.has(SUMMARY_TABLE) else None
    summary_df = roll_up(
        project_fact(clean_trips(raw_df)), ["date", PICKUP_ZONE], KPI_MEASURES
    )
    _write_summary(warehouse, SUMMARY_TABLE, summary_df, months)


def _write_summary(
    warehouse: Warehouse,
    table: str,
    summary_df: DataFrame,
    months: Collection[str] | None,
) -> None:
    summary_df = summary_df.withColumn(PICKUP_MONTH, month_key("date")).hint(
        "rebalance", PICKUP_MONTH
    )
    if months is None or not warehouse.has(table):
        warehouse.replace(table, summary_df)
        return
    summary_df = checkpoint(summary_df)
    non_empty_months = {
        month for (month,) in summary_df.select(PICKUP_MONTH).distinct().collect()
    }
    warehouse.replace_months(
        table, summary_df, non_empty_months, emptied=set(months) - non_empty_months
    )
