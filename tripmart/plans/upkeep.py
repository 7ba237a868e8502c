"""Warehouse maintenance jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tripmart.dashboard.summary import SUMMARY_TABLES, changing_facts
from tripmart.months import validate_months, months_in_year
from tripmart.operators.facts import validate_lookup_key, cluster_fact, select_months
from tripmart.plans.load import trips_per_month
from tripmart.plans.receipts import keeping_receipts
from tripmart.quality.integrity import doubled_months
from tripmart.schema import FACT_TABLE, PICKUP, PICKUP_MONTH, STAR_TABLES
from tripmart.sources.warehouse import Warehouse


def delete_year(warehouse: Warehouse, year: int) -> None:
    """Delete trips picked up in ``year`` by dropping partitions, without reading or rewriting rows.

    Other years, rows with a null pickup time and the dimension tables are unaffected.
    """
    with changing_facts(warehouse, months_in_year(year)):
        warehouse.drop_months(FACT_TABLE, months_in_year(year))


def reset_warehouse(warehouse: Warehouse) -> None:
    """Drop the fact, summary and dimension tables if they exist. Other tables are unaffected."""
    for table in (*SUMMARY_TABLES, *STAR_TABLES):
        warehouse.drop(table)


def recluster_facts(
    warehouse: Warehouse, by: str = PICKUP, months: Iterable[str] | None = None
) -> None:
    """Recluster the given months (default: the whole fact table) for lookups on ``by``.

    This also compacts the small files created by repeated appends.
    """
    if months is None:
        with keeping_receipts(warehouse, warehouse.months(FACT_TABLE)):
            warehouse.replace(FACT_TABLE, cluster_fact(warehouse.facts(), by))
    else:
        _rewrite_months(warehouse, months, by)


def copy_facts_for_lookup(warehouse: Warehouse, by: str) -> str:
    """Write a copy of the fact table clustered for lookups on ``by`` and return its name.

    The copy is a snapshot, which later loads do not update.
    """
    table = f"{FACT_TABLE}_by_{validate_lookup_key(by)}"
    warehouse.replace(table, cluster_fact(warehouse.facts(), by))
    return table


def deduplicate_facts(
    warehouse: Warehouse, months: Iterable[str] | None = None
) -> None:
    """Remove exact duplicate fact rows in the given months (default: all ``doubled_months``).

    Use this to repair a month that was appended twice when its raw file is no longer available.
    Duplicates in the vendor's own data are also removed, so prefer reloading the file if it exists.
    """
    if months is None and not (months := doubled_months(warehouse.facts())):
        return
    months = validate_months(months)
    with changing_facts(warehouse, months):
        _rewrite_months(warehouse, months, PICKUP, distinct=True)


def _rewrite_months(
    warehouse: Warehouse, months: Iterable[str], by: str, distinct: bool = False
) -> None:
    facts = select_months(warehouse.facts(), validate_months(months))
    monthly_counts = trips_per_month(facts)
    clustered = cluster_fact(
        facts.distinct() if distinct else facts, by, sum(monthly_counts.values())
    )
    with keeping_receipts(warehouse, monthly_counts):
        warehouse.replace_months(FACT_TABLE, clustered, filled=list(monthly_counts))


def storage_footprint(warehouse: Warehouse) -> DataFrame:
    """Return the fact table's trip count, file count and size in bytes per month.

    Months with many small files should be reclustered.
    """
    return (
        warehouse.facts()
        .groupBy(PICKUP_MONTH, "_metadata.file_name", "_metadata.file_size")
        .count()
        .groupBy(col(PICKUP_MONTH).alias("month"))
        .agg(
            F.sum("count").alias("trips"),
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )
    )
