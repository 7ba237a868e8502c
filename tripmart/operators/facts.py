"""Projection, filtering and clustering for the fact table."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from itertools import groupby
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, spark_partition_id
from pyspark.sql.types import LongType, StructField, TimestampNTZType

from tripmart.functions.clock import (
    calendar_date,
    month_bounds,
    month_key,
    truncate_to_second,
)
from tripmart.functions.reuse import built_once
from tripmart.functions.values import nan_to_null
from tripmart.months import validate_months
from tripmart.operators.columns import require_columns
from tripmart.schema import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    PICKUP,
    PICKUP_DATE,
    PICKUP_MONTH,
    PICKUP_ZONE,
    SURCHARGES,
)

# Source columns that are renamed in the fact table to match their dimension keys.
_FACT_NAMES = {"ratecodeid": "ratecode_id", "payment_type": "payment_type_id"}

# Fact lookup columns, ordered from lowest to highest cardinality.
LOOKUP_KEYS = ("payment_type_id", "ratecode_id", PICKUP_ZONE, PICKUP)

# About 100 MB of Parquet. Small loads write smaller files to use more cores.
ROWS_PER_FILE = 5_000_000
_ROWS_PER_CORE = 50_000


def project_fact(clean: DataFrame) -> DataFrame:
    """Project cleaned rows of any source schema to the fifteen fact columns and ``pickup_month``.

    Timestamps are truncated to seconds, counts and codes are cast to integers, and NaNs become
    null. Surcharges default to 0 when missing or absent from an older schema; any other missing
    column raises ``ValueError``.
    """
    trips = clean.withColumnsRenamed(_FACT_NAMES)
    trips = trips.withColumns(
        {fee: lit(0.0) for fee in SURCHARGES if fee not in trips.columns}
    )
    require_columns(trips, FACT_COLUMNS)
    return trips.select(*_fact_columns())


@built_once
def _fact_columns() -> tuple[Column, ...]:
    columns = (_fact_value(field).alias(field.name) for field in FACT_SCHEMA)
    return *columns, month_key(PICKUP).alias(PICKUP_MONTH)


def _fact_value(field: StructField) -> Column:
    value = col(field.name).try_cast(field.dataType.simpleString())
    if field.dataType == LongType():
        return value
    if field.dataType == TimestampNTZType():
        return truncate_to_second(value)
    amount = nan_to_null(value)
    return coalesce(amount, lit(0.0)) if field.name in SURCHARGES else amount


def with_pickup_month(facts: DataFrame) -> DataFrame:
    """Add the ``pickup_month`` partition column unless it is already present."""
    if PICKUP_MONTH in facts.columns:
        return facts
    return facts.withColumn(PICKUP_MONTH, month_key(PICKUP))


def with_time_keys(facts: DataFrame) -> DataFrame:
    """Add ``pickup_date`` and ``pickup_month`` for data skipping and partition pruning.

    Spark pushes date predicates down to Parquet statistics but not ``timestamp_ntz`` predicates,
    so filtering on the pickup time alone would skip no data.
    """
    if PICKUP_DATE not in facts.columns:
        facts = facts.withColumn(PICKUP_DATE, calendar_date(PICKUP))
    return with_pickup_month(facts)


def select_period(facts: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter facts to pickups in ``[start, end)``, where both bounds are wall-clock times.

    On a warehouse table, only the months and days that overlap the period are read.
    """
    start_ts, end_ts = (
        lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
    )
    for key, derive_key in {
        PICKUP_MONTH: month_key,
        PICKUP_DATE: calendar_date,
    }.items():
        if key in facts.columns:
            facts = facts.filter(
                col(key).between(derive_key(start_ts), derive_key(end_ts))
            )
    return facts.filter((col(PICKUP) >= start_ts) & (col(PICKUP) < end_ts))


def select_months(facts: DataFrame, months: Iterable[str] | None = None) -> DataFrame:
    """Filter facts to the given pickup months (all by default) and add ``pickup_month``.

    Rows with a null pickup time are always excluded. Warehouse tables use partition pruning;
    other sources are filtered with range predicates on the pickup time.
    """
    is_partitioned = PICKUP_MONTH in facts.columns
    if months is None:
        predicate = isnotnull(PICKUP_MONTH if is_partitioned else PICKUP)
    elif is_partitioned:
        predicate = col(PICKUP_MONTH).isin(validate_months(months))
    else:
        predicate = reduce(
            or_,
            map(_picked_up_during, _group_consecutive_months(validate_months(months))),
        )
    return with_pickup_month(facts.filter(predicate))


def _group_consecutive_months(months: list[str]) -> list[list[str]]:
    """Group sorted months into consecutive runs, each covering one contiguous time range."""
    run_ids = {
        month: int(month[:4]) * 12 + int(month[5:]) - index
        for index, month in enumerate(months)
    }
    return [list(run) for _, run in groupby(months, run_ids.get)]


def _picked_up_during(run: list[str]) -> Column:
    start, _ = month_bounds(lit(run[0]))
    _, end = month_bounds(lit(run[-1]))
    return (col(PICKUP) >= start) & (col(PICKUP) < end)


def validate_lookup_key(key: str) -> str:
    """Return ``key``, or raise ``ValueError`` if it is not a supported clustering key."""
    if key not in LOOKUP_KEYS:
        raise ValueError(
            f"Facts can be clustered by one of {LOOKUP_KEYS}, not by {key!r}"
        )
    return key


def cluster_fact(
    facts: DataFrame, by: str = PICKUP, row_count: int | None = None
) -> DataFrame:
    """Range-partition and sort facts before writing to enable data skipping, primarily on ``by``.

    Parquet stores min/max column statistics per row group and page. Each file holds a contiguous
    range of ``by``, so filters on it skip whole files. Within a file, each day's rows are sorted
    by the other lookup keys, so filters on those skip pages in large tables. Use ``select_period``
    to filter by time.

    Partitions hold equal numbers of rows, which spreads a skewed key across many tasks. The input
    partition id is the last range key, so even duplicate rows are distributed. The partition count
    is derived from ``row_count`` (computed if omitted), so file sizes do not depend on the
    session's shuffle settings.
    """
    range_keys = list(dict.fromkeys([PICKUP_MONTH, validate_lookup_key(by), PICKUP]))
    secondary_keys = [key for key in LOOKUP_KEYS if key not in range_keys]
    sort_keys = [*range_keys[:-1], PICKUP_DATE, *secondary_keys]
    if row_count is None:
        row_count = facts.count()
    cores = facts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        ceil(row_count / ROWS_PER_FILE), min(cores, 2 + row_count // _ROWS_PER_CORE)
    )
    return (
        with_time_keys(facts)
        .repartitionByRange(n_partitions, *range_keys, spark_partition_id())
        .sortWithinPartitions(*sort_keys)
    )
