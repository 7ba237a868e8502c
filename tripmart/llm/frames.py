"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    lit,
    make_valid_utf8,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tripmart.operators.lookup import BROADCAST_LIMIT_BYTES, size_in_bytes
from tripmart.runtime import scratch_folder
from tripmart.storage import Storage, escape_glob

# Directories created by ``materialize`` during the innermost active ``stores_result`` step.
_intermediates: ContextVar[list[str]] = ContextVar("intermediates")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared scratch directory and read the result back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has accurate
    statistics. Materialize aggregates before joining them back to their source rows; otherwise
    Spark will not split a skewed join key across tasks.
    """
    spark = rows.sparkSession
    temp_dir = scratch_folder(spark, "corpus")
    _intermediates.get([]).append(temp_dir)
    rows.write.mode("append").parquet(temp_dir, compression="zstd")
    return spark.read.schema(rows.schema).parquet(escape_glob(temp_dir))


def stores_result[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a step to materialize its result and then delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        token = _intermediates.set(temp_dirs := [])
        try:
            rows = step(*args, **kwargs)
        finally:
            _intermediates.reset(token)
        result = materialize(rows)
        for file_system, path in map(Storage(rows.sparkSession).resolve, temp_dirs):
            file_system.delete(path, True)
        return result

    return wrapper


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` reuses it inside array functions."""
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def select_texts(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text`` for Arrow tasks; invalid UTF-8 becomes U+FFFD."""
    text = make_valid_utf8(F.col("text").cast("string"))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` so that cross-document operators can use it as a unique key.

    Drops rows with a null ID and, for duplicate IDs, keeps the row whose text sorts last. The
    duplicate check reads only the ID column, so full rows are not shuffled when IDs are unique.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    rank_col = unique_column_name(docs, "place")
    dedup_window = Window.partitionBy("doc_id").orderBy(desc("text"), rank_col)
    return (
        docs.withColumn(rank_col, xxhash64(to_json(struct("*"))))
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def join_on_doc_id(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a materialized annotations table to the documents on ``doc_id``.

    Tables within the broadcast size limit are broadcast to avoid shuffling document text. Larger
    tables use a sort-merge join, which is not skewed because IDs are unique.
    """
    can_broadcast = size_in_bytes(annotations) <= BROADCAST_LIMIT_BYTES
    joined = docs.join(
        annotations.hint("broadcast" if can_broadcast else "merge"), "doc_id", how
    )
    column_names = dict.fromkeys([*docs.columns, *joined.columns])
    return joined.select(
        *("`" + name.replace("`", "``") + "`" for name in column_names)
    )


def with_prefix_sums(
    rows: DataFrame,
    values: Mapping[str, Column],
    groups: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a per-group exclusive prefix sum column for each named expression in ``values``.

    Rows are ordered by ``bucket_col``, then ``order_cols``. Buckets are summed independently and
    only their totals are combined, so groups can be arbitrarily large. Keys must not be null.
    """
    keys = [*groups, bucket_col]
    frame = (Window.unboundedPreceding, Window.currentRow)
    group_window = Window.partitionBy(*groups).orderBy(bucket_col).rowsBetween(*frame)
    bucket_window = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(*frame)
    totals = rows.groupBy(*keys).agg(
        *(F.sum(col).alias(name) for name, col in values.items())
    )
    bucket_offsets = totals.select(
        *keys,
        *(
            (F.sum(name).over(group_window) - F.col(name)).alias(name)
            for name in values
        ),
    )
    return rows.join(bucket_offsets, keys).withColumns(
        {
            name: F.col(name) + F.sum(col).over(bucket_window) - col
            for name, col in values.items()
        }
    )


def index_range(count: Column | int) -> Column:
    """Return the array ``[0, 1, ..., count - 1]``. ``count`` must be at least 1."""
    return sequence(lit(0).cast("long"), lit(count).cast("long") - 1)
