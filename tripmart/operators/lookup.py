"""Skew-resistant joins between trips and lookup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

BROADCAST_LIMIT_BYTES = 32 * 2**20
MAX_FILTER_KEYS = 1000
NUM_SALT_BUCKETS = 64


def size_in_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size as uncompressed JSON, since on-disk size can be misleading."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Column,
    how: str = "left",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``lookup_df`` to the much larger ``df``; ``how`` is ``left`` or ``inner``.

    If the lookup table fits within ``limit_bytes``, it is broadcast to avoid shuffling ``df``.
    Otherwise the join is salted to spread skewed keys across tasks. The salt is derived from the
    input partition ID, so it is stable across task retries.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or an inner join, not {how!r}")
    if size_in_bytes(lookup_df) <= limit_bytes:
        return df.join(broadcast(lookup_df), on, how)
    salted = df.withColumn("_salt", pmod(spark_partition_id(), lit(NUM_SALT_BUCKETS)))
    replicated = lookup_df.withColumn(
        "_copy", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    joined = salted.join(
        replicated.hint("merge"), on & (col("_salt") == col("_copy")), how
    )
    return joined.drop("_salt", "_copy")


def semi_join(
    df: DataFrame, other: DataFrame, key: str, max_filter_keys: int = MAX_FILTER_KEYS
) -> DataFrame:
    """Keep the rows whose non-null ``key`` also occurs in ``other``.

    Uses an IN filter for up to ``max_filter_keys`` distinct keys to allow predicate pushdown, and
    falls back to a lookup join above that.
    """
    distinct_keys = other.select(col(key).alias("_wanted")).distinct()
    key_rows = distinct_keys.take(max_filter_keys + 1)
    if len(key_rows) <= max_filter_keys:
        return df.filter(col(key).isin([value for (value,) in key_rows]))
    return lookup(df, distinct_keys, col(key) == col("_wanted"), "inner").drop(
        "_wanted"
    )
