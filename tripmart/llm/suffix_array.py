"""A generalized suffix array with longest common prefixes (LCP), built with DataFrame functions.

Prefix doubling (Manber and Myers, 1993) ranks all suffixes by their first 1, 2, 4, ... symbols.
Each pass sorts only the distinct rank pairs to avoid skew: a symbol that makes up a third of the
input is a single row in that sort.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from tripmart.llm.frames import materialize, with_prefix_sums

# Log2 of the prefix-sum bucket size: the consecutive array entries numbered by a single task.
_LANE_BITS = 16


class SuffixArray(NamedTuple):
    """Suffixes in ascending order. Identical suffixes of different sequences share one entry.

    ``suffixes`` has ``sequence``, ``offset`` and ``rank``. ``entries`` has one row per ``rank``,
    with its 0-based ``index`` in the array and ``lcp``, the length of its longest common prefix
    with the previous entry.
    """

    suffixes: DataFrame
    entries: DataFrame


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Build a suffix array from rows of ``sequence``, ``offset`` (0-based) and ``symbol``."""
    levels = [
        materialize(symbols.select("sequence", "offset", col("symbol").alias("rank")))
    ]
    n_ranks = levels[0].select("rank").distinct().count()
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    while True:
        # Past the end of a sequence the second rank is null, which sorts first.
        next_rank = (
            lead("rank", 2 ** (len(levels) - 1)).over(sequence_window).alias("ahead")
        )
        pairs = levels[-1].select(
            "sequence", "offset", struct("rank", next_rank).alias("pair")
        )
        # Ranks increase in pair order but are not consecutive. Materialize to keep them stable.
        ranks = materialize(
            pairs.select("pair")
            .distinct()
            .orderBy("pair.rank", "pair.ahead")
            .withColumn("rank", monotonically_increasing_id())
        )
        prev_n_ranks, n_ranks = n_ranks, ranks.count()
        if n_ranks == prev_n_ranks:
            break
        levels.append(materialize(pairs.join(ranks, "pair").drop("pair")))

    rank_order = ranks.select(
        col("pair.rank").alias("rank"), col("rank").alias("place")
    )
    indexed = _with_prefix_sum(rank_order, "place", "index", lit(1)).drop("place")
    representatives = (
        levels[-1].groupBy("rank").agg(F.min(struct("sequence", "offset")).alias("own"))
    )
    return SuffixArray(
        levels[-1], _with_lcp_lengths(indexed.join(representatives, "rank"), levels)
    )


def lcp_intervals(entries: DataFrame, depths: Sequence[int]) -> DataFrame:
    """For each ``depth``, assign an ``interval`` id to runs sharing a prefix of that length."""
    is_start = (col("lcp") < col("depth")).cast("long")
    by_depth = entries.withColumn("depth", explode(lit(list(depths))))
    numbered = _with_prefix_sum(
        by_depth, "index", "interval", is_start, groups=["depth"]
    )
    return numbered.withColumn("interval", col("interval") + is_start)


def _with_prefix_sum(
    df: DataFrame,
    order_col: str,
    output_col: str,
    value: Column,
    groups: Sequence[str] = (),
) -> DataFrame:
    bucketed = df.withColumn("lane", shiftright(order_col, _LANE_BITS))
    return with_prefix_sums(
        bucketed, {output_col: value}, groups, "lane", [order_col]
    ).drop("lane")


def _with_lcp_lengths(entries: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Compute the LCP of adjacent entries by comparing ranks of successively shorter prefixes."""
    entries = materialize(
        entries.join(_select_side_ranks(levels[0], "own"), "own").withColumnRenamed(
            "own_rank", "symbol"
        )
    )
    previous = entries.select(col("index") + 1, "symbol", "own").toDF(
        "index", "symbol", "other"
    )
    # Adjacent entries with different first symbols have an LCP of 0 and need no search.
    pairs = entries.join(previous, ["index", "symbol"]).select(
        "index", "own", "other", lit(0).alias("lcp")
    )
    # Skip the last level: every entry has a distinct rank there, so no pair can match.
    for level, ranks in reversed(list(enumerate(levels[:-1]))):
        step = when(col("own_rank") == col("other_rank"), 2**level).otherwise(0)
        pairs = (
            pairs.join(_select_side_ranks(ranks, "own"), "own", "left")
            .join(_select_side_ranks(ranks, "other"), "other", "left")
            .select(
                "index",
                _advance_offset("own", step),
                _advance_offset("other", step),
                (col("lcp") + step).alias("lcp"),
            )
        )
    with_lcp = entries.join(pairs.select("index", "lcp"), "index", "left")
    return materialize(
        with_lcp.select("rank", "index", coalesce("lcp", lit(0)).alias("lcp"))
    )


def _select_side_ranks(ranks: DataFrame, side: str) -> DataFrame:
    return ranks.select(
        struct("sequence", "offset").alias(side), col("rank").alias(f"{side}_rank")
    )


def _advance_offset(side: str, step: Column) -> Column:
    offset = col(f"{side}.offset") + step
    return struct(
        col(f"{side}.sequence").alias("sequence"), offset.alias("offset")
    ).alias(side)
