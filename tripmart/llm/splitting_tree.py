"""Allocate exact quotas across shards as a uniform random shuffle would, using only counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tripmart.llm.frames import let, materialize

# Number of tree levels after which the nodes are materialized and repartitioned.
_LEVELS_PER_JOB = 4
# By Hoeffding's bound, the success count of n draws deviates from its mean by more than this
# value times sqrt(n) with probability below 2**-70.
_TAIL_WIDTH = 5


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split the ``quota`` of each source ``number`` across shards whose sizes differ by at most 1.

    Returns ``shard``, ``number``, ``quota``, and the shard's range of that source's slots:
    ``count`` slots starting at ``first``. A source's ranges are disjoint and cover its quota.
    """
    share = struct(
        "number", "quota", _long_literal(0).alias("first"), col("quota").alias("count")
    )
    nodes = quotas.agg(
        _long_literal(0).alias("shard"),
        _long_literal(n_shards).alias("width"),
        F.sum("quota").alias("total"),
        sort_array(collect_list(share)).alias("shares"),
    )
    children = inline(_split_node(seed))
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_JOB == 0:
            nodes = materialize(nodes).repartition(2**level)
        nodes = nodes.select(children)
    return materialize(nodes.select("shard", inline("shares")))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, seeded by ``key``.

    Uses the Gumbel-max trick: iterate over the possible counts, tracking their unnormalized log
    probability, and take the argmax after adding Gumbel noise. This samples exactly in one pass.
    """
    mean = try_divide(draws.cast("double") * successes, population)
    max_deviation = _TAIL_WIDTH * sqrt(least(draws, successes))
    lower = greatest(
        _long_literal(0), draws + successes - population, floor(mean - max_deviation)
    )
    upper = least(draws, successes, ceil(mean + max_deviation))

    def update_argmax(state: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, count), 12) + 0.5) / 2.0**52
        score = state["log_weight"] - log(-log(uniform))
        pmf_ratio = ((successes - count) / (count + 1)) * (
            (draws - count) / (population - successes - draws + count + 1)
        )
        return struct(
            (state["log_weight"] + log(pmf_ratio)).alias("log_weight"),
            greatest(state["score"], score).alias("score"),
            when(score > state["score"], count)
            .otherwise(state["count"])
            .alias("count"),
        )

    initial_state = struct(
        lit(0.0).alias("log_weight"),
        lit(float("-inf")).alias("score"),
        lower.alias("count"),
    )
    return aggregate(sequence(lower, upper), initial_state, update_argmax)["count"]


def _split_node(seed: int) -> Column:
    """Split a node of ``width`` shards starting at ``shard`` in two; leaves pass through."""
    shard, width, total, shares = map(col, ("shard", "width", "total", "shares"))
    left_width = shiftright(width, 1)
    left_total = floor(total / width) * left_width + least(total % width, left_width)

    def sample_left_count(state: Column, share: Column) -> Column:
        # Sample one source at a time, conditioned on the counts of the previous sources.
        key = xxhash64(lit(seed), shard, width, share["number"])
        return let(
            sample_hypergeometric(
                state["population"], share["count"], state["draws"], key
            ),
            lambda count: struct(
                (state["population"] - share["count"]).alias("population"),
                (state["draws"] - count).alias("draws"),
                concat(state["counts"], array(count)).alias("counts"),
            ),
        )

    def build_node(
        first_shard: Column, n_shards: Column, n_slots: Column, node_shares: Column
    ) -> Column:
        return struct(
            first_shard.alias("shard"),
            n_shards.alias("width"),
            n_slots.alias("total"),
            F.filter(node_shares, lambda share: share["count"] > 0).alias("shares"),
        )

    def build_children(left_counts: Column) -> Column:
        left_shares = zip_with(
            shares, left_counts, lambda share, n: share.withField("count", n)
        )
        right_shares = zip_with(
            shares,
            left_counts,
            lambda share, n: share.withField("first", share["first"] + n).withField(
                "count", share["count"] - n
            ),
        )
        return array(
            build_node(shard, left_width, left_total, left_shares),
            build_node(
                shard + left_width, width - left_width, total - left_total, right_shares
            ),
        )

    initial_state = struct(
        total.alias("population"),
        left_total.alias("draws"),
        array().cast("array<long>").alias("counts"),
    )
    children = let(
        aggregate(shares, initial_state, sample_left_count)["counts"], build_children
    )
    return when(width > 1, children).otherwise(
        array(build_node(shard, width, total, shares))
    )


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
