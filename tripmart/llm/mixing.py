"""Sample sources according to target weights and distribute the mix across shuffled shards.

1. Convert weights to target word counts. Each source is capped at a maximum number of epochs, and
   any shortfall is redistributed among the other sources.
2. Permute each source by hash. Take as many full epochs as the target allows, then a partial epoch
   that best approximates the remainder. Group the sampled documents into blocks; the block count
   is the source's exact quota.
3. Split the quotas using a binary tree over the shards. Each node assigns its left child a
   multivariate hypergeometric sample of its blocks, which matches the distribution of a global
   shuffle but needs only counts. The leaves get disjoint ranges of each source's permuted blocks.
4. Shuffle the documents within each shard.

Only built-in DataFrame functions are used, and all randomness comes from seeded hashes, so results
are deterministic across reruns, task retries and input partitionings. Only the sources table (one
row per source) is ever sorted in a single task.
"""

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    nanvl,
    pmod,
    row_number,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from tripmart.llm.frames import (
    join_on_doc_id,
    index_range,
    deduplicate_by_id,
    materialize,
    unique_column_name,
    with_prefix_sums,
)
from tripmart.llm.splitting_tree import split_quotas
from tripmart.llm.words import word_count
from tripmart.operators.lookup import lookup

# Prefix sums over each permuted source are computed in 2**_BUCKET_BITS buckets.
_BUCKET_BITS = 10
# A prime larger than any block count, so modular multiplication by it permutes block indices.
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixSettings:
    """Mixing parameters. ``total_share`` is the size of the mix relative to the corpus."""

    total_share: float = 1.0
    max_epochs: int = 3
    block_documents: int = 8
    shard_blocks: int = 512
    seed: int = 0


class MixPlan(NamedTuple):
    """Source targets and shard assignments for a mix.

    ``sources`` has ``source``, ``source_size``, ``weight`` and ``target``. ``documents`` has every
    ``doc_id`` with its ``size`` and its source's columns. ``placements`` has one row per sampled
    copy: ``doc_id`` and the zero-based ``epoch``, ``shard`` and ``position`` within the shard.
    """

    sources: DataFrame
    documents: DataFrame
    placements: DataFrame


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Compute how many times each document is sampled and the shard position of each copy.

    ``weights`` has ``source`` and ``weight``; weights for the same source are summed. Sources
    without a positive weight are not sampled. Null is treated as a regular source. Documents are
    never split, so a source deviates from its target by at most half of its longest document.

    Null and empty texts have size 0 and are never sampled. Rows with a null id are dropped and the
    rest are deduplicated by id (see ``deduplicate_by_id``). Empty input produces an empty mix.
    """
    return _build_mix_plan(deduplicate_by_id(docs), weights, settings)


def mix_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the documents sampled by ``plan_mix`` with all their columns, including repeats.

    Each shard is contained in a single partition, in its shuffled order.
    """
    docs = deduplicate_by_id(docs)
    placement_col = unique_column_name(docs, "place")
    placements = _build_mix_plan(docs, weights, settings).placements.select(
        "doc_id", struct("shard", "position").alias(placement_col)
    )
    return (
        join_on_doc_id(docs, materialize(placements), "inner")
        .repartition(col(placement_col)["shard"])
        .sortWithinPartitions(placement_col)
        .drop(placement_col)
    )


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> MixPlan:
    if min(settings.max_epochs, settings.block_documents, settings.shard_blocks) < 1:
        raise ValueError(f"Epochs, blocks and shards must be positive: {settings}")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sources = materialize(_with_targets(doc_sizes, weights, settings))
    source_lookup = sources.withColumnRenamed("source", "named")
    documents = lookup(
        doc_sizes, source_lookup, col("source").eqNullSafe(col("named"))
    ).drop("named")
    samples = materialize(_sample_documents(documents, settings))
    return MixPlan(
        sources.select("source", "source_size", "weight", "target"),
        documents.select("doc_id", "size", "source", "source_size", "weight", "target"),
        _assign_shard_positions(samples, settings),
    )


def _with_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per source with a target word count proportional to weight, up to its cap.

    Uses water-filling: sources saturate in order of cap / weight. Assuming a prefix of sources is
    saturated gives a level (words per unit weight) for the rest; the maximum level is the solution.
    """
    source_weights = weights.groupBy(col("source").alias("named")).agg(
        F.sum("weight").alias("weight")
    )
    weight = col("weight")
    cap = col("source_size").cast("double") * settings.max_epochs
    saturation_window = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(full_window) * settings.total_share
    preceding_caps = (
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, 0))
        - cap
    )
    reverse_window = Window.orderBy(desc("number")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        doc_sizes.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            count_if(col("size") > 0).alias("n_documents"),
        )
        .join(source_weights, col("source").eqNullSafe(col("named")), "left")
        .withColumn(
            "weight", greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
        )
        .withColumns(
            {
                "number": row_number().over(saturation_window),
                "left": budget - preceding_caps,
            }
        )
        .withColumn("level", try_divide("left", F.sum(weight).over(reverse_window)))
        .withColumn("level", coalesce(F.max("level").over(full_window), lit(0.0)))
        .withColumn("target", least(cap, weight * col("level")))
        .select("source", "number", "n_documents", "source_size", "weight", "target")
    )


def _sample_documents(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per sampled copy, with its source ``number``, ``epoch`` and ``block``."""
    eligible = (
        documents.filter((col("size") > 0) & (col("target") > 0))
        .withColumn("draw", xxhash64("doc_id", lit(settings.seed)))
        .withColumn("lane", shiftright("draw", 64 - _BUCKET_BITS))
        .withColumn("epochs", floor(col("target") / col("source_size")))
        .withColumn("rest", col("target") - col("epochs") * col("source_size"))
    )
    sum_exprs = {"rank": lit(1), "words_before": col("size")}
    ranked = materialize(
        with_prefix_sums(eligible, sum_exprs, ["number"], "lane", ["draw", "doc_id"])
        .withColumn("fits", col("words_before") + col("size") <= col("rest"))
        .select(
            "doc_id", "size", "number", "n_documents", "epochs", "rest", "rank", "fits"
        )
    )
    # End the partial epoch with the remaining document closest in size to the gap, but only if
    # that brings the total closer to the target.
    gaps = ranked.groupBy("number").agg(
        (F.max("rest") - F.sum(col("size") * col("fits").cast("int"))).alias("gap"),
        count_if("fits").alias("n_fitting"),
    )
    abs_error = F.abs(col("size") - col("gap"))
    filler_docs = (
        lookup(
            ranked, gaps.withColumnRenamed("number", "of"), col("number") == col("of")
        )
        .filter(~col("fits") & (abs_error < col("gap")))
        .groupBy("number", "n_documents", col("n_fitting").alias("rank"), "epochs")
        .agg(min_by("doc_id", struct(abs_error, "rank")).alias("doc_id"))
        .withColumnRenamed("epochs", "epoch")
    )
    n_copies = col("epochs") + col("fits").cast("int")
    sample_index = col("epoch") * col("n_documents") + col("rank")
    return (
        ranked.filter(n_copies > 0)
        .withColumn("epoch", explode(index_range(n_copies)))
        .select(*filler_docs.columns)
        .union(filler_docs)
        .withColumn("block", floor(sample_index / settings.block_documents))
        .select("doc_id", "epoch", "number", "block")
    )


def _assign_shard_positions(samples: DataFrame, settings: MixSettings) -> DataFrame:
    quotas = materialize(
        samples.groupBy("number").agg((F.max("block") + 1).alias("quota"))
    )
    n_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    shard_quotas = split_quotas(
        quotas, max(1, ceil(n_blocks / settings.shard_blocks)), settings.seed
    )
    blocks = shard_quotas.withColumn("slot", explode(index_range(col("count")))).select(
        "shard",
        "number",
        _permute_slot(col("first") + col("slot"), settings.seed).alias("block"),
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("doc_id", "epoch", lit(settings.seed)), "doc_id", "epoch"
    )
    return samples.join(blocks, ["number", "block"]).select(
        "doc_id",
        "epoch",
        "shard",
        (row_number().over(shard_window) - 1).alias("position"),
    )


def _permute_slot(slot: Column, seed: int) -> Column:
    """Map a source's slots to its block indices with a seeded affine permutation."""
    affine = slot.cast("decimal(18,0)") * lit(_PRIME) + xxhash64("number", lit(seed))
    return pmod(affine, col("quota")).cast("long")
