"""Tests for source mix targets, document sampling and the quota splitting tree."""

from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import as_tuples, assert_rows_equal
from tests.llm.corpus import documents
from tripmart.llm.mixing import MixSettings, assign_cyclic_weights, plan_mix
from tripmart.llm.queries import source_mix
from tripmart.llm.splitting_tree import sample_hypergeometric, split_quotas
from tripmart.operators.literals import literal_table

pytestmark = pytest.mark.usefixtures("without_python_tasks")


def compute_expected_targets(sizes, weights):
    """Compute weighted targets, capping each at 3x its source size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3.0 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_skewed_mix_meets_capped_targets_with_balanced_deterministic_shards(spark):
    counts = {"B": 3, "a": 600, "b": 150, "z": 75, "é": 9, "😀": 60, None: 200}
    sources = [source for source, n in counts.items() for _ in range(n)]
    rows = [(n, "w " * (1 + n * 7 % 40), source) for n, source in enumerate(sources)]
    docs = documents(spark, rows)
    settings = MixSettings(block_documents=2, shard_blocks=16)
    weights_df = assign_cyclic_weights(docs, (5, 2, 1))
    mix = plan_mix(docs, weights_df, settings)

    sizes = Counter()
    sampled_sizes = Counter()
    positions_by_shard = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(text) // 2
    targets = compute_expected_targets(sizes, dict(zip(counts, [5, 2, 1] * 3)))
    assert_rows_equal(mix.sources.select("source", "target"), targets.items())

    placements = as_tuples(mix.placements)
    for doc_id, _, shard, position in placements:
        sampled_sizes[sources[doc_id]] += len(rows[doc_id][1]) // 2
        positions_by_shard[shard].append(position)
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )
    assert len({placement[:2] for placement in placements}) == len(placements)
    assert {epoch for _, epoch, *_ in placements} == {0, 1, 2}
    for positions in positions_by_shard.values():
        assert (
            sorted(positions) == list(range(len(positions)))
            and 26 <= len(positions) <= 32
        )
    assert_rows_equal(
        plan_mix(docs.repartition(5), weights_df, settings).placements, placements
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, None, "a"),
        (2, "", "void"),
        (3, "w " * 200_000, "a"),
        (4, "x y", "unlisted"),
    ]
    rows += [
        (4, "x y", "unlisted"),
        (5, "x", "nan"),
        (5, "x y", "nan"),
        (None, "x", "a"),
    ]
    weight_rows = [
        ("a", 1.0),
        ("a", 1.0),
        ("void", 9.0),
        ("nan", float("nan")),
        ("absent", None),
    ]
    weights_df = literal_table(spark, weight_rows, "source string, weight double")
    mix = plan_mix(documents(spark, rows), weights_df)
    assert_rows_equal(
        mix.documents.select("doc_id", "size", "target"),
        [
            (1, 0, 200_004.0),
            (2, 0, 0.0),
            (3, 200_000, 200_004.0),
            (4, 2, 0.0),
            (5, 2, 0.0),
        ],
    )
    assert_rows_equal(mix.placements, [(3, 0, 0, 0)])


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert all(
        df.isEmpty() for df in plan_mix(empty_df, assign_cyclic_weights(empty_df, (1,)))
    )


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = sample_hypergeometric(
        *(lit(n).cast("long") for n in (30, 12, 21)), col("id")
    )
    histogram = dict(spark.range(40_000).groupBy(sample_col).count().collect())
    for count in range(13):
        prob = comb(12, count) * comb(18, 21 - count) / comb(30, 21)
        assert histogram.get(count, 0) / 40_000 == pytest.approx(
            prob, abs=0.008 if prob else 0
        )


def test_splitting_tree_allocates_exact_quotas_with_random_shuffle_variance(spark):
    quotas = {1: 60_000, 2: 29_990, 3: 17}
    quotas_df = literal_table(spark, quotas.items(), "number int, quota long")
    allocations = split_quotas(quotas_df, 300, seed=1).orderBy("shard").collect()
    running_totals, shard_sizes = Counter(), Counter()
    for allocation in allocations:
        assert allocation.first == running_totals[allocation.number]
        running_totals[allocation.number] += allocation["count"]
        shard_sizes[allocation.shard] += allocation["count"]
    assert running_totals == quotas and set(shard_sizes.values()) == {300, 301}
    largest_quota_counts = [row["count"] for row in allocations if row.number == 1]
    assert np.var(largest_quota_counts) == pytest.approx(300 * 2 / 9, rel=0.25)


def test_query_samples_each_source_close_to_its_target(spark, sample_dir):
    mix = source_mix(spark, sample_dir).toPandas()
    sources = mix.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    abs_errors = (sources["taken"] - sources["target"]).abs()
    assert sources["target"].sum() == pytest.approx(mix["size"].sum())
    assert (abs_errors <= sources["size"] / 2).all() and (
        abs_errors / sources["target"]
    ).median() < 0.005
    assert (mix["taken"] <= 3 * mix["size"]).all()
