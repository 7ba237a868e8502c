"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_random_text,
    split_words,
)
from tripmart.llm import near_duplicates
from tripmart.llm.minhash import TensoredMinHash
from tripmart.llm.near_duplicates import find_near_duplicates

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(rows):
    shingles = {}
    for doc_id, text in rows:
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingles.items(), 2):
        if shingles_a and 100 * len(shingles_a & shingles_b) >= 75 * len(
            shingles_a | shingles_b
        ):
            min_id, max_id = sorted([group_ids[id_a], group_ids[id_b]])
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in group_ids.items()
    ]


@pytest.mark.parametrize("block_documents", [1000, 6])
def test_large_clusters_transitive_chains_and_shared_passages_match_brute_force(
    spark, block_documents
):
    base_text = make_random_text(1, 150)
    passage = make_random_text(2, 40)
    chain_words = make_random_text(3, 400).split(" ")
    texts = [
        *(replace_random_words(base_text, seed, seed % 7) for seed in range(70)),
        *(f"{passage} {make_random_text(100 + seed, seed % 25)}" for seed in range(50)),
        *(" ".join(chain_words[start : start + 90]) for start in range(0, 300, 10)),
        *(make_random_text(200 + seed, 30) for seed in range(20)),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, rows), block_documents=block_documents
    )
    assert_rows_equal(result_df, brute_force_near_duplicates(rows))


def test_documents_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    tiled_rows = []
    original_bucket_tiles = near_duplicates._bucket_tiles

    def spy_bucket_tiles(members, buckets):
        tiled_rows.extend(members.select("doc_id").collect())
        return original_bucket_tiles(members, buckets)

    monkeypatch.setattr(near_duplicates, "_bucket_tiles", spy_bucket_tiles)
    rows = [
        (n, f"{make_random_text(-1, 64)} {make_random_text(n, 30)}")
        for n in range(2, 202)
    ]
    assert (
        find_near_duplicates(documents(spark, rows), block_documents=1)
        .filter("!kept")
        .isEmpty()
    )
    assert len(tiled_rows) < len(rows)


def test_handles_edge_case_rows_and_similarity_threshold_boundary(spark):
    long_text = make_random_text(4, 120_000)
    words_a = make_random_text(5, 104).split(" ")
    words_b = make_random_text(6, 104).split(" ")
    texts = [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 0, 50),
    ]
    # Sharing 75 of 100 shingles meets the Jaccard threshold; sharing 74 does not.
    texts += map(" ".join, [words_a, words_a[:79], words_b, words_b[:78]])
    rows = list(enumerate(texts, -3))
    docs = documents(spark, [*rows, rows[4], (rows[5][0], None), (None, "a b")])
    expected = brute_force_near_duplicates(rows)
    assert [is_kept for *_, is_kept in expected[-4:]] == [True, False, True, True]
    assert_rows_equal(find_near_duplicates(docs), expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_half_band_collision_rate_matches_miss_probability_model():
    minhash = TensoredMinHash()
    word_lists = [make_random_text(seed, 104).split(" ") for seed in range(1000)]
    texts = [" ".join(words[:n]) for words in word_lists for n in (104, 79)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    signatures = pa.Table.from_batches(minhash.sign([batch], with_sets=False))
    half_bands = np.array(signatures["halves"].to_pylist())
    n_collisions = (half_bands[::2] == half_bands[1::2]).sum(axis=1)
    collision_prob = 0.75**3
    assert n_collisions.mean() == pytest.approx(40 * collision_prob, rel=0.02)
    assert n_collisions.var() == pytest.approx(
        40 * collision_prob * (1 - collision_prob), rel=0.15
    )
    assert minhash.miss_probability(0.75) < 1 / 20_000
    assert minhash.miss_probability(0.8) < 1 / 800_000
