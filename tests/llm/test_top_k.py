"""Tests for exact top-k search against a brute-force implementation."""

import random

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns
from tripmart.llm.top_k import quantize, top_k_search
from tripmart.operators.literals import literal_table


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        literal_table(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, vector)), i)
            for i, vector in candidates
            if i != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    "shape",
    [{}, {"slices": 3, "block_rows": 48}, {"block_rows": 64, "broadcast_bytes": 0}],
)
def test_all_block_configs_match_brute_force_with_ties_and_negative_scores(
    spark, shape
):
    rng = random.Random(5)
    shared_vector = [3, -3, 2, 0, 1, 1, -2]
    rows = [
        (
            i,
            (
                shared_vector
                if i % 3 == 0
                else [rng.randint(-3, 3) for _ in shared_vector]
            ),
        )
        for i in range(200)
    ]
    queries = [*rows[::10], (900, [0] * 7), (901, [2**50, *[1] * 6])]
    result_df = top_k_search(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), 5, **shape
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, rows, 5))


def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid_rows = [(1, [1, 2]), (2, [-5, -5]), (3, [4]), (4, [])]
    edge_case_rows = [
        (1, [1, 2]),
        (2, [-6, 9]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    df = make_vectors_df(spark, valid_rows + edge_case_rows)
    assert_rows_equal(
        top_k_search(df, df, 20), brute_force_top_k(valid_rows, valid_rows, 20)
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k_search(vectors_df, empty_df, 3).isEmpty()
        and top_k_search(empty_df, vectors_df, 3).isEmpty()
    )


def test_raises_when_scores_could_overflow(spark):
    large_values_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PySparkException, match="too large"):
        top_k_search(large_values_df, large_values_df, 1).collect()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = literal_table(spark, [(row,) for row in rows], "embedding array<float>")
    assert_rows_equal(
        df.select(quantize("embedding", 64)), [([32, -1],), ([],), *[(None,)] * 4]
    )
