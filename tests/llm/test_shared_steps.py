"""Tests for the helpers shared by several operators."""

import random
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sequence, size

from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, split_words
from tripmart.llm import frames
from tripmart.llm.batches import Words
from tripmart.llm.components import connected_components
from tripmart.llm.spans import merge_spans, total_span_length, remove_spans
from tripmart.operators.literals import literal_table
from tripmart.storage import Storage


@settings(max_examples=200)
@given(
    st.lists(st.none() | st.text("ab \t\n\x0b\x0c\r\x1c\x85\xa0\u2003é😀", max_size=12))
)
def test_words_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts, pa.string()))
    joined = words.joined(words.starts, words.counts).to_pylist()
    assert joined == [" ".join(split_words(text)) for text in texts]


def test_deduplicate_by_id_drops_null_ids_and_keeps_max_text(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d")]
    )
    deduplicated_df = frames.deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [(1, "b"), (2, "c")])


def test_join_on_doc_id_skips_broadcast_above_size_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    docs = literal_table(spark, [("a", 1), ("b", 2)], "text string, doc_id long")
    joined_df = frames.join_on_doc_id(
        docs, literal_table(spark, [(2, 5)], "doc_id long, n int")
    )
    assert_rows_equal(joined_df, [("a", 1, None), ("b", 2, 5)])
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_stores_result_deletes_only_intermediate_tables(spark):
    input_df = frames.materialize(spark.range(3))
    intermediate_dfs = []

    @frames.stores_result
    def double_ids():
        intermediate_dfs.append(frames.materialize(input_df.selectExpr("2 * id AS id")))
        return intermediate_dfs[0]

    assert_rows_equal(double_ids().union(input_df), [(n,) for n in (0, 2, 4, 0, 1, 2)])
    assert not any(map(Storage(spark).exists, intermediate_dfs[0].inputFiles()))


def test_prefix_sums_carry_across_buckets_and_reset_per_group(spark):
    df = spark.range(60).selectExpr("id", "id % 2 AS parity", "id div 7 AS lane")
    prefix_sums_df = frames.with_prefix_sums(
        df, {"before": col("id")}, ["parity"], "lane", ["id"]
    )
    expected = [
        pair
        for ids in (range(0, 60, 2), range(1, 60, 2))
        for pair in zip(ids, accumulate(ids, initial=0))
    ]
    assert_rows_equal(prefix_sums_df.select("id", "before"), expected)


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    spans = [
        {"start": a, "stop": b} for a, b in [(7, 8), (0, 4), (1, 2), (4, 5), (7, 8)]
    ]
    df = literal_table(
        spark, [(spans,), ([],)], "spans array<struct<start: long, stop: long>>"
    )
    merged = merge_spans(col("spans"))
    items = sequence(lit(0), lit(8))
    assert_rows_equal(
        df.select(size(merged), total_span_length(merged), remove_spans(items, merged)),
        [(2, 6, [5, 6, 8]), (0, 0, list(range(9)))],
    )


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    components_df = connected_components(
        literal_table(spark, edges * 2, "a long, b long")
    )
    expected = [(node, 0) for node in range(1, 60)]
    assert_rows_equal(
        components_df, expected + [(node, 100) for node in [*range(101, 140), 200]]
    )
