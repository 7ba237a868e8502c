"""Tests for substring deduplication against a brute-force sliding-window implementation."""

import random

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_random_text,
    split_words,
)
from tripmart.llm.substring_dedup import dedup_substrings, factorize


def brute_force_substring_dedup(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed = {
            i + k
            for i, window in enumerate(windows)
            if window in seen
            for k in range(width)
        }
        seen.update(windows)
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def outcome(deduplicated_df):
    return [
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text))
        for r in deduplicated_df.collect()
    ]


@pytest.mark.parametrize(
    ("width", "vocabulary", "block_passages"),
    [(13, 2, 20_000), (13, 2, 40), (4, 7, 9), (1, 900, 3)],
)
def test_matches_brute_force_with_frequent_random_duplicates(
    spark, width, vocabulary, block_passages
):
    shared_text = make_random_text(0, 40)
    texts = [make_random_text(seed, seed, vocabulary) for seed in range(90)]
    texts += [
        f"{make_random_text(seed, 9)} {replace_random_words(shared_text, seed, seed % 2)}"
        for seed in range(100, 140)
    ]
    texts += ["la " * 30, "la " * 70, texts[80], texts[80]]
    rows = list(zip(random.Random(1).sample(range(-200, 200), len(texts)), texts))
    result_df = dedup_substrings(documents(spark, rows), width, block_passages)
    assert_rows_equal(outcome(result_df), brute_force_substring_dedup(rows, width))


def test_factors_cover_duplicates_across_boundaries_and_match_their_source(spark):
    words = make_random_text(1, 20).split(" ")
    words_by_id = {1: words[:14], 2: words[2:16], 3: words}
    docs = documents(
        spark,
        [(doc_id, " ".join(doc_words)) for doc_id, doc_words in words_by_id.items()],
    )
    factors = factorize(docs).collect()
    assert {i for f in factors for i in range(f.start, f.stop)} == set(range(16))
    for f in factors:
        source_words = words_by_id[f.source_id][f.source_start :][: f.stop - f.start]
        assert (
            f.doc_id == 3
            and f.source_id < 3
            and words[f.start : f.stop] == source_words
        )


def test_handles_edge_case_rows_long_texts_and_whitespace(spark):
    passage = make_random_text(2, 13)
    long_text = make_random_text(3, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " a  b"),
        (4, " a  b"),
        (5, f"{passage} {passage}"),
        (6, long_text),
    ]
    rows += [
        (7, "é\n\n" + passage.replace(" ", "\t ") + " end\r\n"),
        (8, replace_random_words(long_text, 0, 30)),
    ]
    result_df = dedup_substrings(
        documents(spark, [*rows, rows[4], (6, "a"), (None, passage)])
    ).cache()
    assert_rows_equal(outcome(result_df), brute_force_substring_dedup(rows, 13))
    short_docs_df = result_df.filter("doc_id NOT IN (6, 8)").select("doc_id", "text")
    assert_rows_equal(short_docs_df, [*rows[:5], (7, "é\n\nend\r\n")])
    result_df.unpersist()


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(documents(spark, [])).isEmpty()
