"""Tests for exact token round trips and for packing efficiency against bounds and best fit."""

import os
import zlib
from collections import Counter
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import as_tuples, assert_rows_equal
from tests.llm.corpus import documents, make_random_text, with_conflicting_columns
from tripmart.llm import tokens
from tripmart.llm.packing import assemble_sequences, pack_pieces
from tripmart.llm.packing_plan import best_fit_decreasing, plan_packing
from tripmart.llm.queries import TOKENIZER_FILE, packed_pieces, read_table
from tripmart.llm.tokens import CachingEncoder, ids_as_array, tokenize_into_pieces
from tripmart.operators.literals import literal_table

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return CachingEncoder(tokenizer_file.read_text())


def expected_pieces(tokenizer, rows, max_tokens):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, stop in enumerate(range(len(ids), 0, -max_tokens)[::-1]):
            start = max(stop - max_tokens, 0)
            yield doc_id, piece, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()


def get_validated_sequence_lengths(packed_df):
    """Return each sequence's token count, after asserting that its pieces are contiguous."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        as_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


TEXT_FRAGMENTS = [
    *"aZ7 ,.'!\n\té×\xa0\x85\u0301\u2003漢😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@settings(max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, counts = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_each_tokenizer_when_cache_is_full(
    tokenizer_file, monkeypatch, name
):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 2000)
    caching_encoder = CachingEncoder(tokenizer_file.with_name(name).read_text())
    for seed in range(20):
        text = make_random_text(seed, 100, 150)
        expected = caching_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert caching_encoder.encode(pa.array([text]))[0].tolist() == expected


def test_sequences_preserve_token_ids_of_edge_case_rows(spark, tokenizer_file, encoder):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 31),
        (4, " a" * 32),
        (5, make_random_text(0, 9000)),
    ]
    rows += [(None, "no id"), *[(6, "the same row")] * 40]
    rows += [(n, make_random_text(n, n % 9)) for n in range(10, 60)]
    pieces_df = tokenize_into_pieces(documents(spark, rows), str(tokenizer_file), 2, 32)
    packed_df = pack_pieces(pieces_df, 32)
    assert_rows_equal(
        packed_df.select(pieces_df.columns),
        expected_pieces(encoder.tokenizer, rows, 32),
    )
    assert max(get_validated_sequence_lengths(packed_df)) == 32
    expected_bytes = b"".join(
        row.ids for row in packed_df.orderBy("sequence_id", "offset").collect()
    )
    sequences_df = (
        assemble_sequences(packed_df).orderBy("sequence_id").select(ids_as_array("ids"))
    )
    actual_ids = [token for (ids,) in sequences_df.collect() for token in ids]
    assert actual_ids == np.frombuffer(expected_bytes, "<u4").tolist()


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces_df = with_conflicting_columns(
        literal_table(spark, [(1, 0, 3), (2, 0, 5)], PIECES_SCHEMA)
    )
    packed_df = pack_pieces(pieces_df, 8)
    assert_rows_equal(
        packed_df.select("lane", "`a.b`", "offset"),
        [("extra", "extra", n) for n in (0, 5)],
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            literal_table(spark, [(1, 0, n) for n in (0, 9, None)], PIECES_SCHEMA), 8
        )


def test_handles_empty_input(spark, tokenizer_file):
    pieces_df = tokenize_into_pieces(documents(spark, []), str(tokenizer_file), 2, 32)
    assert pack_pieces(pieces_df, 32).isEmpty()


@given(st.lists(st.integers(0, 50) | st.integers(0, 10**11), min_size=1, max_size=24))
def test_plan_matches_length_histogram(counts):
    plan = plan_packing(np.array([0, *counts]))
    assert all(
        sum(pattern) <= len(counts) and n_sequences > 0
        for pattern, n_sequences in plan.items()
    )
    lengths = range(1, len(counts) + 1)
    assert [
        sum(p.count(length) * n for p, n in plan.items()) for length in lengths
    ] == counts


def test_planner_outperforms_best_fit_decreasing_on_adversarial_input():
    # Every 30 of these pieces fit in nine 100-token sequences; best-fit decreasing needs eleven.
    histogram = np.zeros(101, int)
    histogram[[51, 27, 26, 23]] = [6000, 6000, 6000, 12_000]
    assert best_fit_decreasing(histogram, Counter()).total() == 11_000
    assert plan_packing(histogram).total() <= 9050


def test_query_packs_all_tokens_near_optimally(spark, sample_dir, tokenizer_file):
    packed_df = packed_pieces(spark, sample_dir)
    rows = read_table(spark, sample_dir).select("doc_id", "text").collect()
    pieces = expected_pieces(Tokenizer.from_file(str(tokenizer_file)), rows, 1024)
    assert_rows_equal(
        packed_df.select(packed_df.columns[:5]),
        [(*p[:4], zlib.crc32(p[4])) for p in pieces],
    )
    lengths = get_validated_sequence_lengths(packed_df)
    assert max(lengths) <= 1024 and len(lengths) <= 1.005 * ceil(sum(lengths) / 1024)
