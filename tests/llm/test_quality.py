"""Tests for document quality rules and host blocking."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, make_random_text, split_words
from tripmart.llm.quality import fit_beta_prior, evaluate_quality
from tripmart.llm.queries import quality_verdicts, read_table
from tripmart.operators.literals import literal_table

pytestmark = pytest.mark.usefixtures("without_python_tasks")


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "😀", "#", "<|", " ", " ", " ", "\n", "\r", "\x0b", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(120)]
    texts += [
        None,
        "a a a",
        "a a a a",
        "x\n \n \nx\nx ",
        make_random_text(1, 100_000, 90),
        "a " * 50_000,
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    result_df = evaluate_quality(documents(spark, rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(
        result_df, [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows]
    )


def test_values_exactly_at_threshold_pass(spark):
    phrase = make_random_text(0, 25)
    cases = [
        (make_random_text(1, 50), False, True),
        (make_random_text(2, 49), True, False),
        (f"{phrase} {make_random_text(3, 50)} {phrase}", False, True),
        (f"{phrase} {make_random_text(4, 49)} {phrase}", True, False),
        (make_random_text(5, 100) + "#" * 25, False, True),
        (make_random_text(6, 100) + "#" * 26, False, False),
        (make_random_text(7, 100) + "\nmenu" * 3, False, True),
        (make_random_text(8, 100) + "\nmenu" * 4, False, False),
    ]
    result_df = evaluate_quality(
        documents(spark, enumerate(text for text, *_ in cases))
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert_rows_equal(result_df.select("doc_id", "base_failed", "kept"), expected)


def test_blocks_high_failure_rate_host_only_with_enough_documents(spark):
    host_stats = {f"site{n}": (40, 2 + n % 5) for n in range(30)}
    host_stats |= {
        "huge": (700, 70),
        "farm": (60, 54),
        "unlucky": (3, 2),
        None: (20, 19),
    }
    valid_text = make_random_text(0, 60)
    texts = [
        ("short" if n < failures else valid_text, host)
        for host, (total, failures) in host_stats.items()
        for n in range(total)
    ]
    results = evaluate_quality(
        documents(spark, [(i, *row) for i, row in enumerate(texts)])
    ).collect()
    assert {row.host for row in results if row.host_blocked} == {"farm"}
    assert all(
        row.kept == (not row.base_failed and row.host != "farm") for row in results
    )
    failure_rates = {row.host: row.host_failure_rate for row in results}
    assert failure_rates["unlucky"] < 0.5 < 0.8 < failure_rates["farm"] < 0.9


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(2, 60, 5000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    rows = zip(doc_counts.tolist(), failures.tolist())
    hosts_df = literal_table(spark, rows, "documents long, failures long")
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize("texts", [[], ["short"], [make_random_text(0, 60)]])
def test_blocks_no_hosts_when_failure_rates_have_no_variance(spark, texts):
    result_df = evaluate_quality(documents(spark, enumerate(texts)))
    assert_rows_equal(result_df.select("host_blocked"), [(False,)] * len(texts))


def test_verdicts_agree_with_quality_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir).where("n_words >= 50")
    labeled_df = verdicts_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    retention_rates = labeled_df.toPandas().groupby("quality")["kept"].mean()
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.4
