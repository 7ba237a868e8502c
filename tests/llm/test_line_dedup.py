"""Tests for the suffix array and line deduplication, checked against brute-force references."""

import random
from os.path import commonprefix

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, split_words
from tripmart.llm.line_dedup import (
    MIN_CHARS,
    MIN_LINES,
    dedup_lines,
    drop_repeated_lines,
)
from tripmart.llm.suffix_array import build_suffix_array
from tripmart.operators.literals import literal_table

pytestmark = pytest.mark.usefixtures("without_python_tasks")
COLUMNS = ["doc_id", "text", "n_removed", "longest_repeat"]


def brute_force_line_dedup(rows, min_lines, min_chars):
    suffixes = []
    for doc_id, text in sorted(rows):
        lines = [
            (n, line)
            for n, line in enumerate((text or "").split("\n"))
            if split_words(line)
        ]
        suffixes += [(doc_id, *zip(*lines[i:])) for i in range(len(lines))]
    for doc_id, text in rows:
        removed_lines, longest_repeat = set(), 0
        for i, (suffix_doc_id, line_numbers, suffix) in enumerate(suffixes):
            if suffix_doc_id == doc_id:
                lcps = [len(commonprefix([suffix, other])) for *_, other in suffixes]
                min_run = 1 if len(suffix[0]) >= min_chars else min_lines
                if (max_lcp := max(lcps[:i] + lcps[i + 1 :], default=0)) >= min_run:
                    longest_repeat = max(longest_repeat, max_lcp)
                if (max_prior_lcp := max(lcps[:i], default=0)) >= min_run:
                    run = line_numbers[
                        : max_prior_lcp if max_prior_lcp >= min_lines else 1
                    ]
                    removed_lines.update(
                        run if min_lines == 1 else range(run[0], run[-1] + 1)
                    )
        remaining_lines = [
            line
            for n, line in enumerate((text or "").split("\n"))
            if n not in removed_lines
        ]
        yield doc_id, text and "\n".join(remaining_lines), len(
            removed_lines
        ), longest_repeat


def test_suffix_array_is_sorted_with_exact_lcp_values(spark):
    rng = random.Random(1)
    sequences = [
        [7] * 13,
        [7] * 11 + [-2],
        *(rng.choices([-2, 0, 7], k=n) for n in range(15)),
    ]
    rows = [
        (s, *entry)
        for s, sequence in enumerate(sequences)
        for entry in enumerate(sequence)
    ]
    symbols_df = literal_table(spark, rows, "sequence long, offset int, symbol long")
    suffixes_df, entries_df = build_suffix_array(symbols_df)
    sorted_suffixes = sorted({tuple(sequences[s][offset:]) for s, offset, _ in rows})
    lcps = [
        len(commonprefix(pair)) for pair in zip([(), *sorted_suffixes], sorted_suffixes)
    ]
    indexes = [
        sorted_suffixes.index(tuple(sequences[s][offset:])) for s, offset, _ in rows
    ]
    assert_rows_equal(
        suffixes_df.join(entries_df, "rank").select(
            "sequence", "offset", "index", "lcp"
        ),
        [
            (s, offset, index, lcps[index])
            for (s, offset, _), index in zip(rows, indexes)
        ],
    )


@pytest.mark.parametrize(
    ("min_lines", "min_chars"),
    [(1, 2), (2, 7), (3, 2), (3, 30), (MIN_LINES, MIN_CHARS)],
)
def test_random_documents_match_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)

    def make_text(n):
        line_pool = ["a", "a", "b", "b ", "", f"rare {rng.randrange(60)}"]
        return "\n".join(rng.choices(line_pool, k=n % 11))

    rows = list(zip(rng.sample(range(100), 60), map(make_text, range(60))))
    result_df = dedup_lines(documents(spark, rows), min_lines, min_chars)
    assert_rows_equal(
        result_df.select(COLUMNS), brute_force_line_dedup(rows, min_lines, min_chars)
    )


@pytest.mark.parametrize("operator", [dedup_lines, drop_repeated_lines])
def test_keeps_only_first_occurrence_of_short_line(spark, operator):
    expected = [f"above {n}\nbelow {n}" for n in range(60)]
    texts = [
        text if n % 3 else text.replace("\n", "\nShare\n")
        for n, text in enumerate(expected)
    ]
    texts[1], texts[2] = f"{expected[1]}\nx", f"x\n{expected[2]}"
    expected[:2] = texts[:2]
    result_df = operator(documents(spark, enumerate(texts)))
    assert_rows_equal(result_df.select("doc_id", "text"), enumerate(expected))


def test_line_below_min_chars_is_removed_only_within_a_repeated_run(spark):
    long, short = "é" * 30, "é" * 29
    texts = [
        f"{long}\n{short}\n{long}",
        f"{short}\nx\n{long}",
        f"y\n{long}\n{short}",
        long,
        short,
    ]
    expected = [f"{long}\n{short}", f"{short}\nx", "y", "", short]
    result_df = dedup_lines(documents(spark, enumerate(texts)), min_chars=30)
    assert_rows_equal(result_df.select("doc_id", "text"), enumerate(expected))


def test_handles_edge_case_rows_long_texts_and_many_duplicates(spark):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "a\nb\nc"),
        (4, "x\na\n\nb\ny\nc"),
        (5, f"{long_text}\nb\nc"),
    ]
    rows += [(doc_id, "a\nb\nc") for doc_id in range(10, 40)]
    result_df = dedup_lines(
        documents(spark, [*rows, rows[2], (4, "a"), (None, "x\na")])
    )
    expected = [(1, None, 0, 0), (2, "", 0, 0), (3, "a\nb\nc", 0, 3), (4, "x\ny", 4, 2)]
    expected += [
        (5, long_text, 2, 2),
        *((doc_id, "", 3, 3) for doc_id in range(10, 40)),
    ]
    assert_rows_equal(result_df.select(COLUMNS), expected)


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
