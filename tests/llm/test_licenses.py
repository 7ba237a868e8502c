"""Tests for license notice detection."""

import random

import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, replace_random_words, make_random_text
from tripmart.llm.license_templates import (
    PERMISSIVE,
    STANDARD_TEMPLATES,
    LicenseTemplate,
)
from tripmart.llm.licenses import TemplateIndex, scan_licenses
from tripmart.llm.queries import document_licenses, read_table


def test_detects_each_standard_notice_at_any_offset(spark):
    rows = [
        (
            n,
            f"{make_random_text(n, n % 37)}\n{template.text} {make_random_text(-n, n % 3)}",
        )
        for n, template in enumerate(STANDARD_TEMPLATES)
    ]
    result_df = scan_licenses(documents(spark, rows))
    expected = [
        (n, [t.license], t.terms, [n % 37]) for n, t in enumerate(STANDARD_TEMPLATES)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "licenses", "terms", "matches.start"), expected
    )


def test_banded_search_matches_brute_force():
    rng = random.Random(4)
    templates = [
        LicenseTemplate(str(n), PERMISSIVE, make_random_text(n, n))
        for n in range(6, 140, 3)
    ]

    def get_bigrams(text):
        return set(zip(text.split(" "), text.split(" ")[1:]))

    texts, expected = [], []
    for seed in range(600):
        name, _, text = rng.choice(templates)
        mutated = replace_random_words(
            text, seed, round(int(name) * rng.uniform(0.05, 0.15))
        )
        texts.append(
            f"{make_random_text(1000 + seed, rng.randrange(300))} {mutated} {make_random_text(2000, 300)}"
        )
        is_match = 100 * len(get_bigrams(text) & get_bigrams(mutated)) >= 80 * len(
            get_bigrams(text)
        )
        expected.append([name] * is_match)
    results = TemplateIndex(templates, 80, 1e-6).search(pa.array(texts))
    assert 100 < sum(map(len, expected)) < 500
    assert [[match[0] for match in matches] for matches in results] == expected


def test_handles_edge_case_rows_and_multiple_notices(spark):
    two_notices = (
        "RELEASED under\nthe (MIT) license!\n© 2020 Someone. All rights reserved"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "All"),
        (4, "rights reserved, under the MIT"),
        (5, two_notices),
    ]
    rows += [
        (5, two_notices),
        (None, make_random_text(0, 200_000) + " Licensed under CC BY-NC 4.0."),
    ]
    result_df = scan_licenses(documents(spark, rows)).select(
        "doc_id", "licenses", "terms"
    )
    expected = [(doc_id, [], None) for doc_id in range(1, 5)]
    expected += [(5, ["All-Rights-Reserved", "MIT"], "reserved")] * 2
    assert_rows_equal(result_df, [*expected, (None, ["CC-BY-NC-4.0"], "restricted")])


def test_handles_empty_inputs_and_rejects_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    docs = documents(spark, [(1, "All rights reserved")])
    assert scan_licenses(docs, []).first().licenses == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(docs, [LicenseTemplate("MIT", PERMISSIVE, "MIT")])


def test_query_flags_exactly_the_documents_with_a_notice(spark, sample_dir):
    expected_df = read_table(spark, sample_dir).filter(
        "text RLIKE '(?i)licen[sc]e|rights reserved'"
    )
    result_df = document_licenses(spark, sample_dir).filter("terms IS NOT NULL")
    assert_rows_equal(
        result_df.select("doc_id"), map(tuple, expected_df.select("doc_id").collect())
    )
