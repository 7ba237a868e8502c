"""Tests for URL filter rules. All hosts and paths are synthetic."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns
from tripmart.llm.queries import URL_RULES
from tripmart.llm.url_filters import index_rules, evaluate_urls, build_rule_table
from tripmart.operators.literals import literal_table

pytestmark = pytest.mark.usefixtures("without_python_tasks")


def pages(spark, rows):
    return with_conflicting_columns(
        literal_table(spark, rows, "page_id long, url string")
    )


def test_matches_hosts_and_paths_including_edge_cases(spark):
    long_path = "/es/" + "a/" * 50_000
    cases = [
        (
            1,
            "https://WWW.Example.com/en/A?x#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        (2, "http://a.b.example.com/en/", "a.b.example.com", "/en/", "example.com/en/"),
        (3, "http://notexample.com/en/1", "notexample.com", "/en/1", "com/"),
        (4, "http://example.com/EN/", "example.com", "/EN/", "com/"),
        (5, "http://example.com?u=http://a.net/es/", "example.com", "", None),
        (6, "http://a.org/b.net/es/", "a.org", "/b.net/es/", None),
        (7, "http://É\n.net/fr/\n", "É\n.net", "/fr/\n", "net/fr/"),
        (8, "http://a.net:80/fr/", "a.net:80", "/fr/", None),
        (9, "example.com/en/", "", "", None),
        (10, "", "", "", None),
        (11, None, "", "", None),
        (12, "x://net" + long_path, "net", long_path, "net/es/"),
        *[(None, "x://com/", "com", "/", "com/")] * 2,
    ]
    verdict_by_rule = {rule: verdict for verdict, rule in URL_RULES}
    result_df = evaluate_urls(
        pages(spark, [case[:2] for case in cases]), build_rule_table(spark, URL_RULES)
    )
    assert_rows_equal(
        result_df, [(c[0], *c[2:], verdict_by_rule.get(c[4], "allow")) for c in cases]
    )


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(3)

    def make_random_url(parts):
        host = ".".join(rng.choices(parts, k=rng.randint(1, 3)))
        return host + "".join(
            f"/{part}" for part in rng.choices(parts, k=rng.randint(0, 2))
        )

    literals = ["a", "ab", "b", "a-b", "c+"]
    rules = {
        (rng.choice(["allow", "block"]), make_random_url([*literals, "*", "a*"]))
        for _ in range(60)
    }
    urls = [make_random_url(literals) for _ in range(300)]

    def matches(rule, url):
        (host, *path), (url_host, *url_path) = rule.partition("/"), url.partition("/")
        host, path = (
            re.escape(part).replace(r"\*", ".*") for part in (host, "".join(path))
        )
        return re.fullmatch(rf"(.*\.)?{host}", url_host) and re.match(
            path, "".join(url_path)
        )

    def find_longest_match(url):
        matching_rules = [
            (len(rule), verdict, rule) for verdict, rule in rules if matches(rule, url)
        ]
        return max(matching_rules, default=(0, "block", None))[1:]

    rules_df = build_rule_table(spark, [*rules, *rules, (None, "a"), ("allow", None)])
    result_df = evaluate_urls(
        pages(spark, enumerate(f"x://{url}" for url in urls)), rules_df, "block"
    )
    expected = [(page_id, *find_longest_match(url)) for page_id, url in enumerate(urls)]
    assert_rows_equal(result_df.select("page_id", "verdict", "rule"), expected)


def test_indexes_rules_by_rarest_complete_token(spark):
    url_rows = [("a.com", "/news/"), ("b.com", "/news/"), ("a.com", "/ads/")]
    rules_df = build_rule_table(
        spark, [("block", rule) for rule in ("a.com/ads/", "com/rare", "x*/y")]
    )
    index_df = index_rules(
        rules_df, literal_table(spark, url_rows, "host string, path string")
    )
    expected = [("a.com/ads/", "ads"), ("com/rare", "com"), ("x*/y", "")]
    assert_rows_equal(index_df.select("rule", "key"), expected)


def test_handles_empty_pages_or_rules(spark):
    assert evaluate_urls(pages(spark, []), build_rule_table(spark, URL_RULES)).isEmpty()
    result_df = evaluate_urls(
        pages(spark, [(1, "x://a/b")]), build_rule_table(spark, [])
    )
    assert_rows_equal(result_df, [(1, "a", "/b", None, "allow")])


def test_rejects_unknown_verdict(spark):
    with pytest.raises(PySparkException, match="Unknown verdict: maybe"):
        evaluate_urls(pages(spark, []), build_rule_table(spark, [("maybe", "com/")]))
