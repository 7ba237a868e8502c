"""Allow or block URLs by pattern rules, using an inverted index to avoid a cross join.

Each rule is indexed by one literal token that every matching URL must contain, choosing the least
frequent one in the input URLs. URLs are joined to the index on their tokens, and regular
expressions are evaluated only for the resulting candidates. Rules are stored in a DataFrame, so
this scales to millions of rules. Only built-in DataFrame functions are used.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    min_by,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from tripmart.llm.frames import index_range, materialize
from tripmart.llm.words import null_to_empty
from tripmart.operators.literals import literal_table
from tripmart.operators.lookup import lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
# Skip tokens next to a wildcard or at the end of a path prefix: they may be part of a longer token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Catch-all token added to every URL. It is the join key for rules with no whole token.
_ANY_TOKEN = ""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a table of rules from pairs such as ``("block", "example.com/ads/")``."""
    return literal_table(spark, rules, "verdict string, rule string")


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Evaluate each ``url``; return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A ``rule`` is a host followed by a path prefix. It matches URLs on that host or its subdomains
    whose path starts with the prefix. ``*`` matches any characters within the host or within the
    path. Host matching is ASCII case-insensitive. The longest matching rule takes precedence; ties
    prefer ``block`` over ``allow``, then the lexicographically greater rule. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. There is one output row per
    input row, including duplicates and rows with a null id, so empty input returns no rows. Rules
    with a null field are ignored; any verdict other than ``allow`` or ``block`` raises an error.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default verdict must be {ALLOW} or {BLOCK}, not {default!r}"
        )
    url = null_to_empty("url")
    parsed_urls = pages.select(
        "page_id",
        _lowercase_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    index = index_rules(rules, parsed_urls)
    distinct_urls = parsed_urls.groupBy(*parsed_urls.columns).agg(
        count("*").alias("copies")
    )
    candidates = lookup(
        _explode_tokens(distinct_urls), index, col("token") == col("key")
    )
    is_match = regexp_like(concat("host", "path"), col("pattern"))
    precedence = struct(length("rule"), "verdict", "rule")
    return (
        candidates.groupBy(*distinct_urls.columns)
        .agg(F.max(when(is_match, precedence)).alias("best"))
        .withColumn("copy", explode(index_range(col("copies"))))
        .select(
            *parsed_urls.columns,
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def index_rules(rules: DataFrame, parsed_urls: DataFrame) -> DataFrame:
    """Return each rule with its regex and join ``key``, its rarest token in ``parsed_urls``."""
    rule_tokens = _compile_rules(rules)
    candidate_keys = rule_tokens.select("key").distinct()
    frequencies = (
        lookup(
            _explode_tokens(parsed_urls),
            candidate_keys,
            col("token") == col("key"),
            "inner",
        )
        .groupBy("key")
        .agg(count("*").alias("urls"))
    )
    key_order = struct(coalesce("urls", lit(0)), -length("key"), "key")
    return materialize(
        rule_tokens.join(frequencies, "key", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(min_by("key", key_order).alias("key"))
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile rules to regular expressions, returning one row per rule and candidate join key."""
    host = _lowercase_ascii(regexp_extract("rule", "^[^/]*", 0))
    path = regexp_extract("rule", "(?s)/.*", 0)
    pattern = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, wildcard="[^/]*"),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, wildcard=".*"),
    )
    normalized_rule = concat(host, when(path == "", "/").otherwise(path))
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(concat(lit("Unknown verdict: "), "verdict"))
    )
    return rules.dropna(subset=["rule", "verdict"]).select(
        "rule",
        verdict.alias("verdict"),
        pattern.alias("pattern"),
        explode(_extract_tokens(normalized_rule, _WHOLE_TOKEN_PATTERN)).alias("key"),
    )


def _explode_tokens(parsed_urls: DataFrame) -> DataFrame:
    return parsed_urls.withColumn(
        "token", explode(_extract_tokens(concat("host", "path"), _TOKEN_PATTERN))
    )


def _extract_tokens(text: Column, pattern: str) -> Column:
    return array_union(
        regexp_extract_all(text, lit(pattern), 0), array(lit(_ANY_TOKEN))
    )


def _wildcard_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard))


def _lowercase_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
