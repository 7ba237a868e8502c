"""Document quality rules and host-level blocking.

When most of a host's documents fail the rules, its remaining documents are unreliable too. Raw
failure rates are noisy for hosts with few documents, so each rate is shrunk towards a beta prior
fitted to all hosts (empirical Bayes). Only built-in DataFrame functions are used, and text metrics
are computed map-side, so only counts are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from tripmart.llm.frames import join_on_doc_id, let, deduplicate_by_id, materialize
from tripmart.llm.words import has_word, lines, null_to_empty, words
from tripmart.operators.lookup import lookup

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
# Keeps the prior proper when host failure rates are all equal, or all either 0 or 1.
_CORRELATION_RANGE = (1e-6, 0.5)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    A host is blocked when its posterior pass rate is below ``min_host_pass_ratio`` times the prior
    mean pass rate. The threshold is relative, so a uniformly poor corpus keeps its good documents.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 50
    min_host_pass_ratio: float = 0.5


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute text metrics, apply the quality rules, and flag documents from blocked hosts.

    Returns ``doc_id``, ``host``, the columns of ``compute_text_metrics`` and

    - ``base_failed``: too few words, or too many words in repeated n-grams;
    - ``rules_failed``: ``base_failed``, or too many symbols or duplicate lines;
    - ``host_failure_rate`` and ``host_blocked``: see ``evaluate_hosts``;
    - ``kept``: no rule failed and the host is not blocked.

    Every row is evaluated and counts towards its host, including duplicates and rows with a null
    id. Null and empty texts have no words and fail. Long texts are not truncated. A value equal to
    a threshold passes. A null host is never blocked. Empty input returns no rows.
    """
    host = col(host) if isinstance(host, str) else host
    metrics = materialize(
        docs.select(
            "doc_id", host.alias("host"), inline(array(compute_text_metrics("text")))
        )
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_word_percent * n_words
    )
    format_failed = (
        100 * col("n_symbols") > rules.max_symbols_per_100_words * n_words
    ) | (100 * col("n_dup_lines") > rules.max_duplicate_line_percent * col("n_lines"))
    evaluated_docs = metrics.withColumns(
        {"base_failed": base_failed, "rules_failed": base_failed | format_failed}
    )
    host_results = evaluate_hosts(evaluated_docs, rules.min_host_pass_ratio).select(
        col("host").alias("judged_host"), "host_failure_rate", "host_blocked"
    )
    return (
        lookup(evaluated_docs, host_results, col("host") == col("judged_host"))
        .drop("judged_host")
        .fillna({"host_blocked": False})
        .withColumn("kept", ~col("rules_failed") & ~col("host_blocked"))
    )


def drop_low_quality_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all their columns.

    Rows with a null id are dropped and the rest are deduplicated (see ``deduplicate_by_id``).
    """
    docs = deduplicate_by_id(docs)
    rejected_ids = (
        evaluate_quality(docs, host, rules).filter(~col("kept")).select("doc_id")
    )
    return join_on_doc_id(docs, materialize(rejected_ids), "left_anti")


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of word, symbol and line counts for a text.

    - ``n_words``: words;
    - ``word_chars``: code points in words;
    - ``n_symbols``: symbol characters;
    - ``n_lines``: lines containing at least one word;
    - ``n_dup_lines``: such lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """

    def build_metrics(parts: Column) -> Column:
        counts = {
            "n_words": size(parts["words"]),
            "word_chars": length(concat_ws("", parts["words"])),
            "n_symbols": regexp_count(null_to_empty(text), lit(_SYMBOL_PATTERN)),
            "n_lines": size(parts["lines"]),
            "n_dup_lines": size(parts["lines"]) - size(array_distinct(parts["lines"])),
            "n_repeat_words": _count_repeated_ngram_words(parts["words"]),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(lines(text), lambda line: has_word(line))
    return let(
        struct(words(text).alias("words"), nonblank_lines.alias("lines")), build_metrics
    )


def evaluate_hosts(evaluated_docs: DataFrame, min_pass_ratio: float) -> DataFrame:
    """Count ``rules_failed`` by ``host``; add the posterior failure rate and ``host_blocked``."""
    host_counts = materialize(
        evaluated_docs.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), count_if("rules_failed").alias("failures")
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    failure_rate = (col("failures") + alpha) / (col("documents") + alpha + beta)
    is_blocked = 1 - failure_rate < min_pass_ratio * beta / (alpha + beta)
    return host_counts.withColumns(
        {"host_failure_rate": failure_rate, "host_blocked": is_blocked}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    Hosts are weighted equally so that a large host does not dominate the prior. The variance is
    corrected for the sampling noise of small hosts.
    """
    failure_rate = col("failures") / col("documents")
    mean, variance, sampling_noise = host_counts.agg(
        avg(failure_rate), var_pop(failure_rate), avg(1 / col("documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_correlation, max_correlation = _CORRELATION_RANGE
    correlation = min_correlation
    if 0 < mean < 1 and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
    concentration = 1 / min(max(correlation, min_correlation), max_correlation) - 1
    return mean * concentration, (1 - mean) * concentration


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent. Integers are cheap to sort, so all n-grams are sorted
    by hash first, and only the few candidates that share a hash are then sorted by text.
    """
    n_ngrams = size(tokens) - (_REPEAT_WINDOW - 1)
    offsets = range(_REPEAT_WINDOW)

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*(tokens[start + i] for i in offsets)), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        ngram = concat_ws(" ", *(tokens[start + i] for i in offsets))
        return struct(ngram.alias("phrase"), start.alias("start"))

    packed_ngrams = transform(sequence(lit(0), n_ngrams - 1), pack_hash_and_start)
    candidates = _filter_to_duplicates(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_to_duplicates(
        transform(candidates, unpack_ngram), lambda x: x["phrase"]
    )
    positions = transform(
        duplicates, lambda x: array(*(x["start"] + i for i in offsets))
    )
    return when(n_ngrams > 1, size(array_distinct(flatten(positions)))).otherwise(0)


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Sort an array and return the items whose key equals that of an adjacent item."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                *(key(get(ordered, i + delta)) for delta in (-1, 1))
            ),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
