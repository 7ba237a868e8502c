"""Score toxicity categories with a chain of linear classifiers.

Categories are predicted in order, and each model uses the probabilities of the preceding
categories as extra features. During training these are out-of-fold predictions, from models that
did not see the document in either feature selection or fitting. This prevents leakage, so later
models weight them according to their accuracy on unseen text.

Spark extracts, counts and selects the features and scores the corpus. Only the selected features
of a bounded sample of labelled documents are collected to the driver to fit the weights.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tripmart.llm.batches import (
    Words,
    lookup_sorted,
    hash_strings,
    lists,
    positions_within_runs,
    run_start_mask,
    mix_uint64,
    sorted_unique,
    slice_text_batches,
)
from tripmart.llm.frames import (
    join_on_doc_id,
    deduplicate_by_id,
    materialize,
    select_texts,
)
from tripmart.llm.logistic import Design, fit_logistic

# Prefix lengths used as stems of longer words, so that unseen inflections still match.
_STEM_LETTERS = range(4, 9)
# A feature is a hash of this many bits, followed by a flag bit for "occurs at least twice".
_HASH_BITS = 39


@dataclass(frozen=True)
class ChainSettings:
    """Training hyperparameters for a classifier chain.

    At most ``max_training_rows`` labelled documents are used, sampled by a hash of their ids. Each
    model keeps at most ``max_features`` words and stems, which must be positively associated with
    its category with a G statistic of at least ``min_evidence``. ``penalty`` is the strength of the
    L2 (ridge) penalty.
    """

    max_training_rows: int = 30_000
    folds: int = 3
    max_features: int = 500
    min_evidence: float = 15.0
    penalty: float = 0.1


@dataclass(frozen=True)
class ClassifierChain:
    """A trained chain: one weight vector per category, over a vocabulary of hashed features."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: tuple[np.ndarray, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``scores``, a struct of each category's probability.

        Every row is scored on its full text, including duplicates and rows with a null id. Null
        and empty texts have no features, so they get the baseline score.
        """
        scores = select_texts(docs).mapInArrow(
            self._score, "doc_id long, scores array<double>"
        )
        fields = (
            col("scores")[i].alias(name) for i, name in enumerate(self.categories)
        )
        return scores.withColumn("scores", struct(*fields))

    def _score(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            design = _build_design_matrix(
                _extract_features(batch["text"], self.vocabulary), len(self.vocabulary)
            )
            for weights in self.weights:
                design = design.with_column(design.probabilities(weights))
            scores = design.dense[:, -len(self.weights) :].ravel()
            doc_scores = lists(scores, np.full(len(batch), len(self.weights)))
            yield pa.record_batch([batch["doc_id"], doc_scores], ["doc_id", "scores"])


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Train a classifier chain on the labelled documents, in the order of ``categories``.

    ``labels`` has ``doc_id`` and one 0/1 column per category. A null label excludes the document
    from training for that category only. Conflicting labels resolve to 1. Documents with a null id
    are dropped and the rest are deduplicated (see ``deduplicate_by_id``). A category with no
    labelled documents gets a probability of 0.5.
    """
    if not categories or settings.folds < 2:
        raise ValueError("A chain needs a category and at least two folds")
    sample = _sample_training_data(docs, labels, categories, settings)
    selected = _select_features(sample, len(categories), settings)
    vocabulary = sorted_unique(selected["feature"])

    def get_feature_indices(category: int, holdout_fold: int) -> np.ndarray:
        mask = (selected["category"] == category) & (
            selected["left_out"] == holdout_fold
        )
        return lookup_sorted(vocabulary, selected["feature"][mask])

    table = _with_features(sample, vocabulary).toArrow().sort_by("doc_id")
    design = _build_design_matrix(table["features"].combine_chunks(), len(vocabulary))
    folds = table["fold"].to_numpy()
    targets = pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(categories)).T

    weights = []
    for category, target in enumerate(targets):
        fit = partial(fit_logistic, design, penalty=settings.penalty)
        weights.append(fit(target, get_feature_indices(category, settings.folds)))
        if len(weights) < len(categories):
            out_of_fold = np.empty(len(target))
            for fold in range(settings.folds):
                is_holdout = folds == fold
                fold_weights = fit(
                    np.where(is_holdout, np.nan, target),
                    get_feature_indices(category, fold),
                )
                out_of_fold[is_holdout] = design.probabilities(fold_weights)[is_holdout]
            design = design.with_column(out_of_fold)
    return ClassifierChain(tuple(categories), vocabulary, tuple(weights))


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
) -> DataFrame:
    docs = deduplicate_by_id(select_texts(docs))
    targets = array(
        *(F.max(labels[name].cast("boolean")).cast("double") for name in categories)
    )
    sampled_labels = materialize(
        labels.groupBy("doc_id")
        .agg(targets.alias("labels"))
        .join(docs, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(settings.max_training_rows)
        .withColumn("fold", pmod(F.hash("doc_id"), lit(settings.folds)))
    )
    return materialize(join_on_doc_id(docs, sampled_labels, "inner"))


def _select_features(
    sample: DataFrame, n_categories: int, settings: ChainSettings
) -> dict[str, np.ndarray]:
    """Select the top features by G statistic per ``category`` and holdout fold (``left_out``).

    Fold number ``settings.folds`` is empty and represents the final model, trained on all folds.
    """
    models = [
        (c, fold) for c in range(n_categories) for fold in range(settings.folds + 1)
    ]

    def count_docs(category: int, holdout_fold: int, label: int) -> Column:
        return count_if(
            (col("fold") != holdout_fold) & (col("labels")[category] == label)
        )

    totals = sample.agg(
        *(array(count_docs(*model, 0), count_docs(*model, 1)) for model in models)
    ).first()
    contingency_tables = (
        struct(
            lit(category).alias("category"),
            lit(holdout_fold).alias("left_out"),
            lit(n_negative).alias("negatives"),
            lit(n_positive).alias("positives"),
            count_docs(category, holdout_fold, 0).alias("in_negatives"),
            count_docs(category, holdout_fold, 1).alias("in_positives"),
        )
        for (category, holdout_fold), (n_negative, n_positive) in zip(models, totals)
    )
    rank_window = Window.partitionBy("category", "left_out").orderBy(
        desc("evidence"), "feature"
    )
    selected = (
        _with_features(sample)
        .select("labels", "fold", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(array(*contingency_tables).alias("tests"))
        .select("feature", inline("tests"))
        .withColumn("evidence", _g_statistic())
        .filter(col("evidence") >= settings.min_evidence)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= settings.max_features)
        .select("category", "left_out", "feature")
        .toArrow()
    )
    return {name: selected[name].to_numpy() for name in selected.column_names}


def _g_statistic() -> Column:
    """Return the G statistic if the feature is more frequent among positives, otherwise 0."""
    true_pos = col("in_positives")
    false_pos = col("in_negatives")
    positives = col("positives")
    negatives = col("negatives")

    def log_likelihood(count: Column, total: Column) -> Column:
        terms = (
            when(n > 0, n * log(n / total)).otherwise(0) for n in (count, total - count)
        )
        return sum(terms)

    ll_alt = log_likelihood(true_pos, positives) + log_likelihood(false_pos, negatives)
    ll_null = log_likelihood(true_pos + false_pos, positives + negatives)
    return when(
        true_pos * negatives > false_pos * positives, 2 * (ll_alt - ll_null)
    ).otherwise(0)


def _extract_features(texts: pa.Array, vocabulary: np.ndarray | None) -> pa.ListArray:
    """Extract a feature for each distinct word and stem in a text, plus another if it repeats.

    Features are returned as hashes, or as indices into ``vocabulary`` if one is given.
    """
    words = Words.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
    )
    doc_indices = np.repeat(np.arange(len(texts)), words.counts) << _HASH_BITS
    packed_keys = []
    for hashes in _hash_words_and_stems(normalized):
        if vocabulary is not None:
            hashes[lookup_sorted(vocabulary >> 1, hashes) < 0] = -1
        hashes = hashes[words.codes]
        packed_keys.append((doc_indices | hashes)[hashes >= 0])
    packed_keys = np.sort(np.concatenate(packed_keys))
    repeats = positions_within_runs(run_start_mask(packed_keys))
    doc_indices, features = np.divmod(
        (2 * packed_keys + repeats)[repeats < 2], 2 << _HASH_BITS
    )
    if vocabulary is not None:
        features = lookup_sorted(vocabulary, features)
    return lists(
        features[features >= 0],
        np.bincount(doc_indices[features >= 0], minlength=len(texts)),
    )


def _hash_words_and_stems(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield word hashes, then stem hashes per length (-1 for words no longer than the stem)."""
    shift_bits = np.uint64(64 - _HASH_BITS)
    lengths = pc.utf8_length(words).to_numpy()
    yield (hash_strings(words) >> shift_bits).view(np.int64)
    for stem_length in _STEM_LETTERS:
        has_stem = lengths > stem_length
        hashes = np.full(len(words), -1)
        stems = pc.utf8_slice_codeunits(
            words.filter(has_stem), 0, stem_length
        ).dictionary_encode()
        hashes[has_stem] = (mix_uint64(hash_strings(stems.dictionary)) >> shift_bits)[
            stems.indices
        ]
        yield hashes


def _with_features(
    sample: DataFrame, vocabulary: np.ndarray | None = None
) -> DataFrame:
    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            features = _extract_features(batch["text"], vocabulary)
            yield batch.drop_columns("text").append_column("features", features)

    schema = "doc_id long, labels array<double>, fold int, features array<long>"
    return sample.mapInArrow(featurize_batches, schema)


def _build_design_matrix(features: pa.ListArray, n_sparse: int) -> Design:
    rows = features.value_parent_indices()
    columns = features.flatten()
    return Design(
        rows.to_numpy(), columns.to_numpy(), n_sparse, np.ones((len(features), 1))
    )
