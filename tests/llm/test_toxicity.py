"""Tests for toxicity classifier chains. Made-up words stand in for offensive terms."""

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, make_random_text
from tripmart.llm import toxicity
from tripmart.llm.logistic import Design, fit_logistic
from tripmart.llm.queries import read_table, toxicity_scores
from tripmart.llm.toxicity import ChainSettings, train_chain
from tripmart.operators.literals import literal_table

LABELS_SCHEMA = "doc_id long, insult int, threat int"


@pytest.fixture
def fits(monkeypatch):
    """Record the design matrix and labels passed to each ``fit_logistic`` call."""
    calls = []

    def record_fit(design, labels, allowed, penalty):
        calls.append((design, labels))
        return fit_logistic(design, labels, allowed, penalty)

    monkeypatch.setattr(toxicity, "fit_logistic", record_fit)
    return calls


def test_chain_learns_categories_and_scores_edge_case_rows(spark):
    rows, labels = [], []
    for doc_id in range(400):
        is_insult = doc_id % 4 == 0
        is_threat = doc_id % 8 == 0
        words = [
            make_random_text(doc_id, 30, 200),
            f"grob{doc_id % 7}" * is_insult,
            "zappo" * is_threat,
        ]
        rows.append((doc_id, " ".join(words)))
        labels.append(
            (doc_id, int(is_insult), None if doc_id % 5 == 0 else int(is_threat))
        )
    labels += [labels[0], (None, 1, 1), (999, 1, 1)]
    docs = documents(spark, [*rows, rows[1], (None, "zappo")])
    chain = train_chain(
        docs, literal_table(spark, labels, LABELS_SCHEMA), ["insult", "threat"]
    )

    cases = {
        1: (make_random_text(1000, 30, 200), False, False),
        2: ("You GROBBIEST!", True, False),
        3: (make_random_text(1001, 200_000, 200) + " grob1, zappo.", True, True),
        4: (None, False, False),
        None: ("", False, False),
    }
    test_rows = [(doc_id, text) for doc_id, (text, *_) in cases.items()]
    scored_rows = chain.score(documents(spark, test_rows * 2)).collect()
    assert len(scored_rows) == 2 * len(cases)
    assert all(
        (s.insult > 0.5, s.threat > 0.5) == cases[doc_id][1:]
        for doc_id, s in scored_rows
    )
    assert chain.weights[1][-1] > 0


def test_downstream_models_train_only_on_out_of_fold_probabilities(spark, fits):
    # A model can memorise random labels from each text's words but cannot predict them out of fold.
    rng = random.Random(0)
    labels = [(doc_id, *[rng.randrange(2)] * 2) for doc_id in range(300)]
    docs = documents(
        spark, [(doc_id, make_random_text(doc_id, 3)) for doc_id in range(300)]
    )
    settings = ChainSettings(max_training_rows=200, min_evidence=0.1, max_features=2000)
    train_chain(
        docs,
        literal_table(spark, labels, LABELS_SCHEMA),
        ["insult", "threat"],
        settings,
    )
    design, true_labels = fits[-1]
    assert len(true_labels) == 200 and len(fits) == 2 + settings.folds
    assert abs(np.corrcoef(design.dense[:, -1], true_labels)[0, 1]) < 0.25


def test_handles_empty_labels_and_documents(spark):
    empty_df = documents(spark, [])
    chain = train_chain(
        empty_df, literal_table(spark, [], LABELS_SCHEMA), ["insult", "threat"]
    )
    assert chain.score(empty_df).isEmpty()
    assert chain.score(documents(spark, [(1, "text")])).first().scores == (0.5, 0.5)


def test_fit_logistic_converges_to_observed_positive_rates():
    labels = np.array([1.0] * 30 + [0.0] * 10 + [1.0] * 6 + [0.0] * 54 + [np.nan] * 20)
    design = Design(np.arange(40), np.zeros(40, int), 1, np.ones((120, 1)))
    probabilities = design.probabilities(
        fit_logistic(design, labels, np.array([0]), 1e-6)
    )
    assert probabilities[[0, -1]] == pytest.approx([0.75, 0.1], abs=1e-3)


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels").withColumnRenamed(
        "quality", "sound"
    )
    docs = read_table(spark, sample_dir)
    chain = train_chain(docs, labels.filter("doc_id % 4 > 0"), ["sound", "toxic"])
    held_out = (
        chain.score(docs).join(labels.filter("doc_id % 4 = 0"), "doc_id").collect()
    )
    flagged = [
        [row.scores.toxic > 0.5 for row in held_out if row.toxic == t] for t in (0, 1)
    ]
    assert np.mean(flagged[0]) < 0.03 and np.mean(flagged[1]) > 0.6


def test_toxicity_query_scores_every_document(spark, sample_dir):
    scored_df = toxicity_scores(spark, sample_dir).filter("toxic_score BETWEEN 0 AND 1")
    assert scored_df.count() == read_table(spark, sample_dir).count()
