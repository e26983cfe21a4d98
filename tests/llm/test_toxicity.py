"""Tests for positive-unlabelled (PU) toxicity classification. The insults are made-up words."""

import random
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest

from flightmill.llm import toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows, tuples_of

INSULTS = [
    "grolk",
    "snarf",
    "blägh",
    *(f"wretchy{suffix}" for suffix in "abcdefghijklmnopqrst"),
]
PRIOR = 0.2


def is_toxic(doc_id: int) -> bool:
    return doc_id % 5 == 0


def corpus(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)

    def generate_document_text(doc_id: int) -> str:
        words = generate_text(rng, rng.randint(5, 200)).split()
        words += rng.choices(INSULTS, [10] * 3 + [1] * 20, k=3 * is_toxic(doc_id))
        return " ".join(rng.sample(words, len(words)))

    return [(doc_id, generate_document_text(doc_id)) for doc_id in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with three quarters of the toxic documents left unlabelled."""
    confirmed_df = documents(
        spark, [(doc_id,) for doc_id in [*range(0, 3000, 20), 0, None, -1]]
    )
    docs = with_conflicting_columns(
        documents(spark, [*corpus(1, 3000), (None, None)]), "confirmed", "terms"
    )
    return toxicity.train_toxicity_model(docs, confirmed_df, PRIOR)


def test_classifies_unseen_documents_accurately(spark, model):
    scored_df = toxicity.score_toxicity(documents(spark, corpus(2, 1000)), model)
    predictions = tuples_of(scored_df, "doc_id", "predicted")
    assert (
        fmean(predicted for doc_id, predicted in predictions if is_toxic(doc_id))
        >= 0.97
    )
    assert (
        fmean(predicted for doc_id, predicted in predictions if not is_toxic(doc_id))
        <= 0.01
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_non_negative_risk_prevents_fitting_unlabelled_positives_as_negatives():
    """Each confirmed document has a unique term, and all toxic documents share one other term."""
    confirmed_ids = np.arange(20)
    toxic_ids = np.arange(100)
    doc_ids = np.r_[confirmed_ids, toxic_ids]
    term_ids = np.r_[1 + confirmed_ids, 0 * toxic_ids]
    matrix = toxicity.DocumentTermMatrix(doc_ids, term_ids, np.ones_like(term_ids))
    unregularized_settings = replace(toxicity.ToxicitySettings(), shrinkage=0)
    weights, bias = toxicity.fit_weights(
        matrix, 21, np.arange(500) < 20, 0.04, PRIOR, unregularized_settings
    )
    assert (
        np.flatnonzero(bias + matrix.times(weights, 500) > 0).tolist()
        == toxic_ids.tolist()
    )


def test_scores_long_and_edge_case_texts(spark, model):
    toxic_text = f"{'plain ' * 100_000}GROLK!! “Blägh”, wretchyz"
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, toxic_text] * 2]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "predicted", "result"
    )
    scored_rows = collect_rows(toxicity.score_toxicity(docs, model))
    min_score = min(row["score"] for row in scored_rows)
    assert len(scored_rows) == len(rows) and 0 < min_score < 0.1
    for row in scored_rows:
        assert row["predicted"] == (row["score"] >= 0.5) == (row["text"] == toxic_text)
        assert row["text"] or row["score"] == min_score


@pytest.mark.parametrize("count, confirmed", [(0, []), (5, []), (2, [0, 1]), (30, [1])])
def test_predicts_non_toxic_without_training_signal(spark, count, confirmed):
    docs = documents(spark, [(doc_id, "the same words") for doc_id in range(count)])
    model = toxicity.train_toxicity_model(docs, documents(spark, zip(confirmed)), PRIOR)
    assert (
        tuples_of(toxicity.score_toxicity(docs, model), "predicted") == [(0,)] * count
    )
