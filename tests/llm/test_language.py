"""Test byte-level GRU gradients and language identification on synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from flightmill.llm import language
from flightmill.llm.gru import PADDING, ByteGRU
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows, tuples_of

# The first two languages have identical letter frequencies and differ only in letter order.
SYLLABLES = {"ab": "abc de fg", "ba": "cba ed gf", "cy": "да но ли"}


def corpus(seed: int, num_docs: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=num_docs)
    return [
        (doc_id, generate_text(rng, 20, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, "no label", None), (901, None, "ab"), (902, "123", "digits")]
    return language.train_language_model(
        documents(spark, corpus(1, 300) + invalid_rows)
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGRU(*(param.astype(float) for param in ByteGRU.random(3, 3, rng)))
    windows = rng.integers(4, size=(6, 4))
    labels = np.array([0, 1, 2, 1])
    windows[4:, 0] = PADDING

    def compute_loss(weights: ByteGRU) -> float:
        true_class_probs = weights.probabilities(windows)[:, labels, np.arange(4)]
        return -np.log(true_class_probs[windows != PADDING]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        step[PADDING:] = 0
        plus, minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_padding_does_not_affect_probabilities():
    network = ByteGRU.random(4, 2, np.random.default_rng(0))
    unpadded = np.array([[1], [2], [3]])
    padded = np.array([[1], [2], [3], [PADDING], [PADDING]])
    assert network.probabilities(padded)[:3] == pytest.approx(
        network.probabilities(unpadded)
    )


def test_identifies_language_of_unseen_documents_without_shuffle(spark, model):
    predictions_df = language.identify_languages(
        documents(spark, corpus(2, 200)), model
    )
    assert model.languages == (
        "ab",
        "ba",
        "cy",
    ) and "Exchange" not in get_physical_plan(predictions_df)
    assert predictions_df.where("lang_pred = lang and score > 0.8").count() == 200


def test_labels_every_byte_and_pools_over_full_text(spark, model):
    rng = random.Random(3)
    prefix = generate_text(rng, 10_000, SYLLABLES["ab"])
    suffix = generate_text(rng, 30_000, SYLLABLES["ba"])
    docs_df = documents(spark, [(1, f"{prefix} {suffix}"), (2, None)])
    long_row, null_row = collect_rows(
        language.label_bytes(docs_df, model).orderBy("doc_id")
    )
    labels = np.array(long_row["byte_languages"])
    assert len(labels) == len(long_row["text"]) and null_row["byte_languages"] == []
    assert (labels[: len(prefix)] == 0).mean() > 0.98 and (
        labels[len(prefix) :] == 1
    ).mean() > 0.98
    assert model.pooled(pa.array([long_row["text"]]))[0] == pytest.approx(
        [0.25, 0.75, 0], abs=0.03
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs_df = with_conflicting_columns(documents(spark, rows), "score", "result", "row")
    predictions = collect_rows(language.identify_languages(docs_df, model))
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letters = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == (0 < row["score"] <= 1) == has_letters
        assert row["result"] == row["odd.name"] == "extra"
    filtered_df = language.filter_by_language_score(docs_df, model, min_score=0)
    assert (
        filtered_df.columns == docs_df.columns
        and tuples_of(filtered_df, "score") == [("extra",)] * 14
    )


def test_training_is_independent_of_partitioning(spark):
    docs_df = documents(spark, corpus(4, 100))
    settings = language.LanguageSettings(steps=5)
    first = language.train_language_model(docs_df, settings)
    second = language.train_language_model(docs_df.repartition(5), settings)
    assert all(map(np.array_equal, first.network, second.network))


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    untrained_model = language.train_language_model(documents(spark, []))
    assert language.identify_languages(documents(spark, []), untrained_model).isEmpty()
    docs_df = documents(spark, [(1, "text"), (2, "42")])
    predictions_df = language.identify_languages(docs_df, untrained_model)
    assert tuples_of(predictions_df, "lang_pred", "score") == [("und", 0.0)] * 2
    assert tuples_of(
        language.filter_by_language_score(docs_df, untrained_model), "doc_id"
    ) == [(1,)]
