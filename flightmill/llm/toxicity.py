"""Toxicity classification with positive-unlabelled (PU) learning (Kiryo et al., 2017).

Moderators label toxic documents but rarely non-toxic ones. Unlabelled text is a mixture of both,
so given the class *prior* (the fraction of toxic text), the loss on non-toxic text can be estimated
by subtraction. A flexible model can overfit and drive that estimate below zero, which the
non-negative risk estimator prevents.

The model is linear in *terms*: words and their stems. Spark counts every term across the corpus to
select those associated with toxicity; their weights are then fitted in NumPy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, log

from flightmill.llm import arrays, tasks
from flightmill.llm.learning import Adam, balanced_sample
from flightmill.operators.joins import broadcast_if_small
from flightmill.sources.scratch import materialize

STEM_BYTES = 5
MAX_REPEATS = 3
# Keys pack the term hash (high bits) and the text index (low bits), so one sort groups by both.
_TEXT_INDEX_MASK = np.uint64(2**24 - 1)
_COUNTING_BYTES = 8 << 20


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for feature selection and training.

    At most ``max_terms`` terms are selected. Each needs a log-likelihood ratio against chance of
    at least ``min_evidence`` and an estimated precision of at least ``min_precision``. Weights are
    fitted on at most ``max_examples`` documents, up to half of them confirmed toxic. ``shrinkage``
    is the L1 penalty, relative to the cost of misclassifying one confirmed document.
    """

    max_terms: int = 20_000
    min_evidence: float = 4.0
    min_precision: float = 0.4
    max_examples: int = 40_000
    steps: int = 500
    learning_rate: float = 0.1
    shrinkage: float = 0.05
    seed: int = 0


class DocumentTermMatrix(NamedTuple):
    """A sparse document-term matrix in COO format, with term counts capped at ``MAX_REPEATS``."""

    texts: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: arrays.HashIndex) -> DocumentTermMatrix:
        """Build the matrix from the in-vocabulary terms, identified by vocabulary index."""
        keys = _term_keys(texts)
        in_vocabulary = vocabulary.places(keys & ~_TEXT_INDEX_MASK) < len(vocabulary)
        doc_indices, terms, term_counts = _count_term_keys(keys[in_vocabulary])
        return cls(doc_indices, vocabulary.places(terms), term_counts)

    def times(self, weights: np.ndarray, n_texts: int) -> np.ndarray:
        """Multiply the matrix by ``weights``, returning one weighted sum per text."""
        return np.bincount(self.texts, self.repeats * weights[self.terms], n_texts)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with non-negative term weights; ``bias`` is the log-odds if no term matches."""

    vocabulary: arrays.HashIndex
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each full text; higher means more likely toxic."""
        features = DocumentTermMatrix.of(texts, self.vocabulary)
        return _sigmoid(self.bias + features.times(self.weights, len(texts)))


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on unlabelled ``docs`` with toxic fraction ``prior`` and ``confirmed(doc_id)`` labels.

    Null and duplicate ids in ``confirmed`` are ignored; duplicate documents each count. If none or
    all of the documents are confirmed, there is only one class and every score is near 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share, from 0 to 1")
    labels = materialize(
        confirmed.select("doc_id", lit(True).alias("confirmed")).distinct()
    )
    training_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(labels), "doc_id", "left"
    )
    training_docs = training_docs.fillna({"confirmed": False})
    n_docs, n_confirmed = training_docs.agg(count("*"), count_if("confirmed")).first()
    if n_confirmed in (0, n_docs):
        return ToxicityModel(arrays.HashIndex(np.empty(0)), np.empty(0), -10.0)
    confirmed_fraction = n_confirmed / n_docs
    prior = max(prior, confirmed_fraction)
    vocabulary = _select_informative_terms(
        training_docs, confirmed_fraction, prior, settings
    )
    features, is_confirmed = _sample_training_examples(
        training_docs, vocabulary, settings
    )
    params = fit_weights(
        features, len(vocabulary), is_confirmed, confirmed_fraction, prior, settings
    )
    return ToxicityModel(vocabulary, *params)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each full text's ``score`` and a ``predicted`` label: 1 if ``score >= 0.5``, else 0.

    A null or empty text gets the model's lowest score. No shuffle is needed, and duplicate rows
    are preserved and get the same score.
    """
    scored = tasks.with_text_annotations(
        docs, lambda texts: (model.scores(texts),), "score double"
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_weights(
    features: DocumentTermMatrix,
    n_terms: int,
    is_confirmed: np.ndarray,
    confirmed_fraction: float,
    prior: float,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Minimize the non-negative PU risk under the sigmoid loss and return the weights and bias.

    Confirmed and unconfirmed documents are sampled separately. Reweighted by
    ``confirmed_fraction``, the two samples together represent the full unlabelled corpus.
    """
    confirmed_weights, unconfirmed_weights = (
        mask / mask.sum() for mask in (is_confirmed, ~is_confirmed)
    )
    pos_weights = prior * confirmed_weights
    neg_weights = (
        confirmed_fraction * confirmed_weights
        + (1 - confirmed_fraction) * unconfirmed_weights
        - pos_weights
    )
    l1_penalty = settings.shrinkage * pos_weights.max()
    weights, bias = np.zeros(n_terms), np.zeros(1)
    optimizer = Adam([weights, bias])
    for _ in range(settings.steps):
        scores = _sigmoid(bias + features.times(weights, len(is_confirmed)))
        neg_class_risk = neg_weights @ scores
        # A risk below zero indicates overfitting, so do gradient ascent on that risk alone.
        d_scores = neg_weights - pos_weights if neg_class_risk >= 0 else -neg_weights
        d_logits = d_scores * scores * (1 - scores)
        d_terms = features.repeats * d_logits[features.texts]
        d_weights = np.bincount(features.terms, d_terms, n_terms) + l1_penalty
        optimizer.descend([d_weights, d_logits.sum()], settings.learning_rate)
        weights.clip(0, out=weights)
    return weights, float(bias[0])


def _select_informative_terms(
    training_docs: DataFrame,
    confirmed_fraction: float,
    prior: float,
    settings: ToxicitySettings,
) -> arrays.HashIndex:
    """Select the terms that are significantly overrepresented in confirmed toxic documents."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in tasks.slice_batches(batches, _COUNTING_BYTES):
            doc_indices, terms, term_counts = _count_term_keys(
                _term_keys(batch["text"])
            )
            confirmed_counts = (
                term_counts
                * batch["confirmed"].to_numpy(zero_copy_only=False)[doc_indices]
            )
            run_starts = arrays.find_run_starts(terms)
            sums = (
                np.add.reduceat(values, run_starts)
                for values in (term_counts, confirmed_counts)
            )
            yield terms[run_starts].view(np.int64), *sums

    counts = tasks.map_batches(
        training_docs, count_terms, "term long, uses int, confirmed_uses int"
    )
    observed = F.sum("confirmed_uses")
    expected = F.sum("uses") * confirmed_fraction
    selected_terms = (
        counts.groupBy("term")
        .agg(
            (observed * log(observed / expected) - observed + expected).alias(
                "evidence"
            ),
            (observed / expected).alias("lift"),
        )
        .where(col("evidence") >= settings.min_evidence)
        .where(col("lift") >= max(settings.min_precision / prior, 1))
        .orderBy(desc("evidence"), "term")
        .limit(settings.max_terms)
    )
    return arrays.HashIndex(selected_terms.select("term").toArrow()["term"].to_numpy())


def _sample_training_examples(
    training_docs: DataFrame, vocabulary: arrays.HashIndex, settings: ToxicitySettings
) -> tuple[DocumentTermMatrix, np.ndarray]:
    """Return the document-term matrix and ``confirmed`` labels for a bounded sample."""

    def extract_features(texts: pa.Array) -> tasks.Columns:
        features = DocumentTermMatrix.of(texts, vocabulary)
        order = np.argsort(features.texts, kind="stable")
        lengths = np.bincount(features.texts, minlength=len(texts))
        return tuple(
            arrays.to_list_array(column[order], lengths) for column in features[1:]
        )

    featurized = tasks.with_text_annotations(
        training_docs, extract_features, "terms array<int>, repeats array<int>"
    ).drop("text")
    sample = balanced_sample(
        featurized, "confirmed", "doc_id", settings.max_examples, settings.seed
    )
    sample = sample.toArrow().sort_by("draw")
    (terms, lengths), (term_counts, _) = map(
        arrays.runs_of, (sample["terms"], sample["repeats"])
    )
    return (
        DocumentTermMatrix(arrays.get_parent_indices(lengths), terms, term_counts),
        sample["confirmed"].to_numpy(),
    )


def _term_keys(texts: pa.Array) -> np.ndarray:
    """Return packed (term hash, text index) keys for all words and the stems of longer words."""
    words = arrays.split_alphanumeric_words(texts)
    doc_indices = arrays.get_parent_indices(words.counts).view(np.uint64)
    has_stem = words.lengths > STEM_BYTES
    terms = np.concatenate([words.hashes(), ~words.hashes(STEM_BYTES)[has_stem]])
    return terms & ~_TEXT_INDEX_MASK | np.concatenate(
        [doc_indices, doc_indices[has_stem]]
    )


def _count_term_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term hash and capped count of each distinct key, sorted by term."""
    keys = np.sort(keys)
    run_starts = arrays.find_run_starts(keys)
    term_counts = np.minimum(np.diff(run_starts, append=len(keys)), MAX_REPEATS)
    return (
        (keys[run_starts] & _TEXT_INDEX_MASK).view(np.int64),
        keys[run_starts] & ~_TEXT_INDEX_MASK,
        term_counts,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
