"""BM25 relevance scoring (Robertson and Zaragoza, 2009), with an IDF that is always positive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    asc_nulls_last,
    broadcast,
    col,
    get,
    lit,
    log1p,
    size,
    try_divide,
)

from flightmill.search.corpus import RELEVANCE

K1 = 1.2
B = 0.75

# Scores are rounded for sorting so that floating-point error does not affect the order of hits.
SCORE_DECIMALS = 6


def build_sort_keys(order: Sequence[str]) -> list[Column]:
    """Build sort keys: ``score`` descending for relevance, otherwise ascending with nulls last."""
    score_desc = F.round("score", SCORE_DECIMALS).desc()
    return [score_desc if name == RELEVANCE else asc_nulls_last(name) for name in order]


def compute_token_weights(tokens: DataFrame, value_counts: DataFrame) -> DataFrame:
    """Compute BM25 weights from per-value counts, using :func:`compute_vocabulary_weights`.

    ``tokens(field, token, count)`` has one row per token and value that contains it.
    ``value_counts(field, tokens, count)`` covers the whole corpus.
    """
    field_stats = value_counts.groupBy("field").agg(
        F.sum("count").alias("filled"),
        F.sum(col("count") * size("tokens")).alias("length"),
    )
    vocabulary = tokens.groupBy("field", "token").agg(F.sum("count").alias("documents"))
    return compute_vocabulary_weights(vocabulary, field_stats)


def compute_vocabulary_weights(
    vocabulary: DataFrame, field_stats: DataFrame
) -> DataFrame:
    """Compute ``idf`` and the field's ``mean_length`` for ``vocabulary(field, token, documents)``.

    ``field_stats`` is broadcast. It has one row per field, with the number of documents that
    populate it (``filled``) and the total token count of their values (``length``).
    """
    odds = (col("filled") - col("documents") + 0.5) / (col("documents") + 0.5)
    mean_length = try_divide("length", "filled").alias("mean_length")
    return vocabulary.join(broadcast(field_stats), "field").select(
        "field", "token", "documents", log1p(odds).alias("idf"), mean_length
    )


def token_score(
    idf: Column, mean_length: Column, frequency: Column, field_length: Column
) -> Column:
    """Return one token's BM25 contribution, given its term frequency and the field length."""
    length_norm = K1 * (1 - B + B * field_length / mean_length)
    return idf * (K1 + 1) * frequency / (frequency + length_norm)


def bm25(weights: Column, document_tokens: Column) -> Column:
    """Return a document's BM25 score for a search.

    ``weights`` is an array of :func:`compute_token_weights` rows for the search's tokens, and
    ``document_tokens`` contains the document's tokens by field index.
    """

    def add_token_score(score: Column, weight: Column) -> Column:
        field_tokens = get(document_tokens, weight["field"])
        frequency = size(field_tokens) - size(
            array_remove(field_tokens, weight["token"])
        )
        return score + token_score(
            weight["idf"], weight["mean_length"], frequency, size(field_tokens)
        )

    return aggregate(weights, lit(0.0), add_token_score)
