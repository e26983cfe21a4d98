"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample of labelled documents. It classifies every byte of each
text in batched windows, and a document's probabilities are the mean over its bytes. Prediction
therefore uses constant memory regardless of text length and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, struct, substring, xxhash64

from flightmill.llm import tasks
from flightmill.llm.arrays import (
    to_list_array,
    get_parent_indices,
    get_positions_in_runs,
    get_text_buffers,
)
from flightmill.llm.gru import PADDING, ByteGRU
from flightmill.llm.learning import Adam, balanced_sample

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageSettings:
    """Model and training hyperparameters.

    Training uses at most ``max_examples`` documents, balanced across languages, and takes one
    excerpt of ``excerpt_chars`` from a random offset in each. The defaults suit a few languages;
    increase ``width``, ``max_examples`` and ``steps`` to support more.
    """

    width: int = 8
    window_bytes: int = 64
    max_examples: int = 16_000
    excerpt_chars: int = 600
    steps: int = 500
    windows_per_step: int = 64
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language of each of its classes."""

    languages: tuple[str, ...]
    network: ByteGRU
    window_bytes: int

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over its bytes."""
        data, offsets = get_text_buffers(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for text_idx, _, probabilities in self._labelled_windows(data, offsets):
            np.add.at(totals, text_idx, probabilities.sum(axis=0).T)
        return (totals / np.maximum(np.diff(offsets), 1)[:, None]).clip(0, 1)

    def byte_labels(self, texts: pa.Array) -> pa.ListArray:
        """Return the most likely language of each byte, as an index into ``languages``."""
        data, offsets = get_text_buffers(texts)
        labels = [
            probabilities.argmax(axis=1).T[windows.T != PADDING].astype(np.int16)
            for _, windows, probabilities in self._labelled_windows(data, offsets)
        ]
        return to_list_array(
            np.concatenate([np.empty(0, np.int16), *labels]), np.diff(offsets)
        )

    def _labelled_windows(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        num_windows = -(-np.diff(offsets) // self.window_bytes)
        text_idx = get_parent_indices(num_windows)
        starts = offsets[text_idx] + self.window_bytes * get_positions_in_runs(
            num_windows
        )
        ends = offsets[text_idx + 1]
        for batch_start in range(0, len(text_idx), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = _extract_windows(
                data, starts[batch], ends[batch], self.window_bytes
            )
            yield text_idx[batch], windows, self.network.probabilities(windows)


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, weighting all languages equally.

    Rows with no language label or no letters are ignored. If no rows remain, the model's only
    language is ``und``.
    """
    max_offset = greatest(F.length("text") - settings.excerpt_chars, lit(0))
    start = pmod(xxhash64("doc_id"), max_offset + 1).cast("int") + 1
    excerpt = substring("text", start, settings.excerpt_chars).alias("text")
    excerpts = docs.select("doc_id", "lang", excerpt)
    sample = balanced_sample(
        excerpts, "lang", "doc_id", settings.max_examples, settings.seed
    )
    examples = sample.where(col("text").rlike(_LETTER)).toArrow()
    examples = examples.sort_by(
        [(name, "ascending") for name in ("lang", "draw", "text")]
    )
    languages, class_counts = np.unique(examples["lang"].to_numpy(), return_counts=True)
    network = _fit_network(examples["text"].combine_chunks(), class_counts, settings)
    return LanguageModel(
        tuple(languages) or (UNDETERMINED,), network, settings.window_bytes
    )


def _fit_network(
    texts: pa.Array, class_counts: np.ndarray, settings: LanguageSettings
) -> ByteGRU:
    """Train on random windows of texts sorted by class, with ``class_counts`` texts per class."""
    rng = np.random.default_rng(settings.seed)
    network = ByteGRU.random(settings.width, max(len(class_counts), 1), rng)
    if len(class_counts) < 2:
        return network
    data, offsets = get_text_buffers(texts)
    optimiser = Adam(network)
    class_offsets = np.cumsum(class_counts) - class_counts
    for step in range(settings.steps):
        labels = rng.integers(len(class_counts), size=settings.windows_per_step)
        text_idx = class_offsets[labels] + rng.integers(class_counts[labels])
        ends = offsets[text_idx + 1]
        windows = _extract_windows(
            data, rng.integers(offsets[text_idx], ends), ends, settings.window_bytes
        )
        gradients = network.gradients(windows, labels)
        clip_divisor = max(
            1.0, sum(float((grad**2).sum()) for grad in gradients) ** 0.5
        )
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        optimiser.descend([grad / clip_divisor for grad in gradients], learning_rate)
    return network


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Extract one column of ``length`` bytes per start offset, padding past its end offset."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's most likely language as ``lang_pred`` and its probability as ``score``.

    Null texts and texts without letters get ``und`` with score 0. Ties go to the first language in
    code-point order. Rows are scored independently, so duplicates are kept and get the same result.
    """
    languages = np.array(model.languages, object)

    def predict_batch(texts: pa.Array) -> tasks.Columns:
        probabilities = model.pooled(texts)
        has_letters = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        predictions = np.where(
            has_letters, languages[probabilities.argmax(axis=1)], UNDETERMINED
        )
        return predictions, np.where(
            predictions == UNDETERMINED, 0.0, probabilities.max(axis=1).round(6)
        )

    return tasks.with_text_annotations(
        docs, predict_batch, "lang_pred string, score double"
    )


def label_bytes(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``byte_languages``: a ``model.languages`` index per UTF-8 byte, empty for null text.

    This shows where a text changes from one language to another.
    """
    schema = "byte_languages array<short>"
    return tasks.with_text_annotations(
        docs, lambda texts: (model.byte_labels(texts),), schema
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.35
) -> DataFrame:
    """Keep rows, unchanged, that have letters and score at least ``min_score`` in a known language.

    The default keeps texts split evenly between two known languages. If the model has no known
    languages, all texts with letters are kept.
    """
    if model.languages == (UNDETERMINED,):
        return docs.where(col("text").rlike(_LETTER))
    row_col = tasks.unique_column_name(docs, "row")
    scored = identify_languages(docs.select(struct("*").alias(row_col), "text"), model)
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored.where(is_confident).select(f"{row_col}.*")
