"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

The corpus and benchmark are split into TF-IDF passages over the benchmark vocabulary. A distributed
randomised SVD of all passages gives a latent space in which corpus and benchmark passages are
compared by cosine similarity. Each candidate is then verified lexically, using the longest common
subsequence and whether the item's answer appears nearby.

The texts are read once and never shuffled; later passes read their compact term ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from flightmill.llm import arrays, latent, tasks
from flightmill.llm.latent import BLOCK_WORDS, PASSAGE_WORDS, Passages
from flightmill.sources.scratch import materialize_as_parquet, working_tables

ANSWER_WORDS = 4
_PASSAGE_BATCH_SIZE = 1 << 15
_SCORE_BATCH_SIZE = 1 << 20
_VERIFY_BATCH_SIZE = 1 << 11
_MATCH_SCHEMA = "doc_id long, item_id long, overlap double, cosine double, word long, answered boolean"


@dataclass(frozen=True)
class RetrievalSettings:
    """Contamination thresholds and search parameters.

    A benchmark passage (32 words, or the whole item if shorter) matches a document if a common
    subsequence covers ``min_overlap`` of its IDF weight, or ``min_answered_overlap`` when the item's
    answer is also present. Items shorter than ``min_item_words`` are ignored because their matches
    are indistinguishable from chance.

    The SVD has ``rank`` dimensions and scans the corpus ``passes`` times. A candidate must reach
    ``min_cosine`` (relaxed for low-weight items) and ``min_share`` of the benchmark passage's
    latent vector norm. A benchmark larger than ``block_bytes`` is searched in blocks.
    """

    min_overlap: float = 0.6
    min_answered_overlap: float = 0.45
    min_item_words: int = 5
    rank: int = 160
    passes: int = 1
    min_cosine: float = 0.45
    min_share: float = 0.33
    block_bytes: int = 1 << 18
    seed: int = 0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Return the best match for each matching document and benchmark item.

    The output columns are ``doc_id, item_id, overlap, cosine, word, answered``, where ``word`` is
    the start offset of the matching passage.

    ``benchmark`` has an integer ``item_id``, ``text`` and, optionally, ``answer``. Answers are
    matched on their last four words, falling back to the last four words of the text. Case and
    punctuation are ignored. Null and empty texts never match, duplicate ids are reported once, and
    other columns are ignored.
    """
    answer = (col("answer") if "answer" in benchmark.columns else lit(None)).cast(
        "string"
    )
    item_id = col("item_id").cast("long")
    text = concat_ws(" ", "text", answer)
    items = benchmark.select(item_id, text, answer).toDF("item_id", "text", "answer")
    num_blocks = tasks.total_text_bytes(items) // settings.block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    block_matches = [
        _search_benchmark_block(
            tasks.select_id_and_text(docs),
            items.where(block_id == i).toArrow(),
            settings,
        )
        for i in range(num_blocks)
    ]
    best_match = F.max(struct("overlap", "cosine", "word", "answered")).alias("best")
    pairs = (
        reduce(DataFrame.union, block_matches)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
    )
    return pairs.select("doc_id", "item_id", "best.*")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, overlap`` per row, using its best match.

    Ties are broken by the highest item id. Rows with a null id are never flagged.
    """
    best_match = F.max(struct("overlap", "item_id")).alias("best")
    matches = find_contamination(docs, benchmark, settings)
    match_stats = matches.groupBy("doc_id").agg(count("*").alias("items"), best_match)
    joined = docs.select("doc_id").join(match_stats, "doc_id", "left")
    return joined.select(
        "doc_id",
        col("items").isNotNull().alias("contaminated"),
        zeroifnull("items").alias("n_items"),
        "best.item_id",
        zeroifnull("best.overlap").alias("overlap"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Drop rows whose id has a benchmark match. Other rows, including null ids, are unchanged."""
    contaminated_ids = (
        find_contamination(docs, benchmark, settings).select("doc_id").distinct()
    )
    return tasks.exclude_ids(docs, materialize_as_parquet(contaminated_ids))


class BenchmarkPassages(NamedTuple):
    """Benchmark passages as rows of term ids, each with its item index and answer terms."""

    terms: np.ndarray
    items: np.ndarray
    answers: np.ndarray

    @classmethod
    def of(
        cls, items: pa.Table, vocabulary: arrays.HashIndex, min_words: int
    ) -> BenchmarkPassages:
        """Split items into evenly spaced passages with a stride of at most ``BLOCK_WORDS``."""
        terms, counts = encode_term_ids(items["text"].combine_chunks(), vocabulary)
        max_starts = np.maximum(counts - PASSAGE_WORDS, 0)
        num_steps = -(-max_starts // BLOCK_WORDS)
        num_passages = np.where(counts >= max(min_words, 1), num_steps + 1, 0)
        item_idx = arrays.get_parent_indices(num_passages)
        offsets = arrays.counts_to_offsets(counts)
        shifts = (
            arrays.get_positions_in_runs(num_passages)
            * max_starts[item_idx]
            // np.maximum(num_steps[item_idx], 1)
        )
        ends = offsets[item_idx + 1]

        def extract_windows(starts: np.ndarray, width: int) -> np.ndarray:
            positions = starts[:, None] + np.arange(width)
            in_bounds = positions < ends[:, None]
            return np.where(
                in_bounds, terms.take(positions, mode="clip"), len(vocabulary)
            )

        answer_lengths = arrays.split_alphanumeric_words(
            items["answer"].combine_chunks()
        ).counts
        suffix_lengths = np.minimum(
            np.where(answer_lengths > 0, answer_lengths, counts), ANSWER_WORDS
        )[item_idx]
        answers = extract_windows(ends - suffix_lengths, ANSWER_WORDS)
        return cls(
            extract_windows(offsets[item_idx] + shifts, PASSAGE_WORDS),
            item_idx,
            answers,
        )


def encode_term_ids(
    texts: pa.Array, vocabulary: arrays.HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of vocabulary indices and the word count of each text."""
    words = arrays.split_alphanumeric_words(texts)
    terms = vocabulary.places(words.hashes())
    return terms.astype(np.min_scalar_type(len(vocabulary))), words.counts


def weighted_lcs_scores(
    probes: np.ndarray, contexts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the maximum weight of a common subsequence for each pair of rows."""
    contexts = np.ascontiguousarray(contexts.T)
    scores = np.zeros((len(contexts) + 1, len(probes)), np.float32)
    for terms in probes.T:
        np.maximum(
            scores[1:],
            scores[:-1] + (contexts == terms) * weights[terms],
            out=scores[1:],
        )
        np.maximum.accumulate(scores, out=scores)
    return scores[-1]


def _search_benchmark_block(
    docs: DataFrame, items: pa.Table, settings: RetrievalSettings
) -> DataFrame:
    """Find and materialize the matches for one block of the benchmark."""
    spark = docs.sparkSession
    items = items.sort_by("text")
    words = arrays.split_alphanumeric_words(items["text"].combine_chunks())
    vocabulary = arrays.HashIndex(np.unique(words.hashes()))
    probes = BenchmarkPassages.of(items, vocabulary, settings.min_item_words)
    if not len(probes.items):
        return spark.createDataFrame([], _MATCH_SCHEMA)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in tasks.slice_batches(batches):
            terms, counts = encode_term_ids(batch["text"], vocabulary)
            yield batch["doc_id"], [
                doc_terms.tobytes() for doc_terms in arrays.split_runs(terms, counts)
            ]

    with working_tables(spark) as materialize:
        corpus = materialize(
            tasks.map_batches(docs, encode, "doc_id long, terms binary")
        )
        idf = _compute_idf(corpus, len(vocabulary))
        term_vectors = _term_vectors(corpus, probes, idf, settings)
        matcher = _PassageMatcher(
            probes, items["item_id"].combine_chunks(), idf, term_vectors, settings
        )
        return materialize_as_parquet(
            tasks.map_batches(corpus, matcher.matches, _MATCH_SCHEMA)
        )


def _iter_term_chunks(batch: pa.RecordBatch, oov_id: int) -> Iterator[tuple]:
    """Yield ``ids, terms, counts`` from an encoded batch, a few million words at a time."""
    dtype = np.min_scalar_type(oov_id)
    for chunk in arrays.text_slices(batch["terms"], 2 * arrays.SLICE_BYTES):
        encoded = batch["terms"][chunk].to_pylist()
        counts = np.array([len(doc_bytes) // dtype.itemsize for doc_bytes in encoded])
        yield batch["doc_id"][chunk], np.frombuffer(b"".join(encoded), dtype), counts


def _compute_idf(corpus: DataFrame, oov_id: int) -> np.ndarray:
    """Compute each term's smoothed IDF over the whole corpus; the out-of-vocabulary id gets 0."""

    def count_documents(batch: pa.RecordBatch) -> np.ndarray:
        doc_freqs = np.zeros(oov_id + 1)
        for _, terms, counts in _iter_term_chunks(batch, oov_id):
            term_doc_keys = np.sort(
                terms.astype(np.int64) << 32 | arrays.get_parent_indices(counts)
            )
            doc_freqs += np.bincount(
                term_doc_keys[arrays.find_run_starts(term_doc_keys)] >> 32,
                minlength=oov_id + 1,
            )
        doc_freqs[oov_id] = len(batch)
        return doc_freqs

    *doc_freqs, num_docs = tasks.sum_over_batches(
        corpus, count_documents, (oov_id + 1,)
    )
    return np.append(1 + np.log((1 + num_docs) / (1 + np.array(doc_freqs))), 0).astype(
        np.float32
    )


def _term_vectors(
    corpus: DataFrame,
    probes: BenchmarkPassages,
    idf: np.ndarray,
    settings: RetrievalSettings,
) -> np.ndarray:
    """Compute each term's contribution to a passage's latent vector.

    The SVD gives the benchmark the same total weight as the corpus and weights all items equally.
    Otherwise the corpus would dominate the latent space and the items would be poorly represented.
    """
    oov_id, term_weights = len(idf) - 1, idf[:, None]
    probe_passages = Passages.of(
        probes.terms.ravel(), np.full(len(probes.items), PASSAGE_WORDS), oov_id
    )
    squared_norms = probe_passages.times(term_weights**2)
    probe_weights = 1 / np.bincount(probes.items)[probes.items, None]
    probe_weights *= squared_norms.mean() / squared_norms / probe_weights.sum()

    def apply_gram_matrix(basis: np.ndarray) -> np.ndarray:
        weighted = (term_weights * basis).astype(np.float32)

        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            product = np.zeros(weighted.shape)
            for _, terms, counts in _iter_term_chunks(batch, oov_id):
                for passages in Passages.of(terms, counts, oov_id).in_parts(
                    _PASSAGE_BATCH_SIZE
                ):
                    product += passages.transposed_times(
                        passages.times(weighted), oov_id
                    )
                    # The out-of-vocabulary row has zero weight, so reuse it to count passages.
                    product[oov_id] += len(passages.owners)
            return product

        corpus_product = tasks.sum_over_batches(corpus, multiply_batch, weighted.shape)
        benchmark_product = probe_passages.transposed_times(
            probe_weights * probe_passages.times(weighted), oov_id
        )
        return term_weights * (
            corpus_product / max(corpus_product[oov_id, 0], 1) + benchmark_product
        )

    rank = settings.rank
    passes = settings.passes
    seed = settings.seed
    singular_vectors = latent.right_singular_vectors(
        apply_gram_matrix, len(idf), rank, passes, seed
    )
    return np.ascontiguousarray(term_weights * singular_vectors, np.float32)


class _PassageMatcher:
    """Retrieves and verifies corpus matches for benchmark passages (probes) within a Spark task."""

    def __init__(
        self,
        probes: BenchmarkPassages,
        item_ids: pa.Array,
        idf: np.ndarray,
        term_vectors: np.ndarray,
        settings: RetrievalSettings,
    ):
        self._probes = probes
        self._item_ids = item_ids
        self._settings = settings
        self._idf = idf
        self._term_vectors = term_vectors
        self._unknown = len(idf) - 1
        vectors = latent.sum_rows(term_vectors, probes.terms)
        self._lengths = np.linalg.norm(vectors, axis=1) + np.float32(1e-9)
        # Relax the threshold for short or common-word probes: a copy adds little to its passage.
        squared_idf = idf[probes.terms] ** 2
        relative_weights = (
            squared_idf.mean(axis=1) / squared_idf[squared_idf > 0].mean()
        )
        self._min_cosines = settings.min_cosine * np.sqrt(relative_weights.clip(max=1))
        # Scale so that a dot product gives a passage's projection as a fraction of the probe's norm.
        self._directions = np.ascontiguousarray(vectors.T / self._lengths**2)

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        """Yield the match columns for batches of the encoded corpus."""
        chunk_size = min(
            _SCORE_BATCH_SIZE // len(self._lengths) + 1, _PASSAGE_BATCH_SIZE
        )
        for batch in batches:
            for ids, terms, counts in _iter_term_chunks(batch, self._unknown):
                for passages in Passages.of(terms, counts, self._unknown).in_parts(
                    chunk_size
                ):
                    candidates = self._candidates(passages)
                    for start in range(0, len(candidates[0]), _VERIFY_BATCH_SIZE):
                        candidate_batch = (
                            column[start : start + _VERIFY_BATCH_SIZE]
                            for column in candidates
                        )
                        yield self._checked(ids, passages, *candidate_batch)

    def _candidates(
        self, passages: Passages
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, probe index and cosine of similar pairs in the latent space.

        A single rare word can give a high cosine similarity, so the passage's projection onto the
        probe must also reach ``min_share`` of the probe's norm.
        """
        vectors = passages.times(self._term_vectors)
        projections = vectors @ self._directions
        flat_idx = np.flatnonzero(projections >= self._settings.min_share)
        passage_idx, probe_idx = np.divmod(flat_idx, projections.shape[1])
        passage_norms = np.linalg.norm(vectors[passage_idx], axis=1)
        cosine = (
            projections[passage_idx, probe_idx]
            * self._lengths[probe_idx]
            / passage_norms
        )
        is_similar = cosine >= self._min_cosines[probe_idx]
        return passage_idx[is_similar], probe_idx[is_similar], cosine[is_similar]

    def _checked(
        self,
        ids: pa.Array,
        passages: Passages,
        passage_idx: np.ndarray,
        probe_idx: np.ndarray,
        cosine: np.ndarray,
    ) -> tasks.Columns:
        terms = self._probes.terms[probe_idx]
        contexts = passages.surroundings(passage_idx)
        lcs_scores = weighted_lcs_scores(terms, contexts, self._idf)
        overlap = lcs_scores / self._idf[terms].sum(axis=1)
        answers = self._probes.answers[probe_idx, None]
        windows = sliding_window_view(contexts, ANSWER_WORDS, axis=1)
        has_answer = (
            ((windows == answers) | (answers == self._unknown)).all(axis=2).any(axis=1)
        )
        thresholds = np.where(
            has_answer, self._settings.min_answered_overlap, self._settings.min_overlap
        )
        match_idx = np.flatnonzero(overlap >= thresholds)
        passage_idx = passage_idx[match_idx]
        item_idx = self._probes.items[probe_idx[match_idx]]
        scores = (
            score[match_idx].astype(float).round(4) for score in (overlap, cosine)
        )
        doc_ids = ids.take(passages.owners[passage_idx])
        word_offsets = passages.first_words[passage_idx]
        return (
            doc_ids,
            self._item_ids.take(item_idx),
            *scores,
            word_offsets,
            has_answer[match_idx],
        )
