"""Sparse TF-IDF passage matrix and its randomised SVD (Halko et al., 2011).

Texts are arrays of term IDs. The highest ID is reserved for out-of-vocabulary words and padding,
and has zero weight. Each text is split into *blocks* of 16 words, and each pair of adjacent blocks
forms a *passage*, so any 17 consecutive words fall within a single passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from flightmill.llm import arrays

BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
_ROW_BATCH_SIZE = 128


class Passages(NamedTuple):
    """Term blocks and passage offsets for a batch of texts, separated by padding blocks."""

    blocks: np.ndarray
    first_blocks: np.ndarray
    owners: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, word_counts: np.ndarray, unknown_id: int
    ) -> Passages:
        """Split concatenated texts, with lengths given by ``word_counts``, into passages."""
        passage_counts = np.maximum(-(-word_counts // BLOCK_WORDS) - 1, word_counts > 0)
        block_offsets = 1 + arrays.counts_to_offsets(passage_counts + 2)
        blocks = np.full(block_offsets[-1] * BLOCK_WORDS, unknown_id, terms.dtype)
        shifts = (
            block_offsets[:-1] * BLOCK_WORDS
            - arrays.counts_to_offsets(word_counts)[:-1]
        )
        blocks[np.arange(len(terms)) + np.repeat(shifts, word_counts)] = terms
        text_indices = arrays.get_parent_indices(passage_counts)
        positions = arrays.get_positions_in_runs(passage_counts)
        blocks = blocks.reshape(-1, BLOCK_WORDS)
        return cls(
            blocks,
            block_offsets[text_indices] + positions,
            text_indices,
            positions * BLOCK_WORDS,
        )

    def in_parts(self, batch_size: int) -> Iterator[Passages]:
        """Yield batches of up to ``batch_size`` passages, each with only its surrounding blocks."""
        for start in range(0, len(self.owners), batch_size):
            first_blocks, *rest = (
                column[start : start + batch_size] for column in self[1:]
            )
            batch_blocks = self.blocks[first_blocks[0] - 1 : first_blocks[-1] + 3]
            yield Passages(batch_blocks, first_blocks - first_blocks[0] + 1, *rest)

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the sum of the term vectors in each passage."""
        block_sums = sum_rows(term_vectors, self.blocks)
        return (block_sums[:-1] + block_sums[1:])[self.first_blocks]

    def transposed_times(
        self, passage_vectors: np.ndarray, unknown_id: int
    ) -> np.ndarray:
        """For each term, sum the vectors of the passages containing it, once per occurrence."""
        block_sums = np.zeros((len(self.blocks), passage_vectors.shape[1]), np.float32)
        block_sums[self.first_blocks] = passage_vectors
        block_sums[1:] += block_sums[:-1].copy()
        known_indices = np.flatnonzero(self.blocks.ravel() != unknown_id)
        terms = self.blocks.ravel()[known_indices]
        # Pack each term's occurrences into fixed-width rows, padded with block 0, which is empty.
        counts = np.bincount(terms, minlength=unknown_id + 1)
        row_offsets = arrays.counts_to_offsets(-(-counts // BLOCK_WORDS))
        block_indices = np.zeros(row_offsets[-1] * BLOCK_WORDS, np.intp)
        positions = np.repeat(
            row_offsets[:-1] * BLOCK_WORDS, counts
        ) + arrays.get_positions_in_runs(counts)
        block_indices[positions] = (
            known_indices[np.argsort(terms, kind="stable")] // BLOCK_WORDS
        )
        row_sums = sum_rows(block_sums, block_indices.reshape(-1, BLOCK_WORDS))
        term_sums = np.zeros((unknown_id + 1, block_sums.shape[1]), np.float32)
        term_sums[counts > 0] = np.add.reduceat(row_sums, row_offsets[:-1][counts > 0])
        return term_sums

    def surroundings(self, passage_indices: np.ndarray) -> np.ndarray:
        """Return the terms of the given passages, plus one block of context on each side."""
        block_indices = self.first_blocks[passage_indices, None] + np.arange(-1, 3)
        return self.blocks[block_indices].reshape(
            len(passage_indices), 2 * PASSAGE_WORDS
        )


def sum_rows(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of ``indices``."""
    sums = np.empty((len(indices), vectors.shape[1]), vectors.dtype)
    ones = np.ones(indices.shape[1], vectors.dtype)
    for start in range(0, len(indices), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        gathered = vectors.take(indices[batch].T, axis=0)
        np.dot(ones, gathered.reshape(len(ones), -1), out=sums[batch].ravel())
    return sums


def right_singular_vectors(
    gram_matmul: Callable[[np.ndarray], np.ndarray],
    num_columns: int,
    rank: int,
    num_passes: int,
    seed: int,
) -> np.ndarray:
    """Compute the top right singular vectors of A, given only a function for ``A.T @ A @ X``.

    Each pass calls ``gram_matmul`` once. The first estimates the range with a random test matrix,
    and the rest are power iterations. The last product also yields the decomposition, using the
    Nyström approximation.
    """
    product = np.random.default_rng(seed).normal(
        size=(num_columns, min(rank + 16, num_columns))
    )
    for _ in range(num_passes):
        basis = np.linalg.qr(product).Q
        product = gram_matmul(basis)
    # The shift keeps the core matrix positive definite when A's rank is below the requested rank.
    product = product + 1e-4 * np.linalg.norm(product) * basis
    core_factor = np.linalg.cholesky((basis.T @ product + product.T @ basis) / 2)
    return (
        np.linalg.svd(np.linalg.solve(core_factor, product.T), full_matrices=False)
        .Vh[:rank]
        .T
    )
