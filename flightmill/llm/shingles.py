"""Build word shingle sets for documents and count the shingles shared with other documents.

Each shingle is represented by a 64-bit hash. For two documents of 20,000 words, the probability of
a hash collision between their shingles is 2 in 10**11.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightmill.llm import arrays, tasks

_LEAST_SLICE_BYTES = 4 << 20
_MOST_SLICE_BYTES = 32 << 20
_HALF_BITS = np.uint64(32)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_COUNTS_SCHEMA = (
    "doc_id array<long>, rows array<long>, size array<long>, shared array<long>"
)
_HASHES_SCHEMA = "marks array<int>, holders array<long>, repeated_marks array<int>"


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the size of each set.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width``
    words produces a single shingle, and a text with no words produces none.
    """
    words = arrays.split_on_whitespace(texts)
    pad_offsets = np.arange(len(texts)) * (width - 1)
    padded = np.zeros(len(words.starts) + (len(texts) + 1) * (width - 1), np.uint64)
    padded[np.arange(len(words.starts)) + np.repeat(pad_offsets, words.counts)] = (
        words.hashes()
    )
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i, factor in enumerate(arrays.mix64(np.arange(width)) | np.uint64(1)):
        window_hashes += factor * padded[i : i + len(window_hashes)]

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = arrays.counts_to_offsets(words.counts)[:-1] + pad_offsets
    hashes = arrays.mix64(
        window_hashes[np.repeat(starts, counts) + arrays.get_positions_in_runs(counts)]
    )
    for text_hashes in arrays.split_runs(hashes, counts):
        text_hashes.sort()
    unique_indices = arrays.find_run_starts(hashes, arrays.get_parent_indices(counts))
    return hashes[unique_indices], np.diff(
        np.searchsorted(unique_indices, arrays.counts_to_offsets(counts))
    )


def compute_shingle_stats(docs: DataFrame, width: int) -> DataFrame:
    """Return the row count (``rows``), total set ``size`` and ``shared`` per non-null ``doc_id``.

    ``shared`` is an upper bound, usually exact, on the number of shingles also found in another
    row. The hash space is partitioned into buckets of bounded size, and hashes are shuffled as
    arrays of 32-bit fingerprints. Hashes are deduplicated within each slice of documents, so even
    a shingle found in a third of the corpus does not cause skew. The partial counts are then
    shuffled, also as arrays, into buckets keyed by document id.
    """
    docs = docs.where("doc_id is not null")
    total_bytes = tasks.total_text_bytes(docs)
    # Scale slices and buckets with the corpus so each array still holds dozens of fingerprints.
    slice_bytes = min(
        max(math.isqrt(256 * total_bytes), _LEAST_SLICE_BYTES), _MOST_SLICE_BYTES
    )
    buckets = max(total_bytes // (2 * slice_bytes), tasks.get_shuffle_partitions(docs))

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in tasks.slice_batches(batches, slice_bytes):
            yield _blocks(
                batch["doc_id"].to_numpy(),
                *build_shingle_sets(batch["text"], width),
                buckets,
            )

    blocks = tasks.map_batches(
        docs, to_blocks, f"bucket long, {_HASHES_SCHEMA}, {_COUNTS_SCHEMA}"
    )
    count_shared = partial(_count_shared_shingles, buckets=buckets)
    partial_counts = tasks.map_groups(
        blocks, ["bucket"], count_shared, f"bucket long, {_COUNTS_SCHEMA}"
    )
    schema = "doc_id long, rows long, size long, shared long"
    return tasks.map_groups(partial_counts, ["bucket"], _sum_counts_by_doc, schema)


def _blocks(
    doc_ids: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, buckets: int
) -> tasks.Columns:
    """Pack a slice's fingerprints and partial per-document counts into one row per bucket."""
    doc_indices = arrays.get_parent_indices(sizes)
    is_repeated = _is_duplicate(hashes)
    singletons = hashes[~is_repeated]
    repeated = np.sort(hashes[is_repeated])
    repeated = repeated[arrays.find_run_starts(repeated)]
    shared_counts = np.bincount(doc_indices[is_repeated], minlength=len(doc_ids))
    return _pack_by_bucket(
        buckets,
        (singletons, [singletons.astype(np.int32), doc_ids[doc_indices[~is_repeated]]]),
        (repeated, [repeated.astype(np.int32)]),
        (arrays.mix64(doc_ids), [doc_ids, np.ones_like(doc_ids), sizes, shared_counts]),
    )


def _count_shared_shingles(blocks: pa.Table, buckets: int) -> tasks.Columns:
    """Append this bucket's per-document shared shingle counts to the incoming partial counts."""
    fingerprints, doc_ids, repeated_fingerprints, *slice_counts = _unpack_buckets(
        blocks
    )
    is_shared = _is_duplicate(np.concatenate([fingerprints, repeated_fingerprints]))[
        : len(fingerprints)
    ]
    matched_ids, shared_counts = np.unique(doc_ids[is_shared], return_counts=True)
    bucket_counts = (
        matched_ids,
        np.zeros_like(shared_counts),
        np.zeros_like(shared_counts),
        shared_counts,
    )
    columns = [np.concatenate(parts) for parts in zip(slice_counts, bucket_counts)]
    return _pack_by_bucket(buckets, (arrays.mix64(columns[0]), columns))


def _sum_counts_by_doc(tallies: pa.Table) -> tasks.Columns:
    doc_ids, *count_columns = _unpack_buckets(tallies)
    unique_ids, inverse = np.unique(doc_ids, return_inverse=True)
    return unique_ids, *(
        np.bincount(inverse, counts).astype(np.int64) for counts in count_columns
    )


def _pack_by_bucket(
    buckets: int, *keyed_columns: tuple[np.ndarray, list[np.ndarray]]
) -> tasks.Columns:
    """Hash-partition ``(hashes, columns)`` pairs into one row of lists per non-empty bucket."""
    n_buckets = np.uint64(buckets)
    assignments = [
        _sort_with_indices((hashes >> _HALF_BITS) * n_buckets >> _HALF_BITS)
        for hashes, _ in keyed_columns
    ]
    bucket_ids = np.unique(
        np.concatenate(
            [bucket[arrays.find_run_starts(bucket)] for bucket, _ in assignments]
        )
    )
    list_columns = [
        arrays.to_list_array(
            column[order],
            np.diff(np.searchsorted(bucket, bucket_ids), append=len(bucket)),
        )
        for (bucket, order), (_, columns) in zip(assignments, keyed_columns)
        for column in columns
    ]
    return bucket_ids, *list_columns


def _unpack_buckets(table: pa.Table) -> list[np.ndarray]:
    return [arrays.runs_of(column)[0] for column in table.columns[1:]]


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stably sorted 32-bit values and their original indices; faster than stable argsort."""
    packed = np.sort(values << _HALF_BITS | np.arange(len(values), dtype=np.uint64))
    return (packed >> _HALF_BITS).view(np.int64), (packed & _LOW_32_BITS_MASK).view(
        np.int64
    )


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask
