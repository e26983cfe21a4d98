"""Vectorised steps on the texts of one task: their bytes, their words and hashes of those."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"

# The odd constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several back-to-back runs begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def get_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of back-to-back runs, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def get_positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """For each element of back-to-back runs, its place in its run."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places at which any of these equally long arrays changes, beginning with 0."""
    changes = np.ones(len(columns[0]), bool)
    changes[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def split_runs(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Back-to-back runs as one view each."""
    return [
        values[start:end] for start, end in pairwise(counts_to_offsets(counts).tolist())
    ]


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Back-to-back runs as an Arrow list column."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def runs_of(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of an Arrow list column, back to back, and the length of each list."""
    return (
        pc.list_flatten(lists).to_numpy(),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )


def to_string_list(texts: pa.Array) -> list[str]:
    """An Arrow text column as a list. ``to_pylist`` would first wrap each text in a scalar."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of rows; each holds at most ``limit`` besides its last row."""
    starts = find_run_starts(counts_to_offsets(sizes)[:-1] // limit).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slices of a text column that are small enough to work on inside the processor's cache."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, back to back, and their offsets. Null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values in which every output bit depends on every input bit."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, mixer in ((30, _MIX_MULTIPLIER_1), (27, _MIX_MULTIPLIER_2)):
        values ^= values >> np.uint64(shift)
        values *= mixer
    return values ^ (values >> np.uint64(31))


class WordSpans(NamedTuple):
    """The words of several texts, as spans of ``data``, and each text's number of words."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each whole word, or of its first bytes, taken eight bytes at a time."""
        eight_from = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def chunks(at: np.ndarray, left: np.ndarray) -> np.ndarray:
            content = eight_from[at] & _LOW_BYTE_MASKS.take(left, mode="clip")
            return mix64(content + left.view(np.uint64) * _GOLDEN_GAMMA)

        lengths = np.minimum(self.lengths, max_bytes) if max_bytes else self.lengths
        hashes = chunks(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        more = (lengths[long] - 1) // 8
        word = np.repeat(long, more)
        skipped = 8 + 8 * get_positions_in_runs(more)
        np.add.at(
            hashes, word, chunks(self.starts[word] + skipped, lengths[word] - skipped)
        )
        return hashes


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """The runs between ASCII white space, with A-Z in lower case."""
    return _words(texts, WHITE_SPACE)


def split_alphanumeric_words(texts: pa.Array) -> WordSpans:
    """The runs of letters and digits of any script, in lower case."""
    spaced = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    return _words(pc.utf8_lower(spaced), _NOT_ALPHANUMERIC)


def _words(texts: pa.Array, separators: bytes) -> WordSpans:
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    folding = bytes.maketrans(upper + separators, lower + b" " * len(separators))
    pieces = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *pieces, b" " * 8]).translate(folding)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]
    text_offsets = counts_to_offsets([len(piece) + 1 for piece in pieces])
    return WordSpans(
        joined, starts, lengths, np.diff(np.searchsorted(starts, text_offsets))
    )


class HashIndex:
    """Finds the places of 64-bit hashes among a fixed list of distinct ones."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes.astype(np.uint64))
        bits = (16 * len(hashes) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        # Hashes are spread evenly, so their top bits lead almost straight to their place.
        tops = np.arange(1 << bits, dtype=np.uint64)
        self._first = np.searchsorted(self.hashes >> self._shift, tops).astype(np.int32)
        self._padded = np.append(self.hashes, np.uint64(2**64 - 1))

    def __len__(self) -> int:
        return len(self.hashes)

    def places(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted hash in ``hashes``; ``len(self)`` for an unknown one."""
        places = self._first[(wanted >> self._shift).view(np.int64)]
        behind = np.flatnonzero(self._padded[places] < wanted)
        while len(behind):
            places[behind] += 1
            behind = behind[self._padded[places[behind]] < wanted[behind]]
        return np.where(self._padded[places] == wanted, places, len(self))
