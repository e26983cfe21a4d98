"""Wavelet matrix: stores a sequence of token ids as bit planes that can be queried without decoding.

Plane ``k`` holds the ``k``-th most significant bit of every symbol. Between planes, the symbols are
stably partitioned with zero bits first. Rank and select on the planes then support random access,
range counts and occurrence lookups, each in one step per plane.
"""

from __future__ import annotations

from functools import cached_property
from itertools import product

import numpy as np

from flightmill.llm.arrays import counts_to_offsets

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_CHUNK_SIZE = 1 << 16
_ONE = np.uint64(1)


def _chunk_slices(length: int) -> list[slice]:
    """Split a range into chunks so the index arrays used for reordering fit in the CPU cache."""
    return [
        slice(start, start + _CHUNK_SIZE) for start in range(0, length + 1, _CHUNK_SIZE)
    ]


class BitPlane:
    """Packed bit vector with a cumulative popcount per 512-bit block for rank and select."""

    def __init__(self, words: np.ndarray, length: int):
        self.words, self.length = words, length

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Build a bit plane from a boolean array."""
        packed = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(packed.view("<u8"), len(bits))

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        bits = np.unpackbits(
            self.words.view(np.uint8), count=self.length, bitorder="little"
        )
        return bits.view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions // 64] >> (positions % 64).astype(np.uint64)
        ) & _ONE == _ONE

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        mask_widths = (offset[:, None] - 64 * np.arange(_WORDS_PER_BLOCK)).clip(0, 64)
        words = self._blocks[block] & ((_ONE << mask_widths.astype(np.uint64)) - _ONE)
        return self._ones_before[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        ones = self._ones_before
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        positions = _BLOCK_BITS * (
            np.searchsorted(block_ranks, ranks, side="right") - 1
        )
        stride = _BLOCK_BITS
        while stride := stride // 2:
            ones = self.rank(positions + stride)
            positions += stride * (
                (ones if bit else positions + stride - ones) <= ranks
            )
        return positions

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before[-1])

    @property
    def _blocks(self) -> np.ndarray:
        return self.words.reshape(-1, _WORDS_PER_BLOCK)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return counts_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )


class WaveletMatrix:
    """Searchable index over a sequence of token ids.

    ``alphabet`` lists the distinct ids by descending frequency. Encoding ids by their index in it
    needs fewer planes and leaves the high-order planes sparse, so they compress well.
    """

    def __init__(self, alphabet: np.ndarray, planes: list[BitPlane]):
        self.alphabet, self.planes = alphabet, planes

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from a sequence of token ids."""
        chunks = _chunk_slices(len(ids))
        counts = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        np.add.at(counts, ids, 1)
        ids_by_frequency = np.argsort(-counts, kind="stable")
        alphabet = ids_by_frequency[: np.count_nonzero(counts)].astype("<u4")
        symbols = np.argsort(ids_by_frequency).astype(
            np.min_scalar_type(len(alphabet))
        )[ids]
        planes = []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            parts = [
                symbols[chunk].compress(mask[chunk])
                for mask in (~bits, bits)
                for chunk in chunks
            ]
            symbols = np.concatenate(parts)
        return cls(alphabet, planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting each plane's permutation, last to first."""
        symbols = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            source = symbols
            symbols = np.empty_like(symbols)
            source[plane.zeros :] |= 1 << shift
            for mask, chunk in product((~bits, bits), _chunk_slices(len(self))):
                positions = np.flatnonzero(mask[chunk])
                symbols[chunk][positions], source = (
                    source[: len(positions)],
                    source[len(positions) :],
                )
        return self.alphabet[symbols]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ones = plane.rank(positions)
            symbols = 2 * symbols + bits
            positions = np.where(bits, plane.zeros + ones, positions - ones)
        return self.alphabet[symbols]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token id in ``[start, end)``."""
        return len(self._descend(token, start, len(self) if end is None else end))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        leaf_range = self._descend(token, 0, len(self))
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, token: int, start: int, end: int) -> range:
        """Map a token's occurrences in ``[start, end)`` to their range in the final ordering."""
        path = self._path(token)
        bounds = np.array([start, end])
        for plane, bit in path:
            ones = plane.rank(bounds)
            bounds = plane.zeros + ones if bit else bounds - ones
        return range(*bounds) if path else range(0)

    def _path(self, token: int) -> list[tuple[BitPlane, bool]]:
        """Return the token's ``(plane, bit)`` pairs, or an empty list if it does not occur."""
        return [
            (plane, bit == "1")
            for symbol in np.flatnonzero(self.alphabet == token)
            for plane, bit in zip(self.planes, f"{symbol:0{len(self.planes)}b}")
        ]
