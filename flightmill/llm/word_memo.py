"""Per-word caching of tokenizer output, since most words in a corpus are repeats."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightmill.llm.arrays import to_string_list


class WordCache:
    """Memoizes an expensive per-word function, computing results only for cache misses.

    Words and results are cached in Arrow arrays. When they exceed ``max_bytes``, the cache shrinks
    to about half that limit. Eviction favors keeping the current batch's words, then the earliest
    entries, which tend to be the most frequent.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 64 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the cached or newly computed result for each word."""
        encoded = pc.dictionary_encode(words.cast(pa.string()))
        distinct = encoded.dictionary
        cache_to_distinct = (
            pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(cache_to_distinct >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[cache_to_distinct[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        all_words = pa.concat_arrays([self._words, distinct.take(misses)])
        results = pa.concat_arrays(
            [self._results, self._compute(to_string_list(distinct.take(misses)))]
        )

        self._words, self._results = all_words, results
        if (cache_bytes := all_words.nbytes + results.nbytes) > self._max_bytes:
            retained = np.concatenate(
                [cache_indices, np.flatnonzero(cache_to_distinct < 0)]
            )
            retained = retained[: len(all_words) * self._max_bytes // (2 * cache_bytes)]
            self._words, self._results = all_words.take(retained), results.take(
                retained
            )
        return results.take(cache_indices).take(encoded.indices)
