"""Compute exact token counts for a unigram tokenizer (Kudo, 2018) without materializing tokens.

An Aho-Corasick automaton finds all vocabulary matches in one scan, and the Viterbi recursion
tracks only the best score and its piece count. Counting requires no shuffle.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from flightmill.llm import tasks
from flightmill.llm.arrays import counts_to_offsets, get_text_buffers
from flightmill.llm.vocabularies import read_vocabulary
from flightmill.llm.word_memo import WordCache

SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
_SLICE_BYTES = 8 << 20


class UnigramCounter:
    """Count the pieces in the best segmentation, using a SentencePiece model's pieces and scores.

    Follows the unigram model of the ``tokenizers`` library. Scores are summed in double precision,
    and ties are broken by the longest final piece. An out-of-vocabulary character scores 10 below
    the lowest-scoring piece. With byte fallback it counts as one token per byte; otherwise
    consecutive unknown characters are fused into a single token.

    Any model type is accepted: only its normalizer, pieces and scores are used.
    """

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        scores = get_piece_scores(self._model)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._has_bytes = any(map(self._model.is_byte, range(len(self._model))))
        has_multiword_pieces = any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in scores
        )
        self._tokens_span_words = has_multiword_pieces or SPACE_MARKER not in scores
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._memo = WordCache(
            lambda words: pa.array(map(self._count_word, words), pa.int32())
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, or 0 for null."""
        normalized = [self._model.normalize(text or "") for text in texts.to_pylist()]
        data, offsets = get_text_buffers(pa.array(normalized, pa.string()))
        boundaries = (
            offsets
            if self._tokens_span_words
            else np.sort(np.r_[offsets, _find_word_starts(data)])
        )
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        return np.diff(
            counts_to_offsets(self._memo(words).to_numpy())[
                np.searchsorted(boundaries, offsets)
            ]
        )

    def _count_word(self, word: str) -> int:
        # Matches are ordered by end position, then longest first, so ties keep the longest piece.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            matches = sorted(
                [*matches, *self._unknowns(word)], key=lambda match: match[0]
            )
        best_scores = [0.0] + [-np.inf] * len(word)
        counts = [0] * (len(word) + 1)
        in_unknown_run = [False] * (len(word) + 1)
        for last_index, (length, score, n_pieces) in matches:
            start = last_index + 1 - length
            end = last_index + 1
            if best_scores[start] + score > best_scores[end]:
                best_scores[end] = best_scores[start] + score
                counts[end] = counts[start] + (n_pieces or not in_unknown_run[start])
                in_unknown_run[end] = not n_pieces
        return counts[-1]

    def _unknowns(self, word: str) -> list[tuple]:
        """Return matches for unknown characters; a piece count of 0 fuses consecutive unknowns."""
        return [
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._has_bytes else 0,
                ),
            )
            for index, character in enumerate(word)
            if character not in self._characters
        ]


def get_piece_scores(model: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    """Return piece scores, excluding control, byte and other pieces that cannot match text."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    }


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of space markers, which is always a token boundary."""
    first, second, third = SPACE_MARKER.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]


_get_cached_counter = lru_cache(maxsize=1)(UnigramCounter)


def _count_batch_tokens(model: bytes, texts: pa.Array) -> tasks.Columns:
    return (_get_cached_counter(model).count(texts),)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, each text's untruncated unigram token count under a ``.model`` file.

    BOS and EOS tokens are not counted, so a null or empty text has 0 tokens. Rows are counted
    independently, so duplicates are preserved and get the same count.
    """
    model = read_vocabulary(tokenizer_path)
    return tasks.with_text_annotations(
        docs,
        lambda texts: _count_batch_tokens(model, texts),
        "n_tokens long",
        _SLICE_BYTES,
    )
