"""Load tokenizer files and encode texts as token ids."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from flightmill.llm.arrays import to_list_array, runs_of, to_string_list
from flightmill.llm.word_memo import WordCache

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_WORDS_PER_CALL = 1024
_END_MARKER = " \x01 "
_PUNCTUATION = ".,;:!?"
# Latin, Greek and Cyrillic letters, except capital sigma, whose lowercase form depends on context.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500)))).replace("Σ", "")

# Tokenizer pipeline steps that process each whitespace-delimited word independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_LETTER_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPACE_DROPPING_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "BertPreTokenizer"},
    _LETTER_SPLITTER,
]


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``$TOKENIZER_DIR``.

    Jobs send the content to their tasks, so executors don't need the file.
    """
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()


class TextEncoder:
    """Encode texts with a ``tokenizers`` file, without added special tokens, padding or truncation.

    If the config shows that the tokenizer discards whitespace, each distinct word is encoded once
    and cached, which is several times faster. Otherwise texts are encoded whole.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark_ids = self._ids(_END_MARKER)
        config = json.loads(tokenizer_json)
        self._plain = (
            _PlainWordEncoder(self._tokenizer)
            if _supports_plain_word_encoding(config)
            else None
        )
        self._memo = (
            WordCache(self._word_ids) if _encodes_words_independently(config) else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count, which is 0 for null."""
        texts = texts.fill_null("")
        if self._memo is None:
            return runs_of(self._text_ids(texts.to_pylist()))
        words = pc.ascii_split_whitespace(texts)
        ids = self._memo(words.values)
        return ids.values.to_numpy(), np.diff(ids.offsets.take(words.offsets))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _text_ids(self, texts: list[str]) -> pa.ListArray:
        return pa.array(map(self._ids, texts), pa.list_(pa.int32()), size=len(texts))

    def _word_ids(self, words: list[str]) -> pa.ListArray:
        if self._plain is None:
            return _encode_in_batches(self._ids_in_one_call, words)
        words = pa.array(words, pa.string())
        is_plain = pc.match_substring_regex(words, self._plain.pattern)
        other_ids = _encode_in_batches(
            self._ids_in_one_call, to_string_list(words.filter(pc.invert(is_plain)))
        )
        plain_ids = _encode_in_batches(
            self._plain.ids, to_string_list(words.filter(is_plain))
        )
        return pa.concat_arrays([other_ids, plain_ids]).take(
            pc.sort_indices(pc.sort_indices(is_plain))
        )

    def _ids_in_one_call(self, words: list[str]) -> pa.ListArray:
        """Encode words in a single call, delimited by end markers, to reduce per-call overhead.

        Falls back to one call per word if any word contains the marker.
        """
        ids = np.array(self._ids(_END_MARKER.join([*words, ""])), np.int32)
        ends = np.flatnonzero(ids == self._mark_ids) if len(self._mark_ids) == 1 else []
        if len(ends) != len(words):
            return self._text_ids(words)
        return to_list_array(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)


class _PlainWordEncoder:
    """Fast path for alphabetic words with at most one trailing punctuation mark.

    Normalization and pre-tokenization cost more than the model itself. For these words they only
    map each letter independently and split off the punctuation, so a lookup table replaces them.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        vocabulary = self._bare.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_last[list(vocabulary.values())] = [
            token.endswith(suffix) for token in vocabulary
        ]
        self._spellings = {
            ord(" "): " ",
            **{ord(punct): f" {punct}" for punct in _PUNCTUATION},
        }
        for letter in _LETTERS:
            normalized = tokenizer.normalizer.normalize_str(letter)
            (pre_token, _), *rest = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            if (
                normalized.isalpha()
                and not rest
                and _covers_characters(vocabulary, pre_token)
            ):
                self._spellings[ord(letter)] = pre_token
        letters = "".join(
            letter for letter in _LETTERS if ord(letter) in self._spellings
        )
        self.pattern = f"^[{letters}]+[{_PUNCTUATION}]?$"

    def ids(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word. All words must match ``pattern``."""
        text = " ".join(words).translate(self._spellings)
        ids = np.array(self._bare.encode_batch_fast([text])[0].ids, np.int32)
        pre_token_ends = np.cumsum([1 + (word[-1] in _PUNCTUATION) for word in words])
        ends = np.flatnonzero(self._is_last[ids])[pre_token_ends - 1]
        return to_list_array(ids, np.diff(ends, prepend=-1))


def _encode_in_batches(
    encode: Callable[[list[str]], pa.ListArray], words: list[str]
) -> pa.ListArray:
    batches = (
        words[i : i + _WORDS_PER_CALL] for i in range(0, len(words), _WORDS_PER_CALL)
    )
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(encode, batches)])


def _steps(config: dict) -> tuple[list[dict], list[dict]]:
    """Return the normalizers and pre-tokenizers in a tokenizer config."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = config.get(component)
        return step.get(sequence_key, [step]) if step else []

    return get_steps("normalizer", "normalizers"), get_steps(
        "pre_tokenizer", "pretokenizers"
    )


def _supports_plain_word_encoding(config: dict) -> bool:
    """Return whether :class:`_PlainWordEncoder` is exact and can infer word ends from token ids."""
    (normalizers, pre_tokenizers), model = _steps(config), config["model"]
    return (
        _encodes_words_independently(config)
        and bool(normalizers)
        and pre_tokenizers[0] == _LETTER_SPLITTER
        and not any(step.get("add_prefix_space", True) for step in pre_tokenizers[1:])
        and all(
            re.search(r"[<\[]", token["content"]) for token in config["added_tokens"]
        )
        and model.get("end_of_word_suffix") == "</w>"
        and not model.get("continuing_subword_prefix")
        and _covers_characters(model["vocab"], f"a{_PUNCTUATION}")
    )


def _covers_characters(vocabulary: dict[str, int], text: str) -> bool:
    return all(
        character + suffix in vocabulary
        for character in text
        for suffix in ("", "</w>")
    )


def _encodes_words_independently(config: dict) -> bool:
    normalizers, pre_tokenizers = _steps(config)
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and any(step in _SPACE_DROPPING_SPLITTERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
