"""Tests for token counts, using the tokenizers library's unigram model as the reference."""

import random
import struct

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from flightmill.llm.token_counts import UnigramCounter, count_tokens
from flightmill.llm.vocabularies import read_vocabulary
from flightmill.llm.word_memo import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows

TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"


def count_reference_tokens(
    model: bytes, texts: list[str | None], byte_fallback: bool
) -> list[int]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    piece_scores = [
        (processor.id_to_piece(i), processor.get_score(i))
        for i in range(len(processor))
    ]
    unigram = Unigram(piece_scores, processor.unk_id(), byte_fallback)
    return [len(unigram.tokenize(processor.normalize(text or ""))) for text in texts]


def serialize_sentencepiece_model(scores: dict[str, int]) -> bytes:
    """Serialize a SentencePiece model with the given piece scores in protobuf wire format."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        encoded = text.encode()
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(encoded),
            encoded,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*item, 1) for item in scores.items()
    )


@settings(max_examples=300)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4), st.integers(-3, -1), min_size=1
    ),
    st.lists(st.text("aabbé ", max_size=14), min_size=1, max_size=8),
)
def test_ties_and_consecutive_unknowns_match_reference_tokenizer(scores, texts):
    model = serialize_sentencepiece_model(scores)
    counts = UnigramCounter(model).count(pa.array(texts))
    assert counts.tolist() == count_reference_tokens(model, texts, byte_fallback=False)


def test_breaks_score_ties_by_longest_last_piece():
    base_scores = {"▁": -1, "a": -1, "d": -1}
    texts = pa.array(["abcd"])
    assert UnigramCounter(
        serialize_sentencepiece_model({**base_scores, "▁abc": -3, "bcd": -2})
    ).count(texts) == [3]
    assert UnigramCounter(
        serialize_sentencepiece_model({**base_scores, "▁abc": -3, "bcd": -3})
    ).count(texts) == [2]


def test_counts_are_exact_for_long_and_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "▁ ▁▁x",
        generate_text(rng, 30_000),
        *(generate_text(rng, 50) for _ in range(50)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "n_tokens", "result"
    )
    counts_df = count_tokens(docs, TOKENIZER_MODEL_FILE)
    rows = collect_rows(counts_df)
    expected = count_reference_tokens(
        read_vocabulary(TOKENIZER_MODEL_FILE), [row["text"] for row in rows], True
    )
    assert len(rows) == len(texts) and [row["n_tokens"] for row in rows] == expected
    assert counts_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        counts_df
    )
    assert count_tokens(documents(spark, []), TOKENIZER_MODEL_FILE).isEmpty()


def test_word_cache_recomputes_only_after_eviction():
    computed_words = []

    def compute_lengths(words: list[str]) -> pa.Array:
        computed_words.extend(words)
        return pa.array(map(len, words), pa.int32())

    cache = WordCache(compute_lengths, max_bytes=100)
    filler_words = [f"w{i}" for i in range(50)]
    for words in (["a", "bb", "a"], ["bb", "", "a"], [], filler_words, ["a"]):
        assert cache(pa.array(words, pa.string())).to_pylist() == list(map(len, words))
    assert computed_words == ["a", "bb", "", *filler_words, "a"]
