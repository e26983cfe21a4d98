"""Tests comparing wavelet matrices with plain arrays and round-tripping shard files."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightmill.llm.token_shards import Shard, TokenShards
from flightmill.llm.vocabularies import TextEncoder, read_vocabulary
from flightmill.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import tuples_of

VOCABULARY, END = "word_bpe_49k.json", 1


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 70_000])
@pytest.mark.parametrize("symbols", [1, 2, 256, 70_000])
def test_access_count_and_occurrences_match_input_sequence(length, symbols):
    ids = np.random.default_rng(length).zipf(1.2, length) % symbols
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {*ids[:5], *ids[-2:], symbols}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token, length // 3) == (ids[length // 3 :] == token).sum()


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_ids_match_reference_tokenizer(vocabulary):
    tokenizer_json = read_vocabulary(vocabulary)
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    fragments = [*" \n\x0b\x1c\x85\xa0'sΣé.1", "<|endoftext|>", "'ll", "Word", "\x01"]
    text_strategy = st.lists(
        st.sampled_from(fragments) | st.characters(codec="utf-8")
    ).map("".join)

    @given(st.lists(text_strategy, min_size=1, max_size=5))
    def assert_encodings_match(texts):
        ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == list(
            map(len, expected)
        )

    assert_encodings_match()


def test_plain_words_skip_normalization_without_changing_ids(monkeypatch):
    tokenizer_json = read_vocabulary(VOCABULARY)
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    slow_path_inputs = []
    slow_path = encoder._ids
    monkeypatch.setattr(
        encoder, "_ids", lambda text: slow_path_inputs.append(text) or slow_path(text)
    )
    plain_text = "A Plain, WORD. qzxjkvw; Été: Да! Why?"
    edge_case_text = "it's x.. .x ΩΣ r2d2 , <|endoftext|>"
    text = " ".join(
        map(" ".join, zip(plain_text.split(), edge_case_text.split(), strict=True))
    )
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert not set(plain_text.split()) & set(" ".join(slow_path_inputs).split())


def test_letters_match_reference_tokenizer_at_any_word_position():
    tokenizer_json = read_vocabulary(VOCABULARY)
    text = " ".join(f"{char} a{char}. {char}{char}B" for char in map(chr, range(0x530)))
    ids, _ = TextEncoder(tokenizer_json).encode(pa.array([text]))
    expected = Tokenizer.from_buffer(tokenizer_json).encode(
        text, add_special_tokens=False
    )
    assert ids.tolist() == expected.ids


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return small shards of edge-case rows, their directory, and (id, start, tokens) per document."""
    rng = random.Random(0)
    rows = [
        (None, "no id"),
        (-5, generate_text(rng, 20_000)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [(20, "twin"), (20, "twin"), (20, "with another text")]
    rows += [(2**60 + i, generate_text(rng, 40)) for i in range(100)]
    docs = with_conflicting_columns(
        documents(spark, rng.sample(rows, len(rows))), "start", "part"
    )
    shard_dir = tmp_path_factory.mktemp("shards") / "a corpus é"
    shards = TokenShards(spark, shard_dir).write(
        docs, VOCABULARY, END, shard_text_bytes=4000
    )
    tokenizer = Tokenizer.from_buffer(read_vocabulary(VOCABULARY))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    tokens = [[*encoding.ids, END] for encoding in encodings]
    start_offsets = accumulate(map(len, tokens), initial=0)
    return (
        shards,
        shard_dir,
        list(zip([doc_id for doc_id, _ in rows], start_offsets, tokens)),
    )


def test_documents_round_trip_in_id_order(stored):
    shards, shard_dir, expected = stored
    assert tuples_of(shards.documents()) == expected
    assert shards.manifest().count() == len(list(shard_dir.glob("*.wavelet"))) > 8


def test_reads_counts_and_locates_tokens_in_shards(stored):
    shards, _, expected = stored
    sequence = [token for _, _, tokens in expected for token in tokens]
    range_start = len(sequence) - 3000
    common_token = sequence[10]
    assert (
        tuples_of(shards.tokens_between(range_start, 10**9))
        == list(enumerate(sequence))[range_start:]
    )
    counts = dict(tuples_of(shards.count([END, common_token, 60_000])))
    assert counts == {
        END: len(expected),
        common_token: sequence.count(common_token),
        60_000: 0,
    }
    assert set(tuples_of(shards.locate(common_token))) == {
        (doc_id, offset, start + offset)
        for doc_id, start, tokens in expected
        for offset, token in enumerate(tokens)
        if token == common_token
    }


def test_shard_is_compressed_and_corruption_is_detected(stored, tmp_path):
    largest_shard = max(
        stored[1].glob("*.wavelet"), key=lambda file: file.stat().st_size
    )
    content = bytearray(largest_shard.read_bytes())
    assert len(content) < 1.2 * len(Shard.read(largest_shard.as_uri()).tokens)
    # Flip one bit to simulate corruption.
    content[len(content) // 2] ^= 1
    (tmp_path / "damaged").write_bytes(content)
    with pytest.raises(zstandard.ZstdError):
        Shard.read((tmp_path / "damaged").as_uri())


def test_empty_corpus_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    (tmp_path / "000000-0000-lost.wavelet").write_bytes(b"half")
    shards = TokenShards(spark, tmp_path).write(documents(spark, []), VOCABULARY, END)
    assert shards.documents().isEmpty()
    with pytest.raises(FileExistsError):
        shards.write(documents(spark, [(1, "more")]), VOCABULARY, END)
