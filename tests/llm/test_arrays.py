"""Test vectorised operations against pure Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from flightmill.llm import arrays, learning, tasks
from tests.llm.support import EDGE_CASE_TEXTS, split_words
from tests.support import tuples_of

TEXTS = st.lists(st.none() | st.text("aAbé \n\x00", max_size=40), max_size=6)


def extract_word_bytes(words: arrays.WordSpans) -> list[bytes]:
    return [
        words.data[start : start + length]
        for start, length in zip(words.starts, words.lengths)
    ]


@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    words = arrays.split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode().lower() for text in texts for word in split_words(text)]
    assert extract_word_bytes(words) == expected
    assert list(words.counts) == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    word = "ab" * 30
    mutated = [word[:i] + "c" + word[i + 1 :] for i in range(len(word))]
    swapped = ["12345678abcdefgh", "abcdefgh12345678"]
    hashes = arrays.split_on_whitespace(pa.array([word, *mutated, *swapped])).hashes()
    assert len(set(hashes)) == len(word) + 3


def test_alphanumeric_split_ignores_case_and_unicode_punctuation():
    words = arrays.split_alphanumeric_words(pa.array(["“Ça—VA?” x_1", None, "…"]))
    assert extract_word_bytes(words) == ["ça".encode(), b"va", b"x", b"1"] and list(
        words.counts
    ) == [4, 0, 0]


def test_slices_cover_every_text_once():
    texts = pa.array(EDGE_CASE_TEXTS * 3)
    chunks = [
        texts[text_slice].to_pylist() for text_slice in arrays.text_slices(texts, 50)
    ]
    assert sum(chunks, []) == EDGE_CASE_TEXTS * 3 and len(chunks) > 3
    assert not list(arrays.text_slices(texts[:0]))


@given(*[st.sets(st.integers(0, 2**64 - 2) | st.integers(0, 9), max_size=30)] * 2)
def test_hash_index_finds_only_indexed_hashes(indexed, others):
    index = arrays.HashIndex(np.array(list(indexed), np.uint64))
    lookup_keys = [*indexed, *others]
    expected = [
        sorted(indexed).index(key) if key in indexed else len(indexed)
        for key in lookup_keys
    ]
    assert index.places(np.array(lookup_keys, np.uint64)).tolist() == expected


def test_sum_over_batches_with_striped_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_BRANCHING", 3)
    monkeypatch.setattr(tasks, "_STRIPE_VALUES", 2)
    pattern = np.arange(6.0).reshape(3, 2)

    def sum_batch(batch):
        return pattern * batch["id"].to_numpy().sum()

    assert (
        tasks.sum_over_batches(spark.range(0, 100, 1, 7), sum_batch, (3, 2))
        == 4950 * pattern
    ).all()
    assert not tasks.sum_over_batches(spark.range(0), sum_batch, (3, 2)).any()


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label = expr("CASE WHEN id < 5 THEN 'rare' WHEN id < 2000 THEN 'hot' END")
    labelled_df = spark.range(2100).withColumn("label", label)
    first, second = (
        tuples_of(learning.balanced_sample(df, "label", "id", 400, 0), "label", "id")
        for df in (labelled_df, labelled_df.repartition(7))
    )
    counts = Counter(label for label, _ in first)
    assert first == second and counts == {"hot": pytest.approx(200, rel=0.2), "rare": 5}
    for seed in range(4):
        assert (
            learning.balanced_sample(
                labelled_df.where("id > 5"), "label", "id", 9, seed
            ).count()
            <= 9
        )
