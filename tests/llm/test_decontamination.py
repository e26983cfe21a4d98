"""Test latent retrieval against dense linear algebra and exhaustive passage search."""

import random
from dataclasses import replace
from functools import cache

import numpy as np
import pytest

from flightmill.llm import decontamination, latent
from flightmill.llm.decontamination import RetrievalSettings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, tuples_of

SYLLABLES = "ba be bi bo bu da de di do du ka ke ki ko ku la le li lo lu"


def words(rng: random.Random, count: int) -> str:
    return generate_text(rng, count, SYLLABLES)


def make_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def replace_random_words(rng: random.Random, text: str, fraction: float) -> str:
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), int(fraction * len(tokens))):
        tokens[i] = words(rng, rng.randint(0, 2))
    return " ".join(tokens)


def test_sparse_products_match_dense_products():
    rng, unknown_id = np.random.default_rng(0), 9
    counts = np.array([0, 1, 16, 17, 32, 33, 400])
    terms = rng.integers(unknown_id + 1, size=counts.sum()).astype(np.uint8)
    texts = np.split(terms, np.cumsum(counts))
    vectors = rng.normal(size=(unknown_id + 1, 3)).astype(np.float32)
    vectors[unknown_id] = 0
    passages = latent.Passages.of(terms, counts, unknown_id)
    assert np.bincount(passages.owners).tolist() == [0, 1, 1, 1, 1, 2, 24]
    for batch in passages.in_parts(7):
        spans = [
            texts[i][start : start + 32]
            for i, start in zip(batch.owners, batch.first_words)
        ]
        dense = np.array(
            [np.bincount(span, span < unknown_id, unknown_id + 1) for span in spans]
        )
        assert batch.times(vectors) == pytest.approx(dense @ vectors, abs=1e-4)
        gram_product = batch.transposed_times(batch.times(vectors), unknown_id)
        assert gram_product == pytest.approx(dense.T @ dense @ vectors, abs=1e-2)


@pytest.mark.parametrize("passes", [1, 3])
def test_randomised_svd_finds_top_singular_vectors(passes):
    matrix = np.random.default_rng(0).normal(size=(300, 80)) * 0.7 ** np.arange(80)
    vectors = latent.right_singular_vectors((matrix.T @ matrix).dot, 80, 5, passes, 1)
    assert abs(np.linalg.svd(matrix).Vh[:5] @ vectors) == pytest.approx(
        np.eye(5), abs=0.02
    )


def test_weighted_lcs_matches_recursive_reference():
    rng = np.random.default_rng(0)
    probes = rng.integers(5, size=(40, 9))
    regions = rng.integers(5, size=(40, 14))
    weights = np.array([1, 2, 3, 5, 0], np.float32)

    @cache
    def score_lcs(left: tuple, right: tuple) -> float:
        if not left or not right:
            return 0
        match_score = score_lcs(left[1:], right[1:]) + weights[left[0]] * (
            left[0] == right[0]
        )
        return max(match_score, score_lcs(left[1:], right), score_lcs(left, right[1:]))

    expected = [
        score_lcs(tuple(probe), tuple(region)) for probe, region in zip(probes, regions)
    ]
    assert (
        decontamination.weighted_lcs_scores(probes, regions, weights).tolist()
        == expected
    )


@pytest.fixture(scope="module")
def planted():
    """Generate benchmark items and documents containing an item, a hard negative or neither.

    There are more items than latent dimensions.
    """
    rng = random.Random(1)
    items = [words(rng, rng.randint(14, 60)) for _ in range(250)]
    transforms = {
        "copy": lambda item: item,
        "shouted": lambda item: "!!\n".join(item.upper().split()),
        "reworded": lambda item: replace_random_words(rng, item, 0.2),
        "quoted": lambda item: " ".join(item.split()[:5]),
        "reversed": lambda item: " ".join(reversed(item.split())),
        "clean": lambda item: "",
    }
    cases = [(kind, item_id) for kind in transforms for item_id in range(len(items))]
    snippets = [transforms[kind](items[item_id]) for kind, item_id in cases]
    texts = [
        f" {snippet} ".join(words(rng, rng.randint(0, n)) for n in (80, 40))
        for snippet in snippets
    ]
    return items, cases, texts


@pytest.mark.parametrize("block_bytes", [1 << 20, 30_000])
def test_detects_copies_and_paraphrases_without_false_positives(
    spark, planted, block_bytes
):
    items, cases, texts = planted
    tables = documents(spark, enumerate(texts)), make_benchmark_df(spark, items)
    matches_df = decontamination.find_contamination(
        *tables, RetrievalSettings(block_bytes=block_bytes)
    )
    leak_kinds = {"copy", "shouted", "reworded"}
    expected = [
        (doc_id, item_id)
        for doc_id, (kind, item_id) in enumerate(cases)
        if kind in leak_kinds
    ]
    assert tuples_of(matches_df, "doc_id", "item_id") == expected
    assert set(tuples_of(matches_df.where("doc_id < 500"), "overlap")) == {(1.0,)}


def test_retrieval_has_high_recall_against_exhaustive_search(spark, planted):
    rng, items = random.Random(2), planted[0]
    texts = [
        f"{words(rng, 20)} {replace_random_words(rng, item, rng.uniform(0.2, 0.5))}"
        for item in items
    ]
    tables = documents(spark, enumerate(texts)), make_benchmark_df(spark, items)
    exhaustive_settings = replace(RetrievalSettings(), min_cosine=-2, min_share=-1e9)
    retrieved, exhaustive = (
        set(
            tuples_of(
                decontamination.find_contamination(*tables, settings),
                "doc_id",
                "item_id",
            )
        )
        for settings in (RetrievalSettings(), exhaustive_settings)
    )
    assert retrieved <= exhaustive and len(retrieved) >= 0.95 * len(exhaustive) > 100


def test_detects_adjacent_and_high_frequency_short_items(spark):
    rng = random.Random(4)
    items = [words(rng, 5) for _ in range(60)]
    texts = [
        f"{words(rng, 30)} {items[0] * (i % 3 == 0)} {words(rng, 30)}"
        for i in range(600)
    ]
    tables = documents(spark, enumerate([*texts, " ".join(items)])), make_benchmark_df(
        spark, items
    )
    matches = tuples_of(
        decontamination.find_contamination(*tables), "doc_id", "item_id"
    )
    assert matches == [(i, 0) for i in range(0, 600, 3)] + [
        (600, item_id) for item_id in range(60)
    ]


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    question = [f"q{i}" for i in range(22)]
    paraphrase = " ".join(word if i % 2 else "other" for i, word in enumerate(question))
    schema = "item_id long, text string, answer string"
    items_df = spark.createDataFrame([(7, " ".join(question), "forty two")], schema)
    # Make the words missing from the paraphrase as frequent as the rest, so weights are equal.
    unrelated = [" ".join(reversed(question[::2]))] * 2
    docs_df = documents(
        spark,
        enumerate([f"{paraphrase} two forty", f"{paraphrase} Forty-two.", *unrelated]),
    )
    matches_df = decontamination.find_contamination(docs_df, items_df)
    assert tuples_of(matches_df, "doc_id", "item_id", "answered") == [(1, 7, True)]


def test_flagging_and_filtering_handle_edge_case_rows(spark):
    rng = random.Random(3)
    item = words(rng, 20)
    contaminated_rows = [(50, item), (50, item), (51, f"{words(rng, 40_000)} {item}")]
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, item), *contaminated_rows]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "item_id", "terms", "overlap"
    )
    items_df = make_benchmark_df(spark, [None, "", "Two Words", item, item])
    flagged = collect_rows(decontamination.flag_contamination(docs_df, items_df))
    assert len(flagged) == len(rows)
    for doc_id, *actual in (row.values() for row in flagged):
        assert actual == (
            [True, 2, 4, 1.0] if doc_id in (50, 51) else [False, 0, None, 0.0]
        )
    clean_df = decontamination.decontaminate(docs_df, items_df)
    assert tuples_of(clean_df) == tuples_of(
        docs_df.where("doc_id is null or doc_id < 50")
    )


@pytest.mark.parametrize("texts, items", [([], ["a b c d e f"]), (["a b c d e f"], [])])
def test_empty_corpus_or_benchmark_returns_no_matches(spark, texts, items):
    tables = documents(spark, enumerate(texts)), make_benchmark_df(spark, items)
    assert decontamination.find_contamination(*tables).isEmpty()
