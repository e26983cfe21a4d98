"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flightmill.llm import jaccard, overlaps, prefixes, shingles
from flightmill.llm.jaccard import JoinSettings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import tuples_of


def build_shingles(text: str | None, width: int = 5) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def all_links(sets: dict[int, frozenset], percent: int) -> list[tuple]:
    return [
        (left, right, len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        for left, right in combinations(sorted(sets), 2)
        if 100 * len(sets[left] & sets[right])
        >= percent * len(sets[left] | sets[right])
        > 0
    ]


def compute_reference_groups(
    rows: list[tuple], settings: JoinSettings = JoinSettings()
) -> list[tuple]:
    shingle_sets = {
        doc_id: build_shingles(text, settings.shingle_words) for doc_id, text in rows
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right, _ in all_links(shingle_sets, settings.percent):
        if right not in groups[left]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randint(0, 2)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Generate exact duplicates, near-duplicates and documents with a shared passage.

    The near-duplicates form star and chain graphs with similarities close to the threshold.
    """
    rng = random.Random(5)
    passage = generate_text(rng, 60)
    texts = EDGE_CASE_TEXTS * 2 + ["TWO\twords", "two words more"]
    for length in (6, 9, 14, 25, 35, 67, 130, 260):
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 25))
            for _ in range(25)
        ]
        for _ in range(10):
            texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 30))}" for _ in range(80)]
    texts += [
        long_text := generate_text(rng, 20_000),
        apply_random_edits(rng, long_text, 300),
        apply_random_edits(rng, long_text, 900),
    ]
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(percent):
    rng = np.random.default_rng(percent)
    for _ in range(600):
        union_size = int(rng.integers(1, 300))
        overlap = prefixes.min_overlap(union_size, percent)
        tokens = rng.integers(2**64, size=union_size, dtype=np.uint64)
        frequencies = rng.choice([0, 5, 50], union_size, p=rng.dirichlet([0.3] * 3))
        # Worst case: the non-shared tokens are the rarest and fill the prefixes.
        frequencies[:overlap] += rng.integers(2)
        split_index = rng.integers(overlap, union_size + 1)
        left, right = (
            dict(
                zip(
                    *prefixes.compute_signatures(
                        tokens[indices], frequencies[indices], percent, (2, 20)
                    )
                )
            )
            for indices in (
                np.r_[:split_index],
                np.r_[:overlap, split_index:union_size],
            )
        )
        assert any(
            min(left[key], right[key]) >= overlap for key in left.keys() & right.keys()
        )


def test_single_shared_frequent_token_produces_no_candidate():
    tokens = np.random.default_rng(0).integers(2**64, size=(2, 100), dtype=np.uint64)
    tokens[:, 0] = 0
    for frequency, is_candidate in ((0, True), (5, False), (50, False)):
        frequencies = np.full(100, frequency)
        left, right = (
            prefixes.compute_signatures(token_set, frequencies, 80, (2, 20))[0]
            for token_set in tokens
        )
        assert bool(set(left) & set(right)) == is_candidate


def test_shingle_set_sizes_match_reference(rows):
    texts = [text for _, text in rows] + ["a b a b a b a b a b"]
    _, sizes = shingles.build_shingle_sets(pa.array(texts), 5)
    assert list(sizes) == [len(build_shingles(text)) for text in texts]


def test_shingle_stats_count_shared_shingles(spark, rows):
    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in rows}
    doc_frequencies = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )
    assert tuples_of(
        shingles.compute_shingle_stats(documents(spark, rows), 5)
    ) == sorted(
        (
            doc_id,
            1,
            len(shingle_set),
            sum(doc_frequencies[shingle] > 1 for shingle in shingle_set),
        )
        for doc_id, shingle_set in shingle_sets.items()
    )


@pytest.mark.parametrize("settings", [JoinSettings(), JoinSettings(2, 55, (2, 10))])
def test_near_duplicate_groups_match_brute_force(spark, rows, settings):
    docs_df = with_conflicting_columns(
        documents(spark, rows), "node", "size", "tokens", "component_id"
    )
    assert tuples_of(
        jaccard.near_duplicate_groups(docs_df, settings)
    ) == compute_reference_groups(rows, settings)


def test_finds_all_similar_pairs_of_distinct_sets(
    spark, rows, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(overlaps, "_TILE_TOKENS", 1000)
    settings = JoinSettings(class_limits=(3, 20))
    pairs_df, members_df = jaccard.find_similar_pairs(documents(spark, rows), settings)
    class_ids = {
        build_shingles(text): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    assert tuples_of(pairs_df) == all_links(
        {doc_id: shingle_set for shingle_set, doc_id in class_ids.items()}, 80
    )
    assert dict(tuples_of(members_df, "doc_id", "class_id")) == {
        doc_id: class_ids[build_shingles(text)] if split_words(text) else doc_id
        for doc_id, text in rows
    }


def test_large_cluster_is_verified_in_blocks_without_materialising_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(7)
    row_counts = []
    real_spanning_links = overlaps.spanning_links
    original = generate_text(rng, 150)
    near_duplicates = [
        (doc_id, apply_random_edits(rng, original, rng.randint(1, 5)))
        for doc_id in range(600)
    ]

    def spy_spanning_links(neighbours_df, *args):
        edges_df = real_spanning_links(neighbours_df, *args)
        row_counts.append(neighbours_df.count() + edges_df.count())
        return edges_df

    monkeypatch.setattr(overlaps, "spanning_links", spy_spanning_links)
    monkeypatch.setattr(overlaps, "_TILE_TOKENS", 5000)
    assert tuples_of(
        jaccard.near_duplicate_groups(documents(spark, near_duplicates))
    ) == compute_reference_groups(near_duplicates)
    assert sum(row_counts) < 20 * len(near_duplicates)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (1, "A b"),
        (2, "a b"),
        (2, "c d e f g h"),
        (3, "c d e f g h"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (4, ""), (4, ""), (5, "x"), (5, "x")]), "unwanted"
    )
    assert tuples_of(jaccard.near_duplicate_groups(docs_df)) == [
        *[(None, 1, None), (1, 1, 1), (2, 1, 1), (2, 2, 1), (3, 2, 1)],
        *[(4, 0, 4), (4, 0, 4), (5, 1, 5), (5, 1, 5)],
    ]
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    expected_df = docs_df.where("doc_id is null or doc_id not in (2, 3)").distinct()
    assert tuples_of(deduplicated_df) == tuples_of(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert jaccard.near_duplicate_groups(documents(spark, [])).isEmpty()
