"""Test source mixing: target allocation, sampling and edge cases."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from flightmill.llm import mixing
from flightmill.llm.mixing import MixSettings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_rows, tuples_of


def weights(spark, **source_weights):
    rows = [
        (None if name == "null" else name, float(weight))
        for name, weight in source_weights.items()
    ]
    return spark.createDataFrame(rows, "source string, weight double")


@pytest.fixture(scope="module")
def corpus(spark):
    """Create a skewed corpus in which most rows come from one source."""
    rng = random.Random(1)
    sources = rng.choices(["hot", "mild", None], [6, 2, 1], k=3000)
    texts = ["w " * int(rng.lognormvariate(3, 1)) for _ in sources]
    return documents(spark, zip(range(3000), texts, [None] * 3000, sources))


@pytest.mark.parametrize(
    "sizes, shares, expected",
    [
        ([100, 100], [3, 2], [180, 120]),
        ([10, 40, 150], [5, 2, 1], [20, 80, 200]),
        ([0, 100, 100], [5, 1, 1], [0, 150, 150]),
        ([10, 100, 100], [1, 0, None], [20, 0, 0]),
    ],
)
def test_source_shortfall_is_redistributed_by_weight(spark, sizes, shares, expected):
    schema = "source string, source_size long, weight int"
    sources_df = spark.createDataFrame(list(zip("abc", sizes, shares)), schema)
    targets = tuples_of(
        mixing.with_source_targets(sources_df, MixSettings()), "source", "target"
    )
    assert [target for _, target in targets] == pytest.approx(expected)


def test_integer_copy_counts_approximate_source_targets(spark, corpus):
    plan_df = mixing.plan_mix(corpus, weights(spark, hot=5, mild=2, null=0.4))
    sampled_sizes, targets = Counter(), {}
    for row in collect_rows(plan_df):
        rate = row["target"] / row["source_size"]
        assert math.floor(rate) <= row["copies"] <= math.ceil(rate)
        assert row["taken"] == row["copies"] * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
    assert len(targets) == 3 and sampled_sizes == pytest.approx(targets, rel=0.015)
    assert "Python" not in get_physical_plan(
        plan_df
    ) and "Arrow" not in get_physical_plan(plan_df)


def test_sample_is_independent_of_partitioning(spark, corpus):
    weights_df = weights(spark, hot=5, mild=2, null=1)
    first_df, second_df = (
        mixing.plan_mix(df, weights_df) for df in (corpus, corpus.repartition(5))
    )
    assert tuples_of(first_df) == tuples_of(second_df)


def test_stratum_has_fixed_sample_size_with_probability_proportional_to_size(spark):
    docs_df = documents(
        spark, [(doc_id, "w " * (31, 44)[doc_id % 2]) for doc_id in range(8000)]
    )
    plan_df = mixing.plan_mix(docs_df, weights(spark, null=1), MixSettings(volume=0.5))
    copies = defaultdict(list)
    for size, count in tuples_of(plan_df, "size", "copies"):
        copies[size].append(count)
    probability_per_word = 0.5 * (31 + 44) / (31**2 + 44**2)
    assert sum(copies[31] + copies[44]) == round(
        probability_per_word * 4000 * (31 + 44)
    )
    for size in (31, 44):
        assert fmean(copies[size]) == pytest.approx(
            probability_per_word * size, abs=0.02
        )


def test_mix_replicates_edge_case_rows_according_to_plan(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twin"),
        (50, "twin"),
        (51, "w " * 30_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "size", "copies", "row", "rank", "target"
    )
    plan_df = mixing.plan_mix(docs_df, weights(spark, null=1))
    mixed_df = mixing.mix_sources(docs_df, weights(spark, null=1))
    sizes = Counter((doc_id, len(split_words(text))) for doc_id, text in rows)
    assert Counter(tuples_of(plan_df, "doc_id", "size")) == sizes
    assert len(set(tuples_of(plan_df.where("doc_id = 50")))) == 1
    texts = dict(rows)
    copies = tuples_of(plan_df, "doc_id", "copies")
    expected = [
        (doc_id, texts[doc_id]) for doc_id, count in copies for _ in range(count)
    ]
    assert (
        mixed_df.columns == docs_df.columns
        and tuples_of(mixed_df, "doc_id", "text") == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_has_zero_target_and_sampled_size(spark, rows):
    plan_df = mixing.plan_mix(documents(spark, rows), weights(spark, null=1))
    assert tuples_of(plan_df, "target", "taken") == [(0.0, 0)] * len(rows)
