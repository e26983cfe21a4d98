"""Test communication matrix sampling and the shard shuffle based on it."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from flightmill.llm import sharding
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_physical_plan, tuples_of


@pytest.mark.parametrize("scale", [1, 10**10])
def test_separately_sampled_matrix_rows_match_both_marginals(scale):
    partition_sizes = scale * np.array([5, 0, 40, 1, 14])
    shard_sizes = scale * np.array([20, 0, 15, 25])
    matrix = np.array(
        [
            sharding.sample_hypergeometric_row(
                partition_sizes, shard_sizes, row, seed=3
            )
            for row in range(6)
        ]
    )
    assert matrix.min() >= 0 and list(matrix.sum(axis=1)) == [*partition_sizes, 0]
    assert list(matrix.sum(axis=0)) == list(shard_sizes)


def test_matrix_entry_follows_hypergeometric_distribution():
    partition_sizes = np.array([3, 5, 4])
    shard_sizes = np.array([6, 6])
    observed = Counter(
        sharding.sample_hypergeometric_row(partition_sizes, shard_sizes, 1, seed)[0]
        for seed in range(4000)
    )
    for count in range(6):
        probability = math.comb(6, count) * math.comb(6, 5 - count) / math.comb(12, 5)
        assert observed[count] / 4000 == pytest.approx(probability, abs=0.025)


def test_shards_are_balanced_contiguous_and_randomised_with_one_exchange(spark):
    shuffled_df = sharding.shuffle_into_shards(
        spark.range(0, 10_003, 1, 7), 5, is_file_scan=True
    )
    assignments = tuples_of(shuffled_df, "shard", "slot", "id")
    expected = [
        (shard, slot) for shard in range(5) for slot in range(2000 + (shard < 3))
    ]
    ids = np.array([row_id for _, _, row_id in assignments])
    assert [row[:2] for row in assignments] == expected and sorted(ids) == list(
        range(10_003)
    )
    assert abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.04
    assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.04
    assert get_physical_plan(shuffled_df.select("*")).count(") Exchange") == 1


def test_seed_determines_shuffle_order(spark):
    baseline, same_seed_rows, other_seed_rows = (
        tuples_of(
            sharding.shuffle_into_shards(spark.range(50), 3, seed, is_file_scan=True)
        )
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed_rows != other_seed_rows


def test_shuffle_preserves_edge_case_and_duplicate_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "turn", "row"
    )
    shuffled_df = sharding.shuffle_into_shards(
        with_conflicting_columns(docs_df, "slot"), 24
    )
    assert tuples_of(shuffled_df.drop("shard", "slot")) == tuples_of(docs_df)
    assert tuples_of(shuffled_df, "shard", "slot") == [
        (shard, 0) for shard in range(22)
    ]


def test_empty_input_returns_no_rows(spark):
    assert sharding.shuffle_into_shards(documents(spark, []), 3).isEmpty()


def test_raises_when_partition_sizes_change_between_passes(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_partition_sizes", lambda df: np.array([4, 6]))
    with pytest.raises(PythonException, match="partitions changed"):
        sharding.shuffle_into_shards(
            spark.range(0, 10, 1, 2), 2, is_file_scan=True
        ).collect()
