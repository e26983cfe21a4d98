"""Tests for the page boundary keys of a full listing against a pure Python reference."""

import random

import pytest
from pyspark.sql.functions import col, when

from flightmill.operators import paging, ranking
from flightmill.sources.scratch import materialize
from flightmill.sources.tables import count_partition_rows
from tests.support import get_shuffle_columns, table, tuples_of


@pytest.fixture
def materialized(monkeypatch):
    """Capture the DataFrames that ranking materializes; the result's plan omits their lineage."""
    captured_dfs = []
    monkeypatch.setattr(
        ranking, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    return captured_dfs


@pytest.fixture
def with_merged_partitions(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    yield
    spark.conf.set(conf_key, original_value)


@pytest.mark.parametrize(
    "count, size", [(0, 15), (1, 15), (40, 1), (600, 15), (601, 15), (599, 4)]
)
def test_page_boundaries_with_null_empty_and_duplicate_keys(spark, count, size):
    rng = random.Random(count)
    sort_cols = paging.TIMETABLE_ORDER
    choices = (
        [None, "", "2024-03-01"],
        [None, "0900", "900"],
        [None, "XA", "xa", "É"],
        [None, "1"],
    )
    hot_keys = [(None,) * 4, ("2024-03-01", "0900", "XA", "1")]
    keys = [
        rng.choice([*hot_keys, *[tuple(map(rng.choice, choices))] * 3])
        for _ in range(count)
    ]
    flights_df = table(
        spark, "on_time_performance", [dict(zip(sort_cols, key)) for key in keys]
    )
    keys.sort(key=lambda key: [(value is None, value) for value in key])
    assert tuples_of(paging.compute_page_boundaries(flights_df, page_size=size)) == [
        (start, min(size, count - start), *keys[start], start - keys.index(keys[start]))
        for start in range(0, count, size)
    ]


def test_input_rows_are_shuffled_only_once(spark, materialized):
    pages_df = paging.compute_page_boundaries(spark.range(100).toDF("key"), ["key"])
    shuffles = [
        columns
        for df in (*materialized, pages_df)
        for columns in get_shuffle_columns(df)
    ]
    assert sum("key" in columns and "total" not in columns for columns in shuffles) == 1


def test_hot_key_is_split_across_partitions(
    spark, materialized, with_merged_partitions
):
    skewed_df = spark.range(200_000, numPartitions=1).select(
        when(col("id") < 100, col("id"))
    )
    pages_df = paging.compute_page_boundaries(skewed_df.toDF("key"), ["key"])
    assert tuples_of(pages_df)[-1] == (199_995, 5, None, 199_895)
    [partitioned_df] = materialized
    total_rows, max_partition_rows = count_partition_rows(partitioned_df)
    assert (
        partitioned_df.rdd.getNumPartitions() == 3
        and max_partition_rows <= total_rows / 2
    )
