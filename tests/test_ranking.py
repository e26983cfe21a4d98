"""Tests for distributed ranking on skewed data against a pure Python reference."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc, when

from flightmill.operators import ranking
from tests.support import get_physical_plan, get_shuffle_columns, tuples_of


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    groups = ["hot"] * 6 + ["a", "z", "", None]
    return [(rng.choice(groups), rng.randrange(40), row_id) for row_id in range(3000)]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "group string, value int, id int").checkpoint()


@pytest.fixture(scope="module")
def by_group(rows):
    groups = defaultdict(list)
    for group, value, row_id in sorted(rows, key=lambda row: row[1:]):
        groups[group].append((value, row_id))
    return groups


def test_running_totals_accumulate_across_partitions(frame, by_group):
    expected = []
    for group_rows in by_group.values():
        values = [value for value, _ in group_rows]
        expected += [
            (row[1], sum(values[:i]), sum(values)) for i, row in enumerate(group_rows)
        ]
    totals_df = ranking.running_totals(
        frame, ["group"], ["value", "id"], weight="value"
    )
    assert tuples_of(totals_df, "id", "before", "total") == sorted(expected)


def test_global_row_numbering_avoids_single_partition(frame):
    numbered_df = ranking.with_positions(frame, [], [desc("id")])
    assert tuples_of(numbered_df, "position", "id") == [
        (i, 2999 - i) for i in range(3000)
    ]
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_global_row_numbering_preserves_range_partitions(frame):
    numbered_df = ranking.running_totals(frame, [], ["id"], slices=7)
    assert tuples_of(numbered_df, "id", "before", "total") == [
        (i, i, 3000) for i in range(3000)
    ]
    assert numbered_df.rdd.getNumPartitions() == 7
    assert not [
        columns for columns in get_shuffle_columns(numbered_df) if "id" in columns
    ]


@pytest.mark.parametrize("limit", [0, 7, ranking.SHALLOW_LIMIT + 1])
def test_top_n_assigns_distinct_positions_to_duplicates(frame, by_group, limit):
    expected = {
        (group, value, position)
        for group, group_rows in by_group.items()
        for position, (value, _) in enumerate(group_rows[:limit])
    }
    actual = tuples_of(
        ranking.top_n_per_group(frame.drop("id"), ["group"], ["value"], limit)
    )
    assert set(actual) == expected and len(actual) == len(expected)


@pytest.mark.parametrize("limit", [7, ranking.SHALLOW_LIMIT + 1])
def test_top_n_respects_lower_per_group_limit(frame, by_group, limit):
    input_df = frame.withColumn(
        "wanted", when(col("group") == "hot", 5000).otherwise(2)
    )
    top_df = ranking.top_n_per_group(
        input_df, ["group"], ["value", "id"], limit, "wanted"
    )
    assert tuples_of(top_df, "id", "position") == sorted(
        (row_id, position)
        for group, group_rows in by_group.items()
        for position, (_, row_id) in enumerate(
            group_rows[: limit if group == "hot" else 2]
        )
    )


def test_small_limits_are_applied_before_shuffle(frame):
    plan = get_physical_plan(
        ranking.top_n_per_group(frame, ["group"], ["value"], ranking.SHALLOW_LIMIT)
    )
    assert f"{ranking.SHALLOW_LIMIT}, Partial" in plan


def test_first_and_last_row_per_key(frame, by_group):
    for dedup_fn, idx in [(ranking.first_per_key, 0), (ranking.last_per_key, -1)]:
        expected = {(group, *group_rows[idx]) for group, group_rows in by_group.items()}
        assert set(tuples_of(dedup_fn(frame, ["group"], ["value", "id"]))) == expected


@pytest.mark.parametrize("column, place", [("value", 0), ("id", 1)])
def test_medians_are_exact(frame, by_group, column, place):
    expected = {
        group: statistics.median(row[place] for row in group_rows)
        for group, group_rows in by_group.items()
    }
    assert (
        dict(
            tuples_of(ranking.compute_medians(frame, ["group"], col(column), "median"))
        )
        == expected
    )


def test_ties_at_limit_are_broken_by_ascending_key(spark):
    counts_df = spark.createDataFrame(
        [("b", 2), (None, 2), ("a", 2), ("c", 5)], "key string, n long"
    )
    top_df = ranking.largest(counts_df, "n", ["key"], 3)
    assert tuples_of(top_df) == [(1, "c", 5), (2, None, 2), (3, "a", 2)]


def test_bands_follow_sort_order(frame):
    names_df = frame.select(when(col("id") > 9, col("id").cast("string")).alias("name"))
    banded_df = names_df.withColumn(
        "band", *ranking.compute_sort_bands(names_df, ["name"], 4)
    )
    bands = [row.band for row in banded_df.orderBy(asc_nulls_last("name")).collect()]
    assert bands == sorted(bands) and set(bands) == {0, 1, 2, 3}


def test_explode_range_handles_long_and_empty_ranges(spark):
    ranges_df = spark.createDataFrame(
        [(5, 25_005), (3, 3), (4, 1)], "low long, high long"
    )
    exploded_df = ranking.explode_range(ranges_df, "number", col("low"), col("high"))
    assert tuples_of(exploded_df, "number") == [
        (number,) for number in range(5, 25_005)
    ]


def test_large_limit_in_one_group_preserves_limit_pushdown_for_others(spark):
    df = spark.range(6000).selectExpr("id % 3 AS group", "id")
    limits_df = spark.createDataFrame([(0, 1500), (1, 15)], "group long, depth long")
    top_df = ranking.top_n_by_depth(df, limits_df, ["group"], ["id"])
    expected = [(0, i, 3 * i) for i in range(1500)] + [
        (1, i, 3 * i + 1) for i in range(15)
    ]
    assert tuples_of(top_df, "group", "position", "id") == expected
    assert "row_number(), 15, Partial" in get_physical_plan(top_df)
