"""Tests for joins on skewed keys and the size check that guards every broadcast."""

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from flightmill.operators import joins
from tests.support import get_physical_plan, tuples_of


@pytest.fixture
def rows(spark):
    key = when(col("id") < 2400, "hot").when(col("id") < 2500, "mild")
    return spark.range(3000).withColumn("key", key)


@pytest.fixture
def answers(spark):
    return spark.sql(
        "VALUES ('hot', 1), ('unused', 2), (NULL, 3) AS answers(key, answer)"
    )


def test_null_safe_join_matches_null_keys(rows, answers):
    counts_df = (
        joins.join_with_nulls(rows, answers, ["key"], "left")
        .groupBy("key", "answer")
        .count()
    )
    assert tuples_of(counts_df) == [
        (None, 3, 500),
        ("hot", 1, 2400),
        ("mild", None, 100),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, answers, how):
    salted_df = joins.salted_join(rows, answers, ["key"], "id", how)
    assert tuples_of(salted_df) == tuples_of(rows.join(answers, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    rows, answers, without_broadcasts
):
    salted_df = joins.salted_join(rows, answers, ["key"], "id")
    partition_sizes_df = salted_df.groupBy(spark_partition_id()).count()
    assert max(size for (size,) in tuples_of(partition_sizes_df, "count")) < 2400 / 2


def test_broadcast_check_uses_size_in_bytes(spark):
    def make_df(num_rows: int):
        return spark.range(num_rows).select(repeat(lit("x"), 2**20).alias("text"))

    assert joins.fits_broadcast(make_df(0)) and joins.fits_broadcast(make_df(3))
    assert not joins.fits_broadcast(make_df(joins.BROADCAST_LIMIT_BYTES // 2**20 + 1))


def test_large_table_is_not_broadcast(rows, answers, without_broadcasts):
    assert "Broadcast" not in get_physical_plan(
        rows.join(joins.broadcast_if_small(answers), "key")
    )
    assert joins.prefilter(rows, answers, ["key"]) is rows


def test_small_change_set_uses_broadcast_semi_join(rows, answers):
    changed_keys_df = joins.get_distinct_keys(
        answers.dropna(subset="key").checkpoint(), ["key"]
    )
    affected_df = joins.join_with_nulls(rows, changed_keys_df, ["key"], "left_semi")
    assert affected_df.columns == rows.columns and affected_df.count() == 2400
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(affected_df)


def test_prefilter_keeps_rows_with_matching_keys(rows, answers):
    assert joins.prefilter(rows, answers, ["key"]).count() == 2400


@pytest.mark.parametrize(
    "least, hot", [(500, {"hot", None}), (501, {"hot"}), (3000, set())]
)
def test_hot_keys(rows, least, hot):
    flagged_df = rows.select("key", joins.has_hot_key(rows, "key", least)).distinct()
    assert dict(tuples_of(flagged_df)) == {
        key: key in hot for key in ("hot", "mild", None)
    }
