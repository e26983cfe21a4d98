"""Tests for random splits and samples of the training records."""

import math

from pyspark.sql.functions import col, count, count_if

from flightmill.ml import records
from flightmill.plans import models
from tests.support import collect_rows, tuples_of


def assert_sample_fraction(sample_size: int, total: int, fraction: float) -> None:
    assert (
        abs(sample_size - total * fraction)
        <= 5 * math.sqrt(total * fraction * (1 - fraction)) + 1
    )


def test_split_fractions_hold_per_carrier_and_weekday(spark, training_dir):
    features_df = spark.read.parquet(f"{training_dir}/delay_features.parquet")
    splits_df = models.train_test_split(spark, training_dir).join(
        features_df, "record_id"
    )
    test_counts = [
        count_if(col(name) == "test") for name in ("classifier_set", "regressor_set")
    ]
    groups = splits_df.groupingSets(
        [[], ["carrier"], ["day_of_week"]], "carrier", "day_of_week"
    )
    for *_, total, classifier_count, regressor_count in tuples_of(
        groups.agg(count("*"), *test_counts)
    ):
        assert_sample_fraction(classifier_count, total, 0.3)
        assert_sample_fraction(regressor_count, total, 0.1)


def test_split_assignment_is_independent_of_partitioning_and_added_rows(spark):
    small_df = records.train_test_split(spark.range(500).toDF("record_id"))
    large_df = records.train_test_split(spark.range(2000, -1, -1, 7).toDF("record_id"))
    assert tuples_of(large_df)[:500] == tuples_of(small_df)


def test_spot_check_sample_is_deterministic_and_time_ordered(spark, tmp_path):
    spark.range(100_000).selectExpr(
        "id AS record_id",
        "format_string('2024-02-%02dT10:00:00-08:00', id * 7 % 40) AS crs_dep_time",
    ).write.parquet(f"{tmp_path}/delay_features.parquet")
    sample, rerun_sample = (
        collect_rows(models.spot_check_sample(spark, str(tmp_path)).orderBy("position"))
        for _ in "12"
    )
    sort_keys = [
        (bool(row["scheduled_at"]), row["scheduled_at"], row["record_id"])
        for row in sample
    ]
    assert_sample_fraction(len(sample), 100_000, 0.001)
    assert (
        sample == rerun_sample
        and sort_keys == sorted(sort_keys)
        and not sort_keys[0][0]
        and sort_keys[-1][0]
    )
    assert [row["position"] for row in sample] == list(range(1, len(sample) + 1))
    assert [row["position"] for row in sample if row["shown"]] == [1, 2, 3, 4, 5, 6]
