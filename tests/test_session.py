"""Test temporary Spark config defaults and concurrent actions."""

import pytest

from flightmill.session import run_concurrently, default_settings


def test_defaults_preserve_user_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "77", unset_key: "77"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "77",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
