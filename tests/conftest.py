"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from flightmill.jobs.training import TrainingReport, train_classifier
from flightmill.operators import joins
from flightmill.session import build_session
from flightmill.sources.tables import read_table
from tests.odd_rows import copy_with_edge_case_rows


def get_sample_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Spread even small inputs across multiple partitions.
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use an unusual offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("flightmill-tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Copy the smallest dataset, adding edge-case rows and skewed keys to every table."""
    output_dir = str(tmp_path_factory.mktemp("tables"))
    copy_with_edge_case_rows(get_sample_dir("sf0.001"), output_dir)
    return output_dir


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory) -> str:
    """Create a directory of empty tables with the same schemas as ``data_dir``."""
    output_dir = tmp_path_factory.mktemp("empty-tables")
    for name in os.listdir(data_dir):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}").empty_table(), output_dir / name
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def training_dir() -> str:
    """Return the path of a dataset with enough training records to evaluate a model."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path of the largest dataset, for models that need more training data."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def trained(spark, training_dir, tmp_path_factory) -> tuple[str, TrainingReport]:
    """Train a classifier on ``training_dir`` and return its path and training report."""
    model_dir = str(tmp_path_factory.mktemp("classifier"))
    return model_dir, train_classifier(
        read_table(spark, training_dir, "delay_features"), model_dir
    )


@pytest.fixture
def without_broadcasts(spark, monkeypatch) -> Iterator[None]:
    """Disable size-based broadcast joins for the duration of a test."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
