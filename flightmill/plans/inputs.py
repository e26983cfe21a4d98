"""Input preparation helpers shared by several plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmill.jobs.training import publish_classifier
from flightmill.operators.traffic import route_distances
from flightmill.sources.scratch import materialize, create_scratch_folder
from flightmill.sources.tables import read_flights, read_table


def load_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training records for the delay models."""
    return read_table(spark, data_dir, "delay_features")


def build_distance_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mean distance per route so that it is computed only once."""
    return materialize(route_distances(read_flights(spark, data_dir)))


def stored_classifier(spark: SparkSession, data_dir: str) -> str:
    """Train the classifier on the records in ``data_dir`` and return the saved model's path."""
    model_path = create_scratch_folder(spark, "classifier")
    publish_classifier(load_training_records(spark, data_dir), model_path)
    return model_path
