"""Commands that train the delay models and score prediction forms."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightmill.commands import options
from flightmill.jobs import predictions, training
from flightmill.ml.classifier import DelayClassifier
from flightmill.ml.regressors import LinearDelayModel
from flightmill.operators import replies
from flightmill.operators.lookups import find
from flightmill.sources.store import Store
from flightmill.sources.tables import read_checked
from flightmill.sources.topics import open_topic


def _read_forms(spark: SparkSession, path: str, endpoint: str) -> DataFrame:
    return find(read_checked(spark, path, "prediction_forms"), {"endpoint": endpoint})


def _read_feature_records(
    spark: SparkSession, path: str, format: str, models: str
) -> DataFrame:
    def load_json_export() -> DataFrame:
        training.load_feature_lines(spark, path, f"{models}/export")
        return training.loaded_features(spark, f"{models}/export")

    readers = {
        "parquet": partial(read_checked, spark, path, "delay_features"),
        "store": partial(training.loaded_features, spark, path),
        "json": load_json_export,
    }
    return options.get_choice(format, readers)()


def load_features(spark: SparkSession, *, lines: str, store: str) -> None:
    """Parse a plain or compressed JSON-lines training export and quarantine invalid lines."""
    training.load_feature_lines(spark, lines, store)


def train_models(spark: SparkSession, *, features: str, models: str) -> DataFrame:
    """Train both delay models from the store of load-features, and account for each of its rows."""
    return training.train_from_export(spark, features, models)


def train_classifier(
    spark: SparkSession, *, features: str, models: str, format: str = "parquet"
) -> None:
    """Train, save and evaluate the delay classifier.

    --format is parquet, store (the output of load-features) or json. A JSON export is first
    loaded into MODELS/export, and its invalid lines are quarantined.
    """
    training.train_classifier(
        _read_feature_records(spark, features, format, models), models
    )


def tune_classifier(
    spark: SparkSession, *, features: str, models: str, format: str = "parquet"
) -> DataFrame:
    """Tune the random forest's depth with cross-validation and save the best classifier."""
    return training.tune_classifier(
        _read_feature_records(spark, features, format, models), models
    )


def evaluate_classifier(
    spark: SparkSession, *, features: str, models: str, format: str = "parquet"
) -> DataFrame:
    """Show the saved classifier's confusion matrix on the given feature records."""
    return training.evaluate_classifier(
        _read_feature_records(spark, features, format, models), models
    )


def import_classifier(
    spark: SparkSession, *, stages: str, models: str, trees: str = ""
) -> None:
    """Import a classifier saved as separate Spark ML stages, without retraining it.

    --stages is the directory containing the stages. If --trees is given, --stages and --trees
    instead point to the two archive tables.
    """
    if trees:
        training.import_archived_classifier(spark, stages, trees, models)
    else:
        training.import_classifier(spark, stages, models)


def train_regressor(
    spark: SparkSession,
    *,
    features: str,
    models: str,
    format: str = "parquet",
    kind: str = "linear",
) -> None:
    """Train, save and evaluate a linear or boosted regressor for the delay in minutes."""
    options.get_choice(kind, training.REGRESSORS)
    training.train_regressor(
        _read_feature_records(spark, features, format, models), models, kind
    )


def train_form_regressor(
    spark: SparkSession, *, features: str, models: str, format: str = "parquet"
) -> None:
    """Train and save a linear model using only the features available from a prediction form."""
    training.train_form_regressor(
        _read_feature_records(spark, features, format, models), models
    )


def regress_forms(
    spark: SparkSession, *, forms: str, distances: str, models: str, quarantine: str
) -> DataFrame:
    """Predict the delay in minutes for the forms posted to the regression endpoint."""
    model = LinearDelayModel.load(spark, models)
    forms_df = _read_forms(spark, forms, "regress")
    return predictions.predict_form_delays(
        forms_df, options.load_distances(spark, distances), model, quarantine
    )


def queue_tasks(spark: SparkSession, *, forms: str, distances: str, tasks: str) -> None:
    """Add the forms posted to the batch endpoint to the task table."""
    forms_df = _read_forms(spark, forms, "batch")
    predictions.queue_tasks(forms_df, options.load_distances(spark, distances), tasks)


def score_tasks(
    spark: SparkSession,
    *,
    tasks: str,
    models: str,
    store: str,
    day: str,
    last_day: str = "",
) -> None:
    """Classify the tasks for an ISO date or date range and overwrite their results."""
    date_range = date.fromisoformat(day), date.fromisoformat(last_day or day)
    model = DelayClassifier.load(spark, models)
    predictions.score_days(Store(spark, tasks).read("tasks"), model, store, *date_range)


def submit_requests(
    spark: SparkSession, *, forms: str, distances: str, topic: str, quarantine: str
) -> DataFrame:
    """Publish the real-time forms as prediction requests and show each request's reply and id.

    --topic is a directory or kafka://BROKERS/NAME.
    """
    forms_df = _read_forms(spark, forms, "realtime")
    distances_df = options.load_distances(spark, distances)
    requests_df = predictions.submit_requests(
        forms_df, distances_df, open_topic(spark, topic), quarantine
    )
    return replies.build_submit_replies(requests_df)
