"""Feature engineering, training and evaluation plans for the delay models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightmill.jobs import training
from flightmill.jobs.publishing import publish
from flightmill.ml import encoding, metrics, monitoring, records
from flightmill.ml.classifier import FEATURE_LAYOUT, DelayClassifier
from flightmill.ml.regressors import CATEGORICAL_FEATURES, FORM_NUMERIC_FEATURES
from flightmill.operators import messages, quality
from flightmill.operators.forms import get_model_input_overrides
from flightmill.plans.inputs import stored_classifier, load_training_records
from flightmill.sources.scratch import create_scratch_folder
from flightmill.sources.tables import (
    read_flights,
    read_table,
    ensure_parallelism,
    table_path,
)


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = messages.parse_messages(
        ensure_parallelism(read_table(spark, data_dir, "request_messages"))
    )
    return messages.filter_valid_requests(parsed)


def _load_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_training_lines(
        ensure_parallelism(read_table(spark, data_dir, "feature_lines"))
    )


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per training column, omitting columns with no nulls."""
    return quality.profile_nulls(
        load_training_records(spark, data_dir).drop("record_id")
    )


def rejected_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed lines in the training export with their rejection reason."""
    return messages.rejected_lines(_load_parsed_lines(spark, data_dir))


def delay_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the route key and delay class for each training record."""
    labelled = records.with_route_and_bucket(load_training_records(spark, data_dir))
    return labelled.select("record_id", "route", "bucket")


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical feature's values by frequency and publish the indexes."""
    indexes = encoding.category_indexes(load_training_records(spark, data_dir))
    return publish(indexes, create_scratch_folder(spark, "indexes"), "indexes")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid training record as the classifier's ten-element feature vector."""
    encoder = encoding.IndexEncoder(category_indexes(spark, data_dir))
    valid_records = records.prepare_classifier_records(
        load_training_records(spark, data_dir)
    )
    return encoder.encode(valid_records, FEATURE_LAYOUT).select(
        "record_id", "bucket", "features"
    )


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid message with the training indexes, counting its unseen values."""
    encoder = encoding.IndexEncoder(category_indexes(spark, data_dir))
    requests = _load_valid_requests(spark, data_dir)
    encoded = encoder.encode(
        requests, FEATURE_LAYOUT, **get_model_input_overrides(requests)
    )
    return encoded.select("message_id", "features", "unseen")


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode training records as sparse vectors for regression and publish the feature names."""
    epoch_records = records.with_epoch_seconds(
        ensure_parallelism(load_training_records(spark, data_dir))
    )
    numeric_cols = [*FORM_NUMERIC_FEATURES, *records.SCHEDULED_TIMES]
    names = encoding.one_hot_names(
        load_training_records(spark, data_dir), numeric_cols, CATEGORICAL_FEATURES
    )
    published_names = publish(names, create_scratch_folder(spark, "names"), "names")
    encoder = encoding.OneHotEncoder(
        published_names, numeric_cols, CATEGORICAL_FEATURES
    )
    dimensions = lit(encoder.dimensions).alias("dimensions")
    return encoder.encode(epoch_records).select(
        "record_id", dimensions, "indices", "feature_values"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's train/test assignment for both models."""
    return records.train_test_split(load_training_records(spark, data_dir))


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 0.1% sample of the training records for inspection."""
    return records.spot_check_sample(load_training_records(spark, data_dir))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive baseline that uses departure delay as the predicted arrival delay."""
    return metrics.baseline_metrics(load_training_records(spark, data_dir))


def least_squares_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of arrival delay on departure delay for each route."""
    return metrics.least_squares_by_route(load_training_records(spark, data_dir))


def train_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest; return per-record predictions and held-out accuracy."""
    model_path = create_scratch_folder(spark, "classifier")
    report = training.train_classifier(
        load_training_records(spark, data_dir), model_path
    )
    return report.scored_with_scores()


def evaluate_stored_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved classifier's confusion matrix on the ``feature_lines`` training export."""
    accepted_lines = messages.filter_accepted_lines(_load_parsed_lines(spark, data_dir))
    return training.evaluate_classifier(
        accepted_lines, stored_classifier(spark, data_dir)
    )


def import_archived_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy deployment's archived classifier and score each valid record with it."""
    archive_paths = [
        table_path(data_dir, name)
        for name in ("saved_model_stages", "saved_forest_trees")
    ]
    model_path = create_scratch_folder(spark, "classifier")
    training.import_archived_classifier(spark, *archive_paths, model_path)
    model = DelayClassifier.load(spark, model_path)
    valid_records = records.prepare_classifier_records(
        load_training_records(spark, data_dir), model.edges
    )
    return model.classify(valid_records).select("record_id", "bucket", "prediction")


def tune_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate three tree depths and save the best random forest."""
    model_path = create_scratch_folder(spark, "classifier")
    return training.tune_classifier(load_training_records(spark, data_dir), model_path)


def classifier_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifier's features by importance."""
    return DelayClassifier.load(
        spark, stored_classifier(spark, data_dir)
    ).feature_importance()


def train_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the linear model; return per-record predictions and held-out errors."""
    model_path = create_scratch_folder(spark, "regressor")
    report = training.train_regressor(
        ensure_parallelism(load_training_records(spark, data_dir)), model_path
    )
    return report.scored_with_scores()


def cross_validate_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's out-of-fold prediction for each record."""
    return training.cross_validate_regressor(
        ensure_parallelism(load_training_records(spark, data_dir))
    )


def boosted_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosted trees with the linear model on the same held-out records."""
    models_path = create_scratch_folder(spark, "regressors")
    return training.compare_regressors(
        ensure_parallelism(load_training_records(spark, data_dir)), models_path
    )


def served_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of served predictions against actual arrival delays, per carrier."""
    responses = read_table(spark, data_dir, "prediction_responses")
    flights = read_flights(spark, data_dir)
    return monitoring.served_prediction_accuracy(
        _load_valid_requests(spark, data_dir), responses, flights
    )


def request_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between live requests and training records for each categorical feature."""
    return monitoring.category_drift(
        _load_valid_requests(spark, data_dir), load_training_records(spark, data_dir)
    )
