"""Jobs that load training records and train, save and evaluate the delay models."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from flightmill.ml import metrics
from flightmill.ml.classifier import (
    DelayClassifier,
    ForestSettings,
    cross_validate_depths,
    build_training_examples,
)
from flightmill.ml.encoding import IndexEncoder, category_indexes
from flightmill.ml.importing import read_archived_stages, read_saved_stages
from flightmill.ml.records import (
    CLASSIFIER_TEST_SPLIT,
    REGRESSOR_TEST_SPLIT,
    prepare_classifier_records,
    repartition_if_oversized,
    is_sampled,
    prepare_regressor_records,
    with_record_ids,
    with_route_and_bucket,
)
from flightmill.ml.regressors import (
    FORM_NUMERIC_FEATURES,
    BoostedDelayModel,
    LinearDelayModel,
    cross_validated_predictions,
)
from flightmill.operators import messages
from flightmill.operators.quality import profile_nulls
from flightmill.session import run_concurrently
from flightmill.sources.scratch import materialize
from flightmill.sources.store import Store

log = logging.getLogger(__name__)

REGRESSORS = {"linear": LinearDelayModel, "boosted": BoostedDelayModel}


@dataclass(frozen=True)
class TrainingReport:
    """Counts and metrics from a training job. ``scored`` has a prediction per usable record."""

    null_counts: dict[str, int]
    usable: int
    left_out: int
    held_out: int
    scores: dict[str, float | None]
    scored: DataFrame

    def scored_with_scores(self) -> DataFrame:
        """Return ``scored`` with each test metric added as a constant column."""
        metric_cols = {
            name: lit(value).cast("double") for name, value in self.scores.items()
        }
        return self.scored.withColumns(metric_cols)


def load_feature_lines(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Parse plain or compressed JSON Lines at ``source`` and quarantine invalid lines."""
    parsed = messages.parse_training_lines(
        spark.read.text(source, lineSep="\n").toDF("line_text")
    )
    text_if_rejected = when(isnotnull("reason"), col("line_text"))
    parsed = materialize(parsed.withColumn("line_text", text_if_rejected))
    store = Store(spark, location).replace(
        features=messages.filter_accepted_lines(parsed),
        quarantine=messages.rejected_lines(parsed),
    )
    log.info(
        "%d lines rejected; see %s", store.read("quarantine").count(), store.location
    )
    return store.read("features")


def loaded_features(spark: SparkSession, location: str) -> DataFrame:
    """Read the training records written by :func:`load_feature_lines` and add a ``record_id``."""
    return materialize(with_record_ids(Store(spark, location).read("features")))


def train_from_export(
    spark: SparkSession, features_location: str, models: str
) -> DataFrame:
    """Train the classifier and the linear model on the loaded export at ``features_location``.

    They are saved to ``<models>/classifier`` and ``<models>/regressor``. Returns every loaded row
    with the export's ``rejected_lines`` count and, for each model, whether the row was usable,
    whether it was in the test set, and the reloaded model's prediction.
    """
    records = loaded_features(spark, features_location)

    def train_and_score(
        kind: str, train_fn: Callable[..., TrainingReport], prediction_col: str
    ) -> DataFrame:
        scored = train_fn(records, f"{models}/{kind}").scored
        predictions = scored.select("record_id", lit(True), "held_out", "prediction")
        return predictions.toDF(
            "record_id", f"{kind}_usable", f"{kind}_held_out", prediction_col
        )

    classifier_predictions, regressor_predictions = run_concurrently(
        spark,
        [
            partial(
                train_and_score, "classifier", train_classifier, "predicted_bucket"
            ),
            partial(train_and_score, "regressor", train_regressor, "predicted_delay"),
        ],
    )
    rejected_count = Store(spark, features_location).read("quarantine").count()
    return (
        with_route_and_bucket(records)
        .withColumn("rejected_lines", lit(rejected_count).cast("long"))
        .join(classifier_predictions, "record_id", "left")
        .join(regressor_predictions, "record_id", "left")
        .fillna(False, ["classifier_usable", "regressor_usable"])
    )


def encode_for_classifier(records: DataFrame) -> tuple[DataFrame, IndexEncoder]:
    """Encode usable records as training examples and return them with the fitted encoder."""
    encoder = IndexEncoder(materialize(category_indexes(records)))
    return (
        build_training_examples(prepare_classifier_records(records), encoder),
        encoder,
    )


def publish_classifier(
    records: DataFrame, location: str, hold_out: bool = True
) -> DataFrame:
    """Train and publish a new random forest version. Returns all examples, held out or not."""
    examples, encoder = encode_for_classifier(records)
    train_df = (
        examples.where(~is_sampled(*CLASSIFIER_TEST_SPLIT)) if hold_out else examples
    )
    DelayClassifier.fit(train_df, encoder).publish(location)
    return examples


def train_classifier(records: DataFrame, location: str) -> TrainingReport:
    """Train and save the classifier, then reload it and evaluate it on the test set."""
    examples = publish_classifier(records, location)
    model = DelayClassifier.load(records.sparkSession, location)
    scored = model.classify_encoded(
        examples.withColumn("held_out", is_sampled(*CLASSIFIER_TEST_SPLIT))
    )
    accuracy = scored.where("held_out").agg(metrics.accuracy().alias("accuracy"))
    return _build_training_report(records, scored, [accuracy])


def tune_classifier(records: DataFrame, location: str) -> DataFrame:
    """Tune the forest's max depth by cross-validation, then refit on all records and save it."""
    examples, encoder = encode_for_classifier(records)
    cv_results = cross_validate_depths(examples, encoder)
    best_settings = ForestSettings(
        max_depth=cv_results.where("chosen").first().max_depth
    )
    DelayClassifier.fit(examples, encoder, best_settings).publish(location)
    return cv_results


def evaluate_classifier(records: DataFrame, location: str) -> DataFrame:
    """Compute the saved classifier's confusion matrix on the usable records."""
    model = DelayClassifier.load(records.sparkSession, location)
    return metrics.confusion_matrix(
        model.classify(prepare_classifier_records(records, model.edges))
    )


def import_classifier(spark: SparkSession, source: str, location: str) -> int:
    """Import separately saved Spark ML stages as the latest classifier. Returns its version."""
    return read_saved_stages(spark, source).publish(location)


def import_archived_classifier(
    spark: SparkSession, stages_path: str, trees_path: str, location: str
) -> int:
    """Like :func:`import_classifier`, but for stages and trees archived as Parquet tables."""
    return read_archived_stages(
        *map(spark.read.parquet, (stages_path, trees_path))
    ).publish(location)


def train_regressor(
    records: DataFrame, location: str, kind: str = "linear"
) -> TrainingReport:
    """Train and save a regressor, then reload it and evaluate it on the test set."""
    usable = _prepare_regressor_records(records)
    usable = usable.withColumn("held_out", is_sampled(*REGRESSOR_TEST_SPLIT))
    REGRESSORS[kind].fit(usable.where(~col("held_out"))).publish(location)
    model = REGRESSORS[kind].load(records.sparkSession, location)
    scored = materialize(
        model.predict(usable).select("record_id", "arr_delay", "held_out", "prediction")
    )
    test_df = scored.where("held_out")
    median_error = metrics.compute_median_errors(test_df, [], col("prediction"))
    return _build_training_report(
        records, scored, [median_error, test_df.agg(metrics.r_squared().alias("r2"))]
    )


def compare_regressors(records: DataFrame, location: str) -> DataFrame:
    """Train each regressor, save it to ``<location>/<kind>`` and evaluate on the same test set."""
    spark = records.sparkSession
    runs = [
        partial(train_regressor, records, f"{location}/{kind}", kind)
        for kind in REGRESSORS
    ]
    return spark.createDataFrame(
        [
            (
                kind,
                report.usable,
                report.held_out,
                report.scores["median_error"],
                report.scores["r2"],
            )
            for kind, report in zip(REGRESSORS, run_concurrently(spark, runs))
        ],
        "model_kind string, usable_records long, test_records long, median_error double, r2 double",
    )


def cross_validate_regressor(records: DataFrame) -> DataFrame:
    """Return the linear model's out-of-fold prediction for each usable record."""
    return cross_validated_predictions(_prepare_regressor_records(records))


def train_form_regressor(records: DataFrame, location: str) -> None:
    """Fit and save a linear model on all usable records, using only features a form provides."""
    LinearDelayModel.fit(
        _prepare_regressor_records(records), FORM_NUMERIC_FEATURES
    ).publish(location)


def _prepare_regressor_records(records: DataFrame) -> DataFrame:
    return materialize(prepare_regressor_records(repartition_if_oversized(records)))


def _build_training_report(
    records: DataFrame, scored: DataFrame, metric_dfs: list[DataFrame]
) -> TrainingReport:
    scored_counts = scored.agg(count("*"), count_if("held_out"))
    count_actions = [profile_nulls(records).collect, records.count, scored_counts.first]
    null_counts, total, (usable, held_out), *metric_rows = run_concurrently(
        records.sparkSession, count_actions + [df.first for df in metric_dfs]
    )
    scores = {
        name: value for row in metric_rows for name, value in row.asDict().items()
    }
    log.info("columns with nulls: %s", dict(null_counts))
    log.info("%d records used, %d left out", usable, total - usable)
    log.info("on %d held-out records: %s", held_out, scores)
    return TrainingReport(
        dict(null_counts), usable, total - usable, held_out, scores, scored
    )
