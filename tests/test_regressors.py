"""Test the delay regression models against NumPy least squares and on held-out records."""

import random
from statistics import correlation, fmean, median, pvariance

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql.functions import lit, spark_partition_id

from flightmill.jobs.predictions import predict_form_delays
from flightmill.jobs.training import train_regressor
from flightmill.ml.records import SCHEDULED_TIMES, prepare_regressor_records
from flightmill.ml.regressors import (
    CATEGORICAL_FEATURES,
    FORM_NUMERIC_FEATURES,
    LinearDelayModel,
    MissingInputsError,
)
from flightmill.plans import models, predictions
from flightmill.plans.common_sql import ENRICHED_FORMS_SQL, parse_timestamp_sql
from flightmill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_rows,
    query_duckdb_rows,
    table,
    tuples_of,
)


@pytest.fixture(scope="module")
def noisy(spark):
    rng, rows = random.Random(5), []
    for record_id in range(300):
        day = rng.randrange(10, 29)
        dep_delay = rng.gauss(5, 30)
        categories = {
            name: rng.choice(["A", "a", "", "B=C"]) for name in CATEGORICAL_FEATURES
        }
        rows.append(
            {
                **categories,
                "record_id": record_id,
                "dep_delay": dep_delay,
                "arr_delay": dep_delay
                + 9 * len(categories["origin"])
                + rng.gauss(0, 3),
                "distance": rng.uniform(100, 2000),
                "day_of_month": day,
                "day_of_week": 1 + day % 7,
                "day_of_year": 31 + day,
                "crs_dep_time": f"2024-02-{day}T{rng.randrange(10, 15)}:00:00Z",
                "crs_arr_time": f"2024-02-{day}T{rng.randrange(15, 20)}:00:00-01:00",
            }
        )
    invalid_overrides = [
        {"crs_dep_time": "unknown"},
        {"flight_num": None},
        {"distance": float("inf")},
    ]
    invalid_rows = [{**rows[0], **override} for override in invalid_overrides]
    return prepare_regressor_records(
        table(spark, "delay_features", rows + invalid_rows)
    ).checkpoint()


@pytest.fixture(scope="module")
def linear(spark, noisy, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("linear")
    LinearDelayModel.fit(noisy).publish(model_dir)
    return LinearDelayModel.load(spark, model_dir)


@pytest.fixture(scope="module")
def usable_ids(training_dir):
    usable_ids_sql = f"""SELECT record_id FROM delay_features
        WHERE COLUMNS(* EXCLUDE (flight_date)) IS NOT NULL
        AND isfinite(arr_delay + dep_delay + distance)
        AND {parse_timestamp_sql("crs_dep_time")} IS NOT NULL AND {parse_timestamp_sql("crs_arr_time")} IS NOT NULL"""
    return sorted(
        row["record_id"] for row in query_duckdb_rows(training_dir, usable_ids_sql)
    )


def r_squared(rows: list[dict]) -> float:
    mse = fmean((row["arr_delay"] - row["prediction"]) ** 2 for row in rows)
    return 1 - mse / pvariance([row["arr_delay"] for row in rows])


def test_linear_fit_matches_numpy_least_squares(noisy, linear):
    rows = collect_rows(linear.predict(noisy))
    numeric = np.array(
        [
            [row[name] for name in (*FORM_NUMERIC_FEATURES, *SCHEDULED_TIMES)]
            for row in rows
        ]
    )
    categories = sorted(
        {(name, row[name]) for row in rows for name in CATEGORICAL_FEATURES}
    )
    one_hot = [[row[name] == value for name, value in categories] for row in rows]
    design_matrix = np.hstack([(numeric - numeric.mean(0)) / numeric.std(0), one_hot])
    coefficients, *_ = np.linalg.lstsq(
        design_matrix, [row["arr_delay"] for row in rows]
    )
    assert len(rows) == 300
    assert [row["prediction"] for row in rows] == pytest.approx(
        design_matrix @ coefficients, abs=0.05
    )


def test_null_and_unseen_categories_have_zero_weight(noisy, linear):
    def predict_delay(origin: str | None) -> float:
        record_df = noisy.where("record_id = 1").withColumn(
            "origin", lit(origin).cast("string")
        )
        return linear.predict(record_df).first().prediction

    weight = dict(tuples_of(linear.weights))["origin=B=C"]
    assert (
        predict_delay(None)
        == predict_delay("never seen")
        == pytest.approx(predict_delay("B=C") - weight)
    )


def test_form_prediction_rejects_model_requiring_scheduled_times(
    spark, linear, tmp_path
):
    distances_df = spark.sql("SELECT 'A' AS origin, 'B' AS dest, 500D AS distance")
    with pytest.raises(MissingInputsError, match="crs_dep_time"):
        predict_form_delays(
            table(spark, "prediction_forms", []), distances_df, linear, tmp_path
        )
    assert not list(tmp_path.iterdir())


def test_metrics_are_computed_on_held_out_records(spark, training_dir, usable_ids):
    rows = collect_rows(models.train_delay_regressor(spark, training_dir))
    held_out = [row for row in rows if row["held_out"]]
    errors = [abs(row["arr_delay"] - row["prediction"]) for row in held_out]
    assert sorted(row["record_id"] for row in rows) == usable_ids
    assert 0.08 <= len(held_out) / len(rows) <= 0.12
    assert rows[0]["median_error"] == pytest.approx(median(errors))
    assert rows[0]["r2"] == pytest.approx(r_squared(held_out)) and rows[0]["r2"] >= 0.7


def test_cross_validation_predicts_every_record_once(spark, training_dir, usable_ids):
    rows = collect_rows(models.cross_validate_regressor(spark, training_dir))
    assert sorted(row["record_id"] for row in rows) == usable_ids
    for fold in (1, 2, 3):
        fold_rows = [row for row in rows if row["fold"] == fold]
        assert 0.30 <= len(fold_rows) / len(rows) <= 0.37
        assert (
            fold_rows[0]["fold_r2"] == pytest.approx(r_squared(fold_rows))
            and r_squared(fold_rows) >= 0.7
        )


def test_boosted_and_linear_models_are_evaluated_on_same_records(
    spark, training_dir, usable_ids
):
    comparison_df = models.boosted_delay_regressor(spark, training_dir)
    boosted_metrics, linear_metrics = collect_rows(comparison_df.orderBy("model_kind"))
    assert (
        boosted_metrics["usable_records"]
        == linear_metrics["usable_records"]
        == len(usable_ids)
    )
    assert boosted_metrics["test_records"] == linear_metrics["test_records"]
    assert max(boosted_metrics["median_error"], linear_metrics["median_error"]) <= 7.5
    assert boosted_metrics["r2"] >= 0.25 and linear_metrics["r2"] >= 0.7


@pytest.mark.parametrize(
    "kind, learner", [("boosted", GBTRegressor), ("linear", LinearRegression)]
)
def test_training_partition_count_scales_with_input_size(
    spark, training_dir, tmp_path, monkeypatch, kind, learner
):
    partition_sizes = []

    def capture_partition_sizes(_, train_df):
        counts_df = train_df.groupBy(spark_partition_id()).count()
        partition_sizes.extend(size for (size,) in tuples_of(counts_df.select("count")))
        raise InterruptedError

    monkeypatch.setattr("flightmill.ml.records._ROWS_PER_TASK", 500, raising=False)
    monkeypatch.setattr("flightmill.ml.regressors._LEAST_ROWS_PER_TASK", 40)
    monkeypatch.setattr(learner, "fit", capture_partition_sizes)
    with pytest.raises(InterruptedError):
        train_regressor(
            read_table(spark, training_dir, "delay_features"), tmp_path, kind
        )
    assert sum(partition_sizes) > 8000 and max(partition_sizes) <= 1000


def test_form_predictions_correlate_with_departure_delay(spark, training_dir):
    predictions_df = predictions.regress_requests(spark, training_dir)
    columns = "form_id, carrier, flight_date, origin, dest, distance"
    accepted_sql = f"""SELECT {columns} FROM ({ENRICHED_FORMS_SQL})
        WHERE endpoint = 'regress' AND flight_date IS NOT NULL AND distance IS NOT NULL"""
    assert_same_rows(
        collect_rows(predictions_df.select(columns.split(", "))),
        query_duckdb_rows(training_dir, accepted_sql),
    )
    delay_pairs = tuples_of(predictions_df, "dep_delay", "delay")
    assert all(
        (dep_delay is None) == (predicted is None)
        for dep_delay, predicted in delay_pairs
    )
    assert (
        correlation(*zip(*[pair for pair in delay_pairs if pair[0] is not None])) >= 0.8
    )
