"""Models that predict a flight's arrival delay in minutes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from flightmill.ml.encoding import (
    IndexEncoder,
    OneHotEncoder,
    category_indexes,
    one_hot_names,
    with_weighted_sum,
)
from flightmill.ml.metrics import r_squared
from flightmill.ml.records import (
    assign_fold,
    repartition_if_oversized,
    in_training_order,
)
from flightmill.session import run_concurrently
from flightmill.sources.schemas import DAY_COLUMNS, ROUTE
from flightmill.sources.scratch import materialize
from flightmill.sources.store import Store

CATEGORICAL_FEATURES = ("carrier", *ROUTE, "flight_num")
FORM_NUMERIC_FEATURES = ("dep_delay", "distance", *DAY_COLUMNS)
# Scheduled departure and arrival times are nearly collinear, which stalls the solver. Departure
# time and scheduled duration are an equivalent parameterization.
RECORD_NUMERIC_FEATURES = (*FORM_NUMERIC_FEATURES, "crs_dep_time", "scheduled_seconds")

# The solver runs dozens of short iterations; below this row count, task overhead dominates.
_LEAST_ROWS_PER_TASK = 20_000


class MissingInputsError(ValueError):
    """Raised when the input is missing a column that the model was trained on."""


def _require_inputs(df: DataFrame, required_cols: Sequence[str]) -> None:
    if missing_cols := [name for name in required_cols if name not in df.columns]:
        raise MissingInputsError(
            f"the model needs {', '.join(missing_cols)}, which these rows lack"
        )


@dataclass(frozen=True)
class LinearDelayModel:
    """Ordinary least squares with an intercept, on numeric and one-hot encoded features.

    Coefficients are stored in a ``weights(name, weight)`` table, so predictions are computed with
    joins and a sum.
    """

    weights: DataFrame
    intercept: float
    numeric: Sequence[str]
    categories: Sequence[str] = CATEGORICAL_FEATURES

    @classmethod
    def fit(
        cls, records: DataFrame, numeric_cols: Sequence[str] = RECORD_NUMERIC_FEATURES
    ) -> LinearDelayModel:
        """Fit on prepared records. Pass :data:`FORM_NUMERIC_FEATURES` to support scoring forms."""
        feature_names, train_df = _one_hot_encode(records, numeric_cols)
        model = _fit_least_squares(train_df)
        weights = model.coefficients.toArray()
        weights_df = records.sparkSession.createDataFrame(
            pa.table({"index": np.arange(len(weights)), "weight": weights})
        )
        return cls(
            feature_names.join(weights_df, "index").drop("index"),
            model.intercept,
            numeric_cols,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null if any numeric feature is null.

        Null and unseen categorical values contribute 0.
        """
        _require_inputs(df, [*self.numeric, *self.categories])
        scored_df = with_weighted_sum(df, self.weights, self.numeric, self.categories)
        prediction = col("weighted_sum") + self.intercept
        return scored_df.select(*df.columns, prediction.alias("prediction"))

    def publish(self, location: str) -> None:
        """Save the model and its encoding as the latest version at ``location``."""
        with Store(self.weights.sparkSession, location).publishing() as draft:
            draft.settings.update(
                intercept=self.intercept,
                numeric=self.numeric,
                categories=self.categories,
            )
            draft.write(weights=self.weights)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LinearDelayModel:
        """Load the latest fully published model from ``location``."""
        snapshot = Store(spark, location).snapshot()
        return cls(snapshot.read("weights"), **snapshot.settings)


def _one_hot_encode(
    records: DataFrame, numeric_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    feature_names = materialize(
        one_hot_names(records, numeric_cols, CATEGORICAL_FEATURES)
    )
    return feature_names, OneHotEncoder(
        feature_names, numeric_cols, CATEGORICAL_FEATURES
    ).vectorize(records, "record_id", "arr_delay")


def _fit_least_squares(train_df: DataFrame) -> LinearRegressionModel:
    """Fit with L-BFGS; the normal equations scale quadratically with distinct flight numbers."""
    row_count = train_df.count()
    if not row_count:
        raise ValueError("there is no usable record to train on")
    estimator = LinearRegression(
        labelCol="arr_delay", regParam=0, solver="l-bfgs", maxIter=500
    )
    return estimator.fit(
        repartition_if_oversized(train_df).coalesce(
            math.ceil(row_count / _LEAST_ROWS_PER_TASK)
        )
    )


def cross_validated_predictions(records: DataFrame, num_folds: int = 3) -> DataFrame:
    """Return out-of-fold linear model predictions for prepared records, with ``fold_r2``.

    All folds share one encoding; a category absent from a fold's training data gets a coefficient
    of 0. The scores, one row per fold, are broadcast.
    """
    encoded_df = _one_hot_encode(records, RECORD_NUMERIC_FEATURES)[1].withColumn(
        "fold", assign_fold(num_folds)
    )

    def predict_fold(fold: int) -> DataFrame:
        model = _fit_least_squares(encoded_df.where(col("fold") != fold))
        return model.transform(encoded_df.where(col("fold") == fold)).drop("features")

    fold_jobs = [partial(predict_fold, fold) for fold in range(1, num_folds + 1)]
    predictions = reduce(
        DataFrame.unionByName, run_concurrently(records.sparkSession, fold_jobs)
    )
    scores = predictions.groupBy("fold").agg(r_squared().alias("fold_r2"))
    return predictions.join(broadcast(scores), "fold").select(
        *predictions.columns, "fold_r2"
    )


@dataclass(frozen=True)
class BoostedDelayModel:
    """Gradient-boosted trees. Categorical features of any cardinality are encoded by frequency rank."""

    trees: GBTRegressionModel
    encoder: IndexEncoder

    @classmethod
    def fit(
        cls, records: DataFrame, num_trees: int = 10, max_depth: int = 5
    ) -> BoostedDelayModel:
        """Fit on prepared records."""
        encoder = IndexEncoder(
            materialize(category_indexes(records, CATEGORICAL_FEATURES)),
            CATEGORICAL_FEATURES,
        )
        train_df = _build_frequency_rank_vectors(in_training_order(records), encoder)
        estimator = GBTRegressor(
            labelCol="arr_delay",
            maxIter=num_trees,
            maxDepth=max_depth,
            maxBins=256,
            stepSize=0.2,
            seed=1,
        )
        return cls(
            estimator.fit(materialize(train_df.select("arr_delay", "features"))),
            encoder,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to prepared records."""
        _require_inputs(df, [*RECORD_NUMERIC_FEATURES, *CATEGORICAL_FEATURES])
        scored_df = self.trees.transform(
            _build_frequency_rank_vectors(df, self.encoder)
        )
        return scored_df.select(*df.columns, "prediction")

    def publish(self, location: str) -> None:
        """Save the model and its encoding as the latest version at ``location``."""
        with Store(self.encoder.indexes.sparkSession, location).publishing() as draft:
            draft.write(indexes=self.encoder.indexes)
            self.trees.save(draft.path("trees"))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> BoostedDelayModel:
        """Load the latest fully published model from ``location``."""
        snapshot = Store(spark, location).snapshot()
        gbt_model = GBTRegressionModel.load(snapshot.path("trees"))
        return cls(
            gbt_model, IndexEncoder(snapshot.read("indexes"), CATEGORICAL_FEATURES)
        )


def _build_frequency_rank_vectors(df: DataFrame, encoder: IndexEncoder) -> DataFrame:
    encoded_df = encoder.encode(df, [*RECORD_NUMERIC_FEATURES, *CATEGORICAL_FEATURES])
    return encoded_df.withColumn("features", array_to_vector(col("features")))
