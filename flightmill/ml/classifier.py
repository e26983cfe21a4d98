"""Random forest classifier that predicts a flight's delay class."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, coalesce, col, get, lit, when

from flightmill.functions.conditions import all_of
from flightmill.functions.delays import DELAY_CLASSES, DELAY_EDGES
from flightmill.ml.encoding import IndexEncoder, model_input
from flightmill.ml.forests import fit_forest
from flightmill.ml.metrics import accuracy
from flightmill.ml.records import assign_fold, in_training_order
from flightmill.session import run_concurrently
from flightmill.sources.scratch import materialize, create_scratch_folder
from flightmill.sources.store import Store
from flightmill.sources.tables import ensure_parallelism

# The ten features, in vector order. Origin appears twice for compatibility with existing models.
FEATURE_LAYOUT = (
    "dep_delay",
    "distance",
    "carrier",
    "day_of_month",
    "day_of_week",
    "day_of_year",
    "origin",
    "origin",
    "dest",
    "route",
)

# Number of bins for numeric features, raised if a categorical feature needs more.
_LEAST_BINS = 32
# Spark ML's estimator needs no Python on the executors, but evaluates every category subset per row.
_MOST_ROWS_FOR_SPARK_ML = 100_000
# Only Spark ML's sampling depends on row order. Above this count, even a third exceeds its limit.
_MOST_ORDERED_ROWS = 3 * _MOST_ROWS_FOR_SPARK_ML
_EXAMPLE_FILES = {"maxRecordsPerFile": 100_000, "parquet.enable.dictionary": False}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest training parameters."""

    trees: int = 20
    max_depth: int = 5
    memory_mb: int = 1024
    seed: int = 1


@dataclass(frozen=True)
class DelayClassifier:
    """A fitted forest with its encoder and feature layout; ``version`` is set on load."""

    forest: RandomForestClassificationModel
    encoder: IndexEncoder
    layout: Sequence[str] = FEATURE_LAYOUT
    edges: Sequence[float] = DELAY_EDGES
    version: int | None = None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        encoder: IndexEncoder,
        settings: ForestSettings = ForestSettings(),
    ) -> DelayClassifier:
        """Fit a random forest on the output of :func:`build_training_examples`.

        Each categorical value gets its own bin, with one extra for unseen values. Large datasets
        use :func:`fit_forest`, which implements the same algorithm with its own random sampling.
        """
        # The exact count is irrelevant above the limit, so avoid a full scan.
        num_rows = len(examples.select().take(_MOST_ROWS_FOR_SPARK_ML + 1))
        if not num_rows:
            raise ValueError("there is no usable record to train on")
        arities = {
            idx: encoder.sizes[name] + 1
            for idx, name in enumerate(FEATURE_LAYOUT)
            if name in encoder.sizes
        }
        nominal = [{"idx": idx, "num_vals": arity} for idx, arity in arities.items()]
        feature_metadata = {
            "ml_attr": {"num_attrs": len(FEATURE_LAYOUT), "attrs": {"nominal": nominal}}
        }
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(DELAY_CLASSES)}
        }
        estimator = RandomForestClassifier(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            impurity="gini",
            maxBins=max(_LEAST_BINS, *arities.values()),
            maxMemoryInMB=settings.memory_mb,
            seed=settings.seed,
        )
        if num_rows > _MOST_ROWS_FOR_SPARK_ML:
            labelled = examples.withColumnRenamed("bucket", "label")
            feature_arities = [arities.get(idx) for idx in range(len(FEATURE_LAYOUT))]
            return cls(
                fit_forest(labelled, estimator, feature_arities, len(DELAY_CLASSES)),
                encoder,
            )
        forest = estimator.fit(
            _pad_with_zero_weight_rows(
                examples, max(arities.values()) - num_rows
            ).select(
                _assemble_feature_vector(FEATURE_LAYOUT).alias(
                    "features", metadata=feature_metadata
                ),
                col("bucket").cast("double").alias("label", metadata=label_metadata),
                "weight",
            )
        )
        return cls(forest, encoder)

    def __post_init__(self) -> None:
        self.forest.setFeaturesCol("features").setPredictionCol("prediction")
        self.forest.setRawPredictionCol("").setProbabilityCol("")

    def classify(self, rows: DataFrame, **inputs: Column) -> DataFrame:
        """Add a ``prediction`` column with the delay class, or null if any input is null.

        Each input is read from the column of the same name unless overridden by a keyword
        argument. Rows with unseen categorical values are still scored.
        """
        is_complete = all_of(
            inputs.get(name, model_input(name)).isNotNull() for name in self.layout
        )
        scored = self.classify_encoded(self.encoder.encode(rows, self.layout, **inputs))
        prediction = when(is_complete, col("prediction")).alias("prediction")
        return scored.select(*rows.columns, prediction)

    def classify_encoded(self, examples: DataFrame) -> DataFrame:
        """Score already encoded rows, replacing ``features`` with ``prediction``."""
        scored = self.forest.transform(
            examples.withColumn("features", _assemble_feature_vector(self.layout))
        )
        return scored.withColumn("prediction", col("prediction").cast("int")).drop(
            "features"
        )

    def feature_importance(self) -> DataFrame:
        """Return each feature's share of the forest's impurity decrease, ranked highest first."""
        importances = Counter()
        for name, importance in zip(
            self.layout, self.forest.featureImportances.toArray()
        ):
            importances[name] += float(importance)
        ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
        return self.encoder.indexes.sparkSession.createDataFrame(
            [
                (name, importance, position)
                for position, (name, importance) in enumerate(ranked, 1)
            ],
            "feature string, importance double, position int",
        )

    def publish(self, location: str) -> int:
        """Publish the model as a new version at ``location`` and return the version number."""
        spark = self.encoder.indexes.sparkSession
        with Store(spark, location).publishing() as draft:
            draft.settings.update(layout=list(self.layout), edges=list(self.edges))
            save_forest = partial(self.forest.save, draft.path("forest"))
            run_concurrently(
                spark, [save_forest, partial(draft.write, indexes=self.encoder.indexes)]
            )
        return draft.version.number

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> DelayClassifier:
        """Load the latest fully published model version from ``location``."""
        snapshot = Store(spark, location).snapshot()
        forest, encoder = run_concurrently(
            spark,
            [
                partial(RandomForestClassificationModel.load, snapshot.path("forest")),
                partial(IndexEncoder, snapshot.read("indexes")),
            ],
        )
        layout = snapshot.settings["layout"]
        edges = snapshot.settings["edges"]
        return cls(forest, encoder, layout, edges, snapshot.version.number)


def _assemble_feature_vector(layout: Sequence[str]) -> Column:
    feature_cols = [
        coalesce(get("features", idx), lit(0.0)) for idx in range(len(layout))
    ]
    return array_to_vector(array(*feature_cols))


def _pad_with_zero_weight_rows(examples: DataFrame, count: int) -> DataFrame:
    """Give each example a weight of 1 and append ``count`` zero-weight rows.

    Spark rejects a categorical feature with more bins than there are rows, regardless of weights.
    """
    weighted = examples.select("features", "bucket", lit(1.0).alias("weight"))
    if count <= 0:
        return weighted
    padding_cols = array_repeat(lit(0.0), len(FEATURE_LAYOUT)), lit(0), lit(0.0)
    return weighted.union(
        examples.sparkSession.range(count, numPartitions=1).select(*padding_cols)
    )


def build_training_examples(records: DataFrame, encoder: IndexEncoder) -> DataFrame:
    """Encode and materialize usable records as ``record_id``, ``bucket`` and ``features``.

    Large datasets need no ordering, which avoids a shuffle. They are stored with one column per
    feature to allow column pruning, in small files that Spark distributes evenly across tasks.
    """
    if not records.select().offset(_MOST_ORDERED_ROWS).take(1):
        encoded = encoder.encode(in_training_order(records), FEATURE_LAYOUT)
        return materialize(encoded.select("record_id", "bucket", "features"))
    inputs = {name: get("features", idx) for idx, name in enumerate(FEATURE_LAYOUT)}
    inputs |= {
        name: inputs[name].cast("int") for name in inputs if name in encoder.sizes
    }
    encoded = encoder.encode(ensure_parallelism(records), FEATURE_LAYOUT).withColumns(
        inputs
    )
    flattened = encoded.select("record_id", "bucket", *inputs)
    path = f"{create_scratch_folder(records.sparkSession, 'examples')}/columns"
    flattened.write.options(**_EXAMPLE_FILES).parquet(path)
    materialized = records.sparkSession.read.schema(flattened.schema).parquet(path)
    return materialized.select(
        "record_id", "bucket", array(*FEATURE_LAYOUT).alias("features")
    )


def cross_validate_depths(
    examples: DataFrame,
    encoder: IndexEncoder,
    depths: Sequence[int] = (3, 5, 7),
    num_folds: int = 3,
) -> DataFrame:
    """Cross-validate each maximum depth on the same folds, returning one row per depth and fold.

    ``chosen`` marks the depth with the best mean accuracy. Ties go to the smallest depth.
    """
    spark = examples.sparkSession
    num_rows = examples.count()
    # The folds for a depth are fitted concurrently. Every partition builds its own histograms, so
    # coalesce small datasets to give each fit only its share of the partitions.
    num_partitions = math.ceil(examples.rdd.getNumPartitions() / num_folds)
    cv_examples = (
        examples.coalesce(num_partitions)
        if num_rows <= _MOST_ORDERED_ROWS
        else examples
    )

    def evaluate_fold(depth: int, fold: int) -> tuple[int, float | None]:
        is_test = assign_fold(num_folds) == fold
        settings = ForestSettings(max_depth=depth)
        model = DelayClassifier.fit(cv_examples.where(~is_test), encoder, settings)
        scored = model.classify_encoded(cv_examples.where(is_test))
        return tuple(scored.agg(F.count("*"), accuracy()).first())

    cv_results = {
        depth: run_concurrently(
            spark,
            [partial(evaluate_fold, depth, fold + 1) for fold in range(num_folds)],
        )
        for depth in sorted(depths)
    }
    best_depth = max(
        cv_results,
        key=lambda depth: fmean(score or 0 for _, score in cv_results[depth]),
    )
    return spark.createDataFrame(
        [
            (depth, fold, num_rows, num_test_rows, score, depth == best_depth)
            for depth, fold_results in cv_results.items()
            for fold, (num_test_rows, score) in enumerate(fold_results, 1)
        ],
        "max_depth int, fold int, usable_records long, test_records long, "
        "accuracy double, chosen boolean",
    )
