"""Tests for histogram-based random forest training, with Spark ML as the reference."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, get, lit, xxhash64

from flightmill.functions.hashing import hash_to_uniform
from flightmill.ml.bagging import POISSON_CDF, draw_bootstrap_weights, hash_seed
from flightmill.ml.forests import fit_forest
from tests.support import tuples_of

# One continuous and two categorical features: unordered (all subsets tried) and impurity-ordered.
ARITIES = [None, 8, 20]
NUM_ROWS = 6000


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(3)
    features = rng.integers(0, [40, 7, 19], (NUM_ROWS, 3))
    delay = (
        features[:, 0]
        + 15 * np.isin(features[:, 1], [1, 4, 5])
        + features[:, 2] * 7 % 19
    )
    labels = np.digitize(delay + rng.normal(0, 8, NUM_ROWS), [22, 35, 48])
    rows = zip(range(NUM_ROWS), features.astype(float).tolist(), labels.tolist())
    return spark.createDataFrame(
        list(rows), "record_id long, features array<double>, label int"
    )


def assemble_feature_vectors(df):
    nominal_attrs = [
        {"idx": idx, "num_vals": arity} for idx, arity in enumerate(ARITIES) if arity
    ]
    metadata = {
        "ml_attr": {"num_attrs": len(ARITIES), "attrs": {"nominal": nominal_attrs}}
    }
    features = array_to_vector("features").alias("features", metadata=metadata)
    return df.select("record_id", features, "label")


def predict_probabilities(forest, df) -> np.ndarray:
    scored_df = forest.transform(assemble_feature_vectors(df))
    rows = tuples_of(
        scored_df.select("record_id", vector_to_array("probability").alias("chances"))
    )
    return np.array([probabilities for _, probabilities in rows])


def test_tree_matches_spark_ml_without_bootstrap(examples):
    estimator = RandomForestClassifier(
        numTrees=1, bootstrap=False, maxDepth=4, maxBins=300
    )
    actual = fit_forest(examples, estimator, ARITIES, 4)
    expected = estimator.fit(assemble_feature_vectors(examples))
    assert actual.totalNumNodes == expected.totalNumNodes
    assert actual.featureImportances.numNonzeros() == len(ARITIES)
    assert np.allclose(
        actual.featureImportances.toArray(), expected.featureImportances.toArray()
    )
    assert np.allclose(
        predict_probabilities(actual, examples),
        predict_probabilities(expected, examples),
    )


@pytest.mark.parametrize("place, cut", [(0, 1.5), (1, 149.5)])
def test_split_thresholds_are_computed_per_feature(spark, place, cut):
    """The first feature has fewer distinct values than maxBins, and the second has more."""
    features = array(col("id") % 3, col("id") + 100).cast("array<double>")
    df = spark.range(100).select(
        col("id").alias("record_id"), features.alias("features")
    )
    labelled_df = df.withColumn("label", (get("features", place) > cut).cast("int"))
    estimator = RandomForestClassifier(
        numTrees=1, bootstrap=False, maxDepth=1, maxBins=4
    )
    forest = fit_forest(labelled_df, estimator, [None, None], 2)
    assert f"If (feature {place} <= {cut})" in forest.toDebugString


def test_forest_is_independent_of_partitioning_and_memory_limit(examples):
    """The continuous feature has more values than bins; maxMemoryInMB=0 fits one node per pass."""
    estimator = RandomForestClassifier(numTrees=2, maxDepth=2, maxBins=20, seed=1)
    baseline = fit_forest(examples.coalesce(1), estimator, ARITIES, 4)
    repartitioned = fit_forest(
        examples.repartition(3), estimator.setMaxMemoryInMB(0), ARITIES, 4
    )
    assert np.array_equal(
        predict_probabilities(baseline, examples),
        predict_probabilities(repartitioned, examples),
    )
    first_tree, second_tree = (tree.toDebugString for tree in baseline.trees)
    assert first_tree != second_tree


@pytest.mark.parametrize("seed", [1, -(2**40)])
def test_bootstrap_weights_match_spark_hashing_per_record_and_tree(
    spark, examples, seed
):
    uniforms = [
        hash_to_uniform(xxhash64("record_id", lit(tree)), seed) for tree in range(5)
    ]
    hashes, *uniforms = map(
        np.array, zip(*examples.select(xxhash64("record_id"), *uniforms).collect())
    )
    weights = draw_bootstrap_weights(hashes, len(uniforms), hash_seed(spark, seed))
    assert np.array_equal(weights, np.searchsorted(POISSON_CDF, uniforms))
