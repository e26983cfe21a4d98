"""Train a random forest with Spark ML and compile it to a single SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import aggregate, array, col, expr, lit

from flightmill.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class SqlForest:
    """Trees as SQL over the feature columns, each returning its leaf's class 1 probability."""

    trees: tuple[str, ...]

    def probability(self) -> Column:
        """Return the probability of class 1, averaged over all trees."""
        tree_probs = array(*map(expr, self.trees))
        return aggregate(tree_probs, lit(0.0), lambda acc, prob: acc + prob) / len(
            self.trees
        )


def train_forest(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> SqlForest:
    """Fit a random forest on numeric ``feature_cols`` and a boolean ``label_col``."""
    spark = examples.sparkSession
    train_df = examples.select(
        *feature_cols, col(label_col).cast("double").alias("label")
    )
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    ).fit(assembled_df)
    # Saving the model is the only public way to access its nodes and their class counts.
    model_path = f"{create_scratch_folder(spark, 'forest')}/model"
    model.save(model_path)
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node["treeID"], node["id"]): node for node in node_rows}

    def node_to_sql(node: Row) -> str:
        if node["leftChild"] < 0:
            class_counts = node["impurityStats"]
            return f"{sum(class_counts[1:]) / (sum(class_counts) or 1)!r}D"
        left, right = (
            nodes[node["treeID"], node[side]] for side in ("leftChild", "rightChild")
        )
        feature = feature_cols[node["split"]["featureIndex"]]
        (threshold,) = node["split"]["leftCategoriesOrThreshold"]
        return f"if({feature} <= {threshold!r}D, {node_to_sql(left)}, {node_to_sql(right)})"

    return SqlForest(
        tuple(node_to_sql(nodes[tree_id, 0]) for tree_id in range(num_trees))
    )
