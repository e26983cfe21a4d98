"""Import a classifier that an earlier deployment saved as separate Spark ML stages.

Requires one bucketizer, one string indexer per categorical feature, one vector assembler and one
random forest, with column names matching the keys of the training export. The stages can be read
from Spark ML model directories or from two archive tables.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import Bucketizer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object, inline, posexplode

from flightmill.ml.classifier import DelayClassifier
from flightmill.ml.encoding import CATEGORIES, IndexEncoder
from flightmill.operators.ranking import last_per_key, with_positions
from flightmill.session import run_concurrently
from flightmill.sources.files import Folder
from flightmill.sources.schemas import TRAINING_LINE
from flightmill.sources.scratch import materialize, create_scratch_folder

_STAGE_TYPES = {
    stage_type.__name__: stage_type
    for stage_type in (
        Bucketizer,
        StringIndexerModel,
        VectorAssembler,
        RandomForestClassificationModel,
    )
}
_INPUT_COLUMN_MAP = {
    "Route": "route",
    **{key: field.name for key, field in TRAINING_LINE.items()},
}

# Converts an archived tree node to the Spark 2 model format, which later versions can still read.
_NODE_DATA = """named_struct(
    'id', node_no, 'prediction', prediction, 'impurity', impurity, 'impurityStats', class_counts,
    'gain', gain, 'leftChild', left_child, 'rightChild', right_child,
    'split', named_struct('featureIndex', feature_index, 'leftCategoriesOrThreshold', split_values,
        'numCategories', num_categories)
) AS nodeData"""


class UnusableStages(ValueError):
    """Raised when the saved stages do not form a valid delay classifier."""


def read_saved_stages(spark: SparkSession, path: str) -> DelayClassifier:
    """Load the stages in the subfolders of ``path`` as a classifier with identical predictions."""
    stages = _load_stages(spark, path)
    indexers = stages[StringIndexerModel]
    labels = [(indexer.getInputCol(), indexer.labelsArray[0]) for indexer in indexers]
    return _build_classifier(
        splits=_get_single_stage(stages, Bucketizer).getSplits(),
        inputs=_get_single_stage(stages, VectorAssembler).getInputCols(),
        indexed={indexer.getOutputCol(): indexer.getInputCol() for indexer in indexers},
        labels=spark.createDataFrame(labels, "input string, labels array<string>"),
        forest=_get_single_stage(stages, RandomForestClassificationModel),
    )


def read_archived_stages(stages: DataFrame, trees: DataFrame) -> DelayClassifier:
    """Build a classifier from ``stages(stage_id, stage_name, metadata, labels)`` and ``trees``.

    If a stage was saved more than once, the version with the highest ID is used.
    """
    latest_stages = materialize(last_per_key(stages, ["stage_name"], ["stage_id"]))
    metadata_by_type = defaultdict(list)
    for (metadata_json,) in latest_stages.select("metadata").collect():
        metadata_by_type[_get_stage_type(metadata_json)].append(
            json.loads(metadata_json)
        )
    indexer_params = [
        indexer["paramMap"] for indexer in metadata_by_type[StringIndexerModel]
    ]
    return _build_classifier(
        splits=map(
            float, _get_single_stage(metadata_by_type, Bucketizer)["paramMap"]["splits"]
        ),
        inputs=_get_single_stage(metadata_by_type, VectorAssembler)["paramMap"][
            "inputCols"
        ],
        indexed={params["outputCol"]: params["inputCol"] for params in indexer_params},
        labels=latest_stages.withColumn(
            "input", get_json_object("metadata", "$.paramMap.inputCol")
        ),
        forest=_restore_forest(
            _get_single_stage(metadata_by_type, RandomForestClassificationModel), trees
        ),
    )


def _build_classifier(
    splits: Iterable[float],
    inputs: Sequence[str],
    indexed: Mapping[str, str],
    labels: DataFrame,
    forest: RandomForestClassificationModel,
) -> DelayClassifier:
    """Validate that the stages are compatible and combine them into a classifier.

    ``indexed`` maps each indexer's output column to its input column. ``labels`` has a row for
    each of these input columns, keyed by ``input``.
    """
    feature_names = [
        _INPUT_COLUMN_MAP.get(indexed.get(column, column)) for column in inputs
    ]
    for column, name in zip(inputs, feature_names):
        if name is None or (name in CATEGORIES) != (column in indexed):
            raise UnusableStages(
                f"no saved stage explains the assembler's input {column}"
            )
    bucket_edges = [edge for edge in splits if math.isfinite(edge)]
    if (
        forest.numFeatures != len(feature_names)
        or forest.numClasses > len(bucket_edges) + 1
    ):
        raise UnusableStages(
            "the forest was not trained with this assembler and bucketizer"
        )
    exploded_labels = labels.select("input", posexplode("labels")).replace(
        _INPUT_COLUMN_MAP, subset="input"
    )
    indexes = exploded_labels.selectExpr(
        "input AS feature",
        "col AS label",
        "bigint(NULL) AS frequency",
        "pos AS label_index",
    )
    return DelayClassifier(
        forest, IndexEncoder(materialize(indexes)), feature_names, bucket_edges
    )


def _restore_forest(
    metadata: dict, trees: DataFrame
) -> RandomForestClassificationModel:
    """Write ``trees(tree_id, metadata, nodes)`` in Spark ML's model format and load the forest."""
    indexed_trees = materialize(with_positions(trees, [], ["tree_id"]))
    if indexed_trees.count() != metadata["numTrees"]:
        raise UnusableStages(f"the forest needs {metadata['numTrees']} trees")
    folder = Folder(
        trees.sparkSession, create_scratch_folder(trees.sparkSession, "forest")
    )
    folder.write_text("metadata/part-00000", json.dumps(metadata))
    tree_id_expr = "int(position) AS treeID"
    tree_metadata = indexed_trees.selectExpr(
        tree_id_expr, "metadata", "1.0D AS weights"
    )
    tree_metadata.write.parquet(f"{folder.path}/treesMetadata")
    nodes = indexed_trees.select("position", inline("nodes")).selectExpr(
        tree_id_expr, _NODE_DATA
    )
    nodes.write.parquet(f"{folder.path}/data")
    return RandomForestClassificationModel.load(folder.path)


def _load_stages(spark: SparkSession, path: str) -> dict[type, list]:
    folder, loaders = Folder(spark, path), []
    for name in folder.names():
        for filename in folder.names(f"{name}/metadata"):
            if filename.startswith("part-"):
                if stage_type := _get_stage_type(
                    folder.read_text(f"{name}/metadata/{filename}")
                ):
                    loaders.append(partial(stage_type.load, f"{folder.path}/{name}"))
    stages = defaultdict(list)
    for stage in run_concurrently(spark, loaders):
        stages[type(stage)].append(stage)
    return stages


def _get_stage_type(metadata_json: str) -> type | None:
    return _STAGE_TYPES.get(json.loads(metadata_json)["class"].rpartition(".")[2])


def _get_single_stage(stages: dict[type, list], stage_type: type):
    if len(stages[stage_type]) != 1:
        raise UnusableStages(
            f"expected one saved {stage_type.__name__}, found {len(stages[stage_type])}"
        )
    return stages[stage_type][0]
