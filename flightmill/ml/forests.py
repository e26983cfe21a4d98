"""Random forest training for large datasets, using class histograms aggregated level by level.

The algorithm follows Spark ML's: Poisson bagging, a random feature subset per node, Gini gain,
exhaustive subset splits for low-cardinality categorical features, and impurity-ordered splits for
high-cardinality ones. However, Spark ML tests each row against every subset (127 for day of week).
Here a row only updates its own value's bin, and subset counts are derived once per node.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, posexplode, shiftleft, xxhash64

from flightmill.ml.bagging import draw_bootstrap_weights, hash_seed
from flightmill.operators.ranking import running_totals
from flightmill.sources.files import Folder
from flightmill.sources.package import ship_package
from flightmill.sources.scratch import materialize, create_scratch_folder

_BLOCK_ROWS = 100_000
_COUNT_DTYPE = np.dtype("<u4")
_SPLIT_SCHEMA = (
    "node long, gain double, place int, goes_left binary, counts array<array<long>>"
)
_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


@dataclass(frozen=True)
class _Binning:
    """Number of bins per feature. Numeric features have ``thresholds``; the rest are categorical."""

    bins: Sequence[int]
    thresholds: Mapping[int, np.ndarray]
    max_bins: int
    classes: int

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(max(self.bins))

    def has_few_values(self, feature: int) -> bool:
        """Return whether a feature is categorical and all its subset splits fit, at two bins each."""
        return (
            feature not in self.thresholds
            and 2 ** self.bins[feature] - 2 <= self.max_bins
        )


@dataclass(eq=False)
class _Node:
    """Tree node. ``path`` is 1 at the root and appends a bit per level: 0 for left, 1 for right."""

    tree: int
    path: int = 1
    counts: np.ndarray | None = None
    tried: Sequence[int] = ()
    gain: float = -1.0
    place: int = -1
    goes_left: np.ndarray | None = None
    children: Sequence[_Node] = ()

    @property
    def depth(self) -> int:
        return self.path.bit_length() - 1

    def numbered(self) -> dict[_Node, int]:
        """Map each node in this subtree to a breadth-first id, so siblings get consecutive ids."""
        nodes = [self]
        for node in nodes:
            nodes.extend(node.children)
        return {node: node_id for node_id, node in enumerate(nodes)}

    def prune(self) -> None:
        """Recursively collapse splits whose children are leaves predicting the same class."""
        for child in self.children:
            child.prune()
        predictions = {child.counts.argmax() for child in self.children}
        if len(predictions) == 1 and not any(child.children for child in self.children):
            self.gain, self.children = -1.0, ()


class _TreeHistogramBuilder:
    """Routes rows through one tree and counts them by bin and class for leaves in ``node_ids``."""

    def __init__(self, root: _Node, node_ids: Mapping[_Node, int], binning: _Binning):
        self.tree = root.tree
        self.size = 0
        self.spans = {}
        self._root = root
        self._starts = {}
        self._on_the_way = set()
        for leaf in (node for node in root.numbered() if node in node_ids):
            *starts, end = np.cumsum(
                [self.size, *(binning.bins[feature] for feature in leaf.tried)]
            )
            self._starts[leaf.path] = dict(zip(leaf.tried, starts))
            self._on_the_way.update(leaf.path >> shift for shift in range(leaf.depth))
            self.spans[node_ids[leaf]], self.size = slice(self.size, end), end

    def add(
        self,
        counts: np.ndarray,
        bins: np.ndarray,
        flat_indices: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Accumulate a block's rows into ``counts`` using this tree's bootstrap weights.

        ``flat_indices`` holds the flattened (bin, class) index for each feature and row.
        """
        stack = [(self._root, np.flatnonzero(weights > 0))]
        while stack:
            node, rows = stack.pop()
            if node.children:
                left_mask = node.goes_left.take(bins[node.place].take(rows))
                for child, mask in zip(node.children, (left_mask, ~left_mask)):
                    if child.path in self._on_the_way:
                        stack.append((child, rows.compress(mask)))
            else:
                row_weights = weights.take(rows).astype(counts.dtype)
                for feature, start in self._starts[node.path].items():
                    np.add.at(
                        counts[start:].ravel(),
                        flat_indices[feature].take(rows),
                        row_weights,
                    )


def fit_forest(
    examples: DataFrame,
    estimator: RandomForestClassifier,
    arities: Sequence[int | None],
    num_classes: int,
) -> RandomForestClassificationModel:
    """Fit a random forest on all ``examples(record_id, features, label)`` using Gini impurity.

    ``arities`` holds the cardinality of each categorical feature, and None for numeric features.
    The estimator supplies the tree count, depth, bins, bootstrap flag, histogram memory and seed.
    Sampling is based on hashes of ``record_id``, so the result is independent of partitioning.
    """
    ship_package(examples.sparkSession)
    binning = _compute_binning(examples, arities, estimator.getMaxBins(), num_classes)
    roots = [_Node(tree) for tree in range(estimator.getNumTrees())]
    features_per_node = (
        math.ceil(math.sqrt(len(arities))) if len(roots) > 1 else len(arities)
    )
    node_bytes = (
        sum(sorted(binning.bins)[-features_per_node:])
        * num_classes
        * _COUNT_DTYPE.itemsize
    )
    nodes_per_pass = max((estimator.getMaxMemoryInMB() << 20) // node_bytes, 1)
    blocks = _blocks(examples, estimator, binning).persist()
    queue = list(roots)
    try:
        while queue:
            active_nodes, queue = queue[:nodes_per_pass], queue[nodes_per_pass:]
            for node in active_nodes:
                rng = np.random.default_rng(
                    [estimator.getSeed() % 2**64, node.tree, node.path]
                )
                node.tried = sorted(
                    rng.permutation(len(arities))[:features_per_node].tolist()
                )
            for split in _find_best_splits(blocks, roots, active_nodes, binning):
                queue += _split_node(
                    active_nodes[split["node"]], split, estimator.getMaxDepth()
                )
    finally:
        blocks.unpersist()
    for root in roots:
        root.prune()
    return _build_spark_model(examples.sparkSession, roots, estimator, binning)


def _compute_binning(
    examples: DataFrame, arities: Sequence[int | None], max_bins: int, num_classes: int
) -> _Binning:
    """Compute each feature's bins, counting all numeric values in one pass over the examples."""
    numeric_features = [
        feature for feature, arity in enumerate(arities) if arity is None
    ]
    numeric_array = F.array(*[get("features", feature) for feature in numeric_features])
    values = examples.select(posexplode(numeric_array).alias("slot", "value"))
    value_counts = materialize(values.groupBy("slot", "value").count())
    thresholds = {
        feature: _compute_thresholds(
            value_counts.where(col("slot") == slot).drop("slot"), max_bins
        )
        for slot, feature in enumerate(numeric_features)
    }
    bins = [
        arity or len(thresholds[feature]) + 1 for feature, arity in enumerate(arities)
    ]
    return _Binning(bins, thresholds, max_bins, num_classes)


def _compute_thresholds(value_counts: DataFrame, max_bins: int) -> np.ndarray:
    """Return thresholds between distinct values, or at quantiles if they outnumber ``max_bins``."""
    ranges = [
        (value, value) for (value,) in value_counts.select("value").take(max_bins + 1)
    ]
    if len(ranges) > max_bins:
        quantile = floor((col("before") + col("count") / 2) * max_bins / col("total"))
        cumulative = running_totals(value_counts, [], ["value"], "count")
        ranges = (
            cumulative.groupBy(quantile).agg(F.min("value"), F.max("value")).collect()
        )
    return np.array(
        [lower[-1] / 2 + upper[-2] / 2 for lower, upper in pairwise(sorted(ranges))]
    )


def _blocks(
    examples: DataFrame, estimator: RandomForestClassifier, binning: _Binning
) -> DataFrame:
    """Pack each block of examples into one row of bins, labels and per-tree bootstrap weights."""
    num_trees = estimator.getNumTrees()
    bootstrap = estimator.getBootstrap()
    seed_hash = hash_seed(examples.sparkSession, estimator.getSeed())
    numeric = list(binning.thresholds)
    categorical = [
        feature for feature in range(len(binning.bins)) if feature not in numeric
    ]
    # Transfer to Python has a per-column cost, so bit-pack categorical features into 64-bit words.
    per_word = 8 // binning.dtype.itemsize
    bit_width = 8 * binning.dtype.itemsize
    feature_groups = [
        categorical[start : start + per_word]
        for start in range(0, len(categorical), per_word)
    ]

    def pack_word(features: Sequence[int]) -> Column:
        values = [get("features", feature).cast("long") for feature in features]
        shifted = [
            shiftleft(value, bit_width * slot) for slot, value in enumerate(values)
        ]
        return reduce(lambda acc, x: acc.bitwiseOR(x), shifted)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            labels, id_hashes, *inputs = (column.to_numpy() for column in batch.columns)
            bins = np.empty((len(binning.bins), len(batch)), binning.dtype)
            for feature, values in zip(numeric, inputs):
                bins[feature] = np.searchsorted(binning.thresholds[feature], values)
            for features, words in zip(feature_groups, inputs[len(numeric) :]):
                bins[features] = (
                    words.view(binning.dtype).reshape(len(batch), -1).T[: len(features)]
                )
            weights = draw_bootstrap_weights(id_hashes, num_trees, seed_hash)
            arrays = bins, labels, weights if bootstrap else np.ones_like(weights)
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], ["bins", "labels", "draws"]
            )

    columns = [col("label").cast("byte"), xxhash64("record_id")]
    columns += [
        *(get("features", feature) for feature in numeric),
        *map(pack_word, feature_groups),
    ]
    rows = examples.select(
        *[column.alias(f"_{idx}") for idx, column in enumerate(columns)]
    )
    return rows.mapInArrow(pack_blocks, "bins binary, labels binary, draws binary")


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine small batches into blocks so that even deep nodes process many rows at once."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= _BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _find_best_splits(
    blocks: DataFrame,
    roots: Sequence[_Node],
    active_nodes: Sequence[_Node],
    binning: _Binning,
) -> list[Mapping]:
    """Find each active node's best split in one pass, merging per-partition histograms by node."""
    node_ids = {node: node_id for node_id, node in enumerate(active_nodes)}
    trees = {node.tree for node in active_nodes}
    counters = [_TreeHistogramBuilder(roots[tree], node_ids, binning) for tree in trees]
    histograms = blocks.mapInArrow(
        partial(_build_histograms, counters, binning), "node long, counts binary"
    )
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    select_splits = partial(
        _select_splits, [node.tried for node in active_nodes], binning
    )
    return (
        histograms.repartition(min(parallelism, len(active_nodes)), "node")
        .mapInArrow(select_splits, _SPLIT_SCHEMA)
        .collect()
    )


def _build_histograms(
    counters: Sequence[_TreeHistogramBuilder],
    binning: _Binning,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    histograms = [
        np.zeros((counter.size, binning.classes), _COUNT_DTYPE) for counter in counters
    ]
    for block in (block for batch in batches for block in batch.to_pylist()):
        labels = np.frombuffer(block["labels"], np.int8)
        bins = np.frombuffer(block["bins"], binning.dtype).reshape(-1, len(labels))
        flat_indices = bins.astype(np.int32) * binning.classes + labels
        weights = np.frombuffer(block["draws"], np.uint8).reshape(-1, len(labels))
        for counter, counts in zip(counters, histograms):
            counter.add(counts, bins, flat_indices, weights[counter.tree])
    for counter, counts in zip(counters, histograms):
        serialized = [counts[span].tobytes() for span in counter.spans.values()]
        yield pa.record_batch([list(counter.spans), serialized], ["node", "counts"])


def _select_splits(
    tried: Sequence[Sequence[int]], binning: _Binning, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    histograms = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        counts = np.frombuffer(row["counts"], _COUNT_DTYPE).reshape(-1, binning.classes)
        histograms[row["node"]] = histograms.get(row["node"], 0) + counts.astype(
            np.int64
        )
    splits = [
        {"node": node_id, **_find_best_split(counts, tried[node_id], binning)}
        for node_id, counts in histograms.items()
    ]
    if splits:
        yield pa.RecordBatch.from_pylist(splits)


def _find_best_split(
    counts: np.ndarray, tried: Sequence[int], binning: _Binning
) -> dict:
    """Return the first split with the highest gain. If no gain is positive, all rows go left."""
    histograms = np.split(
        counts, np.cumsum([binning.bins[feature] for feature in tried[:-1]])
    )
    total = histograms[0].sum(axis=0)
    best_gain = 0.0
    best_feature = -1
    goes_left = np.ones(0, bool)
    best_left_counts = total
    for feature, histogram in zip(tried, histograms):
        bin_order = np.arange(len(histogram))
        subsets = None
        if binning.has_few_values(feature):
            subsets = np.arange(1, 2 ** (len(bin_order) - 1))[:, None] >> bin_order & 1
            left_counts = subsets @ histogram
        else:
            if feature not in binning.thresholds:
                impurities = np.where(
                    histogram.any(axis=1), _gini_impurity(histogram), np.inf
                )
                bin_order = np.argsort(impurities, kind="stable")
            left_counts = histogram[bin_order[:-1]].cumsum(axis=0)
        impurity_decreases = [
            side.sum(axis=1) * (_gini_impurity(total) - _gini_impurity(side))
            for side in (left_counts, total - left_counts)
        ]
        gains = sum(impurity_decreases) / max(total.sum(), 1)
        if gains.max(initial=0) > best_gain:
            best_idx = gains.argmax()
            best_gain = gains[best_idx]
            best_feature = feature
            best_left_counts = left_counts[best_idx]
            goes_left = (
                np.argsort(bin_order) <= best_idx
                if subsets is None
                else subsets[best_idx] == 1
            )
    return {
        "gain": best_gain,
        "place": np.int32(best_feature),
        "goes_left": goes_left.tobytes(),
        "counts": [best_left_counts.tolist(), (total - best_left_counts).tolist()],
    }


def _gini_impurity(counts: np.ndarray) -> np.ndarray:
    proportions = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    return 1 - (proportions * proportions).sum(axis=-1)


def _split_node(node: _Node, split: Mapping, max_depth: int) -> list[_Node]:
    """Apply the split if its gain is positive, and return the children that can be split further."""
    child_counts = np.array(split["counts"])
    node.counts = child_counts.sum(axis=0)
    if split["gain"] > 0 and node.depth < max_depth:
        node.gain, node.place = split["gain"], split["place"]
        node.goes_left = np.frombuffer(split["goes_left"], bool)
        node.children = [
            _Node(node.tree, 2 * node.path + branch, child_counts[branch])
            for branch in (0, 1)
        ]
    return [
        child
        for child in node.children
        if child.depth < max_depth and _gini_impurity(child.counts) > 0
    ]


def _build_spark_model(
    spark: SparkSession,
    roots: Sequence[_Node],
    estimator: RandomForestClassifier,
    binning: _Binning,
) -> RandomForestClassificationModel:
    """Write the trees in Spark ML's persistence format and load them back as a model."""
    forest_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def build_metadata(model_type: str, params: Mapping, **extra: int) -> str:
        header = {"uid": estimator.uid, "timestamp": 0, "sparkVersion": spark.version}
        header["class"] = (
            f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        )
        return json.dumps(
            {**header, "paramMap": params, "defaultParamMap": {}, **extra}
        )

    folder = Folder(spark, create_scratch_folder(spark, "forest"))
    shape = dict(
        numFeatures=len(binning.bins), numClasses=binning.classes, numTrees=len(roots)
    )
    folder.write_text(
        "metadata/part-00000", build_metadata("RandomForest", forest_params, **shape)
    )
    tree_params = {
        name: forest_params[name]
        for name in ("impurity", "maxBins", "maxDepth", "seed")
    }
    trees = [
        (root.tree, build_metadata("DecisionTree", tree_params), 1.0) for root in roots
    ]
    nodes = [
        (root.tree, node) for root in roots for node in _serialize_nodes(root, binning)
    ]
    for name, rows, schema in [
        ("treesMetadata", trees, "treeID int, metadata string, weights double"),
        ("data", nodes, _SAVED_NODE_SCHEMA),
    ]:
        df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
        df.write.parquet(f"{folder.path}/{name}")
    return RandomForestClassificationModel.load(folder.path)


def _serialize_nodes(root: _Node, binning: _Binning) -> Iterator[tuple]:
    node_ids = root.numbered()
    for node, node_id in node_ids.items():
        if not node.children:
            split = -1, [], -1
        elif node.place in binning.thresholds:
            threshold = binning.thresholds[node.place][node.goes_left.sum() - 1]
            split = node.place, [float(threshold)], -1
        else:
            left_categories = np.flatnonzero(node.goes_left).astype(float).tolist()
            split = node.place, left_categories, binning.bins[node.place]
        counts = node.counts.astype(float)
        stats = (
            float(counts.argmax()),
            float(_gini_impurity(counts)),
            counts.tolist(),
            int(counts.sum()),
        )
        child_ids = [node_ids[child] for child in node.children] or [-1, -1]
        yield node_id, *stats, node.gain, *child_ids, split
