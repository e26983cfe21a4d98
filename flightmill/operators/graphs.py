"""Iterative graph algorithms. Each iteration is materialized, so it survives executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
)

from flightmill.operators.joins import broadcast_if_small
from flightmill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``edges(node, other)`` with its component's smallest node.

    Returns ``(node, component)``. Each iteration points every component at its smallest neighbour,
    resolves the pointers to their roots, and contracts the edges. The number of components at
    least halves every two iterations, so even long chains converge quickly.
    """
    edges = materialize(_canonicalize_edges(edges))
    labels = edges.select(explode(array("node", "other")).alias("node")).distinct()
    labels = labels.withColumn("component", col("node"))
    while not edges.isEmpty():
        roots = _find_roots(edges.groupBy("node").agg(F.min("other").alias("root")))
        labels = materialize(_map_to_root(labels, "component", roots))
        edges = materialize(
            _canonicalize_edges(
                _map_to_root(_map_to_root(edges, "node", roots), "other", roots)
            )
        )
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge towards its smaller endpoint, and deduplicate."""
    endpoints = [
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    ]
    return edges.where(col("node") != col("other")).select(*endpoints).distinct()


def _map_to_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    joined_df = df.join(
        roots.select("node", "root").toDF(node_col, "_next"), node_col, "left"
    )
    return joined_df.withColumn(node_col, coalesce("_next", node_col)).select(
        *df.columns
    )


def _find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve ``(node, root)`` pointers by pointer jumping, doubling the stride each iteration."""
    while True:
        next_pointers = materialize(
            _map_to_root(pointers.withColumn("_was", col("root")), "root", pointers)
        )
        pointers = next_pointers.drop("_was")
        if next_pointers.where(col("root") != col("_was")).isEmpty():
            return pointers


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path length and minimum hop count for every reachable pair of nodes.

    ``edges(source, target, length)`` must be materialized and have one positive length per directed
    pair. Returns ``(source, target, length, hops)``. Iteration n adds one edge only to the paths
    improved in iteration n - 1, so the iteration in which a pair first appears is its minimum hop
    count.
    """
    outgoing_edges = broadcast_if_small(edges.toDF("target", "_next", "_step"))
    paths = edges.withColumns({"hops": lit(1), "improved": lit(True)})
    hops = 1
    while not paths.where("improved").isEmpty():
        hops += 1
        extended_paths = (
            paths.where("improved")
            .join(outgoing_edges, "target")
            .where(col("source") != col("_next"))
            .select(
                "source",
                col("_next").alias("target"),
                (col("length") + col("_step")).alias("length"),
                lit(hops).alias("hops"),
            )
        )
        previous_length = F.min(when(col("hops") < hops, col("length")))
        paths = materialize(
            extended_paths.unionByName(paths.drop("improved"))
            .groupBy("source", "target")
            .agg(
                F.min("length").alias("length"),
                F.min("hops").alias("hops"),
                (~F.min("length").eqNullSafe(previous_length)).alias("improved"),
            )
        )
    return paths.drop("improved")
