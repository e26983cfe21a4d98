"""Verify similarity within a neighbourhood of sets in bounded blocks, without enumerating pairs.

Sets that collide in a prefix index share most of their tokens. A block of them therefore forms a
small dense matrix over its repeated tokens, and one matrix product yields all pairwise overlaps.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flightmill.functions.conditions import sum_where
from flightmill.llm import arrays, tasks
from flightmill.operators.joins import broadcast_if_small
from flightmill.sources.scratch import materialize

# Approximate token budget for each side of a block, and the minimum token cost of a set.
_TILE_TOKENS, _LEAST_TOKENS = 1 << 17, 128
_COLUMNS_AT_ONCE = 2048


def is_similar(overlap, size, other_size, percent: int):
    """Test the Jaccard threshold with integer arithmetic, on Spark columns or NumPy arrays."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def all_links(neighbours: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return ``component, other, jaccard`` for each similar pair in a hub that includes a probe.

    Probes are the nodes with ``asks`` set. Both ``neighbours(hub, node, size, component, asks)``
    and ``sets(node, size, tokens)`` must be materialized.
    """
    schema = "component long, other long, jaccard double"
    process_block = partial(_find_similar_edges, percent=percent)
    return tasks.map_groups(
        _assign_blocks(neighbours, sets), ["hub", "block"], process_block, schema
    )


def spanning_links(neighbours: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return ``node, other`` edges with the same connectivity as ``all_links``.

    Each block emits a spanning forest, so it produces fewer edges than it has sets.
    """

    def process_block(block: pa.Table) -> tasks.Columns:
        return _spanning_forest(*_find_similar_edges(block, percent)[:2])

    schema = "node long, other long"
    return tasks.map_groups(
        _assign_blocks(neighbours, sets), ["hub", "block"], process_block, schema
    )


def _assign_blocks(neighbours: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each node down one column of its hub's block grid, and each probe along one row."""
    # Sets are never split, so even a very large one needs at most one row and one column.
    cost = least(greatest("size", lit(_LEAST_TOKENS)), lit(_TILE_TOKENS // 2))
    grids = neighbours.groupBy("hub").agg(
        ceil(sum_where(cost, col("asks")) / _TILE_TOKENS).alias("height"),
        ceil(F.sum(cost) / _TILE_TOKENS).alias("width"),
        (F.min("component") < F.max("component")).alias("is_open"),
    )
    grids = broadcast_if_small(materialize(grids.where("is_open and height > 0")))
    height = col("height")
    width = col("width")
    block = col("block")
    column = pmod(xxhash64("node"), width)
    row_start = width * pmod(xxhash64("node", "hub"), height)
    column_blocks = sequence(column, height * width - 1, width)
    row_blocks = when(col("asks"), sequence(row_start, row_start + width - 1))
    return (
        neighbours.join(grids, "hub")
        .join(sets.select("node", "size", "tokens"), ["node", "size"])
        .withColumn(
            "block", explode(array_union(column_blocks, coalesce(row_blocks, array())))
        )
        .withColumn("answers", block % width == column)
        .withColumn("asks", col("asks") & (block - block % width == row_start))
        .select("hub", "block", "component", "asks", "answers", "tokens")
    )


def _find_similar_edges(block: pa.Table, percent: int) -> tasks.Columns:
    tokens, sizes = arrays.runs_of(block["tokens"])
    sizes = sizes.astype(np.int64)
    components = block["component"].to_numpy()
    probes, candidates = (
        np.flatnonzero(block[role].to_numpy()) for role in ("asks", "answers")
    )
    overlaps = _count_overlaps(tokens, sizes, probes, candidates)
    similar_mask = is_similar(overlaps, sizes[probes, None], sizes[candidates], percent)
    rows, columns = np.nonzero(
        similar_mask & (components[probes, None] != components[candidates])
    )
    src = probes[rows]
    dst = candidates[columns]
    overlap = overlaps[rows, columns]
    return (
        components[src],
        components[dst],
        overlap / (sizes[src] + sizes[dst] - overlap),
    )


def _count_overlaps(
    tokens: np.ndarray, sizes: np.ndarray, probes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Count the tokens that each probe set shares with each candidate set other than itself."""
    order = np.argsort(tokens)
    frequencies = np.diff(arrays.find_run_starts(tokens[order]), append=len(tokens))
    set_indices = arrays.get_parent_indices(sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    batch_ids, columns = np.divmod(
        arrays.get_parent_indices(frequencies[frequencies > 1]), _COLUMNS_AT_ONCE
    )
    overlaps = np.zeros((len(probes), len(candidates)), np.int64)
    for start, end in pairwise([*arrays.find_run_starts(batch_ids), len(batch_ids)]):
        incidence = np.zeros((len(sizes), columns[end - 1] + 1), np.float32)
        incidence[set_indices[start:end], columns[start:end]] = 1
        overlaps += (incidence[probes] @ incidence[candidates].T).astype(np.int64)
    return overlaps


def _spanning_forest(
    one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots, where a root is its component's smallest ID."""
    node_ids, endpoints = np.unique([one, other], return_inverse=True)
    roots = np.arange(len(node_ids))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = roots < np.arange(len(node_ids))
    return node_ids[is_non_root], node_ids[roots[is_non_root]]
