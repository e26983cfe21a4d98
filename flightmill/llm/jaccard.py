"""An exact Jaccard self-join on word shingles, using prefix filtering on token combinations.

1. Corpus-wide shingle statistics prune documents that share too few shingles with the rest of the
   corpus to have a match. This removes most documents.
2. The rest are deduplicated by shingle set. Each distinct set is a *node*, keyed by its minimum id.
3. Shingle frequencies are counted across nodes, and each node is indexed by its prefix signatures.
4. Nodes that share a signature are verified on their full sets.

Near-duplicates produce large signature buckets, so their candidate pairs are never materialized.
Each bucket has a central member, its *pivot*, and buckets with the same pivot are verified together
in blocks. To find connected components, a large bucket's members are first compared only with the
pivot, which connects most of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    posexplode,
    struct,
    when,
)

from flightmill.llm import arrays, overlaps, prefixes, tasks
from flightmill.llm.shingles import compute_shingle_stats, build_shingle_sets
from flightmill.operators.graphs import connected_components
from flightmill.operators.joins import broadcast_if_small
from flightmill.operators.ranking import first_per_key
from flightmill.sources.scratch import (
    Materializer,
    materialize_as_parquet,
    working_tables,
)

_INDEX_COLUMNS = ["signature", "node", "size", "room", "component"]
_IS_PIVOT = "(node, size, room) = (pivot.node, pivot.size, pivot.room)"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. Documents match if their Jaccard similarity reaches ``percent``.

    Shingles whose node frequency exceeds the first of the ``class_limits`` are indexed in pairs,
    and those above the second in triples. These limits do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = (16, 1024)

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or not self.class_limits
        ):
            raise ValueError(f"impossible settings: {self}")


def near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, labelling components by minimum id.

    Null or blank texts have no shingles and never match, even each other. Rows with a null id never
    match and get a null component. Rows with a duplicate id are all kept and share a component.
    Other columns are ignored.
    """
    with working_tables(docs.sparkSession) as materialize:
        join = _SelfJoin(docs, settings, materialize)
        return materialize_as_parquet(
            join.members.join(join.components(), "node", "left").select(
                "doc_id",
                "n_shingles",
                coalesce("component", "node").alias("component_id"),
            )
        )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each row to its set.

    Returns ``links(class_id, other_class_id, jaccard)``, with the smaller id first, and
    ``members(doc_id, n_shingles, class_id)``. Nulls, blank texts and duplicate ids are handled as in
    ``near_duplicate_groups``. The link count is quadratic in the number of near-duplicates, so
    prefer that function when groups are sufficient.
    """
    with working_tables(docs.sparkSession) as materialize:
        join = _SelfJoin(docs, settings, materialize)
        ordered_ids = least("component", "other"), greatest("component", "other")
        links = join.all_links().select(*ordered_ids, "jaccard")
        links = links.toDF("class_id", "other_class_id", "jaccard").distinct()
        return materialize_as_parquet(links), materialize_as_parquet(
            join.members.withColumnRenamed("node", "class_id")
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the minimum id in each group, plus all rows with a null id, unchanged.

    Ties on that id are broken by the text that sorts first.
    """
    groups = (
        near_duplicate_groups(docs, settings).groupBy("doc_id", "component_id").count()
    )
    is_canonical = col("doc_id") == col("component_id")
    duplicates = materialize_as_parquet(
        groups.where(~is_canonical | (col("count") > 1))
    )
    unique_docs = tasks.exclude_ids(docs, duplicates.select("doc_id"))
    tied_ids = duplicates.where(is_canonical)
    if tied_ids.isEmpty():
        return unique_docs
    rows = docs.select("doc_id", struct("*").alias("row"))
    rows = rows.join(broadcast_if_small(tied_ids.select("doc_id")), "doc_id")
    return unique_docs.union(
        first_per_key(rows, ["doc_id"], ["row.text"]).select("row.*")
    )


class _SelfJoin:
    """Materialized tables for one join: row-to-node mapping, shingle sets and signature index."""

    def __init__(
        self, docs: DataFrame, settings: JoinSettings, materialize: Materializer
    ):
        self._settings, self._keep = settings, materialize
        docs = tasks.select_id_and_text(docs)
        shingle_stats = materialize(compute_shingle_stats(docs, settings.shingle_words))
        is_singleton = expr(
            f"rows = 1 and (size = 0 or 100 * shared < {settings.percent:d} * size)"
        )
        candidate_ids = broadcast_if_small(
            shingle_stats.where(~is_singleton).select("doc_id", "rows")
        )
        candidates = docs.join(candidate_ids, "doc_id", "left").where(
            "rows > 0 or doc_id is null"
        )
        candidates = materialize(self._with_sets(candidates))
        self._sets = materialize(
            candidates.where("size > 0 and doc_id is not null")
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("node"), first("tokens").alias("tokens"))
        )
        self._index = materialize(self._signed()).withColumn("component", col("node"))
        self._classes = candidates.join(
            self._sets.select("digest", "node"), "digest", "left"
        )
        node = when(isnotnull("doc_id"), coalesce("node", "doc_id"))
        singletons = shingle_stats.where(is_singleton).select(
            "doc_id", "size", "doc_id"
        )
        members = self._classes.select("doc_id", "size", node).union(singletons)
        self.members = members.toDF("doc_id", "n_shingles", "node")

    def all_links(self) -> DataFrame:
        """Return ``component, other, jaccard`` for all similar nodes, each as its own component."""
        entries = self._in_open_buckets(self._index, self._open_buckets(self._index))
        return overlaps.all_links(
            self._outsiders_ask(entries), self._sets, self._settings.percent
        )

    def components(self) -> DataFrame:
        """Return ``node, component`` for nodes with at least one link.

        Pivot-only passes repeat while they halve the remaining comparisons and that count exceeds
        the index size. A final pass runs all remaining comparisons, so no link is missed.
        """
        # Rows with a duplicate id connect their nodes.
        links = self._classes.where("rows > 1").select("doc_id", "node")
        entries = self._index
        max_comparisons = self._index.count()
        prev_remaining = None
        while True:
            buckets = self._open_buckets(entries)
            remaining = (
                buckets.agg(F.sum(expr("double(members - largest) * members"))).first()[
                    0
                ]
                or 0
            )
            is_last = remaining <= max_comparisons or (
                prev_remaining is not None and 2 * remaining > prev_remaining
            )
            entries = self._in_open_buckets(entries, buckets)
            prev_remaining = remaining
            neighbours = (
                self._outsiders_ask(entries) if is_last else self._pivots_ask(entries)
            )
            new_links = overlaps.spanning_links(
                neighbours, self._sets, self._settings.percent
            )
            components = connected_components(self._keep(new_links).union(links))
            if is_last:
                return components
            links = components.toDF("node", "other")
            unverified = entries.where(~expr(_IS_PIVOT))
            joined = unverified.join(broadcast_if_small(links), "node", "left")
            entries = joined.withColumn("component", coalesce("other", "node")).select(
                *_INDEX_COLUMNS
            )

    def _with_sets(self, docs: DataFrame) -> DataFrame:
        shingle_words = self._settings.shingle_words

        def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
            for batch in tasks.slice_batches(batches):
                tokens, sizes = build_shingle_sets(batch["text"], shingle_words)
                sets = arrays.split_runs(tokens, sizes)
                digests = [
                    hashlib.blake2b(token_set, digest_size=16).digest()
                    for token_set in sets
                ]
                token_lists = arrays.to_list_array(tokens.view(np.int64), sizes)
                yield batch["doc_id"], batch["rows"], sizes, digests, token_lists

        schema = "doc_id long, rows long, size long, digest binary, tokens array<long>"
        return tasks.map_batches(docs, build_sets, schema)

    def _signed(self) -> DataFrame:
        """Build the ``signature, node, size, room`` index, giving all rare tokens equal frequency."""
        percent = self._settings.percent
        limits = self._settings.class_limits
        tokens = self._sets.select(
            "digest", posexplode("tokens").alias("place", "token")
        )
        frequent_tokens = self._keep(
            tokens.groupBy("token").count().where(col("count") > limits[0])
        )
        frequent_by_set = tokens.join(
            broadcast_if_small(frequent_tokens), "token"
        ).groupBy("digest")
        frequent_by_set = frequent_by_set.agg(
            collect_list(struct("place", "count")).alias("frequent")
        )

        def build_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tasks.Columns]:
            for batch in batches:
                for chunk in arrays.slice_by_size(batch["size"].to_numpy(), 1 << 18):
                    yield _build_index_entries(batch[chunk], percent, limits)

        sets = self._sets.join(frequent_by_set, "digest", "left")
        sets = sets.select("node", "size", "tokens", "frequent.place", "frequent.count")
        return tasks.map_batches(
            sets, build_signatures, "signature long, node long, size long, room long"
        )

    def _open_buckets(self, entries: DataFrame) -> DataFrame:
        """Return the signature buckets whose members span multiple components.

        The pivot is the most central member: the one with the fewest tokens excluded by its overlap
        bound, ``room``. ``leader`` is the component with the most members in the bucket, and
        ``largest`` is that member count.
        """
        num_excluded = (col("size") - col("room")).alias("lacked")
        component_stats = entries.groupBy("signature", "component").agg(
            count("*").alias("members"),
            F.min("size").alias("least_size"),
            F.min(struct(num_excluded, "node", "size", "room", "component")).alias(
                "pivot"
            ),
        )
        buckets = component_stats.groupBy("signature").agg(
            F.sum("members").alias("members"),
            F.max("members").alias("largest"),
            F.max(struct("members", "component"))["component"].alias("leader"),
            F.min("least_size").alias("least_size"),
            F.min("pivot").alias("pivot"),
        )
        return self._keep(buckets.where("members > largest"))

    def _in_open_buckets(self, entries: DataFrame, buckets: DataFrame) -> DataFrame:
        """Join entries to their buckets, keeping those that could match the smallest member."""
        can_match = self._has_room(col("room"), col("least_size"))
        return self._keep(entries.join(buckets, "signature").where(can_match))

    def _pivots_ask(self, entries: DataFrame) -> DataFrame:
        """Plan comparisons between each pivot and the members it could match."""
        can_match = self._has_room(least("room", "pivot.room"), col("pivot.size"))
        candidates = entries.where(
            expr(_IS_PIVOT) | can_match & expr("component != pivot.component")
        )
        return self._neighbours(candidates, asks=expr(_IS_PIVOT))

    def _outsiders_ask(self, entries: DataFrame) -> DataFrame:
        """Plan comparisons of members outside a bucket's largest component with all members."""
        return self._neighbours(entries, asks=expr("component != leader"))

    def _neighbours(self, entries: DataFrame, asks: Column) -> DataFrame:
        grouped = entries.groupBy(
            col("pivot.node").alias("hub"), "node", "size", "component"
        )
        return self._keep(grouped.agg(F.max(asks).alias("asks")))

    def _has_room(self, max_overlap: Column, other_size: Column) -> Column:
        return overlaps.is_similar(
            max_overlap, col("size"), other_size, self._settings.percent
        )


def _build_index_entries(
    sets: pa.RecordBatch, percent: int, limits: tuple[int, ...]
) -> tasks.Columns:
    tokens, sizes = arrays.runs_of(sets["tokens"])
    (positions, num_frequent), (counts, _) = arrays.runs_of(
        sets["place"]
    ), arrays.runs_of(sets["count"])
    frequencies = np.zeros(len(tokens), np.int64)
    frequencies[
        np.repeat(arrays.counts_to_offsets(sizes)[:-1], num_frequent) + positions
    ] = counts
    per_set_arrays = (
        arrays.split_runs(values, sizes)
        for values in (tokens.view(np.uint64), frequencies)
    )
    keys, max_overlaps = zip(
        *(
            prefixes.compute_signatures(*args, percent, limits)
            for args in zip(*per_set_arrays)
        )
    )
    set_idx = arrays.get_parent_indices([len(set_keys) for set_keys in keys])
    signatures = np.concatenate(keys).view(np.int64)
    return (
        signatures,
        sets["node"].take(set_idx),
        sizes[set_idx],
        np.concatenate(max_overlaps),
    )
