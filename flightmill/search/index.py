"""A persisted inverted index that serves a single search without scanning all documents."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from flightmill.functions.conditions import sum_where
from flightmill.operators.joins import broadcast_if_small
from flightmill.operators.paging import get_page
from flightmill.search.corpus import Corpus
from flightmill.search.relevance import (
    build_sort_keys,
    token_score,
    compute_vocabulary_weights,
)
from flightmill.session import default_settings
from flightmill.sources.scratch import materialize
from flightmill.sources.store import Store, Table

_HASH_COLUMN = "token_hash"
# Maximum field values whose postings one task sorts. Each posting takes about 130 bytes in the sort.
_VALUES_PER_SORT = 1_000_000


def build_postings(documents: DataFrame, corpus: Corpus) -> DataFrame:
    """Return ``frequency`` and ``field_length`` for each document, field and distinct token."""
    field_structs = [
        struct(lit(name).alias("field"), corpus.tokens(name, col(name)).alias("tokens"))
        for name in corpus.fields
    ]
    # Sorting groups a token's repeats into one run, e.g. 'air air', whose length gives the frequency.
    run, field_length = col("run"), size("tokens")
    sorted_text = array_join(sort_array("tokens"), " ")
    runs = regexp_extract_all(sorted_text, lit(r"(\S++)(?: \1(?!\S))*+"), 0)
    return (
        documents.select(corpus.document_id, inline(array(*field_structs)))
        .withColumn(
            "run", explode(when(field_length > 1, runs).otherwise(col("tokens")))
        )
        .withColumn(
            "token", when(field_length > 1, substring_index(run, " ", 1)).otherwise(run)
        )
        .withColumn(
            "frequency",
            (
                _byte_length_with_separator(run)
                / _byte_length_with_separator(col("token"))
            ).cast("int"),
        )
        .withColumn("field_length", field_length)
        .drop("tokens", "run")
    )


class SearchIndex:
    """An inverted index whose documents, postings and token counts are published atomically.

    Postings stay in their document's partition, where they are sorted by token hash. This avoids
    shuffling them, however frequent a token is, and lets a search skip most of each file.
    """

    def __init__(self, spark: SparkSession, location: str, corpus: Corpus):
        self.store = Store(spark, location)
        self.corpus = corpus
        self._entry = [corpus.document_id, "field", "token"]

    def rebuild(self, documents: DataFrame) -> SearchIndex:
        """Rebuild the index from scratch, generating document ids if the id column is missing.

        Spark sizes tasks by compressed bytes, but sorting postings takes many times that space.
        Documents are therefore written with a row limit per file and read with one task per file.
        """
        spark = self.store.spark
        id_column = self.corpus.document_id
        if id_column not in documents.columns:
            documents = documents.withColumn(id_column, monotonically_increasing_id())
        records_per_file = _VALUES_PER_SORT // len(self.corpus.fields)
        with self.store.publishing() as draft:
            with default_settings(
                spark, {"spark.sql.files.maxRecordsPerFile": str(records_per_file)}
            ):
                draft.write(documents=Table(documents, key=[id_column]))
            # Generated ids are nondeterministic until written, so read them back for the postings.
            stored_documents = draft.read("documents")
            postings = build_postings(stored_documents, self.corpus)
            num_files = max(len(stored_documents.inputFiles()), 1)
            with default_settings(
                spark, {"spark.sql.files.minPartitionNum": str(num_files)}
            ):
                draft.write(
                    postings=Table(_sort_by_token_hash(postings), key=self._entry)
                )
            draft.write(counts=_count_tokens(draft.read("postings")))
        return self

    def put(self, documents: DataFrame) -> DataFrame:
        """Upsert whole documents, one per id, writing only the postings that changed.

        Returns the postings whose frequency changed, with ``old_frequency`` and ``new_frequency``.
        """
        documents = materialize(documents.select(*self.documents().columns))
        stored_postings = self.store.look_up(
            "postings", documents, [self.corpus.document_id]
        )
        stored_postings = _drop_tombstones(stored_postings).drop(_HASH_COLUMN)
        old_postings = stored_postings.toDF(*self._entry, "old_frequency", "old_length")
        changes = materialize(
            old_postings.join(
                build_postings(documents, self.corpus), self._entry, "full"
            )
            .fillna(0)
            .where("frequency <> old_frequency OR field_length <> old_length")
        )
        added = changes.select(*stored_postings.columns)
        removed = changes.select(*old_postings.columns).toDF(*stored_postings.columns)
        count_deltas = _count_tokens(added).unionByName(_count_tokens(removed, sign=-1))
        self.store.append(
            documents=documents,
            postings=_sort_by_token_hash(added),
            counts=count_deltas,
        )
        return changes.where("frequency <> old_frequency").select(
            *self._entry, "old_frequency", col("frequency").alias("new_frequency")
        )

    def documents(self) -> DataFrame:
        """Return the indexed documents."""
        return self.store.read("documents")

    def postings(self) -> DataFrame:
        """Return the current postings, with the same schema as :func:`build_postings`."""
        return _drop_tombstones(self.store.read("postings")).drop(_HASH_COLUMN)

    def vocabulary(self) -> DataFrame:
        """Return the number of ``documents`` and total ``occurrences`` per field and token."""
        sums = [F.sum(name).alias(name) for name in ("documents", "occurrences")]
        return (
            self.store.read("counts")
            .groupBy("field", "token")
            .agg(*sums)
            .where("documents > 0")
        )

    def find(self, **field_queries: str | None) -> DataFrame:
        """Return the documents that share a token with every field query, with their ``score``.

        Field queries that are None or '' are ignored.
        """
        query_tokens = self._tokens_of(field_queries)
        if not query_tokens:
            return self.documents().withColumn("score", lit(0.0))
        scores = broadcast_if_small(materialize(self.scores(query_tokens)))
        return self.documents().join(scores, self.corpus.document_id)

    def scores(self, query_tokens: Mapping[str, Sequence[str]]) -> DataFrame:
        """Return the id and ``score`` of documents that match a token in every queried field."""
        token_filter = reduce(
            operator.or_,
            [
                (col("field") == name) & col("token").isin(query_tokens[name])
                for name in query_tokens
            ],
        )
        hashes = [
            F.hash(lit(token)) for tokens in query_tokens.values() for token in tokens
        ]
        postings = self.store.read("postings").where(
            col(_HASH_COLUMN).isin(hashes) & token_filter
        )
        score = token_score(
            *map(col, ["idf", "mean_length", "frequency", "field_length"])
        )
        return (
            _drop_tombstones(postings)
            .join(self._weights(token_filter), ["field", "token"])
            .groupBy(self.corpus.document_id)
            .agg(
                sum_where(score, ~col("field").isin(list(self.corpus.exact))).alias(
                    "score"
                ),
                count_distinct("field").alias("fields"),
            )
            .where(col("fields") == len(query_tokens))
            .drop("fields")
        )

    def search(
        self, order: Sequence[str], start: int = 0, **field_queries: str | None
    ) -> DataFrame:
        """Return the page of :meth:`find` results at offset ``start``, with the total hit count."""
        end = start + self.corpus.page_size
        return get_page(self.find(**field_queries), build_sort_keys(order), start, end)

    def _tokens_of(
        self, field_queries: Mapping[str, str | None]
    ) -> dict[str, list[str]]:
        """Tokenize the field queries in Spark, so they are split exactly like the documents."""
        self.corpus.check_fields(field_queries)
        literals = {name: lit(text) for name, text in field_queries.items() if text}
        token_columns = [
            self.corpus.tokens(name, text).alias(name)
            for name, text in literals.items()
        ]
        return (
            self.store.spark.range(1).select(*token_columns).first().asDict()
            if literals
            else {}
        )

    def _weights(self, token_filter: Column) -> DataFrame:
        """Return BM25 weights with a broadcast hint, as there is at most one row per query token."""
        counts_by_field = self.store.read("counts").groupBy("field")
        field_stats = counts_by_field.agg(
            F.round(F.sum("shares")).alias("filled"),
            F.sum("occurrences").alias("length"),
        )
        return broadcast(
            compute_vocabulary_weights(
                self.vocabulary().where(token_filter), field_stats
            )
        )


def _byte_length_with_separator(text: Column) -> Column:
    return octet_length(text) + len(" ")


def _drop_tombstones(postings: DataFrame) -> DataFrame:
    """Filter out deleted postings, which are stored with frequency 0."""
    return postings.where(col("frequency") > 0)


def _sort_by_token_hash(postings: DataFrame) -> DataFrame:
    return postings.withColumn(_HASH_COLUMN, F.hash("token")).sortWithinPartitions(
        _HASH_COLUMN
    )


def _count_tokens(postings: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate postings into token counts that are additive across versions.

    The ``shares`` of a value's tokens sum to 1, so summing a field's shares counts its values.
    """
    return (
        _drop_tombstones(postings)
        .groupBy("field", "token")
        .agg(
            (sign * count("*")).alias("documents"),
            (sign * F.sum("frequency")).alias("occurrences"),
            (sign * F.sum(col("frequency") / col("field_length"))).alias("shares"),
        )
    )
