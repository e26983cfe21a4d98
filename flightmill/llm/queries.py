"""Corpus queries over a data directory's ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    crc32,
    length,
    lit,
    row_number,
)

from flightmill.llm import (
    decontamination,
    jaccard,
    language,
    mixing,
    sharding,
    toxicity,
)
from flightmill.llm.arrays import counts_to_offsets, split_runs
from flightmill.llm.learning import is_held_out
from flightmill.llm.tasks import Columns
from flightmill.llm.token_counts import count_tokens
from flightmill.llm.token_shards import Shard, TokenShards
from flightmill.sources.scratch import create_scratch_folder
from flightmill.sources.tables import ensure_parallelism, table_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24
ROW_OVERHEAD_BYTES = 8
COUNTING_VOCABULARY = "piece_bpe_32k.model"
ENCODING_VOCABULARY = "word_bpe_49k.json"
END_ID = 1


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a corpus table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix sized at 150% of the corpus."""
    docs = read(spark, data_dir)
    return mixing.plan_mix(docs, assign_source_weights(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the 20% holdout set."""
    docs = read(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    model = language.train_language_model(docs.where(~held_out))
    predictions = language.identify_languages(ensure_parallelism(docs), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle uniformly into 24 shards and return each document's position and text checksum."""
    shuffled = sharding.shuffle_into_shards(
        read(spark, data_dir), SHARDS, is_file_scan=True
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shuffled.select(
        "doc_id",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document."""
    docs = ensure_parallelism(read(spark, data_dir))
    return count_tokens(docs, COUNTING_VOCABULARY).select("doc_id", "n_tokens")


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read them back and return a digest per document."""
    return token_digests(write_token_shards(read(spark, data_dir)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.near_duplicate_groups(read(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    docs = read(spark, data_dir)
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(docs, benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set.

    Only toxic labels mark training examples; the rest are used to estimate the class prior.
    """
    docs = read(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    labels = read(spark, data_dir, "labels").where(~held_out)
    prior = labels.agg(avg("toxic")).first()[0] or 0.0
    model = toxicity.train_toxicity_model(
        docs.where(~held_out), labels.where("toxic = 1"), prior
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Return ``source, weight``, cycling through 5, 2, 1 in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return docs.select("source").distinct().withColumn("weight", weight)


def write_token_shards(docs: DataFrame, output_dir: str | None = None) -> TokenShards:
    """Write the documents' token IDs, by default to an application-scoped scratch directory."""
    output_dir = output_dir or create_scratch_folder(docs.sparkSession, "tokens")
    return TokenShards(docs.sparkSession, output_dir).write(
        docs, ENCODING_VOCABULARY, END_ID
    )


def token_digests(shards: TokenShards) -> DataFrame:
    """Return ``doc_id, start, n_tokens`` and a CRC-32 of the little-endian 32-bit token IDs."""

    def compute_digests(shard: Shard, start: int) -> Columns:
        checksums = [
            zlib.crc32(ids) for ids in split_runs(shard.tokens.decode(), shard.lengths)
        ]
        return (
            shard.doc_ids,
            start + counts_to_offsets(shard.lengths)[:-1],
            shard.lengths,
            checksums,
        )

    return shards.map_shards(
        compute_digests, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
