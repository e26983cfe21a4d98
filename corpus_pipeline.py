"""Corpus preprocessing: language filtering, deduplication, decontamination, mixing, tokenization.

Each stage consumes the output of the previous one. All stages except the last preserve every
input column, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from flightmill.llm import decontamination, jaccard, language, mixing, queries
from flightmill.session import build_session
from flightmill.sources.scratch import materialize_as_parquet, working_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not in any of the corpus's labelled languages.

    Texts with no letters are dropped, including null and empty ones. A null ``lang`` alone does
    not exclude a row, and duplicate rows get the same result.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Identical rows are reduced to one. Null or blank texts and rows without an id are never
    treated as duplicates.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text contains an item from the benchmark in ``sf_dir``.

    Rows sharing an id are dropped together. Null or empty texts and rows without an id are kept.
    """
    return decontamination.decontaminate(docs, queries.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights.

    Null counts as its own source, null text has zero words, and duplicate rows get the same result.
    """
    return mixing.mix_sources(docs, queries.assign_source_weights(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards and return each document's position, length and checksum.

    Each row is a separate document, including upsampled copies. Null text is encoded as just the
    end-of-document token.
    """
    return queries.token_digests(queries.write_token_shards(docs, output))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output.

    Token shards are written to ``output``, or by default to a temporary directory that lasts for
    the lifetime of the application.
    """
    *filters, (_, encode) = STAGES
    with working_tables(spark) as materialize:
        docs = queries.read(spark, sf_dir)
        for _, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_as_parquet(encode(spark, docs, sf_dir, output))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token shards")
    options = parser.parse_args()
    written = run(build_session("corpus pipeline"), options.data, options.output)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
