"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "12 34 !!",
    "Two Words",
    "ÉCOLE école école İstanbul ΟΔΟΣ",
    "日本語のテキスト 🙂🙂 \x00 nul",
    "  spaced   out\r\n\r\nlines \n",
    "it's <|endoftext|> we'll 's",
    "y" * 20_000,
]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve zu"
) -> str:
    """Generate ``num_words`` random words of one to four syllables each."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_conflicting_columns(docs_df: DataFrame, *column_names: str) -> DataFrame:
    """Add constant string columns with the given names, plus one with a dot in its name."""
    return docs_df.withColumns(
        {name: lit("extra") for name in (*column_names, "odd.name")}
    )


def query_duckdb_tuples(sql: str, **tables: DataFrame) -> list[tuple]:
    """Run a DuckDB query against the given DataFrames and return the rows as tuples."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).fetchall()
