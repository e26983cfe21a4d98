"""Test the multiset hash against a reference implementation and check its algebraic properties."""

import hashlib
import random
import struct

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from flightmill.llm import fingerprints
from flightmill.llm.fingerprints import (
    LANES,
    fingerprint_to_hex,
    remove_from_fingerprint,
    fingerprint,
    add_to_fingerprint,
    estimate_cosine_similarity,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import evaluate_column_function, get_physical_plan, collect_rows

SPARK_SEED = 42


def compute_reference_fingerprint(text: str | None) -> list[int]:
    lanes = [0] * LANES
    for paragraph in filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))):
        digest = hashlib.sha256(paragraph).digest()
        for lane in range(LANES):
            seed = xxhash.xxh64_intdigest(struct.pack("<i", lane), SPARK_SEED)
            bits = xxhash.xxh64_intdigest(digest, seed)
            lanes[lane] += (bits & 0xFFFF0000) + (1 if bits & 2 else -1)
    return [total % 2**32 for total in lanes]


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_reference_without_udf_or_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS * 2, make_paragraphs(range(3000))]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "fingerprint"
    )
    hashed_df = fingerprints.with_fingerprints(docs_df)
    rows = collect_rows(
        hashed_df.withColumn("hex", fingerprint_to_hex(col("fingerprint")))
    )
    assert len(rows) == len(texts) and hashed_df.columns == docs_df.columns
    for row in rows:
        assert row["fingerprint"] == compute_reference_fingerprint(row["text"])
        assert row["hex"] == struct.pack(f">{LANES}I", *row["fingerprint"]).hex()
    assert not any(
        operator in get_physical_plan(hashed_df) for operator in ("Python", "Exchange")
    )


def test_fingerprint_ignores_order_and_blank_lines_but_counts_duplicates(spark):
    texts = ["a\nb\nb", " b \r\n\nb\na\n", "a\nb", "a\na\nb", "a b\nb"]
    original, reordered, *others = evaluate_column_function(spark, fingerprint, texts)
    assert original == reordered and original not in others


def test_incremental_update_matches_full_recompute(spark):
    def update_fingerprint(text):
        return add_to_fingerprint(
            remove_from_fingerprint(fingerprint(text), lit("b\nc")), lit("d\na")
        )

    assert evaluate_column_function(spark, update_fingerprint, ["a\nb\nc\nb"]) == [
        compute_reference_fingerprint("d\na\na\nb")
    ]
    [empty_fingerprint] = evaluate_column_function(
        spark, lambda text: remove_from_fingerprint(fingerprint(text), text), ["a\nb"]
    )
    assert empty_fingerprint == [0] * LANES


def test_cosine_similarity_approximates_paragraph_overlap(spark):
    def compare_to_baseline(text):
        return estimate_cosine_similarity(
            fingerprint(text), fingerprint(lit(make_paragraphs(range(100))))
        )

    shifts = [0, 5, 50, 100]
    texts = [make_paragraphs(range(shift, shift + 100)) for shift in shifts]
    *scores, null_score = evaluate_column_function(
        spark, compare_to_baseline, [*texts, None]
    )
    assert scores[0] == 1 and scores == sorted(scores, reverse=True) and null_score == 0
    assert scores == pytest.approx([1 - shift / 100 for shift in shifts], abs=0.25)
    assert evaluate_column_function(
        spark,
        lambda text: estimate_cosine_similarity(fingerprint(text), fingerprint(text)),
        [""],
    ) == [1]


@pytest.mark.parametrize("count", [0, 200])
def test_aggregate_matches_fingerprint_of_concatenated_texts(spark, count):
    rng = random.Random(0)
    texts = [make_paragraphs(rng.sample(range(50), 3)) for _ in range(count)]
    hashed_df = fingerprints.with_fingerprints(documents(spark, enumerate(texts)))
    corpus_fingerprint = hashed_df.agg(
        fingerprints.aggregate_fingerprints(col("fingerprint"))
    ).first()[0]
    assert corpus_fingerprint == compute_reference_fingerprint("\n".join(texts))
