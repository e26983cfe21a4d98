"""Test the queries and the corpus pipeline end to end on a full dataset."""

import zlib
from collections import Counter
from itertools import accumulate, cycle
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from flightmill.llm import queries, queries_sql
from flightmill.llm.token_shards import TokenShards
from flightmill.llm.vocabularies import read_vocabulary
from flightmill.sources.scratch import materialize_as_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    query_duckdb_tuples,
    with_conflicting_columns,
    split_words,
)
from tests.support import simulate_executor_loss, collect_rows, tuples_of


@pytest.fixture(scope="module")
def docs(spark, training_dir):
    return {
        row["doc_id"]: row for row in collect_rows(queries.read(spark, training_dir))
    }


def compute_token_digests(rows: list[tuple]) -> list[tuple]:
    """Compute the expected token digests for ``(doc_id, text)`` rows given in write order."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary(queries.ENCODING_VOCABULARY))
    tokens = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for _, text in rows
    ]
    checksums = [
        zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))
        for ids in tokens
    ]
    lengths = list(map(len, tokens))
    return list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(lengths, initial=0),
            lengths,
            checksums,
        )
    )


def assert_fold_assignments(rows: list[dict], docs: dict) -> None:
    expected = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in sorted(docs)
    ]
    assert sorted((row["doc_id"], row["held_out"]) for row in rows) == expected


def test_source_mix_allocates_targets_by_water_filling(spark, training_dir, docs):
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for row in collect_rows(queries.source_mix(spark, training_dir)):
        assert (
            row["size"]
            == len(split_words(docs[row["doc_id"]]["text"]))
            >= row["taken"] / 2
        )
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
    weights = dict(zip(sorted(sizes), cycle([5, 2, 1])))
    target_per_weight = max(targets[source] / weights[source] for source in sizes)
    assert targets == pytest.approx(
        {s: min(2 * sizes[s], target_per_weight * weights[s]) for s in sizes}
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sizes.total())
    assert sampled_sizes == pytest.approx(targets, rel=0.03)


def test_language_accuracy_on_held_out_documents(spark, training_dir, docs):
    rows = collect_rows(queries.document_languages(spark, training_dir))
    assert_fold_assignments(rows, docs)
    is_correct = [
        row["lang_pred"] == docs[row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert fmean(is_correct) >= 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    rows = collect_rows(queries.toxicity_scores(spark, large_dir))
    assert_fold_assignments(
        rows, dict(tuples_of(queries.read(spark, large_dir), "doc_id", "lang"))
    )
    labels = dict(
        tuples_of(queries.read(spark, large_dir, "labels"), "doc_id", "toxic")
    )
    held_out_results = [
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    ]
    assert (
        fmean(predicted for label, predicted in held_out_results if label == 1) >= 0.85
    )
    assert (
        fmean(predicted for label, predicted in held_out_results if label == 0) <= 0.01
    )


def test_shards_are_complete_and_unchanged_after_executor_loss(
    spark, training_dir, docs
):
    shuffled_df = queries.shuffled_shards(spark, training_dir)
    rows_before_loss = tuples_of(shuffled_df)
    contents = sorted((doc_id, row["text"].encode()) for doc_id, row in docs.items())
    digests = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in contents]
    assert [row[:3] for row in rows_before_loss] == digests
    simulate_executor_loss(spark)
    assert tuples_of(shuffled_df) == rows_before_loss


def test_stored_token_digests_match_reference_tokenizer(spark, training_dir, docs):
    texts = sorted((doc_id, row["text"]) for doc_id, row in docs.items())
    assert tuples_of(
        queries.stored_token_digests(spark, training_dir)
    ) == compute_token_digests(texts)


def test_near_duplicate_groups_match_reference_sql(spark, training_dir):
    reference_sql = queries_sql.NEAR_DUPLICATE_GROUPS_SQL
    docs_df = queries.read(spark, training_dir)
    groups_df = queries.near_duplicate_groups(spark, training_dir)
    simulate_executor_loss(spark)
    assert tuples_of(groups_df) == sorted(
        query_duckdb_tuples(reference_sql, documents=docs_df)
    )


def test_documents_are_flagged_iff_they_contain_a_benchmark_item(spark, training_dir):
    normalise_sql = r"regexp_replace(lower({}.text), '[^\pL\pN]+', ' ', 'g')"
    reference_sql = f"""SELECT DISTINCT doc_id FROM docs, items
        WHERE contains({normalise_sql.format("docs")}, trim({normalise_sql.format("items")})) ORDER BY 1"""
    docs_df, items_df = (
        queries.read(spark, training_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = queries.benchmark_leaks(spark, training_dir).where("contaminated")
    assert (
        tuples_of(flagged_df, "doc_id")
        == query_duckdb_tuples(reference_sql, docs=docs_df, items=items_df)
        != []
    )


def test_each_stage_processes_previous_stage_output(spark, training_dir):
    edge_case_df = documents(
        spark, [(-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)] * 2
    )
    df = queries.read(spark, training_dir).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    df = with_conflicting_columns(df, "score", "component_id", "copies", "start")
    columns = df.columns
    snapshots = [tuples_of(df, "doc_id", "text")]
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        df = materialize_as_parquet(stage(spark, df, training_dir))
        assert df.columns == columns
        snapshots.append(tuples_of(df, "doc_id", "text"))
    raw, language_filtered, deduplicated, decontaminated, mixed = snapshots
    assert (
        set(raw)
        > set(language_filtered)
        > set(deduplicated)
        > set(decontaminated)
        > set(mixed)
    )
    assert len(language_filtered) > 0.98 * len(raw) and all(
        text.strip() for _, text in language_filtered
    )
    assert len({text for _, text in deduplicated}) == len(deduplicated)
    items = tuples_of(queries.read(spark, training_dir, "benchmark"), "text")
    assert not any(item in text for (item,) in items for _, text in decontaminated)
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows)
        for rows in (decontaminated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    assert tuples_of(encode(spark, df, training_dir)) == compute_token_digests(mixed)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [None, 1, 1, 2, 3, 4]),
        ("jaccard_join", [None, 1, 3, 4, 5, 6, 7]),
        ("decontamination", [None, 1, 1, 2, 3, 5, 6, 7]),
        ("mixing", [None, None, 1, 1, 1, 1, 2, 2, 3, 3, 4, 5, 5, 6, 6, 7, 7]),
        ("token_output", [None, 1, 1, 2, 3, 4, 5, 6, 7]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, training_dir, name, kept
):
    item = queries.read(spark, training_dir, "benchmark").first()["text"]
    long_row = (4, f"{'word ' * 50_000}{item}", "xx", "books")
    rows = [
        (None, "no id"),
        (1, "twin"),
        (1, "twin"),
        (2, "TWIN"),
        (3, "other", "xx"),
        long_row,
    ]
    docs_df = documents(spark, [*rows, (5, None), (6, ""), (7, "")])
    docs_df = with_conflicting_columns(
        docs_df, "row", "score", "count", "size", "copies", "item_id", "start"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, training_dir)
    assert [doc_id for (doc_id,) in tuples_of(result_df, "doc_id")] == kept
    assert name == "token_output" or set(tuples_of(result_df)) <= set(
        tuples_of(docs_df)
    )


def test_pipeline_runs_on_empty_tables(spark, training_dir, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{training_dir}/{name}").empty_table(), tmp_path / name
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path), output=f"{tmp_path}/tokens")
    assert TokenShards(spark, f"{tmp_path}/tokens").manifest().isEmpty()
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
