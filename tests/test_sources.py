"""Test versioned stores, table readers, topics and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lit,
    raise_error,
    spark_partition_id,
)

from flightmill.sources import scratch, tables, topics
from flightmill.sources.store import (
    ConcurrentWriteError,
    VersionNotFoundError,
    Snapshot,
    Store,
    Table,
)
from tests.support import at, get_physical_plan, make_request_json, table, tuples_of


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "a store")


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int")


def test_reading_missing_store_or_table_raises(store, pairs):
    with pytest.raises(VersionNotFoundError):
        store.read("rows")
    with pytest.raises(VersionNotFoundError, match="not other"):
        store.create(rows=pairs()).read("other")
    assert store.read("rows").isEmpty()


def test_multi_table_write_is_atomic(store, pairs):
    store.replace(first=pairs(("a", 1)), second=pairs(("b", 2)))
    failing_df = pairs(("b", 4)).withColumn(
        "value", raise_error(lit("stop")).cast("int")
    )
    with pytest.raises(SparkRuntimeException):
        store.replace(first=pairs(("a", 3)), second=failing_df)
    assert tuples_of(store.read("first")) == [("a", 1)]
    assert tuples_of(store.replace(first=pairs(("a", 5))).read("first")) == [("a", 5)]


def test_reads_use_snapshot_isolation(store, pairs):
    snapshot_df = store.replace(rows=pairs(("a", 1))).read("rows")
    store.replace(rows=pairs(("a", 2)))
    assert tuples_of(snapshot_df) == [("a", 1)]


def test_deltas_append_or_upsert_by_key(store, pairs):
    base_df = pairs(("a", 1), ("b", 1), (None, 1))
    store.replace(keyed=Table(base_df, ["key"]), plain=base_df)
    for delta_df in (pairs(("a", 2), (None, 2)), pairs(("a", 0), ("c", 3))):
        store.append(keyed=delta_df, plain=delta_df)
    for store_instance in (store, Store(store.spark, store.location)):
        assert tuples_of(store_instance.read("keyed")) == [
            (None, 2),
            ("a", 0),
            ("b", 1),
            ("c", 3),
        ]
        assert store_instance.read("plain").count() == 7
        store_instance.compact()


def test_lookup_filters_keys_before_deduplicating(store, pairs):
    store.replace(rows=Table(pairs(("a", 1), ("b", 1), ("d", 1)), ["key"]))
    store.append(rows=pairs(("a", 2), (None, 2))).append(
        rows=pairs(("c", 3), (None, 3))
    )
    matched_df = store.look_up(
        "rows", pairs(("a", 0), ("b", 0), (None, 0), (None, 1)), ["key"]
    )
    assert tuples_of(matched_df) == [(None, 3), ("a", 2), ("b", 1)]
    plan_tree = get_physical_plan(matched_df.select("*")).split("\n\n")[0]
    assert "LeftSemi" in plan_tree.rpartition("SortAggregate")[2]


def test_delta_compaction_rewrites_only_new_deltas(store, pairs):
    store.replace(keyed=Table(pairs(("base", 0)), ["key"]), plain=pairs(("base", 0)))
    for keys in ("aab", "bc"):
        for key in keys:
            delta_df = pairs((key, len(store.versions())))
            store.append(keyed=delta_df, plain=delta_df)
        store.fold_deltas().fold_deltas()
    assert tuples_of(store.read("keyed")) == [("a", 2), ("b", 5), ("base", 0), ("c", 6)]
    counts_per_version = tuples_of(store.history("plain").groupBy("_version").count())
    assert [row_count for _, row_count in counts_per_version] == [1, 3, 2]


def test_batch_committed_during_compaction_is_preserved(store, pairs, monkeypatch):
    store.replace(rows=pairs(("a", 1))).append(rows=pairs(("b", 2)))
    original_write = Snapshot.write

    def write_with_concurrent_append(snapshot, **table_dfs):
        monkeypatch.undo()
        store.append("batch-1", rows=pairs(("c", 3)))
        original_write(snapshot, **table_dfs)

    monkeypatch.setattr(Snapshot, "write", write_with_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        store.compact()
    assert tuples_of(store.compact().read("rows")) == [("a", 1), ("b", 2), ("c", 3)]


def test_delta_overwrites_entire_partitions(store, pairs):
    store.create(rows=Table(pairs(), key=["value"], partition_by=["value"]))
    store.append(rows=pairs(("a", 1), ("b", 1), ("c", 2)))
    store.append(rows=pairs(("d", 1)))
    assert tuples_of(store.read("rows")) == [("c", 2), ("d", 1)]


def test_superseded_paths_are_no_longer_read(store, pairs):
    store.replace(rows=pairs(("a", 1))).append("last", rows=pairs(("b", 2)))
    assert store.superseded_paths() == []
    superseded = [Path(path).name for path in store.compact().superseded_paths()]
    base_version, delta_version, _ = store.versions()
    assert superseded == [
        f"_version={base_version.name}",
        f"_version={delta_version.name}",
        base_version.name,
    ]
    assert not any(
        name in file for name in superseded for file in store.read("rows").inputFiles()
    )
    assert store.holds("last")


def test_latest_batch_manifest_is_retained_after_delta_compaction(store, pairs):
    store.create(rows=pairs()).append(
        "batch-0", rows=pairs(("a", 1))
    ).fold_deltas().compact()
    expired_manifests = [
        Path(path).name for path in store.superseded_paths() if "/_versions/" in path
    ]
    assert [name.split("-")[1] for name in expired_manifests] == ["full", "fold"]


def test_json_round_trip_distinguishes_null_from_empty_string(store, pairs):
    df = pairs((None, None), ("", 1), ('"\\\n\té ', 2))
    assert tuples_of(
        store.replace(rows=Table(df, format="json")).read("rows")
    ) == tuples_of(df)


def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, tmp_path):
    flights_df = table(spark, "on_time_performance", [{}])
    flights_df.drop("dest").withColumn("distance", lit("far")).write.parquet(
        f"{tmp_path}/in"
    )
    with pytest.raises(
        tables.SchemaMismatchError, match="dest .* missing; distance .* is string"
    ):
        tables.read_checked(spark, f"{tmp_path}/in", "on_time_performance")


def test_malformed_json_line_fails_the_load(spark, tmp_path):
    # The truncated line is synthetic test data.
    (tmp_path / "lines.json").write_text('{"line_no": 1}\n{"line_no": ')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        tables.read_json_lines(spark, str(tmp_path), "airlines").collect()


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    partitioned_df = spark.range(
        100, numPartitions=spark.sparkContext.defaultParallelism
    )
    assert tables.ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        tables.ensure_parallelism(partitioned_df.coalesce(1))
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_checkpoints_and_scratch_data_use_shared_folder(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    materialized_df = scratch.materialize(spark.range(3))
    assert (
        set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert Path(scratch.create_scratch_folder(spark, "test")).parent == shared_dir


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with scratch.working_tables(spark) as write_temp_table:
        temp_df = write_temp_table(spark.range(3).coalesce(1))
        materialized_df, [temp_file] = (
            scratch.materialize_as_parquet(temp_df),
            temp_df.inputFiles(),
        )
    assert (
        materialized_df.count() == 3
        and not Path(temp_file.removeprefix("file:")).exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_open_topic_parses_kafka_uris_and_folder_paths(spark):
    kafka_topic = topics.open_topic(
        spark, "kafka://one.example:9092,two.example:9092/requests"
    )
    assert (kafka_topic.brokers, kafka_topic.name) == (
        "one.example:9092,two.example:9092",
        "requests",
    )
    assert topics.open_topic(spark, "/topics/requests").path == "/topics/requests"


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = table(
        spark, "request_messages", [{"payload": make_request_json(Carrier="É")}]
    )
    records_df = topics.to_kafka_records(messages_df).select(
        "key",
        col("value").cast("binary"),
        lit(at("2024-12-20")).alias("timestamp"),
        inline(expr("array((1, 5L), (0, 6L))")).alias("partition", "offset"),
    )
    first, second = tuples_of(topics.from_kafka_records(records_df))
    assert tuples_of(records_df, "key") == [("u-1",), ("u-1",)]
    assert first[0] < second[0] and first[1:] == (
        at("2024-12-20"),
        make_request_json(Carrier="É"),
    )
