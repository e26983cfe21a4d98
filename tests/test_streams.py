"""Test streaming queries with out-of-order data and restarts. The corrupt payloads are synthetic."""

import json
import uuid
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from flightmill.functions.delays import DELAY_LABELS
from flightmill.plans import predictions
from flightmill.plans.common_sql import ENRICHED_FORMS_SQL
from flightmill.plans.predictions_sql import QUEUE_BATCH_TASKS_SQL
from flightmill.sources.schemas import REQUEST_COLUMNS, REQUEST_MESSAGE
from flightmill.sources.store import Store
from flightmill.sources.tables import stream_files
from flightmill.sources.topics import FolderTopic
from flightmill.streaming import collections, following, intake, monitors, scoring
from flightmill.streaming.runner import StreamOptions
from tests.support import (
    assert_same_rows,
    assert_plausible_predictions,
    at,
    make_request_json,
    collect_rows,
    query_duckdb_rows,
    table,
    tuples_of,
)

DRAIN_OPTIONS = StreamOptions(drain=True)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/topic")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def publish_requests(
    topic: FolderTopic, payloads: dict[int, str], received_at="2024-12-20T12:00"
) -> None:
    rows = [
        {"message_id": message_id, "received_at": at(received_at), "payload": payload}
        for message_id, payload in payloads.items()
    ]
    topic.publish(table(topic.spark, "request_messages", rows))


def run_scoring_stream(
    topic: FolderTopic,
    models: str,
    store: Store,
    options: StreamOptions = DRAIN_OPTIONS,
) -> None:
    scoring.classify_requests(
        topic.stream(), models, store.location, options
    ).awaitTermination()


def test_scorer_parses_each_message_once(spark, topic, store, trained):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda payload: read_count.add(1) or payload)
    publish_requests(
        topic,
        {
            1: make_request_json(),
            2: "{",
            3: make_request_json(UUID="u-2"),
            4: make_request_json(),
        },
    )
    stream_df = topic.stream().withColumn("payload", count_reads_udf("payload"))
    scoring.classify_requests(
        stream_df, trained[0], store.location, DRAIN_OPTIONS
    ).awaitTermination()
    assert tuples_of(store.read("responses"), "message_id") == [(1,), (3,)]
    assert read_count.value == 4


@pytest.mark.parametrize("published", [False, True])
def test_output_is_exactly_once_despite_crash_before_or_after_commit(
    topic, store, trained, monkeypatch, published
):
    original_append = Store.append

    def failing_append(*args, **tables):
        if published:
            original_append(*args, **tables)
        raise OSError("connection lost")

    def run_stream():
        query = scoring.classify_requests(
            topic.stream(), trained[0], store.location, DRAIN_OPTIONS
        )
        query.awaitTermination()

    publish_requests(
        topic, {1: make_request_json(), 2: "{", 3: make_request_json(DepDelay=90)}
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Store, "append", failing_append)
        run_stream()
    publish_requests(topic, {4: make_request_json(), 5: make_request_json(UUID="u-2")})
    run_stream()
    publish_requests(topic, {6: make_request_json(UUID="u-3")})
    assert tuples_of(scoring.audit_messages(topic.read(), store.location)) == [
        (1, "u-1", "answered", 1),
        (2, None, "rejected", 1),
        (3, "u-1", "repeat", 1),
        (4, "u-1", "repeat", 1),
        (5, "u-2", "answered", 1),
        (6, "u-3", "lost", 0),
    ]


def test_rescores_only_changed_requests_with_lowest_message_id(
    spark, topic, store, trained
):
    original = make_request_json()
    changed = make_request_json(DepDelay=90)
    for payloads in (
        {7: original, 9: changed},
        {3: f" {original}"},
        {5: changed},
        {2: changed},
    ):
        publish_requests(topic, {**payloads, 100: "{ rejected"})
        run_scoring_stream(topic, trained[0], store)
    columns = ("batch_no", "message_id", "dep_delay")
    assert tuples_of(store.history("responses"), *columns) == [
        (0, 7, 5.0),
        (3, 2, 90.0),
    ]
    assert tuples_of(store.read("responses"), *columns) == [(3, 2, 90.0)]
    assert tuples_of(store.read("quarantine"), "payload") == [("{ rejected",)]
    [state] = (
        spark.read.format("statestore").load(f"{store.location}/_checkpoint").collect()
    )
    assert state["key"] == ("u-1",) and list(map(type, state["value"])) == [int] * 4


def test_status_reflects_only_committed_responses(
    spark, topic, store, trained, tmp_path
):
    response_store = scoring.open_response_store(spark, f"{tmp_path}/served")
    compaction_options = StreamOptions(drain=True, fold_every=1)

    def refresh_status():
        query = following.track_status_from_scorer(
            topic.stream(), response_store.location, store.location, DRAIN_OPTIONS
        )
        query.awaitTermination()
        columns = ("request_uuid", "messages", "status", "dep_delay")
        return tuples_of(store.read("request_status"), *columns)

    publish_requests(
        topic,
        {
            5: make_request_json(),
            6: make_request_json(UUID="u-2", Carrier=None),
            7: '{"UUID": "cut"',
        },
    )
    with pytest.raises(OSError), response_store.publishing("delta") as snapshot:
        snapshot.write(responses=spark.sql("SELECT 'u-2' request_uuid, 0L batch_no"))
        raise OSError("the scorer stopped halfway")
    assert refresh_status() == [("u-1", 1, "WAIT", None), ("u-2", 1, "WAIT", None)]
    run_scoring_stream(topic, trained[0], response_store, compaction_options)
    assert refresh_status() == [("u-1", 1, "OK", 5.0), ("u-2", 1, "WAIT", None)]
    publish_requests(topic, {1: make_request_json(DepDelay=-3)})
    run_scoring_stream(topic, trained[0], response_store, compaction_options)
    assert refresh_status() == [("u-1", 2, "OK", -3.0), ("u-2", 1, "WAIT", None)]


def test_streamed_messages_are_parsed_quarantined_and_counted(spark, topic, tmp_path):
    parsed_store = Store(spark, tmp_path / "parsed")
    counts_store = Store(spark, tmp_path / "counted")
    for payloads in ({1: make_request_json(), 2: "["}, {3: make_request_json()}):
        publish_requests(topic, payloads)
        intake.parse_requests(
            topic.stream(), parsed_store.location, DRAIN_OPTIONS
        ).awaitTermination()
        monitors.count_intake(
            topic.stream(), counts_store.location, DRAIN_OPTIONS
        ).awaitTermination()
    assert tuples_of(parsed_store.read("requests"), "message_id", "distance") == [
        (1, 500.0),
        (3, 500.0),
    ]
    assert tuples_of(parsed_store.read("quarantine"), "payload", "reason") == [
        ("[", "not_a_json_object")
    ]
    [window_stats] = tuples_of(counts_store.read("intake_counts"))
    assert window_stats == (at("2024-12-20T12:00"), 3, 1, 1_799_750_000)


def test_streamed_forms_are_split_into_valid_and_rejected(spark, store, tmp_path):
    form = dict(
        origin="A", dest="B", flight_date="2025-01-06", carrier="XA", dep_delay=" 5 "
    )
    rows = [{**form, "form_id": 1}, {**form, "form_id": 2, "dep_delay": "5 min"}]
    table(spark, "prediction_forms", rows).write.parquet(f"{tmp_path}/forms")
    forms_df = stream_files(spark, f"{tmp_path}/forms", "prediction_forms")
    distances_df = spark.sql("SELECT 'A' AS origin, 'B' AS dest, 500D AS distance")
    intake.enrich_forms(
        forms_df, distances_df, store.location, DRAIN_OPTIONS
    ).awaitTermination()
    assert tuples_of(store.read("ready"), "form_id", "distance", "day_of_week") == [
        (1, 500.0, 1)
    ]
    assert tuples_of(store.read("refused"), "form_id", "status") == [(2, "bad_delay")]


def test_fleet_roster_updates_with_each_flight_file(spark, store, tmp_path):
    for day in ("2024-03-02", "2024-03-01"):
        flight = {"carrier": "XA", "tail_num": "Q1", "flight_date": day}
        table(spark, "on_time_performance", [flight]).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        flights_df = stream_files(spark, f"{tmp_path}/in", "on_time_performance")
        collections.track_fleets(
            flights_df, store.location, DRAIN_OPTIONS
        ).awaitTermination()
    [airplane] = tuples_of(store.read("fleet_roster"))
    assert airplane == ("XA", "Q1", 2, date(2024, 3, 1), date(2024, 3, 2))


def test_rejects_store_with_missing_checkpoint(spark, topic, store):
    store.create(rows=spark.range(1)).append("batch-0", rows=spark.range(1))
    with pytest.raises(FileNotFoundError, match="_checkpoint is gone"):
        monitors.count_deliveries(topic.stream(), store.location, DRAIN_OPTIONS)


def test_batch_without_output_commits_no_version(topic, store):
    publish_requests(topic, {1: "not json"})
    monitors.count_deliveries(
        topic.stream(), store.location, DRAIN_OPTIONS
    ).awaitTermination()
    assert len(store.versions()) == 1 and store.read("unique_requests").isEmpty()


def test_lower_message_id_replaces_previously_counted_message(topic, store):
    options = StreamOptions(drain=True, fold_every=1)
    publish_requests(
        topic,
        {
            7: make_request_json(Origin="OLD"),
            8: make_request_json(UUID="u-2", DepDelay=9),
        },
    )
    monitors.track_demand(topic.stream(), store.location, options).awaitTermination()
    publish_requests(
        topic,
        {3: make_request_json(), 9: make_request_json(UUID="u-2")},
        "2024-12-23T12:00",
    )
    monitors.track_demand(topic.stream(), store.location, options).awaitTermination()
    assert tuples_of(monitors.hourly_demand(store)) == [
        (at("2024-12-20T11:00"), "AAA", 1, 1, 9.0)
    ]


def test_requests_join_to_responses_in_either_arrival_order(
    spark, topic, store, tmp_path
):
    def run_batch(request_uuids: dict[int, str], answered_uuid: str):
        publish_requests(
            topic,
            {
                message_id: make_request_json(UUID=request_uuid)
                for message_id, request_uuid in request_uuids.items()
            },
        )
        response = {
            "request_uuid": answered_uuid,
            "stored_at": at("2024-12-20T11:30:01"),
        }
        responses_path = f"{tmp_path}/replies"
        table(spark, "prediction_responses", [response]).write.mode("append").parquet(
            responses_path
        )
        responses_df = stream_files(spark, responses_path, "prediction_responses")
        monitors.track_status(
            topic.stream(), responses_df, store.location, DRAIN_OPTIONS
        ).awaitTermination()
        return tuples_of(
            store.read("request_status"), "request_uuid", "status", "wait_micros"
        )

    assert run_batch({1: "u-1"}, "u-2") == [("u-1", "WAIT", None)]
    assert run_batch({2: "u-2"}, "u-1") == [
        ("u-1", "OK", 750_000),
        ("u-2", "OK", 750_000),
    ]


def test_late_update_does_not_overwrite_newer_record(spark, store, tmp_path):
    airplanes_df = table(
        spark, "airplanes", [{"airplane_id": 1, "manufacturer": "FIRST"}]
    )
    for update_id, day, manufacturer in [
        (1, "2024-12-21", None),
        (2, "2024-12-20", "LATE"),
    ]:
        update = {
            "update_id": update_id,
            "airplane_id": 1,
            "put_at": at(day),
            "manufacturer": manufacturer,
        }
        table(spark, "airplane_updates", [update]).write.mode("append").parquet(
            f"{tmp_path}/puts"
        )
        updates_df = stream_files(spark, f"{tmp_path}/puts", "airplane_updates")
        collections.track_catalog(
            updates_df, airplanes_df, store.location, DRAIN_OPTIONS
        ).awaitTermination()
    assert tuples_of(collections.manufacturer_shares(store)) == [(None, 1, 100.0)]


def test_each_accepted_form_is_published_with_its_assigned_uuid(spark, data_dir):
    submitted_df = predictions.submit_realtime_requests(spark, data_dir)
    columns = ["form_id", *REQUEST_COLUMNS[1:]]
    accepted_sql = f"""SELECT {", ".join(columns)}
        FROM (SELECT * REPLACE (day_of_week - 1 AS day_of_week) FROM ({ENRICHED_FORMS_SQL}))
        WHERE endpoint = 'realtime' AND flight_date IS NOT NULL AND distance IS NOT NULL"""
    assert_same_rows(
        collect_rows(submitted_df.select(*columns)),
        query_duckdb_rows(data_dir, accepted_sql),
    )
    rows = collect_rows(submitted_df)
    assert len({uuid.UUID(row["request_uuid"]) for row in rows}) == len(rows)
    for row in rows:
        request = json.loads(row["payload"])
        expected = {key: row[field.name] for key, field in REQUEST_MESSAGE.items()}
        assert at(request.pop("Timestamp")) == expected.pop("Timestamp")
        assert request == {**expected, "FlightDate": row["flight_date"].isoformat()}


def test_each_realtime_form_is_rejected_pending_or_scored(spark, training_dir):
    results_df = predictions.realtime_round_trip(spark, training_dir)
    statuses_sql = f"""SELECT form_id, dep_delay,
            CASE WHEN flight_date IS NULL OR distance IS NULL THEN 'REFUSED'
                WHEN carrier IS NULL OR dep_delay IS NULL THEN 'WAIT' ELSE 'OK' END AS status
        FROM ({ENRICHED_FORMS_SQL}) WHERE endpoint = 'realtime'"""
    actual_rows = collect_rows(results_df.select("form_id", "dep_delay", "status"))
    assert_same_rows(actual_rows, query_duckdb_rows(training_dir, statuses_sql))
    scored_rows = collect_rows(results_df.where("status = 'OK'"))
    assert_plausible_predictions(scored_rows)
    assert all(row["label"] == DELAY_LABELS[row["prediction"]] for row in scored_rows)
    assert set(
        tuples_of(results_df.where("status <> 'OK'"), "prediction", "label")
    ) == {(None, None)}


def test_client_receives_id_then_wait_status_then_full_response(spark, data_dir):
    requests_df = predictions.submit_realtime_requests(spark, data_dir)
    published = tuples_of(requests_df, "form_id", "payload")
    exchanges = collect_rows(
        predictions.realtime_form_exchange(spark, data_dir).orderBy("form_id")
    )
    assert {row["status"] for row in exchanges} == {"OK", "WAIT"}
    for row, (form_id, payload) in zip(exchanges, published, strict=True):
        request = json.loads(payload)
        submit_reply, wait_reply = (
            {"status": status, "id": request["UUID"]} for status in ("OK", "WAIT")
        )
        route = f"{request['Origin']}-{request['Dest']}"
        response = {**request, "Route": route, "prediction": row["prediction"]}
        is_scorable = None not in (request["Carrier"], request["DepDelay"])
        last_reply = (
            {**submit_reply, "prediction": response} if is_scorable else wait_reply
        )
        actual_replies = [
            json.loads(row[f"{step}_reply"]) for step in ("submit", "first", "last")
        ]
        assert (row["form_id"], actual_replies) == (
            form_id,
            [submit_reply, wait_reply, last_reply],
        )
        assert (row["prediction"] in range(4)) == is_scorable


def test_each_queued_task_gets_one_result(spark, training_dir):
    results_df = predictions.score_daily_tasks(spark, training_dir)
    tasks_sql = f"""SELECT form_id, task_day, carrier, flight_date, origin || '-' || dest AS route,
        dep_delay, distance, carrier IS NULL OR dep_delay IS NULL AS prediction
        FROM ({QUEUE_BATCH_TASKS_SQL})"""
    null_flags_df = results_df.withColumn(
        "prediction", results_df["prediction"].isNull()
    )
    assert_same_rows(
        collect_rows(null_flags_df), query_duckdb_rows(training_dir, tasks_sql)
    )
    assert_plausible_predictions(collect_rows(results_df.dropna(subset="prediction")))
