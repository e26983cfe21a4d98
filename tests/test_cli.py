"""End-to-end CLI tests that chain commands as a user would."""

import json
from functools import partial

import pytest
from pyspark.errors import AnalysisException

from flightmill import cli
from flightmill.plans import reports_sql
from flightmill.sources.store import Store
from flightmill.sources.tables import read_table, table_path
from tests.support import assert_same_rows, collect_rows, query_duckdb_rows, tuples_of


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and parses the JSON lines it prints."""

    def run_command(*args: str, **options) -> list[dict]:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([*args, *flags])
        stdout_lines = capsys.readouterr().out.splitlines()
        return [json.loads(line) for line in stdout_lines if line.startswith("{")]

    return run_command


@pytest.fixture(scope="module")
def files(spark, data_dir, tmp_path_factory):
    """Return input paths keyed by CLI option: flights as Parquet, lookup tables as JSON Lines."""
    input_dir = tmp_path_factory.mktemp("files")
    tables = {
        "airplanes": "airplanes",
        "images": "airplane_images",
        "airlines": "airlines",
    }
    for option, name in tables.items():
        read_table(spark, data_dir, name).write.json(f"{input_dir}/{option}")
    paths = {option: input_dir / option for option in tables}
    return {**paths, "flights": table_path(data_dir, "on_time_performance")}


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name.replace("_", "-") in help_text for name in cli.COMMANDS)


def test_named_query_prints_or_writes_results(spark, run, data_dir, tmp_path):
    assert len(run("--rows=3", "query", name="busy_routes_top20", data=data_dir)) == 3
    run(f"--output={tmp_path}/routes", "query", name="busy_routes_top20", data=data_dir)
    assert spark.read.parquet(f"{tmp_path}/routes").count() == 20
    with pytest.raises(ValueError, match="is not one of.*flights_by_month"):
        run("query", name="nonsense", data=data_dir)


def test_published_collections_can_be_read_by_key_and_by_sql(
    spark, run, files, data_dir, tmp_path
):
    sizes = run("publish-collections", store=tmp_path, **files)
    assert (
        len(sizes) == 10
        and run("publish-collections", store=tmp_path, **files) == sizes
    )
    assert spark.table("airlines").count() == len(
        query_duckdb_rows(data_dir, "FROM airlines")
    )
    for name in (
        "flights_per_airplane",
        "manufacturer_chart_document",
        "airplane_descriptions",
    ):
        expected = query_duckdb_rows(
            data_dir, getattr(reports_sql, f"{name.upper()}_SQL")
        )
        assert_same_rows(collect_rows(Store(spark, tmp_path).read(name)), expected)

    [fleet] = run("find", store=tmp_path, table="fleet_per_carrier", where="carrier=xa")
    statement = "SELECT fleet_count FROM fleet_per_carrier WHERE carrier = 'xa'"
    [sql_row] = run("sql", store=tmp_path, statement=statement)
    assert (
        sql_row["fleet_count"] == fleet["fleet_count"] == len(fleet["tail_numbers"]) + 2
    )
    assert len(run("compact", store=tmp_path)) == 10

    path = f"{tmp_path}/exported"
    export = partial(
        run, "export", store=tmp_path, table="busy_routes_top20", format="orc"
    )
    export(settings=f"path={path}")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export(settings=f"path={path}")
    export(settings=f"path={path}", if_exists="skip")
    assert spark.read.orc(path).count() == 20


def test_flight_histories_can_be_published_in_chunks(spark, run, files, tmp_path):
    run("publish-collections", store=tmp_path, part_size=10, **files)
    sizes_sql = "SELECT max(size(flights)) most, sum(size(flights)) total FROM flights_per_airplane"
    flight_count = spark.read.parquet(files["flights"]).count()
    assert run("sql", store=tmp_path, statement=sizes_sql) == [
        {"most": 10, "total": flight_count}
    ]


def test_trains_classifier_and_regressor_from_loaded_export(
    spark, run, data_dir, tmp_path
):
    lines_dir, features_dir, models_dir = (
        tmp_path / name for name in ("lines", "loaded", "models")
    )
    read_table(spark, data_dir, "feature_lines").select("line_text").write.text(
        str(lines_dir)
    )
    run("load-features", lines=lines_dir, store=features_dir)
    rows = run("--rows=9999", "train-models", features=features_dir, models=models_dir)
    accepted_df, rejected_df = map(
        Store(spark, features_dir).read, ("features", "quarantine")
    )
    assert (
        len(rows) == accepted_df.count()
        and rows[0]["rejected_lines"] == rejected_df.count() > 0
    )
    for model_type, prediction_column in [
        ("classifier", "predicted_bucket"),
        ("regressor", "predicted_delay"),
    ]:
        for row in rows:
            is_excluded = not row[f"{model_type}_usable"]
            assert (
                (row[f"{model_type}_held_out"] is None)
                == (row[prediction_column] is None)
                == is_excluded
            )
    evaluate = partial(run, "evaluate-classifier", models=models_dir / "classifier")
    store_results = evaluate(features=features_dir, format="store")
    assert_same_rows(evaluate(features=lines_dir, format="json"), store_results)


def test_search_finds_indexed_airplanes(run, files, data_dir, tmp_path):
    run("index-airplanes", airplanes=files["airplanes"], index=tmp_path)
    hits = run(
        "search", index=tmp_path, kind="airplanes-by-owner", where="model=été", start=2
    )
    page_sql = """SELECT airplane_id, count(*) OVER () AS listing_size FROM airplanes
        WHERE model = 'Été 747' ORDER BY owner_name, airplane_id LIMIT 5 OFFSET 2"""
    actual = [
        {name: hit[name] for name in ("airplane_id", "listing_size")} for hit in hits
    ]
    assert len(actual) == 5 and actual == query_duckdb_rows(data_dir, page_sql)


def test_updates_catalog_from_upserts_and_registry_pages(
    spark, run, files, data_dir, tmp_path
):
    airplanes_dir = files["airplanes"]
    updates_dir = tmp_path / "puts"
    pages_path = table_path(data_dir, "registry_pages")
    read_table(spark, data_dir, "airplane_updates").write.parquet(str(updates_dir))
    run(
        "put-airplanes",
        airplanes=airplanes_dir,
        puts=updates_dir,
        store=tmp_path / "batch",
    )
    run(
        "watch-puts",
        "--drain",
        airplanes=airplanes_dir,
        puts=updates_dir,
        store=tmp_path / "live",
    )
    batch_df, streamed_df = (
        Store(spark, tmp_path / name).read("airplanes") for name in ("batch", "live")
    )
    assert_same_rows(collect_rows(streamed_df), collect_rows(batch_df))

    run("extract-registry", pages=pages_path, store=tmp_path / "read")
    run(
        "merge-registry",
        records=tmp_path / "read",
        airplanes=airplanes_dir,
        store=tmp_path / "tails",
    )
    assert run(
        "find",
        store=tmp_path / "tails",
        table="airplanes_by_tail",
        where="action=inserted",
    )


def test_loads_validates_merges_and_streams_flight_files(
    spark, run, data_dir, tmp_path
):
    landing_dir = tmp_path / "arriving"
    flights_df = read_table(spark, data_dir, "on_time_performance")
    flights_df.write.parquet(str(landing_dir))
    run("load-flights", flights=landing_dir, store=tmp_path / "all")
    run("merge-delivery", flights=landing_dir, store=tmp_path / "current")
    run(
        "watch-flights",
        "--drain",
        flights=landing_dir,
        table="route_totals",
        store=tmp_path / "live",
    )
    count_queries = {
        "all": "SELECT count(*) AS n FROM flights",
        "current": "SELECT sum(reports) AS n FROM current_flights",
        "live": "SELECT sum(flights) AS n FROM route_totals",
    }
    for store, statement in count_queries.items():
        assert run("sql", store=tmp_path / store, statement=statement) == [
            {"n": flights_df.count()}
        ]

    day_options = {"store": tmp_path / "all", "day": "2024-02-29"}
    [leg] = run("flight", carrier="XA", number="9", **day_options)
    page = run("route-day", origin="AAA", dest="BBB", start=1, end=4, **day_options)
    assert (leg["carrier"], leg["flight_date"], leg["flight_num"]) == (
        "XA",
        "2024-02-29",
        "9",
    )
    assert [(row["origin"], row["dest"]) for row in page] == [("AAA", "BBB")] * 3
    deliveries = run("check-delivery", flights=landing_dir, store=tmp_path / "checked")
    assert sum(delivery["flights"] for delivery in deliveries) == flights_df.count()


def test_scores_forms_in_batch_and_streaming_modes(
    spark, run, files, data_dir, tmp_path, capsys
):
    models_dir, distances_dir, tasks_dir = (
        tmp_path / name for name in ("models", "distances", "tasks")
    )
    form_options = {
        "forms": table_path(data_dir, "prediction_forms"),
        "distances": distances_dir,
    }
    run(
        "train-classifier",
        features=table_path(data_dir, "delay_features"),
        models=models_dir,
    )
    run(
        "publish-distances",
        flights=files["flights"],
        export=tmp_path / "json",
        store=distances_dir,
    )

    run("queue-tasks", tasks=tasks_dir, **form_options)
    date_range = {"day": "2024-12-20", "last_day": "2024-12-21"}
    run(
        "score-tasks",
        tasks=tasks_dir,
        models=models_dir,
        store=tmp_path / "results",
        **date_range,
    )
    statement = "SELECT DISTINCT task_day FROM results WHERE prediction >= 0 ORDER BY 1"
    scored_days = run("sql", store=tmp_path / "results", statement=statement)
    assert [row["task_day"] for row in scored_days] == list(date_range.values())

    topic_dir = tmp_path / "topic"
    responses_dir = tmp_path / "served"
    submitted = run(
        "submit-requests",
        topic=topic_dir,
        quarantine=tmp_path / "refused",
        **form_options,
    )
    path_flags = (
        f"--topic={topic_dir}",
        f"--models={models_dir}",
        f"--store={responses_dir}",
    )
    cli.main(["classify-stream", "--drain", "--show", *path_flags])
    assert "|prediction|" in capsys.readouterr().out
    output_counts = [
        Store(spark, responses_dir).read(name).count()
        for name in ("responses", "quarantine")
    ]
    assert (
        all(output_counts)
        and sum(output_counts) == spark.read.parquet(str(topic_dir)).count()
    )

    [response] = run("--rows=1", "find", store=responses_dir, table="responses")
    poll_results = [
        run("poll", store=responses_dir, request=request_id)
        for request_id in (response["request_uuid"], "?")
    ]
    known_reply, unknown_reply = (json.loads(row["reply"]) for [row] in poll_results)
    assert (known_reply["status"], known_reply["prediction"]["prediction"]) == (
        "OK",
        response["prediction"],
    )
    assert unknown_reply == {"status": "WAIT", "id": "?"}
    run(
        "watch-scorer",
        "--drain",
        topic=topic_dir,
        responses=responses_dir,
        store=tmp_path / "status",
    )
    tracked_ids = tuples_of(
        Store(spark, tmp_path / "status").read("request_status"), "request_uuid"
    )
    assert submitted and {
        (json.loads(row["reply"])["id"],) for row in submitted
    } <= set(tracked_ids)
    assert run("responses", store=responses_dir, day=response["stored_at"][:10])
