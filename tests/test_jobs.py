"""Tests that batch jobs are idempotent and independent of run order."""

import bz2
import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from flightmill.jobs import (
    catalog,
    flights,
    listings,
    predictions,
    publishing,
    training,
)
from flightmill.ml.classifier import DelayClassifier
from flightmill.operators import merges
from flightmill.sources.store import Store
from tests.support import at, get_physical_plan, table, tuples_of


def make_flights_df(spark, *rows):
    return table(spark, "on_time_performance", list(rows))


def test_date_lookup_prunes_to_one_month_partition(spark, tmp_path):
    days = ["2024-02-29", "2024-03-01", "2024-03-01", "2024/03/01", None]
    make_flights_df(spark, *[{"flight_date": day} for day in days]).write.parquet(
        f"{tmp_path}/in"
    )
    flights.load_flights(spark, f"{tmp_path}/in", f"{tmp_path}/store")
    day_df = flights.read_stored_flights(spark, f"{tmp_path}/store", "2024-03-01")
    assert (
        day_df.count() == 2
        and "= 2024-03)" in get_physical_plan(day_df).split("PartitionFilters")[1]
    )
    assert (
        flights.read_stored_flights(spark, f"{tmp_path}/store", "2024/03/01").count()
        == 1
    )


def test_sort_tasks_respect_row_limit(spark, tmp_path, monkeypatch):
    """The input file is not splittable, and most of its rows are identical."""
    monkeypatch.setattr(flights, "_MOST_ROWS_PER_SORT", 200, raising=False)
    rows = [
        {"flight_date": "2024-03-01", "origin": f"A{min(n % 100, 20)}"}
        for n in range(1000)
    ]
    source_df = make_flights_df(spark, *rows)
    source_df.coalesce(1).write.parquet(f"{tmp_path}/in")
    loaded_df = flights.load_flights(spark, f"{tmp_path}/in", f"{tmp_path}/store")
    assert tuples_of(loaded_df) == tuples_of(source_df)
    for file in (tmp_path / "store").rglob("*.parquet"):
        origins = pq.ParquetFile(file).read()["origin"].to_pylist()
        assert len(origins) <= 200 and origins == sorted(origins)


@pytest.mark.parametrize("skip_unchanged, loads", [(False, 2), (True, 1)])
def test_reload_overwrites_previous_load_unless_skipped(
    spark, tmp_path, skip_unchanged, loads
):
    source_path = f"{tmp_path}/in"
    store = Store(spark, tmp_path / "store")
    for num_appends in (1, 2):
        make_flights_df(spark, {}, {}).write.mode("append").parquet(source_path)
        for _ in range(2):
            loaded_df = flights.load_flights(
                spark, source_path, store.location, skip_unchanged
            )
        assert (loaded_df.count(), len(store.versions())) == (
            2 * num_appends,
            loads * num_appends,
        )


@pytest.mark.parametrize(
    "load, line, stored",
    [
        (publishing.load_airline_profiles, {"carrier_code": "XA"}, ("XA", *[None] * 5)),
        (
            publishing.load_airplane_images,
            {"images": ["a", None]},
            (None, None, ["a", None]),
        ),
    ],
)
def test_json_lines_load_is_idempotent(spark, tmp_path, load, line, stored):
    (tmp_path / "lines.json").write_text(f"{json.dumps(line)}\n" * 2)
    for _ in range(2):
        assert (
            tuples_of(load(spark, f"{tmp_path}/lines.json", tmp_path / "store"))
            == [stored] * 2
        )


def test_second_delivery_part_requires_part_name(spark, tmp_path):
    march = {"loaded_on": date(2024, 3, 1)}
    first_df, second_df = (
        make_flights_df(spark, {"flight_num": flight_num, **march})
        for flight_num in "12"
    )
    flights.merge_deliveries(first_df, tmp_path)
    with pytest.raises(flights.DeliveryConflictError, match="2024-03-01"):
        flights.merge_deliveries(second_df, tmp_path)
    for _ in range(2):
        current_df = flights.merge_deliveries(second_df, tmp_path, part="second file")
    assert tuples_of(current_df, "flight_num", "reports") == [("1", 1), ("2", 1)]


def test_flights_without_new_reports_are_not_reaggregated(spark):
    """The stored table is seeded with duplicates that re-aggregation would collapse."""
    stored_df, new_df = (
        merges.to_flight_reports(
            make_flights_df(spark, *[{"flight_num": num} for num in flight_nums])
        )
        for flight_nums in ("1122", "23")
    )
    merged = tuples_of(merges.merge_reports(stored_df, new_df), "flight_num", "reports")
    assert merged == [("1", 1), ("1", 1), ("2", 3), ("3", 1)]


def test_stale_update_leaves_index_unchanged(spark, tmp_path):
    index = catalog.build_airplane_index(
        table(spark, "airplanes", [{"airplane_id": 1}]), tmp_path
    )
    for update_id, day, model, expected_changes in [
        (1, "2024-12-21", "new", 1),
        (2, "2024-12-20", "old", 0),
    ]:
        update = {
            "update_id": update_id,
            "airplane_id": 1,
            "put_at": at(day),
            "model": model,
        }
        changed_df = catalog.update_airplane_index(
            table(spark, "airplane_updates", [update]), tmp_path
        )
        assert changed_df.count() == expected_changes
    assert tuples_of(index.postings(), "token") == [("new",)]
    assert tuples_of(index.documents(), "model") == [("new",)]


def test_delivery_merge_is_idempotent_and_order_independent(spark, tmp_path):
    march_df = make_flights_df(
        spark,
        {"flight_num": "1", "arr_delay": 50.0, "loaded_on": date(2024, 3, 1)},
        {"flight_num": "2", "arr_delay": 7.0, "loaded_on": date(2024, 3, 1)},
        {"flight_num": "3", "flight_date": "2024-02-01", "loaded_on": date(2024, 3, 1)},
    )
    april_df = make_flights_df(
        spark, {"flight_num": "1", "loaded_on": date(2024, 4, 1)}
    )
    for delivery_df in (april_df, march_df, april_df, march_df):
        current_df = flights.merge_deliveries(delivery_df, tmp_path)
    merged = tuples_of(current_df, "flight_num", "arr_delay", "reports")
    assert merged == [("1", None, 2), ("2", 7.0, 1), ("3", None, 1)]


def test_delivery_rewrites_only_affected_month_partitions(spark, tmp_path):
    for month, days in [
        (3, ["2024-01-31", "2024-02-01"]),
        (4, ["2024-02-02", "2024-03-01"]),
    ]:
        reports = [
            {"flight_date": day, "loaded_on": date(2024, month, 1)} for day in days
        ]
        current_df = flights.merge_deliveries(
            make_flights_df(spark, *reports), tmp_path
        )
    rewritten = sorted(
        path.name for path in tmp_path.glob("current_flights/*delta*/*=*")
    )
    assert current_df.count() == 4 and rewritten == [
        "year_month=2024-02",
        "year_month=2024-03",
    ]


def test_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    airplanes_df = table(
        spark, "airplanes", [{"airplane_id": 1, "model": "A", "owner_name": "O"}]
    )
    newer = {"update_id": 1, "airplane_id": 1, "put_at": at("2024-12-21"), "model": "C"}
    older = {"update_id": 2, "airplane_id": 1, "put_at": at("2024-12-20"), "model": "B"}
    for updates in ([newer], [newer, older], [older]):
        catalog.create_catalog(airplanes_df, tmp_path)
        current_df = catalog.put_airplanes(
            table(spark, "airplane_updates", updates), tmp_path
        )
    assert tuples_of(current_df, "model", "owner_name", "update_id", "version") == [
        ("C", None, 1, 3)
    ]


def test_route_export_overwrites_previous_export(spark, tmp_path):
    export_path = tmp_path / "export"
    lookup_path = tmp_path / "lookup"
    publishing.publish_route_distances(
        make_flights_df(spark, {"origin": "OLD"}), export_path, lookup_path
    )
    rows = [
        {"origin": "A", "dest": "B", "distance": miles} for miles in (1.0, 0.0, 0.0)
    ]
    reloaded_df = publishing.publish_route_distances(
        make_flights_df(spark, *rows, {}), export_path, lookup_path
    )
    assert tuples_of(reloaded_df) == [(None, None, None), ("A", "B", 1 / 3)]
    assert len(Store(spark, export_path).read("route_distances").inputFiles()) == 1


def test_chart_feed_is_single_json_file(spark, tmp_path):
    rows = [
        {"flight_year": "2024", "flight_month": month} for month in ("3", "03", "NA")
    ]
    publishing.publish_monthly_feed(make_flights_df(spark, *rows), tmp_path)
    [file] = tmp_path.glob("feed/*/part-*")
    assert json.loads(file.read_text()) == [
        {"Month": None, "Year": 2024, "total_flights": 1, "is_mode": False},
        {"Month": 3, "Year": 2024, "total_flights": 2, "is_mode": True},
    ]


def test_invalid_rows_are_stored_with_reasons(spark, tmp_path):
    codes = dict.fromkeys(["carrier", "flight_num", "origin", "dest", "tail_num"], "X")
    valid_row = {
        **codes,
        "flight_date": "2024-02-29",
        "distance": 5.0,
        "loaded_on": date(2024, 3, 1),
    }
    resent_row = {**valid_row, "tail_num": "", "loaded_on": date(2024, 4, 1)}
    flights.validate_deliveries(
        make_flights_df(spark, valid_row, resent_row, resent_row), tmp_path
    )
    invalid_rows = tuples_of(
        Store(spark, tmp_path).read("offending_flights"), "copies", "reasons"
    )
    assert invalid_rows == [(2, ["missing_tail", "exact_repeats", "reported_before"])]


def test_malformed_page_requests_are_reported(spark, tmp_path):
    listing_key = {"origin": "A", "dest": "B", "flight_date": "2024-02-29"}
    offsets = [{"page_start": -1}, {"page_start": 15}, {}]
    rows = [
        {"request_id": i, **listing_key, **offset} for i, offset in enumerate(offsets)
    ]
    requests_df = table(spark, "page_requests", rows)
    pages_df = listings.serve_route_day_pages(
        requests_df, make_flights_df(spark, listing_key), tmp_path
    )
    malformed = tuples_of(
        Store(spark, tmp_path).read("malformed"), "request_id", "reason"
    )
    assert tuples_of(pages_df, "request_id", "position", "total") == [(2, 0, 1)]
    assert malformed == [(0, "negative_start"), (1, "empty_width")]


def test_compressed_export_is_parsed_and_malformed_lines_quarantined(spark, tmp_path):
    # The truncated line is synthetic test data.
    export_path = tmp_path / "features.jsonl.bz2"
    export_path.write_bytes(
        bz2.compress(b'{"ArrDelay": 5}\r\n\n{"ArrDelay": 5}\n{"ArrDel\n')
    )
    features_df = training.load_feature_lines(
        spark, str(export_path), tmp_path / "store"
    )
    quarantine_df = Store(spark, tmp_path / "store").read("quarantine")
    assert tuples_of(features_df, "arr_delay") == [(5.0,), (5.0,)]
    assert tuples_of(quarantine_df) == [('{"ArrDel', "not_a_json_object")]
    first_id, second_id = tuples_of(
        training.loaded_features(spark, tmp_path / "store"), "record_id"
    )
    assert first_id != second_id


def test_record_ids_are_independent_of_file_layout(spark, tmp_path):
    lines = [json.dumps({"ArrDelay": i % 7}) + "\n" for i in range(20)]
    layouts = {"one": [lines], "three": [lines[:12:-1], lines[:3], lines[3:13]]}
    for name, files in layouts.items():
        (tmp_path / name).mkdir()
        for i, content in enumerate(files):
            (tmp_path / name / f"{i}.json").write_text("".join(content))
        training.load_feature_lines(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}-store"
        )
    loaded_dfs = [
        training.loaded_features(spark, f"{tmp_path}/{name}-store") for name in layouts
    ]
    single_file_rows, multi_file_rows = map(tuples_of, loaded_dfs)
    assert (
        single_file_rows == multi_file_rows
        and len({record_id for record_id, *_ in single_file_rows}) == 20
    )


def test_tasks_are_queued_once_and_results_overwritten_per_day(
    spark, tmp_path, trained
):
    distances_df = spark.sql("SELECT 'A' AS origin, 'B' AS dest, 500D AS distance")
    form = dict(
        origin="A", dest="B", flight_date="2025-01-06", carrier="", dep_delay="5"
    )
    rows = [
        {**form, "form_id": 1, "posted_at": at("2024-12-20T23:59:59.999999")},
        {**form, "form_id": 2, "posted_at": at("2024-12-21"), "dep_delay": "soon"},
        {**form, "form_id": 3, "posted_at": at("2024-12-21"), "dest": "b"},
        {**form, "form_id": 4, "posted_at": at("2024-12-21")},
        {**form, "form_id": 5, "posted_at": at("2024-12-20")},
    ]
    model = DelayClassifier.load(spark, trained[0])
    queue_path = tmp_path / "tasks"

    def queue_and_score(forms: list[dict], *days: date):
        tasks_df = predictions.queue_tasks(
            table(spark, "prediction_forms", forms), distances_df, queue_path
        )
        results_df = predictions.score_days(
            tasks_df, model, tmp_path / "results", *days
        )
        return tuples_of(results_df.selectExpr("form_id", "prediction IS NOT NULL"))

    assert queue_and_score(rows[:3]) == [(1, True), (2, False)]
    day = date(2024, 12, 21)
    assert queue_and_score(rows, day, day) == [(1, True), (2, False), (4, True)]
    queue_store = Store(spark, queue_path)
    assert tuples_of(queue_store.read("tasks"), "form_id") == [(1,), (2,), (4,), (5,)]
    assert tuples_of(queue_store.read("quarantine"), "form_id", "reason") == [
        (3, "unknown_route")
    ]
