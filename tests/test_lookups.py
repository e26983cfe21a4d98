"""Tests for point lookups, pagination, predicate pushdown and column pruning."""

import json
from datetime import date

import pytest

from flightmill.operators import lookups, paging, replies
from flightmill.plans import reports
from flightmill.sources.tables import read_flights, read_table
from tests.support import at, get_physical_plan, collect_rows, table, tuples_of


@pytest.fixture
def flights(spark):
    rows = [("XA", "1000"), ("XA", None), ("XA", "0900"), ("xa", "0100"), ("", "0200")]
    return table(
        spark, "on_time_performance", [{"carrier": c, "dep_time": t} for c, t in rows]
    )


def test_blank_criteria_are_ignored_only_with_skip_blank(flights):
    assert lookups.find(flights, {"carrier": ""}).count() == 1
    assert lookups.find(flights, {"carrier": "XA", "origin": None}).count() == 0
    assert (
        lookups.find(flights, {"carrier": "XA", "origin": ""}, skip_blank=True).count()
        == 3
    )


def test_find_one_returns_first_match_or_empty_result(flights):
    first_match_df = lookups.find_one(flights, {"carrier": "XA"}, ["dep_time"])
    assert tuples_of(first_match_df, "dep_time") == [("0900",)]
    assert lookups.find_one(flights, {"carrier": "ZZ"}).isEmpty()


def test_filter_by_day_excludes_next_midnight(spark):
    times = [
        "2024-12-19T23:59:59.999999",
        "2024-12-20",
        "2024-12-20T23:59:59.999999",
        "2024-12-21",
    ]
    responses_df = table(
        spark, "prediction_responses", [{"stored_at": at(time)} for time in times]
    )
    day_df = lookups.filter_by_day(responses_df, "stored_at", date(2024, 12, 20))
    assert tuples_of(day_df, "stored_at") == [(at(times[1]),), (at(times[2]),)]


def test_poll_reply_contains_predicted_class_once_stored(spark):
    response = {
        "request_uuid": "u",
        "stored_at": at("2024-12-20T12:00"),
        "prediction": 2.0,
    }
    polls = [
        {
            "request_id": hour,
            "request_uuid": "u",
            "requested_at": at(f"2024-12-20T{hour}:00"),
        }
        for hour in (11, 13)
    ]
    tables = table(spark, "page_requests", polls), table(
        spark, "prediction_responses", [response]
    )
    (_, early_reply), (_, late_reply) = tuples_of(
        replies.build_logged_poll_replies(lookups.answer_polls(*tables))
    )
    assert json.loads(early_reply) == {"status": "WAIT", "id": "u"}
    assert (
        json.loads(late_reply)["status"] == "OK"
        and json.loads(late_reply)["prediction"]["prediction"] == 2
    )


def test_consecutive_pages_cover_full_listing(spark):
    pages = [
        collect_rows(paging.get_page(spark.range(7), ["id"], start, start + 3))
        for start in (0, 3, 6, 9)
    ]
    assert sum(pages, []) == [{"id": i, "listing_size": 7} for i in range(7)]


@pytest.mark.parametrize("start, end", [(-1, 5), (5, 5), (5, 2)])
def test_get_page_rejects_invalid_offsets(flights, start, end):
    with pytest.raises(ValueError, match="0 <= start < end"):
        paging.get_page(flights, ["dep_time"], start, end)


def test_filters_are_pushed_down_to_scan(spark, data_dir):
    route_df = lookups.find(
        read_flights(spark, data_dir), {"origin": "AAA", "dest": "BBB"}
    )
    responses_df = read_table(spark, data_dir, "prediction_responses")
    day_df = lookups.filter_by_day(responses_df, "stored_at", date(2024, 12, 20))
    assert "EqualTo(origin,AAA), EqualTo(dest,BBB)" in get_physical_plan(route_df)
    assert "GreaterThanOrEqual(stored_at" in get_physical_plan(day_df)


def test_report_prunes_unused_columns(spark, data_dir):
    plan = get_physical_plan(reports.busy_routes_top20(spark, data_dir))
    assert "ReadSchema: struct<origin:string,dest:string>" in plan
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan
