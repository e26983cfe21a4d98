"""Tests for nested flight history and fleet documents."""

import pytest

from flightmill.operators import documents, fleets
from flightmill.plans.reports_sql import FLIGHTS_PER_AIRPLANE_SQL
from flightmill.sources.tables import read_flights
from tests.support import (
    assert_same_rows,
    collect_rows,
    query_duckdb_rows,
    table,
    tuples_of,
)


@pytest.fixture(scope="module")
def histories(data_dir):
    return query_duckdb_rows(data_dir, FLIGHTS_PER_AIRPLANE_SQL)


def test_hot_key_handling_preserves_flight_histories(spark, data_dir, histories):
    sizes = [len(history["flights"]) for history in histories]
    assert min(sizes) < 150 < max(sizes)
    histories_df = documents.flights_per_airplane(
        read_flights(spark, data_dir), crowded_from=150
    )
    assert_same_rows(collect_rows(histories_df), histories)


def test_history_parts_cover_full_history(spark, data_dir, histories):
    parts = collect_rows(
        documents.flight_history_parts(read_flights(spark, data_dir), part_size=7)
    )
    expected = [
        {
            "tail_num": history["tail_num"],
            "part": start // 7,
            "flights": history["flights"][start : start + 7],
            "flight_count": len(history["flights"]),
        }
        for history in histories
        for start in range(0, len(history["flights"]), 7)
    ]
    assert_same_rows(parts, expected)


def test_missing_tail_numbers_are_counted_but_not_listed(spark):
    rows = [
        {"carrier": "XA", "tail_num": tail_num} for tail_num in ("Q1", "Q1", "", None)
    ]
    flights_df = table(spark, "on_time_performance", [*rows, {"carrier": None}])
    assert tuples_of(fleets.fleet_per_carrier(flights_df)) == [
        (None, [], 1),
        ("XA", ["Q1"], 3),
    ]
