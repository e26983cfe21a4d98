"""Each named query that has a DuckDB statement must return exactly the rows of that statement."""

import pytest

from flightmill.plans import (
    models_sql,
    predictions_sql,
    reports_sql,
    upkeep_sql,
    visits_sql,
)
from flightmill.plans.named import get_named_queries
from tests.support import (
    assert_same_rows,
    simulate_executor_loss,
    get_physical_plan,
    collect_rows,
    query_duckdb_rows,
)

QUERIES = get_named_queries()
SQL_STATEMENTS = {
    name: statement
    for module in (models_sql, predictions_sql, reports_sql, upkeep_sql, visits_sql)
    for name in QUERIES
    if (statement := getattr(module, f"{name.upper()}_SQL", None))
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_duckdb(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    expected = query_duckdb_rows(data_dir, SQL_STATEMENTS[name])
    assert expected
    assert_same_rows(collect_rows(result), expected)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "flight_lookup",
        "flight_quality_report",
        "feature_vectors",
        "merge_flight_delivery",
        "search_airplanes",
        "search_flights",
    ],
)
def test_query_matches_duckdb_without_broadcasts(
    spark, data_dir, without_broadcasts, name
):
    assert_same_rows(
        collect_rows(QUERIES[name](spark, data_dir)),
        query_duckdb_rows(data_dir, SQL_STATEMENTS[name]),
    )


@pytest.mark.parametrize("name", ["flight_listing_pages", "search_airplanes"])
def test_query_recovers_from_executor_loss(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    expected = query_duckdb_rows(data_dir, SQL_STATEMENTS[name])
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize(
    "name",
    [
        "monthly_chart_feed",
        "manufacturer_chart_document",
        "delay_dashboard_totals",
        "flights_per_airplane",
        "flight_listing_pages",
        "load_flights",
        "merge_flight_delivery",
        "search_airplanes",
    ],
)
def test_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    assert_same_rows(
        collect_rows(result), query_duckdb_rows(empty_dir, SQL_STATEMENTS[name])
    )
