"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import io
import json
import math
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from statistics import fmean
from typing import Any

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, udf
from pyspark.sql.pandas.types import to_arrow_schema

from flightmill.sources.schemas import TABLES


def table(spark: SparkSession, name: str, rows: list[dict[str, Any]]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))
    return spark.createDataFrame(arrow_table, TABLES[name])


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_request_json(**overrides: Any) -> str:
    """Build the JSON payload of a valid synthetic prediction request, applying any overrides."""
    request = {
        "UUID": "u-1",
        "Timestamp": "2024-12-20T11:30:00.250000",
        "Carrier": "XA",
        "FlightDate": "2024-02-29",
        "FlightNum": "9",
        "Origin": "AAA",
        "Dest": "AAA",
        "DepDelay": 5.0,
        "Distance": 500.0,
        "DayOfMonth": 29,
        "DayOfWeek": 3,
        "DayOfYear": 60,
    }
    return json.dumps({**request, **overrides})


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to each input and return the results in order."""
    values = array(*[lit(value).cast(data_type) for value in inputs])
    results_df = spark.tvf.explode(values).select(function(col("col")).alias("result"))
    return [row["result"] for row in collect_rows(results_df)]


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


def get_shuffle_columns(frame: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    # Use a fresh DataFrame: an executed one lists each node in both the initial and final AQE plans.
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(frame.select("*"))
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that increments each time a task reads a row."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    count_read_udf = udf(
        lambda: read_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.where(count_read_udf()), read_counter


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as if every executor had been replaced."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def collect_rows(frame: DataFrame) -> list[dict[str, Any]]:
    """Collect all rows as plain dictionaries, with timestamps in UTC."""
    return _plain(frame.toArrow().to_pylist())


def tuples_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted(
        (tuple(row.values()) for row in collect_rows(selected_df)), key=_sort_key
    )


def query_duckdb_rows(data_dir: str, sql: str) -> list[dict[str, Any]]:
    """Run a DuckDB query against the tables in a data directory and return the rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return _plain(pa.table(connection.sql(sql)).to_pylist())


def assert_same_rows(
    actual: list[dict[str, Any]], expected: list[dict[str, Any]]
) -> None:
    """Assert that rows match in any order, with a tolerance for floats. Column order must match."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_plausible_predictions(rows: list[dict[str, Any]]) -> None:
    """Assert that most departures 60+ minutes late are predicted very late, and most early ones early."""
    late_matches = [row["prediction"] == 3 for row in rows if row["dep_delay"] >= 60]
    early_matches = [
        row["prediction"] in (0, 1) for row in rows if row["dep_delay"] < 0
    ]
    assert {row["prediction"] for row in rows} <= {0, 1, 2, 3}
    assert fmean(late_matches) >= 0.8 and fmean(early_matches) >= 0.8


def _plain(value: Any) -> Any:
    if isinstance(value, list):
        return [_plain(item) for item in value]
    if isinstance(value, dict):
        return {name: _plain(item) for name, item in value.items()}
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(value: Any) -> tuple:
    if isinstance(value, dict):
        return _sort_key(tuple(value.values()))
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0,) if value is None else (1, value)


def _values_match(left: Any, right: Any) -> bool:
    if type(left) is not type(right):
        return False
    if isinstance(left, dict):
        return list(left) == list(right) and all(
            _values_match(left[name], right[name]) for name in left
        )
    if isinstance(left, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
