"""Helpers for parsing command options and loading the inputs they refer to."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from flightmill.sources.store import Store
from flightmill.sources.tables import read_checked, read_json_lines

T = TypeVar("T")


def get_choice(name: str, choices: Mapping[str, T]) -> T:
    """Look up a choice by name, raising ``ValueError`` if it is unknown."""
    if name not in choices:
        raise ValueError(f"{name!r} is not one of: {', '.join(choices)}")
    return choices[name]


def parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    """Parse ``NAME=VALUE`` strings into a dict."""
    if malformed := [item for item in assignments if "=" not in item]:
        raise ValueError(f"expected NAME=VALUE, not {malformed}")
    return dict(item.split("=", 1) for item in assignments)


def flights(spark: SparkSession, path: str) -> DataFrame:
    """Read flight on-time performance records from Parquet."""
    return read_checked(spark, path, "on_time_performance")


def load_airplanes(spark: SparkSession, path: str) -> DataFrame:
    """Read airplane catalog records from JSON lines."""
    return read_json_lines(spark, path, "airplanes")


def load_distances(spark: SparkSession, path: str) -> DataFrame:
    """Read the route distance lookup table from a store."""
    return Store(spark, path).read("route_distances")
