"""Jobs that serve logged requests for paginated flight listings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from flightmill.operators import paging
from flightmill.session import run_concurrently
from flightmill.sources.store import Store


def serve_route_day_pages(
    requests: DataFrame, flights: DataFrame, report_location: str
) -> DataFrame:
    """Serve route-day page requests and write malformed requests to ``report_location``."""
    spark = requests.sparkSession
    build_pages = partial(paging.answer_route_day_pages, requests, flights)
    write_malformed = partial(
        Store(spark, report_location).replace,
        malformed=paging.find_malformed_pages(requests),
    )
    return run_concurrently(spark, [build_pages, write_malformed])[0]
