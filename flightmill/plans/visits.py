"""Batch processing of logged page requests: lookups, listings and searches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightmill.jobs import listings
from flightmill.operators import lookups, paging, replies
from flightmill.search import corpus
from flightmill.search.answers import paginate_hits, count_hits
from flightmill.session import run_concurrently
from flightmill.sources.schemas import AIRPLANE_FIELDS
from flightmill.sources.scratch import create_scratch_folder
from flightmill.sources.tables import read_flights, read_table, ensure_parallelism

_SEARCHES = {
    "flight_search": ("on_time_performance", corpus.FLIGHTS),
    "airplane_search": ("airplanes", corpus.AIRPLANES),
}


def _load_visits(spark: SparkSession, data_dir: str, page_kind: str) -> DataFrame:
    return lookups.filter_by_page_kind(
        read_table(spark, data_dir, "page_requests"), page_kind
    )


def _load_search_inputs(
    spark: SparkSession, data_dir: str, page_kind: str
) -> tuple[DataFrame, DataFrame, corpus.Corpus]:
    table, search_corpus = _SEARCHES[page_kind]
    return (
        _load_visits(spark, data_dir, page_kind),
        ensure_parallelism(read_table(spark, data_dir, table)),
        search_corpus,
    )


def flight_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested flight by carrier, date and flight number."""
    requests = _load_visits(spark, data_dir, "flight")
    return lookups.answer_flight_lookups(requests, read_flights(spark, data_dir))


def poll_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's status and its prediction, if one was available at request time."""
    responses = read_table(spark, data_dir, "prediction_responses")
    return lookups.answer_polls(_load_visits(spark, data_dir, "poll"), responses)


def poll_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each poll result as the JSON response expected by the client."""
    return replies.build_logged_poll_replies(poll_request_status(spark, data_dir))


def responses_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions stored on each requested day."""
    responses = read_table(spark, data_dir, "prediction_responses")
    return lookups.get_responses_for_days(
        _load_visits(spark, data_dir, "day_results"), responses
    )


def route_day_flights_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of flights for each route-day request, and report malformed requests."""
    requests = _load_visits(spark, data_dir, "route_day")
    flights = read_flights(spark, data_dir)
    return listings.serve_route_day_pages(
        requests, flights, create_scratch_folder(spark, "listings")
    )


def malformed_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route-day requests with invalid pagination offsets."""
    return paging.find_malformed_pages(_load_visits(spark, data_dir, "route_day"))


def page_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and next and previous page offsets for each route-day request."""
    requests = _load_visits(spark, data_dir, "route_day")
    return paging.page_navigation(requests, read_flights(spark, data_dir))


def paging_base_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the pagination parameters from each request URL."""
    return paging.paging_base_urls(read_table(spark, data_dir, "page_requests"))


def flight_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sort key of each page of the full timetable."""
    return paging.compute_page_boundaries(read_flights(spark, data_dir))


def search_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of hits for each flight search, in timetable order."""
    search_inputs = _load_search_inputs(spark, data_dir, "flight_search")
    return paginate_hits(
        *search_inputs, order=corpus.BY_TIMETABLE, shown=corpus.BY_TIMETABLE
    )


def search_flights_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of hits for each flight search, sorted by date, then relevance."""
    search_inputs = _load_search_inputs(spark, data_dir, "flight_search")
    return paginate_hits(
        *search_inputs, order=corpus.BY_DATE_THEN_RELEVANCE, shown=corpus.BY_TIMETABLE
    )


def search_airplanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of hits for each airplane search, sorted by relevance."""
    search_inputs = _load_search_inputs(spark, data_dir, "airplane_search")
    return paginate_hits(
        *search_inputs, order=corpus.BY_RELEVANCE, shown=["airplane_id", "tail_num"]
    )


def search_airplanes_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of full records for each airplane search, sorted by owner, then relevance."""
    search_inputs = _load_search_inputs(spark, data_dir, "airplane_search")
    output_columns = ["airplane_id", *AIRPLANE_FIELDS]
    return paginate_hits(
        *search_inputs, order=corpus.BY_OWNER_THEN_RELEVANCE, shown=output_columns
    )


def search_hit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits and pages of each flight or airplane search."""

    def compute_totals(page_kind: str) -> DataFrame:
        hit_counts = count_hits(*_load_search_inputs(spark, data_dir, page_kind))
        id_column, *metric_columns = hit_counts.columns
        return hit_counts.select(
            id_column, lit(page_kind).alias("page_kind"), *metric_columns
        )

    flight_totals, airplane_totals = run_concurrently(
        spark, [partial(compute_totals, kind) for kind in _SEARCHES]
    )
    return flight_totals.unionByName(airplane_totals)
