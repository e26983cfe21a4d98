"""Read-only commands: searches, lookups, SQL and named queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightmill.commands import options
from flightmill.jobs import flights as flight_jobs
from flightmill.operators import lookups, paging, replies
from flightmill.plans.named import get_named_queries
from flightmill.search import corpus
from flightmill.search.index import SearchIndex
from flightmill.sources.store import Store
from flightmill.sources.tables import register_views

_SEARCHES = {
    "flights": (corpus.FLIGHTS, corpus.BY_TIMETABLE),
    "flights-ranked": (corpus.FLIGHTS, corpus.BY_DATE_THEN_RELEVANCE),
    "airplanes": (corpus.AIRPLANES, corpus.BY_RELEVANCE),
    "airplanes-by-owner": (corpus.AIRPLANES, corpus.BY_OWNER_THEN_RELEVANCE),
}


def search(
    spark: SparkSession,
    *,
    index: str,
    kind: str,
    where: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Show one page of search results matching --where FIELD=TEXT.

    --kind is flights, flights-ranked, airplanes or airplanes-by-owner.
    """
    search_corpus, order = options.get_choice(kind, _SEARCHES)
    return SearchIndex(spark, index, search_corpus).search(
        order, start, **options.parse_assignments(where)
    )


def flight(
    spark: SparkSession, *, store: str, carrier: str, day: str, number: str
) -> DataFrame:
    """Show one flight from the flight store, using the earliest leg if there are several."""
    flights_df = flight_jobs.read_stored_flights(spark, store, day)
    filters = {"carrier": carrier, "flight_num": number}
    return lookups.find_one(flights_df, filters, lookups.FLIGHT_DETAILS)


def route_day(
    spark: SparkSession,
    *,
    store: str,
    origin: str,
    dest: str,
    day: str,
    start: int = 0,
    end: int = paging.FLIGHTS_PER_PAGE,
) -> DataFrame:
    """Show one page of the stored flights between two airports on a given day."""
    flights_df = flight_jobs.read_stored_flights(spark, store, day)
    route_flights_df = lookups.find(flights_df, {"origin": origin, "dest": dest})
    return paging.get_page(route_flights_df, paging.ROUTE_DAY_ORDER, start, end)


def poll(spark: SparkSession, *, store: str, request: str) -> DataFrame:
    """Poll a request by UUID and return WAIT, or OK with the stored response."""
    responses_df = lookups.find(
        Store(spark, store).read("responses"), {"request_uuid": request}
    )
    request_df = spark.createDataFrame([(request,)], "request_uuid string")
    return replies.build_live_poll_replies(request_df, responses_df).select("reply")


def responses(spark: SparkSession, *, store: str, day: str) -> DataFrame:
    """List the responses stored by the scoring stream on a given ISO date."""
    responses_df = Store(spark, store).read("responses")
    return lookups.filter_by_day(responses_df, "stored_at", date.fromisoformat(day))


def find(
    spark: SparkSession,
    *,
    store: str,
    table: str,
    where: Sequence[str] = (),
    order: Sequence[str] = (),
    start: int = 0,
    end: int = paging.FLIGHTS_PER_PAGE,
) -> DataFrame:
    """Show one page of a table filtered by --where COLUMN=VALUE; empty values match anything."""
    filters = options.parse_assignments(where)
    filtered_df = lookups.find(
        Store(spark, store).read(table), filters, skip_blank=True
    )
    return paging.get_page(filtered_df, [*order, *filtered_df.columns], start, end)


def sql(spark: SparkSession, *, store: str, statement: str) -> DataFrame:
    """Run Spark SQL over the tables of a store."""
    table_store = Store(spark, store)
    register_views(
        **{name: table_store.read(name) for name in table_store.snapshot().tables}
    )
    return spark.sql(statement)


def query(spark: SparkSession, *, name: str, data: str) -> DataFrame:
    """Run a named query over a directory of input tables."""
    return options.get_choice(name, get_named_queries())(spark, data)
