"""Pagination and navigation links for sorted listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from flightmill.functions.conditions import first_failure_reason
from flightmill.functions.numbers import integer_divide
from flightmill.functions.text import strip_pagination_params
from flightmill.operators.joins import prefilter, salted_join
from flightmill.operators.ranking import (
    Order,
    explode_range,
    top_n_by_depth,
    last_per_key,
    running_totals,
)
from flightmill.sources.scratch import materialize

# Page sizes for flight and airplane listings.
FLIGHTS_PER_PAGE = 15
AIRPLANES_PER_PAGE = 5

ROUTE_DAY_KEY = ("origin", "dest", "flight_date")
ROUTE_DAY_ORDER = (
    "dep_time",
    "arr_time",
    "carrier",
    "flight_num",
    "tail_num",
    "air_time",
    "distance",
)
TIMETABLE_ORDER = ("flight_date", "dep_time", "carrier", "flight_num")

# Rows with equal sort keys are only kept together within a bucket of this many input rows.
_ROWS_PER_BUCKET = 10_000


def get_page(
    df: DataFrame, order: Order, start: int = 0, end: int = FLIGHTS_PER_PAGE
) -> DataFrame:
    """Return one page of a sorted listing by offset, adding ``listing_size`` to every row.

    For large offsets, use keyset pagination instead: see :func:`compute_page_boundaries`.
    """
    if not 0 <= start < end:
        raise ValueError(f"a page needs 0 <= start < end, not {start} and {end}")
    page = df.orderBy(*order).offset(start).limit(end - start)
    return page.withColumn("listing_size", df.agg(count("*")).scalar())


def page_count(total: Column, page_size: int) -> Column:
    """Return the number of pages needed for ``total`` rows."""
    return integer_divide(total + page_size - 1, page_size)


def get_non_empty_pages(
    requests: DataFrame, totals: DataFrame, listing_keys: Sequence[str]
) -> DataFrame:
    """Return the requests for non-empty pages, adding ``total`` and clamping ``end`` to it.

    ``requests`` must contain ``request_id``, the ``listing_keys`` columns, ``start`` and ``end``.
    """
    joined = salted_join(
        requests.where(col("start") >= 0), totals, listing_keys, "request_id"
    )
    clamped = joined.withColumn("end", least("end", "total"))
    return materialize(clamped.where(col("start") < col("end")))


def join_page_rows(
    pages: DataFrame, ranked: DataFrame, listing_keys: Sequence[str]
) -> DataFrame:
    """Join each page from :func:`get_non_empty_pages` to the ``ranked`` rows in its range."""
    page_positions = explode_range(pages, "position", col("start"), col("end"))
    return salted_join(
        page_positions, ranked, [*listing_keys, "position"], "request_id"
    )


def _normalize_page_requests(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        *ROUTE_DAY_KEY,
        coalesce("page_start", lit(0)).cast("long").alias("start"),
        coalesce("page_end", lit(FLIGHTS_PER_PAGE)).cast("long").alias("end"),
    )


def _count_by_route_day(flights: DataFrame) -> DataFrame:
    return flights.groupBy(*ROUTE_DAY_KEY).agg(count("*").alias("total"))


def answer_route_day_pages(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the requested page of flights for each request's origin, destination and date."""
    candidates = prefilter(
        flights.select(*ROUTE_DAY_KEY, *ROUTE_DAY_ORDER), requests, ROUTE_DAY_KEY
    )
    pages = get_non_empty_pages(
        _normalize_page_requests(requests),
        _count_by_route_day(candidates),
        ROUTE_DAY_KEY,
    )
    depths = materialize(pages.groupBy(*ROUTE_DAY_KEY).agg(F.max("end").alias("depth")))
    ranked = top_n_by_depth(candidates, depths, ROUTE_DAY_KEY, ROUTE_DAY_ORDER)
    page_rows = join_page_rows(pages, ranked, ROUTE_DAY_KEY)
    return page_rows.select("request_id", "position", "total", *ROUTE_DAY_ORDER)


def find_malformed_pages(requests: DataFrame) -> DataFrame:
    """Return the route-day requests with invalid page offsets, along with the reason."""
    start, end = col("start"), col("end")
    reason = first_failure_reason(
        {"negative_start": start < 0, "empty_width": end <= start}
    )
    return (
        _normalize_page_requests(requests)
        .withColumn("reason", reason)
        .where(isnotnull("reason"))
        .select(
            "request_id", start.alias("page_start"), end.alias("page_end"), "reason"
        )
    )


def page_navigation(
    requests: DataFrame, flights: DataFrame, step: int = FLIGHTS_PER_PAGE
) -> DataFrame:
    """Return the total row count and next/previous page offsets for each route-day request."""
    totals = _count_by_route_day(prefilter(flights, requests, ROUTE_DAY_KEY))
    bounds = ("start", "end")
    links = salted_join(
        _normalize_page_requests(requests), totals, ROUTE_DAY_KEY, "request_id", "left"
    ).select(
        "request_id",
        coalesce("total", lit(0)).alias("total"),
        *[(col(bound) + step).alias(f"next_{bound}") for bound in bounds],
        *[
            greatest(col(bound) - step, lit(0)).alias(f"prev_{bound}")
            for bound in bounds
        ],
    )

    def has_flights(link: str) -> Column:
        start = col(f"{link}_start")
        end = col(f"{link}_end")
        return (start >= 0) & (end > 0) & (col("total") > start)

    return links.withColumns(
        {f"has_{link}": has_flights(link) for link in ("next", "prev")}
    )


def paging_base_urls(visits: DataFrame) -> DataFrame:
    """Strip pagination parameters from each visited URL to get the base URL for page links."""
    url = col("url")
    is_airplane_search = col("page_kind") == "airplane_search"
    base_url = when(is_airplane_search, strip_pagination_params(url, "&")).otherwise(
        strip_pagination_params(url, "?")
    )
    return visits.withColumn("base_url", base_url).select(
        "request_id", "base_url", (col("base_url") != url).alias("stripped")
    )


def compute_page_boundaries(
    df: DataFrame,
    order: Sequence[str] = TIMETABLE_ORDER,
    page_size: int = FLIGHTS_PER_PAGE,
) -> DataFrame:
    """Return the first sort key of every page of the listing, sorted by ``order``, nulls last.

    For keyset pagination, filter from a page's key and skip ``equal_before`` rows.
    As with any sort, the input is shuffled once but read twice. Its row order must be
    deterministic across task retries, so pass a file scan or materialize it first.
    """
    # Break ties by input position so that a skewed sort key is split across partitions. Set the
    # partition count explicitly, or AQE would coalesce them because identical rows take few bytes.
    bucket = integer_divide(monotonically_increasing_id(), _ROWS_PER_BUCKET)
    keys = df.select(*order, bucket.alias("_lane"))
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(keys.rdd.getNumPartitions(), shuffle_partitions)
    ranked = running_totals(
        keys, [], [*map(asc_nulls_last, order), "_lane"], slices=num_partitions
    )

    # Assign each row to the page boundary at or after it, then keep the earliest row with the
    # greatest sort key, which is that page's first key.
    position = col("before")
    start = col("page") * page_size
    next_page = page_count(position, page_size)
    candidates = (
        ranked.drop("_lane").withColumn("page", next_page).where(start < col("total"))
    )
    sort_keys = [expr for name in order for expr in (isnull(name), name)]
    boundaries = last_per_key(candidates, ["page"], [*sort_keys, -position])

    # If several pages start with the same key, its first occurrence is assigned to the earliest.
    key_runs = boundaries.groupBy(*order, "total").agg(
        F.min("before").alias("before"), count("*").alias("_pages")
    )
    pages = explode_range(key_runs, "page", next_page, next_page + col("_pages"))
    return pages.select(
        start.alias("page_start"),
        least(col("total") - start, lit(page_size)).cast("int").alias("page_rows"),
        *order,
        (start - position).alias("equal_before"),
    )
