"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
)

from flightmill.functions.conditions import all_not_null
from flightmill.functions.numbers import is_finite
from flightmill.functions.text import is_filled
from flightmill.operators.paging import ROUTE_DAY_KEY
from flightmill.sources.schemas import ROUTE

# 2^14 HyperLogLog registers: at most 16 kB, with a standard error of 0.8%.
_REGISTER_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MERGE_BUCKETS = 256


def build_fleet_sketches(flights: DataFrame) -> DataFrame:
    """Count flights and build an HLL sketch of tail numbers per carrier and load date."""
    return (
        flights.where(is_filled("tail_num"))
        .groupBy("carrier", "loaded_on")
        .agg(
            count("*").alias("flights"),
            hll_sketch_agg("tail_num", _REGISTER_BITS).alias("tails"),
        )
    )


def approx_fleet_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate each carrier's fleet size per load date and overall (null ``loaded_on``)."""
    grouping_sets = [["carrier", "loaded_on"], ["carrier"]]
    return sketches.groupingSets(grouping_sets, "carrier", "loaded_on").agg(
        F.sum("flights").alias("flights"),
        hll_sketch_estimate(hll_union_agg("tails")).alias("approx_tails"),
    )


def approx_route_delay_quantiles(
    flights: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each route's arrival delay."""
    estimates = percentile_approx(
        "arr_delay", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    routes = (
        flights.where(is_finite("arr_delay") & all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .agg(count("*").alias("flights"), estimates.alias("estimates"))
    )
    quantile_cols = [
        get("estimates", i).alias(name) for i, name in enumerate(_QUANTILES)
    ]
    return routes.select(*ROUTE, "flights", *quantile_cols)


def approx_crowded_route_days(flights: DataFrame, share: float = 0.001) -> DataFrame:
    """Return all route days with at least ``share`` of the flights, and none below ``share / 2``.

    Frequent-items sketches are built in a single pass, and only the sketches are shuffled. A
    sketch that tracks k items has a count error below 3 / k of all rows, so k is chosen to keep
    that under ``share / 4``, and the filter threshold is set midway between the two bounds.
    """
    max_items_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    route_days = flights.where(all_not_null(*ROUTE_DAY_KEY)).select(*ROUTE_DAY_KEY)
    partial_sketches = (
        route_days.select(
            to_json(array(*ROUTE_DAY_KEY)).alias("listing"),
            (spark_partition_id() % _MERGE_BUCKETS).alias("lane"),
        )
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(listing, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("flights"),
        )
    )
    combine_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    frequent_items = expr(f"approx_top_k_estimate({combine_sql}, {top_k})")
    merged = partial_sketches.groupBy(lit(True)).agg(
        frequent_items.alias("commonest"), F.sum("flights").alias("all_flights")
    )
    key_values = from_json("item", "array<string>")
    return (
        merged.select(inline("commonest"), "all_flights")
        .where(col("count") >= 0.75 * share * col("all_flights"))
        .select(
            *[get(key_values, i).alias(name) for i, name in enumerate(ROUTE_DAY_KEY)],
            col("count").alias("approx_flights"),
            "all_flights",
        )
    )
