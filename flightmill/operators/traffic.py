"""Traffic and delay aggregations and rankings over flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    grouping_id,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from flightmill.functions.conditions import all_of, all_not_null, sum_where
from flightmill.functions.dates import year_month
from flightmill.functions.delays import DELAY_EDGES, delay_class
from flightmill.functions.json_text import json_text
from flightmill.functions.numbers import finite_or_null, is_finite, whole_part
from flightmill.functions.text import is_filled
from flightmill.operators.graphs import shortest_paths
from flightmill.operators.ranking import largest, with_positions
from flightmill.sources.schemas import ROUTE
from flightmill.sources.scratch import materialize

DASHBOARD_CLASSES = ("early", "slightly_early", "slightly_late", "very_late")


def flights_by_month(flights: DataFrame) -> DataFrame:
    """Count flights per year and month, in chronological order.

    Pre-aggregates on the raw values so that only the distinct ones are parsed.
    """
    period_cols = ["flight_year", "flight_month"]
    raw_counts = flights.groupBy(*period_cols).count()
    months = raw_counts.groupBy(
        *[whole_part(col(name)).alias(name) for name in period_cols]
    )
    return months.agg(F.sum("count").alias("total_flights")).orderBy(*period_cols)


def monthly_chart_feed(monthly_totals: DataFrame) -> DataFrame:
    """Return one row with monthly totals as a chronological JSON array, flagging the peak month."""
    month = struct("flight_year", "flight_month", "total_flights")
    aggregated = monthly_totals.agg(
        sort_array(collect_list(month)).alias("months"),
        F.max("total_flights").alias("max_flights"),
    )
    bars = transform(
        "months",
        lambda entry: struct(
            entry["flight_month"].alias("Month"),
            entry["flight_year"].alias("Year"),
            entry["total_flights"].alias("total_flights"),
            (entry["total_flights"] == col("max_flights")).alias("is_mode"),
        ),
    )
    return aggregated.select(json_text(bars).alias("feed"), "max_flights")


def weekday_carrier_delay(flights: DataFrame) -> DataFrame:
    """Compute the mean carrier-caused delay per day of the week."""
    delay = finite_or_null("carrier_delay")
    raw_totals = flights.groupBy("day_of_week").agg(
        F.sum(delay).alias("minutes"), count(delay).alias("delays")
    )
    return (
        raw_totals.groupBy(whole_part(col("day_of_week")).alias("day_of_week"))
        .agg(try_divide(F.sum("minutes"), F.sum("delays")).alias("avg_carrier_delay"))
        .orderBy("day_of_week")
    )


def route_totals(flights: DataFrame) -> DataFrame:
    """Compute the flight count and mean distance per directed route. Supports streaming input."""
    return flights.groupBy(*ROUTE).agg(
        count("*").alias("flights"), avg(finite_or_null("distance")).alias("distance")
    )


def route_distances(flights: DataFrame) -> DataFrame:
    """Return the mean distance of each directed route, or null if no flight reports one."""
    return route_totals(flights).drop("flights")


def busy_routes(flights: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` routes by flight count, ranked from 1."""
    return largest(route_totals(flights).drop("distance"), "flights", ROUTE, limit)


def rank_routes(totals: DataFrame) -> DataFrame:
    """Rank all rows of :func:`route_totals` by descending flight count, starting at 1."""
    ranked = with_positions(totals, [], [desc("flights"), *ROUTE])
    return ranked.withColumn("position", col("position") + 1)


def shortest_route_distances(distances: DataFrame) -> DataFrame:
    """Compute shortest paths over :func:`route_distances` for all connected airport pairs."""
    routes = materialize(
        distances.where((col("origin") != col("dest")) & (col("distance") > 0))
    ).select(*ROUTE, "distance")
    paths = shortest_paths(routes.toDF("source", "target", "length"))
    direct = routes.withColumnRenamed("distance", "direct_distance")
    return paths.toDF(*ROUTE, "distance", "fewest_legs").join(
        direct, list(ROUTE), "left"
    )


def busy_airports_by_month(flights: DataFrame, limit: int = 20) -> DataFrame:
    """Return each month's top ``limit`` airports by departures plus arrivals, ranked from 1."""
    month = year_month(col("flight_date")).alias("year_month")
    route_counts = flights.groupBy(month, *ROUTE).count()
    airport_counts = (
        route_counts.unpivot(["year_month", "count"], list(ROUTE), "end", "airport")
        .where(all_not_null("year_month", "airport"))
        .groupBy("year_month", "airport")
        .agg(
            sum_where("count", col("end") == "origin").alias("departures"),
            sum_where("count", col("end") == "dest").alias("arrivals"),
            F.sum("count").alias("movements"),
        )
    )
    rank_window = Window.partitionBy("year_month").orderBy(desc("movements"), "airport")
    return (
        airport_counts.withColumn("position", row_number().over(rank_window))
        .where(col("position") <= limit)
        .select(
            "year_month", "position", "airport", "departures", "arrivals", "movements"
        )
    )


def delay_dashboard_totals(flights: DataFrame) -> DataFrame:
    """Build a cube of flight counts, delay classes and mean delay by carrier, origin and month.

    The cube expands its input eightfold, so flights are pre-aggregated to the finest grain first.
    """
    dimensions = ["carrier", "origin", "year_month"]
    delay = finite_or_null("arr_delay")
    pre_aggregated = (
        flights.withColumn("year_month", year_month(col("flight_date")))
        .groupBy(*dimensions, delay_class(delay).alias("bucket"))
        .agg(count("*").alias("flights"), F.sum(delay).alias("minutes"))
    )
    class_counts = [
        sum_where("flights", col("bucket") == bucket).alias(name)
        for bucket, name in enumerate(DASHBOARD_CLASSES)
    ]
    arrival_count = F.sum(when(col("bucket").isNotNull(), col("flights")))
    totals = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("grouping_level"),
        F.sum("flights").alias("flights"),
        *class_counts,
        (F.sum("minutes") / arrival_count).alias("avg_arr_delay"),
    )
    return totals.select(
        "grouping_level", *dimensions, "flights", *DASHBOARD_CLASSES, "avg_arr_delay"
    )


def airplane_delay_chains(
    flights: DataFrame, min_delay: float = DELAY_EDGES[-1]
) -> DataFrame:
    """Find runs of two or more consecutive late legs per airplane and day.

    A leg is late if its arrival delay is at least ``min_delay``. Records are first deduplicated
    to one row per leg, so a window partition holds at most one row per departure time.
    """
    day_key = ["tail_num", "flight_date"]
    legs = (
        flights.where(
            is_finite("arr_delay") & all_of(map(is_filled, [*day_key, "dep_time"]))
        )
        .groupBy(*day_key, "dep_time")
        .agg(F.max("arr_delay").alias("delay"))
    )
    is_late = col("delay") >= min_delay
    run_id = count_if(~is_late).over(Window.partitionBy(*day_key).orderBy("dep_time"))
    return (
        legs.withColumn("run", run_id)
        .where(is_late)
        .groupBy(*day_key, "run")
        .agg(
            F.min("dep_time").alias("first_dep_time"),
            F.max("dep_time").alias("last_dep_time"),
            count("*").cast("int").alias("legs"),
            F.sum("delay").alias("total_delay"),
        )
        .where(col("legs") >= 2)
        .drop("run")
    )
