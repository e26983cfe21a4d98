"""Manufacturer shares and entity resolution for manufacturer names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    left,
    lit,
    min_by,
    overlay,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    unhex,
)

from flightmill.functions.numbers import percentage
from flightmill.functions.text import plain_words, truncate_label
from flightmill.operators.graphs import connected_components
from flightmill.operators.joins import broadcast_if_small
from flightmill.operators.ranking import largest
from flightmill.sources.scratch import materialize

CHART_BARS = 10
CHART_LABEL_WIDTH = 14
MIN_FUZZY_MATCH_LENGTH = 6


def manufacturer_totals(airplanes: DataFrame) -> DataFrame:
    """Count airplanes per raw manufacturer name."""
    return airplanes.groupBy("manufacturer").agg(count("*").alias("total"))


def with_share(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each row's ``total`` as a percentage of the sum of all ``totals``."""
    with_grand_total = df.withColumn("_all", totals.agg(F.sum("total")).scalar())
    share = percentage(col("total"), col("_all"))
    return with_grand_total.select(*df.columns, share.alias("percentage_total"))


def top_manufacturers(airplanes: DataFrame, limit: int = CHART_BARS) -> DataFrame:
    """Return the top manufacturers by airplane count, ranked from 1, with their overall share."""
    totals = manufacturer_totals(airplanes)
    return with_share(largest(totals, "total", ["manufacturer"], limit), totals)


def manufacturer_chart_document(airplanes: DataFrame) -> DataFrame:
    """Build the single-row manufacturer chart document: sorted bars and the maximum total."""
    label = truncate_label(col("manufacturer"), CHART_LABEL_WIDTH).alias("label")
    bar = struct("manufacturer", label, "total", "percentage_total").alias("bar")
    sorted_bars = sort_array(collect_list(struct("position", bar)))
    return top_manufacturers(airplanes).agg(
        sorted_bars["bar"].alias("chart_data"), F.max("total").alias("max_total")
    )


def resolve_manufacturers(airplanes: DataFrame) -> DataFrame:
    """Add ``resolved_manufacturer`` (the most frequent spelling) and ``group_airplanes``.

    Names are normalized to lowercase words. Two names match if one is a whole-word prefix of the
    other, or if both meet the minimum length and are one edit apart. Matches are clustered
    transitively. Names without a letter or digit stay unresolved.
    """
    spellings = materialize(
        manufacturer_totals(airplanes)
        .withColumn("name", plain_words(col("manufacturer")))
        .withColumn("node", _digest(col("name")))
    ).where(col("name") != "")
    components = connected_components(
        _link_similar_names(spellings.select("name", "node").distinct())
    )
    members = materialize(
        spellings.join(components, "node", "left").select(
            "manufacturer", "total", coalesce("component", "node").alias("maker")
        )
    )
    canonical_name = min_by("manufacturer", struct(-col("total"), "manufacturer"))
    clusters = materialize(
        members.groupBy("maker").agg(
            canonical_name.alias("resolved_manufacturer"),
            F.sum("total").alias("group_airplanes"),
        )
    )
    name_mapping = materialize(members.join(clusters, "maker").drop("maker", "total"))
    return airplanes.join(
        broadcast_if_small(name_mapping), "manufacturer", "left"
    ).select(*airplanes.columns, "resolved_manufacturer", "group_airplanes")


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _link_similar_names(names: DataFrame) -> DataFrame:
    """Build edges between similar names via equi-joins on variants, avoiding pairwise comparison.

    A name's variants are its whole-word prefixes and single-character deletions. A variant equal
    to another name yields an edge. Names with the same deletion variant at the same position differ
    by a substitution; such a group has at most one name per character of the alphabet, and each is
    linked to the group's minimum node.

    The distinct name lengths are collected to the driver so that variants are only generated when
    a name of a compatible length exists. This keeps unusually long values cheap to process.
    """
    name = col("name")
    pos = col("at")
    length = F.length("name")
    length_counts = dict(names.groupBy(length).count().collect())
    prefixes = (
        names.withColumn("at", explode(lit(sorted(length_counts)).cast("array<int>")))
        .where((pos < length) & (substr(name, pos + 1, lit(1)) == " "))
        .select("node", _digest(left(name, pos)).alias("other"))
    )
    candidate_lengths = [
        n for n in length_counts if length_counts[n] > 1 or n - 1 in length_counts
    ]
    deletion_variants = (
        names.where((length >= MIN_FUZZY_MATCH_LENGTH) & length.isin(candidate_lengths))
        .withColumn("at", explode(sequence(lit(1), length)))
        .withColumn("other", _digest(overlay(name, lit(""), pos, lit(1))))
    )
    deletions = deletion_variants.where(length > MIN_FUZZY_MATCH_LENGTH).select(
        "node", "other"
    )
    shorter_name_edges = prefixes.unionByName(deletions).join(
        names.select(col("node").alias("other")), "other", "left_semi"
    )
    substitution_edges = (
        deletion_variants.groupBy("at", "other")
        .agg(collect_list("node").alias("nodes"))
        .where(size("nodes") > 1)
        .select(explode("nodes").alias("node"), array_min("nodes").alias("other"))
    )
    return shorter_name_edges.unionByName(substitution_edges)
