"""Turning categories into numbers.

Vocabularies are tables: they are counted in one pass, numbered by a distributed sort, stored
beside the model and applied by joins. Their size is therefore not limited by any one machine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    desc,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StructType

from flightmill.functions.delays import route_key
from flightmill.functions.numbers import finite_or_null
from flightmill.operators.joins import broadcast_if_small
from flightmill.operators.ranking import with_positions
from flightmill.sources.schemas import DAY_COLUMNS, ROUTE
from flightmill.sources.scratch import create_scratch_folder

CATEGORIES = ("carrier", *DAY_COLUMNS, *ROUTE, "route")
_SPARSE_VECTOR = 0


def model_input(name: str) -> Column:
    """The value of a model input: the column of that name, or the route key made from its ends."""
    return route_key() if name == "route" else col(name)


def category_counts(rows: DataFrame, features: Sequence[str] = CATEGORIES) -> DataFrame:
    """The ``frequency`` of each non-null value, as a text ``label``, of each ``feature``.

    Whole days and whole routes are counted first, so that only their totals are turned into labels.
    """
    days = [name for name in DAY_COLUMNS if name in features]
    ends = [name for name in ROUTE if name in features or "route" in features]
    others = [name for name in features if name not in (*days, *ends, "route")]
    sets = [names for names in (days, ends, *([name] for name in others)) if names]
    totals = rows.groupingSets(sets, *days, *ends, *others).agg(
        count("*").alias("_rows")
    )
    labels = [model_input(name).cast("string").alias(name) for name in features]
    return (
        totals.select("_rows", *labels)
        .unpivot("_rows", list(features), "feature", "label")
        .where(col("label").isNotNull())
        .groupBy("feature", "label")
        .agg(zeroifnull(F.sum("_rows")).alias("frequency"))
    )


def category_indexes(
    rows: DataFrame, features: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Add ``label_index`` to the counts: from 0, by frequency descending and then by label."""
    counts = category_counts(rows, features)
    ranked = with_positions(counts, ["feature"], [desc("frequency"), "label"])
    return ranked.select(
        *counts.columns, col("position").cast("int").alias("label_index")
    )


def one_hot_names(
    rows: DataFrame, numeric: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Number the numeric inputs and every 'category=value' in the rows, from 0 by ``name``."""
    indicators = category_counts(rows, categories).select(
        _one_hot_name("feature", "label").alias("name")
    )
    numbers = rows.sparkSession.tvf.explode(lit(list(numeric))).toDF("name")
    ranked = with_positions(indicators.unionByName(numbers), [], ["name"])
    return ranked.select("name", col("position").cast("int").alias("index"))


def _one_hot_name(feature: Column | str, label: Column | str) -> Column:
    return concat(feature, lit("="), label)


def _join_key(value: Column, feature: Column, features: Sequence[str]) -> Column:
    """A hash of the value that is another one for each of the features."""
    return xxhash64(value).bitwiseXOR(array_position(lit(list(features)), feature))


def _join_vocabulary(
    rows: DataFrame, vocabulary: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Add each value's entry in ``vocabulary(name, entry)`` as ``_<feature>``, or null.

    All the joins share one broadcast.
    """
    for feature, value in values.items():
        known = _one_hot_name(lit(feature), value.cast("string")) == col("_name")
        rows = rows.join(vocabulary.toDF("_name", f"_{feature}"), known, "left").drop(
            "_name"
        )
    return rows


class IndexEncoder:
    """Encodes each category as its :func:`category_indexes` number; other inputs stay as they are.

    A value that has no number gets the next one: the count of its feature's labels.
    """

    def __init__(self, indexes: DataFrame, categories: Sequence[str] = CATEGORIES):
        self.indexes = indexes
        counted = dict(indexes.groupBy("feature").count().collect())
        self.sizes = {feature: counted.get(feature, 0) for feature in categories}
        self._vocabulary = broadcast_if_small(
            indexes.select("feature", "label", "label_index")
        )

    def encode(
        self, rows: DataFrame, layout: Sequence[str], **inputs: Column
    ) -> DataFrame:
        """Add ``features``, the inputs in ``layout`` order, and the number of ``unseen`` values.

        An input comes from the column of its name, unless it is given as a keyword.
        """
        value = {name: inputs.get(name, model_input(name)) for name in layout}
        categories = {name: value[name] for name in self.sizes if name in value}
        indexes = {
            name: coalesce(f"_{name}", lit(self.sizes[name])) for name in categories
        }
        numbers = [indexes.get(name, value[name]).cast("double") for name in layout]
        return self._with_indexes(rows, categories).select(
            *rows.columns,
            array(*numbers).alias("features"),
            sum(isnull(f"_{name}").cast("int") for name in categories).alias("unseen"),
        )

    def _with_indexes(self, rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add each value's number as ``_<feature>``, or null.

        A join on one whole number is far cheaper than one on a text. Values are therefore joined by
        their hash, and then compared in a form that does not make them part of the key. The key
        also tells the features apart, so all features of a kind share one scan of the vocabulary.
        """
        kinds = {
            feature: "long" if isinstance(field.dataType, IntegralType) else "string"
            for feature, field in zip(values, rows.select(*values.values()).schema)
        }
        value, label = col("_value"), col("_label")
        for feature, kind in kinds.items():
            alike = [name for name in kinds if kinds[name] == kind]
            known = self._labels_as(kind, alike).toDF(
                "_feature", "_label", f"_{feature}"
            )
            key = _join_key(value, lit(feature), alike)
            same = (key == _join_key(label, col("_feature"), alike)) & value.between(
                label, label
            )
            rows = rows.withColumn("_value", values[feature].cast(kind)).join(
                known, same, "left"
            )
            rows = rows.drop("_feature", "_label", "_value")
        return rows

    def _labels_as(self, kind: str, features: Sequence[str]) -> DataFrame:
        """The vocabulary of these features with labels of this type; '07' is not the number 7."""
        typed = col("label").try_cast(kind)
        is_wanted = col("feature").isin(*features) & (
            typed.cast("string") == col("label")
        )
        return self._vocabulary.where(is_wanted).withColumn("label", typed)


class OneHotEncoder:
    """Encodes rows sparsely by their :func:`one_hot_names`. An unknown value adds nothing."""

    def __init__(
        self, names: DataFrame, numeric: Sequence[str], categories: Sequence[str]
    ):
        self.names = names
        self.numeric = tuple(numeric)
        self.categories = tuple(categories)
        self.dimensions = names.count()
        self._numeric_indexes = dict(names.where(col("name").isin(*numeric)).collect())
        self._vocabulary = broadcast_if_small(names)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add ``indices``, ascending, and ``feature_values``, for finite non-zero values only."""
        entries = {f"{name}=": (col(f"_{name}"), lit(1.0)) for name in self.categories}
        for name in self.numeric:
            value = finite_or_null(col(name).cast("double"))
            entries[name] = (when(value != 0, self._numeric_indexes[name]), value)
        # The names of one category share a beginning, so their place in the order is known here.
        in_order = [entries[name] for name in sorted(entries)]
        indices = [coalesce(index, lit(-1)) for index, _ in in_order]
        values = [
            when(index.isNotNull(), value).otherwise(0.0) for index, value in in_order
        ]
        codes = {name: col(name) for name in self.categories}
        return _join_vocabulary(rows, self._vocabulary, codes).select(
            *rows.columns,
            array_remove(array(*indices), -1).alias("indices"),
            array_remove(array(*values), 0.0).alias("feature_values"),
        )

    def vectorize(self, rows: DataFrame, *kept: str) -> DataFrame:
        """Write the ``kept`` columns with the encoding as a sparse ML vector, ``features``.

        SQL cannot cast to a vector, but Parquet reads a struct of a vector's parts back as one.
        """
        parts = struct(
            lit(_SPARSE_VECTOR).cast("byte").alias("type"),
            lit(self.dimensions).alias("size"),
            "indices",
            col("feature_values").alias("values"),
        )
        path = f"{create_scratch_folder(rows.sparkSession, 'vectors')}/examples"
        self.encode(rows).select(*kept, parts.alias("features")).write.parquet(path)
        schema = StructType([rows.schema[name] for name in kept]).add(
            "features", VectorUDT()
        )
        return rows.sparkSession.read.schema(schema).parquet(path)


def with_weighted_sum(
    rows: DataFrame,
    weights: DataFrame,
    numeric: Sequence[str],
    categories: Sequence[str],
) -> DataFrame:
    """Add ``weighted_sum``: the row's one-hot encoding times ``weights(name, weight)``.

    It is null where a number is. Null and unknown categories add nothing.
    """
    slopes = dict(weights.where(col("name").isin(*numeric)).collect())
    terms = [col(name) * slopes[name] for name in numeric]
    terms += [coalesce(f"_{name}", lit(0.0)) for name in categories]
    found = _join_vocabulary(
        rows, broadcast_if_small(weights), {name: col(name) for name in categories}
    )
    return found.select(*rows.columns, sum(terms).alias("weighted_sum"))
