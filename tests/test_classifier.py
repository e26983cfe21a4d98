"""Tests for the delay classifier: held-out accuracy, persistence, tuning and saved stage import."""

from collections import Counter
from operator import itemgetter
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, StringIndexer, VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from flightmill.jobs import training
from flightmill.ml import classifier
from flightmill.ml.classifier import FEATURE_LAYOUT, DelayClassifier, ForestSettings
from flightmill.ml.encoding import IndexEncoder
from flightmill.ml.importing import UnusableStages
from flightmill.ml.records import prepare_classifier_records
from flightmill.operators.messages import filter_accepted_lines, parse_training_lines
from flightmill.plans import models
from flightmill.plans.common_sql import TRAINING_LINES_SQL, bucket
from flightmill.plans.models_sql import FEATURE_NULL_PROFILE_SQL, FEATURE_VECTORS_SQL
from flightmill.sources.store import Store
from flightmill.sources.tables import read_table, table_path
from tests.support import (
    assert_same_rows,
    with_read_counter,
    get_physical_plan,
    collect_rows,
    query_duckdb_rows,
    table,
    tuples_of,
)


def make_record(number: int, **overrides) -> dict:
    """Build a record whose arrival delay is determined by its departure delay and carrier."""
    dep_delay = float(number * 7 % 100 - 40)
    is_slow_carrier = number % 3 == 0
    return {
        "record_id": number,
        "dep_delay": dep_delay,
        "arr_delay": dep_delay + 20 * is_slow_carrier,
        "distance": 500.0,
        "carrier": "XS" if is_slow_carrier else "XA",
        "origin": "AAA",
        "dest": "BBB",
        **dict.fromkeys(["day_of_month", "day_of_week", "day_of_year"], 1 + number % 2),
        **overrides,
    }


@pytest.fixture(scope="module")
def few_records(spark):
    return table(spark, "delay_features", [make_record(i) for i in range(600)])


def majority_class_fraction(buckets) -> float:
    counts = Counter(buckets)
    return max(counts.values()) / counts.total()


def test_held_out_accuracy_beats_majority_class_baseline(trained):
    _, report = trained
    held_out = tuples_of(report.scored.where("held_out"), "bucket", "prediction")
    accuracy = fmean(label == prediction for label, prediction in held_out)
    assert 0.27 <= len(held_out) / report.usable <= 0.33
    assert report.scores == {"accuracy": pytest.approx(accuracy)}
    assert accuracy >= majority_class_fraction(label for label, _ in held_out) + 0.1


def test_training_report_accounts_for_every_record(trained, training_dir):
    _, report = trained
    usable_rows = query_duckdb_rows(
        training_dir, f"SELECT record_id, bucket FROM ({FEATURE_VECTORS_SQL})"
    )
    null_profile = query_duckdb_rows(training_dir, FEATURE_NULL_PROFILE_SQL)
    assert_same_rows(
        collect_rows(report.scored.select("record_id", "bucket")), usable_rows
    )
    assert report.left_out == len(
        query_duckdb_rows(training_dir, "FROM delay_features")
    ) - len(usable_rows)
    assert report.null_counts == {
        row["column_name"]: row["null_count"] for row in null_profile
    }


def test_scores_unseen_categories_but_not_null_features(spark, trained):
    cases = [
        {"carrier": "", "day_of_week": -9},
        {"origin": "never seen"},
        {"carrier": None},
        {"dep_delay": None},
    ]
    rows = [
        make_record(i, **{"dep_delay": 200.0, **overrides})
        for i, overrides in enumerate(cases)
    ]
    scored_df = DelayClassifier.load(spark, trained[0]).classify(
        table(spark, "delay_features", rows)
    )
    assert tuples_of(scored_df, "record_id", "prediction") == [
        (0, 3),
        (1, 3),
        (2, None),
        (3, None),
    ]


def test_departure_delay_has_highest_feature_importance(spark, trained):
    ranking = collect_rows(DelayClassifier.load(spark, trained[0]).feature_importance())
    assert [row["position"] for row in ranking] == list(range(1, 10))
    assert ranking[0]["feature"] == "dep_delay"
    assert sum(row["importance"] for row in ranking) == pytest.approx(1)


def test_saved_model_generalizes_to_another_export(spark, trained, training_dir):
    export_df = filter_accepted_lines(
        parse_training_lines(read_table(spark, training_dir, "feature_lines"))
    )
    confusion_matrix = collect_rows(training.evaluate_classifier(export_df, trained[0]))
    usable_sql = f"""SELECT {bucket("arr_delay")} AS bucket FROM ({TRAINING_LINES_SQL})
        WHERE reason IS NULL AND isfinite(arr_delay + dep_delay + distance)
        AND carrier || origin || dest || day_of_month || day_of_week || day_of_year IS NOT NULL"""
    buckets = [row["bucket"] for row in query_duckdb_rows(training_dir, usable_sql)]
    correct_count = sum(
        row["records"] for row in confusion_matrix if row["bucket"] == row["prediction"]
    )
    assert len(confusion_matrix) == 16
    assert {
        row["bucket"]: row["bucket_records"] for row in confusion_matrix
    } == Counter(buckets)
    assert confusion_matrix[0]["accuracy"] == pytest.approx(
        correct_count / len(buckets)
    )
    assert confusion_matrix[0]["accuracy"] >= majority_class_fraction(buckets) + 0.1


def test_reloaded_model_gives_same_predictions(spark, few_records, tmp_path):
    examples_df, encoder = training.encode_for_classifier(few_records)
    model = DelayClassifier.fit(examples_df, encoder, ForestSettings(trees=3))
    assert model.publish(tmp_path) == 1
    loaded_model = DelayClassifier.load(spark, tmp_path)
    assert tuples_of(loaded_model.classify(few_records)) == tuples_of(
        model.classify(few_records)
    )


def test_each_categorical_value_has_its_own_bin(spark, tmp_path):
    """The input has more routes than training records, and only two weekdays."""
    rows = [make_record(i, dest=f"D{i}") for i in range(90)]
    training.publish_classifier(table(spark, "delay_features", rows), tmp_path)
    nodes_df = spark.read.parquet(
        f"{Store(spark, tmp_path).snapshot().path('forest')}/data"
    )
    splits_df = nodes_df.select(
        "nodeData.split.featureIndex", "nodeData.split.numCategories"
    )
    bin_counts = {
        FEATURE_LAYOUT[feature_index]: count
        for feature_index, count in tuples_of(splits_df)
        if count > 0
    }
    day_bin_counts = dict.fromkeys(["day_of_month", "day_of_week", "day_of_year"], 3)
    assert {"route", "carrier"} <= bin_counts.keys()
    assert (
        bin_counts.items()
        <= {"carrier": 3, "dest": 91, "route": 91, **day_bin_counts}.items()
    )


def test_training_fails_without_usable_records(spark, tmp_path):
    unusable_df = table(
        spark, "delay_features", [make_record(1, arr_delay=float("nan"))]
    )
    with pytest.raises(ValueError, match="no usable record"):
        training.train_classifier(unusable_df, tmp_path)


def test_tuning_saves_model_with_most_accurate_depth(spark, few_records, tmp_path):
    trials = collect_rows(training.tune_classifier(few_records, tmp_path))
    trials_by_depth = {
        depth: [row for row in trials if row["max_depth"] == depth]
        for depth in (3, 5, 7)
    }
    best_depth = max(
        trials_by_depth,
        key=lambda depth: fmean(row["accuracy"] for row in trials_by_depth[depth]),
    )
    assert [
        sum(row["test_records"] for row in rows) for rows in trials_by_depth.values()
    ] == [600] * 3
    assert [row for row in trials if row["chosen"]] == trials_by_depth[best_depth]
    assert DelayClassifier.load(spark, tmp_path).forest.getMaxDepth() == best_depth


def test_large_dataset_trains_on_aggregated_counts(
    spark, few_records, tmp_path, monkeypatch
):
    monkeypatch.setattr(classifier, "_MOST_ROWS_FOR_SPARK_ML", 100)
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("row by row")
    )
    report = training.train_classifier(few_records, tmp_path)
    assert report.usable == 600 and report.scores["accuracy"] >= 0.9
    loaded_model = DelayClassifier.load(spark, tmp_path)
    unseen_df = table(
        spark, "delay_features", [make_record(1, dep_delay=200.0, carrier="never seen")]
    )
    assert tuples_of(loaded_model.classify(unseen_df), "prediction") == [(3,)]
    assert (loaded_model.forest.getNumTrees, loaded_model.forest.getMaxDepth()) == (
        20,
        5,
    )
    assert loaded_model.feature_importance().first().feature == "dep_delay"


def test_large_dataset_training_uses_only_two_full_scans(few_records, monkeypatch):
    monkeypatch.setattr(classifier, "_MOST_ROWS_FOR_SPARK_ML", 100)
    examples_df, encoder = training.encode_for_classifier(few_records)
    examples_df, read_counter = with_read_counter(examples_df)
    DelayClassifier.fit(examples_df, encoder, ForestSettings(trees=2, max_depth=2))
    assert 2 * 600 <= read_counter.value < 3 * 600


def test_large_dataset_is_encoded_without_sorting(spark, few_records, monkeypatch):
    sorted_df, encoder = training.encode_for_classifier(few_records)
    monkeypatch.setattr(
        classifier, "in_training_order", lambda _: pytest.fail("ordered")
    )
    replicated_df = spark.range(501).crossJoin(F.broadcast(few_records))
    large_df = replicated_df.withColumn("record_id", col("record_id") + 600 * col("id"))
    examples_df = classifier.build_training_examples(
        prepare_classifier_records(large_df), encoder
    )
    counts_df = examples_df.groupBy(
        col("record_id") % 600, "bucket", "features"
    ).count()
    assert examples_df.dtypes == sorted_df.dtypes
    assert tuples_of(counts_df) == [(*example, 501) for example in tuples_of(sorted_df)]


def test_categories_match_exactly_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda text: length(text).cast("long"))
    labels = {"carrier": ["XA", "XS"], "day_of_week": ["01", "2", "Mon"]}
    indexes = [
        (name, label, i) for name in labels for i, label in enumerate(labels[name])
    ]
    indexes = spark.createDataFrame(
        indexes, "feature string, label string, label_index int"
    )
    df = table(
        spark,
        "delay_features",
        [make_record(0), make_record(1), make_record(3, carrier="xs")],
    )
    encoded_df = IndexEncoder(indexes, list(labels)).encode(df, list(labels))
    assert tuples_of(encoded_df, "features", "unseen") == [
        ([0, 1], 0),
        ([1, 3], 1),
        ([2, 1], 1),
    ]


def test_vocabulary_is_scanned_once_each_for_string_and_numeric_features(
    spark, few_records, trained
):
    scored_df = DelayClassifier.load(spark, trained[0]).classify(few_records)
    scored_df.collect()
    final_plan = get_physical_plan(scored_df).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("BroadcastHashJoin"),
        final_plan.count("Scan parquet"),
    ) == (7, 2)


@pytest.mark.parametrize("broadcast", [True, False])
def test_label_indexes_are_scoped_per_feature(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    labels = {
        "origin": ["A", "B", ""],
        "dest": ["B", "7"],
        "day_of_week": ["7", "-1"],
        "day_of_month": ["+1", "2", "7"],
    }
    indexes = [
        (name, label, i) for name in labels for i, label in enumerate(labels[name])
    ]
    indexes = spark.createDataFrame(
        indexes, "feature string, label string, label_index int"
    )
    values = [
        ("B", "B", 7, 7),
        ("B", "B", 7, 7),
        ("", "A", -1, 1),
        ("7", "7", 2, 2),
        (None,) * 4,
    ]
    df = table(spark, "delay_features", [dict(zip(labels, row)) for row in values])
    encoder = IndexEncoder(indexes, list(labels))
    assert tuples_of(encoder.encode(df, list(labels)), "features", "unseen") == [
        *[([1, 0, 0, 2], 0)] * 2,
        ([2, 2, 1, 3], 2),
        ([3, 1, 2, 1], 2),
        ([3, 2, 2, 3], 4),
    ]
    assert encoder.encode(df.limit(0), list(labels)).isEmpty()


def test_imported_stages_match_original_pipeline_predictions(
    spark, few_records, tmp_path
):
    legacy_names = {
        "arr_delay": "ArrDelay",
        "dep_delay": "DepDelay",
        "carrier": "Carrier",
    }
    edges = [-float("inf"), -10.0, 20.0, float("inf")]
    stages = [
        Bucketizer(splits=edges, inputCol="ArrDelay", outputCol="label"),
        StringIndexer(
            inputCol="Carrier", outputCol="number", stringOrderType="alphabetDesc"
        ),
        VectorAssembler(inputCols=["number", "DepDelay", "number"], outputCol="vector"),
        RandomForestClassifier(featuresCol="vector", numTrees=3, seed=1),
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        few_records.withColumnsRenamed(legacy_names)
    )
    for stage in pipeline_model.stages[1:]:
        stage.save(f"{tmp_path}/old/{stage.uid}")
    with pytest.raises(UnusableStages, match="Bucketizer"):
        training.import_classifier(spark, f"{tmp_path}/old", f"{tmp_path}/new")

    pipeline_model.stages[0].save(f"{tmp_path}/old/buckets")
    training.import_classifier(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    imported_model = DelayClassifier.load(spark, f"{tmp_path}/new")
    expected_df = pipeline_model.transform(few_records.withColumnsRenamed(legacy_names))
    columns = ("record_id", "prediction")
    assert imported_model.edges == [-10.0, 20.0]
    assert tuples_of(imported_model.classify(few_records), *columns) == tuples_of(
        expected_df, *columns
    )


def test_archived_forest_predictions_match_manual_tree_traversal(spark, training_dir):
    stages, trees = (
        sorted(
            pq.read_table(table_path(training_dir, name)).to_pylist(),
            key=itemgetter(key),
        )
        for name, key in [
            ("saved_model_stages", "stage_id"),
            ("saved_forest_trees", "tree_id"),
        ]
    )
    labels = {
        stage["stage_name"].removesuffix("_index"): stage["labels"] for stage in stages
    }
    forest = [{node["node_no"]: node for node in tree["nodes"]} for tree in trees]

    def encode_feature(row: dict, name: str) -> float:
        known_labels = labels.get(name.title().replace("_", ""))
        return (
            [*known_labels, str(row[name])].index(str(row[name]))
            if known_labels
            else row[name]
        )

    def predict_probabilities(tree: dict, features: list[float]) -> np.ndarray:
        node = tree[0]
        while node["left_child"] >= 0:
            value = features[node["feature_index"]]
            split = node["split_values"]
            goes_left = (
                value <= split[0] if node["num_categories"] < 0 else value in split
            )
            node = tree[node["left_child" if goes_left else "right_child"]]
        return np.divide(node["class_counts"], sum(node["class_counts"]))

    predictions_df = models.import_archived_classifier(spark, training_dir)
    records_df = prepare_classifier_records(
        read_table(spark, training_dir, "delay_features")
    )
    rows = collect_rows(predictions_df.join(records_df, ["record_id", "bucket"]))
    assert len(rows) == records_df.count()
    for row in rows:
        features = [encode_feature(row, name) for name in FEATURE_LAYOUT]
        assert (
            row["prediction"]
            == sum(predict_probabilities(tree, features) for tree in forest).argmax()
        )
