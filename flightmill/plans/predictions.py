"""Real-time and batch prediction plans for submitted forms."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get_json_object
from pyspark.sql.streaming import StreamingQuery

from flightmill.jobs import predictions, training
from flightmill.ml.classifier import DelayClassifier
from flightmill.ml.regressors import LinearDelayModel
from flightmill.operators import replies
from flightmill.operators.forms import (
    REQUEST_MONDAY_INDEX,
    build_form_responses,
    enrich_forms,
    filter_rejected_forms,
)
from flightmill.operators.lookups import find
from flightmill.plans.inputs import (
    build_distance_lookup,
    stored_classifier,
    load_training_records,
)
from flightmill.session import run_concurrently
from flightmill.sources.scratch import create_scratch_folder
from flightmill.sources.store import Store
from flightmill.sources.tables import read_table, ensure_parallelism
from flightmill.sources.topics import FolderTopic
from flightmill.streaming.runner import StreamOptions
from flightmill.streaming.scoring import classify_requests, open_response_store


def _load_forms_and_distances(
    spark: SparkSession, data_dir: str, endpoint: str
) -> tuple[DataFrame, DataFrame]:
    forms = find(
        read_table(spark, data_dir, "prediction_forms"), {"endpoint": endpoint}
    )
    return ensure_parallelism(forms), build_distance_lookup(spark, data_dir)


def refused_prediction_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw forms rejected for an unknown route or invalid date, across all endpoints."""
    forms = read_table(spark, data_dir, "prediction_forms")
    distances = build_distance_lookup(spark, data_dir)
    return filter_rejected_forms(
        enrich_forms(forms, distances, monday=REQUEST_MONDAY_INDEX)
    )


def submit_realtime_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid real-time form as a request and return it with its message payload."""
    folder = create_scratch_folder(spark, "submissions")
    topic = FolderTopic(spark, f"{folder}/topic")
    forms, distances = _load_forms_and_distances(spark, data_dir, "realtime")
    requests = predictions.submit_requests(forms, distances, topic, f"{folder}/refused")
    published_id = get_json_object("payload", "$.UUID").alias("request_uuid")
    published = topic.read().select(published_id, "payload")
    return requests.join(published, "request_uuid").select(*requests.columns, "payload")


def _submit_forms(
    forms: DataFrame, distances: DataFrame, data_dir: str
) -> tuple[DataFrame, Callable[[], StreamingQuery], Store]:
    """Publish real-time forms as requests.

    Returns the requests, a callable that starts the scoring stream, and the response store.
    """
    spark = forms.sparkSession
    folder = create_scratch_folder(spark, "realtime")
    topic = FolderTopic(spark, f"{folder}/topic")
    submit = partial(
        predictions.submit_requests, forms, distances, topic, f"{folder}/refused"
    )
    model_path, requests = run_concurrently(
        spark, [partial(stored_classifier, spark, data_dir), submit]
    )
    store = open_response_store(spark, f"{folder}/served")
    options = StreamOptions(drain=True)
    start_scoring = partial(
        classify_requests, topic.stream(), model_path, store.location, options
    )
    return requests, start_scoring, store


def realtime_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run real-time forms through the topic, scoring stream and store, and return the responses."""
    forms, distances = _load_forms_and_distances(spark, data_dir, "realtime")
    _, start_scoring, store = _submit_forms(forms, distances, data_dir)
    start_scoring().awaitTermination()
    enriched = enrich_forms(forms, distances, monday=REQUEST_MONDAY_INDEX)
    return build_form_responses(enriched, store.read("responses"))


def realtime_form_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted form's submit reply and its poll replies before and after scoring."""
    forms, distances = _load_forms_and_distances(spark, data_dir, "realtime")
    requests, start_scoring, store = _submit_forms(forms, distances, data_dir)
    submitted = replies.build_submit_replies(requests).withColumnRenamed(
        "reply", "submit_reply"
    )
    first_poll = replies.build_live_poll_replies(submitted, store.read("responses"))
    first_poll = first_poll.select(
        *submitted.columns, col("reply").alias("first_reply")
    )
    start_scoring().awaitTermination()
    return replies.build_live_poll_replies(first_poll, store.read("responses")).select(
        *first_poll.columns,
        col("reply").alias("last_reply"),
        "status",
        col("response.Route").alias("route"),
        col("response.DepDelay").alias("dep_delay"),
        "response.prediction",
    )


def queue_batch_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each valid batch form as a task for its submission date."""
    forms, distances = _load_forms_and_distances(spark, data_dir, "batch")
    return predictions.queue_tasks(
        forms, distances, create_scratch_folder(spark, "tasks")
    )


def score_daily_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions for all queued tasks, then rescore the latest day like a daily run."""
    steps = [
        partial(step, spark, data_dir)
        for step in (queue_batch_tasks, stored_classifier)
    ]
    tasks, model_path = run_concurrently(spark, steps)
    model = DelayClassifier.load(spark, model_path)
    output_path = create_scratch_folder(spark, "results")
    results = predictions.score_days(tasks, model, output_path)
    if latest_day := tasks.agg(F.max("task_day")).first()[0]:
        results = predictions.score_days(
            tasks, model, output_path, latest_day, latest_day
        )
    output_cols = [
        "carrier",
        "flight_date",
        "route",
        "dep_delay",
        "distance",
        "prediction",
    ]
    return results.select("form_id", "task_day", *output_cols)


def regress_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay in minutes for each valid regression form."""
    folder = create_scratch_folder(spark, "regression")
    training.train_form_regressor(
        ensure_parallelism(load_training_records(spark, data_dir)), f"{folder}/model"
    )
    model = LinearDelayModel.load(spark, f"{folder}/model")
    forms, distances = _load_forms_and_distances(spark, data_dir, "regress")
    return predictions.predict_form_delays(forms, distances, model, f"{folder}/refused")
