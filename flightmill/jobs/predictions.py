"""Prediction jobs for submitted forms: streaming via a topic, daily batch, and regression."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flightmill.functions.dates import utc_day
from flightmill.functions.delays import route_key
from flightmill.functions.numbers import whole_number
from flightmill.ml.classifier import DelayClassifier
from flightmill.ml.regressors import LinearDelayModel
from flightmill.operators.forms import (
    MODEL_MONDAY_INDEX,
    REQUEST_MONDAY_INDEX,
    filter_accepted_forms,
    enrich_forms,
    get_model_input_overrides,
    filter_rejected_forms,
)
from flightmill.operators.messages import encode_requests
from flightmill.session import run_concurrently
from flightmill.sources.schemas import REQUEST_COLUMNS
from flightmill.sources.store import Store, Table
from flightmill.sources.topics import Topic

_DAY_COLUMN = "task_day"


def submit_requests(
    forms: DataFrame, distances: DataFrame, topic: Topic, quarantine: str
) -> DataFrame:
    """Publish a request for each accepted form and return the requests keyed by ``form_id``.

    A rerun publishes the same UUIDs, which the scoring stream treats as redeliveries.
    """
    enriched = enrich_forms(forms, distances, monday=REQUEST_MONDAY_INDEX)
    requests = filter_accepted_forms(enriched).select("form_id", *REQUEST_COLUMNS)
    publish = partial(topic.publish, encode_requests(requests, message_id="form_id"))
    run_concurrently(
        forms.sparkSession,
        [publish, partial(_quarantine_rejected_forms, enriched, quarantine)],
    )
    return requests


def _quarantine_rejected_forms(enriched: DataFrame, location: str) -> None:
    rejected = filter_rejected_forms(enriched)
    store = Store(enriched.sparkSession, location).create(
        quarantine=Table(rejected, ["form_id"])
    )
    store.append(quarantine=rejected)


def queue_tasks(forms: DataFrame, distances: DataFrame, location: str) -> DataFrame:
    """Append accepted forms that are not yet in the task table and return the full table."""
    enriched = enrich_forms(forms, distances, monday=REQUEST_MONDAY_INDEX)
    task_day = utc_day(col("requested_at")).alias(_DAY_COLUMN)
    tasks = (
        filter_accepted_forms(enriched)
        .select("form_id", task_day, *REQUEST_COLUMNS)
        .drop("request_uuid")
    )
    rejected = filter_rejected_forms(enriched)
    store = Store(forms.sparkSession, location).create(
        tasks=Table(tasks, partition_by=[_DAY_COLUMN]),
        quarantine=Table(rejected, ["form_id"]),
    )
    new_tasks = tasks.join(store.read("tasks"), "form_id", "left_anti").hint(
        "rebalance", _DAY_COLUMN
    )
    return store.append(tasks=new_tasks, quarantine=rejected).read("tasks")


def score_days(
    tasks: DataFrame,
    model: DelayClassifier,
    location: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Classify the tasks from ``start_date`` to ``end_date``, inclusive.

    Overwrites only the partitions of the scored days and returns the full results table.
    """
    batch = tasks.where(
        col(_DAY_COLUMN).between(start_date.isoformat(), end_date.isoformat())
    )
    batch = batch.withColumn("route", route_key())
    results = model.classify(batch, **get_model_input_overrides(batch))
    store = Store(tasks.sparkSession, location)
    store.create(results=Table(results, key=[_DAY_COLUMN], partition_by=[_DAY_COLUMN]))
    return store.append(results=results).read("results")


def predict_form_delays(
    forms: DataFrame, distances: DataFrame, model: LinearDelayModel, quarantine: str
) -> DataFrame:
    """Predict ``delay`` in minutes per accepted form; null unless ``dep_delay`` is an integer.

    A model that requires features the forms lack is rejected before anything is written.
    """
    enriched = enrich_forms(
        forms, distances, monday=MODEL_MONDAY_INDEX, read_delay=whole_number
    )
    predictions = model.predict(filter_accepted_forms(enriched)).withColumnRenamed(
        "prediction", "delay"
    )
    _quarantine_rejected_forms(enriched, quarantine)
    return predictions.select(
        "form_id",
        "carrier",
        "flight_date",
        "origin",
        "dest",
        "dep_delay",
        "distance",
        "delay",
    )
