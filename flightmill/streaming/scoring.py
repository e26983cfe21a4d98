"""Real-time scoring: classify requests from a topic and write the responses to a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from flightmill.functions.delays import route_key
from flightmill.ml.classifier import DelayClassifier
from flightmill.operators.forms import get_model_input_overrides
from flightmill.operators.joins import salted_join
from flightmill.operators.messages import filter_invalid_messages, parse_messages
from flightmill.sources.schemas import REJECTED_MESSAGE, REQUEST_COLUMNS, RESPONSE
from flightmill.sources.scratch import materialize
from flightmill.sources.store import Store, Table
from flightmill.streaming.deliveries import get_request_changes, with_history
from flightmill.streaming.runner import StreamOptions, start_stream

_REQUEST_VALUE_COLUMNS = [name for name in REQUEST_COLUMNS if name != "request_uuid"]


def open_response_store(spark: SparkSession, location: str) -> Store:
    """Open the response store, creating it if needed so clients can poll before scoring starts."""
    responses = spark.createDataFrame([], RESPONSE)
    quarantine = spark.createDataFrame([], REJECTED_MESSAGE)
    return Store(spark, location).create(
        responses=Table(responses, ["request_uuid"]),
        quarantine=Table(quarantine, ["message_id"]),
    )


def classify_requests(
    messages: DataFrame,
    models: str,
    location: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Write one prediction per request to ``responses``, and invalid messages to ``quarantine``.

    The latest model at ``models`` is loaded once, so restart the stream to serve a retrained model.
    Each response records its write timestamp, message ID, batch ID and model version. It is only
    replaced by a message with different values and the lowest ID seen so far for its UUID.
    """
    spark = messages.sparkSession
    model = DelayClassifier.load(spark, models)
    store = open_response_store(spark, location)
    rejected_payload = when(~col("valid"), col("payload"))
    parsed = parse_messages(messages).withColumn("payload", rejected_payload)

    def process_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        requests, _ = get_request_changes(
            batch, _REQUEST_VALUE_COLUMNS, store, "responses"
        )
        inputs = requests.select(
            *REQUEST_COLUMNS, route_key().alias("route"), "message_id"
        )
        responses = model.classify(
            inputs, **get_model_input_overrides(inputs)
        ).withColumns(
            {
                "stored_at": current_timestamp(),
                "batch_no": lit(batch_id).cast("long"),
                "model_version": lit(model.version),
            }
        )
        return {
            "responses": responses,
            "quarantine": filter_invalid_messages(batch).distinct(),
        }

    return start_stream(
        with_history(parsed, _REQUEST_VALUE_COLUMNS), store, process_batch, options
    )


def audit_messages(messages: DataFrame, location: str) -> DataFrame:
    """Audit a scoring store against the messages that were sent to it.

    ``outcome`` is 'answered' for the lowest valid ID of an answered request, 'repeat' for its other
    IDs, 'rejected', or 'lost' if the store has no record of the message. ``stored_copies`` counts
    the response rows written with identical request values, or quarantine rows, and should be 1.
    """
    store = Store(messages.sparkSession, location)
    sent = materialize(parse_messages(messages).select("message_id", "request_uuid"))
    write_counts = store.history("responses").groupBy(*REQUEST_COLUMNS).count()
    response_counts = write_counts.groupBy("request_uuid").agg(
        F.max("count").alias("responses")
    )
    min_message_ids = sent.groupBy("request_uuid").agg(
        F.min("message_id").alias("answered_id")
    )
    response_counts = response_counts.join(min_message_ids, "request_uuid")
    quarantine = store.history("quarantine")
    rejection_counts = quarantine.groupBy("message_id").agg(
        count("*").alias("rejections")
    )
    outcome = (
        when(col("message_id") == col("answered_id"), "answered")
        .when(isnotnull("responses"), "repeat")
        .when(isnotnull("rejections"), "rejected")
        .otherwise("lost")
    )
    stored_copies = coalesce("responses", "rejections", lit(0)).alias("stored_copies")
    return (
        salted_join(sent, response_counts, ["request_uuid"], "message_id", "left")
        .join(rejection_counts, "message_id", "left")
        .select("message_id", "request_uuid", outcome.alias("outcome"), stored_copies)
    )
