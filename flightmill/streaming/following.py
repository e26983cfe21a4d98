"""Request status tracking based on the request topic and the scoring stream's store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from flightmill.operators.messages import extract_request_uuids
from flightmill.sources.scratch import materialize
from flightmill.sources.store import Store, Table
from flightmill.streaming.runner import StreamOptions, start_stream

_STATUS_TABLE = "request_status"
# The scorer's batch number comes first so that max() over the struct picks the latest response.
_RESPONSE_COLUMNS = ("batch_no", "requested_at", "route", "dep_delay", "prediction")


def track_status_from_scorer(
    messages: DataFrame,
    scorer_path: str,
    location: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain ``request_status``: each UUID's message count, status (WAIT or OK) and response.

    Invalid messages with a UUID are also counted, so requests that are never answered still appear.
    ``scorer_path`` points to the store of a scoring stream that has been started at least once. Its
    batches are discovered through their manifests, so a partially written batch is never read.
    """
    response_store = Store(messages.sparkSession, scorer_path)
    requests = extract_request_uuids(messages).withColumn(
        "messages", lit(1).cast("long")
    )
    empty_df = messages.sparkSession.createDataFrame([], requests.schema)
    status = Table(
        _aggregate_status(empty_df, response_store.read("responses")), ["request_uuid"]
    )
    store = Store(messages.sparkSession, location).create(**{_STATUS_TABLE: status})

    def process_batch(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        deliveries = batch.where(isnotnull("messages"))
        changes = materialize(
            _aggregate_status(deliveries, response_store.written_by("responses", batch))
        )
        return {
            _STATUS_TABLE: _aggregate_status(
                changes, store.look_up(_STATUS_TABLE, changes, ["request_uuid"])
            )
        }

    combined = requests.unionByName(response_store.follow(), allowMissingColumns=True)
    return start_stream(combined, store, process_batch, options)


def _aggregate_status(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum ``messages`` and keep the latest response per UUID. The result can be re-aggregated."""
    merged = (
        left.unionByName(right, allowMissingColumns=True)
        .groupBy("request_uuid")
        .agg(
            F.sum("messages").alias("messages"),
            F.max(struct(*_RESPONSE_COLUMNS)).alias("latest"),
        )
    )
    status = when(isnull("latest.batch_no"), "WAIT").otherwise("OK").alias("status")
    message_count = zeroifnull("messages").alias("messages")
    return merged.select("request_uuid", message_count, status, "latest.*")
