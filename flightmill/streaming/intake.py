"""Streaming jobs that validate incoming request messages and submitted forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from flightmill.operators import forms as form_operators
from flightmill.operators.messages import (
    filter_invalid_messages,
    parse_messages,
    filter_valid_requests,
)
from flightmill.sources.store import Store
from flightmill.streaming.runner import BatchWriter, StreamOptions, start_stream


def parse_requests(
    messages: DataFrame, location: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Write valid messages to ``requests`` as typed rows, and invalid ones to ``quarantine``."""

    def process_batch(parsed: DataFrame, _: int) -> dict[str, DataFrame]:
        return {
            "requests": filter_valid_requests(parsed),
            "quarantine": filter_invalid_messages(parsed),
        }

    return _start_split_stream(
        parse_messages(messages), location, process_batch, options
    )


def enrich_forms(
    forms: DataFrame,
    distances: DataFrame,
    location: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Enrich forms, writing those that can be scored to ``ready`` and the rest to ``refused``."""

    def process_batch(enriched: DataFrame, _: int) -> dict[str, DataFrame]:
        is_ready = col("status") == "ok"
        return {
            "ready": enriched.where(is_ready).drop("form"),
            "refused": enriched.where(~is_ready),
        }

    stream = form_operators.enrich_forms(
        forms, distances, monday=form_operators.MODEL_MONDAY_INDEX
    )
    return _start_split_stream(stream, location, process_batch, options)


def _start_split_stream(
    stream: DataFrame, location: str, process_batch: BatchWriter, options: StreamOptions
) -> StreamingQuery:
    store = Store(stream.sparkSession, location).create(**process_batch(stream, 0))
    return start_stream(stream, store, process_batch, options)
