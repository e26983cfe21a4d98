"""JSON replies to the prediction page's form submissions and polling requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from flightmill.functions.json_text import json_text
from flightmill.functions.numbers import finite_or_null
from flightmill.sources.schemas import REQUEST_MESSAGE


def build_submit_replies(requests: DataFrame) -> DataFrame:
    """Return ``form_id, request_uuid, reply`` per published request; ``reply`` has the poll id."""
    return requests.select("form_id", "request_uuid", _reply("OK").alias("reply"))


def build_live_poll_replies(polls: DataFrame, responses: DataFrame) -> DataFrame:
    """Join polls to the scoring stream's responses, which must be unique by ``request_uuid``.

    Adds ``response`` (in the format the page expects, or null), ``status`` and ``reply``.
    """
    fields = [col(field.name).alias(key) for key, field in REQUEST_MESSAGE.items()]
    response = struct(*fields, col("route").alias("Route"), "prediction").alias(
        "response"
    )
    joined = polls.join(
        responses.select("request_uuid", response), "request_uuid", "left"
    )
    status = when(isnull("response"), "WAIT").otherwise("OK")
    return joined.withColumn("status", status).withColumn(
        "reply", _format_poll_reply(col("response"))
    )


def build_logged_poll_replies(poll_results: DataFrame) -> DataFrame:
    """Return ``request_id, reply`` for logged polls, given :func:`lookups.answer_polls` output."""
    prediction = finite_or_null("prediction").alias("prediction")
    response = struct(col("request_uuid").alias("UUID"), prediction, "label")
    return poll_results.select(
        "request_id", _format_poll_reply(response).alias("reply")
    )


def _format_poll_reply(response: Column) -> Column:
    """Format an OK or WAIT reply. The page reads the delay class from ``prediction.prediction``."""
    ok_reply = _reply("OK", response.alias("prediction"))
    return when(col("status") == "OK", ok_reply).otherwise(_reply("WAIT"))


def _reply(status: str, *extra_fields: Column) -> Column:
    base_fields = lit(status).alias("status"), col("request_uuid").alias("id")
    return json_text(struct(*base_fields, *extra_fields))
