"""Monitor a deployed model for prediction accuracy and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from flightmill.functions.conditions import sum_where
from flightmill.functions.delays import DELAY_CLASSES, delay_class
from flightmill.functions.numbers import is_finite
from flightmill.ml.encoding import CATEGORIES, category_counts
from flightmill.operators.joins import prefilter
from flightmill.operators.messages import deduplicate_requests
from flightmill.operators.ranking import first_per_key, last_per_key
from flightmill.sources.schemas import FLIGHT_KEY
from flightmill.sources.scratch import materialize


def served_prediction_accuracy(
    requests: DataFrame, responses: DataFrame, flights: DataFrame
) -> DataFrame:
    """Count valid requests per carrier, and how many were answered, evaluated and correct.

    Requests are pre-aggregated by flight and prediction before the join to flights, so the join
    has at most five rows per flight regardless of request volume.
    """
    served_predictions = first_per_key(
        responses.where(col("prediction").isin(*DELAY_CLASSES)),
        ["request_uuid"],
        ["stored_at", "prediction"],
    )
    request_counts = materialize(
        deduplicate_requests(requests.select("request_uuid", "message_id", *FLIGHT_KEY))
        .withColumn("flight_date", col("flight_date").cast("string"))
        .join(served_predictions, "request_uuid", "left")
        .groupBy(*FLIGHT_KEY, "prediction")
        .count()
    )
    arrivals = flights.where(is_finite("arr_delay")).select(
        *FLIGHT_KEY, "loaded_on", "arr_delay"
    )
    actual_delays = last_per_key(
        prefilter(arrivals, request_counts, FLIGHT_KEY),
        FLIGHT_KEY,
        ["loaded_on", "arr_delay"],
    )
    is_correct = col("prediction") == delay_class(col("arr_delay"))
    count_conditions = {
        "requests": lit(True),
        "answered": isnotnull("prediction"),
        "judged": is_correct.isNotNull(),
        "correct": is_correct,
    }
    agg_exprs = [
        sum_where("count", condition).alias(name)
        for name, condition in count_conditions.items()
    ]
    return (
        request_counts.join(actual_delays, list(FLIGHT_KEY), "left")
        .groupBy("carrier")
        .agg(*agg_exprs)
        .withColumn("accuracy", try_divide("correct", "judged"))
    )


def category_drift(requests: DataFrame, training_records: DataFrame) -> DataFrame:
    """Count values unseen in training and compute total variation distance per categorical feature.

    Only the training and live totals are broadcast: one row per feature.
    """

    def count_categories(df: DataFrame, count_col: str) -> DataFrame:
        return category_counts(df).withColumnRenamed("frequency", count_col)

    train_counts = count_categories(training_records, "trained")
    live_counts = count_categories(requests, "live")
    label_counts = materialize(
        train_counts.join(live_counts, ["feature", "label"], "full").fillna(0)
    )
    feature_totals = label_counts.groupBy("feature").agg(
        F.sum("trained").alias("all_trained"), F.sum("live").alias("all_live")
    )
    abs_diff = F.abs(
        try_divide("trained", "all_trained") - try_divide("live", "all_live")
    )
    is_unseen = col("trained") == 0
    drift_metrics = (
        label_counts.join(broadcast(feature_totals), "feature")
        .groupBy("feature")
        .agg(
            count_if(is_unseen).alias("unseen_values"),
            sum_where("live", is_unseen).alias("unseen_messages"),
            when(F.sum(abs_diff) > 2, 1.0)
            .otherwise(F.sum(abs_diff) / 2)
            .alias("drift"),
        )
    )
    return (
        requests.sparkSession.tvf.explode(lit(list(CATEGORIES)))
        .toDF("feature")
        .join(drift_metrics, "feature", "left")
        .fillna(0, ["unseen_values", "unseen_messages"])
    )
