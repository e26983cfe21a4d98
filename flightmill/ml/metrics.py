"""Model evaluation metrics. The label columns are ``arr_delay`` and ``bucket``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    stack,
    struct,
    try_divide,
    var_pop,
    when,
)

from flightmill.functions.conditions import all_not_null
from flightmill.functions.delays import DELAY_CLASSES, delay_class
from flightmill.functions.numbers import is_finite
from flightmill.operators.joins import broadcast_if_small, join_with_nulls
from flightmill.operators.ranking import compute_medians
from flightmill.sources.schemas import ROUTE
from flightmill.sources.scratch import materialize

_EPSILON = 1e-9


def accuracy() -> Column:
    """Return an aggregate for the fraction of rows where ``prediction`` equals ``bucket``."""
    return avg((col("prediction") == col("bucket")).cast("int"))


def r_squared(prediction_col: str = "prediction") -> Column:
    """Return an aggregate for the coefficient of determination; null if the label is constant."""
    mse = avg((col("arr_delay") - col(prediction_col)) ** 2)
    return when(
        _is_non_constant("arr_delay"), 1 - try_divide(mse, var_pop("arr_delay"))
    )


def _is_non_constant(col_name: str) -> Column:
    return F.min(col_name) < F.max(col_name)


def compute_median_errors(
    df: DataFrame, group_cols: Sequence[str], prediction: Column
) -> DataFrame:
    """Compute the exact median absolute error per group as ``median_error``."""
    return compute_medians(
        df, group_cols, F.abs(col("arr_delay") - prediction), "median_error"
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count ``records`` for every pair of actual and predicted class, including zero counts."""

    def build_cell(actual: int, predicted: int) -> Column:
        record_count = count_if(
            (col("bucket") == actual) & (col("prediction") == predicted)
        )
        class_cols = lit(actual).alias("bucket"), lit(predicted).alias("prediction")
        return struct(*class_cols, record_count.alias("records"))

    cells = [
        build_cell(actual, predicted)
        for actual in DELAY_CLASSES
        for predicted in DELAY_CLASSES
    ]
    cell_counts = predictions.agg(
        array(*cells).alias("pairs"), accuracy().alias("accuracy")
    )
    bucket_total = (
        F.sum("records").over(Window.partitionBy("bucket")).alias("bucket_records")
    )
    return cell_counts.select(inline("pairs"), "accuracy").select(
        "bucket", "prediction", "records", bucket_total, "accuracy"
    )


def _filter_finite_delays(records: DataFrame) -> DataFrame:
    return records.where(is_finite("arr_delay") & is_finite("dep_delay"))


def baseline_metrics(records: DataFrame) -> DataFrame:
    """Evaluate departure delay as a baseline for arrival delay, per carrier and overall."""
    scopes = stack(lit(2), lit("carrier"), col("carrier"), lit("all"), lit(None))
    group_cols = ["scope", "carrier"]
    delays = _filter_finite_delays(records).select(
        scopes.alias(*group_cols), "arr_delay", "dep_delay"
    )
    is_same_class = delay_class(col("arr_delay")) == delay_class(col("dep_delay"))
    metrics = delays.groupBy(*group_cols).agg(
        count("*").alias("records"),
        r_squared("dep_delay").alias("r2"),
        avg(is_same_class.cast("int")).alias("accuracy"),
    )
    return join_with_nulls(
        metrics, compute_median_errors(delays, group_cols, col("dep_delay")), group_cols
    ).select(*group_cols, "records", "median_error", "r2", "accuracy")


def least_squares_by_route(records: DataFrame) -> DataFrame:
    """Regress arrival delay on departure delay per route and report the goodness of fit.

    Routes with a constant departure delay get null coefficients and metrics. Results within
    floating-point tolerance of zero are returned as 0.
    """
    valid_records = _filter_finite_delays(records).where(all_not_null(*ROUTE))
    can_fit = _is_non_constant("dep_delay")
    regression_cols = ("arr_delay", "dep_delay")
    route_fits = materialize(
        valid_records.groupBy(*ROUTE).agg(
            count("*").alias("records"),
            when(can_fit, regr_slope(*regression_cols)).alias("slope"),
            when(can_fit, regr_intercept(*regression_cols)).alias("intercept"),
            when(
                can_fit & _is_non_constant("arr_delay"), regr_r2(*regression_cols)
            ).alias("r2"),
        )
    )
    prediction = col("intercept") + col("slope") * col("dep_delay")
    errors = compute_median_errors(
        valid_records.join(broadcast_if_small(route_fits), list(ROUTE)),
        ROUTE,
        prediction,
    )
    result_cols = ["slope", "intercept", "r2", "median_error"]
    return route_fits.join(errors, list(ROUTE), "left").withColumns(
        {
            name: when(F.abs(name) < _EPSILON, 0.0).otherwise(col(name))
            for name in result_cols
        }
    )
