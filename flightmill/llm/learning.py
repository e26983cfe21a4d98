"""Training utilities for the small classifiers: holdout split, balanced sampling and optimiser."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit

from flightmill.functions.hashing import hash_to_uniform
from flightmill.operators.joins import broadcast_if_small
from flightmill.sources.scratch import materialize

FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return true for IDs in the 20% holdout set and for null IDs."""
    return coalesce(crc32(doc_id.cast("string")) % FOLDS == 0, lit(True))


def balanced_sample(
    df: DataFrame, label_col: str, key_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``key_col``, roughly balanced across labels.

    Rows are downsampled within their partitions, so a majority label shuffles no more data than
    any other. Rows with a null label are dropped. The result includes a ``draw`` column to sort by.
    """
    label_counts = materialize(df.dropna(subset=label_col).groupBy(label_col).count())
    joined = df.join(
        broadcast_if_small(label_counts.toDF(label_col, "_count")), label_col
    )
    # Approximate each row's rank in a random ordering of the rows with the same label.
    ranked = joined.select(
        *df.columns, (hash_to_uniform(key_col, seed) * col("_count")).alias("draw")
    )
    rows_per_label = max_rows // max(label_counts.count(), 1)
    return ranked.where(col("draw") < rows_per_label).orderBy("draw").limit(max_rows)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def descend(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient descent step."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
