"""Column expressions for binary classification labels, scores and predicted classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatecast.functions.columns import ColumnOrName, as_column

DEFAULT_THRESHOLD = 0.5


def is_binary(label: ColumnOrName = "label") -> Column:
    """True for the labels 0 and 1, the only ones used for training and evaluation."""
    return as_column(label).isin(0, 1)


def is_probability(score: ColumnOrName = "prediction") -> Column:
    """True for scores in [0, 1]. False for NaN, which Spark orders above every number."""
    return as_column(score).between(0, 1)


def predicted_class(
    score: ColumnOrName = "prediction", threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Return 1.0 where the score is strictly above the threshold, otherwise 0.0 (including null and NaN)."""
    score = as_column(score)
    return F.when((score > threshold) & ~F.isnan(score), 1.0).otherwise(0.0)


def is_correct_prediction(
    label: ColumnOrName = "label", score: ColumnOrName = "prediction"
) -> Column:
    """True where the predicted class equals the label; null if the label is null."""
    return as_column(label) == predicted_class(score)


def sigmoid(margin: ColumnOrName) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-as_column(margin)))


def softplus(margin: ColumnOrName) -> Column:
    """Compute ``ln(1 + e^margin)`` without overflow."""
    return F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * as_column(part), total)
