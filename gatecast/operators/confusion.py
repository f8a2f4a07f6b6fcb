"""Binary classification evaluation: correct and incorrect predictions, confusion matrices and derived metrics.

The operators take scored rows with a ``label`` and a ``prediction``, which may be a probability or a class.
``by`` names the grouping columns that identify a model, and ``weight`` names a frequency weight column.
Every count is a single aggregation with map-side partial aggregation, so skew between models is not a concern.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecast.functions.classes import (
    DEFAULT_THRESHOLD,
    is_binary,
    percent,
    predicted_class,
)
from gatecast.functions.columns import (
    ColumnOrName,
    explode_rows,
    count_where,
    row_weight,
)

BINARIZED = "binarized_prediction"
CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def binarize(
    df: DataFrame,
    input_column: str = "prediction",
    output_column: str = BINARIZED,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add a column that is 1.0 where the input is strictly above the threshold, else 0.0; never null."""
    return df.withColumn(output_column, predicted_class(input_column, threshold))


def filter_incorrect_predictions(scored: DataFrame) -> DataFrame:
    """Binarize predictions and return the misclassified rows. Null labels count as neither incorrect nor correct."""
    return binarize(scored).filter(F.col("label") != F.col(BINARIZED))


def filter_correct_predictions(scored: DataFrame) -> DataFrame:
    """Binarize predictions and return the correctly classified rows."""
    return binarize(scored).filter(F.col("label") == F.col(BINARIZED))


def errors_by_label(
    scored: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count ``errors`` per true label, omitting labels that have none."""
    return (
        filter_incorrect_predictions(scored)
        .groupBy(*by, "label")
        .agg(F.sum(row_weight(weight)).alias("errors"))
    )


def count_correct_by_label(
    scored: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count ``correct`` predictions per true label, omitting labels that have none."""
    return (
        filter_correct_predictions(scored)
        .groupBy(*by, "label")
        .agg(F.sum(row_weight(weight)).alias("correct"))
    )


def class_counts(
    scored: DataFrame, label: int, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count ``errors`` and ``correct`` predictions for the given label, returning 0 where there are none."""
    has_label = F.col("label") == label
    predicts_label = predicted_class() == label
    return scored.groupBy(*by).agg(
        count_where(has_label & ~predicts_label, weight).alias("errors"),
        count_where(has_label & predicts_label, weight).alias("correct"),
    )


def cell_counts(
    positive_label: Column | int, weight: str | None = None
) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``. Labels other than 0 and 1 are ignored."""
    is_positive = F.col("label") == positive_label
    is_negative = F.col("label") == 1 - positive_label
    predicts_positive = predicted_class() == positive_label
    conditions = (
        is_positive & predicts_positive,
        is_negative & predicts_positive,
        is_positive & ~predicts_positive,
        is_negative & ~predicts_positive,
    )
    return [
        count_where(condition, weight).alias(cell)
        for cell, condition in zip(CONFUSION_CELLS, conditions)
    ]


def cell_total() -> Column:
    return F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")


def accuracy_pct() -> Column:
    """Compute ``accuracy_pct`` from the confusion counts; null if they are all zero."""
    return percent(F.col("tp") + F.col("tn"), cell_total()).alias("accuracy_pct")


def confusion_counts(
    scored: DataFrame,
    positive_label: Column | int = 1,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return ``positive_label`` and the four confusion counts relative to it."""
    counts_df = scored.groupBy(*by).agg(*cell_counts(positive_label, weight))
    return counts_df.select(
        *by, F.lit(positive_label).alias("positive_label"), *CONFUSION_CELLS
    )


def matrix_rows() -> Column:
    """Explode confusion counts into the rows of ``confusion_matrix``. Assumes the positive label is 1."""
    return explode_rows(
        {"predicted": 0, "y_is_0": F.col("tn"), "y_is_1": F.col("fn")},
        {"predicted": 1, "y_is_0": F.col("fp"), "y_is_1": F.col("tp")},
    )


def label_rows() -> Column:
    """Explode confusion counts into ``errors`` and ``correct`` per ``label``. Assumes the positive label is 1."""
    return explode_rows(
        {"label": 0.0, "errors": F.col("fp"), "correct": F.col("tn")},
        {"label": 1.0, "errors": F.col("fn"), "correct": F.col("tp")},
    )


def confusion_matrix(
    scored: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return one row per ``predicted`` class, with counts for true labels 0 (``y_is_0``) and 1 (``y_is_1``)."""
    return confusion_counts(scored, 1, by, weight).select(*by, matrix_rows())


def accuracy(
    scored: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return the number of rows with label 0 or 1 (``judged_rows``) and the percentage classified correctly."""
    return confusion_counts(scored, 1, by, weight).select(
        *by, cell_total().alias("judged_rows"), accuracy_pct()
    )


def class_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 per label, plus the baseline accuracy of always predicting that label."""

    def build_metrics(
        label: int, true_pos: Column, false_neg: Column, false_pos: Column
    ) -> dict[str, object]:
        actual = true_pos + false_neg
        predicted = true_pos + false_pos
        return {
            "label": label,
            "actual_rows": actual,
            "predicted_rows": predicted,
            "hits": true_pos,
            "class_precision": F.try_divide(true_pos, predicted),
            "class_recall": F.try_divide(true_pos, actual),
            "f1": F.try_divide(2 * true_pos, actual + predicted),
            "guess_accuracy_pct": percent(actual, cell_total()),
        }

    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    counts_df = confusion_counts(scored.filter(is_binary()), 1, by)
    return counts_df.select(
        *by, explode_rows(build_metrics(0, tn, fp, fn), build_metrics(1, tp, fn, fp))
    )


def threshold_sweep(
    scored: DataFrame, positive_label: Column | int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and accuracy at every ``threshold_pct`` from 0 to 100.

    Each row is counted once, in the bin of the lowest threshold at which it predicts 0. Cumulative sums over
    those 102 bins then give the confusion counts, so the work does not grow with the number of thresholds.
    """
    histogram_df = (
        scored.filter(is_binary())
        .groupBy(*by, _lowest_threshold_not_below("prediction").alias("threshold_pct"))
        .agg(
            F.array(*(F.count_if(F.col("label") == label) for label in (0, 1))).alias(
                "rows"
            )
        )
        .groupBy(*by)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("threshold_pct", "rows"))).alias(
                "rows"
            )
        )
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(101))))
    )
    model_window = Window.partitionBy(*by)
    cumulative_window = model_window.orderBy("threshold_pct")

    def count_predictions(label: Column, predicted: Column) -> Column:
        bin_count = F.coalesce(F.col("rows")[F.col("threshold_pct")][label], F.lit(0))
        predicted_zeros = F.sum(bin_count).over(cumulative_window)
        return F.when(predicted == 0, predicted_zeros).otherwise(
            F.sum(bin_count).over(model_window) - predicted_zeros
        )

    positive = F.lit(positive_label)
    negative = 1 - F.lit(positive_label)
    counts_df = histogram_df.select(
        *by,
        "threshold_pct",
        count_predictions(positive, predicted=positive).alias("tp"),
        count_predictions(negative, predicted=positive).alias("fp"),
        count_predictions(positive, predicted=negative).alias("fn"),
        count_predictions(negative, predicted=negative).alias("tn"),
    )
    return counts_df.filter(F.col("threshold_pct") <= 100).select("*", accuracy_pct())


def _lowest_threshold_not_below(score: ColumnOrName) -> Column:
    """Return the lowest integer percentage threshold at which the score predicts 0, or 101 if there is none."""
    # Floating-point multiplication by 100 is inexact, so round to the nearest threshold and compare against it.
    clamped = F.least(F.greatest(F.nanvl(score, F.lit(0.0)), F.lit(0.0)), F.lit(1.01))
    nearest = F.rint(clamped * 100).cast("int")
    return F.when(clamped > nearest / 100, nearest + 1).otherwise(nearest)
