"""Scoring for logistic regression models stored as (``task``, ``feature``, ``category``, ``weight``) rows.

``category`` is the categorical value the weight applies to; it is empty for numeric features and ``intercept``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.functions.classes import predicted_class, sigmoid
from gatecast.functions.columns import explode_rows
from gatecast.operators.bounded import (
    collect_bounded,
    estimate_row_bytes,
    create_small_dataframe,
)
from gatecast.operators.joins import lookup_join

INTERCEPT = "intercept"
MAX_TERMS = 10_000


def build_weights_table(
    spark: SparkSession,
    intercept: float,
    weights: Iterable[tuple[tuple[str, str | None], float]],
) -> DataFrame:
    """Build one model's weights table from its intercept and ``((feature, category), weight)`` pairs."""
    rows = [
        (feature, category or "", float(weight))
        for (feature, category), weight in weights
    ]
    return create_small_dataframe(
        spark,
        [(INTERCEPT, "", float(intercept)), *rows],
        "feature string, category string, weight double",
    )


def compute_margins(
    df: DataFrame, weights: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` joined with its categorical weights, and a log-odds expression over it for each task.

    The log odds are the sum of the intercept, each numeric feature times its weight, and each category's weight
    (0 for unseen categories). They are null if any feature the task has weights for is null.
    ``df`` may be a streaming DataFrame. It is only shuffled if a category lookup is too large to broadcast.
    """
    terms = weights.groupBy("task", "feature").agg(
        F.sum(F.when(F.col("category") == "", F.col("weight")).otherwise(0.0)).alias(
            "weight"
        ),
        F.sum(estimate_row_bytes(weights)).alias("size_bytes"),
    )
    dtypes = dict(df.dtypes)
    margins: dict[str, Column] = {}
    for index, term in enumerate(
        sorted(collect_bounded(terms, MAX_TERMS, "terms in the stored models"))
    ):
        if term.feature == INTERCEPT:
            contribution = F.lit(term.weight)
        elif term.feature not in dtypes:
            raise ValueError(f"the {term.task} model needs the column {term.feature}")
        elif dtypes[term.feature] == "string":
            category_weights = weights.filter(
                (F.col("task") == term.task) & (F.col("feature") == term.feature)
            ).select(
                F.col("category").alias(term.feature),
                F.col("weight").alias(f"_weight_{index}"),
            )
            df = lookup_join(
                df, category_weights, term.feature, "left", term.size_bytes
            )
            contribution = F.when(
                F.col(term.feature).isNotNull(),
                F.coalesce(f"_weight_{index}", F.lit(0.0)),
            )
        else:
            contribution = F.col(term.feature) * term.weight
        margins[term.task] = (
            margins[term.task] + contribution if term.task in margins else contribution
        )
    return df, margins


def add_margin(df: DataFrame, weights: DataFrame, task: str) -> DataFrame:
    """Add a ``margin`` column with the log odds from the given task's model."""
    joined_df, margins = compute_margins(df, weights.filter(F.col("task") == task))
    if task not in margins:
        raise ValueError(f"there are no stored weights for {task}")
    return joined_df.select(*df.columns, margins[task].alias("margin"))


def score_with_weights(
    df: DataFrame, weights: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, ``task``, ``margin``, ``probability`` and ``prediction`` per input row and task."""
    joined_df, margins = compute_margins(df, weights)
    if not margins:
        raise ValueError("there are no stored weights")
    task_rows = explode_rows(
        *({"task": task, "margin": margin} for task, margin in margins.items())
    )
    return (
        joined_df.select(*keep, task_rows)
        .withColumn("probability", sigmoid("margin"))
        .withColumn(
            "prediction",
            F.when(F.col("margin").isNotNull(), predicted_class("probability")),
        )
    )
