"""Ranking metrics that measure how well scores rank disrupted flights above the rest.

Only rows with a 0 or 1 ``label`` and a valid probability in ``prediction`` are used. Results are
exact, and each model's scores are sorted in range-partitioned slices rather than in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecast.functions.classes import is_binary, is_probability
from gatecast.functions.columns import count_where
from gatecast.operators.bounded import broadcast_if_small
from gatecast.operators.ordered import (
    get_latest_per_key,
    add_group_row_numbers,
    running_totals,
)
from gatecast.session import checkpoint

DECILES = 10

_SCORE_BANDS = 4096


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(is_binary() & is_probability())


def count_labels_by_score(
    scored_df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count ``ones`` and ``zeros`` per distinct prediction. Tied scores are aggregated before the shuffle."""
    return (
        filter_valid_scores(scored_df)
        .groupBy(*by, "prediction")
        .agg(
            count_where(F.col("label") == 1, weight).alias("ones"),
            count_where(F.col("label") == 0, weight).alias("zeros"),
        )
    )


def compute_roc_curve(
    scored_df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return label counts per score, with totals and ``running_ones`` and ``running_zeros`` by descending score."""
    return running_totals(
        count_labels_by_score(scored_df, by, weight),
        by,
        [F.desc("prediction")],
        ["ones", "zeros"],
    )


def area_under_curve() -> Column:
    """Aggregate a ROC curve to its AUC: the fraction of positive-negative pairs ranked correctly (ties count half)."""
    negatives_below = F.col("total_zeros") - F.col("running_zeros") + F.col("zeros") / 2
    return F.try_divide(
        F.sum(F.col("ones") * negatives_below),
        F.sum("ones").cast("double") * F.sum("zeros"),
    )


def compute_ranking_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute ``ones``, ``zeros``, ROC ``auc`` (null unless both classes are present) and ``average_precision``."""
    precision = F.col("running_ones") / (F.col("running_ones") + F.col("running_zeros"))
    return (
        compute_roc_curve(scored_df, by, weight)
        .groupBy(*by)
        .agg(
            F.sum("ones").alias("ones"),
            F.sum("zeros").alias("zeros"),
            area_under_curve().alias("auc"),
            F.try_divide(F.sum(F.col("ones") * precision), F.sum("ones")).alias(
                "average_precision"
            ),
        )
    )


def find_best_cutoff(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the ``cutoff`` that maximizes positive-class ``f1`` when scores at or above it are ``flagged``.

    Every distinct score is evaluated, and ties go to the highest cutoff. Models with no positives are omitted.
    """
    predicted_positives = F.col("running_ones") + F.col("running_zeros")
    candidates = compute_roc_curve(scored_df, by).filter(F.col("total_ones") > 0)
    cutoff_metrics = candidates.select(
        *by,
        F.col("prediction").alias("cutoff"),
        predicted_positives.alias("flagged"),
        F.col("running_ones").alias("caught"),
        (2 * F.col("running_ones") / (predicted_positives + F.col("total_ones"))).alias(
            "f1"
        ),
    )
    return get_latest_per_key(cutoff_metrics, by, ["f1", "cutoff"]).select(
        *cutoff_metrics.columns
    )


def compute_decile_lift(
    scored_df: DataFrame, by: Sequence[str], tie_break: str
) -> DataFrame:
    """Compute ``row_count``, ``ones``, ``lift`` and cumulative recall (``caught_share``) per score decile.

    Rows are ranked by descending score, then by the ``tie_break`` column. The ``by`` columns must not contain nulls.
    """
    model_window = Window.partitionBy(*by)
    total_positives = F.sum("ones").over(model_window)
    total_rows = F.sum("row_count").over(model_window)
    return _count_by_decile(filter_valid_scores(scored_df), by, tie_break).select(
        "*",
        F.try_divide(
            F.col("ones") / F.col("row_count"), total_positives / total_rows
        ).alias("lift"),
        F.try_divide(
            F.sum("ones").over(model_window.orderBy("decile")), total_positives
        ).alias("caught_share"),
    )


def _count_by_decile(
    valid_df: DataFrame, by: Sequence[str], tie_break: str
) -> DataFrame:
    """Compute exact decile counts without a global sort.

    Rows are first counted in narrow score bins. Bins that fall within one decile contribute their counts
    directly; only rows in bins that span a decile boundary (at most nine bins) are ranked individually.
    """
    bin_keys = [*by, "level"]
    score_bin = F.floor(F.col("prediction") * _SCORE_BANDS).alias("level")
    binned_df = valid_df.select(
        *by,
        score_bin,
        "prediction",
        tie_break,
        F.col("label").cast("long").alias("ones"),
    )
    model_window = Window.partitionBy(*by)
    bins = checkpoint(
        binned_df.groupBy(*bin_keys)
        .agg(F.count("*").alias("row_count"), F.sum("ones").alias("ones"))
        .withColumn(
            "first_rank",
            F.sum("row_count").over(model_window.orderBy(F.desc("level")))
            - F.col("row_count"),
        )
        .withColumn("model_rows", F.sum("row_count").over(model_window))
    )

    def decile_at(offset: Column | int) -> Column:
        decile_index = F.call_function(
            "div", (F.col("first_rank") + offset) * DECILES, F.col("model_rows")
        )
        return (decile_index + 1).cast("int")

    spans_boundary = decile_at(0) != decile_at(F.col("row_count") - 1)
    boundary_bins = broadcast_if_small(
        bins.filter(spans_boundary).select(*bin_keys, "first_rank", "model_rows")
    )
    ranked_df = add_group_row_numbers(
        binned_df.join(boundary_bins, bin_keys),
        bin_keys,
        [F.desc("prediction"), tie_break],
    )
    boundary_counts = ranked_df.select(
        *by,
        decile_at(F.col("position")).alias("decile"),
        F.lit(1).alias("row_count"),
        "ones",
    )
    interior_counts = bins.filter(~spans_boundary).select(
        *by, decile_at(0).alias("decile"), "row_count", "ones"
    )
    return (
        interior_counts.unionByName(boundary_counts)
        .groupBy(*by, "decile")
        .agg(F.sum("row_count").alias("row_count"), F.sum("ones").alias("ones"))
    )
