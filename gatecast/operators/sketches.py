"""Single-pass estimates using mergeable sketches with distribution-independent error bounds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatecast.functions.classes import is_probability
from gatecast.functions.columns import all_not_null, array_literal, explode_rows
from gatecast.operators.ranking import (
    area_under_curve,
    filter_valid_scores,
    count_labels_by_score,
)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

_AUC_QUANTILES = 500
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%; small counts are nearly exact.
_DISTINCT_SKETCH_BITS = 14


def estimate_bin_edges(
    df: DataFrame, features: Sequence[str], bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin edges for each feature, as an edge index (``border``) and its ``cut_value``."""
    quantiles = array_literal((index / bins for index in range(1, bins)), "double")
    quantiles_df = df.agg(
        *(F.count(name).alias(f"{name}_rows") for name in features),
        *(
            F.percentile_approx(name, quantiles, QUANTILE_ACCURACY).alias(
                f"{name}_cuts"
            )
            for name in features
        ),
    )
    feature_rows = [
        {
            "feature": name,
            "value_rows": F.col(f"{name}_rows"),
            "cuts": F.col(f"{name}_cuts"),
        }
        for name in features
    ]
    edges = quantiles_df.select(explode_rows(*feature_rows)).select(
        "*", F.posexplode("cuts").alias("place", "cut_value")
    )
    return edges.select(
        "feature", (F.col("place") + 1).alias("border"), "value_rows", "cut_value"
    )


def estimate_distinct_counts(
    df: DataFrame, by: Sequence[str], column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exact ``row_count`` and an approximate non-null distinct count for each entry in ``column_sets``."""
    estimates = []
    for name, columns in column_sets.items():
        value_hash = F.when(all_not_null(columns), F.xxhash64(*columns))
        estimates.append(
            F.hll_sketch_estimate(
                F.hll_sketch_agg(value_hash, _DISTINCT_SKETCH_BITS)
            ).alias(name)
        )
    return df.groupBy(*by).agg(F.count("*").alias("row_count"), *estimates)


def estimate_alert_cutoffs(
    scored_df: DataFrame, by: Sequence[str], alert_pcts: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """For each ``alert_pct``, estimate the ``cutoff`` exceeded by that percentage of predicted probabilities."""
    quantiles = array_literal((1 - pct / 100 for pct in alert_pcts), "double")
    quantiles_df = (
        scored_df.filter(is_probability())
        .groupBy(*by)
        .agg(
            F.count("*").alias("rows"),
            F.percentile_approx("prediction", quantiles, QUANTILE_ACCURACY).alias(
                "cuts"
            ),
        )
    )
    cutoff_rows = [
        {"alert_pct": pct, "scored_rows": F.col("rows"), "cutoff": F.col("cuts")[index]}
        for index, pct in enumerate(alert_pcts)
    ]
    return quantiles_df.select(*by, explode_rows(*cutoff_rows))


def estimate_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the ROC ``auc`` to within 0.003, along with exact ``ones`` and ``zeros`` counts.

    The AUC is computed from 500 evenly spaced quantiles of each class's scores, which approximate its CDF to
    within 0.0012. Unlike with fixed-width bins, the bound holds even when scores are concentrated in a
    narrow range, as they are for rare events.
    """
    quantiles = array_literal(
        ((index + 0.5) / _AUC_QUANTILES for index in range(_AUC_QUANTILES)), "double"
    )
    scores = [F.when(F.col("label") == label, F.col("prediction")) for label in (0, 1)]
    quantiles_df = (
        filter_valid_scores(scored_df)
        .groupBy(*by)
        .agg(
            F.count(scores[1]).alias("all_ones"),
            F.count(scores[0]).alias("all_zeros"),
            F.array(
                *(
                    F.percentile_approx(score, quantiles, QUANTILE_ACCURACY)
                    for score in scores
                )
            ).alias("sketches"),
        )
    )
    group_keys = [*by, "all_ones", "all_zeros"]
    label_quantiles = quantiles_df.select(
        *group_keys, F.posexplode("sketches").alias("label", "stand_ins")
    )
    approx_scores = label_quantiles.select(
        *group_keys, "label", F.explode("stand_ins").alias("prediction")
    )
    group_window = Window.partitionBy(*group_keys)
    roc_curve = count_labels_by_score(approx_scores, group_keys).withColumns(
        {
            "running_zeros": F.sum("zeros").over(
                group_window.orderBy(F.desc("prediction"))
            ),
            "total_zeros": F.sum("zeros").over(group_window),
        }
    )
    auc_df = roc_curve.groupBy(*group_keys).agg(area_under_curve().alias("auc"))
    return auc_df.withColumnsRenamed({"all_ones": "ones", "all_zeros": "zeros"})
