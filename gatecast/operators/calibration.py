"""Probability calibration: reliability tables and isotonic regression."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatecast.operators.ordered import SLICE, assign_sorted_slices
from gatecast.operators.ranking import filter_valid_scores, count_labels_by_score

_SLICES_PER_MERGE = 32


def build_calibration_table(
    scored: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute ``mean_prediction``, ``observed_rate`` and the Brier score for each equal-width bin (``band``)."""
    bin_idx = F.least(F.floor(F.col("prediction") * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )
    return (
        filter_valid_scores(scored)
        .groupBy(*by, bin_idx.alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg("label").alias("observed_rate"),
            F.avg((F.col("prediction") - F.col("label")) ** 2).alias("brier"),
        )
    )


def fit_isotonic_regression(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count`` and the non-decreasing least-squares fit ``calibrated`` for each distinct prediction.

    The pool adjacent violators algorithm (PAVA) merges adjacent scores into blocks until their positive rates
    increase. The result does not depend on merge order, so each slice of the sorted scores is pooled
    independently, which leaves few blocks, and adjacent slices are then merged in a tree reduction.
    """
    counts = count_labels_by_score(scored, by).select(
        *by, "prediction", (F.col("ones") + F.col("zeros")).alias("row_count"), "ones"
    )
    points, n_slices = assign_sorted_slices(counts, by, ["prediction"])
    blocks = points.withColumn("last_slice", F.col(SLICE))
    slices_per_group = 1
    while True:
        grouped = blocks.groupBy(*by, F.floor(F.col(SLICE) / slices_per_group))
        blocks = grouped.applyInArrow(
            _pool_adjacent_violators, blocks.schema.toNullable()
        )
        if slices_per_group >= n_slices:
            break
        slices_per_group *= _SLICES_PER_MERGE

    # Replicate each block's rate to every slice it spans, sort it just before the block's lowest score,
    # and forward-fill it.
    block_rates = blocks.select(
        *by,
        F.explode(F.sequence(SLICE, "last_slice")).alias(SLICE),
        "prediction",
        (F.col("ones") / F.col("row_count")).alias("rate"),
    )
    fill_window = Window.partitionBy(*by, SLICE).orderBy(
        "prediction", F.asc_nulls_last("rate")
    )
    return (
        points.unionByName(block_rates, allowMissingColumns=True)
        .withColumn("calibrated", F.last("rate", ignorenulls=True).over(fill_window))
        .filter(F.col("row_count").isNotNull())
        .select(*by, "prediction", "row_count", "calibrated")
    )


def _pool_adjacent_violators(blocks: pa.Table) -> pa.Table:
    """Merge adjacent blocks until their positive rates strictly increase. Rates are compared as exact fractions."""
    blocks = blocks.sort_by("prediction")
    pooled: list[tuple[int, int, int]] = []
    counts = zip(
        blocks["row_count"].to_numpy().tolist(), blocks["ones"].to_numpy().tolist()
    )
    for start, (n_rows, n_positives) in enumerate(counts):
        while pooled and pooled[-1][2] * n_rows >= n_positives * pooled[-1][1]:
            start, prev_rows, prev_positives = pooled.pop()
            n_rows = n_rows + prev_rows
            n_positives = n_positives + prev_positives
        pooled.append((start, n_rows, n_positives))
    starts, row_counts, positive_counts = map(list, zip(*pooled))
    last_indices = [next_start - 1 for next_start in (*starts[1:], len(blocks))]
    first_rows = blocks.take(starts)
    merged_columns = {
        "row_count": row_counts,
        "ones": positive_counts,
        "last_slice": blocks["last_slice"].take(last_indices),
    }
    return pa.table(
        {
            name: merged_columns.get(name, first_rows[name])
            for name in blocks.column_names
        }
    )
