"""Order-dependent operations within groups that avoid processing a whole group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecast.functions.columns import ColumnOrName
from gatecast.operators.bounded import broadcast_if_small
from gatecast.session import checkpoint

SLICE = "_slice"
# Up to this total row count, sorting in a single task is faster than range partitioning.
UNSLICED_ROWS = 200_000

_MAX_SLICE_ROWS = 2_000_000
# Slices are hash-partitioned across tasks, so each core needs several for the load to be balanced.
_SLICES_PER_CORE = 4


def assign_sorted_slices(
    frame: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Range-partition ``frame`` on ``by`` and ``order`` into numbered slices that each fit in one task.

    Returns the rows with a ``SLICE`` column, and the number of slices. Range boundaries are sampled, so the
    result is checkpointed to give all consumers the same slices, even after executor loss.
    """
    frame = checkpoint(frame.withColumn(SLICE, F.lit(0)))
    row_count = frame.count()
    if row_count <= UNSLICED_ROWS:
        return frame, 1
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    num_slices = max(
        math.ceil(row_count / _MAX_SLICE_ROWS), _SLICES_PER_CORE * num_cores
    )
    partitioned_df = frame.repartitionByRange(num_slices, *by, *order)
    return (
        checkpoint(partitioned_df.withColumn(SLICE, F.spark_partition_id())),
        num_slices,
    )


def running_totals(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<c>`` and the group total ``total_<c>`` for each column.

    ``order`` must be unique within each group. A plain window would sort each group in a single task, so
    each slice instead computes a local cumulative sum and adds an offset from the group's preceding slices.
    """
    if not by:
        return running_totals(
            frame.withColumn("_all", F.lit(0)), ["_all"], order, columns
        ).drop("_all")
    sliced_df, num_slices = assign_sorted_slices(frame, by, order)
    slice_window = Window.partitionBy(SLICE, *by).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {name: F.sum(name).over(running_window) for name in columns}
    if num_slices == 1:
        total_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {name: F.sum(name).over(total_window) for name in columns}
    else:
        offsets = broadcast_if_small(checkpoint(_slice_offsets(sliced_df, by, columns)))
        # Use a struct as a null-safe join key: unlike plain columns, its null fields compare equal.
        sliced_df = sliced_df.withColumn("_part", F.struct(SLICE, *by)).join(
            offsets, "_part"
        )
        running_sums = {
            name: local_sum + F.col(f"_before_{name}")
            for name, local_sum in running_sums.items()
        }
        totals = {name: F.col(f"_total_{name}") for name in columns}
    return sliced_df.select(
        *frame.columns,
        *(running_sums[name].alias(f"running_{name}") for name in columns),
        *(totals[name].alias(f"total_{name}") for name in columns),
    )


def _slice_offsets(
    sliced_df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each group and slice, compute the sums over the group's preceding slices and the group totals."""
    group_window = Window.partitionBy(*by)
    slice_sums = sliced_df.groupBy(SLICE, *by).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    return slice_sums.select(
        F.struct(SLICE, *by).alias("_part"),
        *(
            (F.sum(name).over(group_window.orderBy(SLICE)) - F.col(name)).alias(
                f"_before_{name}"
            )
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"_total_{name}") for name in columns),
    )


def add_group_row_numbers(
    frame: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
    numbered_df = running_totals(
        frame.withColumn("_one", F.lit(1)), by, order, ["_one"]
    )
    return numbered_df.select(
        *frame.columns,
        (F.col("running__one") - 1).alias("position"),
        F.col("total__one").alias("group_size"),
    )


def top_n_per_group(
    frame: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their one-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so even a large group shuffles only a few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return frame.withColumn("place", row_number).filter(F.col("place") <= count)


def get_latest_per_key(
    frame: DataFrame, key: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key (nulls sort lowest), plus any ``extra_aggs``.

    Partial aggregation reduces each task's output to one row per key before the shuffle.
    """
    value_columns = [name for name in frame.columns if name not in (*key, *order)]
    latest_df = frame.groupBy(*key).agg(
        F.max(F.struct(*order, *value_columns)).alias("_last"), *extra_aggs
    )
    return latest_df.select("*", "_last.*").drop("_last")
