"""Frequency tables: the distinct rows of selected columns, each with its row count in ``copies``.

Flight schedules repeat, so the feature columns of a long flight history have few distinct rows. A frequency
table retains everything needed for training and evaluation. Jobs therefore scan the flights once, aggregate
duplicates before the shuffle, and run all later passes on that table. Nothing is sampled or approximated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.formula import Formula
from gatecast.functions.columns import ColumnOrName, row_weight
from gatecast.session import checkpoint

COPIES_COLUMN = "copies"

_CHUNKS_PER_PARTITION = 32
# A few small partitions are worthwhile. Any more add an MLlib stage to every pass, so they must be large.
_FEW_PARTITIONS = 3
_MIN_PASS_ROWS = 25_000
_FULL_PASS_ROWS = 250_000


def build_frequency_table(
    df: DataFrame, columns: Iterable[ColumnOrName], weight: str | None = None
) -> DataFrame:
    """Count rows grouped by ``columns``. Pass ``weight=COPIES_COLUMN`` to re-aggregate a frequency table."""
    return df.groupBy(*columns).agg(F.sum(row_weight(weight)).alias(COPIES_COLUMN))


def build_usable_frequency_table(
    df: DataFrame,
    formula: Formula,
    *extra_columns: ColumnOrName,
    weight: str | None = None,
) -> DataFrame:
    """Build and checkpoint a frequency table of rows usable by ``formula``, also grouped by ``extra_columns``."""
    return checkpoint(
        build_frequency_table(
            df.filter(formula.is_usable()), [*formula.columns, *extra_columns], weight
        )
    )


def sum_copies(frequency_df: DataFrame) -> int:
    return frequency_df.agg(F.sum(COPIES_COLUMN)).first()[0] or 0


def frequency_weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of ``value`` weighted by ``copies``; null for empty input."""
    return F.sum(value.cast("double") * F.col(COPIES_COLUMN)) / F.sum(COPIES_COLUMN)


def repartition_for_training(frequency_df: DataFrame, num_models: int = 1) -> DataFrame:
    """Repartition a frequency table based on its row count times ``num_models``, to limit per-pass overhead."""
    rows_per_pass = frequency_df.count() * num_models
    partitions = (
        max(
            min(rows_per_pass // _MIN_PASS_ROWS, _FEW_PARTITIONS),
            rows_per_pass // _FULL_PASS_ROWS,
        )
        + 1
    )
    return (
        frequency_df.coalesce(partitions)
        if num_models == 1
        else frequency_df.repartition(partitions)
    )


def rebalance_frequency_table(
    frequency_df: DataFrame, distinct: int, total: int, partitions: int
) -> DataFrame:
    """Reduce row and partition skew in a frequency table with ``distinct`` rows whose counts sum to ``total``.

    Rows whose count exceeds four times the mean, or a sizable share of a partition's total, are split into chunks.
    Partitioning and sort order depend only on chunk contents, so seeded operations are exactly reproducible.
    """
    chunk_size = total // max(distinct // 4, partitions * _CHUNKS_PER_PARTITION) + 1
    chunk_offset = F.explode(
        F.sequence(F.lit(0), F.col(COPIES_COLUMN) - 1, F.lit(chunk_size))
    )
    chunks_df = frequency_df.withColumn("_first_copy", chunk_offset).withColumn(
        COPIES_COLUMN,
        F.least(F.col(COPIES_COLUMN) - F.col("_first_copy"), F.lit(chunk_size)),
    )
    balanced_df = chunks_df.repartition(
        partitions, *chunks_df.columns
    ).sortWithinPartitions(*chunks_df.columns)
    return balanced_df.drop("_first_copy")
