"""Reproducible random train/test splits and cross-validation folds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.columns import explode_rows
from gatecast.functions.randomness import DEFAULT_SEED, choice, uniform
from gatecast.operators.tally import COPIES_COLUMN, build_frequency_table

TEST_SHARE = 0.3
TRAIN, TEST = "train", "test"

_COPIES_PER_CHUNK = 2**16


@dataclass(frozen=True)
class Split:
    """Holdout fraction and random seed for a train/test split."""

    test_share: float = TEST_SHARE
    seed: int = DEFAULT_SEED


def assign_split(
    key: str, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> Column:
    """Return a ``split`` column (``train`` or ``test``) determined only by the row's ``key`` and the seed.

    Assignments are stable across file layouts and when new rows are added.
    """
    _validate_test_share(test_share)
    return (
        F.when(uniform("split", seed, key) < test_share, TEST)
        .otherwise(TRAIN)
        .alias("split")
    )


def assign_fold(key: str, num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Return a ``fold`` column (0 to ``num_folds - 1``) determined only by the row's ``key`` and the seed."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {num_folds}")
    return choice(num_folds, "fold", seed, key).alias("fold")


def split_frequency_table(
    frequency_df: DataFrame, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``split`` column to a frequency table of rows that have no key, such as CSV records.

    Each occurrence is assigned independently. Hashing only the row would put all occurrences of a heavily
    duplicated record in the same split and skew the train/test ratio.
    """
    _validate_test_share(test_share)
    columns = [name for name in frequency_df.columns if name != COPIES_COLUMN]
    copy_indices = F.sequence(
        "_first_copy", F.col("_first_copy") + F.col(COPIES_COLUMN) - 1
    )
    test_count = F.size(
        F.filter(
            copy_indices,
            lambda index: uniform("split", seed, "_row", index) < test_share,
        )
    )
    chunks = chunk_copies(
        frequency_df.withColumn("_row", F.xxhash64(*columns))
    ).withColumn("_held_out", test_count)
    split_rows = explode_rows(
        {"split": TRAIN, COPIES_COLUMN: F.col(COPIES_COLUMN) - F.col("_held_out")},
        {"split": TEST, COPIES_COLUMN: F.col("_held_out")},
    )
    return build_frequency_table(
        chunks.select(*columns, split_rows).filter(F.col(COPIES_COLUMN) > 0),
        [*columns, "split"],
        COPIES_COLUMN,
    )


def chunk_copies(frequency_df: DataFrame) -> DataFrame:
    """Split each row's count into fixed-size chunks, identified by their ``_first_copy`` offset, and repartition them.

    The partition count is explicit because adaptive query execution sees only the chunks' small size, not their cost.
    """
    chunk_offset = F.explode(
        F.sequence(F.lit(0), F.col(COPIES_COLUMN) - 1, F.lit(_COPIES_PER_CHUNK))
    )
    chunks = frequency_df.withColumn("_first_copy", chunk_offset)
    chunks = chunks.withColumn(
        COPIES_COLUMN,
        F.least(F.col(COPIES_COLUMN) - F.col("_first_copy"), F.lit(_COPIES_PER_CHUNK)),
    )
    return chunks.repartition(
        int(frequency_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *chunks.columns,
    )


def get_train_test_sets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a DataFrame that has a ``split`` column."""
    train_df, test_df = (
        df.filter(F.col("split") == split).drop("split") for split in (TRAIN, TEST)
    )
    return train_df, test_df


def _validate_test_share(test_share: float) -> None:
    if not 0 <= test_share < 1:
        raise ValueError(
            f"the test share must be at least 0 and below 1, got {test_share}"
        )
