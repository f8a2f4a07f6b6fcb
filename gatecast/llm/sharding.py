"""Deterministic shuffling into equal-sized shards by a Feistel permutation of global row numbers, in pure Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecast.functions.columns import array_literal
from gatecast.functions.randomness import DEFAULT_SEED
from gatecast.operators.ordered import add_group_row_numbers

_ROUNDS = 6
# Rows are numbered within 2**16 hash ranges; only the range sizes are collected to the driver.
_RANGE_BITS = 16


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of the integers from 0 to ``size - 1`` that can be evaluated at any single point.

    The network permutes the cells of a near-square grid (Black and Rogaway, "Ciphers with Arbitrary Finite
    Domains"). If the result is out of range, the network is reapplied until it is back in range (cycle walking).
    A walk never revisits an out-of-range cell, so the number of such cells bounds its length.
    """

    size: int
    seed: int = DEFAULT_SEED

    def forward(self, index: Column) -> Column:
        return self._walk(index, direction=1)

    def backward(self, position: Column) -> Column:
        """Return the index that ``forward`` maps to ``position``."""
        return self._walk(position, direction=-1)

    def _walk(self, start: Column, direction: int) -> Column:
        width = math.isqrt(max(self.size - 1, 0)) + 1
        height = max(-(-self.size // width), 1)
        rounds = F.array(*map(F.lit, range(_ROUNDS)[::direction]))

        def apply_round(cell: Column, round_id: Column) -> Column:
            def shift_half(half: Column, other: Column, modulus: int) -> Column:
                return F.pmod(
                    half
                    + direction
                    * F.pmod(F.xxhash64(F.lit(self.seed), round_id, other), modulus),
                    modulus,
                )

            row = F.call_function("div", cell, F.lit(width))
            column = cell % width
            shifted_in_row = row * width + shift_half(column, row, width)
            return F.when(round_id % 2 == 0, shifted_in_row).otherwise(
                shift_half(row, column, height) * width + column
            )

        def permute_if_out_of_range(cell: Column, _: Column) -> Column:
            return F.when(cell < self.size, cell).otherwise(
                F.aggregate(rounds, cell, apply_round)
            )

        def cycle_walk(cell: Column) -> Column:
            steps = F.array_repeat(F.lit(0), width * height - self.size)
            return F.when(cell < self.size, cell).otherwise(
                F.aggregate(steps, cell, permute_if_out_of_range)
            )

        return F.aggregate(rounds, start.cast("long"), apply_round, cycle_walk)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Sequence[str] = ("doc_id",),
    seed: int = DEFAULT_SEED,
    crowded_rows: int = 100_000,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, replacing any existing columns with these names.

    Shard sizes differ by at most one row and slots are consecutive from 0. The result depends on the rows, the
    ``key`` columns and the ``seed``, not on input order or partitioning. Null is a valid key, ties on the key are
    broken by row content, and each duplicate row gets its own position. Empty input gives empty output. The cost
    is one count over the key and one shuffle; hash ranges that a hot key skews by more than ``crowded_rows`` above
    the average are numbered in slices, with the same result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = df.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.xxhash64(*key).alias("hash")
    )
    numbered, total = _add_row_numbers(packed, crowded_rows)
    permuted = numbered.select(
        "row",
        FeistelPermutation(total, seed).forward(F.col("number")).alias("position"),
    )
    return permuted.select(
        "row.*",
        (F.col("position") % num_shards).cast("int").alias("shard"),
        F.call_function("div", F.col("position"), F.lit(num_shards)).alias("slot"),
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of ``assign_shards`` to a new directory, as ``shard=.../part=...`` files in slot order."""
    parts_df = sharded_df.withColumn(
        "part", F.call_function("div", F.col("slot"), F.lit(rows_per_file))
    )
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def _add_row_numbers(packed: DataFrame, crowded_rows: int) -> tuple[DataFrame, int]:
    """Return each ``row`` with its zero-based global ``number`` in ``hash`` order, and the total row count."""
    bucketed = packed.withColumn(
        "range", F.shiftrightunsigned("hash", 64 - _RANGE_BITS).cast("int")
    )
    sizes = dict(bucketed.groupBy("range").count().collect())
    offsets = list(
        accumulate((sizes.get(index, 0) for index in range(2**_RANGE_BITS)), initial=0)
    )
    total = offsets[-1]
    hot_ranges = [
        index
        for index, size in sizes.items()
        if size > crowded_rows + (total >> _RANGE_BITS)
    ]

    bucketed = bucketed.withColumn("content", _content_hash(packed))
    order = ["hash", "content"]
    position = (
        F.row_number().over(Window.partitionBy("range").orderBy(*order)).cast("long")
        - 1
    )
    ranked = bucketed.filter(~F.col("range").isin(hot_ranges)).select(
        "row", "range", position.alias("position")
    )
    if hot_ranges:
        # This id only breaks ties between identical rows, so its nondeterminism does not affect the result.
        skewed = bucketed.filter(F.col("range").isin(hot_ranges)).withColumn(
            "repeat", F.monotonically_increasing_id()
        )
        ranked = ranked.unionByName(
            add_group_row_numbers(skewed, ["range"], [*order, "repeat"]).select(
                *ranked.columns
            )
        )
    row_number = array_literal(offsets, "long")[F.col("range")] + F.col("position")
    return ranked.select("row", row_number.alias("number")), total


def _content_hash(packed: DataFrame) -> Column:
    """Hash the row's content. Spark cannot hash maps, so rows that contain one are serialised to JSON first."""
    has_map = "map<" in packed.schema["row"].dataType.simpleString()
    return F.xxhash64(F.to_json("row") if has_map else "row")
