"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.operators.bounded import fits_broadcast

# Keys with at least this fraction of the rows are treated as hot. At most 1 / HOT_SHARE keys qualify.
HOT_SHARE = 0.01
SALT_BUCKETS = 256


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts_df`` to ``lookup_df`` on ``join_key``, as an inner, left, left_semi or left_anti join.

    Fact rows with a hot or null key are salted with a hash of ``spread_by``, a high-cardinality column, or by
    default with their source partition ID. Only lookup rows for hot keys are replicated. The result matches
    that of an unsalted join. Milder skew is left to adaptive query execution.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    is_hot = F.xxhash64(join_key).isin(_find_hot_key_hashes(facts_df, join_key))
    salt_source = F.hash(spread_by) if spread_by else F.spark_partition_id()
    fact_salt = F.when(
        is_hot | F.col(join_key).isNull(), F.pmod(salt_source, F.lit(SALT_BUCKETS))
    ).otherwise(0)
    max_salt = F.when(is_hot, SALT_BUCKETS - 1).otherwise(0)
    salted_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return (
        facts_df.withColumn("_salt", fact_salt)
        .join(salted_lookup_df, [join_key, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    size_bytes: int | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough, otherwise a salted join.

    Unless ``size_bytes`` is given, the lookup is evaluated to measure its size, so checkpoint it if it is
    expensive to compute. Streaming input cannot be scanned for hot keys in advance, so it is not salted.
    """
    if fits_broadcast(lookup_df, size_bytes):
        return facts_df.join(F.broadcast(lookup_df), join_key, how)
    return (
        facts_df.join(lookup_df, join_key, how)
        if facts_df.isStreaming
        else salted_join(facts_df, lookup_df, join_key, how=how)
    )


def join_flights(forecasts_df: DataFrame, flights_df: DataFrame) -> DataFrame:
    """Inner join forecasts to flights, salting to handle flights with many forecasts."""
    return salted_join(forecasts_df, flights_df, "flight_id", spread_by="forecast_id")


def _find_hot_key_hashes(facts_df: DataFrame, join_key: str) -> list[int]:
    """Find hot key hashes with a fixed-size frequent-items sketch, then drop rare candidates by exact count."""
    hashes_df = facts_df.select(F.xxhash64(join_key).alias("hash"))
    candidates = hashes_df.freqItems(["hash"], HOT_SHARE).first()[0]
    counts_df = hashes_df.filter(F.col("hash").isin(candidates)).groupBy("hash").count()
    return [
        key_hash
        for key_hash, row_count in counts_df.collect()
        if row_count > SALT_BUCKETS
    ]
