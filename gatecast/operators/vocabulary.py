"""DataFrame-based category indexing and feature encoding for vocabularies of any size.

Matching is sensitive to case, whitespace and Unicode normalization form. Categories are indexed from 0 by
descending row count, with ties broken in ascending code point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.formula import Formula
from gatecast.functions.columns import explode_rows, row_weight
from gatecast.operators.bounded import estimate_row_bytes
from gatecast.operators.joins import lookup_join
from gatecast.operators.ordered import add_group_row_numbers
from gatecast.session import checkpoint


def count_categories(
    df: DataFrame, features: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``feature``, ``category`` and ``row_count`` for every non-null category, in a single scan."""
    exploded_categories = explode_rows(
        *(
            {"feature": name, "category": F.col(name).cast("string")}
            for name in features
        )
    )
    return (
        df.select(exploded_categories, row_weight(weight).alias("row_count"))
        .filter(F.col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(F.sum("row_count").alias("row_count"))
    )


def index_categories(counts_df: DataFrame) -> DataFrame:
    """Add each category's ``category_index`` and its feature's cardinality as ``categories``."""
    ranked_df = add_group_row_numbers(
        counts_df, ["feature"], [F.desc("row_count"), "category"]
    )
    return ranked_df.select(
        *counts_df.columns,
        F.col("position").cast("int").alias("category_index"),
        F.col("group_size").cast("int").alias("categories"),
    )


def fit_vocabulary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count and index the categories of ``features`` in ``df``."""
    return index_categories(count_categories(df, features))


def encode_one_hot(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Return one row per ``key`` and non-null feature, with its one-hot vector's ``width`` and ``hot_slot``.

    A feature with k categories has k - 1 indicators. The rarest is encoded as all zeros, with a null ``hot_slot``.
    """
    width = F.col("categories") - 1
    join_key = F.struct("feature", "category").alias("_value")
    slots_df = fit_vocabulary(df, features).select(
        join_key,
        width.alias("width"),
        F.when(F.col("category_index") < width, F.col("category_index")).alias(
            "hot_slot"
        ),
    )
    unpivoted_df = df.unpivot(key, list(features), "feature", "category")
    encoded_df = lookup_join(
        unpivoted_df.select(key, "feature", join_key), checkpoint(slots_df), "_value"
    )
    return encoded_df.select(key, "feature", "width", "hot_slot")


def build_sparse_vector_entries(
    df: DataFrame,
    formula: Formula,
    history: DataFrame,
    keep: Sequence[str],
    drop_rarest: bool = True,
) -> DataFrame:
    """Return the ``keep`` columns, ``slot``, ``slot_name`` and ``value`` for each non-zero feature vector entry.

    The vocabulary is fitted on rows of ``history`` with no missing terms. Slots are indexed from 0 in term order:
    one per numeric term, unscaled, and one per category of a string term, excluding the rarest if ``drop_rarest``.
    Unseen or null categories produce no entry, and null numeric values become NaN.
    """
    categorical_terms = formula.string_terms(history)
    vocabulary_df, vocabulary_stats = _fit_vocabulary_with_stats(
        history.filter(formula.is_complete()), categorical_terms
    )
    entries, slot_offset = [], 0
    for term in formula.terms:
        if term in categorical_terms:
            cardinality, size_bytes = vocabulary_stats.get(term, (0, 0))
            width = max(cardinality - drop_rarest, 0)
            slots_df = vocabulary_df.filter(
                (F.col("feature") == term) & (F.col("category_index") < width)
            ).select(
                F.col("category").alias(term),
                (F.col("category_index") + slot_offset).alias(f"_{term}_slot"),
            )
            df = lookup_join(df, slots_df, term, "left", size_bytes)
            slot = F.col(f"_{term}_slot")
            slot_name = F.concat(F.lit(f"{term}_"), term)
            value = 1.0
        else:
            width = 1
            slot = slot_offset
            slot_name = term
            value = F.coalesce(F.col(term).cast("double"), F.lit(float("nan")))
        entries.append({"slot": slot, "slot_name": slot_name, "value": value})
        slot_offset += width
    return df.select(*keep, explode_rows(*entries)).filter(
        F.col("slot").isNotNull() & (F.col("value") != 0)
    )


def extend_vocabulary(vocabulary_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``vocabulary_df`` when merging in a delivery's category counts.

    Existing categories keep their ``category_index`` because saved models depend on it. New categories are
    flagged ``is_new`` and assigned the next indices in descending order of frequency.
    """
    join_keys = ["feature", "category"]
    updates_df = vocabulary_df.join(
        counts_df.withColumnRenamed("row_count", "added_rows"), join_keys
    ).withColumn("row_count", F.col("row_count") + F.col("added_rows"))
    next_index_df = vocabulary_df.groupBy("feature").agg(
        (F.max("category_index") + 1).alias("next_index")
    )
    inserts_df = (
        index_categories(counts_df.join(vocabulary_df, join_keys, "left_anti"))
        .join(next_index_df, "feature", "left")
        .withColumn(
            "category_index",
            F.col("category_index") + F.coalesce("next_index", F.lit(0)),
        )
        .withColumn("is_new", F.lit(True))
    )
    return updates_df.select(*vocabulary_df.columns).unionByName(
        inserts_df.select(*vocabulary_df.columns)
    )


def _fit_vocabulary_with_stats(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame | None, dict[str, tuple[int, int]]]:
    """Return the checkpointed vocabulary and each feature's cardinality and estimated size in bytes."""
    if not features:
        return None, {}
    vocabulary_df = checkpoint(fit_vocabulary(df, features))
    stats = (
        vocabulary_df.groupBy("feature")
        .agg(F.count("*"), F.sum(estimate_row_bytes(vocabulary_df)))
        .take(len(features))
    )
    return vocabulary_df, {
        feature: (cardinality, size_bytes) for feature, cardinality, size_bytes in stats
    }
