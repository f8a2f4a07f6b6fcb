"""Stored forest inspection: feature contributions, partial dependence, permutation importance and node counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.formula import Formula
from gatecast.functions.columns import (
    all_not_null,
    array_literal,
    explode_rows,
    count_where,
)
from gatecast.functions.randomness import DEFAULT_SEED, uniform
from gatecast.operators.bounded import create_small_dataframe
from gatecast.operators.encoding import count_values
from gatecast.operators.forest_scoring import StoredForest, load_forests
from gatecast.operators.tally import (
    COPIES_COLUMN,
    frequency_weighted_mean,
    build_frequency_table,
)
from gatecast.session import repartition_across_cores, checkpoint


def explain_scores(
    df: DataFrame, forest: StoredForest, features: Sequence[str], key: str
) -> DataFrame:
    """Decompose each complete row's probability into a ``base_rate`` plus one ``contribution`` per feature.

    Each split on a decision path attributes the change in the positive rate to its split feature. Contributions
    depend only on the leaf, so they are precomputed per leaf and looked up for each row.
    """
    contributions = [
        [leaf.credits.get(name, 0.0) / forest.trees for name in features]
        for leaf in forest.leaves
    ]
    feature_rows = [
        {
            "feature": name,
            "base_rate": forest.base_rate,
            "contribution": F.col("credits")[index],
        }
        for index, name in enumerate(features)
    ]
    contributions_df = df.filter(all_not_null(features)).select(
        key, forest.leaf_sums(contributions).alias("credits")
    )
    return contributions_df.select(key, explode_rows(*feature_rows))


def partial_dependence(
    df: DataFrame,
    forest: StoredForest,
    other_features: Sequence[str],
    feature: str,
    grid: Sequence[int],
    by: str,
) -> DataFrame:
    """Compute ``rows`` and ``mean_probability`` per ``by`` group with ``feature`` set to each ``grid`` value.

    Rows with nulls in ``other_features`` are dropped, and the rest are deduplicated within each group before scoring.
    """
    frequency_df = build_frequency_table(
        df.filter(all_not_null(other_features)), dict.fromkeys([*other_features, by])
    )
    grid_df = repartition_across_cores(frequency_df).withColumn(
        feature, F.explode(array_literal(grid, "int"))
    )
    scored_df = grid_df.select(
        by, feature, COPIES_COLUMN, forest.probability().alias("probability")
    )
    return scored_df.groupBy(by, feature).agg(
        F.sum(COPIES_COLUMN).alias("rows"),
        frequency_weighted_mean(F.col("probability")).alias("mean_probability"),
    )


def permutation_importance(
    df: DataFrame, forest: StoredForest, formula: Formula, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the Brier score before and after replacing each term's values with those of random donor rows.

    Predictions depend only on the bins defined by the forest's splits, so the input is first reduced to a
    frequency table of bins, whose size is bounded by the forest. Each row's weight is then allocated to donor
    bins in proportion to their frequency, by systematic sampling from a random offset. Every row is equally
    likely to be the donor, but no rows need to be joined or shuffled.
    """
    binned_df = _count_by_feature_bin(df, forest, formula)
    base_df = repartition_across_cores(binned_df).withColumn(
        "start", uniform("donor", seed, *formula.columns)
    )
    permuted_dfs = [
        _permute_term_bins(base_df, term, bin_counts).withColumn(
            "shuffled", F.lit(term)
        )
        for term, bin_counts in count_values(binned_df, formula.terms).items()
    ]
    variants_df = reduce(
        DataFrame.unionByName, permuted_dfs, base_df.withColumn("shuffled", F.lit(None))
    )
    brier_df = (
        variants_df.withColumns(
            {
                term: split.examples()[F.col(term)]
                for term, split in forest.splits.items()
            }
        )
        .withColumn("error", forest.probability() - F.col(formula.label))
        .groupBy("shuffled")
        .agg(
            F.sum(COPIES_COLUMN).alias("rows"),
            frequency_weighted_mean(F.col("error") ** 2).alias("brier"),
        )
    )

    def get_variant_metric(permuted_term: str | None, column: str) -> Column:
        return F.max(F.when(F.col("shuffled").eqNullSafe(permuted_term), F.col(column)))

    term_structs = [
        F.struct(
            F.lit(term).alias("feature"),
            F.coalesce(get_variant_metric(None, "rows"), F.lit(0)).alias("usable_rows"),
            get_variant_metric(None, "brier").alias("base_brier"),
            get_variant_metric(term, "brier").alias("shuffled_brier"),
        )
        for term in formula.terms
    ]
    scores_df = brier_df.agg(F.array(*term_structs).alias("terms")).select(
        F.inline("terms")
    )
    return scores_df.withColumn(
        "importance", F.col("shuffled_brier") - F.col("base_brier")
    )


def count_flights_per_node(
    trees: DataFrame, flights: DataFrame, label_columns: Mapping[str, str]
) -> DataFrame:
    """Add ``new_0`` and ``new_1`` to the node table: the number of flights that reach each node, by label.

    ``label_columns`` maps each task to its label column. A task uses the flights whose label is 0 or 1 and that
    have no nulls in the features its forest splits on. The flights are scanned once for all tasks.
    """
    forests = load_forests(trees)
    required_columns = [
        name
        for task, forest in forests.items()
        for name in (*forest.features, label_columns[task])
    ]
    task_rows = [
        {
            "task": task,
            "label": F.when(all_not_null(forest.features), F.col(label_columns[task])),
            "leaves": forest.reached_leaves(),
        }
        for task, forest in forests.items()
    ]
    leaf_counts_df = (
        build_frequency_table(flights, dict.fromkeys(required_columns))
        .select(COPIES_COLUMN, explode_rows(*task_rows))
        .withColumn("leaf", F.explode("leaves"))
        .groupBy("task", "leaf")
        .agg(
            *(
                count_where(F.col("label") == label, COPIES_COLUMN).alias(
                    f"new_{label}"
                )
                for label in (0, 1)
            )
        )
    )
    paths = [
        (task, index, leaf.tree, leaf.path)
        for task, forest in forests.items()
        for index, leaf in enumerate(forest.leaves)
    ]
    paths_df = create_small_dataframe(
        trees.sparkSession,
        paths,
        "task string, leaf int, tree bigint, path array<bigint>",
    )
    node_counts_df = (
        leaf_counts_df.join(paths_df, ["task", "leaf"])
        .withColumn("node", F.explode("path"))
        .groupBy("task", "tree", "node")
        .agg(F.sum("new_0").alias("new_0"), F.sum("new_1").alias("new_1"))
    )
    return trees.join(node_counts_df, ["task", "tree", "node"], "left").fillna(
        0, subset=["new_0", "new_1"]
    )


def _count_by_feature_bin(
    df: DataFrame, forest: StoredForest, formula: Formula
) -> DataFrame:
    """Build a frequency table of usable rows, with each term replaced by its bin index in the forest."""
    frequency_df = build_frequency_table(
        df.filter(formula.is_usable()), formula.columns
    )
    bin_exprs = dict.fromkeys(formula.terms, F.lit(0))
    bin_exprs |= {term: split.class_of(term) for term, split in forest.splits.items()}
    return checkpoint(
        build_frequency_table(
            frequency_df.withColumns(bin_exprs), formula.columns, COPIES_COLUMN
        )
    )


def _permute_term_bins(
    df: DataFrame, term: str, bin_counts: Mapping[str, int]
) -> DataFrame:
    """Allocate each row's weight across the bins of ``term`` by systematic sampling from its ``start`` offset."""
    total = sum(bin_counts.values())
    edges = [
        0.0,
        *(
            cumulative_count / total
            for cumulative_count in accumulate(bin_counts.values())
        ),
    ]
    donor_bins = [
        {"donated": int(bin_index), "low": low, "high": high}
        for bin_index, low, high in zip(bin_counts, edges, edges[1:])
    ]
    cumulative_weight = {
        edge: F.floor(F.col(COPIES_COLUMN) * F.col(edge) + F.col("start"))
        for edge in ("low", "high")
    }
    return (
        df.select(
            "*",
            F.inline(
                array_literal(
                    donor_bins, "struct<donated: int, low: double, high: double>"
                )
            ),
        )
        .withColumns(
            {
                term: F.col("donated"),
                COPIES_COLUMN: cumulative_weight["high"] - cumulative_weight["low"],
            }
        )
        .filter(F.col(COPIES_COLUMN) > 0)
        .select(*df.columns)
    )
