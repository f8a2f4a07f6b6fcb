"""Unit tests for individual operators on small, hand-built datasets."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import RFormula
from pyspark.sql import Row
from pyspark.sql import functions as F

from gatecast.flights import CANCELLATION, TASKS
from gatecast.formula import Formula
from gatecast.functions.randomness import DEFAULT_SEED, uniform
from gatecast.operators import bounded, confusion, ordered
from gatecast.operators.encoding import Encoding, TrainingProfile
from gatecast.operators.forest_scoring import StoredForest
from gatecast.operators.joins import salted_join
from gatecast.operators.splits import chunk_copies, assign_split, split_frequency_table
from gatecast.operators.tally import (
    COPIES_COLUMN,
    rebalance_frequency_table,
    build_frequency_table,
    build_usable_frequency_table,
)
from gatecast.plans import features
from gatecast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_pandas,
    collect_sorted_rows,
    predict_reference_forest,
    is_within_five_sigma,
)


@pytest.fixture
def scored(spark):
    """Predictions with a distinct count per confusion matrix cell to expose swaps, plus two rows with invalid labels."""
    rows = (
        [(0.0, 0.0)] * 4
        + [(0.0, 1.0)]
        + [(1.0, 0.0)] * 2
        + [(1.0, 1.0)] * 3
        + [(None, 1.0), (2.0, 1.0)]
    )
    return spark.createDataFrame(rows, "label double, prediction double")


def test_formula_parses_with_or_without_spaces():
    assert Formula.parse("y~a+ b +a") == Formula("y", ("a", "b"))
    assert all(
        Formula.parse(str(task.formula)) == task.formula for task in TASKS.values()
    )


@pytest.mark.parametrize(
    "text", ["", "y", "y ~", "~ a", "y ~ a +", "y ~ a * b", "y ~ a ~ b", "y ~ y + a"]
)
def test_invalid_formulas_are_rejected(text):
    with pytest.raises(ValueError):
        Formula.parse(text)


def test_binarize_uses_exclusive_threshold_and_never_returns_null(spark):
    scores = [0.0, 0.25, 0.26, 1.0, 2.0, -1.0, math.nan, None]
    df = spark.createDataFrame(list(enumerate(scores)), "id int, score double")
    flags = (
        confusion.binarize(df, "score", "flag", threshold=0.25).orderBy("id").collect()
    )
    assert [row.flag for row in flags] == [0.0, 0.0, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0]


def test_flipping_positive_label_swaps_confusion_counts_but_not_matrix(scored):
    assert collect_sorted_rows(
        confusion.confusion_counts(scored, positive_label=1)
    ) == [(1, 3, 1, 2, 4)]
    assert collect_sorted_rows(
        confusion.confusion_counts(scored, positive_label=0)
    ) == [(0, 4, 2, 1, 3)]
    assert collect_sorted_rows(confusion.confusion_matrix(scored)) == [
        (0, 4, 2),
        (1, 1, 3),
    ]
    assert collect_sorted_rows(confusion.accuracy(scored)) == [(10, 70.0)]


def test_non_binary_labels_count_as_errors_and_null_labels_are_ignored(scored):
    assert_same_rows(confusion.errors_by_label(scored), [(0.0, 1), (1.0, 2), (2.0, 1)])
    assert_same_rows(confusion.count_correct_by_label(scored), [(0.0, 4), (1.0, 3)])
    assert collect_sorted_rows(confusion.class_counts(scored, label=0)) == [(1, 4)]


def test_empty_input_returns_zero_counts_and_null_accuracy(scored):
    empty_df = scored.where("false")
    assert collect_sorted_rows(confusion.confusion_counts(empty_df)) == [
        (1, 0, 0, 0, 0)
    ]
    assert collect_sorted_rows(confusion.class_counts(empty_df, label=1)) == [(0, 0)]
    assert collect_sorted_rows(confusion.accuracy(empty_df)) == [(0, None)]


def test_frequency_table_metrics_match_row_level_metrics(scored):
    frequency_df = build_frequency_table(scored, scored.columns)
    for operator in (
        confusion.confusion_counts,
        confusion.accuracy,
        confusion.errors_by_label,
    ):
        assert_same_rows(operator(frequency_df, weight=COPIES_COLUMN), operator(scored))


def vectors(encoded_df) -> dict[int, list[float]]:
    return {
        row.flight_id: row.features.toArray().tolist() for row in encoded_df.collect()
    }


@pytest.mark.parametrize("task", TASKS)
def test_feature_vectors_match_spark_rformula(spark, small_dir, task):
    formula = TASKS[task].formula
    flights_df = read_table(spark, small_dir, "flights").where(formula.is_usable())
    expected_df = RFormula(formula=str(formula)).fit(flights_df).transform(flights_df)
    assert vectors(
        TrainingProfile.of(
            build_usable_frequency_table(flights_df, formula), formula
        ).encoding.apply(flights_df)
    ) == vectors(expected_df)


@pytest.mark.parametrize(
    "text", [str(CANCELLATION.formula), "DIVERTED~MONTH+TAIL_NUMBER", "cancelled ~ day"]
)
def test_formula_features_match_nonzero_vector_entries(spark, awkward_dir, text):
    formula = Formula.parse(text)
    complete_df = read_table(spark, awkward_dir, "flights").where(formula.is_complete())
    expected = vectors(Encoding.learn(complete_df, formula).apply(complete_df))
    assert_same_rows(
        features.formula_features(spark, awkward_dir, text).select(
            "flight_id", "slot", "value"
        ),
        [
            (flight_id, slot, value)
            for flight_id, vector in expected.items()
            for slot, value in enumerate(vector)
            if value
        ],
    )


def test_split_ratio_is_consistent_across_groups(spark, medium_dir):
    flights_pdf = (
        features.train_test_split(spark, medium_dir)
        .toPandas()
        .merge(read_pandas(medium_dir, "flights"))
    )
    flights_pdf["tenth"] = pd.qcut(flights_pdf.flight_id, 10, labels=False)
    assert len(flights_pdf) == len(read_pandas(medium_dir, "flights")) and set(
        flights_pdf.split
    ) == {"train", "test"}
    for column in ("year", "airline", "month", "cancelled", "tenth"):
        for _, assignments in flights_pdf.groupby(column).split:
            assert is_within_five_sigma(
                (assignments == "test").sum(), len(assignments), 0.3
            )


def test_split_assignment_is_stable_when_rows_are_added_or_repartitioned(spark):
    def collect_test_ids(df, seed: int) -> set[int]:
        return {
            row.id
            for row in df.where(assign_split("id", seed=seed) == "test").collect()
            if row.id < 500
        }

    small_df = spark.range(500)
    large_df = spark.range(5000).repartition(7)
    assert (
        collect_test_ids(small_df, seed=1)
        == collect_test_ids(large_df, seed=1)
        != collect_test_ids(small_df, seed=2)
    )


@pytest.mark.parametrize("copies", [1, 40, 511, 512, 5000])
def test_frequency_table_split_has_binomial_mean_and_variance(spark, copies):
    num_rows = 2000
    split_pdf = split_frequency_table(
        spark.range(num_rows).withColumn(COPIES_COLUMN, F.lit(copies).cast("long"))
    ).toPandas()
    assert (
        split_pdf.groupby("id")[COPIES_COLUMN].sum() == copies
    ).all() and split_pdf.id.nunique() == num_rows
    test_counts = (
        split_pdf[split_pdf.split == "test"]
        .set_index("id")[COPIES_COLUMN]
        .reindex(range(num_rows), fill_value=0)
    )
    assert is_within_five_sigma(test_counts.sum(), num_rows * copies, 0.3)
    assert test_counts.var() == pytest.approx(copies * 0.3 * 0.7, rel=0.15)


def test_hot_key_split_samples_every_copy_across_partitions(spark):
    hot_key_df = spark.range(1).withColumn(COPIES_COLUMN, F.lit(5_000_000).cast("long"))
    partition_loads = [
        row[1]
        for row in chunk_copies(hot_key_df)
        .groupBy(F.spark_partition_id())
        .sum(COPIES_COLUMN)
        .collect()
    ]
    assert len(partition_loads) == 8 and max(partition_loads) < 5_000_000 / 3
    random_col = uniform("split", DEFAULT_SEED, F.xxhash64(F.lit(0).cast("long")), "id")
    test_count = spark.range(5_000_000).where(random_col < 0.3).count()
    assert_same_rows(
        split_frequency_table(hot_key_df),
        [(0, "test", test_count), (0, "train", 5_000_000 - test_count)],
    )


def test_rebalance_distributes_hot_key_across_all_partitions(spark):
    frequency_df = spark.createDataFrame(
        [("hot", 90_000), *((str(n), 10) for n in range(1000))], ["k", COPIES_COLUMN]
    )
    rebalanced_df = rebalance_frequency_table(
        frequency_df, distinct=1001, total=100_000, partitions=8
    )
    assert_same_rows(
        build_frequency_table(rebalanced_df, ["k"], COPIES_COLUMN), frequency_df
    )
    partition_loads = [
        row[1]
        for row in rebalanced_df.groupBy(F.spark_partition_id())
        .sum(COPIES_COLUMN)
        .collect()
    ]
    assert len(partition_loads) == 8 and max(partition_loads) < 1.6 * 100_000 / 8


@pytest.mark.parametrize("by", [[], ["g"]])
def test_sliced_running_totals_match_reference_cumulative_sums(spark, monkeypatch, by):
    monkeypatch.setattr(ordered, "UNSLICED_ROWS", 0)
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", "hot", "b", None]), n, rng.randrange(9))
        for n in range(300)
    ]
    expected = []
    for row in rows:
        group = [other for other in rows if not by or other[0] == row[0]]
        expected.append(
            (
                *row,
                sum(other[2] for other in group if other[1] >= row[1]),
                sum(o[2] for o in group),
            )
        )
    df = spark.createDataFrame(rows, "g string, n int, v int")
    assert_same_rows(ordered.running_totals(df, by, [F.desc("n")], ["v"]), expected)
    sliced_df, num_slices = ordered.assign_sorted_slices(df, by, [F.desc("n")])
    assert (
        num_slices >= 12
        and sliced_df.groupBy(ordered.SLICE).count().agg(F.max("count")).first()[0]
        <= 25
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, F.col("id"))
    fact_df = spark.range(3000).select(join_key.alias("k"), "id")
    lookup_df = spark.range(1500).select(
        (F.col("id") % 1000).alias("k"), F.col("id").alias("v")
    )
    assert_same_rows(
        salted_join(fact_df, lookup_df, "k", "id", how),
        fact_df.join(lookup_df, "k", how),
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(bounded.collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(bounded.TooLargeError, match="more than 5 things"):
        bounded.collect_bounded(spark.range(6), 5, "things")


@pytest.mark.parametrize(
    "depths", [(0,), (0, 1, 5, 6, 9)], ids=["bare_root", "mixed_depths"]
)
def test_stored_forest_scores_match_reference_tree_traversal(spark, depths):
    rng, nodes = random.Random(3), []

    def build_subtree(tree_id: int, node_id: int, depth: int) -> None:
        kind = "leaf" if depth == 0 else rng.choice(["number", "category"])
        split_fields = {
            "feature": {"leaf": "", "number": "x", "category": "k"}[kind],
            "category": rng.choice("abé"),
        }
        branch_fields = {
            "threshold": rng.randrange(40) / 2,
            "left_node": 2 * node_id + 1,
            "right_node": 2 * node_id + 2,
        }
        nodes.append(
            Row(
                tree=tree_id,
                node=node_id,
                kind=kind,
                **split_fields,
                **branch_fields,
                count_0=1,
                count_1=rng.randrange(9),
            )
        )
        for child_offset in (1, 2) if depth else ():
            build_subtree(tree_id, 2 * node_id + child_offset, depth - 1)

    for tree_index, depth in enumerate(depths):
        build_subtree(7 * tree_index, 0, depth)
    df = spark.createDataFrame(
        [(x, k) for x in range(-1, 22) for k in ("a", "b", "é", "A", "")],
        "x int, k string",
    )
    result_pdf = df.withColumn("p", StoredForest(nodes).probability()).toPandas()
    assert np.allclose(
        result_pdf.p,
        predict_reference_forest(
            pd.DataFrame([node.asDict() for node in nodes]), result_pdf
        ),
    )
