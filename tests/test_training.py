"""Test both learners and their training jobs against reference fits, reference tree traversal and holdout data."""

from __future__ import annotations

import time
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from gatecast.flights import ARRIVAL_DELAY, CANCELLATION, DEPARTURE_DELAY, TASKS, Task
from gatecast.formula import Formula
from gatecast.operators import bounded
from gatecast.operators.forest_nodes import to_stored_trees
from gatecast.operators.learners import Forest, Logistic, Model, fit_model
from gatecast.operators.linear_scoring import add_margin
from gatecast.operators.splits import TEST, Split, assign_split
from gatecast.plans import evaluation, features, scoring, training
from gatecast.plans.study import score_test_set, run_study
from gatecast.session import run_in_parallel
from gatecast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    build_design_matrix,
    fit_reference_logistic,
    compute_log_losses,
    compute_node_masks,
    compute_pairwise_auc,
    sigmoid,
    read_pandas,
    collect_sorted_rows,
    usable_rows,
    predict_reference_forest,
    is_within_five_sigma,
)

STUDIES = [
    (training.cancellation_forest, CANCELLATION, "forest"),
    (training.departure_delay_forest, DEPARTURE_DELAY, "forest"),
    (training.arrival_delay_forest, ARRIVAL_DELAY, "forest"),
    (training.cancellation_logistic, CANCELLATION, "logistic"),
    (training.departure_delay_logistic, DEPARTURE_DELAY, "logistic"),
    (training.arrival_delay_logistic, ARRIVAL_DELAY, "logistic"),
]
TOY_FORMULA = Formula.parse("y ~ k + x")


@pytest.fixture
def toy(spark):
    valid_rows = [
        (1, "b", 5),
        (0, "b", 6),
        (0, "", 7),
        (1, "", 8),
        (0, "c", 9),
        (0, "z", 1),
        (0, "z", 2),
        (1, "z", 3),
    ]
    invalid_rows = [(None, "b", 1), (2, "q", 1), (1, None, 1), (0, "b", None)]
    return spark.createDataFrame(
        valid_rows * 10 + invalid_rows, "y int, k string, x int"
    )


@pytest.mark.parametrize(
    ("job", "task", "learner"), STUDIES, ids=[study[0].__name__ for study in STUDIES]
)
def test_study_metrics_match_saved_model_on_test_set(
    spark, medium_dir, tmp_path, job, task, learner
):
    result = job(spark, medium_dir, str(tmp_path)).first()

    usable_pdf = usable_rows(medium_dir, task.formula)
    study_dir = tmp_path / learner / task.name
    assert result.usable_rows == len(usable_pdf)
    assert result.rejected_rows == len(read_pandas(medium_dir, "flights")) - len(
        usable_pdf
    )
    assert (
        result.feature_count
        == build_design_matrix(usable_pdf, task.formula.terms).shape[1] - 3
    )

    holdout_df = features.train_test_split(spark, medium_dir).where("split = 'test'")
    flights_df = (
        read_table(spark, medium_dir, "flights")
        .join(holdout_df, "flight_id")
        .where(task.formula.is_usable())
    )
    scored_df = (
        Model.load(spark, f"{study_dir}/model")
        .score(flights_df)
        .withColumn("label", F.col(task.label) * 1.0)
    )
    test_pdf = scored_df.select("label", "probability", "prediction").toPandas()
    counts = (
        pd.crosstab(test_pdf.label, test_pdf.prediction)
        .reindex(columns=[0, 1], fill_value=0)
        .to_numpy()
        .tolist()
    )
    pos = task.positive_label
    neg = 1 - task.positive_label
    assert result.positive_label == pos
    assert result[4:9] == (
        len(test_pdf),
        counts[pos][pos],
        counts[neg][pos],
        counts[pos][neg],
        counts[neg][neg],
    )
    assert result.accuracy_pct == pytest.approx(
        100
        * MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
            scored_df.drop("probability")
        )
    )
    assert (
        0.6
        < result.auc
        == pytest.approx(compute_pairwise_auc(test_pdf.probability, test_pdf.label))
    )
    for label in (0, 1):
        assert is_within_five_sigma(
            sum(counts[label]), (usable_pdf[task.label] == label).sum(), 0.3
        )

    matrix_df, label_df = (
        spark.read.parquet(f"{study_dir}/{name}")
        for name in ("confusion_matrix", "label_results")
    )
    assert collect_sorted_rows(matrix_df) == [
        (0, counts[0][0], counts[1][0]),
        (1, counts[0][1], counts[1][1]),
    ]
    assert_same_rows(
        label_df, [(0.0, counts[0][1], counts[0][0]), (1.0, counts[1][0], counts[1][1])]
    )
    assert (study_dir / "trees").exists() == (learner == "forest")


@pytest.mark.parametrize(
    ("condition", "column"), [("k = 'z'", "k"), ("y = 0", "y"), ("y = 2", "y")]
)
def test_study_error_names_column_with_too_few_distinct_values(
    toy, tmp_path, condition, column
):
    with pytest.raises(ValueError, match=f"cannot train.* {column}$"):
        run_study(toy.where(condition), str(tmp_path), [Task("toy", TOY_FORMULA, 1)])


def test_default_hyperparameters(toy):
    forest, logistic = (
        fit_model(toy, TOY_FORMULA, learner).classifier
        for learner in (Forest(), Logistic())
    )
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getMaxBins()) == (
        20,
        5,
        32,
    )
    assert (
        forest.getImpurity(),
        forest.getFeatureSubsetStrategy(),
        forest.getSeed(),
    ) == ("gini", "sqrt", 207336481)
    assert (logistic.getMaxIter(), logistic.getTol(), logistic.getRegParam()) == (
        100,
        1e-6,
        0.0,
    )
    assert forest.getBootstrap() and logistic.getFitIntercept()


def test_forest_is_independent_of_partitioning_and_row_order(spark, small_dir):
    flights_df = read_table(spark, small_dir, "flights")
    input_dfs = (
        flights_df,
        flights_df.repartition(7).sortWithinPartitions(F.desc("flight_id")),
    )
    first_df, second_df = (
        fit_model(df, DEPARTURE_DELAY.formula, Forest()).score(flights_df)
        for df in input_dfs
    )
    assert_same_rows(
        first_df.select("flight_id", "probability"),
        second_df.select("flight_id", "probability"),
    )


def test_forest_on_large_weighted_input_scores_the_same_with_default_or_explicit_options(
    spark,
):
    rows = [
        (label, category, x, 30_000 + 9_000 * x * label)
        for label in (0, 1)
        for category in "ab"
        for x in range(5)
    ]
    df = spark.createDataFrame(rows, "y int, k string, x int, flights long")
    assert sum(row[-1] for row in rows) > 700_000
    default_df, explicit_df = (
        fit_model(
            df,
            TOY_FORMULA,
            Forest(trees=3, max_depth=2, options=options),
            weight="flights",
        ).score(df)
        for options in ({}, {"impurity": "gini"})
    )
    assert_same_rows(default_df, explicit_df)


def test_concurrent_large_forest_fits_run_sequentially(spark, monkeypatch):
    row_weight = 25_000 * spark.sparkContext.defaultParallelism
    rows = [
        (label, category, label, row_weight) for label in (0, 1) for category in "ab"
    ]
    df = spark.createDataFrame(rows, "y int, k string, x int, flights long")
    original_fit = RandomForestClassifier.fit
    intervals = []

    def timed_fit(classifier, train_df):
        start = time.monotonic()
        forest = original_fit(classifier, train_df)
        intervals.append((start, time.monotonic()))
        return forest

    monkeypatch.setattr(RandomForestClassifier, "fit", timed_fit)
    models = run_in_parallel(
        spark,
        [partial(fit_model, df, TOY_FORMULA, Forest(trees=2, max_depth=2), "flights")]
        * 3,
    )
    assert len(intervals) == 3 and all(
        end <= start for (_, end), (start, _) in pairwise(sorted(intervals))
    )
    assert_same_rows(models[0].score(df), models[2].score(df))


@pytest.mark.parametrize(
    "learner", [Forest(trees=3), Logistic()], ids=lambda learner: learner.name
)
def test_save_overwrites_existing_model_and_preserves_scores(
    spark, toy, tmp_path, learner
):
    path = str(tmp_path / "model")
    fit_model(toy, Formula.parse("y ~ x"), Forest(trees=1)).save(spark, path)
    fitted = fit_model(toy, TOY_FORMULA, learner)
    fitted.save(spark, path)
    loaded = Model.load(spark, path)
    unlabelled_df = toy.drop("y")

    assert loaded.encoding == fitted.encoding
    assert_same_rows(loaded.score(unlabelled_df), fitted.score(unlabelled_df))
    assert_same_rows(
        loaded.score(unlabelled_df).where("status <> 'scored'"),
        [
            ("q", 1, "unseen_category", None, None),
            (None, 1, "missing_feature", None, None),
            ("b", None, "missing_feature", None, None),
        ],
    )
    mllib_df = (
        PipelineModel.load(path)
        .transform(unlabelled_df)
        .where("status = 'scored'")
        .select("k", "x", "prediction")
    )
    assert_same_rows(
        mllib_df, loaded.score(unlabelled_df).dropna().select("k", "x", "prediction")
    )


@pytest.mark.parametrize(
    "learner", [Forest(trees=3), Logistic()], ids=lambda learner: learner.name
)
@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_label_and_category_predicts_that_label(
    toy, learner, label
):
    df = toy.where((F.col("y") == label) & (F.col("k") == "z"))
    scores_df = (
        fit_model(df, TOY_FORMULA, learner)
        .score(df)
        .select("probability", "prediction")
        .distinct()
    )
    assert collect_sorted_rows(scores_df) == [(float(label), float(label))]


def test_forest_save_load_round_trip_with_different_vocabulary_sizes(
    spark, small_dir, tmp_path
):
    fitted = fit_model(
        read_table(spark, small_dir, "flights"), ARRIVAL_DELAY.formula, Forest(trees=3)
    )
    fitted.save(spark, str(tmp_path / "model"))
    loaded = Model.load(spark, str(tmp_path / "model"))
    plans_df = read_table(spark, small_dir, "flight_plans")
    assert loaded.encoding == fitted.encoding and loaded.classifier.getNumTrees == 3
    assert_same_rows(loaded.score(plans_df), fitted.score(plans_df))


def test_forest_fit_is_calibrated_and_ranks_cancellations(spark, medium_dir):
    usable_pdf = usable_rows(medium_dir, CANCELLATION.formula)
    fit_pdf = (
        training.forest_fit(spark, medium_dir)
        .toPandas()
        .merge(usable_pdf, how="outer", validate="1:1")
    )
    assert (fit_pdf.label == fit_pdf.cancelled).all() and (
        fit_pdf.prediction == (fit_pdf.probability > 0.5)
    ).all()
    assert fit_pdf.probability.mean() == pytest.approx(fit_pdf.label.mean(), abs=0.005)
    assert compute_pairwise_auc(fit_pdf.probability, fit_pdf.label) > 0.6
    assert (
        fit_pdf.groupby(list(CANCELLATION.formula.terms)).probability.nunique().max()
        == 1
    )


def test_forest_fit_applies_hyperparameters(spark, small_dir):
    stump_df = training.forest_fit(
        spark, small_dir, trees=1, max_depth=1, bins=4, seed=1
    )
    assert stump_df.select("probability").distinct().count() <= 2
    default_rows = collect_sorted_rows(training.forest_fit(spark, small_dir))
    assert collect_sorted_rows(training.forest_fit(spark, small_dir)) == default_rows
    assert (
        collect_sorted_rows(training.forest_fit(spark, small_dir, seed=1))
        != default_rows
    )
    assert (
        collect_sorted_rows(training.forest_fit(spark, small_dir, bins=2))
        != default_rows
    )


def test_logged_holdout_forecasts_reproduce_report_metrics(spark, small_dir, tmp_path):
    forest = Forest(trees=7, max_depth=3, bins=8, seed=5)
    output_dir = str(tmp_path)
    scores_pdf = training.holdout_forecasts(
        spark, small_dir, output_dir, Split(test_share=0.5, seed=3), forest
    ).toPandas()
    for (task, model), group in scores_pdf.groupby(["task", "model"]):
        usable_pdf = usable_rows(small_dir, TASKS[task].formula).set_index("flight_id")
        assert is_within_five_sigma(len(group), len(usable_pdf), 0.5)
        assert set(group.flight_id) == set(
            scores_pdf.flight_id[scores_pdf.task == task]
        )
        assert list(group.label) == list(usable_pdf[TASKS[task].label][group.flight_id])
        assert np.allclose(
            group.prediction,
            group.raw_score / 7 if model == "forest" else sigmoid(group.raw_score),
        )
    assert (scores_pdf.binarized_prediction == (scores_pdf.prediction > 0.5)).all()
    saved = Model.load(spark, f"{output_dir}/forest/cancellation/model").classifier
    assert (
        saved.getNumTrees,
        saved.getMaxDepth(),
        saved.getMaxBins(),
        saved.getSeed(),
    ) == (7, 3, 8, 5)

    assert read_pandas(output_dir, "forecasts").forecast_id.nunique() == len(scores_pdf)
    report_df = spark.read.parquet(f"{output_dir}/report")
    confusion_df = evaluation.confusion_counts(spark, output_dir)
    assert_same_rows(confusion_df, report_df.select(*confusion_df.columns))
    auc_df = evaluation.roc_auc(spark, output_dir).select("task", "model", "auc")
    assert_same_rows(auc_df, report_df.select(*auc_df.columns))


def test_holdout_scoring_deduplicates_identical_feature_rows(
    spark, tmp_path, monkeypatch
):
    feature_exprs = [
        "element_at(array('a', 'A', '', NULL), int(id % 4 + 1)) AS k",
        "int(nullif(id % 7, 6)) AS x",
    ]
    flights_df = spark.range(5000).selectExpr(
        "id", *feature_exprs, "int(id % 11 < 3 + id % 7) AS y"
    )
    study = run_study(
        flights_df,
        str(tmp_path),
        [Task("toy", TOY_FORMULA, 1)],
        [Forest(trees=3), Logistic()],
        "id",
    )
    holdout_df = flights_df.where(
        TOY_FORMULA.is_usable() & (assign_split("id") == TEST)
    )
    expected = [
        (
            row.id,
            *model_key,
            float(row.y),
            row.raw_score,
            row.probability,
            row.prediction,
        )
        for model_key, model in study.models.items()
        for row in model.score(holdout_df, with_raw_score=True).collect()
    ]
    original_score, row_counts = Model.score, []

    def score_spy(model, df, **kwargs):
        row_counts.append(df.count())
        return original_score(model, df, **kwargs)

    monkeypatch.setattr(Model, "score", score_spy)
    assert_same_rows(score_test_set(flights_df, study, "id"), expected)
    assert row_counts == [3 * 6, 3 * 6]
    monkeypatch.setattr(bounded, "BROADCAST_LIMIT_BYTES", -1)
    assert_same_rows(score_test_set(flights_df, study, "id"), expected)


def test_logistic_weights_minimize_log_loss(spark, data_dir):
    formula = DEPARTURE_DELAY.formula
    usable_pdf = usable_rows(data_dir, formula)
    matrix = build_design_matrix(usable_pdf, formula.terms)
    labels = usable_pdf[formula.label]
    weights = {
        (row.feature, row.category): row.weight
        for row in training.logistic_fit(spark, data_dir).collect()
    }

    reference_levels = set()
    for term in ("airline", "destination_airport"):
        reference_levels.add(
            (
                term,
                max(
                    (-count, value)
                    for value, count in usable_pdf[term].value_counts().items()
                )[1],
            )
        )
    assert set(weights) == set(matrix.columns) - reference_levels
    scale = {"flight_number": 1000, "scheduled_departure": 1000}
    coefficients = [
        weights.get(column, 0.0) * scale.get(column[0], 1) for column in matrix.columns
    ]
    min_loss = compute_log_losses(
        matrix @ fit_reference_logistic(matrix, labels), labels
    ).mean()
    assert compute_log_losses(matrix @ coefficients, labels).mean() == pytest.approx(
        min_loss, abs=1e-4
    )


def test_weighted_logistic_minimizes_class_balanced_log_loss(spark, data_dir, tmp_path):
    result_pdf = training.weighted_cancellation_logistic(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    joined_pdf = result_pdf.merge(
        usable_rows(data_dir, CANCELLATION.formula), how="outer", validate="1:1"
    )
    matrix = build_design_matrix(joined_pdf, CANCELLATION.formula.terms)
    labels = joined_pdf.label.to_numpy()
    row_weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    min_loss = np.mean(
        row_weights
        * compute_log_losses(
            matrix @ fit_reference_logistic(matrix, labels, row_weights=row_weights),
            labels,
        )
    )
    loss = np.mean(
        row_weights
        * -np.log(
            np.where(labels == 1, joined_pdf.probability, 1 - joined_pdf.probability)
        )
    )
    assert loss == pytest.approx(min_loss, abs=0.002)
    assert Model.load(
        spark, f"{tmp_path}/weighted_logistic/cancellation/model"
    ).encoding.formula == (CANCELLATION.formula)


def validate_scored_plans(result_df, data_dir: str, formula: Formula) -> pd.DataFrame:
    """Validate each flight plan's scoring status and return the scored plans."""
    plans_pdf = result_df.toPandas().merge(
        read_pandas(data_dir, "flight_plans"), how="outer", validate="1:1"
    )
    usable_pdf = usable_rows(data_dir, formula)
    terms = list(formula.terms)
    is_known = plans_pdf.airline.isin(usable_pdf.airline) & plans_pdf[terms[2]].isin(
        usable_pdf[terms[2]]
    )
    status = np.select(
        [plans_pdf[terms].isna().any(axis=1), ~is_known],
        ["missing_feature", "unseen_category"],
        "scored",
    )
    assert (plans_pdf.status == status).all() and plans_pdf.status.nunique() == 3
    assert (plans_pdf.probability.notna() == (status == "scored")).all()
    return plans_pdf[status == "scored"]


def test_loaded_forest_scores_correlate_with_airline_delay_rates(spark, medium_dir):
    formula = DEPARTURE_DELAY.formula
    plans_pdf = validate_scored_plans(
        training.forest_save(spark, medium_dir), medium_dir, formula
    )
    airline_rates = (
        usable_rows(medium_dir, formula).groupby("airline")[formula.label].mean()
    )
    assert plans_pdf.probability.corr(plans_pdf.airline.map(airline_rates)) > 0.4


def test_loaded_logistic_scores_match_reference_fit(spark, medium_dir):
    formula = ARRIVAL_DELAY.formula
    plans_pdf = validate_scored_plans(
        training.logistic_save(spark, medium_dir), medium_dir, formula
    )
    usable_pdf = usable_rows(medium_dir, formula)
    matrix = build_design_matrix(usable_pdf, formula.terms)
    expected_margins = build_design_matrix(
        plans_pdf, formula.terms, like=matrix
    ) @ fit_reference_logistic(matrix, usable_pdf[formula.label])
    assert np.abs(plans_pdf.probability - sigmoid(expected_margins)).mean() <= 0.002


def test_forest_node_statistics_are_consistent_with_bootstrap_sampling(spark, data_dir):
    nodes_df = training.forest_nodes(spark, data_dir)
    nodes = {(row.tree, row.node): row for row in nodes_df.collect()}
    usable_pdf = usable_rows(data_dir, ARRIVAL_DELAY.formula)
    labels = usable_pdf[ARRIVAL_DELAY.label]
    trees_pdf = to_stored_trees(nodes_df).toPandas()
    masks = compute_node_masks(trees_pdf, usable_pdf)
    assert set(masks) == set(nodes) and {tree for tree, _ in nodes} == set(range(20))
    sample_sizes = [
        nodes[tree, 0].count_0 + nodes[tree, 0].count_1 for tree in range(20)
    ]
    assert 0.5 < np.std(sample_sizes) / np.sqrt(len(usable_pdf)) < 1.5

    def weighted_impurity(node) -> float:
        return 2 * node.count_0 * node.count_1 / (node.count_0 + node.count_1)

    for key, node in nodes.items():
        for label, count in enumerate((node.count_0, node.count_1)):
            expected_count = (masks[key] & (labels == label)).sum()
            assert abs(count - expected_count) <= 6 * np.sqrt(expected_count) + 6
        assert node.prediction == (node.count_1 > node.count_0)
        if node.feature is None:
            assert {
                node.category,
                node.threshold,
                node.left_node,
                node.right_node,
                node.gain,
            } == {None}
            continue
        left = nodes[node.tree, node.left_node]
        right = nodes[node.tree, node.right_node]
        assert (node.category is None) != (node.threshold is None)
        assert (node.count_0, node.count_1) == (
            left.count_0 + right.count_0,
            left.count_1 + right.count_1,
        )
        gain = (
            weighted_impurity(node) - weighted_impurity(left) - weighted_impurity(right)
        )
        assert 0 <= node.gain == pytest.approx(gain / (node.count_0 + node.count_1))
    assert (
        compute_pairwise_auc(predict_reference_forest(trees_pdf, usable_pdf), labels)
        > 0.6
    )


def test_forest_importance_matches_normalized_gain_of_saved_trees(
    spark, small_dir, tmp_path
):
    importance_pdf = training.forest_importance(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    for name, task in TASKS.items():
        nodes_pdf = pd.read_parquet(tmp_path / "forest" / name / "trees")
        gains = (
            (nodes_pdf.gain * (nodes_pdf.count_0 + nodes_pdf.count_1))
            .groupby(nodes_pdf.feature)
            .sum()
        )
        ranked_pdf = importance_pdf[importance_pdf.task == name].sort_values("place")
        assert (
            set(ranked_pdf.feature) == set(task.formula.terms)
            and ranked_pdf.gain_share.is_monotonic_decreasing
        )
        assert list(ranked_pdf.place) == list(range(1, len(ranked_pdf) + 1))
        assert list(ranked_pdf.gain_share) == pytest.approx(
            list(ranked_pdf.feature.map(gains).fillna(0) / gains.sum())
        )


def test_exported_forest_scores_match_saved_models(spark, awkward_dir, tmp_path):
    training.forest_export(spark, awkward_dir, str(tmp_path))
    read_table(spark, awkward_dir, "flight_plans").write.parquet(
        f"{tmp_path}/flight_plans.parquet"
    )
    actual_pdf = scoring.forest_score(spark, str(tmp_path)).toPandas()
    for task in TASKS:
        expected_pdf = scoring.saved_model_score(
            spark, awkward_dir, f"{tmp_path}/forest/{task}/model"
        ).toPandas()
        joined_pdf = expected_pdf.dropna().merge(
            actual_pdf[actual_pdf.task == task], on="plan_id"
        )
        assert len(joined_pdf) > 200 and np.allclose(
            joined_pdf.probability_x, joined_pdf.probability_y, rtol=0, atol=1e-12
        )


def test_exported_weights_reproduce_model_scores_and_cover_all_categories(
    spark, small_dir
):
    weights_df = training.logistic_export(spark, small_dir)
    formula = ARRIVAL_DELAY.formula
    assert collect_sorted_rows(weights_df.select("task").distinct()) == sorted(
        (task,) for task in TASKS
    )
    flights_df = read_table(spark, small_dir, "flights").where(formula.is_usable())
    scored_pdf = add_margin(
        fit_model(flights_df, formula, Logistic()).score(flights_df),
        weights_df,
        "arrival_delay",
    ).toPandas()
    assert np.allclose(sigmoid(scored_pdf.margin), scored_pdf.probability, atol=1e-3)
    airlines_df = weights_df.where(
        "task = 'arrival_delay' AND feature = 'airline'"
    ).select("category", "weight")
    airline_weights = dict(airlines_df.collect())
    assert (
        set(airline_weights) == set(scored_pdf.airline)
        and airline_weights[scored_pdf.airline.mode()[0]] == 0
    )
