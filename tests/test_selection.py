"""Tests for multi-model jobs, compared with exact reference fits of each model on all of its rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatecast.flights import ARRIVAL_DELAY, CANCELLATION, DEPARTURE_DELAY
from gatecast.formula import Formula
from gatecast.operators import grouped_logistic, joint_logistic, validation
from gatecast.operators.encoding import Encoding
from gatecast.operators.learners import Model
from gatecast.plans import selection
from gatecast.sources.registry import ModelRegistry
from gatecast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    build_design_matrix,
    fit_reference_logistic,
    compute_log_losses,
    sigmoid,
    read_pandas,
    usable_rows,
    is_within_five_sigma,
)

DELAY_FORMULA = DEPARTURE_DELAY.formula


def compute_min_log_loss(matrix, labels) -> float:
    return compute_log_losses(
        np.asarray(matrix) @ fit_reference_logistic(matrix, labels), labels
    ).mean()


def predict_reference_logistic(
    train: pd.DataFrame, test: pd.DataFrame, formula: Formula
) -> pd.DataFrame:
    """Return the test rows whose categories occur in ``train``, with the reference probability in ``exact``."""
    airport_col = formula.terms[2]
    scorable = test[
        test.airline.isin(train.airline) & test[airport_col].isin(train[airport_col])
    ]
    matrix = build_design_matrix(train, formula.terms)
    weights = fit_reference_logistic(matrix, train[formula.label])
    return scorable.assign(
        exact=sigmoid(
            build_design_matrix(scorable, formula.terms, like=matrix) @ weights
        )
    )


def read_rows_with_period(data_dir: str) -> pd.DataFrame:
    rows = usable_rows(data_dir, DELAY_FORMULA).query(
        "year.notna() and 1 <= month <= 12"
    )
    return rows.assign(period=rows.year * 100 + rows.month)


def test_cross_validation_returns_out_of_fold_predictions(spark, data_dir):
    formula = ARRIVAL_DELAY.formula
    result = selection.logistic_cross_validation(spark, data_dir).toPandas()
    rows = result.merge(usable_rows(data_dir, formula), how="outer", validate="1:1")
    assert (
        rows.probability.between(0, 1).all()
        and (rows.prediction == (rows.probability > 0.5)).all()
    )
    assert (rows.label == rows[formula.label]).all()
    for fold in range(5):
        assert is_within_five_sigma((rows.fold == fold).sum(), len(rows), 0.2)
        reference = predict_reference_logistic(
            rows[rows.fold != fold], rows[rows.fold == fold], formula
        )
        assert (reference.probability - reference.exact).abs().mean() < 0.002


def test_ablation_minimises_loss_for_each_dropped_term(spark, data_dir):
    train = usable_rows(data_dir, DELAY_FORMULA)
    result = {
        row.dropped: row
        for row in selection.feature_ablation(spark, data_dir).collect()
    }
    assert set(result) == {"none", *DELAY_FORMULA.terms}
    for dropped_term, row in result.items():
        terms = [term for term in DELAY_FORMULA.terms if term != dropped_term]
        matrix = build_design_matrix(train, terms)
        num_categorical = sum(train[term].dtype == object for term in terms)
        assert (row.usable_rows, row.feature_count) == (
            len(train),
            matrix.shape[1] - 1 - num_categorical,
        )
        assert row.log_loss == pytest.approx(
            compute_min_log_loss(matrix, train[DELAY_FORMULA.label]), abs=1e-7
        )
        assert row.loss_increase == pytest.approx(
            row.log_loss - result["none"].log_loss
        )


def test_fit_handles_collinear_constant_and_perfectly_separating_terms(spark):
    rows = [
        (int(x > 4), "same", f"v{x % 3}", f"w{x % 3}", x, 2 * x, 7, 0)
        for x in range(10)
    ]
    df = spark.createDataFrame(
        rows,
        "y int, a string, b string, c string, x int, twice int, seven int, zero int",
    )
    collinear = validation.ablate_terms(
        df, Formula.parse("y ~ a + b + c + seven + zero")
    ).toPandas()
    pdf = df.toPandas()
    assert list(collinear.log_loss) == pytest.approx(
        [compute_min_log_loss(build_design_matrix(pdf, ["b"]), pdf.y)] * 6
    )
    separable = validation.ablate_terms(
        df, Formula.parse("y ~ x + twice + b")
    ).toPandas()
    assert separable.log_loss.max() < 1e-7


def test_models_exceeding_single_pass_limit_are_fitted_in_batches(
    spark, small_dir, monkeypatch
):
    unbatched = selection.logistic_penalty_path(spark, small_dir)
    train = usable_rows(small_dir, CANCELLATION.formula)
    rows_per_model = train.groupby(["airline", "destination_airport"]).ngroups
    monkeypatch.setattr(joint_logistic, "MAX_SUM_ROWS", 3 * rows_per_model)
    assert_same_rows(selection.logistic_penalty_path(spark, small_dir), unbatched)


def test_fit_raises_if_not_converged_within_max_passes(spark, small_dir, monkeypatch):
    monkeypatch.setattr(joint_logistic, "MAX_PASSES", 2)
    with pytest.raises(joint_logistic.NotConvergedError):
        selection.logistic_penalty_path(spark, small_dir)


def test_both_solvers_reach_the_same_unpenalised_optimum(spark, small_dir, monkeypatch):
    direct = selection.feature_ablation(spark, small_dir).toPandas()
    monkeypatch.setattr(joint_logistic, "MAX_DENSE_CELLS", 0)
    iterative = selection.feature_ablation(spark, small_dir).toPandas()
    assert list(iterative.log_loss) == pytest.approx(list(direct.log_loss))


def test_two_high_cardinality_terms_are_fitted_in_bounded_memory(spark):
    cardinality = 20_000
    rng = np.random.default_rng(1)
    a, b, positives = (
        rng.integers(0, high, 3 * cardinality) for high in (cardinality, cardinality, 4)
    )
    counts = spark.createDataFrame(
        pa.table(
            {
                "a": a.astype(str),
                "b": b.astype(str),
                "rows": a * 0 + 3,
                "ones": positives,
            }
        )
    )
    encoding = Encoding(
        Formula.parse("y ~ a + b"),
        dict.fromkeys("ab", list(map(str, range(cardinality)))),
    )
    tracemalloc.start()
    try:
        (fit,) = joint_logistic.fit_jointly(
            counts,
            encoding,
            [joint_logistic.LogisticProblem(penalty=1.0)],
            tolerance=1e-15,
        )
        assert tracemalloc.get_traced_memory()[1] < 100 * 2**20
    finally:
        tracemalloc.stop()
    residuals = (
        3
        * sigmoid(
            fit.weights[0] + fit.weights[1 + a] + fit.weights[1 + cardinality + b]
        )
        - positives
    )
    gradient = (
        np.r_[
            residuals.sum(),
            np.bincount(a, residuals, cardinality),
            np.bincount(b, residuals, cardinality),
        ]
        + fit.weights
    )
    assert np.abs(gradient).max() < 1e-3


def test_penalty_path_reaches_each_optimum(spark, data_dir):
    train = usable_rows(data_dir, CANCELLATION.formula)
    matrix, labels = (
        build_design_matrix(train, CANCELLATION.formula.terms),
        train.cancelled,
    )
    for term in ("airline", "destination_airport"):
        rarest_category = max(
            (-count, value) for value, count in train[term].value_counts().items()
        )[1]
        matrix = matrix.loc[
            :, [column != (term, rarest_category) for column in matrix.columns]
        ]
    variances = matrix.var().to_numpy()
    result = sorted(selection.logistic_penalty_path(spark, data_dir).collect())
    assert [row[:2] for row in result] == [
        (penalty, len(train)) for penalty in (0.001, 0.01, 0.1, 1.0)
    ]
    for row in result:
        weights = fit_reference_logistic(
            matrix, labels, row.penalty * len(train) * variances
        )
        loss = compute_log_losses(matrix @ weights, labels).mean()
        norm = np.sqrt(variances @ weights**2)
        assert row[2:] == pytest.approx(
            (loss + row.penalty / 2 * norm**2, loss, norm), rel=1e-6
        )


def test_backtest_trains_only_on_earlier_months(spark, data_dir):
    rows = read_rows_with_period(data_dir)
    result = {
        row.year * 100 + row.month: row
        for row in selection.monthly_backtest(spark, data_dir).collect()
    }
    assert set(result) == {
        p
        for p in rows.period.unique()
        if rows[rows.period < p][DELAY_FORMULA.label].nunique() == 2
    }
    for period, row in result.items():
        train = rows[rows.period < period]
        test = predict_reference_logistic(
            train, rows[rows.period == period], DELAY_FORMULA
        )
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        # In small samples many categories have only one class, so predictions for their combinations are not unique.
        if len(train) >= 1500:
            assert row.brier == pytest.approx(
                ((test.exact - test[DELAY_FORMULA.label]) ** 2).mean(), abs=0.001
            )
            assert row.accuracy_pct == pytest.approx(
                100 * ((test.exact > 0.5) == test[DELAY_FORMULA.label]).mean(), abs=0.5
            )


def test_backtest_requires_both_classes_and_keeps_months_with_only_unseen_categories(
    spark,
):
    rows = [
        (2022, 11, 0, "a"),
        (2022, 12, 1, "a"),
        (2023, 1, 1, "new"),
        (2023, 3, 0, "a"),
        (2023, 13, 1, "a"),
    ]
    df = spark.createDataFrame(rows, "year int, month int, y int, k string")
    january, march = (
        validation.backtest(df, Formula.parse("y ~ k")).orderBy("month").collect()
    )
    assert january == (2023, 1, 2, 0, None, None)
    assert march[:5] == pytest.approx((2023, 3, 3, 1, 0.25))


@pytest.mark.parametrize(
    "rows_in_task", [10**6, 12], ids=["in_tasks", "busy_airports_spread_out"]
)
def test_per_airport_models_match_reference_fits(
    spark, awkward_dir, tmp_path, monkeypatch, rows_in_task
):
    monkeypatch.setattr(grouped_logistic, "MAX_ROWS_IN_TASK", rows_in_task)
    result = selection.per_airport_models(spark, awkward_dir, str(tmp_path)).collect()
    saved_weights = pd.read_parquet(tmp_path / "airport_weights")
    rows_by_airport = dict(
        list(usable_rows(awkward_dir, DELAY_FORMULA).groupby("origin_airport"))
    )
    assert sorted(row.origin_airport for row in result) == sorted(rows_by_airport)
    for row in result:
        rows = rows_by_airport[row.origin_airport]
        matrix = build_design_matrix(rows, DELAY_FORMULA.terms)
        labels = rows[DELAY_FORMULA.label]
        weights = fit_reference_logistic(matrix, labels, penalty=1.0)
        losses = compute_log_losses(matrix @ weights, labels)
        expected = (
            len(rows),
            labels.sum(),
            losses.sum() + weights @ weights / 2,
            losses.mean(),
        )
        assert row[1:] == pytest.approx(expected, rel=1e-6)
        scale = {"flight_number": 1000, "scheduled_departure": 1000}
        airport_terms = saved_weights[
            saved_weights.origin_airport == row.origin_airport
        ].itertuples()
        actual = {
            (term.feature, term.category): term.weight * scale.get(term.feature, 1)
            for term in airport_terms
        }
        assert actual == pytest.approx(dict(zip(matrix.columns, weights)), abs=1e-5)


def test_blend_minimises_loss_on_latest_forecast_pairs(spark, data_dir):
    forecasts = read_pandas(data_dir, "forecasts").dropna(subset="flight_id")
    dedup_keys = ["flight_id", "task", "model"]
    latest = forecasts.sort_values(["scored_at", "forecast_id"]).drop_duplicates(
        dedup_keys, keep="last"
    )
    valid = latest[latest.prediction.between(0, 1) & latest.label.isin([0, 1])]
    forest, logistic = (valid[valid.model == model] for model in ("forest", "logistic"))
    pairs = forest.merge(logistic, on=["flight_id", "task", "label"]).assign(one=1.0)
    result = selection.blend_models(spark, data_dir).collect()
    assert sorted(row.task for row in result) == sorted(pairs.task.unique())
    for row in result:
        task_pairs = pairs[pairs.task == row.task]
        matrix = task_pairs[["one", "prediction_x", "prediction_y"]]
        assert row.pairs == len(task_pairs)
        assert row.log_loss == pytest.approx(
            compute_min_log_loss(matrix, task_pairs.label), abs=1e-7
        )
        assert row.log_loss == pytest.approx(
            compute_log_losses(matrix @ list(row[2:5]), task_pairs.label).mean()
        )


def test_tuning_saves_candidate_with_highest_mean_accuracy(spark, medium_dir, tmp_path):
    result = selection.forest_tuning(spark, medium_dir, str(tmp_path)).toPandas()
    total_rows = len(usable_rows(medium_dir, DELAY_FORMULA))
    candidates = result.groupby(["trees", "max_depth", "bins"])
    assert candidates.test_rows.sum().to_dict() == {
        (20, 5, 32): total_rows,
        (10, 10, 30): total_rows,
    }
    assert (result.groupby("fold").test_rows.nunique() == 1).all() and (
        result.usable_rows == total_rows
    ).all()
    assert (
        all(
            is_within_five_sigma(count, total_rows, 1 / 3) for count in result.test_rows
        )
        and result.auc.min() > 0.6
    )
    best_params = candidates.accuracy_pct.mean().idxmax()
    assert candidates.chosen.sum()[best_params] == result.chosen.sum() == 3
    saved_model = Model.load(
        spark, f"{tmp_path}/forest/departure_delay/model"
    ).classifier
    assert (
        saved_model.getNumTrees,
        saved_model.getMaxDepth(),
        saved_model.getMaxBins(),
    ) == best_params


def test_learning_curve_grows_training_set_with_fixed_test_set(spark, medium_dir):
    curve = selection.learning_curve(spark, medium_dir).toPandas()
    (test_rows,) = curve.test_rows.unique()
    train_rows = len(usable_rows(medium_dir, DELAY_FORMULA)) - test_rows
    assert len(curve) == 8 and curve.auc.min() > 0.6
    assert all(
        is_within_five_sigma(row.train_rows, train_rows, row.train_share)
        for row in curve.itertuples()
    )
    logistic_auc = curve[curve.model == "logistic"].set_index("train_share").auc
    assert logistic_auc[1.0] > logistic_auc[0.1]


def test_retraining_promotes_only_a_better_model_and_keeps_every_version(
    spark, medium_dir, tmp_path
):
    rows = read_rows_with_period(medium_dir)
    label = DELAY_FORMULA.label
    train = rows[rows.period < rows.period.max()]
    test = predict_reference_logistic(
        train, rows[rows.period == rows.period.max()], DELAY_FORMULA
    )
    stored_weights = read_table(spark, medium_dir, "stored_weights").where(
        "task = 'departure_delay'"
    )
    margin = 0.0
    for _, feature, category, weight in stored_weights.collect():
        values = 1 if feature == "intercept" else test[feature]
        margin += weight * (values == category if category else values)

    result = selection.retrain_and_promote(spark, medium_dir, str(tmp_path)).first()
    assert result[:2] == (len(train), len(test))
    assert result.stored_brier == pytest.approx(
        ((sigmoid(margin) - test[label]) ** 2).mean()
    )
    assert result.new_brier == pytest.approx(
        ((test.exact - test[label]) ** 2).mean(), abs=1e-4
    )
    registry = ModelRegistry(spark, str(tmp_path), "departure_delay")
    assert (
        result.promoted
        and result.new_brier < result.stored_brier
        and registry.in_service() == 1
    )
    assert_same_rows(registry.weights(0), stored_weights)

    # A model fitted on the test month itself cannot be outperformed on that month.
    matrix = build_design_matrix(test, DELAY_FORMULA.terms)
    scale = {"flight_number": 1000, "scheduled_departure": 1000}
    oracle_weights = [
        ("departure_delay", *feature_key, float(weight) / scale.get(feature_key[0], 1))
        for feature_key, weight in zip(
            matrix.columns, fit_reference_logistic(matrix, test[label])
        )
    ]
    registry.put_in_service(
        registry.add(spark.createDataFrame(oracle_weights, stored_weights.schema))
    )
    assert (
        not selection.retrain_and_promote(spark, medium_dir, str(tmp_path))
        .first()
        .promoted
    )
    assert (registry.versions(), registry.in_service()) == ([0, 1, 2, 3], 2)


def test_partially_written_version_cannot_be_promoted(spark, small_dir, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path), "cancellation")
    weights = read_table(spark, small_dir, "stored_weights").where(
        "task = 'cancellation'"
    )
    registry.put_in_service(registry.add(weights))
    with pytest.raises(Exception, match="stopped"):
        registry.add(
            weights.withColumn("weight", F.raise_error("stopped").cast("double"))
        )
    with pytest.raises(ValueError, match="no version 1"):
        registry.put_in_service(1)
    assert registry.in_service() == 0 and registry.add(weights) == 1
