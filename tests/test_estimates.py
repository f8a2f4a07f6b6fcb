"""Check sketches, resampling and isotonic regression against brute-force references, within their stated bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gatecast.flights import DEPARTURE_DELAY, NUMERIC_FEATURES
from gatecast.operators import calibration, ordered, sketches
from gatecast.plans import evaluation, features, scoring
from tests.support import (
    assert_same_rows,
    compute_pairwise_auc,
    read_pandas,
    run_sql,
    usable_rows,
    predict_reference_forest,
)


def read_valid_forecasts(data_dir: str) -> pd.DataFrame:
    return read_pandas(data_dir, "forecasts").query(
        "label in (0, 1) and 0 <= prediction <= 1"
    )


def assert_near_quantile(
    values: pd.Series, estimate: float, quantile: float, rank_tolerance: float
) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (quantile + rank_tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_tolerance) * len(values) - 1


def test_feature_bins_approximate_exact_quantiles(spark, data_dir):
    flights_pdf = read_pandas(data_dir, "flights")
    bins_pdf = (
        features.approx_feature_bins(spark, data_dir).toPandas().sort_values("border")
    )
    for feature in NUMERIC_FEATURES:
        values = flights_pdf[feature].dropna()
        feature_bins_pdf = bins_pdf[bins_pdf.feature == feature]
        assert (
            list(feature_bins_pdf.border) == list(range(1, 32))
            and feature_bins_pdf.cut_value.is_monotonic_increasing
        )
        assert set(feature_bins_pdf.value_rows) == {len(values)}
        for row in feature_bins_pdf.itertuples():
            assert_near_quantile(values, row.cut_value, row.border / 32, 0.001)


def test_all_null_feature_has_no_bins(spark):
    df = spark.createDataFrame([(4, None)], "a int, b int")
    assert_same_rows(
        sketches.estimate_bin_edges(df, ["a", "b"], bins=2), [("a", 1, 1, 4)]
    )


def test_category_counts_approximate_exact_counts(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT origin_airport, count(*), count(DISTINCT destination_airport), count(DISTINCT tail_number),
               count(DISTINCT flight_number || ':' || airline)
           FROM flights WHERE origin_airport IS NOT NULL GROUP BY ALL""",
    ).fetchall()
    estimates = features.approx_category_counts(spark, data_dir).collect()
    for estimate, expected in zip(sorted(estimates), sorted(exact_counts), strict=True):
        assert estimate[:2] == expected[:2] and estimate[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )


def test_alert_cutoffs_approximate_exact_quantiles(spark, data_dir):
    forecasts_pdf = (
        read_pandas(data_dir, "forecasts")
        .query("0 <= prediction <= 1")
        .dropna(subset="flight_id")
    )
    group_cols = ["task", "model", "origin_airport"]
    score_groups = (
        forecasts_pdf.merge(read_pandas(data_dir, "flights"), on="flight_id")
        .dropna(subset=group_cols)
        .groupby(group_cols)
        .prediction
    )
    cutoff_groups = (
        evaluation.approx_alert_cutoffs(spark, data_dir)
        .toPandas()
        .sort_values("alert_pct")
        .groupby(group_cols)
    )
    assert len(cutoff_groups) == len(score_groups)
    for group_key, group_pdf in cutoff_groups:
        scores = score_groups.get_group(group_key)
        assert (
            list(group_pdf.alert_pct) == [1, 5, 10]
            and group_pdf.cutoff.is_monotonic_decreasing
        )
        assert set(group_pdf.scored_rows) == {len(scores)}
        for row in group_pdf.itertuples():
            assert_near_quantile(scores, row.cutoff, 1 - row.alert_pct / 100, 0.002)


def test_monthly_auc_approximates_exact_auc(spark, data_dir):
    forecasts_pdf = read_valid_forecasts(data_dir)
    monthly_groups = forecasts_pdf.groupby(
        [
            "task",
            "model",
            forecasts_pdf.scored_at.map(lambda ts: ts.date().replace(day=1)),
        ]
    )
    result = evaluation.approx_monthly_auc(spark, data_dir).collect()
    assert len(result) == len(monthly_groups)
    for row in result:
        group_pdf = monthly_groups.get_group(row[:3])
        assert (row.ones, row.zeros) == (
            (group_pdf.label == 1).sum(),
            (group_pdf.label == 0).sum(),
        )
        expected = (
            compute_pairwise_auc(group_pdf.prediction, group_pdf.label)
            if row.ones and row.zeros
            else None
        )
        assert row.auc == pytest.approx(expected, abs=0.003)


def test_auc_estimate_is_accurate_for_tightly_clustered_scores(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 60_000)
    scores = 0.5 + 1e-9 * rng.normal(labels, 1)
    df = spark.createDataFrame(pd.DataFrame({"label": labels, "prediction": scores}))
    estimate = sketches.estimate_auc(df, by=[]).first().auc
    assert estimate == pytest.approx(compute_pairwise_auc(scores, labels), abs=0.003)


def test_bootstrap_interval_matches_reference_with_more_resamples(spark, data_dir):
    labeled_pdf = read_pandas(data_dir, "forecasts").query("label in (0, 1)")
    model_groups = labeled_pdf.assign(
        right=(labeled_pdf.prediction > 0.5) == labeled_pdf.label
    ).groupby(["task", "model"])
    result_df = evaluation.accuracy_bootstrap_interval(spark, data_dir)
    assert_same_rows(result_df, evaluation.accuracy_bootstrap_interval(spark, data_dir))
    assert result_df.count() == len(model_groups)
    for row in result_df.collect():
        group_pdf = model_groups.get_group(row[:2])
        daily_correct, daily_totals = (
            group_pdf.groupby(group_pdf.scored_at.dt.date)
            .right.agg(["sum", "size"])
            .to_numpy()
            .T
        )
        assert (row.days, row.accuracy_pct) == (
            len(daily_totals),
            pytest.approx(100 * group_pdf.right.mean()),
        )
        sampled_days = np.random.default_rng(0).integers(
            len(daily_totals), size=(20_000, len(daily_totals))
        )
        bounds = np.percentile(
            100
            * daily_correct[sampled_days].sum(axis=1)
            / daily_totals[sampled_days].sum(axis=1),
            [0.5, 5, 95, 99.5],
        )
        assert (
            bounds[0] <= row.low_pct <= bounds[1]
            and bounds[2] <= row.high_pct <= bounds[3]
        )


def test_permutation_importance_approximates_expected_value(spark, awkward_dir):
    formula = DEPARTURE_DELAY.formula
    usable_pdf = usable_rows(awkward_dir, formula)[list(formula.columns)]
    nodes_pdf = read_pandas(awkward_dir, "stored_trees").query(
        "task == 'departure_delay'"
    )

    def compute_brier_score(
        pdf: pd.DataFrame, weights: pd.Series | None = None
    ) -> float:
        return np.average(
            (predict_reference_forest(nodes_pdf, pdf) - pdf[formula.label]) ** 2,
            weights=weights,
        )

    result = scoring.permutation_importance(spark, awkward_dir).collect()
    assert [row.feature for row in result] == list(formula.terms)
    for row in result:
        unpermuted_counts_pdf = (
            usable_pdf.drop(columns=row.feature)
            .value_counts()
            .reset_index(name="takers")
        )
        pairs_pdf = unpermuted_counts_pdf.merge(
            usable_pdf[row.feature].value_counts().reset_index(name="donors"),
            how="cross",
        )
        expected = compute_brier_score(pairs_pdf, pairs_pdf.takers * pairs_pdf.donors)
        assert (row.usable_rows, row.base_brier) == (
            len(usable_pdf),
            pytest.approx(compute_brier_score(usable_pdf)),
        )
        assert row.shuffled_brier == pytest.approx(
            expected, abs=0.2 / np.sqrt(len(usable_pdf))
        )
        assert row.importance == pytest.approx(row.shuffled_brier - row.base_brier)


@pytest.mark.parametrize(
    "unsliced_rows", [10**6, 0], ids=["one_slice", "tree_of_slices"]
)
def test_isotonic_fit_matches_min_max_formula(
    spark, awkward_dir, monkeypatch, unsliced_rows
):
    monkeypatch.setattr(ordered, "UNSLICED_ROWS", unsliced_rows)
    monkeypatch.setattr(calibration, "_SLICES_PER_MERGE", 4)
    expected = []
    for group_key, group_pdf in read_valid_forecasts(awkward_dir).groupby(
        ["task", "model"]
    ):
        score_counts_pdf = group_pdf.groupby("prediction").label.agg(["size", "sum"])
        cum_rows, cum_positives = (
            np.r_[0, score_counts_pdf[name].cumsum()] for name in ("size", "sum")
        )
        for index, (score, size) in enumerate(score_counts_pdf["size"].items()):
            starts, ends = np.ix_(range(index + 1), range(index + 1, len(cum_rows)))
            rates = (cum_positives[ends] - cum_positives[starts]) / (
                cum_rows[ends] - cum_rows[starts]
            )
            expected.append((*group_key, score, size, float(rates.min(axis=1).max())))
    assert_same_rows(evaluation.isotonic_recalibration(spark, awkward_dir), expected)
