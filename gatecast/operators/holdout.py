"""Evaluate learners on held-out data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gatecast.formula import Formula
from gatecast.functions.classes import predicted_class
from gatecast.functions.columns import count_where
from gatecast.functions.randomness import DEFAULT_SEED, uniform
from gatecast.operators.bounded import create_small_dataframe
from gatecast.operators.confusion import CONFUSION_CELLS, accuracy_pct, cell_total
from gatecast.operators.encoding import Encoding, TrainingProfile
from gatecast.operators.learners import Forest, Learner, Model
from gatecast.operators.ranking import area_under_curve, compute_roc_curve
from gatecast.operators.splits import assign_fold, assign_split, get_train_test_sets
from gatecast.operators.tally import (
    COPIES_COLUMN,
    build_frequency_table,
    sum_copies,
    build_usable_frequency_table,
)
from gatecast.session import run_in_parallel


def score_weighted_rows(model: Model, freq_df: DataFrame) -> DataFrame:
    """Score a frequency table of usable rows, returning ``label``, ``prediction`` as P(label = 1) and ``copies``."""
    label = F.col(model.encoding.formula.label).cast("double")
    return model.score(freq_df).select(
        label.alias("label"), F.col("probability").alias("prediction"), COPIES_COLUMN
    )


def holdout_metrics(scored_df: DataFrame, positive_label: int = 1) -> DataFrame:
    """Aggregate weighted scores into one row: ``test_rows``, confusion counts, ``accuracy_pct`` and exact ``auc``."""
    positives_col, negatives_col = (
        ("ones", "zeros") if positive_label == 1 else ("zeros", "ones")
    )
    is_predicted_positive = predicted_class() == positive_label
    totals_df = compute_roc_curve(scored_df, weight=COPIES_COLUMN).agg(
        count_where(is_predicted_positive, positives_col).alias("tp"),
        count_where(is_predicted_positive, negatives_col).alias("fp"),
        count_where(~is_predicted_positive, positives_col).alias("fn"),
        count_where(~is_predicted_positive, negatives_col).alias("tn"),
        area_under_curve().alias("auc"),
    )
    return totals_df.select(
        cell_total().alias("test_rows"), *CONFUSION_CELLS, accuracy_pct(), "auc"
    )


def tune_forest(
    df: DataFrame,
    formula: Formula,
    candidates: Sequence[Forest],
    key: str,
    num_folds: int = 3,
) -> tuple[DataFrame, Model]:
    """Cross-validate the candidates on the same folds, then train the most accurate one on all usable rows.

    Returns one row of metrics per candidate and fold, and the best model. Ties go to the earlier candidate.
    """
    spark = df.sparkSession
    usable_df = build_usable_frequency_table(df, formula, assign_fold(key, num_folds))
    profile = TrainingProfile.of(usable_df, formula)

    def evaluate_fold(candidate: Forest, fold: int) -> Row:
        is_held_out = F.col("fold") == fold
        return _fit_and_evaluate(
            candidate,
            profile.encoding,
            usable_df.filter(~is_held_out),
            usable_df.filter(is_held_out),
        )

    trials = [
        (idx, fold) for idx in range(len(candidates)) for fold in range(num_folds)
    ]
    actions = [partial(evaluate_fold, candidates[idx], fold) for idx, fold in trials]
    results = dict(zip(trials, run_in_parallel(spark, actions)))
    best_idx = max(
        range(len(candidates)),
        key=lambda idx: sum(
            results[idx, f].accuracy_pct or 0 for f in range(num_folds)
        ),
    )
    rows = []
    for (idx, fold), result in results.items():
        params = (
            candidates[idx].trees,
            candidates[idx].max_depth,
            candidates[idx].bins,
        )
        metrics = (result.test_rows, result.accuracy_pct, result.auc)
        rows.append((*params, fold, profile.rows, *metrics, idx == best_idx))
    schema = (
        "trees int, max_depth int, bins int, fold int, usable_rows bigint, test_rows bigint, "
        "accuracy_pct double, auc double, chosen boolean"
    )
    model = candidates[best_idx].fit(
        build_frequency_table(usable_df, formula.columns, COPIES_COLUMN),
        profile.encoding,
    )
    return create_small_dataframe(spark, rows, schema), model


def learning_curve(
    df: DataFrame,
    formula: Formula,
    learners: Sequence[Learner],
    key: str,
    fractions: Sequence[float],
) -> DataFrame:
    """Compute test accuracy and ROC AUC for each learner at each fraction of the training set.

    The samples are nested and the test set is fixed, so differences come only from additional training data.
    """
    random_value = uniform("learning_curve", DEFAULT_SEED, key)
    min_fraction = F.coalesce(
        *(
            F.when(random_value < fraction, float(fraction))
            for fraction in sorted(fractions)
        )
    )
    usable_df = build_usable_frequency_table(
        df, formula, assign_split(key), min_fraction.alias("smallest_share")
    )
    encoding = TrainingProfile.of(usable_df, formula).encoding
    train_df, test_df = get_train_test_sets(usable_df)

    def evaluate_fraction(learner: Learner, fraction: float) -> tuple | None:
        sample_df = train_df.filter(F.col("smallest_share") <= fraction)
        train_rows = sum_copies(sample_df)
        if train_rows == 0:
            return None
        result = _fit_and_evaluate(learner, encoding, sample_df, test_df)
        return (
            learner.name,
            float(fraction),
            train_rows,
            result.test_rows,
            result.accuracy_pct,
            result.auc,
        )

    actions = [
        partial(evaluate_fraction, learner, fraction)
        for learner in learners
        for fraction in fractions
    ]
    return create_small_dataframe(
        df.sparkSession,
        filter(None, run_in_parallel(df.sparkSession, actions)),
        "model string, train_share double, train_rows bigint, test_rows bigint, accuracy_pct double, auc double",
    )


def _fit_and_evaluate(
    learner: Learner, encoding: Encoding, train_df: DataFrame, test_df: DataFrame
) -> Row:
    return holdout_metrics(
        score_weighted_rows(learner.fit(train_df, encoding), test_df)
    ).first()
