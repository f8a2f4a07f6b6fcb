"""Multi-model logistic regression: cross-validation, backtesting, ablation, regularization paths and blending.

Each scans its input once to build a frequency table, then fits all its models in shared passes over that table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.formula import Formula
from gatecast.functions.classes import (
    is_probability,
    is_correct_prediction,
    percent,
    predicted_class,
)
from gatecast.functions.columns import array_literal, count_where, index_in_array
from gatecast.functions.schedule import month_index
from gatecast.operators.bounded import collect_bounded, create_small_dataframe
from gatecast.operators.diagnostics import pair_latest_forecasts
from gatecast.operators.encoding import Encoding, TrainingProfile, count_values
from gatecast.operators.joins import lookup_join
from gatecast.operators.joint_logistic import (
    FULL_PRECISION,
    LogisticProblem,
    to_label_counts,
    fit_jointly,
    add_probability,
)
from gatecast.operators.splits import assign_fold
from gatecast.operators.tally import (
    COPIES_COLUMN,
    frequency_weighted_mean,
    build_usable_frequency_table,
)
from gatecast.session import checkpoint

PERIOD_COLUMN = "period"
MAX_MODELS = 10_000

# Beyond this tolerance, extra iterations only push the probabilities of single-label categories closer to 0 or 1.
_FORECAST_TOLERANCE = 1e-7


def cross_validate(
    df: DataFrame, formula: Formula, key: str, num_folds: int = 5
) -> DataFrame:
    """Return each usable row's ``label``, ``fold``, and out-of-fold ``probability`` and ``prediction``.

    A category unseen in the training folds gets weight 0, which represents a typical category.
    """
    frequency_df = build_usable_frequency_table(
        df, formula, assign_fold(key, num_folds)
    )
    encoding = TrainingProfile.of(frequency_df, formula).encoding
    other_folds = F.array_remove(array_literal(range(num_folds), "int"), F.col("fold"))
    counts_df = to_label_counts(frequency_df, formula.label)
    fits = fit_jointly(
        counts_df,
        encoding,
        [LogisticProblem()] * num_folds,
        other_folds,
        _FORECAST_TOLERANCE,
    )
    usable_df = df.filter(formula.is_usable()).select(
        key, *formula.columns, assign_fold(key, num_folds)
    )
    return add_probability(usable_df, encoding, fits, F.col("fold")).select(
        key,
        F.col(formula.label).cast("double").alias("label"),
        "fold",
        "probability",
        predicted_class("probability").alias("prediction"),
    )


def ablate_terms(df: DataFrame, formula: Formula) -> DataFrame:
    """Return the minimum mean ``log_loss`` with all terms (``dropped`` is ``none``) and with each term removed."""
    frequency_df = build_usable_frequency_table(df, formula)
    profile = TrainingProfile.of(frequency_df, formula)
    encoding = profile.encoding
    dropped_terms = [None, *formula.terms]
    problems = [
        LogisticProblem(
            free=np.array(
                [True, *(slot.feature != term for slot in encoding.all_slots)]
            )
        )
        for term in dropped_terms
    ]
    fits = fit_jointly(to_label_counts(frequency_df, formula.label), encoding, problems)
    rows = []
    for term, fit in zip(dropped_terms, fits):
        feature_count = sum(slot.feature != term for slot in encoding.slots)
        rows.append(
            (
                term or "none",
                profile.rows,
                feature_count,
                fit.loss / fit.rows,
                (fit.loss - fits[0].loss) / fit.rows,
            )
        )
    schema = "dropped string, usable_rows bigint, feature_count int, log_loss double, loss_increase double"
    return create_small_dataframe(df.sparkSession, rows, schema)


def compute_regularization_path(
    df: DataFrame, formula: Formula, penalties: Sequence[float]
) -> DataFrame:
    """Return the minimum ``objective`` for each ridge ``penalty``, with its ``log_loss`` and ``weight_norm``.

    The objective is the mean log loss plus half the penalty times the squared norm. The norm scales each
    weight by the standard deviation of its feature and excludes the intercept.
    """
    frequency_df = build_usable_frequency_table(df, formula)
    profile = TrainingProfile.of(frequency_df, formula)
    encoding = profile.encoding
    total_rows = profile.rows
    variances = np.array(
        [0.0, *_compute_slot_variances(frequency_df, encoding, total_rows)]
    )
    trainable_mask = np.array(
        [True, *(slot not in encoding.baselines for slot in encoding.all_slots)]
    )
    problems = [
        LogisticProblem(penalty=penalty * total_rows * variances, free=trainable_mask)
        for penalty in penalties
    ]
    fits = fit_jointly(
        to_label_counts(frequency_df, formula.label),
        encoding,
        problems,
        tolerance=FULL_PRECISION,
    )
    rows = [
        (
            float(penalty),
            total_rows,
            fit.objective / total_rows,
            fit.loss / total_rows,
            float(np.sqrt(variances @ fit.weights**2)),
        )
        for penalty, fit in zip(penalties, fits)
    ]
    schema = "penalty double, usable_rows bigint, objective double, log_loss double, weight_norm double"
    return create_small_dataframe(df.sparkSession, rows, schema)


def build_monthly_frequency_table(flights_df: DataFrame, formula: Formula) -> DataFrame:
    """Build a frequency table of usable flights with a year and a valid month, grouped by monthly ``period``."""
    return build_usable_frequency_table(
        flights_df.filter(month_index().isNotNull()),
        formula,
        month_index().alias(PERIOD_COLUMN),
    )


def filter_seen_categories(
    monthly_df: DataFrame, categorical_terms: Sequence[str]
) -> DataFrame:
    """Keep rows whose value for each of ``categorical_terms`` also appears in an earlier period."""
    seen_df = monthly_df
    for term in categorical_terms:
        first_seen_df = checkpoint(
            monthly_df.groupBy(term).agg(F.min(PERIOD_COLUMN).alias("debut"))
        )
        seen_df = (
            lookup_join(seen_df, first_seen_df, term)
            .filter(F.col("debut") < F.col(PERIOD_COLUMN))
            .drop("debut")
        )
    return seen_df


def backtest(flights_df: DataFrame, formula: Formula) -> DataFrame:
    """Compute each month's Brier score and accuracy using a model trained on all earlier months.

    Testing starts at the first month whose history contains both labels and skips flights with unseen categories.
    """
    monthly_df = to_label_counts(
        build_monthly_frequency_table(flights_df, formula), formula.label
    )
    months = sorted(
        collect_bounded(
            monthly_df.groupBy(PERIOD_COLUMN).agg(*_row_count_aggregates()),
            MAX_MODELS,
            "months",
        )
    )
    cumulative_counts = zip(
        months[1:],
        accumulate(m.rows for m in months),
        accumulate(m.ones for m in months),
    )
    train_sizes = {
        month[PERIOD_COLUMN]: num_rows
        for month, num_rows, num_ones in cumulative_counts
        if 0 < num_ones < num_rows
    }
    metrics_by_period = (
        _evaluate_periods(monthly_df, formula, list(train_sizes)) if train_sizes else {}
    )
    rows = [
        (
            period // 12,
            period % 12 + 1,
            num_rows,
            *metrics_by_period.get(period, (0, None, None)),
        )
        for period, num_rows in train_sizes.items()
    ]
    schema = "year int, month int, train_rows bigint, test_rows bigint, brier double, accuracy_pct double"
    return create_small_dataframe(flights_df.sparkSession, rows, schema)


def _evaluate_periods(
    monthly_df: DataFrame, formula: Formula, periods: Sequence[int]
) -> dict[int, list]:
    """Return the test row count, Brier score and accuracy for each of the trailing ``periods`` with test rows."""
    encoding = TrainingProfile.of(monthly_df, formula).encoding
    label = F.col(formula.label)
    last_index = len(periods) - 1
    # Model n is tested on periods[n]. Months before the first test period get -1, so every model trains on them.
    period_index = index_in_array(periods, "bigint", PERIOD_COLUMN)
    train_df = monthly_df.filter(period_index < last_index)
    model_indices = F.sequence(period_index + 1, F.lit(last_index))
    fits = fit_jointly(
        train_df,
        encoding,
        [LogisticProblem()] * len(periods),
        model_indices,
        _FORECAST_TOLERANCE,
    )
    test_df = filter_seen_categories(monthly_df, list(encoding.vocabulary)).filter(
        period_index >= 0
    )
    metrics_df = (
        add_probability(test_df, encoding, fits, period_index)
        .groupBy(PERIOD_COLUMN)
        .agg(
            F.sum(COPIES_COLUMN),
            frequency_weighted_mean((F.col("probability") - label) ** 2),
            percent(
                count_where(is_correct_prediction(label, "probability"), COPIES_COLUMN),
                F.sum(COPIES_COLUMN),
            ),
        )
    )
    return {period: metrics for period, *metrics in metrics_df.take(len(periods))}


def blend_forecasts(
    forecasts_df: DataFrame, first_model: str = "forest", second_model: str = "logistic"
) -> DataFrame:
    """Fit a logistic regression per task on two models' latest predictions for the same flights.

    Tasks whose prediction pairs do not include both labels are omitted.
    """
    formula = Formula("label", (first_model, second_model))
    pairs_df = pair_latest_forecasts(forecasts_df, first_model, second_model).filter(
        is_probability(first_model) & is_probability(second_model)
    )
    counts_df = to_label_counts(
        build_usable_frequency_table(pairs_df, formula, "task"), "label"
    )
    task_counts = collect_bounded(
        counts_df.groupBy("task").agg(*_row_count_aggregates()), MAX_MODELS, "tasks"
    )
    tasks = sorted(
        counts.task for counts in task_counts if 0 < counts.ones < counts.rows
    )
    model_indices = F.array(index_in_array(tasks, "string", "task"))
    fits = fit_jointly(
        counts_df,
        Encoding(formula, {}),
        [LogisticProblem()] * len(tasks),
        model_indices,
    )
    rows = [
        (task, int(fit.rows), *fit.weights.tolist(), fit.loss / fit.rows)
        for task, fit in zip(tasks, fits)
    ]
    schema = (
        f"task string, pairs bigint, intercept double, `{first_model}_weight` double, `{second_model}_weight` double, "
        "log_loss double"
    )
    return create_small_dataframe(forecasts_df.sparkSession, rows, schema)


def _row_count_aggregates() -> list[Column]:
    return [F.sum("rows").alias("rows"), F.sum("ones").alias("ones")]


def _compute_slot_variances(
    frequency_df: DataFrame, encoding: Encoding, total_rows: int
) -> list[float]:
    """Compute the sample variance of each slot in ``encoding.all_slots``."""
    numeric_terms = [
        term for term in encoding.formula.terms if term not in encoding.vocabulary
    ]
    variances = {}
    if numeric_terms:
        means = frequency_df.agg(
            *(
                frequency_weighted_mean(F.col(term)).alias(term)
                for term in numeric_terms
            )
        ).first()
        variance_exprs = [
            frequency_weighted_mean((F.col(term) - means[term]) ** 2).alias(term)
            for term in numeric_terms
        ]
        variances = {
            (term, None): value
            for term, value in frequency_df.agg(*variance_exprs)
            .first()
            .asDict()
            .items()
        }
    for term, value_counts in count_values(
        frequency_df, list(encoding.vocabulary)
    ).items():
        variances |= {
            (term, value): count / total_rows * (1 - count / total_rows)
            for value, count in value_counts.items()
        }
    return [
        variances[slot] * total_rows / max(total_rows - 1, 1)
        for slot in encoding.all_slots
    ]
