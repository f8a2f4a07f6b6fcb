"""Fit one logistic regression model per group, for any number of groups of any size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatecast.formula import Formula
from gatecast.functions.columns import index_in_array
from gatecast.operators.bounded import collect_bounded, create_small_dataframe
from gatecast.operators.encoding import Encoding, TrainingProfile, FeatureSlot
from gatecast.operators.joint_logistic import (
    FULL_PRECISION,
    FitResult,
    LogisticProblem,
    to_label_counts,
    fit_locally,
    fit_jointly,
)
from gatecast.operators.linear_scoring import INTERCEPT
from gatecast.operators.tally import build_usable_frequency_table

# Groups with more distinct rows than this are never fitted in a single task.
MAX_ROWS_IN_TASK = 200_000

_MAX_LARGE_GROUPS = 1_000_000
_MODEL_FIELDS = (
    "train_rows bigint, ones bigint, objective double, log_loss double, "
    "weights array<struct<feature: string, category: string, weight: double>>"
)


def fit_per_group(
    df: DataFrame, group_col: str, formula: Formula, penalty: float = 1.0
) -> DataFrame:
    """Fit a separate model on the usable rows for each value of the string column ``group_col``.

    Each model has an intercept, the numeric features, and an indicator for every category in the group. It
    minimises the ``objective``: the summed log loss plus ``penalty`` / 2 times the sum of squared weights, so
    even a single-row group has a solution. The result also has ``train_rows``, the positive count ``ones``,
    the mean ``log_loss`` and the named ``weights``.

    Small groups are each fitted within a task, using one shuffle. Large groups stay distributed and are fitted
    jointly over multiple passes. Both paths take the same optimiser steps and converge to the same optimum.
    """
    schema = f"`{group_col}` string, {_MODEL_FIELDS}"
    problem = LogisticProblem(penalty=penalty)
    counts_df = to_label_counts(
        build_usable_frequency_table(
            df.where(F.col(group_col).isNotNull()), formula, group_col
        ),
        formula.label,
    )
    group_sizes_df = counts_df.groupBy(group_col).agg(
        F.count("*").alias("size"), F.sum("ones").alias("ones")
    )
    large_groups_df = group_sizes_df.where(F.col("size") > MAX_ROWS_IN_TASK).select(
        group_col, "ones"
    )
    large_group_positives = dict(
        sorted(collect_bounded(large_groups_df, _MAX_LARGE_GROUPS, "large groups"))
    )

    large_group_idx = index_in_array(large_group_positives, "string", group_col)
    categorical_terms = formula.string_terms(df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def fit_small_group(table: pa.Table) -> pa.Table:
        encoding = Encoding(
            formula,
            {
                term: sorted(table[term].unique().to_pylist())
                for term in categorical_terms
            },
        )
        fit = fit_locally(table, encoding, problem, FULL_PRECISION)
        model_row = _build_model_row(
            table[group_col][0].as_py(), table["ones"].to_numpy().sum(), encoding, fit
        )
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, model_row))], arrow_schema
        )

    models_df = (
        counts_df.where(large_group_idx < 0)
        .groupBy(group_col)
        .applyInArrow(fit_small_group, schema)
    )
    if not large_group_positives:
        return models_df

    large_df = counts_df.where(large_group_idx >= 0)
    encoding = TrainingProfile.of(large_df, formula).encoding
    fits = fit_jointly(
        large_df,
        encoding,
        [problem] * len(large_group_positives),
        F.array(large_group_idx),
        FULL_PRECISION,
    )
    rows = [
        _build_model_row(name, ones, encoding, fit)
        for (name, ones), fit in zip(large_group_positives.items(), fits)
    ]
    return models_df.unionByName(create_small_dataframe(df.sparkSession, rows, schema))


def _build_model_row(name: str, ones: int, encoding: Encoding, fit: FitResult) -> tuple:
    """Build a group's output row. Categories seen only in other groups have zero curvature and are omitted."""
    weights = [
        {
            "feature": slot.feature,
            "category": slot.category or "",
            "weight": float(weight),
        }
        for slot, weight, curvature in zip(
            [FeatureSlot(INTERCEPT, None), *encoding.all_slots],
            fit.weights,
            fit.curvature,
        )
        if slot.category is None or curvature > 0
    ]
    return name, int(fit.rows), int(ones), fit.objective, fit.loss / fit.rows, weights
