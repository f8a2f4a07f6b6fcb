"""Online training of logistic regression models from a stream of outcome reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatecast.flights import TASKS, Task
from gatecast.functions.classes import sigmoid, softplus
from gatecast.operators.bounded import collect_bounded, create_small_dataframe
from gatecast.operators.encoding import MAX_MODEL_CATEGORIES, Encoding
from gatecast.operators.joint_logistic import LogisticProblem, fit_jointly
from gatecast.operators.linear_scoring import INTERCEPT, add_margin
from gatecast.session import checkpoint, run_in_parallel
from gatecast.sources.keyed_table import KeyedTable
from gatecast.streaming.job import StreamJob
from gatecast.streaming.matching import stream_outcome_changes

# Prior standard deviation of a stored weight, in log odds. For numeric features it applies per 1,000 units.
PRIOR_STDDEV = 0.3
_NUMERIC_SCALE = 1000

_WEIGHT_SCHEMA = "task string, feature string, category string, stored_weight double, weight double, spread double"
_HISTORY_SCHEMA = "batch string, task string, new_outcomes bigint, log_loss double"


class _ModelUpdate(NamedTuple):
    """Updated weights and metrics for one model after one micro-batch."""

    weights: list[tuple]
    new_outcomes: int
    log_loss: float | None


class OnlineLogisticJob(StreamJob):
    """Incrementally updates the three logistic models with each batch of reports, without reprocessing old flights.

    Each weight has a ``spread``, its posterior standard deviation. A batch computes the MAP estimate from its
    outcomes, using the current weights as the prior, and reduces the spreads; this is the Laplace
    update of Chapelle and Li, "An Empirical Evaluation of Thompson Sampling" (NIPS 2011). It needs no
    learning rate, and new airlines and airports get a weight when they first appear.

    Only changes to a plan's latest report are used for training. Duplicate and stale reports therefore have no
    effect, a correction replaces the old label, a withdrawal retracts its gradient contribution, and an early
    report is buffered until its plan arrives.
    """

    def start(
        self, plans: DataFrame, reports: DataFrame, initial_weights: DataFrame
    ) -> StreamingQuery:
        """Start training on the plan and report streams. A new job starts from ``initial_weights``."""
        if not self._weights().exists():
            is_numeric = (F.col("category") == "") & (F.col("feature") != INTERCEPT)
            stddev = PRIOR_STDDEV / F.when(is_numeric, _NUMERIC_SCALE).otherwise(1)
            self._weights().replace(
                initial_weights.withColumns(
                    {"stored_weight": F.col("weight"), "spread": stddev}
                )
            )
        terms = dict.fromkeys(
            term for task in TASKS.values() for term in task.formula.terms
        )
        return self._start_batches(
            stream_outcome_changes(plans.select("plan_id", *terms), reports),
            self._apply,
        )

    def weights(self) -> DataFrame:
        """Return the current weights and their initial values, in a format compatible with ``stored_weights``."""
        return self._weights().read()

    def history(self) -> DataFrame:
        """Return the ``new_outcomes`` count and their mean pre-update ``log_loss`` for each batch and task."""
        return self._history().read()

    def _apply(self, batch_df: DataFrame, tag: str) -> None:
        """Update the models from one batch. Tables are read as of before the batch, so replays are idempotent."""
        weights = self._weights().read(before=tag)
        rows = collect_bounded(weights, MAX_MODEL_CATEGORIES, "weights in the models")
        current = {(row.task, row.feature, row.category): row for row in rows}
        changes = checkpoint(batch_df)
        updates = run_in_parallel(
            self.spark,
            [
                partial(_compute_model_update, task, changes, weights, current)
                for task in TASKS.values()
            ],
        )
        current |= {row[:3]: row for update in updates for row in update.weights}
        history_rows = [
            (tag, task, update.new_outcomes, update.log_loss)
            for task, update in zip(TASKS, updates)
        ]
        self._history().upsert(
            create_small_dataframe(self.spark, history_rows, _HISTORY_SCHEMA), tag
        )
        self._weights().replace(
            create_small_dataframe(self.spark, current.values(), _WEIGHT_SCHEMA), tag
        )

    def _weights(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/weights",
            _WEIGHT_SCHEMA,
            ["task", "feature", "category"],
        )

    def _history(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/history", _HISTORY_SCHEMA, ["batch", "task"]
        )


def _compute_model_update(
    task: Task, news: DataFrame, weights: DataFrame, current: Mapping[tuple, Row]
) -> _ModelUpdate:
    formula = task.formula
    new_label = F.col("new")[task.label]
    old_label = F.col("old")[task.label]
    changed_df = add_margin(
        news.filter(formula.is_complete() & ~new_label.eqNullSafe(old_label)),
        weights,
        task.name,
    )
    # Replace a withdrawn label with the predicted probability, which contributes zero gradient.
    counts = changed_df.groupBy(*formula.terms).agg(
        F.count_if(old_label.isNull()).alias("rows"),
        F.sum(
            F.coalesce(new_label, sigmoid("margin")) - F.coalesce(old_label, F.lit(0))
        ).alias("ones"),
        F.sum(
            F.when(old_label.isNull(), softplus("margin") - new_label * F.col("margin"))
        ).alias("loss"),
    )
    counts = checkpoint(counts)
    mean_loss = F.try_divide(F.sum("loss"), F.sum("rows"))
    num_groups, new_outcomes, log_loss = counts.agg(
        F.count("*"), F.sum("rows"), mean_loss
    ).first()
    return (
        _ModelUpdate(
            _compute_updated_weights(task, counts, current), new_outcomes, log_loss
        )
        if num_groups
        else _ModelUpdate([], 0, None)
    )


def _compute_updated_weights(
    task: Task, counts: DataFrame, current: Mapping[tuple, Row]
) -> list[tuple]:
    """Return the task's updated weight rows for the intercept and the features and categories in ``counts``."""
    encoding = Encoding.learn(counts, task.formula)
    slots = [
        (INTERCEPT, ""),
        *((slot.feature, slot.category or "") for slot in encoding.all_slots),
    ]
    default_prior = Row(stored_weight=None, weight=0.0, spread=PRIOR_STDDEV)
    priors = [current.get((task.name, *slot), default_prior) for slot in slots]
    precision = np.array([prior.spread**-2 for prior in priors])
    problem = LogisticProblem(
        penalty=precision, prior=np.array([prior.weight for prior in priors])
    )
    (fit,) = fit_jointly(counts, encoding, [problem])
    stddevs = (precision + fit.curvature) ** -0.5
    return [
        (task.name, *slot, prior.stored_weight, weight, stddev)
        for slot, prior, weight, stddev in zip(
            slots, priors, fit.weights.tolist(), stddevs.tolist()
        )
    ]
