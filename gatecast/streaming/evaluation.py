"""Streaming jobs that incrementally update confusion matrices as forecasts and outcomes arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatecast.flights import ARRIVAL_DELAY, MODEL_KEY, Task, get_task_positive_label
from gatecast.functions.classes import is_binary
from gatecast.functions.columns import explode_rows
from gatecast.operators.confusion import (
    CONFUSION_CELLS,
    accuracy_pct,
    cell_counts,
    cell_total,
)
from gatecast.operators.diagnostics import score_date
from gatecast.operators.linear_scoring import add_margin
from gatecast.session import checkpoint
from gatecast.sources.keyed_table import KeyedTable
from gatecast.streaming.job import StreamJob
from gatecast.streaming.matching import stream_outcome_changes

# A report matches a plan only if it was made within this interval after the plan was filed.
REPORTING_WINDOW = timedelta(days=7)

_CELL_FIELDS = ", ".join(f"{cell} bigint" for cell in CONFUSION_CELLS)


class DailyConfusionJob(StreamJob):
    """Maintains a confusion matrix per model and scoring date in ``daily_cells``, updating past dates as needed.

    The state has one row per model and day, so it stays small without a watermark.
    """

    def start(self, forecasts: DataFrame) -> StreamingQuery:
        daily_counts = (
            forecasts.filter(is_binary())
            .groupBy(*MODEL_KEY, score_date())
            .agg(*cell_counts(get_task_positive_label()))
        )
        return self._start_upserts(
            daily_counts.select("*", accuracy_pct()), self._table()
        )

    def cells(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        schema = f"task string, model string, score_date date, {_CELL_FIELDS}, accuracy_pct double"
        return KeyedTable(
            self.spark, f"{self.folder}/daily_cells", schema, [*MODEL_KEY, "score_date"]
        )


class LiveEvaluationJob(StreamJob):
    """Joins each plan's forecast to its latest report and maintains a confusion matrix per airline.

    Each micro-batch retracts superseded outcomes from the totals in ``cells`` and adds the new ones.
    """

    def start(
        self,
        plans: DataFrame,
        reports: DataFrame,
        weights: DataFrame,
        task: Task = ARRIVAL_DELAY,
    ) -> StreamingQuery:
        scored_plans = add_margin(plans, weights, task.name).filter(
            F.col("margin").isNotNull()
        )
        prediction = (F.col("margin") > 0).cast("double").alias("prediction")
        within_window = F.col("reported_at").between(
            F.col("filed_at"), F.col("filed_at") + F.lit(REPORTING_WINDOW)
        )
        changes = stream_outcome_changes(
            scored_plans.select("plan_id", "filed_at", "airline", prediction),
            reports,
            within_window,
        )
        return self._start_batches(
            changes, lambda batch, tag: self._apply(batch, tag, task)
        )

    def cells(self) -> DataFrame:
        return self._cells().read()

    def _apply(self, changes: DataFrame, tag: str, task: Task) -> None:
        """Apply outcome changes to the pre-batch snapshot of the totals, so that replaying a batch is idempotent."""
        old_label, new_label = (F.col(state)[task.label] for state in ("old", "new"))
        signed_labels = explode_rows(
            {"label": old_label, "sign": -1}, {"label": new_label, "sign": 1}
        )
        by_airline = changes.select("airline", "prediction", signed_labels).groupBy(
            "airline"
        )
        # Spark commits streaming state only when a batch is evaluated, so materialize replayed batches too.
        deltas = checkpoint(
            by_airline.agg(*cell_counts(task.positive_label, weight="sign"))
        )
        totals = self._cells().read(before=tag).unionByName(deltas).groupBy("airline")
        self._cells().replace(
            totals.agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)).filter(
                cell_total() > 0
            ),
            tag,
        )

    def _cells(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/cells",
            f"airline string, {_CELL_FIELDS}",
            ["airline"],
        )
