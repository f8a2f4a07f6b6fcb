"""Streaming jobs that score flight plans as they are filed and detect unseen categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatecast.flights import CATEGORICAL_FEATURES, TASKS
from gatecast.functions.classes import predicted_class, sigmoid
from gatecast.operators.bounded import broadcast_if_small
from gatecast.operators.linear_scoring import compute_margins
from gatecast.sources.files import read_parquet
from gatecast.sources.keyed_table import KeyedTable
from gatecast.streaming.job import StreamJob


class PlanScoringJob(StreamJob):
    """Appends each plan's three risk scores to ``scores``, setting ``alert`` if any exceeds 0.5.

    The query is stateless and requires no shuffle; Spark's file sink writes each plan exactly once.
    """

    def start(self, plans: DataFrame, weights: DataFrame) -> StreamingQuery:
        plans_with_weights, margin_by_task = compute_margins(
            plans, weights.filter(F.col("task").isin(*TASKS))
        )
        if missing_tasks := TASKS.keys() - margin_by_task.keys():
            raise ValueError(
                f"there are no stored weights for {', '.join(sorted(missing_tasks))}"
            )
        risks = plans_with_weights.select(
            "plan_id",
            *(sigmoid(margin_by_task[task]).alias(f"{task}_risk") for task in TASKS),
        )
        max_risk = F.greatest(*(f"{task}_risk" for task in TASKS))
        scores = risks.withColumn("alert", predicted_class(max_risk) == 1)
        return self._start(
            scores.writeStream.format("parquet").option("path", f"{self.folder}/scores")
        )

    def scores(self) -> DataFrame:
        schema = ", ".join(
            [
                "plan_id bigint",
                *(f"{task}_risk double" for task in TASKS),
                "alert boolean",
            ]
        )
        return read_parquet(self.spark, schema, f"{self.folder}/scores")


class UnseenCategoriesJob(StreamJob):
    """Counts the airlines and airports in incoming plans for which a task's model has no weight.

    Known categories are filtered out before the aggregation, so the state holds one row per warning.
    """

    def start(self, plans: DataFrame, weights: DataFrame) -> StreamingQuery:
        key_columns = list(self._table().key)
        known_categories = weights.filter(
            F.col("feature").isin(*CATEGORICAL_FEATURES)
        ).select(*key_columns)
        unseen_categories = (
            plans.unpivot(
                ["plan_id", "filed_at"],
                list(CATEGORICAL_FEATURES),
                "feature",
                "category",
            )
            .filter(F.col("category").isNotNull())
            .join(
                broadcast_if_small(
                    known_categories.select("task", "feature").distinct()
                ),
                "feature",
            )
            .join(broadcast_if_small(known_categories), key_columns, "left_anti")
            .groupBy(*key_columns)
            .agg(
                F.count("*").alias("plans"),
                F.min(F.struct("filed_at", "plan_id"))["plan_id"].alias(
                    "first_plan_id"
                ),
            )
        )
        return self._start_upserts(unseen_categories, self._table())

    def warnings(self) -> DataFrame:
        """Return each unseen category with its ``plans`` count and the ID of the earliest filed plan containing it."""
        return self._table().read()

    def _table(self) -> KeyedTable:
        schema = "task string, feature string, category string, plans bigint, first_plan_id bigint"
        return KeyedTable(
            self.spark,
            f"{self.folder}/warnings",
            schema,
            ["task", "feature", "category"],
        )
