"""Jobs that score planned flights with the stored models and explain the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.flights import CANCELLATION, DEPARTURE_DELAY, TASKS
from gatecast.operators import disruptions, forest_insight
from gatecast.operators.forest_scoring import (
    load_forest,
    load_forests,
    score_with_forests,
)
from gatecast.operators.learners import Model
from gatecast.operators.linear_scoring import score_with_weights
from gatecast.sources.tables import read_table


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every planned flight with each stored forest, using soft voting across its trees."""
    forests = load_forests(read_table(spark, data_dir, "stored_trees"))
    return score_with_forests(
        read_table(spark, data_dir, "flight_plans"), forests, keep=["plan_id"]
    )


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every planned flight with each stored logistic model."""
    return score_with_weights(
        *_read_plans_and_weights(spark, data_dir), keep=["plan_id"]
    )


def saved_model_score(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Score every planned flight with the self-contained model that a training job saved at ``model_path``."""
    scored = Model.load(spark, model_path).score(
        read_table(spark, data_dir, "flight_plans")
    )
    return scored.select("plan_id", "status", "probability", "prediction")


def riskiest_departures(
    spark: SparkSession, data_dir: str, task: str = CANCELLATION.name, count: int = 5
) -> DataFrame:
    """Return the highest-risk planned departures per airport and day for ``task`` (cancellation by default)."""
    return disruptions.rank_plans_by_risk(
        *_read_plans_and_weights(spark, data_dir), task, count
    )


def expected_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of cancelled or delayed flights per airport and day, with its uncertainty."""
    return disruptions.expected_disruptions(*_read_plans_and_weights(spark, data_dir))


def forest_explanations(
    spark: SparkSession, data_dir: str, task: str = DEPARTURE_DELAY.name
) -> DataFrame:
    """Explain each planned flight's forest score as a base rate plus one contribution per feature."""
    forest = load_forest(read_table(spark, data_dir, "stored_trees"), task)
    plans = read_table(spark, data_dir, "flight_plans")
    return forest_insight.explain_scores(
        plans, forest, TASKS[task].formula.terms, "plan_id"
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of delay probability on departure hour for each airline's planned flights."""
    forest = load_forest(
        read_table(spark, data_dir, "stored_trees"), DEPARTURE_DELAY.name
    )
    departure_col = "scheduled_departure"
    hourly_grid = range(0, 2400, 100)
    other_terms = [
        term for term in DEPARTURE_DELAY.formula.terms if term != departure_col
    ]
    plans = read_table(spark, data_dir, "flight_plans")
    return forest_insight.partial_dependence(
        plans, forest, other_terms, departure_col, hourly_grid, by="airline"
    ).select(
        "airline",
        (F.col(departure_col) / 100).cast("int").alias("departure_hour"),
        F.col("rows").alias("plans"),
        "mean_probability",
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, task: str = DEPARTURE_DELAY.name
) -> DataFrame:
    """Measure how much a stored forest's performance drops when each feature is permuted across flights."""
    forest = load_forest(read_table(spark, data_dir, "stored_trees"), task)
    flights = read_table(spark, data_dir, "flights")
    return forest_insight.permutation_importance(flights, forest, TASKS[task].formula)


def _read_plans_and_weights(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "flight_plans"), read_table(
        spark, data_dir, "stored_weights"
    )
