"""Daily disruption forecasts for each airport, computed from the scores of its planned departures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.functions.classes import sigmoid
from gatecast.functions.columns import all_not_null
from gatecast.functions.schedule import flight_date
from gatecast.operators.linear_scoring import score_with_weights, add_margin
from gatecast.operators.ordered import top_n_per_group

AIRPORT_DAY_KEY = ("origin_airport", "flight_date")


def rank_plans_by_risk(
    plans: DataFrame, weights: DataFrame, task: str, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` plans by ``probability`` for each airport and day, with their rank in ``place``."""
    scored_df = add_margin(_filter_valid_airport_days(plans), weights, task).filter(
        F.col("margin").isNotNull()
    )
    # Rank by log odds, which still distinguishes plans whose probabilities have saturated at 0 or 1.
    ranked_df = top_n_per_group(
        scored_df, AIRPORT_DAY_KEY, [F.desc("margin"), "plan_id"], top_n
    )
    return ranked_df.select(
        *AIRPORT_DAY_KEY, "place", "plan_id", sigmoid("margin").alias("probability")
    )


def expected_disruptions(plans: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the number of ``plans`` and the ``expected`` number of disruptions per task, airport and day.

    ``std_dev`` is the standard deviation of the disruption count, assuming flights are disrupted independently.
    """
    probability = F.col("probability")
    return (
        score_with_weights(_filter_valid_airport_days(plans), weights, AIRPORT_DAY_KEY)
        .filter(probability.isNotNull())
        .groupBy("task", *AIRPORT_DAY_KEY)
        .agg(
            F.count("*").alias("plans"),
            F.sum(probability).alias("expected"),
            F.sqrt(F.sum(probability * (1 - probability))).alias("std_dev"),
        )
    )


def _filter_valid_airport_days(plans: DataFrame) -> DataFrame:
    return plans.withColumn("flight_date", flight_date()).filter(
        all_not_null(AIRPORT_DAY_KEY)
    )
