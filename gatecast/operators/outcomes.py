"""Join observed outcomes to logged forecasts and planned flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.flights import LABELS, get_task_label
from gatecast.functions.classes import is_binary
from gatecast.operators.joins import salted_join, join_flights
from gatecast.operators.ordered import get_latest_per_key

# A report supersedes earlier reports for the same plan. Null timestamps sort first.
REPORT_ORDER = ("reported_at", "report_id")


def backfill_forecast_labels(forecasts: DataFrame, flights: DataFrame) -> DataFrame:
    """Label and return the unlabelled forecasts whose flight has a 0 or 1 outcome for their task.

    The join is limited to the unlabelled forecasts and the flights' label columns.
    """
    pending = join_flights(
        forecasts.filter(F.col("label").isNull()), flights.select("flight_id", *LABELS)
    )
    return (
        pending.withColumn("label", get_task_label().cast("double"))
        .filter(is_binary())
        .select(*forecasts.columns)
    )


def get_latest_reports(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest report for each plan, excluding free text, plus any ``extra_aggs``."""
    pruned_df = reports.select("plan_id", *REPORT_ORDER, "withdrawn", *LABELS)
    return get_latest_per_key(
        pruned_df.filter(F.col("plan_id").isNotNull()),
        ["plan_id"],
        REPORT_ORDER,
        *extra_aggs,
    )


def with_outcomes(plans: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the ``status``, the ``reports`` count, the latest ``report_id`` and the labels to each plan.

    ``reports`` must be deduplicated. The status is ``unreported``, ``withdrawn`` or ``reported``. Only
    ``reported`` plans have labels, which are taken solely from the latest report.
    """
    latest_reports = get_latest_reports(reports, F.count("*").alias("reports"))
    is_withdrawn = F.col("withdrawn")
    return plans.join(latest_reports, "plan_id", "left").select(
        *plans.columns,
        F.when(is_withdrawn, "withdrawn")
        .when(~is_withdrawn, "reported")
        .otherwise("unreported")
        .alias("status"),
        F.coalesce("reports", F.lit(0)).alias("reports"),
        "report_id",
        *(F.when(~is_withdrawn, F.col(label)).alias(label) for label in LABELS),
    )


def find_orphan_reports(reports: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the reports whose ``plan_id`` is null or has no match in ``plans``."""
    unmatched_df = salted_join(
        reports,
        plans.select("plan_id"),
        "plan_id",
        spread_by="report_id",
        how="left_anti",
    )
    return unmatched_df.select(*reports.columns)
