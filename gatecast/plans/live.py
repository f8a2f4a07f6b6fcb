"""Structured Streaming jobs over the input tables.

By default a job processes all available data and stops; a later run with the same ``output_dir`` reads only
new files. With a trigger ``interval``, such as "1 minute", it keeps running instead. Stateful jobs partition
their state into ``state_partitions`` partitions, a number that cannot change after the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatecast.session import resolve_output_folder
from gatecast.sources.tables import read_table, stream_table
from gatecast.streaming.evaluation import DailyConfusionJob, LiveEvaluationJob
from gatecast.streaming.filings import PlanScoringJob, UnseenCategoriesJob
from gatecast.streaming.job import STATE_PARTITIONS, build_stateful_session
from gatecast.streaming.online_learning import OnlineLogisticJob
from gatecast.streaming.outcomes import OutcomeUpsertJob


def stream_plan_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score each incoming flight plan for cancellation, departure delay and arrival delay."""
    job = PlanScoringJob(
        spark, _resolve_job_folder(spark, output_dir, "plan_scoring"), interval
    )
    job.start(
        stream_table(spark, data_dir, "flight_plans"), _weights(spark, data_dir)
    ).awaitTermination()
    return job.scores()


def stream_unseen_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Warn about airlines and airports in incoming plans that the serving models were not trained on."""
    session = build_stateful_session(spark, state_partitions)
    job = UnseenCategoriesJob(
        spark, _resolve_job_folder(spark, output_dir, "unseen_categories"), interval
    )
    job.start(
        stream_table(session, data_dir, "flight_plans"), _weights(spark, data_dir)
    ).awaitTermination()
    return job.warnings()


def stream_confusion_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Update each model's daily confusion matrix and accuracy as forecasts are logged."""
    session = build_stateful_session(spark, state_partitions)
    job = DailyConfusionJob(
        spark, _resolve_job_folder(spark, output_dir, "daily_confusion"), interval
    )
    job.start(stream_table(session, data_dir, "forecasts")).awaitTermination()
    return job.cells()


def stream_outcome_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each flight's latest labels from a stream containing duplicates, corrections and retractions."""
    job = OutcomeUpsertJob(
        spark, _resolve_job_folder(spark, output_dir, "outcome_upsert"), interval
    )
    job.start(stream_table(spark, data_dir, "outcome_reports")).awaitTermination()
    return job.outcomes()


def stream_live_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Join streaming arrival forecasts with outcomes and maintain a confusion matrix per airline."""
    session = build_stateful_session(spark, state_partitions)
    job = LiveEvaluationJob(
        spark, _resolve_job_folder(spark, output_dir, "live_evaluation"), interval
    )
    plans, reports = (
        stream_table(session, data_dir, table)
        for table in ("flight_plans", "outcome_reports")
    )
    job.start(plans, reports, _weights(spark, data_dir)).awaitTermination()
    return job.cells()


def stream_online_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Incrementally update the stored logistic models from incoming outcomes and return their weights."""
    session = build_stateful_session(spark, state_partitions)
    job = OnlineLogisticJob(
        spark, _resolve_job_folder(spark, output_dir, "online_logistic"), interval
    )
    plans, reports = (
        stream_table(session, data_dir, table)
        for table in ("flight_plans", "outcome_reports")
    )
    job.start(plans, reports, _weights(spark, data_dir)).awaitTermination()
    return job.weights()


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_weights")


def _resolve_job_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return a per-job subfolder, so that several jobs can share an ``output_dir``."""
    return f"{resolve_output_folder(spark, output_dir, 'stream')}/{job}"
