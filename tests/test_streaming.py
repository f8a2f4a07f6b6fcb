"""Tests for streaming jobs across multiple micro-batches, restarts and batch replays."""

from __future__ import annotations

import os
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gatecast.flights import LABELS, TASKS
from gatecast.operators.linear_scoring import add_margin
from gatecast.plans import deliveries, get_reference_sql, live, scoring
from gatecast.sources import keyed_table
from gatecast.sources.csv_fields import HEADER
from gatecast.sources.tables import read_table, stream_table
from gatecast.streaming.evaluation import LiveEvaluationJob
from gatecast.streaming.ingest import CsvIngestJob
from gatecast.streaming.job import build_stateful_session
from gatecast.streaming.online_learning import OnlineLogisticJob
from gatecast.streaming.outcomes import OutcomeUpsertJob
from tests.awkward_tables import VALID_LINE, make_line_with_field
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_bytes_read,
    compute_log_losses,
    collect_sorted_rows,
)

STREAMED_TABLES = ("flight_plans", "outcome_reports", "forecasts")


class StreamInputFolder:
    """A streaming source directory to which tests add table files one at a time."""

    def __init__(self, source_dir: str, folder: Path):
        self.source = Path(source_dir)
        self.folder = folder
        self.path = str(folder)
        for table in (*STREAMED_TABLES, "stored_weights"):
            (folder / f"{table}.parquet").mkdir(parents=True)
        self.add("stored_weights", self.original("stored_weights"))

    def original(self, table: str) -> pa.Table:
        return pq.read_table(self.source / f"{table}.parquet")

    def add(self, table: str, rows: pa.Table) -> None:
        table_dir = self.folder / f"{table}.parquet"
        pq.write_table(rows, self.folder / "arriving")
        (self.folder / "arriving").rename(
            table_dir / f"added-{len(os.listdir(table_dir))}.parquet"
        )

    def deliver_part(self, part: int) -> None:
        for table in STREAMED_TABLES:
            relative_path = f"{table}.parquet/part-{part}.parquet"
            shutil.copy(self.source / relative_path, self.folder / relative_path)

    def report(self, *reports: tuple[int, int, int | None, int | None]) -> None:
        """Add outcome reports given as (report ID, plan ID, hour, value for all labels); a None value withdraws."""
        rows = [
            {
                "report_id": report_id,
                "plan_id": plan_id,
                "reported_at": None if hour is None else datetime(2024, 3, 10, hour),
                "received_at": datetime(2024, 3, 11),
                "withdrawn": label_value is None,
                **dict.fromkeys(LABELS, label_value),
            }
            for report_id, plan_id, hour, label_value in reports
        ]
        self.add(
            "outcome_reports",
            pa.Table.from_pylist(rows, self.original("outcome_reports").schema),
        )


@pytest.fixture
def inbox(awkward_dir, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(awkward_dir, tmp_path / "inbox")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def delete_last_commit(output_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    (commits_dir,) = Path(output_dir).glob("*/progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_live_evaluation_recovers_from_crash_between_table_writes(
    spark, awkward_dir, inbox, output, monkeypatch
):
    original_replace_parquet = keyed_table.replace_parquet

    def fail_on_cells_write(df, path):
        if "/cells/" in path:
            raise OSError("the disk went away")
        return original_replace_parquet(df, path)

    inbox.deliver_part(0)
    initial_rows = collect_sorted_rows(
        live.stream_live_evaluation(spark, inbox.path, output)
    )
    inbox.deliver_part(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the disk went away"
    ):
        patch.setattr(keyed_table, "replace_parquet", fail_on_cells_write)
        live.stream_live_evaluation(spark, inbox.path, output)
    inbox.deliver_part(2)
    result = live.stream_live_evaluation(spark, inbox.path, output)
    assert collect_sorted_rows(result) != initial_rows
    assert_matches_sql(
        result, awkward_dir, get_reference_sql("airline_confusion_counts")
    )


def test_only_a_newer_report_supersedes_a_withdrawal(spark, inbox, output):
    job = OutcomeUpsertJob(spark, output, interval="100 milliseconds")
    query = job.start(stream_table(spark, inbox.path, "outcome_reports"))

    def process_reports(*reports) -> list[tuple]:
        inbox.report(*reports)
        query.processAllAvailable()
        return collect_sorted_rows(
            job.outcomes().select("plan_id", "report_id", "cancelled")
        )

    try:
        assert process_reports((1, 7, 2, 0), (1, 7, 2, 0)) == [(7, 1, 0)]
        assert process_reports((2, 7, 2, 1)) == [(7, 2, 1)]
        assert process_reports((3, 7, 5, None)) == []
        assert process_reports((4, 7, 4, 1), (9, 7, None, 1)) == []
        assert process_reports((5, 7, 6, 0)) == [(7, 5, 0)]
    finally:
        query.stop()


def test_ingest_loads_each_line_exactly_once(spark, tmp_path, output):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    (input_dir / "a [1] 50%+.csv").write_text(
        "\n".join([HEADER, VALID_LINE, "", VALID_LINE])
    )
    (input_dir / "headless.csv").write_text(VALID_LINE)
    first_run = deliveries.stream_csv_ingest(spark, str(input_dir), output)
    assert collect_sorted_rows(first_run) == [("a [1] 50%+.csv", 2, 0, 0, 620)]

    delete_last_commit(output)
    (input_dir / "years late.csv").write_text(
        "\n".join([HEADER.upper(), make_line_with_field("cancelled", "1"), "junk"])
    )
    os.utime(input_dir / "years late.csv", (1e9, 1e9))
    (input_dir / "header only.csv").write_text(HEADER)
    second_run = deliveries.stream_csv_ingest(spark, str(input_dir), output)
    assert collect_sorted_rows(second_run) == [
        ("a [1] 50%+.csv", 2, 0, 0, 620),
        ("years late.csv", 2, 1, 1, 310),
    ]
    rejected = CsvIngestJob(spark, f"{output}/csv_ingest").rejected_files()
    assert collect_sorted_rows(rejected.select("file_name")) == [("headless.csv",)]


def test_online_learning_reduces_loss_on_holdout_flights(
    spark, large_dir, tmp_path, output
):
    inbox = StreamInputFolder(large_dir, tmp_path / "inbox")
    plans = inbox.original("flight_plans")
    reports = inbox.original("outcome_reports").sort_by("received_at")
    inbox.add("flight_plans", plans.sort_by("filed_at").slice(0, 20_000))
    for offset in range(0, len(reports), 15_000):
        inbox.add("outcome_reports", reports.slice(offset, 15_000))
        learned_weights = live.stream_online_logistic(spark, inbox.path, output)
    assert learned_weights.where("stored_weight IS NULL").count() > 0

    holdout_plans = spark.createDataFrame(
        plans.sort_by("filed_at").slice(20_000).drop_columns("filed_at")
    )
    labelled = holdout_plans.join(
        live.stream_outcome_upsert(spark, large_dir), "plan_id"
    )
    for task_name, task in TASKS.items():
        losses = []
        for weights in (
            learned_weights,
            read_table(spark, large_dir, "stored_weights"),
        ):
            scored = add_margin(
                labelled.where(task.formula.is_usable()), weights, task_name
            ).toPandas()
            losses.append(compute_log_losses(scored.margin, scored[task.label]).mean())
        assert losses[0] < losses[1]


def test_online_learning_uses_only_latest_report_per_plan(spark, inbox, output):
    plans = inbox.original("flight_plans").drop_null().sort_by("plan_id")
    inbox.add("flight_plans", plans)
    plan_id = plans["plan_id"][0].as_py()

    def train_and_get_intercept_shift(*reports) -> float:
        inbox.report(*reports)
        weights = live.stream_online_logistic(spark, inbox.path, output)
        intercept = weights.where(
            "task = 'arrival_delay' AND feature = 'intercept'"
        ).first()
        return intercept.weight - intercept.stored_weight

    delayed_shift = train_and_get_intercept_shift((1, plan_id, 5, 1))
    assert delayed_shift > 0
    delete_last_commit(output)
    assert (
        train_and_get_intercept_shift(
            (1, plan_id, 5, 1), (2, plan_id, 4, 0), (3, -1, 6, 0)
        )
        == delayed_shift
    )
    on_time_shift = train_and_get_intercept_shift((4, plan_id, 6, 0))
    assert on_time_shift < 0
    assert (
        abs(train_and_get_intercept_shift((5, plan_id, 7, None)))
        < abs(on_time_shift) / 3
    )

    stored_margin = scoring.logistic_score(spark, inbox.path).where(
        f"plan_id = {plan_id} AND task = 'arrival_delay'"
    )
    initial_loss = float(compute_log_losses(stored_margin.first().margin, 1))
    history = (
        OnlineLogisticJob(spark, f"{output}/online_logistic")
        .history()
        .where("task = 'arrival_delay'")
    )
    assert_same_rows(
        history.select("new_outcomes", "log_loss"),
        [(1, initial_loss), *[(0, None)] * 3],
    )


def test_online_learning_retains_reports_that_arrive_before_their_plan(
    spark, awkward_dir, inbox, output, tmp_path
):
    def count_outcomes_by_task(output_dir: str) -> list[tuple]:
        history = OnlineLogisticJob(spark, f"{output_dir}/online_logistic").history()
        return collect_sorted_rows(history.groupBy("task").sum("new_outcomes"))

    for table in ("outcome_reports", "flight_plans"):
        inbox.add(table, inbox.original(table))
        live.stream_online_logistic(spark, inbox.path, output)
    live.stream_online_logistic(spark, awkward_dir, str(tmp_path / "together"))
    assert count_outcomes_by_task(output) == count_outcomes_by_task(
        str(tmp_path / "together")
    )
    assert all(count > 100 for _, count in count_outcomes_by_task(output))


@pytest.mark.parametrize("job_type", [LiveEvaluationJob, OnlineLogisticJob])
def test_small_batch_io_stays_flat_as_state_grows_tenfold(
    spark, large_dir, tmp_path, output, job_type
):
    inbox = StreamInputFolder(large_dir, tmp_path / "inbox")
    session = build_stateful_session(spark, state_partitions=2)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    plans = inbox.original("flight_plans").drop_null()
    streams = [
        stream_table(session, inbox.path, table)
        for table in ("flight_plans", "outcome_reports")
    ]
    job = job_type(session, output, interval="100 milliseconds")
    query = job.start(*streams, read_table(session, inbox.path, "stored_weights"))
    bytes_per_batch = []
    try:
        for start, end in ((0, 1_500), (1_500, 15_000)):
            inbox.add("flight_plans", plans[start:end])
            query.processAllAvailable()
            bytes_before = get_bytes_read(spark)
            inbox.report((start, plans["plan_id"][start].as_py(), 5, 1))
            query.processAllAvailable()
            state_ops = [
                progress for progress in query.recentProgress if progress.numInputRows
            ][-1].stateOperators
            assert {op.numShufflePartitions for op in state_ops} == {2}
            assert (
                sum(op.numRowsUpdated for op in state_ops)
                <= 2
                < end
                <= sum(op.numRowsTotal for op in state_ops)
            )
            bytes_per_batch.append(get_bytes_read(spark) - bytes_before)
    finally:
        query.stop()
    assert bytes_per_batch[1] < 1.2 * bytes_per_batch[0]
