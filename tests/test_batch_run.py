"""End-to-end tests for the CSV batch pipeline and its CLI."""

from __future__ import annotations

import pytest

from gatecast import cli
from gatecast.flights import TASKS
from gatecast.operators.learners import LEARNERS, Model
from gatecast.plans import deliveries, evaluation, ingestion, study, training
from gatecast.sources.csv_files import export_flights
from gatecast.sources.tables import read_table
from tests.awkward_tables import VALID_LINE
from tests.support import (
    assert_same_rows,
    read_pandas,
    collect_sorted_rows,
    usable_rows,
    is_within_five_sigma,
)


@pytest.fixture
def delivered(spark, medium_dir, tmp_path) -> str:
    export_flights(
        read_table(spark, medium_dir, "flights").repartition(3),
        str(tmp_path / "delivered"),
    )
    (tmp_path / "delivered" / "headless.csv").write_text(f"{VALID_LINE}\n" * 500)
    return str(tmp_path / "delivered")


def test_rerun_after_failure_writes_complete_outputs(
    spark, medium_dir, delivered, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"
    original_write = study.replace_parquet

    def fail_on_confusion_matrix(df, path):
        if path.endswith("confusion_matrix"):
            raise OSError("stopped")
        return original_write(df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(study, "replace_parquet", fail_on_confusion_matrix)
        deliveries.model_report(
            spark, delivered, str(output_dir), task="cancellation", learner="forest"
        )
    assert not (output_dir / "report").exists()

    report = {
        row[:2]: row
        for row in deliveries.model_report(spark, delivered, str(output_dir)).collect()
    }
    assert set(report) == {(task, learner) for task in TASKS for learner in LEARNERS}
    for (task, learner), row in report.items():
        task_dir = output_dir / learner / task
        assert row.usable_rows == len(usable_rows(medium_dir, TASKS[task].formula))
        assert (
            row.test_rows
            == row.tp + row.fp + row.fn + row.tn
            == report[task, "forest"].test_rows
        )
        assert (
            is_within_five_sigma(row.test_rows, row.usable_rows, 0.3) and row.auc > 0.6
        )
        assert (
            Model.load(spark, f"{task_dir}/model").encoding.formula
            == TASKS[task].formula
        )
        matrix = collect_sorted_rows(spark.read.parquet(f"{task_dir}/confusion_matrix"))
        assert (
            matrix[row.positive_label][1 + row.positive_label] == row.tp
            and len(matrix) == 2
        )
    assert spark.read.parquet(f"{output_dir}/preview").count() == 50
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected_files").select("file_name")
    ) == [("headless.csv",)]


def test_training_accepts_csv_or_table_source(spark, medium_dir, delivered):
    csv_result, table_result = (
        training.arrival_delay_logistic(spark, path).first()
        for path in (delivered, medium_dir)
    )
    assert csv_result[:4] == table_result[:4]
    assert csv_result.auc == pytest.approx(table_result.auc, abs=0.03)


def test_training_on_extract_reads_exactly_the_extracted_rows(
    spark, awkward_dir, tmp_path
):
    extract_df = ingestion.airport_extract(spark, awkward_dir, str(tmp_path))
    assert extract_df.where(extract_df.tail_number.contains("\n")).count() > 0
    scanned_df = deliveries.csv_scan(spark, f"{tmp_path}/airport_flights")
    assert_same_rows(scanned_df.drop("file_name"), extract_df.drop("flight_id"))
    result = training.cancellation_logistic(
        spark, f"{tmp_path}/airport_flights"
    ).first()
    usable_count = extract_df.where(TASKS["cancellation"].formula.is_usable()).count()
    assert (result.usable_rows, result.rejected_rows) == (
        usable_count,
        extract_df.count() - usable_count,
    )


def test_cli_sets_split_and_forest_parameters(spark, small_dir, tmp_path):
    training_args = [
        "--split-test-share",
        "0.6",
        "--forest-trees",
        "2",
        "--forest-max-depth",
        "1",
    ]
    path_args = [
        "--source",
        small_dir,
        "--output-dir",
        str(tmp_path),
        "--save",
        f"{tmp_path}/result",
    ]
    cli.main(["departure_delay_forest", *path_args, *training_args])
    result = spark.read.parquet(f"{tmp_path}/result").first()
    assert is_within_five_sigma(result.test_rows, result.usable_rows, 0.6)
    forest = Model.load(spark, f"{tmp_path}/forest/departure_delay/model").classifier
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getMaxBins()) == (2, 1, 32)


def test_airport_report_uses_only_busiest_airport_flights(spark, medium_dir):
    busiest_airport = read_pandas(medium_dir, "flights").origin_airport.mode()[0]
    report = training.airport_report(spark, medium_dir).collect()
    assert len(report) == 6
    for row in report:
        usable_pdf = usable_rows(medium_dir, TASKS[row.task].formula)
        assert (
            row.usable_rows
            == (
                usable_pdf[["origin_airport", "destination_airport"]] == busiest_airport
            )
            .any(axis=1)
            .sum()
        )
        assert (
            is_within_five_sigma(row.test_rows, row.usable_rows, 0.3) and row.auc > 0.6
        )


def test_cli_passes_options_and_saves_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "binarize",
            "--data-dir",
            small_dir,
            "--threshold",
            "0.2",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        evaluation.binarize(spark, small_dir, 0.2),
    )


def test_cli_prints_result(spark, small_dir, capsys):
    cli.main(["accuracy", "--data-dir", small_dir])
    assert "accuracy_pct" in capsys.readouterr().out


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in cli.discover_jobs())
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--save" in capsys.readouterr().out
