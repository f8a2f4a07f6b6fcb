"""Jobs that read delivered CSV files. ``input_path`` is a file, a directory or a glob pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatecast.flights import TASKS
from gatecast.operators.bounded import create_small_dataframe
from gatecast.operators.learners import LEARNERS, Forest
from gatecast.operators.splits import Split
from gatecast.plans.ingestion import PREVIEW_ROWS
from gatecast.plans.study import run_study
from gatecast.session import run_in_parallel, resolve_output_folder
from gatecast.sources.csv_files import FileNamer, base_name, read_delivery, read_lines
from gatecast.sources.csv_lines import check_headers, load_with_quarantine
from gatecast.sources.files import replace_parquet
from gatecast.streaming.ingest import CsvIngestJob, compute_control_totals


def csv_scan(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    *,
    name_of: FileNamer = base_name,
) -> DataFrame:
    """Read CSV files into the 33-column flight schema, tolerating malformed values but not invalid headers.

    Rejected files and their rejection reasons are listed in the ``rejected_files`` table.
    """
    delivery = read_delivery(spark, input_path, name_of)
    replace_parquet(
        delivery.rejected_files,
        resolve_output_folder(spark, output_dir, "csv_scan") + "/rejected_files",
    )
    return delivery.flights


def model_report(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    task: str | None = None,
    learner: str | None = None,
    split: Split = Split(),
    forest: Forest = Forest(),
    *,
    name_of: FileNamer = base_name,
) -> DataFrame:
    """Run the full batch pipeline, from CSV files to six saved models, their confusion matrices and a report.

    Pass ``task`` or ``learner`` to train a subset. Alongside the model directories (see ``plans.study``), the job
    writes ``rejected_files``, a ``preview`` of 50 loaded rows and, as its final step, the ``report``.
    """
    output_path = resolve_output_folder(spark, output_dir, "model_report")
    tasks = [TASKS[task]] if task else list(TASKS.values())
    learners_by_name = LEARNERS | {forest.name: forest}
    learners = (
        [learners_by_name[learner]] if learner else list(learners_by_name.values())
    )
    flights_df = csv_scan(spark, input_path, output_path, name_of=name_of)

    def write_preview() -> None:
        # Writing a limit() would launch a task for every input split; take() stops once it has enough rows.
        preview_df = create_small_dataframe(
            spark, flights_df.take(PREVIEW_ROWS), flights_df.schema
        )
        replace_parquet(preview_df, f"{output_path}/preview")

    study, _ = run_in_parallel(
        spark,
        [
            lambda: run_study(flights_df, output_path, tasks, learners, split=split),
            write_preview,
        ],
    )
    return replace_parquet(study.report, f"{output_path}/report")


def inspect_delivery(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Strictly parse CSV files into the ``flights`` and ``quarantine`` tables, and validate each file's header."""
    lines_df = read_lines(spark, input_path)
    load_with_quarantine(
        lines_df, resolve_output_folder(spark, output_dir, "inspect_delivery")
    )
    return check_headers(lines_df)


def stream_csv_ingest(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    interval: str | None = None,
    *,
    name_of: FileNamer = base_name,
) -> DataFrame:
    """Ingest CSV files that have arrived since the last run and return control totals for all loaded files.

    With a trigger ``interval``, such as "1 minute", the job keeps polling for new files.
    """
    job = CsvIngestJob(
        spark,
        resolve_output_folder(spark, output_dir, "stream") + "/csv_ingest",
        interval,
    )
    job.start(input_path, name_of=name_of).awaitTermination()
    return compute_control_totals(job.flights())
