"""Command-line interface for corpus preparation, with one subcommand per operator."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gatecast.cli import add_job_subcommands, run_job
from gatecast.llm import queries
from gatecast.sources.files import escape_glob


def url_verdicts(spark: SparkSession, data_dir: str, labelled_path: str) -> DataFrame:
    """Allow or block each page, by rule or by a model learned from labelled URLs.

    ``labelled_path`` is a Parquet table with the columns ``url`` and ``verdict``.
    """
    return queries.url_verdicts(
        spark, data_dir, spark.read.parquet(escape_glob(labelled_path))
    )


JOBS = (
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.personal_data_report,
    queries.document_languages,
    url_verdicts,
    queries.document_tokens,
    queries.source_mix,
    queries.shard_manifest,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="gatecast.llm", description="Text corpus preparation on Apache Spark."
    )
    add_job_subcommands(parser, {job.__name__: job for job in JOBS})
    run_job(parser.parse_args(argv))
