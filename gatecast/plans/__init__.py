"""Predefined Spark jobs.

Each job takes a SparkSession and an input, either a data directory (see ``gatecast.sources.tables``) or a path
to CSV files, and returns a DataFrame. Jobs that write output also accept ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""

from importlib.resources import files


def get_reference_sql(job_name: str) -> str:
    """Return the DuckDB query that tests run on the input tables to compute a job's expected result."""
    return (files(__name__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")
