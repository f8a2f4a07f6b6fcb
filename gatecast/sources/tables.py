"""Input table schemas and readers. Each table is a Parquet file or folder named ``<table>.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatecast.flights import SOURCE_SCHEMA
from gatecast.sources.files import (
    build_file_stream_reader,
    escape_glob,
    list_matching_paths,
    read_parquet,
)

# Explicit schemas avoid schema inference from Parquet footers, and streaming reads require them.
SCHEMAS = {
    "flights": f"flight_id bigint, {SOURCE_SCHEMA}",
    "flight_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "forecasts": (
        "forecast_id bigint, flight_id bigint, task string, model string, scored_at timestamp_ntz, "
        "label double, prediction double"
    ),
    "flight_plans": (
        "plan_id bigint, filed_at timestamp_ntz, year int, month int, day int, day_of_week int, "
        "airline string, flight_number int, tail_number string, origin_airport string, "
        "destination_airport string, scheduled_departure int, scheduled_time int, distance int, "
        "scheduled_arrival int"
    ),
    "outcome_reports": (
        "report_id bigint, plan_id bigint, reported_at timestamp_ntz, received_at timestamp_ntz, "
        "withdrawn boolean, cancelled int, departure_delay_index int, arrival_delay_index int, remark string"
    ),
    "stored_weights": "task string, feature string, category string, weight double",
    "stored_trees": (
        "task string, tree bigint, node bigint, kind string, feature string, category string, "
        "threshold double, left_node bigint, right_node bigint, count_0 bigint, count_1 bigint"
    ),
}


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    return bool(list_matching_paths(spark, f"{escape_glob(data_dir)}/{table}.parquet"))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet(spark, SCHEMAS[table], f"{data_dir}/{table}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table as a file stream, including files added later."""
    # A streaming source accepts a single file only as a glob; the braces form one that matches a file or a folder.
    pattern = f"{escape_glob(data_dir)}/{{{table}.parquet}}"
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(pattern)
    )
