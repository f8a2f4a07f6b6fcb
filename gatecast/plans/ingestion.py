"""Jobs that validate or convert the table of raw CSV lines, and preview, extract or repair the loaded flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.operators.airports import filter_by_airport, replace_codes, resolve_codes
from gatecast.session import checkpoint, resolve_output_folder
from gatecast.sources.csv_files import export_flights
from gatecast.sources.csv_lines import (
    LATE_MINUTES,
    check_headers,
    convert_raw_lines,
    load_with_quarantine,
    find_unconvertible_files,
)
from gatecast.sources.files import replace_parquet
from gatecast.sources.tables import read_table

PREVIEW_ROWS = 50


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate CSV headers to detect files in which the wrong columns would be read as labels."""
    return check_headers(read_table(spark, data_dir, "flight_lines"))


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid CSV lines, and quarantine and return those that a permissive read would silently alter."""
    lines_df = read_table(spark, data_dir, "flight_lines")
    _, quarantine_df = load_with_quarantine(
        lines_df, resolve_output_folder(spark, output_dir, "csv_quarantine")
    )
    return quarantine_df.drop("line_text")


def raw_delivery_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_minutes: int = LATE_MINUTES,
) -> DataFrame:
    """Convert deliveries with missing delay labels or a different column order to the 33-column flight schema.

    The result is written as CSV files to ``converted_flights``, which any study can use as input. Files with
    incompatible columns are listed in ``rejected_files``.
    """
    lines_df = read_table(spark, data_dir, "flight_lines")
    output_path = resolve_output_folder(spark, output_dir, "conversion")
    converted_df = checkpoint(convert_raw_lines(lines_df, late_minutes))
    replace_parquet(find_unconvertible_files(lines_df), f"{output_path}/rejected_files")
    export_flights(converted_df, f"{output_path}/converted_flights")
    return converted_df


def preview(spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the flights with the smallest IDs as a deterministic preview."""
    flights_df = read_table(spark, data_dir, "flights")
    # Finding the cutoff from the ID column alone lets the scan of all columns skip most of the files.
    cutoff_id = (
        flights_df.select("flight_id")
        .orderBy("flight_id")
        .limit(rows)
        .agg(F.max("flight_id"))
        .first()[0]
    )
    return (
        flights_df.filter(F.col("flight_id") <= cutoff_id)
        .orderBy("flight_id")
        .limit(rows)
    )


def airport_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    airport: str | None = None,
) -> DataFrame:
    """Export one airport's inbound and outbound flights as CSV input for a single-airport study.

    ``airport`` defaults to the airport with the most departures.
    """
    airport_flights_df = checkpoint(
        filter_by_airport(read_table(spark, data_dir, "flights"), airport)
    )
    export_flights(
        airport_flights_df,
        resolve_output_folder(spark, output_dir, "airport_extract")
        + "/airport_flights",
    )
    return airport_flights_df


def airport_code_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve five-digit airport codes from the flight schedule and return the mapping with vote counts.

    A model would otherwise treat one airport as two categories. The flights are written with corrected codes
    to a new ``flights`` table in the ``repaired`` directory.
    """
    flights_df = read_table(spark, data_dir, "flights")
    code_mapping_df = checkpoint(resolve_codes(flights_df))
    output_path = (
        resolve_output_folder(spark, output_dir, "airport_code_repair")
        + "/repaired/flights.parquet"
    )
    replace_parquet(replace_codes(flights_df, code_mapping_df), output_path)
    return code_mapping_df
