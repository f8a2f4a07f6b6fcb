"""Validate and convert CSV lines in a DataFrame of ``line_id``, ``file_name``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.flights import SOURCE_COLUMNS
from gatecast.functions.columns import array_literal
from gatecast.operators.joins import lookup_join
from gatecast.session import checkpoint
from gatecast.sources.csv_fields import (
    find_parse_error,
    has_content,
    is_flight_header,
    parse_flight,
    rewrite_line,
)
from gatecast.sources.files import replace_parquet

LATE_MINUTES = 15

# Maps each label missing from raw deliveries to the delay column (in minutes) it is derived from.
_DELAY_COLUMN_BY_LABEL = {
    "departure_delay_index": "departure_delay",
    "arrival_delay_index": "arrival_delay",
}


def check_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header ``status``, ``missing_columns`` and ``data_lines`` count.

    The status is ``ok``, ``reordered`` (the expected columns in a different order), ``no_header`` (none of the
    expected columns) or ``different_columns``.
    """
    header = F.col("first.line_text")
    header_names = _header_names()
    expected_names = array_literal(SOURCE_COLUMNS, "string")
    status = (
        F.when(is_flight_header(header), "ok")
        .when(F.sort_array(header_names) == F.sort_array(expected_names), "reordered")
        .when(~F.arrays_overlap(header_names, expected_names), "no_header")
        .otherwise("different_columns")
    )
    files = lines.groupBy("file_name").agg(
        _first_line(), F.count_if(has_content(F.col("line_text"))).alias("filled_lines")
    )
    return files.select(
        "file_name",
        status.alias("status"),
        F.array_join(F.array_except(expected_names, header_names), ",").alias(
            "missing_columns"
        ),
        (F.col("filled_lines") - has_content(header).cast("int")).alias("data_lines"),
    )


def load_with_quarantine(
    lines: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Parse valid lines into ``flights``, and write lines that a permissive read would alter to ``quarantine``.

    A quarantined line keeps its raw text and gets the first ``reason`` that applies: ``bad_header`` (all lines
    of such a file), ``too_few_fields``, ``too_many_fields`` or ``bad_integer``, for which ``bad_column``
    names the first invalid column. Blank lines and valid headers are dropped. Both tables are
    overwritten in ``output_dir`` and returned as written.
    """
    header_error = F.struct(
        F.lit("bad_header").alias("reason"),
        F.lit(None).cast("string").alias("bad_column"),
    )
    error = F.when(F.col("is_rejected"), header_error).otherwise(
        find_parse_error(F.col("line_text"))
    )
    checked_lines = _filter_data_lines(lines).withColumn("fault", error)
    invalid_lines = checked_lines.filter("fault.reason IS NOT NULL").select(
        "line_id", "file_name", "line_no", "fault.*", "line_text"
    )
    records = checked_lines.filter("fault.reason IS NULL").select(
        parse_flight(F.col("line_text")).alias("record")
    )
    flights = records.select("record.*")
    return replace_parquet(flights, f"{output_dir}/flights"), replace_parquet(
        invalid_lines, f"{output_dir}/quarantine"
    )


def convert_raw_lines(lines: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Parse raw delivery lines into ``line_id``, ``file_name``, ``labels_derived`` and the 33 source columns.

    A file may have its columns in any order, encode cancellation reasons 1 to 4 as A to D, and omit both delay
    labels. Omitted labels are derived: 1 if the delay is at least ``late_minutes``, and null if the delay is null.
    """
    layouts = checkpoint(
        _infer_column_layouts(lines).filter("is_convertible").drop("is_convertible")
    )
    lines_with_layout = lookup_join(
        lines.filter(has_content(F.col("line_text"))), layouts, "file_name"
    )

    def normalize_fields(fields: Column) -> Column:
        def normalize_field(source_index: Column, target_index: Column) -> Column:
            text = F.get(fields, source_index)
            is_reason = target_index == SOURCE_COLUMNS.index("cancellation_reason")
            return F.when(
                is_reason & text.rlike(r'\A("?)[A-D]\1\z'),
                F.translate(text, "ABCD", "1234"),
            ).otherwise(text)

        return F.transform("places", normalize_field)

    normalized_lines = lines_with_layout.filter("line_id != header_id").withColumn(
        "usual_line", rewrite_line(F.col("line_text"), normalize_fields)
    )
    records = normalized_lines.withColumn("record", parse_flight(F.col("usual_line")))
    flights = records.select("line_id", "file_name", "labels_derived", "record.*")
    derived_labels = {
        label: (F.col(delay_column) >= late_minutes).cast("int")
        for label, delay_column in _DELAY_COLUMN_BY_LABEL.items()
    }
    return flights.withColumns(
        {
            label: F.when(F.col("labels_derived"), expr).otherwise(F.col(label))
            for label, expr in derived_labels.items()
        }
    )


def find_unconvertible_files(lines: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each file that ``convert_raw_lines`` skips because of an unsupported header."""
    return _infer_column_layouts(lines).filter("NOT is_convertible").select("file_name")


def _infer_column_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_id`` and ``places``: the field index of each source column, or -1 if missing."""
    header_names = _header_names()
    has_all_columns = F.sort_array(header_names) == array_literal(
        sorted(SOURCE_COLUMNS), "string"
    )
    lacks_labels = F.sort_array(header_names) == array_literal(
        sorted({*SOURCE_COLUMNS} - {*_DELAY_COLUMN_BY_LABEL}), "string"
    )
    field_indices = F.transform(
        array_literal(SOURCE_COLUMNS, "string"),
        lambda name: F.array_position(header_names, name) - 1,
    )
    return (
        lines.groupBy("file_name")
        .agg(_first_line())
        .select(
            "file_name",
            F.col("first.line_id").alias("header_id"),
            field_indices.cast("array<int>").alias("places"),
            lacks_labels.alias("labels_derived"),
            (has_all_columns | lacks_labels).alias("is_convertible"),
        )
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines, with ``is_rejected`` set for those from a file with an invalid header.

    In a typical file, only the first line matches the header. The join is therefore limited to the few files
    that are rejected or repeat the header.
    """
    matches_header = is_flight_header(F.col("line_text"))
    files = lines.groupBy("file_name").agg(
        _first_line(), F.count_if(matches_header).alias("headers")
    )
    files = files.withColumn("is_rejected", ~is_flight_header(F.col("first.line_text")))
    irregular_files = files.filter("is_rejected OR headers > 1")
    irregular_files = checkpoint(
        irregular_files.select(
            "file_name", "is_rejected", F.col("first.line_id").alias("first_id")
        )
    )
    is_data = F.coalesce(
        F.col("is_rejected") | (F.col("line_id") != F.col("first_id")), ~matches_header
    )
    return lookup_join(
        lines.filter(has_content(F.col("line_text"))),
        irregular_files,
        "file_name",
        "left",
    ).filter(is_data)


def _first_line() -> Column:
    return F.min(F.struct("line_no", "line_id", "line_text")).alias("first")


def _header_names() -> Column:
    return F.split(F.lower("first.line_text"), ",")
