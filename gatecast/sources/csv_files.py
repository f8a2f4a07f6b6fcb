"""Read and write flight CSV files: a header followed by one flight per line, in the fixed 33-column layout."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from gatecast.flights import SOURCE_COLUMNS, SOURCE_SCHEMA
from gatecast.operators.bounded import broadcast_if_small, create_small_dataframe
from gatecast.session import checkpoint
from gatecast.sources.csv_fields import (
    HEADER,
    has_content,
    is_flight_header,
    parse_flight,
)
from gatecast.sources.file_heads import read_file_heads
from gatecast.sources.files import (
    escape_glob,
    list_hidden_uris,
    list_matching_paths,
    write_marker,
)

# Marks a folder written by ``export_flights``, where quoted values may span multiple lines.
_EXPORT_MARKER = "_EXPORT"
_METADATA_PATH_PATTERN = re.compile(
    rf"/({_EXPORT_MARKER}|_SUCCESS|_temporary|_spark_metadata|[^/]*\.crc)$"
)

# Escape quotes by doubling them, preserve whitespace, and set only the malformed field to null.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

FileNamer = Callable[[Column], Column]


def base_name(file_uri: Column) -> Column:
    """Return the URL-decoded last segment of a file URI. Plus signs in paths are literal, not encoded spaces."""
    return F.url_decode(
        F.replace(F.substring_index(file_uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


@dataclass(frozen=True)
class Delivery:
    """The parsed flights and rejected files from a set of CSV files.

    ``flights`` has ``file_name`` and the 33 source columns. ``rejected_files`` has the ``file_name``, ``file_uri``
    and ``reason`` of each rejected file: ``bad_header``, ``empty``, or ``hidden_name`` for a name that
    starts with ``_`` or ``.``, which Spark does not read.
    """

    flights: DataFrame
    rejected_files: DataFrame


def read_delivery(
    spark: SparkSession, path: str, file_namer: FileNamer = base_name
) -> Delivery:
    """Read a CSV file, folder or glob, tolerating malformed values but rejecting files with invalid headers.

    Fields map to columns by position, so a file with a different schema could load, say, taxi minutes into a
    label. Such files are rejected entirely. ``file_namer`` maps a file's URI to the reported ``file_name``.
    """
    is_export = bool(list_matching_paths(spark, f"{path}/{_EXPORT_MARKER}"))
    delivery = read_files(spark, [path], file_namer, is_export)
    return Delivery(
        delivery.flights,
        delivery.rejected_files.union(find_hidden_files(spark, path, file_namer)),
    )


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_namer: FileNamer = base_name,
    is_export: bool = False,
) -> Delivery:
    """Read the files at ``paths`` like ``read_delivery``, without reporting hidden files.

    Headers are validated from each file's first bytes, because Spark's header check would fail the whole read and
    only sees a large file's first split. Accepted files are then scanned once, without a join or a shuffle.
    """
    source = (
        _read_export_records(spark, paths)
        if is_export
        else _read_text_lines(spark, paths)
    )
    head = F.col("head").cast("string")
    first_line = _strip_carriage_return(F.substring_index(head, "\n", 1))
    reason = F.when(head == "", "empty").when(
        ~is_flight_header(first_line), "bad_header"
    )
    header_checks = read_file_heads(spark, source.inputFiles(), len(HEADER) + 2).select(
        "file_uri", reason.alias("reason")
    )
    rejected = {
        _normalize_uri(uri): reason for uri, reason in header_checks.dropna().collect()
    }

    file_uri = F.col("_metadata.file_path")
    accepted = source.filter(~file_uri.isin(*rejected)).withColumn(
        "file_name", file_namer(file_uri)
    )
    if is_export:
        flights = accepted.select("file_name", *SOURCE_COLUMNS)
    else:
        lines = accepted.filter(~_is_first_line()).select(
            "file_name", _strip_carriage_return(F.col("value")).alias("line_text")
        )
        records = lines.filter(has_content(F.col("line_text"))).withColumn(
            "record", parse_flight(F.col("line_text"))
        )
        flights = records.select("file_name", "record.*")
    return Delivery(flights, _build_rejected_files(spark, rejected, file_namer))


def find_hidden_files(
    spark: SparkSession, path: str, file_namer: FileNamer = base_name
) -> DataFrame:
    """Return ``rejected_files`` rows for hidden paths that Spark skips, excluding writer metadata."""
    uris = [
        uri
        for uri in list_hidden_uris(spark, path)
        if not _METADATA_PATH_PATTERN.search(uri)
    ]
    return _build_rejected_files(spark, dict.fromkeys(uris, "hidden_name"), file_namer)


def find_empty_files(
    spark: SparkSession, path: str, file_namer: FileNamer = base_name
) -> DataFrame:
    """Return ``rejected_files`` rows for zero-byte files, which Spark lists but never scans."""
    files = _build_recursive_reader(spark).format("binaryFile").load(path)
    listed_files = _build_rejected_files(
        spark, {_normalize_uri(uri): "empty" for uri in files.inputFiles()}, file_namer
    )
    scanned_files = files.select(F.col("_metadata.file_path").alias("file_uri"))
    return listed_files.join(scanned_files, "file_uri", "left_anti").select(
        *listed_files.columns
    )


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files as raw lines with ``line_id``, ``file_name`` (the URI), ``line_no`` and ``line_text``.

    Large files are read in multiple splits, so line numbers are offset by the line count of the preceding splits.
    """
    lines = checkpoint(
        _read_text_lines(spark, paths).select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            _strip_carriage_return(F.col("value")).alias("line_text"),
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = splits.select(
        "file_name", "split", (last_line_no - F.col("last_id")).alias("offset")
    )
    return lines.join(
        broadcast_if_small(checkpoint(offsets)), ["file_name", "split"]
    ).select(
        "line_id",
        "file_name",
        (F.col("line_id") + F.col("offset")).alias("line_no"),
        "line_text",
    )


def export_flights(flights: DataFrame, path: str) -> None:
    """Write the 33 source columns as CSV files with headers, overwriting ``path``.

    CSV is easy to get subtly wrong, so the output is read back and verified by row count and checksum.
    A marker file ensures that ``read_delivery`` and the studies also read back the same values.
    """
    records = flights.select(*SOURCE_COLUMNS)
    records.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path, header=True)
    expected, actual = (
        _compute_checksum(records)
        .union(_compute_checksum(read_export(flights.sparkSession, path)))
        .take(2)
    )
    if expected != actual:
        raise OSError(
            f"the CSV files in {path} do not read back to the rows that were written"
        )
    write_marker(flights.sparkSession, f"{path}/{_EXPORT_MARKER}")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``export_flights``, preserving empty strings and embedded line breaks."""
    return _read_export_records(spark, [escape_glob(path)])


def _read_export_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    # Set nullValue to an unused sentinel so that only unquoted empty fields are read as null.
    reader = _build_recursive_reader(spark).options(**_CSV_OPTIONS)
    return reader.csv(
        list(paths),
        SOURCE_SCHEMA,
        header=True,
        multiLine=True,
        lineSep="\n",
        nullValue="\uffff",
    )


def _read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text split on line feeds only, so a lone carriage return remains part of its field."""
    return _build_recursive_reader(spark).text(paths, lineSep="\n")


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _is_first_line() -> Column:
    """Flag the first line of each file. Matching on text is not enough, since the header may be repeated later.

    The text reader provides no line numbers, and a window would require a shuffle. Instead, each task detects
    file boundaries as it scans, sending only one integer per line to Python.
    """

    def detect_file_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = np.zeros(1, np.int64)
        for batch in batches:
            file_hashes = np.concatenate([previous_hash, batch.to_numpy()])
            previous_hash = file_hashes[-1:]
            yield pa.array(
                (file_hashes[1:] != file_hashes[:-1]) & (file_hashes[1:] != 0)
            )

    first_split_hash = F.when(
        F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")
    )
    return F.arrow_udf(detect_file_starts, "boolean").asNondeterministic()(
        first_split_hash.otherwise(0)
    )


def _build_rejected_files(
    spark: SparkSession, reason_by_uri: Mapping[str, str], file_namer: FileNamer
) -> DataFrame:
    files = create_small_dataframe(
        spark, reason_by_uri.items(), "file_uri string, reason string"
    )
    return files.select(file_namer(F.col("file_uri")).alias("file_name"), "*")


def _normalize_uri(listed_uri: str) -> str:
    """Convert a URI without a host from the three-slash form used by listings to the one-slash form used by scans."""
    return re.sub(r"^(\w+):///", r"\1:/", listed_uri)


def _build_recursive_reader(spark: SparkSession) -> DataFrameReader:
    """Build a reader that recurses into subfolders without inferring partition columns such as ``year=2023``."""
    return spark.read.option("recursiveFileLookup", True)


def _compute_checksum(records: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*SOURCE_COLUMNS, *(F.isnull(name) for name in SOURCE_COLUMNS))
    return records.agg(F.count("*"), F.sum(row_hash.cast("decimal(38, 0)")))
