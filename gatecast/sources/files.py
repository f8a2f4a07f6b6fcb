"""Path and file I/O utilities for any file system that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gatecast.operators.bounded import create_small_dataframe

_SUCCESS_MARKER = "_SUCCESS"
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet from literal paths, or return an empty DataFrame if none are given."""
    if not paths:
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def replace_parquet(frame: DataFrame, path: str, *folder_per: str) -> DataFrame:
    """Overwrite ``path`` with ``frame`` and return the written rows.

    ``folder_per`` lists the partition columns, which must be non-null strings. Existing partitions absent
    from ``frame`` are deleted, even if the session uses dynamic partition overwrite.
    """
    frame.write.mode("overwrite").options(**_WRITE_OPTIONS).partitionBy(
        *folder_per
    ).parquet(path)
    written = read_parquet(frame.sparkSession, frame.schema, path).select(
        *frame.columns
    )
    # Empty-string partition values are read back as null, so restore them.
    return written.fillna("", subset=list(folder_per))


def replace_partitioned_by_model(results: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with scored rows or results partitioned by ``model`` and ``task``, and return them.

    Each Spark task writes its own rows to every partition, so no shuffle is needed even with skew toward one model.
    """
    return replace_parquet(results, path, "model", "task")


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a file stream reader that processes each file once, regardless of its modification time.

    By default, Spark ignores files more than a week older than the newest, which could drop late deliveries.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders matching ``pattern``, using the session's Hadoop configuration."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def list_hidden_uris(spark: SparkSession, pattern: str) -> list[str]:
    """List the URIs at or below ``pattern`` that Spark silently skips: names starting with ``_`` or ``.``."""
    statuses = [
        status
        for status in _glob(spark, pattern)
        if status.getPath().getName().startswith(("_", "."))
    ]
    statuses = [status for status in statuses if status.isFile()]
    while _glob(spark, pattern):
        statuses += _glob(spark, f"{pattern}/[_.]*")
        pattern += "/[^_.]*"
    return [status.getPath().toUri().toString() for status in statuses]


def read_start(spark: SparkSession, uri: str, size: int) -> bytes:
    """Read the first ``size`` bytes of a file, decompressed with the same codec that Spark would use."""
    path, file_system = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    ).getCodec(path)
    with closing(
        codec.createInputStream(file_system.open(path))
        if codec
        else file_system.open(path)
    ) as stream:
        return bytes(stream.readNBytes(size))


def write_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    path, file_system = _resolve_hadoop_path(spark, location)
    file_system.create(path).close()


def list_committed_folders(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of the folders in ``parent_dir`` that contain a ``_SUCCESS`` marker."""
    markers = list_matching_paths(
        spark, f"{escape_glob(parent_dir)}/*/{_SUCCESS_MARKER}"
    )
    return sorted(marker.split("/")[-2] for marker in markers)


def _resolve_hadoop_path(spark: SparkSession, location: object) -> tuple:
    """Return a Hadoop path and its file system via the JVM, since PySpark has no API to list or open files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    path, file_system = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or ()
