"""Read the first bytes of many files without scanning them in full."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.operators.bounded import create_small_dataframe
from gatecast.session import checkpoint, run_in_parallel
from gatecast.sources.files import read_start

_FILES_PER_TASK = 200
# Arrow cannot decompress the Hadoop variants of these formats.
_HADOOP_CODECS = (".deflate", ".lz4", ".snappy")


def read_file_heads(spark: SparkSession, uris: Sequence[str], size: int) -> DataFrame:
    """Return each ``file_uri`` with its ``head``: the first ``size`` bytes, after any decompression.

    Executors read the files with Arrow. Files that Arrow cannot open, e.g. due to a missing connector or
    credentials, are read on the driver using the session's Hadoop configuration.
    """

    def read_heads(uri_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_try_read_head(uri, size) for uri in uri_batch.to_pylist()], pa.binary()
        )

    files = create_small_dataframe(spark, zip(uris), "file_uri string").repartition(
        math.ceil(len(uris) / _FILES_PER_TASK) or 1
    )
    heads = checkpoint(
        files.withColumn("head", F.arrow_udf(read_heads, "binary")("file_uri"))
    )
    fallback_uris = [row.file_uri for row in heads.filter("head IS NULL").collect()]
    fallback_heads = run_in_parallel(
        spark,
        [partial(read_start, spark, uri, size) for uri in fallback_uris],
        at_once=32,
    )
    return heads.dropna().union(
        create_small_dataframe(spark, zip(fallback_uris, fallback_heads), heads.schema)
    )


def _try_read_head(uri: str, size: int) -> bytes | None:
    if uri.endswith(_HADOOP_CODECS):
        return None
    try:
        file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        with file_system.open_input_stream(path) as stream:
            return stream.read(size)
    except (OSError, pa.ArrowException):
        return None
