"""Size guards for collect and broadcast operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_LIMIT_BYTES = 64 * 2**20

_FIELD_BYTES = 16


class TooLargeError(ValueError):
    """Raised when data that must fit in a single process, such as a model, exceeds its size limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df``, or raise ``TooLargeError`` mentioning ``description`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"more than {limit:,} {description}")
    return rows


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``df`` in bytes. Supports scalar, struct and array columns."""

    def estimate_size(value: Column, data_type: DataType) -> Column | int:
        if isinstance(data_type, StructType):
            return sum(
                estimate_size(value[field.name], field.dataType) for field in data_type
            )
        if isinstance(data_type, ArrayType):
            sizes = F.transform(
                value,
                lambda element: F.lit(estimate_size(element, data_type.elementType)),
            )
            return (
                F.coalesce(
                    F.aggregate(sizes, F.lit(0).cast("long"), lambda acc, x: acc + x),
                    F.lit(0),
                )
                + _FIELD_BYTES
            )
        if isinstance(data_type, StringType | BinaryType):
            return F.coalesce(F.octet_length(value), F.lit(0)) + _FIELD_BYTES
        return _FIELD_BYTES

    return F.lit(
        sum(estimate_size(F.col(field.name), field.dataType) for field in df.schema)
    )


def fits_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether ``df`` is small enough to broadcast. Scans ``df`` unless ``size_bytes`` is given."""
    if size_bytes is None:
        size_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is small enough; otherwise the join shuffles as usual.

    Without ``size_bytes``, ``df`` is scanned to estimate its size, so checkpoint it first if it is expensive.
    """
    return F.broadcast(df) if fits_broadcast(df, size_bytes) else df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows. Uses Arrow, so reading it needs no Python worker."""
    struct_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
