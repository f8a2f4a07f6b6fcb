"""General-purpose column expression helpers."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """True where none of ``columns`` is null."""
    return reduce(
        operator.and_,
        (as_column(column).isNotNull() for column in columns),
        F.lit(True),
    )


def row_weight(weight_column: str | None) -> Column:
    """Return the number of records a row represents: ``weight_column`` if given, otherwise 1."""
    return F.lit(1).cast("long") if weight_column is None else F.col(weight_column)


def count_where(condition: Column, weight_column: str | None = None) -> Column:
    """Count the records matching ``condition``, optionally weighted. Returns 0 rather than null if none match."""
    if weight_column is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(weight_column))), F.lit(0))


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Generate one output row for each mapping of column name to expression or literal."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending its values to the JVM in a single call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def index_in_array(values: Iterable, element_type: str, column: ColumnOrName) -> Column:
    """Return the zero-based index of the column's value in ``values``, or -1 if not found."""
    return (
        F.array_position(array_literal(values, element_type), as_column(column)).cast(
            "int"
        )
        - 1
    )
