"""Deterministic, hash-based random values.

Each value is a hash of a namespace, a seed and the row's key. Unlike ``rand()`` it does not depend on row
order or partitioning, so a task retried after executor loss produces identical values. Values from
different namespaces are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatecast.functions.columns import ColumnOrName

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def uniform(namespace: str, seed: int, *key: ColumnOrName) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = F.xxhash64(F.lit(f"{namespace}:{seed}"), *key)
    return F.shiftrightunsigned(bits, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def choice(
    num_options: Column | int, namespace: str, seed: int, *key: ColumnOrName
) -> Column:
    """Return a uniformly distributed integer from 0 to ``num_options - 1``."""
    return F.floor(uniform(namespace, seed, *key) * num_options).cast("int")
