"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and its position within that segment."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(np.arange(len(lengths)), lengths), np.arange(
        offsets[-1]
    ) - np.repeat(offsets[:-1], lengths)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values`` delimited by ``offsets``. Empty segments reduce to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    result = np.zeros(len(non_empty), values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1], [True]])
    )


def find_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_values`` for ``targets``. Return a mask of the targets found and their positions."""
    positions = np.searchsorted(sorted_values, targets)
    found = positions < len(sorted_values)
    found[found] = sorted_values[positions[found]] == targets[found]
    return found, positions[found]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the columns of each group of consecutive rows with the same ``key``. Groups may span batches."""
    pending: dict[str, np.ndarray] = {}
    for batch in filter(len, batches):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if pending:
            columns = {
                name: np.concatenate([pending[name], values])
                for name, values in columns.items()
            }
        offsets = find_run_offsets(columns[key])
        for start, end in pairwise(offsets[:-1]):
            yield {name: values[start:end] for name, values in columns.items()}
        pending = {name: values[offsets[-2] :] for name, values in columns.items()}
    if pending:
        yield pending
