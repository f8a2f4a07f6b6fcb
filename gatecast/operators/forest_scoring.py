"""Score DataFrames with random forests stored as one row per node.

At a split, a row goes left if its numeric value is at most ``threshold`` or its string value is not ``category``.

As nested CASE expressions, a forest exceeds whole-stage code generation limits and takes seconds to compile.
It is instead evaluated on Arrow batches using the bitmask algorithm of Lucchese et al., "QuickScorer"
(SIGIR 2015): each feature value masks out unreachable leaves, and the one remaining leaf in each tree is the
leaf reached. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gatecast.functions.classes import predicted_class
from gatecast.functions.columns import all_not_null, array_literal, explode_rows
from gatecast.operators.bounded import collect_bounded

# Limit the size because a forest is serialized to every task that scores with it.
MAX_NODES = 250_000

_WORD_BITS = 32


@dataclass(frozen=True)
class SplitValues:
    """The thresholds or categories at which a forest splits one feature, in ascending order.

    They divide the feature's values into bins that every tree routes identically. A numeric value falls in the
    bin of the first threshold >= the value, and each category has its own bin. The last bin holds all other values.
    """

    is_category: bool
    values: tuple

    def classes_of(self, column: pa.Array) -> np.ndarray:
        if self.is_category:
            indices = pc.index_in(column, value_set=pa.array(self.values, column.type))
            return indices.fill_null(len(self.values)).to_numpy()
        return np.searchsorted(self.values, column.to_numpy(zero_copy_only=False))

    def class_of(self, feature: str) -> Column:
        """Return the bin index of each row's ``feature`` value."""

        @F.arrow_udf("int")
        def assign_bins(column: pa.Array) -> pa.Array:
            return pa.array(self.classes_of(column), pa.int32())

        return assign_bins(feature)

    def examples(self) -> Column:
        """Return an array with one representative value per bin."""
        if self.is_category:
            return array_literal([*self.values, self.values[-1] + "+"], "string")
        return array_literal([*self.values, math.inf], "double")

    def goes_right(self, split_value: str | float) -> np.ndarray:
        """Return a boolean mask of the bins that the split at ``split_value`` routes right."""
        bins = np.arange(len(self.values) + 1)
        split_bin = self.values.index(split_value)
        return bins == split_bin if self.is_category else bins > split_bin


@dataclass(frozen=True)
class Leaf:
    """A leaf's path from the root, its positive rate (``share``) and per-feature contributions (``credits``)."""

    tree: int
    path: tuple[int, ...]
    share: float
    credits: Mapping[str, float]


@dataclass(frozen=True)
class _LeafFinder:
    """The leaf lookup tables sent to executors. Each bitmask word covers up to 32 leaves of a single tree."""

    splits: Sequence[SplitValues]
    open_leaves: Sequence[np.ndarray]
    all_leaves: np.ndarray
    leaf_of_bit: np.ndarray

    def find(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Return the index of the reached leaf for each row and word, or -1 if the leaf is in another word."""
        words = np.tile(self.all_leaves, (len(columns[0]), 1))
        for split, leaf_masks, column in zip(self.splits, self.open_leaves, columns):
            words &= leaf_masks.take(split.classes_of(column), axis=0)
        # At most one bit per word is still set. Its position is the trailing zero count, or 32 if none is set.
        bit_positions = np.bitwise_count(words - np.uint32(1))
        return self.leaf_of_bit.take(
            bit_positions + np.arange(0, self.leaf_of_bit.size, _WORD_BITS + 1)
        )


class StoredForest:
    """The forest for one prediction task. It can score any DataFrame that contains its ``features``."""

    def __init__(self, nodes: Iterable[Row]):
        self._nodes = {(node.tree, node.node): node for node in nodes}
        roots = [
            node for (_, node_id), node in sorted(self._nodes.items()) if node_id == 0
        ]
        self.trees = len(roots)
        self.base_rate = sum(map(_positive_rate, roots)) / self.trees
        self.splits = _collect_split_values(self._nodes.values())
        self.features = tuple(self.splits)
        self.leaves: list[Leaf] = []
        self._finder = self._index_leaves(roots)

    def leaf_sums(self, leaf_values: Sequence[Sequence[float]]) -> Column:
        """Sum ``leaf_values``, one vector per entry in ``leaves``, over the leaves that each row reaches."""
        finder = self._finder
        # Pad with zeros so that index -1 (a word with no reached leaf) adds nothing to the sum.
        lookup_tables = np.pad(np.array(leaf_values, dtype=float).T, ((0, 0), (0, 1)))

        @F.arrow_udf("array<double>")
        def sum_reached_leaves(*columns: pa.Array) -> pa.Array:
            leaf_indices = finder.find(columns)
            sums = np.column_stack(
                [table.take(leaf_indices).sum(axis=1) for table in lookup_tables]
            )
            return _to_list_array(sums.ravel(), len(lookup_tables))

        return sum_reached_leaves(*self._inputs())

    def raw_score(self) -> Column:
        """Return the sum of the reached leaves' positive rates, or null if any feature is null."""
        return F.when(
            all_not_null(self.features),
            self.leaf_sums([[leaf.share] for leaf in self.leaves])[0],
        )

    def probability(self) -> Column:
        """Return the mean positive rate of the reached leaves (soft voting)."""
        return self.raw_score() / self.trees

    def reached_leaves(self) -> Column:
        """Return the indices in ``leaves`` of the leaves that each row reaches, one per tree."""
        finder, num_trees = self._finder, self.trees

        @F.arrow_udf("array<int>")
        def find_reached_leaves(*columns: pa.Array) -> pa.Array:
            leaf_indices = finder.find(columns)
            return _to_list_array(leaf_indices[leaf_indices >= 0], num_trees)

        return find_reached_leaves(*self._inputs())

    def _inputs(self) -> list[Column]:
        # A forest with no splits has no features, but the UDF needs a column to determine the batch length.
        return [F.col(name) for name in self.features] or [F.lit(0)]

    def _index_leaves(self, roots: Sequence[Row]) -> _LeafFinder:
        """Assign one bit per leaf, left to right, so that every subtree maps to a contiguous bit range."""
        bit_to_leaf: list[int] = []
        split_ranges: list[tuple[Row, slice, slice]] = []

        def visit(
            node: Row, ancestors: tuple[int, ...], contribs: dict[str, float]
        ) -> slice:
            first_bit = len(bit_to_leaf)
            path = (*ancestors, node.node)
            if node.kind == "leaf":
                bit_to_leaf.append(len(self.leaves))
                self.leaves.append(
                    Leaf(node.tree, path, _positive_rate(node), contribs)
                )
            else:
                offset = contribs.get(node.feature, 0.0) - _positive_rate(node)
                children = [
                    self._nodes[node.tree, node_id]
                    for node_id in (node.left_node, node.right_node)
                ]
                left, right = [
                    visit(
                        child,
                        path,
                        contribs | {node.feature: offset + _positive_rate(child)},
                    )
                    for child in children
                ]
                split_ranges.append((node, left, right))
            return slice(first_bit, len(bit_to_leaf))

        for root in roots:
            visit(root, (), {})
            bit_to_leaf.extend([-1] * (-len(bit_to_leaf) % _WORD_BITS))

        leaf_ids = np.array(bit_to_leaf, dtype=np.int32)
        reachable = {
            name: np.tile(leaf_ids >= 0, (len(split.values) + 1, 1))
            for name, split in self.splits.items()
        }
        for node, left, right in split_ranges:
            goes_right = self.splits[node.feature].goes_right(_get_split_value(node))
            reachable[node.feature][goes_right, left] = False
            reachable[node.feature][~goes_right, right] = False
        return _LeafFinder(
            splits=list(self.splits.values()),
            open_leaves=[_pack_bitmasks(flags) for flags in reachable.values()],
            all_leaves=_pack_bitmasks(leaf_ids >= 0),
            leaf_of_bit=np.pad(
                leaf_ids.reshape(-1, _WORD_BITS), ((0, 0), (0, 1)), constant_values=-1
            ),
        )


def load_forests(nodes_df: DataFrame) -> dict[str, StoredForest]:
    """Load one forest per task from a table of nodes."""
    nodes_by_task = defaultdict(list)
    for node in collect_bounded(nodes_df, MAX_NODES, "nodes in the stored forests"):
        nodes_by_task[node.task].append(node)
    if not nodes_by_task:
        raise ValueError("there is no stored forest to score with")
    return {task: StoredForest(nodes) for task, nodes in sorted(nodes_by_task.items())}


def load_forest(nodes_df: DataFrame, task: str) -> StoredForest:
    return load_forests(nodes_df.filter(F.col("task") == task))[task]


def score_with_forests(
    df: DataFrame, forests: Mapping[str, StoredForest], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, ``task``, ``raw_score``, ``probability`` and ``prediction`` per row and task."""
    task_scores = explode_rows(
        *(
            {"task": task, "raw_score": forest.raw_score(), "trees": forest.trees}
            for task, forest in forests.items()
        )
    )
    return (
        df.select(*keep, task_scores)
        .withColumn("probability", F.col("raw_score") / F.col("trees"))
        .withColumn(
            "prediction",
            F.when(F.col("raw_score").isNotNull(), predicted_class("probability")),
        )
        .drop("trees")
    )


def _positive_rate(node: Row) -> float:
    return node.count_1 / (node.count_0 + node.count_1)


def _get_split_value(node: Row) -> str | float:
    return node.category if node.kind == "category" else node.threshold


def _collect_split_values(nodes: Iterable[Row]) -> dict[str, SplitValues]:
    values = defaultdict(set)
    for node in nodes:
        if node.kind != "leaf":
            values[node.feature, node.kind].add(_get_split_value(node))
    return {
        feature: SplitValues(kind == "category", tuple(sorted(values[feature, kind])))
        for feature, kind in sorted(values)
    }


def _pack_bitmasks(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=-1, bitorder="little").view("<u4")


def _to_list_array(values: np.ndarray, list_size: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, list_size, dtype=np.int32), values
    )
