"""Test helpers for comparing results, and NumPy reference implementations for validating trained models."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gatecast.formula import Formula
from gatecast.sources.tables import SCHEMAS


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark configs. They are unset on exit, so use only for configs the session leaves at defaults."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes the local session has read from files, excluding shuffle reads."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        if Path(data_dir, f"{table}.parquet").exists():
            connection.from_arrow(pq.read_table(f"{data_dir}/{table}.parquet")).create(
                table
            )
    return connection.execute(sql)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.collect()))


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: DataFrame | Sequence[tuple]
) -> None:
    """Assert rows are equal as multisets, treating NaNs as equal and comparing floats to nine significant digits."""
    actual, expected = (
        collect_sorted_rows(x) if isinstance(x, DataFrame) else _sort_rows(x)
        for x in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    result = run_sql(data_dir, sql)
    assert df.columns == [column[0] for column in result.description]
    expected = result.fetchall()
    assert expected, "the comparison would be empty"
    assert_same_rows(df, expected)


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


def usable_rows(data_dir: str, formula: Formula) -> pd.DataFrame:
    flights_pdf = read_pandas(data_dir, "flights").dropna(subset=list(formula.terms))
    return flights_pdf[flights_pdf[formula.label].isin([0, 1])].reset_index(drop=True)


def build_design_matrix(
    pdf: pd.DataFrame, terms: Sequence[str], like: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Build intercept, numeric (divided by 1000) and one-hot encoded columns, keyed by ``(feature, category)``."""
    columns = {("intercept", ""): np.ones(len(pdf))}
    for term in terms:
        if pdf[term].dtype == object:
            columns |= {
                (term, value): (pdf[term] == value).to_numpy(float)
                for value in pdf[term].unique()
            }
        else:
            columns[term, ""] = pdf[term].to_numpy(float) / 1000
    matrix = pd.DataFrame(columns)
    return (
        matrix if like is None else matrix.reindex(columns=like.columns, fill_value=0.0)
    )


def compute_log_losses(margins, labels) -> np.ndarray:
    margins = np.asarray(margins, dtype=float)
    return np.logaddexp(0, margins) - np.asarray(labels, dtype=float) * margins


def sigmoid(margins) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.asarray(margins, dtype=float)))


def fit_reference_logistic(matrix, labels, penalty=0.0, row_weights=1.0) -> np.ndarray:
    """Return the weights that minimize weighted log loss plus a ridge penalty on a dense matrix of all rows."""
    x = np.asarray(matrix, dtype=float)
    y = np.asarray(labels, dtype=float)
    ridge = np.zeros(x.shape[1]) + penalty + 1e-9

    def objective(w: np.ndarray) -> float:
        return np.sum(row_weights * compute_log_losses(x @ w, y)) + ridge @ w**2 / 2

    weights = np.zeros(x.shape[1])
    while True:
        p = sigmoid(x @ weights)
        gradient = x.T @ (row_weights * (p - y)) + ridge * weights
        step = np.linalg.solve(
            (x.T * (row_weights * p * (1 - p))) @ x + np.diag(ridge), gradient
        )
        if gradient @ step < 1e-10:
            return weights - step
        while objective(weights - step) > objective(weights) + 1e-9:
            step /= 2
        weights -= step


def compute_pairwise_auc(scores, labels) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def compute_node_masks(
    nodes: pd.DataFrame, pdf: pd.DataFrame
) -> dict[tuple[int, int], np.ndarray]:
    """Return a boolean mask of the rows that reach each ``(tree, node)`` of a forest in ``stored_trees`` format."""
    nodes_by_key = {(node.tree, node.node): node for node in nodes.itertuples()}
    columns = {name: pdf[name].to_numpy() for name in nodes.feature.unique() if name}
    masks = {}
    stack = [((tree, 0), np.ones(len(pdf), bool)) for tree in nodes.tree.unique()]
    while stack:
        key, masks[key] = stack.pop()
        node = nodes_by_key[key]
        if node.kind != "leaf":
            values = columns[node.feature]
            left_mask = (
                values <= node.threshold
                if node.kind == "number"
                else values != node.category
            )
            stack.append(((node.tree, node.left_node), masks[key] & left_mask))
            stack.append(((node.tree, node.right_node), masks[key] & ~left_mask))
    return masks


def predict_reference_forest(nodes: pd.DataFrame, pdf: pd.DataFrame) -> np.ndarray:
    """Return each row's positive-class probability, averaged over the leaves it reaches."""
    masks = compute_node_masks(nodes, pdf)
    leaves = nodes[nodes.kind == "leaf"].itertuples()
    total = sum(
        masks[leaf.tree, leaf.node] * leaf.count_1 / (leaf.count_0 + leaf.count_1)
        for leaf in leaves
    )
    return total / nodes.tree.nunique()


def is_within_five_sigma(count: int, total: int, probability: float) -> bool:
    return abs(count - probability * total) <= 5 * math.sqrt(
        total * probability * (1 - probability)
    )


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
