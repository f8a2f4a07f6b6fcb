"""Fit multiple logistic regression models in shared passes over the data.

MLlib fits one model at a time, in up to a hundred passes each. Cross-validation, backtests and regularisation
paths need many models over the same rows with only a few hundred weights, which suits Newton's method: one
aggregation computes the gradient and Hessian of every model, and convergence takes about ten passes.

The input contains the formula's terms, ``rows`` (the number of flights that the row represents) and ``ones``
(how many of those have label 1). A weight vector holds the intercept followed by the encoding's ``all_slots``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.classes import sigmoid, softplus
from gatecast.functions.columns import array_literal
from gatecast.operators.bounded import TooLargeError
from gatecast.operators.encoding import Encoding
from gatecast.operators.tally import COPIES_COLUMN, repartition_for_training
from gatecast.session import cached

# A pass returns at most one aggregate row per model and category combination. Models are fitted in
# batches that stay within this row limit.
MAX_SUM_ROWS = 4_000_000
MAX_PASSES = 100
# The Newton system is solved directly if its matrix has at most this many entries, otherwise iteratively.
MAX_DENSE_CELLS = 4_000_000
# Tolerance for regularised problems. They have a unique finite optimum, and full precision costs one extra pass.
FULL_PRECISION = 1e-17

# A full set of one-hot indicators is collinear with the intercept. Slight damping resolves the ambiguity in
# favour of the intercept, and keeps the system nonsingular when other terms are collinear.
_DAMPING = 1e-10
_MAX_INDICATOR_STEP = 8.0
_SOLVER_TOLERANCE = 1e-10
# Summation order causes relative errors up to this size, so a smaller objective increase does not reject a step.
_SUM_ROUNDING_TOLERANCE = 1e-11


class NotConvergedError(ArithmeticError):
    """Raised when a fit does not converge within ``MAX_PASSES`` passes."""


@dataclass(frozen=True)
class LogisticProblem:
    """Minimise the summed log loss plus ``penalty`` / 2 times the squared distance from ``prior``.

    Each field is a scalar or a per-weight array. Weights that are not ``free`` stay fixed at the prior.
    """

    penalty: np.ndarray | float = 0.0
    prior: np.ndarray | float = 0.0
    free: np.ndarray | bool = True


class FitResult(NamedTuple):
    """The fitted ``weights``, with the summed ``loss``, the ``objective`` and the Hessian diagonal (``curvature``)."""

    weights: np.ndarray
    rows: float
    loss: float
    objective: float
    curvature: np.ndarray


class _GroupStats(NamedTuple):
    """Aggregates over rows grouped by their categorical values, with groups along the first axis.

    ``indicators`` are the group's slots in the weight vector. ``slopes`` and ``bends`` are the gradient and
    Hessian of its loss with respect to the intercept and the numeric feature weights.
    """

    indicators: np.ndarray
    rows: np.ndarray
    loss: np.ndarray
    slopes: np.ndarray
    bends: np.ndarray


_StatsAggregator = Callable[[Mapping[int, np.ndarray]], dict[int, _GroupStats]]


class _WeightLayout:
    """The positions of each term's weights in the weight vector."""

    def __init__(self, encoding: Encoding):
        features = [slot.feature for slot in encoding.all_slots]
        self.width = 1 + len(features)
        self.sizes = {term: len(values) for term, values in encoding.vocabulary.items()}
        self.start = {term: 1 + features.index(term) for term in encoding.formula.terms}
        self.numbers = [
            term for term in encoding.formula.terms if term not in self.sizes
        ]
        self.number_slots = np.array([0, *(self.start[term] for term in self.numbers)])
        self.in_widest = np.zeros(self.width, dtype=bool)
        if self.sizes:
            self.in_widest[1:] = np.array(features) == max(
                self.sizes, key=self.sizes.get
            )


def to_label_counts(freq_df: DataFrame, label: str) -> DataFrame:
    """Add the total (``rows``) and positive (``ones``) counts required for fitting to a frequency table."""
    return freq_df.withColumns(
        {"rows": F.col(COPIES_COLUMN), "ones": F.col(COPIES_COLUMN) * F.col(label)}
    )


def fit_jointly(
    counts_df: DataFrame,
    encoding: Encoding,
    problems: Sequence[LogisticProblem],
    problem_indices: Column | None = None,
    tolerance: float = 1e-9,
) -> list[FitResult]:
    """Fit each problem on its rows until the expected improvement per row is within ``tolerance``.

    ``problem_indices`` is an array column listing the problems that each row belongs to. It defaults to all.
    """
    layout = _WeightLayout(encoding)
    num_combinations = math.prod(layout.sizes.values())
    if num_combinations * len(problems) > MAX_SUM_ROWS:
        num_combinations = counts_df.select(*layout.sizes).distinct().count()
    batch_size = MAX_SUM_ROWS // max(num_combinations, 1)
    if batch_size == 0:
        raise TooLargeError(
            f"{', '.join(layout.sizes)} have too many values; fit single models instead"
        )
    if problem_indices is None:
        problem_indices = array_literal(range(len(problems)), "int")

    indexed_problems = list(enumerate(problems))
    fits: dict[int, FitResult] = {}
    with cached(
        _index_categories(
            repartition_for_training(counts_df, min(batch_size, len(problems))),
            encoding,
        )
    ) as indexed_df:
        aggregate_stats = _build_spark_aggregator(
            indexed_df.withColumn("_problem", F.explode(problem_indices)), layout
        )
        for start in range(0, len(indexed_problems), batch_size):
            fits |= _minimize(
                dict(indexed_problems[start : start + batch_size]),
                aggregate_stats,
                layout,
                tolerance,
            )
    return [fits[idx] for idx, _ in indexed_problems]


def fit_locally(
    counts: pa.Table, encoding: Encoding, problem: LogisticProblem, tolerance: float
) -> FitResult:
    """Fit a single problem on an in-memory Arrow table."""
    layout = _WeightLayout(encoding)
    counts = counts.sort_by([(term, "ascending") for term in (*layout.sizes, "rows")])
    rows = counts["rows"].to_numpy()
    positives = counts["ones"].to_numpy()
    numeric_features = np.column_stack(
        [np.ones(len(counts)), *(counts[term].to_numpy() for term in layout.numbers)]
    )
    slots = [
        pc.index_in(counts[term], pa.array(values, counts[term].type)).to_numpy()
        + layout.start[term]
        for term, values in encoding.vocabulary.items()
    ]
    indicators = _stack_columns(len(counts), slots).astype(int)
    group_starts = np.flatnonzero(np.r_[True, np.diff(indicators, axis=0).any(axis=1)])

    def aggregate_stats(
        trial_weights: Mapping[int, np.ndarray],
    ) -> dict[int, _GroupStats]:
        margin = numeric_features @ trial_weights[0][
            layout.number_slots
        ] + trial_weights[0][indicators].sum(axis=1)
        negative_class_loss = np.logaddexp(0, margin)
        probability = np.exp(margin - negative_class_loss)
        gradients = (rows * probability - positives)[:, None] * numeric_features
        hessians = np.einsum(
            "r,ri,rj->rij",
            rows * probability * (1 - probability),
            numeric_features,
            numeric_features,
        )
        row_stats = (
            rows,
            rows * negative_class_loss - positives * margin,
            gradients,
            hessians,
        )
        return {
            0: _GroupStats(
                indicators[group_starts],
                *(np.add.reduceat(stat, group_starts) for stat in row_stats),
            )
        }

    return _minimize({0: problem}, aggregate_stats, layout, tolerance)[0]


def add_probability(
    df: DataFrame, encoding: Encoding, fits: Sequence[FitResult], fit_idx: Column
) -> DataFrame:
    """Add the ``probability`` predicted by the fit at ``fit_idx``. All categories must be in the encoding."""
    weighted_df = _index_categories(df, encoding).withColumn(
        "_weights", _select_vector([fit.weights for fit in fits], fit_idx)
    )
    return weighted_df.select(
        *df.columns, sigmoid(_margin(_WeightLayout(encoding))).alias("probability")
    )


def _index_categories(df: DataFrame, encoding: Encoding) -> DataFrame:
    return encoding.indexer().transform(df) if encoding.vocabulary else df


def _select_vector(vectors: Sequence[np.ndarray], idx: Column) -> Column:
    return F.element_at(
        array_literal((vector.tolist() for vector in vectors), "array<double>"), idx + 1
    )


def _indicator_slot(term: str, layout: _WeightLayout) -> Column:
    return F.col(Encoding.index_column(term)).cast("int") + layout.start[term]


def _margin(layout: _WeightLayout) -> Column:
    weights = F.col("_weights")
    categorical_contribs = [
        weights[_indicator_slot(term, layout)] for term in layout.sizes
    ]
    numeric_contribs = [
        weights[layout.start[term]] * F.col(term).cast("double")
        for term in layout.numbers
    ]
    return sum([*categorical_contribs, *numeric_contribs], weights[0])


def _build_spark_aggregator(
    indexed_df: DataFrame, layout: _WeightLayout
) -> _StatsAggregator:
    """Build the per-pass aggregation. Its expressions are built once; only the trial weights change."""
    margin = _margin(layout)
    rows = F.col("rows")
    positives = F.col("ones")
    probability = F.col("_probability")
    numeric_cols = [
        F.lit(1.0),
        *(F.col(term).cast("double") for term in layout.numbers),
    ]
    pairs = list(combinations_with_replacement(range(len(numeric_cols)), 2))
    group_keys = [
        _indicator_slot(term, layout).alias(f"slot_{term}") for term in layout.sizes
    ]
    aggregates = [
        F.sum(rows).alias("rows"),
        F.sum(rows * softplus("_margin") - positives * F.col("_margin")).alias("loss"),
        *(
            F.sum((rows * probability - positives) * x).alias(f"slope_{i}")
            for i, x in enumerate(numeric_cols)
        ),
        *(
            F.sum(
                rows
                * probability
                * (1 - probability)
                * numeric_cols[i]
                * numeric_cols[j]
            ).alias(f"bend_{i}_{j}")
            for i, j in pairs
        ),
    ]
    numeric_indices = range(len(numeric_cols))

    def aggregate_stats(
        trial_weights: Mapping[int, np.ndarray],
    ) -> dict[int, _GroupStats]:
        idx_range = range(min(trial_weights), max(trial_weights) + 1)
        weights = _select_vector(
            [trial_weights.get(idx, np.empty(0)) for idx in idx_range],
            F.col("_problem") - idx_range.start,
        )
        table = (
            indexed_df.filter(F.col("_problem").isin(*trial_weights))
            .withColumn("_weights", weights)
            .withColumn("_margin", margin)
            .withColumn("_probability", sigmoid("_margin"))
            .groupBy("_problem", *group_keys)
            .agg(*aggregates)
            .toArrow()
        )

        def to_matrix(*names: str) -> np.ndarray:
            return _stack_columns(
                len(table), [table[name].to_numpy() for name in names]
            )

        hessians = to_matrix(
            *(
                f"bend_{min(i, j)}_{max(i, j)}"
                for i in numeric_indices
                for j in numeric_indices
            )
        )
        stats = _GroupStats(
            indicators=to_matrix(*(f"slot_{term}" for term in layout.sizes)).astype(
                int
            ),
            rows=table["rows"].to_numpy(),
            loss=table["loss"].to_numpy(),
            slopes=to_matrix(*(f"slope_{i}" for i in numeric_indices)),
            bends=hessians.reshape(-1, len(numeric_indices), len(numeric_indices)),
        )
        problem_indices = table["_problem"].to_numpy()
        return {
            idx: _GroupStats(*(stat[problem_indices == idx] for stat in stats))
            for idx in trial_weights
        }

    return aggregate_stats


def _minimize(
    problems: Mapping[int, LogisticProblem],
    aggregate_stats: _StatsAggregator,
    layout: _WeightLayout,
    tolerance: float,
) -> dict[int, FitResult]:
    """Run Newton's method on all problems together, halving and retrying any step that increases the objective."""
    trial_weights = {
        idx: np.zeros(layout.width) + problem.prior for idx, problem in problems.items()
    }
    best_fits: dict[int, FitResult] = {}
    for _ in range(MAX_PASSES):
        for idx, stats in aggregate_stats(trial_weights).items():
            problem, weights = problems[idx], trial_weights.pop(idx)
            loss = float(stats.loss.sum())
            rows = float(stats.rows.sum())
            objective = (
                loss
                + float(np.sum(problem.penalty * (weights - problem.prior) ** 2)) / 2
            )
            if idx in best_fits and not objective - best_fits[
                idx
            ].objective <= _SUM_ROUNDING_TOLERANCE * abs(objective):
                trial_weights[idx] = (weights + best_fits[idx].weights) / 2
                continue
            step, expected_decrease, curvature = _newton_step(
                stats, problem, weights, layout
            )
            best_fits[idx] = FitResult(weights, rows, loss, objective, curvature)
            if expected_decrease > tolerance * max(rows, 1.0):
                trial_weights[idx] = weights + step
        if not trial_weights:
            return best_fits
    raise NotConvergedError(
        f"{len(trial_weights)} logistic models were still improving after {MAX_PASSES} passes"
    )


def _newton_step(
    sums: _GroupStats,
    problem: LogisticProblem,
    weights: np.ndarray,
    layout: _WeightLayout,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the Newton step, the expected decrease in the objective, and the diagonal of the loss Hessian."""
    num_groups, num_categorical = sums.indicators.shape
    slots = np.hstack([sums.indicators, np.tile(layout.number_slots, (num_groups, 1))])
    # Within its group an indicator is always 1, like the intercept, so it reuses the intercept's derivatives.
    stat_indices = np.r_[
        np.zeros(num_categorical, dtype=int), np.arange(len(layout.number_slots))
    ]
    hessians = sums.bends[:, stat_indices][:, :, stat_indices]

    def sum_by_slot(values: np.ndarray) -> np.ndarray:
        return np.bincount(slots.ravel(), values.ravel(), layout.width).astype(float)

    curvature = sum_by_slot(np.diagonal(hessians, axis1=1, axis2=2))
    gradient = sum_by_slot(sums.slopes[:, stat_indices]) + problem.penalty * (
        weights - problem.prior
    )
    diagonal = curvature + problem.penalty
    diagonal[1:] *= 1 + _DAMPING
    is_active = problem.free & (diagonal > 0)
    is_wide = is_active & layout.in_widest
    is_narrow = is_active & ~layout.in_widest

    def hessian_matvec(vector: np.ndarray) -> np.ndarray:
        return (
            sum_by_slot(np.einsum("gij,gj->gi", hessians, vector[slots]))
            + (diagonal - curvature) * vector
        )

    if layout.width * is_narrow.sum() <= MAX_DENSE_CELLS:
        step = _solve_by_elimination(
            slots, hessians, diagonal, gradient, is_wide, is_narrow
        )
    else:
        step = _solve_by_conjugate_gradients(
            hessian_matvec, np.where(is_active, diagonal, np.inf), gradient
        )
    largest_step = np.abs(np.delete(step, layout.number_slots)).max(
        initial=_MAX_INDICATOR_STEP
    )
    return (
        step * _MAX_INDICATOR_STEP / largest_step,
        float(-gradient @ step) / 2,
        curvature,
    )


def _solve_by_elimination(
    slots: np.ndarray,
    bends: np.ndarray,
    diagonal: np.ndarray,
    gradient: np.ndarray,
    is_wide: np.ndarray,
    is_narrow: np.ndarray,
) -> np.ndarray:
    """Solve for the Newton step by first eliminating the highest-cardinality term (``is_wide``).

    Its indicators are mutually exclusive, so its Hessian block is diagonal. Eliminating it leaves a dense system
    (the Schur complement) over only the ``is_narrow`` slots, regardless of that term's cardinality.
    """
    row_slot, column_slot = np.broadcast_arrays(slots[:, :, None], slots[:, None, :])
    mask = is_narrow[column_slot] & (row_slot != column_slot)
    off_diagonal = np.zeros((len(diagonal), is_narrow.sum()))
    np.add.at(
        off_diagonal,
        (row_slot[mask], (np.cumsum(is_narrow) - 1)[column_slot[mask]]),
        bends[mask],
    )
    multipliers = off_diagonal[is_wide] / diagonal[is_wide, None]
    schur_complement = (
        np.diag(diagonal[is_narrow])
        + off_diagonal[is_narrow]
        - off_diagonal[is_wide].T @ multipliers
    )
    scale = np.sqrt(diagonal[is_narrow])
    rhs = multipliers.T @ gradient[is_wide] - gradient[is_narrow]
    step = np.zeros(len(diagonal))
    step[is_narrow] = (
        np.linalg.solve(schur_complement / np.outer(scale, scale), rhs / scale) / scale
    )
    step[is_wide] = (
        -gradient[is_wide] / diagonal[is_wide] - multipliers @ step[is_narrow]
    )
    return step


def _solve_by_conjugate_gradients(
    hessian_matvec: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve for the Newton step without forming the Hessian. Slots with an infinite ``diagonal`` stay fixed."""
    step = np.zeros(len(gradient))
    residual = -gradient
    direction = residual / diagonal
    initial_error = error = residual @ direction
    for _ in range(len(gradient)):
        if error <= _SOLVER_TOLERANCE * initial_error:
            break
        hessian_product = hessian_matvec(direction)
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return step


def _stack_columns(rows: int, columns: Sequence[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.empty((rows, 0)), *columns])
