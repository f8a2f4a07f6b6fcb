"""Mix sources to target weights by entropy balancing (Hainmueller, "Entropy Balancing for Causal Effects").

A document's sampling rate is its expected number of copies in the mix. The rates minimise relative entropy from
sampling every document once, subject to each source's target word count. The solution is exponentially tilted,
``min(max_copies, exp(tilt * size))``, where each source's tilt minimises the convex dual of that problem. Long
documents deviate most from a rate of 1, so the targets are met by resampling few documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.columns import array_literal
from gatecast.functions.randomness import DEFAULT_SEED, choice, uniform
from gatecast.llm.arrays import iter_sorted_groups
from gatecast.llm.words import split_on_whitespace, make_text_udf
from gatecast.operators.bounded import collect_bounded, create_small_dataframe
from gatecast.operators.joins import lookup_join
from gatecast.session import checkpoint

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

MAX_SOURCES = 100_000

_TOLERANCE = 1e-7
_MAX_NEWTON_STEPS = 200
# Tilt for an excluded source: the rate underflows to 0 even for a one-word document.
_ZERO_RATE_TILT = -1000.0
# Rates are rounded in buckets of about this many documents to spread a large source across many tasks.
_DOCUMENTS_PER_BUCKET = 1_000
_PLAN_SCHEMA = "doc_id long, source_no int, size long, row_key long, repeats long, rate double, copies int"


def repeating_weights(*pattern: float) -> Weights:
    """Return weights that cycle through ``pattern`` over the sources in code point order, nulls last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute how many times to sample each row of ``docs``, which must also have a ``source`` column.

    Returns ``doc_id``, ``source``, ``size`` (word count, split on ASCII whitespace), the source's ``source_size`` and
    ``target``, ``rate``, ``copies`` (the rounded rate) and ``taken`` (words sampled). The budget, ``budget_share``
    of the total word count, is allocated by weight; unlisted sources have weight 0. Any allocation that a source
    cannot fill within ``max_copies`` is redistributed to the others.

    Null is treated as a regular source. A null or empty text has size 0 and is sampled once. Rows with the same id,
    source and text are counted separately and get the same number of copies. Empty input gives empty output.
    """
    plan = _build_sampling_plan(docs, weights, budget_share, max_copies, seed)
    exploded_plan = plan.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return exploded_plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        sampled_words,
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as ``plan_mix`` specifies."""
    overrides = (
        _build_sampling_plan(docs, weights, budget_share, max_copies, seed)
        .filter("copies != 1")
        .select("row_key", "copies")
    )
    packed = docs.select(F.struct("*").alias("row"), _row_key().alias("row_key"))
    copies = F.array_repeat("row", F.coalesce("copies", F.lit(1)))
    return lookup_join(packed, overrides, "row_key", how="left").select(
        F.inline(copies)
    )


def allocate_capped_targets(
    limits: np.ndarray, weights: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess until all ``limits`` hold."""
    is_capped = np.zeros(len(limits), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        budget_per_weight = (
            (budget - limits[is_capped].sum()) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        targets = np.where(is_capped, limits, budget_per_weight * weights)
        if not (targets > limits).any():
            return targets
        is_capped |= targets > limits


def _row_key() -> Column:
    return F.xxhash64("doc_id", F.isnull("source"), "source", "text")


def _build_sampling_plan(
    docs: DataFrame, weights: Weights, budget_share: float, max_copies: int, seed: int
) -> DataFrame:
    """Build one plan row per distinct document, including its ``row_key`` and occurrence count (``repeats``)."""
    if max_copies < 1 or budget_share < 0:
        raise ValueError("max_copies must be at least 1 and budget_share at least 0")
    spark = docs.sparkSession
    size = make_text_udf(
        lambda texts: pa.array(split_on_whitespace(texts).counts), "long"
    )(F.col("text").cast("string"))
    doc_sizes = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        size.alias("size"),
        _row_key().alias("row_key"),
    )
    doc_sizes = checkpoint(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats"))
    )
    total_words = F.sum(F.col("size") * F.col("repeats")).alias("words")
    totals = collect_bounded(
        doc_sizes.groupBy("source").agg(total_words, F.count("*").alias("docs")),
        MAX_SOURCES,
        "sources",
    )
    totals.sort(key=lambda row: (row.source is None, row.source))

    source_names = [row.source for row in totals]
    source_sizes = np.array([row.words for row in totals], float)
    weights_by_source = weights(source_names) if callable(weights) else weights
    source_weights = np.array(
        [weights_by_source.get(name, 0) for name in source_names], float
    )
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    targets = allocate_capped_targets(
        max_copies * source_sizes, source_weights, budget_share * source_sizes.sum()
    )
    rows = [
        (
            row.source,
            source_no,
            row.words,
            float(targets[source_no]),
            math.ceil(row.docs / _DOCUMENTS_PER_BUCKET),
        )
        for source_no, row in enumerate(totals)
    ]
    sources = create_small_dataframe(
        spark,
        rows,
        "name string, source_no int, source_size long, target double, lots int",
    )
    doc_sizes = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )

    histogram = checkpoint(doc_sizes.groupBy("source_no", "size").agg(total_words))
    tilts = _solve_dual(
        histogram.coalesce(spark.sparkContext.defaultParallelism),
        source_sizes,
        targets,
        max_copies,
    )
    plan = checkpoint(
        _round_rates(
            doc_sizes.withColumn("rate", _sampling_rate(tilts, max_copies)), seed
        )
    )
    return plan.join(
        F.broadcast(sources.withColumnRenamed("name", "source")), "source_no"
    )


def _sampling_rate(tilts: np.ndarray, max_copies: int) -> Column:
    exponent = array_literal(tilts.tolist(), "double")[F.col("source_no")] * F.col(
        "size"
    )
    return F.least(F.exp(exponent), F.lit(float(max_copies)))


def _solve_dual(
    histogram: DataFrame, sizes: np.ndarray, targets: np.ndarray, max_copies: int
) -> np.ndarray:
    """Solve for each source's tilt by Newton's method, aggregating the (source, size) histogram once per step.

    The dual's gradient is the expected word count minus the target. Its Hessian is diagonal because each document
    has one source. The cap makes the gradient non-smooth, so a step outside the bracket falls back to bisection.
    """
    low = np.full(len(sizes), _ZERO_RATE_TILT)
    high = np.full(len(sizes), math.log(max_copies) + 1)
    is_interior = (targets > 0) & (targets < max_copies * sizes)
    tilts = np.where(is_interior, 0.0, np.where(targets > 0, high, low))
    for _ in range(_MAX_NEWTON_STEPS):
        rate = _sampling_rate(tilts, max_copies)
        expected_words = np.zeros(len(sizes))
        hessian = np.zeros(len(sizes))
        slope = F.when(
            (rate < max_copies) | (rate == 1), rate * F.col("size")
        ).otherwise(0)
        sums = histogram.groupBy("source_no").agg(
            F.sum(rate * F.col("words")), F.sum(slope * F.col("words"))
        )
        for source_no, source_words, source_hessian in sums.collect():
            expected_words[source_no], hessian[source_no] = source_words, source_hessian
        gradient = expected_words - targets
        unconverged = is_interior & (np.abs(gradient) > _TOLERANCE * targets)
        if not unconverged.any():
            return tilts
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        newton = tilts - np.divide(
            gradient, hessian, out=np.full(len(sizes), np.inf), where=hessian > 0
        )
        tilts = np.where(
            unconverged,
            np.where((low < newton) & (newton < high), newton, (low + high) / 2),
            tilts,
        )
    raise ArithmeticError(
        f"the rates did not settle in {_MAX_NEWTON_STEPS} Newton steps"
    )


def _round_rates(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Add ``copies`` by rounding ``rate`` up or down so each bucket of a source stays near its expected word count."""
    output_cols = ["doc_id", "source_no", "size", "row_key", "repeats", "rate"]
    bucket = F.xxhash64("source_no", choice(F.col("lots"), "mix.lot", seed, "row_key"))
    bucketed = doc_rates.select(
        *output_cols,
        bucket.alias("lot"),
        uniform("mix.draw", seed, "row_key").alias("draw"),
    )
    # NumPy has no nulls, so track missing ids in a separate mask column.
    bucketed = bucketed.withColumn("no_id", F.isnull("doc_id")).fillna(0, ["doc_id"])

    def round_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_sorted_groups(batches, "lot"):
            copies = _balanced_rounding(
                rows["rate"], rows["size"] * rows["repeats"], rows["draw"]
            )
            columns = {name: rows[name] for name in output_cols} | {
                "doc_id": pa.array(rows["doc_id"], mask=rows["no_id"])
            }
            yield pa.record_batch(columns | {"copies": copies})

    largest_first = F.desc(F.col("size") * F.col("repeats"))
    sorted_buckets = bucketed.repartition("lot").sortWithinPartitions(
        "lot", largest_first, "row_key"
    )
    return sorted_buckets.mapInArrow(round_buckets, _PLAN_SCHEMA)


def _balanced_rounding(
    rates: np.ndarray, word_counts: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Round rates stochastically, largest document first, so smaller ones offset the accumulated rounding error."""
    copies = np.floor(rates).astype(np.int32)
    pending = np.flatnonzero((rates > copies) & (word_counts > 0))
    fractions = (rates - copies)[pending]
    word_counts = word_counts[pending]
    draws = draws[pending]
    expected_suffix_sums = np.cumsum((fractions * word_counts)[::-1])[::-1]
    remaining_words = word_counts.sum() - np.cumsum(word_counts)
    deficit = float(fractions @ word_counts)
    for doc_idx, fraction, size, draw, expected, remaining in zip(
        pending, fractions, word_counts, draws, expected_suffix_sums, remaining_words
    ):
        overshoot = max(size - deficit, 0)
        undershoot = max(deficit - remaining, 0)
        if overshoot < undershoot or (
            overshoot == undershoot and draw * expected < fraction * deficit
        ):
            copies[doc_idx] += 1
            deficit -= size
    return copies
