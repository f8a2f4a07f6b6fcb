"""Error analysis of logged forecasts: by segment, by slice, by cause, over time and between models.

``by`` names one or more non-null grouping columns that identify a model.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecast.flights import ARRIVAL_DELAY, DELAY_CAUSES
from gatecast.functions.classes import (
    is_binary,
    is_correct_prediction,
    percent,
    predicted_class,
)
from gatecast.functions.columns import array_literal
from gatecast.functions.randomness import DEFAULT_SEED, choice
from gatecast.operators.bounded import broadcast_if_small
from gatecast.operators.confusion import (
    CONFUSION_CELLS,
    accuracy_pct,
    cell_counts,
    cell_total,
)
from gatecast.operators.joins import join_flights
from gatecast.operators.ordered import top_n_per_group
from gatecast.session import repartition_across_cores, checkpoint

_COMBINATIONS_PER_TASK = 50_000
# With skewed group sizes, each core needs more than one task to balance the load.
_TASKS_PER_CORE = 2


def segment_accuracy(
    scored: DataFrame, by: Sequence[str], dimensions: Mapping[str, Column]
) -> DataFrame:
    """Compute errors and accuracy per ``dimension`` and ``segment``. Each dimension is a string expression.

    Rows are aggregated by all dimensions at once, so only the aggregated counts are unpivoted.
    """
    base_counts_df = (
        scored.filter(is_binary())
        .groupBy(*by, *(segment.alias(name) for name, segment in dimensions.items()))
        .agg(*cell_counts(positive_label=1))
    )
    segments_df = (
        base_counts_df.unpivot(
            [*by, *CONFUSION_CELLS], list(dimensions), "dimension", "segment"
        )
        .filter(F.col("segment").isNotNull())
        .groupBy(*by, "dimension", "segment")
        .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
    )
    return segments_df.select(
        *by,
        "dimension",
        "segment",
        cell_total().alias("judged_rows"),
        F.col("fn").alias("missed"),
        F.col("fp").alias("false_alarms"),
        accuracy_pct(),
    )


def find_worst_slices(
    scored: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    max_depth: int = 3,
    count: int = 20,
    spread_by: str | None = None,
) -> DataFrame:
    """Return each model's top ``count`` slices by errors in excess of those expected from its overall error rate.

    A slice fixes up to ``max_depth`` of ``columns`` to non-null values; the others are null in the result.
    The search is exhaustive and rolls up counts from the finest grain. The work is partitioned by ``spread_by``,
    one of ``columns`` (by default the first); the higher its cardinality, the less data is shuffled.
    """
    base_counts_df = checkpoint(
        scored.filter(is_binary())
        .groupBy(*by, *columns)
        .agg(
            F.count("*").alias("judged_rows"),
            F.count_if(~is_correct_prediction()).alias("errors"),
        )
    )
    rows = F.sum("judged_rows")
    errors = F.sum("errors")
    totals_df = checkpoint(
        base_counts_df.groupBy(*by).agg(
            rows.alias("all_rows"), errors.alias("all_errors")
        )
    )
    joined_df = base_counts_df.join(broadcast_if_small(totals_df), list(by))
    # The combinations are about to be exploded; adaptive execution would coalesce them into too few partitions.
    num_cores = scored.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(base_counts_df.count() / _COMBINATIONS_PER_TASK),
        _TASKS_PER_CORE * num_cores,
    )
    slices = _count_by_slice(
        joined_df,
        totals_df.columns,
        columns,
        max_depth,
        spread_by or columns[0],
        num_partitions,
    )
    # Rank by excess errors times total rows, an integer, so that floating-point error cannot break exact ties.
    scaled_excess = F.expr(
        "CAST(errors AS DECIMAL(18, 0)) * all_rows - CAST(judged_rows AS DECIMAL(18, 0)) * all_errors"
    )
    excess_df = slices.withColumn("scaled_excess", scaled_excess)
    excess_errors = (F.col("scaled_excess").cast("double") / F.col("all_rows")).alias(
        "excess_errors"
    )
    worst_slices_df = top_n_per_group(
        excess_df, by, [F.desc("scaled_excess"), *columns], count
    )
    return worst_slices_df.select(
        *by, "place", *columns, "judged_rows", "errors", excess_errors
    )


def summarize_missed_delay_causes(
    forecasts: DataFrame, flights: DataFrame
) -> DataFrame:
    """Summarize late arrivals, false negatives (``missed``) and missed delay minutes per model and main ``cause``."""
    max_delay = F.greatest(*DELAY_CAUSES)
    cause_exprs = (
        F.when((F.col(cause) == max_delay) & (max_delay > 0), cause)
        for cause in DELAY_CAUSES
    )
    causes_df = flights.select(
        "flight_id",
        "arrival_delay",
        F.coalesce(*cause_exprs, F.lit("unknown")).alias("cause"),
    )
    late_arrivals_df = forecasts.filter(
        (F.col("task") == ARRIVAL_DELAY.name) & (F.col("label") == 1)
    )
    is_false_negative = predicted_class() == 0
    return (
        join_flights(late_arrivals_df, causes_df)
        .groupBy("model", "cause")
        .agg(
            F.count("*").alias("late_rows"),
            F.count_if(is_false_negative).alias("missed"),
            F.coalesce(
                F.sum(F.when(is_false_negative, F.col("arrival_delay"))), F.lit(0)
            ).alias("missed_minutes"),
        )
    )


def pair_latest_forecasts(
    forecasts: DataFrame, first: str = "forest", second: str = "logistic"
) -> DataFrame:
    """Return each flight's ``task``, ``label`` and latest predictions from two models, in columns named after them.

    A flight is paired if both latest forecasts exist and have the same label, 0 or 1. A single aggregation finds
    both, which avoids a join and reduces frequently scored flights before the shuffle.
    """
    forecast_struct = F.struct("scored_at", "forecast_id", "label", "prediction")
    latest_df = (
        forecasts.filter(F.col("flight_id").isNotNull())
        .groupBy("flight_id", "task")
        .agg(
            *(
                F.max(F.when(F.col("model") == model, forecast_struct)).alias(model)
                for model in (first, second)
            )
        )
    )
    label = F.col(first)["label"]
    return latest_df.filter(
        is_binary(label) & (label == F.col(second)["label"])
    ).select(
        "task",
        label.alias("label"),
        *(F.col(model)["prediction"].alias(model) for model in (first, second)),
    )


def compute_mcnemar_test(
    forecasts: DataFrame, first: str = "forest", second: str = "logistic"
) -> DataFrame:
    """Compute the contingency table of paired model outcomes and McNemar's ``chi_square`` statistic per task."""
    first_correct = is_correct_prediction(score=first)
    second_correct = is_correct_prediction(score=second)
    only_first = F.count_if(first_correct & ~second_correct)
    only_second = F.count_if(~first_correct & second_correct)
    return (
        pair_latest_forecasts(forecasts, first, second)
        .groupBy("task")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(first_correct & second_correct).alias("both_right"),
            only_first.alias(f"only_{first}"),
            only_second.alias(f"only_{second}"),
            F.count_if(~first_correct & ~second_correct).alias("both_wrong"),
            F.try_divide(
                (only_first - only_second) ** 2, only_first + only_second
            ).alias("chi_square"),
        )
    )


def score_date() -> Column:
    return F.col("scored_at").cast("date").alias("score_date")


def rolling_accuracy(
    scored: DataFrame, by: Sequence[str], window_days: int = 28
) -> DataFrame:
    """Compute accuracy and the majority-class baseline over a trailing calendar-day window per ``score_date``."""
    window = (
        Window.partitionBy(*by)
        .orderBy(F.unix_date("score_date"))
        .rangeBetween(1 - window_days, 0)
    )
    total, correct, positives = (
        F.sum(name).over(window) for name in ("day_rows", "day_right", "day_ones")
    )
    return _count_by_day(scored, by).select(
        *by,
        "score_date",
        "day_rows",
        total.alias("window_rows"),
        percent(correct, total).alias("window_accuracy_pct"),
        percent(F.greatest(positives, total - positives), total).alias(
            "window_majority_pct"
        ),
    )


def bootstrap_accuracy_interval(
    scored: DataFrame,
    by: Sequence[str],
    resamples: int = 2000,
    level: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute accuracy with a bootstrap confidence interval from ``low_pct`` to ``high_pct``.

    Weather makes errors correlated within a day, so this resamples days rather than rows (a cluster bootstrap).
    Resampling needs only the daily counts, so its cost is independent of the number of forecasts.
    """
    window = Window.partitionBy(*by)
    daily_df = checkpoint(
        _count_by_day(scored, by).select(
            "*",
            (F.row_number().over(window.orderBy("score_date")) - 1).alias("day"),
            F.count("*").over(window).alias("days"),
            percent(
                F.sum("day_right").over(window), F.sum("day_rows").over(window)
            ).alias("accuracy_pct"),
        )
    )
    group_columns = [*by, "days", "accuracy_pct"]
    # Sample with replacement: in every resample, replace each day with a randomly drawn one.
    grid = repartition_across_cores(daily_df).withColumn(
        "resample", F.explode(F.sequence(F.lit(1), F.lit(resamples)))
    )
    sampled_day = choice(F.col("days"), "bootstrap", seed, "resample", "day")
    samples_df = grid.select(*group_columns, "resample", sampled_day.alias("day"))
    resampled_df = (
        samples_df.join(
            broadcast_if_small(daily_df.select(*by, "day", "day_rows", "day_right")),
            [*by, "day"],
        )
        .groupBy(*group_columns, "resample")
        .agg(percent(F.sum("day_right"), F.sum("day_rows")).alias("resampled_pct"))
    )
    tail = (1 - level) / 2
    bounds = F.percentile_approx(
        "resampled_pct", [tail, 1 - tail], accuracy=10 * resamples
    )
    return resampled_df.groupBy(*group_columns).agg(
        bounds[0].alias("low_pct"), bounds[1].alias("high_pct")
    )


def _count_by_slice(
    counts_df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    max_depth: int,
    spread_by: str,
    num_partitions: int,
) -> DataFrame:
    """Roll up ``judged_rows`` and ``errors`` from the distinct combinations of ``columns`` to every slice.

    Combinations are repartitioned by ``spread_by``, and slices that fix it are aggregated within each partition.
    A hot key contributes one row per combination, regardless of its forecast count. The remaining slices are
    computed from the much smaller set of combinations of the other columns.
    """
    other_columns = [name for name in columns if name != spread_by]
    sum_exprs = [F.sum(name).alias(name) for name in ("judged_rows", "errors")]

    def roll_up(df: DataFrame, keys: Sequence[str], subset_sizes: range) -> DataFrame:
        # Grouping sets would discard the existing partitioning and trigger another shuffle.
        column_subsets = [
            subset
            for size in subset_sizes
            for subset in combinations(other_columns, size)
        ]
        all_fixed_not_null = F.size("_fixed") == sum(
            F.col(name).isNotNull().cast("int") for name in other_columns
        )
        return (
            df.withColumn(
                "_fixed", F.explode(array_literal(column_subsets, "array<string>"))
            )
            .withColumns(
                {
                    name: F.when(F.array_contains("_fixed", name), F.col(name))
                    for name in other_columns
                }
            )
            .filter(all_fixed_not_null)
            .groupBy(*keys, *other_columns)
            .agg(*sum_exprs)
        )

    partitioned_df = counts_df.filter(F.col(spread_by).isNotNull()).repartition(
        num_partitions, *by, spread_by
    )
    partition_slices_df = roll_up(partitioned_df, [*by, spread_by], range(max_depth))
    other_slices_df = roll_up(
        counts_df.groupBy(*by, *other_columns).agg(*sum_exprs),
        by,
        range(1, max_depth + 1),
    )
    return partition_slices_df.unionByName(other_slices_df, allowMissingColumns=True)


def _count_by_day(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate to one row per model and day, so downstream window sizes are bounded by the number of days."""
    return (
        scored.filter(is_binary())
        .groupBy(*by, score_date())
        .agg(
            F.count("*").alias("day_rows"),
            F.count_if(is_correct_prediction()).alias("day_right"),
            F.count_if(F.col("label") == 1).alias("day_ones"),
        )
    )
