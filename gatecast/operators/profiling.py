"""Profile flight data before training: usable rows, label quality, base rates and feature drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.flights import Task
from gatecast.functions.classes import is_binary
from gatecast.functions.columns import explode_rows
from gatecast.operators.ordered import running_totals, top_n_per_group


def check_training_readiness(flights: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Count the usable and unusable rows for each task and report whether it is ``trainable``.

    Among usable rows, ``ones`` counts the positives and ``distinct_values`` holds each categorical term's cardinality.
    Flights are scanned once and grouped by the categorical terms; cardinalities are derived from that aggregate.
    """
    categorical_terms = {
        task.name: task.formula.string_terms(flights) for task in tasks
    }
    conditions = {}
    for task in tasks:
        is_complete = task.formula.is_complete()
        is_usable = task.formula.is_usable().eqNullSafe(True)
        conditions[task.name] = {
            "missing_feature_rows": ~is_complete,
            "bad_label_rows": is_complete & ~is_usable,
            "usable_rows": is_usable,
            "ones": is_usable & (F.col(task.label) == 1),
        }
    counts = flights.groupBy(
        *dict.fromkeys(term for terms in categorical_terms.values() for term in terms)
    ).agg(
        *(
            F.struct(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in checks.items()
                )
            ).alias(f"_{task}")
            for task, checks in conditions.items()
        )
    )

    def summarize_task(task: str) -> Column:
        stats = F.col(f"_{task}")
        distinct = [
            F.count_distinct(F.when(stats["usable_rows"] > 0, F.col(term)))
            for term in categorical_terms[task]
        ]
        totals = [
            F.coalesce(F.sum(stats[name]), F.lit(0)).alias(name)
            for name in conditions[task]
        ]
        return F.struct(
            F.lit(task).alias("task"),
            *totals,
            F.array(*distinct).alias("distinct_values"),
        )

    summaries = counts.agg(
        F.array(*map(summarize_task, conditions)).alias("tasks")
    ).select(F.inline("tasks"))
    has_both_labels = F.col("ones").between(1, F.col("usable_rows") - 1)
    return summaries.withColumn(
        "trainable", has_both_labels & F.forall("distinct_values", lambda n: n >= 2)
    )


def audit_delay_labels(
    flights: DataFrame, delay_columns: Mapping[Task, str]
) -> DataFrame:
    """For each task, find the rule "label is ``late_label`` iff delay >= ``cut_minutes``" with the fewest violations.

    ``delay_columns`` maps each task to its delay column, in minutes. Every distinct delay is evaluated as the
    threshold, with both polarities. Ties prefer ``late_label`` 1, then the lowest threshold.
    """
    task_rows = [
        {"task": task.name, "minutes": F.col(delay_column), "label": F.col(task.label)}
        for task, delay_column in delay_columns.items()
    ]
    has_minutes = F.col("minutes").isNotNull()
    counts = (
        flights.select(explode_rows(*task_rows))
        .filter(is_binary())
        .groupBy("task", "minutes")
        .agg(
            F.count_if(has_minutes & (F.col("label") == 1)).alias("ones"),
            F.count_if(has_minutes & (F.col("label") == 0)).alias("zeros"),
            F.count_if(~has_minutes).alias("unchecked"),
        )
    )
    cumulative_counts = running_totals(
        counts, ["task"], [F.desc("minutes")], ["ones", "zeros", "unchecked"]
    )
    checked_rows = F.col("total_ones") + F.col("total_zeros")
    mismatches_if_late_is_one = (
        F.col("running_zeros") + F.col("total_ones") - F.col("running_ones")
    )
    rules = cumulative_counts.filter(has_minutes).select(
        "task",
        checked_rows.alias("checked_rows"),
        F.col("minutes").alias("cut_minutes"),
        explode_rows(
            {"late_label": 1, "disagreeing_rows": mismatches_if_late_is_one},
            {
                "late_label": 0,
                "disagreeing_rows": checked_rows - mismatches_if_late_is_one,
            },
        ),
        F.col("total_unchecked").alias("labelled_without_minutes"),
    )
    sort_order = ["disagreeing_rows", F.desc("late_label"), "cut_minutes"]
    return top_n_per_group(rules, ["task"], sort_order, 1).drop("place")


def compute_outcome_rates(
    flights: DataFrame, tasks: Sequence[Task], features: Mapping[str, Column]
) -> DataFrame:
    """Compute ``labelled_rows``, ``ones`` and the positive ``rate`` per task, ``feature`` and non-null ``value``."""
    task_aggs = [
        F.struct(
            F.lit(task.name).alias("task"),
            F.count_if(is_binary(task.label)).alias("labelled_rows"),
            F.count_if(F.col(task.label) == 1).alias("ones"),
        )
        for task in tasks
    ]
    counts = (
        flights.select(_unpivot_features(features), *(task.label for task in tasks))
        .filter(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.array(*task_aggs).alias("tasks"))
        .select("feature", "value", F.inline("tasks"))
        .filter(F.col("labelled_rows") > 0)
    )
    rate = F.col("ones") / F.col("labelled_rows")
    return counts.select(
        "task", "feature", "value", "labelled_rows", "ones", rate.alias("rate")
    )


def find_best_splits(
    df: DataFrame, label: str, string_columns: Sequence[str], int_columns: Sequence[str]
) -> DataFrame:
    """Find the split with the highest Gini ``gain`` for each feature by exhaustive search.

    String features use one-vs-rest splits; integer features use ``<=`` splits at each observed value.
    """
    feature_values = explode_rows(
        *(
            {"feature": name, "text": F.col(name), "number": F.lit(None).cast("long")}
            for name in string_columns
        ),
        *(
            {"feature": name, "text": F.lit(None).cast("string"), "number": F.col(name)}
            for name in int_columns
        ),
    )
    is_numeric = F.col("number").isNotNull()
    counts = (
        df.filter(is_binary(label))
        .select(label, feature_values)
        .filter(is_numeric | F.col("text").isNotNull())
        .groupBy("feature", "text", "number")
        .agg(F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("ones"))
    )
    total = F.col("total_rows")
    positives = F.col("total_ones")
    left_total, left_positives = (
        F.when(is_numeric, F.col(f"running_{name}")).otherwise(F.col(name))
        for name in ("rows", "ones")
    )
    # For binary labels the gain is 2 w (1 - w) d^2, where w is the fraction of rows in the left child and d is
    # the difference between the children's positive rates. This avoids the precision loss of subtracting impurities.
    left_fraction = left_total / total
    rate_diff = left_positives / left_total - (positives - left_positives) / (
        total - left_total
    )
    candidates = (
        running_totals(counts, ["feature"], ["number", "text"], ["rows", "ones"])
        .filter(left_total < total)
        .select(
            "feature",
            total.alias("used_rows"),
            F.coalesce("text", F.col("number").cast("string")).alias("split_value"),
            (2 * left_fraction * (1 - left_fraction) * rate_diff**2).alias("gain"),
        )
    )
    return top_n_per_group(
        candidates, ["feature"], [F.desc("gain"), "split_value"], 1
    ).drop("place")


def compute_feature_drift(
    baseline_df: DataFrame, current_df: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Compute each feature's population stability index (``psi``) and unseen-value counts against ``baseline_df``.

    Each distinct value, including null, is a bucket. Counts on both sides are smoothed by 0.5 so no proportion is 0.
    """
    unpivoted_dfs = [
        df.select(_unpivot_features(features), F.lit(is_current).alias("is_coming"))
        for df, is_current in ((baseline_df, False), (current_df, True))
    ]
    buckets = (
        unpivoted_dfs[0]
        .unionByName(unpivoted_dfs[1])
        .groupBy("feature", "value")
        .agg(
            F.count_if(~F.col("is_coming")).alias("past_rows"),
            F.count_if("is_coming").alias("coming_rows"),
        )
    )
    baseline = F.col("past_rows") + 0.5
    current = F.col("coming_rows") + 0.5
    # Both distributions sum to 1, so the table sizes cancel out of the log term and one aggregation is enough.
    log_ratio = F.log(current / baseline)
    psi = F.sum(current * log_ratio) / F.sum(current) - F.sum(
        baseline * log_ratio
    ) / F.sum(baseline)
    is_new = F.col("past_rows") == 0
    return buckets.groupBy("feature").agg(
        F.count("*").alias("buckets"),
        F.count_if(is_new).alias("new_buckets"),
        F.sum(F.when(is_new, F.col("coming_rows")).otherwise(0)).alias("new_rows"),
        F.greatest(psi, F.lit(0.0)).alias("psi"),
    )


def _unpivot_features(features: Mapping[str, Column]) -> Column:
    return explode_rows(
        *(
            {"feature": name, "value": value.cast("string")}
            for name, value in features.items()
        )
    )
