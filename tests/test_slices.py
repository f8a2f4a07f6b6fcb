"""Tests for the worst-slice search: results against brute-force counts, and shuffle behaviour."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from gatecast.operators import diagnostics
from gatecast.operators.bounded import create_small_dataframe
from gatecast.operators.diagnostics import find_worst_slices
from gatecast.plans.evaluation import error_slices
from tests.support import assert_same_rows

COLUMNS = ["airline", "airport", "weekday"]


@pytest.fixture(scope="module")
def scored(spark):
    """Synthetic rows with duplicates, nulls in every column except model, and skew (a third at one airport)."""
    rng = random.Random(5)
    airports = [None, "", *["HUB"] * 10, *(f"A{i}" for i in range(18))]
    choices = (
        ["m", ""],
        [None, "QV7", "ZK2"],
        airports,
        [None, 0, 1, 2],
        [0.0, 1.0, 2.0, None],
        [0.2, 0.9, None],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(600)]
    schema = "model string, airline string, airport string, weekday int, label double, prediction double"
    return create_small_dataframe(spark, rows + rows[:100], schema)


@pytest.mark.parametrize(
    ("columns", "max_fixed"),
    [
        (COLUMNS, 1),
        (COLUMNS, 2),
        (["airport", "weekday", "airline"], 3),
        (["weekday"], 3),
    ],
)
def test_counts_each_slice_once_and_never_slices_on_null(scored, columns, max_fixed):
    errors_by_slice = defaultdict(list)
    for row in scored.filter("label IN (0, 1)").collect():
        non_null_cols = [name for name in columns if row[name] is not None]
        for slice_cols in (
            cols
            for size in range(1, max_fixed + 1)
            for cols in combinations(non_null_cols, size)
        ):
            key = (
                row.model,
                *(row[name] if name in slice_cols else None for name in columns),
            )
            errors_by_slice[key].append(row.label != (row.prediction == 0.9))
    slices = find_worst_slices(
        scored, ["model"], columns, max_fixed, count=10_000
    ).drop("place", "excess_errors")
    assert_same_rows(
        slices,
        [
            (*key, len(is_error), sum(is_error))
            for key, is_error in errors_by_slice.items()
        ],
    )


@pytest.mark.parametrize("rows", ["false", "airline IS NULL AND weekday IS NULL"])
def test_returns_no_slices_for_empty_input_or_all_null_columns(scored, rows):
    assert (
        find_worst_slices(
            scored.filter(rows), ["model"], ["airline", "weekday"]
        ).collect()
        == []
    )


def test_origin_slices_are_aggregated_without_an_extra_shuffle(
    spark, small_dir, capsys
):
    error_slices(spark, small_dir).explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)\)", capsys.readouterr().out
    )
    (origin_shuffle_keys,) = (keys for keys in shuffle_keys if "origin_airport" in keys)
    assert not re.search("airline|destination_airport|day_of_week", origin_shuffle_keys)


def test_partition_count_scales_with_distinct_combinations(scored, capsys, monkeypatch):
    monkeypatch.setattr(diagnostics, "_COMBINATIONS_PER_TASK", 1)
    monkeypatch.setattr(diagnostics, "_TASKS_PER_CORE", 0)
    find_worst_slices(scored, ["model"], COLUMNS).explain()
    distinct_count = (
        scored.filter("label IN (0, 1)").select("model", *COLUMNS).distinct().count()
    )
    assert f", {distinct_count}), REPARTITION_BY_NUM" in capsys.readouterr().out
