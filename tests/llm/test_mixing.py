"""Tests for source mixing: target allocation, exponentially tilted sampling rates and rounding to copy counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from gatecast.llm import queries
from gatecast.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    plan_mix,
    repeating_weights,
)
from tests.llm.corpus import make_dataframe
from tests.support import assert_same_rows, read_pandas

SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    targets = allocate_capped_targets(
        np.array([10.0, 55, 500, 0]), np.array([5.0, 2, 1, 5]), 100
    )
    assert targets.tolist() == pytest.approx([10, 55, 35, 0])


def test_rates_are_exponentially_tilted_and_copy_counts_meet_targets(spark):
    rng = random.Random(17)
    sources = (
        ["hot"] * 3000 + ["b"] * 600 + ["c"] * 600 + ["small"] * 20 + ["unlisted"] * 50
    )
    docs = make_dataframe(
        spark,
        [
            (doc_id, "w " * rng.randint(1, 200), source)
            for doc_id, source in enumerate(sources)
        ],
        SCHEMA,
    )
    weights = {"hot": 4, "b": 3.9, "c": 2, "small": 1}
    plan = plan_mix(docs, weights)
    assert_same_rows(plan, plan_mix(docs.repartition(7), weights))
    rows = plan.toPandas()
    assert rows.groupby("source").target.first().sum() == pytest.approx(
        rows["size"].sum()
    )
    assert ((rows.copies - rows.rate).abs() < 1).all() and (
        rows.taken == rows.copies * rows["size"]
    ).all()
    assert set(rows[rows.source == "small"].copies) == {3} and set(
        rows[rows.source == "unlisted"].copies
    ) == {0}
    for source in ("hot", "b", "c"):
        source_rows = rows[rows.source == source]
        smallest = source_rows.loc[source_rows["size"].idxmin()]
        assert list(source_rows.rate) == pytest.approx(
            list(
                np.minimum(smallest.rate ** (source_rows["size"] / smallest["size"]), 3)
            )
        )
        assert source_rows.rate @ source_rows["size"] == pytest.approx(smallest.target)
        assert source_rows.taken.sum() == pytest.approx(smallest.target, rel=1e-3)
        assert source_rows.copies.sum() == pytest.approx(
            source_rows.rate.sum(), rel=0.03
        )


def test_edge_case_rows_are_replicated_as_planned(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "only empty"),
        (None, "x\xa0y z", None),
        (3, "x " * 300_000, "é"),
        (4, "x", ""),
    ]
    docs = make_dataframe(spark, [*rows, *[(5, "x y", "a")] * 3], SCHEMA)
    weights = repeating_weights(5, 2, 1)
    plan = plan_mix(docs, weights).select("doc_id", "size", "source_size", "copies")
    assert_same_rows(
        plan,
        [
            (1, 0, 6, 1),
            (2, 0, 0, 1),
            (None, 2, 2, 3),
            (3, 300_000, 300_000, 1),
            (4, 1, 1, 3),
            *[(5, 2, 6, 3)] * 3,
        ],
    )
    mixed_df = mix_sources(docs, weights)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 1,
        2: 1,
        None: 3,
        3: 1,
        4: 3,
        5: 9,
    }
    assert mix_sources(docs.limit(0), weights).count() == 0


def test_source_mix_assigns_weights_round_robin(spark, medium_dir):
    docs = read_pandas(medium_dir, "documents")
    rows = queries.source_mix(spark, medium_dir).toPandas()
    sizes = docs.text.str.count(r"[^\x20\x09-\x0D]+")
    assert dict(zip(rows.doc_id, rows["size"])) == dict(zip(docs.doc_id, sizes))
    totals = sizes.groupby(docs.source).sum().to_numpy(float)
    targets = allocate_capped_targets(
        3 * totals, np.resize([5.0, 2, 1], len(totals)), totals.sum()
    )
    assert list(rows.groupby("source").target.first()) == pytest.approx(targets)
    assert list(rows.groupby("source").taken.sum()) == pytest.approx(targets, rel=0.01)
    assert (rows.taken <= 3 * rows["size"]).all()
