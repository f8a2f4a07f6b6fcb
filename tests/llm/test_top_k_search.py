"""Tests for MaxScore top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from gatecast.llm import queries
from gatecast.llm.top_k_search import max_score_search, quantise, search_top_k
from tests.llm.corpus import make_dataframe
from tests.support import assert_same_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_rows: list[tuple], corpus_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize("density", [0.1, 1.0])
def test_pruning_keeps_exactly_the_scores_above_the_threshold(density):
    rng = np.random.default_rng(1)
    shapes = (50, 16), (16, 300)
    weights, postings = (
        rng.integers(-9, 10, shape) * (rng.random(shape) < density) for shape in shapes
    )
    thresholds = rng.integers(-50, 400, 50)
    scores = weights @ postings
    query_indices, row_indices, actual_scores = max_score_search(
        weights, postings, thresholds
    )
    assert np.array_equal(
        [query_indices, row_indices], np.nonzero(scores > thresholds[:, None])
    )
    assert np.array_equal(actual_scores, scores[query_indices, row_indices])


def test_merged_shards_match_brute_force_with_ties_and_skew(spark):
    vectors = np.random.default_rng(2).integers(-3, 4, (6000, 6)).tolist()
    corpus_rows = [
        (i - 50, vectors[0] if i % 3 == 0 else vector)
        for i, vector in enumerate(vectors)
    ]
    query_rows = corpus_rows[::200]
    result_df = search_top_k(
        make_dataframe(spark, query_rows, SCHEMA),
        make_dataframe(spark, corpus_rows, SCHEMA),
        7,
        block_queries=10,
    )
    assert_same_rows(result_df, brute_force_top_k(query_rows, corpus_rows, 7))


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [-5]),
        (3, []),
        (4, [0, 0]),
        (5, [2**20, -(2**20), 1]),
        (6, [2**20, 0]),
    ]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [9, None])]
    df = make_dataframe(spark, [*valid_rows, valid_rows[0], *invalid_rows], SCHEMA)
    assert_same_rows(
        search_top_k(df, df, 20),
        brute_force_top_k(valid_rows, [*valid_rows, valid_rows[0]], 20),
    )
    assert (
        search_top_k(df.limit(0), df, 3).count()
        == search_top_k(df, df.limit(0), 3).count()
        == 0
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [math.nan], [1.0, -math.inf], [None], None]
    df = make_dataframe(
        spark, enumerate(vectors), "vec_id long, x array<float>"
    ).orderBy("vec_id")
    assert [row[0] for row in df.select(quantise(F.col("x"), 64)).collect()] == [
        [32, -1],
        None,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_query_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/embeddings.parquet").create("embeddings")
    expected = connection.execute(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert expected
    assert_same_rows(queries.nearest_embeddings(spark, medium_dir), expected)
