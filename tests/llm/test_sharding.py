"""Tests for Feistel permutation round trips and the resulting shard assignment."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gatecast.llm import queries
from gatecast.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import make_dataframe
from tests.support import assert_same_rows, read_pandas


def assert_balanced_shards(rows, num_shards: int) -> None:
    assert sorted(row.slot * num_shards + row.shard for row in rows) == list(
        range(len(rows))
    )
    assert all(0 <= row.shard < num_shards for row in rows)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    result_pdf = permuted_df.withColumn(
        "back", permutation.backward(F.col("position"))
    ).toPandas()
    assert (
        sorted(result_pdf.position) == list(range(size))
        and (result_pdf.back == result_pdf.id).all()
    )


def test_permutation_decorrelates_adjacent_ids_in_large_table(spark):
    size = 10**12 + 1
    positions = [
        FeistelPermutation(size, seed).forward(F.col("id")).alias(f"seed_{seed}")
        for seed in (1, 2)
    ]
    result_pdf = spark.range(5000).select("id", *positions).toPandas()
    assert np.abs(result_pdf.corr() - np.eye(3)).max(axis=None) < 0.05
    assert result_pdf.seed_1.mean() == pytest.approx(size / 2, rel=0.05)


def test_sharding_is_independent_of_partitioning_with_edge_cases_and_hot_key(spark):
    rows = [
        *((doc_id, "x") for doc_id in range(300)),
        *[(7, "same")] * 200,
        *((None, str(n)) for n in range(50)),
    ]
    docs_df = make_dataframe(spark, [*rows, (8, None), (9, "x" * 10**6)])
    docs_df = docs_df.withColumns(
        {"shard": F.lit("old"), "tags": F.create_map(F.lit("a"), F.lit(1))}
    )
    sharded_df = assign_shards(docs_df, 16)
    assert_balanced_shards(sharded_df.collect(), 16)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df.drop("shard"))
    assert_same_rows(
        sharded_df, assign_shards(docs_df.repartition(5), 16, crowded_rows=10)
    )
    assert assign_shards(docs_df.limit(0), 16).count() == 0


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100), 2, key=["id"]),
        str(tmp_path / "shards"),
        rows_per_file=30,
    )
    slots = [
        pq.read_table(tmp_path / f"shards/shard=1/part={part}")["slot"].to_pylist()
        for part in (0, 1)
    ]
    assert slots == [list(range(30)), list(range(30, 50))]


def test_manifest_lists_all_documents_with_one_shuffle_and_no_python_udfs(
    spark, small_dir, capsys
):
    manifest_df = queries.shard_manifest(spark, small_dir)
    docs_pdf = read_pandas(small_dir, "documents")
    manifest_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
    assert_balanced_shards(manifest_df.collect(), 16)
    contents = zip(docs_pdf.doc_id, docs_pdf.text.str.encode("utf-8"))
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    ]
    assert_same_rows(manifest_df.drop("shard", "slot"), expected)
