"""End-to-end tests for the corpus pipeline on a corpus with injected test cases. The toxic words are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gatecast.llm import decontamination
from gatecast.llm.tables import is_held_out
from tests.llm.corpus import (
    assert_fitted_on_all,
    documents,
    generate_text,
    make_dataframe,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC = set(range(0, 400, 8))
COPIES = {401, 402}
LEAKS = {403}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(22)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 40)
    texts = [
        f"{generate_text(rng, 50)} {'zog' * (doc_id in TOXIC)} {generate_text(rng, 50)}"
        for doc_id in range(400)
    ]
    texts += [
        generate_text(rng, 100_000),
        texts[1],
        texts[1] + " more",
        f"{generate_text(rng, 90)} {benchmark_text}",
        None,
        "",
    ]
    sources = ["a", "a", "b", "c", None]
    rows = [
        (doc_id, text, None, sources[doc_id % 5], None)
        for doc_id, text in enumerate(texts)
    ]
    make_dataframe(
        spark, [*rows, rows[2], (None, "no id", "en", "b", 5)], SCHEMA
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(300)]
    make_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_dataframe(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_resumes_after_failure_and_each_stage_removes_expected_rows(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def fail_stage(*_):
        raise OSError("stopped")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], ("mixing", fail_stage)]
    )
    with pytest.raises(OSError, match="stopped"):
        corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, fail_stage) for name, _ in stages[:3]), *stages[3:]],
    )
    sharded_df = corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path))

    paths = [
        f"{corpus_dir}/documents.parquet",
        *(f"{tmp_path}/{name}" for name, _ in stages[:4]),
    ]
    stage_dfs = [spark.read.parquet(path) for path in paths]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    raw, non_toxic, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert (
        set(raw - non_toxic),
        set(non_toxic - deduplicated),
        set(deduplicated - decontaminated),
    ) == (TOXIC, COPIES | {2}, LEAKS)
    assert (
        set(decontaminated.values()) == {1}
        and set(mixed) <= set(decontaminated)
        and max(mixed.values()) == 3
    )
    assert_same_rows(sharded_df.drop("shard", "slot"), stage_dfs[-1])
    assert sharded_df.select("shard", "slot").distinct().count() == mixed.total()


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_dataframe(spark, [], SCHEMA), corpus_dir).count() == 0


def test_decontamination_stage_fits_on_all_passages_of_large_corpus(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(33)
    original_fit = decontamination.fit_latent_space
    fit_results = []
    benchmark_texts = [generate_text(rng, 40) for _ in range(30)]
    texts = [*(generate_text(rng, 3200) for _ in range(300)), *benchmark_texts]
    make_dataframe(
        spark, enumerate(benchmark_texts), "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    def spy_fit(benchmark, corpus, rank, seed):
        fit_results.append((original_fit(benchmark, corpus, rank, seed), corpus.idf))
        return fit_results[-1][0]

    monkeypatch.setattr(decontamination, "fit_latent_space", spy_fit)
    decontaminated_df = corpus_pipeline.remove_contaminated(
        spark, documents(spark, texts), str(tmp_path)
    )
    assert_same_rows(
        decontaminated_df.select("doc_id"), [(doc_id,) for doc_id in range(300)]
    )
    ((latent_space, idf),) = fit_results
    assert_fitted_on_all(latent_space, idf, benchmark_texts, texts)


def test_toxicity_stage_fits_on_all_labels_of_large_corpus(spark, tmp_path):
    # Each synthetic toxic word has exactly the three examples required to learn it, so every label must be used.
    doc_id = F.col("doc_id")
    train_ids_df = spark.range(150_000).toDF("doc_id").filter(~is_held_out())
    toxic_ids = [row.doc_id for row in train_ids_df.orderBy(doc_id).take(120)]
    toxic_rows = [
        (toxic_id, f"zog{i // 3} {('you', 'they', 'we')[i % 3]}")
        for i, toxic_id in enumerate(toxic_ids)
    ]
    non_toxic_df = train_ids_df.filter(~doc_id.isin(toxic_ids)).withColumn(
        "text", F.lit("you they we")
    )
    train_ids_df.withColumn("toxic", doc_id.isin(toxic_ids).cast("int")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = non_toxic_df.union(
        make_dataframe(spark, toxic_rows).select(*non_toxic_df.columns)
    )
    filtered_df = corpus_pipeline.remove_toxic(spark, docs_df, str(tmp_path))
    assert_same_rows(
        filtered_df.groupBy("text").count(), [("you they we", non_toxic_df.count())]
    )
