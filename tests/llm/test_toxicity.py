"""Tests for k-NN search against a dense matrix, and for scores on held-out labels. The toxic words are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatecast.llm import nearest_examples, queries
from gatecast.llm.block_max import BlockMaxIndex
from gatecast.llm.toxicity import fit_toxicity_model
from gatecast.operators import bounded
from tests.llm.corpus import collect_by_id, documents, generate_text, make_dataframe
from tests.support import assert_same_rows, compute_pairwise_auc, read_pandas

TOXIC_WORDS = ["zog", "yuk", "wub", "xan"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate 600 texts, with toxic words in every fifth one."""
    rng = random.Random(14)
    toxic_words_per_doc = (
        rng.choices(TOXIC_WORDS, k=rng.randint(1, 5)) if doc_id % 5 == 0 else []
        for doc_id in range(600)
    )
    return [
        " ".join([generate_text(rng, 40), *words, generate_text(rng, 40)])
        for words in toxic_words_per_doc
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    edge_case_labels = [(0, 0), (0, 1), (None, 1), (500, None), (505, 2), (9999, 1)]
    return fit_toxicity_model(
        documents(spark, texts),
        make_dataframe(spark, labels + edge_case_labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize("count", [1, 10, 5000])
def test_block_max_index_matches_dense_matrix_product(count):
    rng = np.random.default_rng(15)
    matrix = rng.integers(1, 5, (3000, 40)) * (
        rng.random((3000, 40)) < 0.5 / np.arange(1, 41)
    )
    rows, terms = np.nonzero(matrix)
    index = BlockMaxIndex.build(rows, terms, matrix[rows, terms].astype(float), 40)
    for query in matrix[:100]:
        products = matrix @ query
        expected_ids = np.argsort(-products, kind="stable")[
            : min(count, np.count_nonzero(products))
        ]
        actual_ids, scores = index.nearest(
            np.flatnonzero(query), query[query > 0], count
        )
        assert (
            actual_ids.tolist() == expected_ids.tolist()
            and scores.tolist() == products[expected_ids].tolist()
        )


def test_evidence_has_exact_cosine_similarities_of_nearest_labelled_texts(
    spark, texts, model
):
    counts = np.array(
        [[text.split().count(word) for word in TOXIC_WORDS] for text in texts]
    )
    vectors = (
        (counts > 0)
        * (1 + np.log(counts.clip(1)))
        * (np.log(601 / (1 + (counts > 0).sum(axis=0))) + 1)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    assert len(model.terms) == len(TOXIC_WORDS)
    for doc_id, row in collect_by_id(model.score(documents(spark, texts))).items():
        cosines = vectors[:500] @ vectors[doc_id]
        evidence_cosines = [example.cosine for example in row.evidence]
        assert evidence_cosines == pytest.approx(
            sorted(cosines[cosines > 0], reverse=True)[:15]
        )
        assert evidence_cosines == pytest.approx(
            [cosines[example.example_id] for example in row.evidence]
        )
        assert (row.score >= 0.5) == (doc_id % 5 == 0)


@pytest.mark.parametrize("broadcast_bytes", [bounded.BROADCAST_LIMIT_BYTES, -1])
def test_partitioned_index_matches_single_index_evidence_and_scores(
    spark, texts, monkeypatch, broadcast_bytes
):
    docs_df = make_dataframe(
        spark, [*enumerate(texts), (None, "ZOG!"), (600, None), (5, texts[5])]
    )
    labels_df = make_dataframe(
        spark,
        [(doc_id, int(doc_id % 5 == 0 and doc_id % 35 > 0)) for doc_id in range(500)],
        LABEL_SCHEMA,
    )
    single_index_model = fit_toxicity_model(docs_df, labels_df)
    monkeypatch.setattr(nearest_examples, "_POSTINGS_PER_PART", 60)
    monkeypatch.setattr(nearest_examples, "_QUERIES_PER_BLOCK", 30)
    monkeypatch.setattr(bounded, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    partitioned_model = fit_toxicity_model(docs_df, labels_df)
    assert partitioned_model.examples.parts > 2

    actual_df, expected_df = (
        fitted.score(docs_df).withColumn("evidence", F.to_json("evidence"))
        for fitted in (partitioned_model, single_index_model)
    )
    assert_same_rows(actual_df, expected_df)
    assert_same_rows(
        partitioned_model.drop_toxic(docs_df), single_index_model.drop_toxic(docs_df)
    )
    assert partitioned_model.drop_toxic(documents(spark, ["kind words"])).count() == 1


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(16), 200_000)
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (None, "kind words"),
        (3, long_text),
        (3, long_text),
    ]
    docs_df = make_dataframe(
        spark, [*non_toxic_rows, (None, "ZOG!"), (3, long_text + " yuk")]
    )
    assert_same_rows(model.drop_toxic(docs_df), make_dataframe(spark, non_toxic_rows))
    assert all(0 < row.score < 1 for row in model.score(docs_df).collect())
    assert model.score(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), ([(1, "zog"), (2, None)], [(1, 0), (2, 0)])]
)
def test_model_without_toxic_examples_drops_no_rows(spark, rows, labels):
    baseline_model = fit_toxicity_model(
        make_dataframe(spark, rows), make_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert baseline_model.drop_toxic(documents(spark, ["zog", None])).count() == 2


def test_scores_are_accurate_and_calibrated_on_held_out_documents(spark, large_dir):
    scores_pdf = queries.toxicity_scores(spark, large_dir).toPandas()
    evidence_ids = {
        int(example.split(":")[0])
        for evidence in scores_pdf.evidence
        for example in evidence.split(",")
        if example
    }
    assert evidence_ids and evidence_ids.isdisjoint(
        scores_pdf.doc_id[scores_pdf.held_out]
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_pandas(large_dir, "labels")
    )
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.97
    assert compute_pairwise_auc(held_out_pdf.score, held_out_pdf.toxic) > 0.95
    assert ((held_out_pdf.score - held_out_pdf.toxic) ** 2).mean() < 0.025
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.toxic.mean(), abs=0.02
    )
