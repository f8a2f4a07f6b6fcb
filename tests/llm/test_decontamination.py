"""Tests for benchmark leak detection, using injected leaks and a brute-force reference search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatecast.llm import queries
from gatecast.llm.decontamination import (
    LeakSearchConfig,
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
)
from gatecast.llm.latent_space import TERMS, Passages, fit_latent_space, profile_corpus
from tests.llm.corpus import (
    assert_fitted_on_all,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    make_dataframe,
)
from tests.support import assert_same_rows, read_pandas

ITEM_SCHEMA = "item_id long, text string"


@given(
    st.lists(st.integers(0, 3), max_size=30), st.lists(st.integers(0, 3), max_size=30)
)
@settings(deadline=None, database=None)
def test_lcs_length_matches_dynamic_programming(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lengths[i + 1, j + 1] = max(
                lengths[i, j] + (a == b), lengths[i, j + 1], lengths[i + 1, j]
            )
    assert common_subsequence_length(left, right) == lengths[-1, -1]


def test_randomised_svd_approximates_exact_svd(spark):
    rng = random.Random(10)
    target_texts, corpus_texts = (
        [generate_text(rng, 32) for _ in range(count)] for count in (100, 200)
    )
    corpus = profile_corpus(documents(spark, corpus_texts))
    terms = Passages.cut(pa.array(target_texts + corpus_texts)).terms
    space = fit_latent_space(terms[:100], corpus, rank=20, seed=1)

    vocabulary = np.setdiff1d(terms[:100], [TERMS])
    counts = (terms[:, :, None] == vocabulary).sum(axis=1)
    idf = np.log(202 / (1 + (counts[100:] > 0).sum(axis=0)))
    assert corpus.idf[vocabulary] == pytest.approx(idf)
    matrix = (
        counts
        * idf
        / np.linalg.norm(counts * idf, axis=1)[:, None]
        / np.sqrt([[100]] * 100 + [[200]] * 200)
    )
    basis = space.vectors[:-1] / idf[:, None]
    basis /= np.linalg.norm(basis, axis=0)
    assert basis.T @ basis == pytest.approx(np.eye(20), abs=1e-5)
    assert ((matrix @ basis) ** 2).sum() > 0.9 * (
        np.linalg.svd(matrix).S[:20] ** 2
    ).sum()


def assert_space_covers(
    spark, target_texts: list[str], corpus_texts: list[str]
) -> None:
    corpus = profile_corpus(documents(spark, corpus_texts))
    space = fit_latent_space(
        Passages.cut(pa.array(target_texts)).terms, corpus, rank=20, seed=1
    )
    assert_fitted_on_all(space, corpus.idf, target_texts, corpus_texts)


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark):
    rng = random.Random(30)
    target_texts = [generate_text(rng, 32) for _ in range(50)]
    corpus_texts = [generate_text(rng, 3200) for _ in range(300)]
    assert_space_covers(spark, target_texts, [*corpus_texts, "", "unrelated words"])


def test_latent_space_includes_rare_word_pairs_in_large_vocabulary(spark):
    rng = random.Random(31)
    words = [f"w{index}" for index in range(8000)]
    corpus_texts = [" ".join(rng.choices(words, k=3200)) for _ in range(120)]
    assert_space_covers(spark, [" ".join(words)], corpus_texts)


def test_cosine_similarity_is_independent_of_doc_ids_in_large_corpus(spark):
    rng = random.Random(32)
    items = [generate_text(rng, 40) for _ in range(30)]
    docs = documents(
        spark, [f"{generate_text(rng, 3200)} {item}" for item in items * 10]
    )
    original_leaks, shifted_id_leaks = (
        find_leaks(df, make_dataframe(spark, enumerate(items), ITEM_SCHEMA)).select(
            F.inline("leaks")
        )
        for df in (docs, docs.withColumn("doc_id", F.col("doc_id") + 1000))
    )
    assert original_leaks.count() >= 300
    assert_same_rows(original_leaks, shifted_id_leaks)


@pytest.mark.parametrize(
    "part_bytes", [2**20, 50_000], ids=["one part", "several parts"]
)
def test_flags_copies_and_paraphrases_but_not_clean_documents(spark, part_bytes):
    rng = random.Random(11)
    items = [generate_text(rng, rng.randint(15, 80)) for _ in range(300)]

    def pad_with_random_text(passage: str) -> str:
        return f"{generate_text(rng, rng.randrange(300))} {passage} {generate_text(rng, rng.randrange(300))}"

    copies = [
        pad_with_random_text(item.upper().replace(" ", ", ", 3)) for item in items
    ]
    paraphrases = [
        pad_with_random_text(
            replace_random_words(rng, item, len(item.split()) // 4).replace(
                " ", " so ", 2
            )
        )
        for item in items
    ]
    clean = [pad_with_random_text(" ".join(item.split()[:4])) for item in items]
    docs = documents(spark, copies + paraphrases + clean)
    benchmark = make_dataframe(spark, enumerate(items), ITEM_SCHEMA)
    rows = collect_by_id(
        find_leaks(docs, benchmark, LeakSearchConfig(part_bytes=part_bytes))
    )
    matches = [[leak.item_id for leak in rows[doc_id].leaks] for doc_id in range(900)]
    assert matches[:300] == [[item_id] for item_id in range(300)]
    assert all(rows[doc_id].leaks[0].lcs_share == 1 for doc_id in range(300))
    assert (
        sum(matches[300 + item_id] == [item_id] for item_id in range(300)) >= 0.9 * 300
    )
    assert not any(matches[600:])


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    words = [f"w{index}" for index in range(24)]
    reordered = " ".join(words[16:] + words[8:16] + words[:8])
    benchmark = make_dataframe(
        spark, [(7, " ".join(words), "Forty two")], f"{ITEM_SCHEMA}, answer string"
    )
    rows = collect_by_id(
        find_leaks(
            documents(
                spark, [f"{reordered}? forty-two!", f"{reordered}? nobody knows"]
            ),
            benchmark,
        )
    )
    assert [
        (leak.item_id, leak.lcs_share, leak.answer_found) for leak in rows[0].leaks
    ] == [(7, 1 / 3, True)]
    assert rows[1].leaks == []


def test_flags_excerpt_of_long_item_but_not_short_phrase(spark):
    rng = random.Random(21)
    items = [generate_text(rng, 400).split() for _ in range(30)]

    def make_text_with_excerpt(item: list[str], num_words: int) -> str:
        start = rng.randrange(300)
        return " ".join(
            [
                generate_text(rng, rng.randrange(200)),
                *item[start : start + num_words],
                generate_text(rng, 100),
            ]
        )

    docs = documents(
        spark,
        [
            make_text_with_excerpt(item, num_words)
            for num_words in (50, 12)
            for item in items
        ],
    )
    rows = collect_by_id(
        find_leaks(
            docs, make_dataframe(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
        )
    )
    matches = [
        [(leak.item_id, leak.quoted_words >= 50) for leak in rows[doc_id].leaks]
        for doc_id in range(60)
    ]
    assert matches == [[(item_id, True)] for item_id in range(30)] + [[]] * 30


def test_detects_short_items_without_false_positives(spark):
    rng = random.Random(1)
    items = [
        generate_text(rng, num_words) for num_words in range(6, 16) for _ in range(30)
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(rng, rng.randrange(300))} {item} {generate_text(rng, 150)}"
            for item in items
        ],
    )
    rows = find_leaks(
        docs, make_dataframe(spark, enumerate(items), ITEM_SCHEMA)
    ).collect()
    is_true_positive = [
        leak.item_id == row.doc_id for row in rows for leak in row.leaks
    ]
    assert all(is_true_positive) and len(is_true_positive) >= 0.97 * len(items)


def test_handles_edge_case_rows(spark):
    rng = random.Random(12)
    item = generate_text(rng, 30)
    benchmark = make_dataframe(
        spark, [(None, item), (None, item), (2, None), (3, " ?! ")], ITEM_SCHEMA
    )
    clean = [
        (1, None),
        (2, ""),
        (None, "harmless"),
        (3, "also harmless"),
        (3, "also harmless"),
    ]
    contaminated = [
        (None, item),
        (3, item),
        (4, item),
        (4, item),
        (5, f"{generate_text(rng, 200_000)} {item}"),
    ]
    docs = make_dataframe(spark, clean + contaminated)
    assert_same_rows(drop_contaminated(docs, benchmark), make_dataframe(spark, clean))
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert find_leaks(docs.limit(0), benchmark).count() == 0


def test_benchmark_leaks_flags_documents_containing_an_item(spark, medium_dir):
    docs = read_pandas(medium_dir, "documents")
    items = read_pandas(medium_dir, "benchmark").text
    rows = collect_by_id(queries.benchmark_leaks(spark, medium_dir))
    verbatim_ids = {
        doc_id
        for doc_id, text in zip(docs.doc_id, docs.text)
        if any(item in text for item in items)
    }
    flagged_ids = {doc_id for doc_id, row in rows.items() if row.contaminated}
    assert len(rows) == len(docs) and verbatim_ids and verbatim_ids <= flagged_ids
    assert all(rows[doc_id].lcs_share > 0.8 for doc_id in flagged_ids)
