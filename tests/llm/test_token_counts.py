"""Tests for chunked token counting against encoding each text in full."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gatecast.llm import queries
from gatecast.llm.token_counts import DEFAULT_TOKENIZER, ByteLevelEncoder, count_tokens
from tests.llm.corpus import collect_by_id, documents, generate_text, make_dataframe
from tests.support import assert_same_rows, read_pandas

TEXT_FRAGMENTS = [
    *[
        "the",
        "ing",
        "é",
        "漢",
        "。",
        "😀",
        "7",
        "2024",
        "½",
        ".",
        "!?",
        "'",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|",
        "\u0301",
    ],
    *[
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\xa0",
        "\x85",
        "\u2003",
        "\u3000",
        "\x1c",
        "\x00",
    ],
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def whole(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def generate_adversarial_texts(num_texts: int, max_fragments: int) -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(num_texts)
    ]


def test_per_word_counting_matches_reference_tokenizer(path, whole):
    texts = [*generate_adversarial_texts(5000, 30), None]
    encoder = ByteLevelEncoder(path)
    for _ in ("new words", "remembered words"):
        assert encoder.count(pa.array(texts)).to_pylist() == list(map(whole, texts))


def test_chunked_counting_matches_reference_tokenizer_for_any_chunk_boundary(
    spark, whole
):
    texts = generate_adversarial_texts(300, 400)
    counts = collect_by_id(
        count_tokens(documents(spark, texts), chunk_chars=61, overlap_chars=45)
    )
    assert [counts[doc_id].n_tokens for doc_id in range(len(texts))] == list(
        map(whole, texts)
    )
    assert sum(row.n_chunks > 5 for row in counts.values()) > 100


def test_overlap_widens_until_it_spans_a_run_without_boundaries(spark, whole):
    words = generate_text(random.Random(4), 2000)
    texts = [words, f"{words} {'ab' * 100} {words}", "a" * 6000, " " * 6000]
    counts = collect_by_id(
        count_tokens(documents(spark, texts), chunk_chars=100, overlap_chars=40)
    )
    assert [counts[doc_id].n_tokens for doc_id in range(4)] == list(map(whole, texts))
    assert counts[0].n_chunks > counts[1].n_chunks > counts[2].n_chunks == 1


def test_handles_edge_case_rows(spark, whole):
    long_text = generate_text(random.Random(5), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "a b"),
        (3, "a b"),
        (4, long_text),
        (4, long_text),
        (None, long_text),
    ]
    expected = [
        (doc_id, len((text or "").encode()), whole(text)) for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(make_dataframe(spark, rows)).drop("n_chunks"), expected
    )
    assert count_tokens(make_dataframe(spark, [])).count() == 0


def test_rejects_tokenizer_without_guaranteed_token_boundaries():
    with pytest.raises(ValueError, match="no plain byte-level"):
        ByteLevelEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_document_tokens_query_matches_reference_tokenizer(spark, small_dir, whole):
    docs_pdf = read_pandas(small_dir, "documents")
    counts = [
        (doc_id, len(text.encode()), whole(text))
        for doc_id, text in zip(docs_pdf.doc_id, docs_pdf.text)
    ]
    expected = [(*row, row[2] > 1024) for row in counts]
    assert_same_rows(
        queries.document_tokens(spark, small_dir).drop("n_chunks"), expected
    )
