"""Tests for language identification: code lengths against a bytewise reference PPM coder, and held-out accuracy."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatecast.llm import queries
from gatecast.llm.language_id import fit_language_model
from tests.llm.corpus import generate_text, make_dataframe
from tests.support import assert_same_rows, read_pandas

SCHEMA = "lang string, text string"


def ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for index, byte in enumerate(data):
            for length in range(min(order, index) + 1):
                counts_by_context[data[index - length : index]][byte] += 1
    bits, data = 0.0, text.encode()
    for index, byte in enumerate(data):
        excluded = set()
        for length in reversed(range(min(order, index) + 1)):
            if counts := counts_by_context[data[index - length : index]]:
                total = len(counts) + sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                )
                bits += math.log2(total / (counts[byte] or len(counts)))
                excluded |= set(counts)
                if byte in counts:
                    break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_ppm_method_c_with_exclusions(spark, order):
    rng = random.Random(18)
    training = {
        "aa": [generate_text(rng, 200), "b", "\x00é"],
        "zz": ["abracadabra ñ 漢字"] * 2,
    }
    examples = make_dataframe(
        spark, [(lang, text) for lang in training for text in training[lang]], SCHEMA
    )
    model = fit_language_model(examples, order)
    texts = [generate_text(rng, 50), "", "a", "abrac\x00dabra 字漢 😀"]
    expected = [
        [ppm_bits(training_texts, text, order) for training_texts in training.values()]
        for text in texts
    ]
    assert model.part(0).code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected)
    )


def test_sharded_model_matches_unsharded_reference(spark):
    rng = random.Random(20)
    training = {
        "aa": [generate_text(rng, 300)],
        "zz": [generate_text(rng, 300), "abracadabra ñ 漢字"],
    }
    examples = make_dataframe(
        spark, [(lang, text) for lang in training for text in training[lang]], SCHEMA
    )
    model = fit_language_model(examples, part_grams=400)
    assert (
        model.parts > 2
        and sum(len(tree.grams) for tree in model.part(1).trees.values())
        < model.counts.count() / 2
    )

    rows = [
        (1, generate_text(rng, 5)),
        (1, "a"),
        (None, "abrac 字漢"),
        *[(2, generate_text(rng, 40))] * 2,
    ]
    expected = [(3, "und", 0.0, None)]
    for doc_id, text in rows:
        bits = {
            lang: ppm_bits(training_texts, text, 3)
            for lang, training_texts in training.items()
        }
        best_lang = min(bits, key=bits.get)
        score = 1 / sum(
            2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
        )
        expected.append(
            (doc_id, best_lang, score, bits[best_lang] / len(text.encode()))
        )
    assert_same_rows(
        model.identify(make_dataframe(spark, [*rows, (3, None)])), expected
    )


def test_pruned_tree_probabilities_sum_to_one(spark):
    examples = make_dataframe(
        spark, [("aa", generate_text(random.Random(19), 2000))], SCHEMA
    )
    tree = fit_language_model(examples, grams_per_language=150).part(0).trees["aa"]
    assert len(tree.grams) == 150
    for context in (b"", b"bab", b"a b", b"xyz"):
        ngrams = int.from_bytes(b"\1" + context) << 8 | np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_rows(spark):
    examples = [
        ("b", "xxxx"),
        ("a", "xxxx"),
        ("c", "yyyy"),
        (None, "zzzz"),
        ("d", None),
        ("e", ""),
    ]
    model = fit_language_model(make_dataframe(spark, examples, SCHEMA))
    suffix_dominated_text = "x" * 900_000 + "y" * 10**6
    docs = make_dataframe(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ½!"),
            (None, "xx"),
            (None, "xx"),
            (4, suffix_dominated_text),
        ],
    )
    predictions = model.identify(docs).select(
        "doc_id", "lang_pred", F.round("score", 3)
    )
    undetermined = [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)]
    assert_same_rows(
        predictions, [*undetermined, (None, "a", 0.5), (None, "a", 0.5), (4, "c", 1.0)]
    )
    assert model.identify(docs.limit(0)).count() == 0
    assert {
        row.lang_pred
        for row in fit_language_model(make_dataframe(spark, [], SCHEMA))
        .identify(docs)
        .collect()
    } == {"und"}


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    rows = (
        queries.document_languages(spark, medium_dir)
        .toPandas()
        .merge(read_pandas(medium_dir, "documents"))
    )
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in rows.doc_id
    ]
    assert (rows.lang_pred == rows.lang)[
        rows.held_out
    ].mean() > 0.97 and rows.score.between(0, 1).all()
