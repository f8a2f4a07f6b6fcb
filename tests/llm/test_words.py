"""Tests for word tokenization and hashing against reference regexes."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gatecast.llm.arrays import iter_sorted_groups
from gatecast.llm.words import (
    Words,
    split_on_whitespace,
    extract_normalized_words,
    iter_text_slices,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x00é\xa0漢", max_size=60), max_size=6
)


def decode_words(words: Words) -> list[list[str]]:
    flat_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [
        flat_words[start:end] for start, end in zip(words.borders, words.borders[1:])
    ]


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_splits_on_ascii_whitespace_and_hashes_without_collisions(texts):
    words = split_on_whitespace(pa.array(["not in the slice", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert decode_words(words) == expected
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(split_on_whitespace(pa.array(variants)).hashes())) == len(variants)


def test_normalization_lowercases_and_strips_punctuation():
    texts = pa.array(["“Élan”—¿QUÉ?\xa0a1_b", None, "漢字、かな"])
    assert decode_words(extract_normalized_words(texts)) == [
        ["élan", "qué", "a1", "b"],
        [],
        ["漢", "字", "か", "な"],
    ]


def test_slices_cover_all_texts_in_order():
    texts = pa.array(["x" * 30, None, "", "x" * 4, "x" * 7, "x"])
    assert [
        text for text_slice in iter_text_slices(texts, 10) for text in texts[text_slice]
    ] == list(texts)


def test_groups_are_merged_across_batch_boundaries():
    batches = [
        pa.record_batch({"key": np.array(keys, int)})
        for keys in ([1, 1], [], [1, 2, 3], [3])
    ]
    assert [group["key"].tolist() for group in iter_sorted_groups(batches, "key")] == [
        [1, 1, 1],
        [2],
        [3, 3],
    ]
