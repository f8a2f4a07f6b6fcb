"""Helpers for building small test corpora. All words, names and numbers in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.llm.latent_space import TERMS, LatentSpace, Passages
from gatecast.operators.bounded import create_small_dataframe

_SYLLABLES = "ba ko ri mu ta ne lo si va du pe gi".split()
VOCABULARY = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row size score count copies kept node component hash row_key rate evidence leaks toxic spans".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    return " ".join(rng.choices(VOCABULARY, _ZIPF_WEIGHTS, k=num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` words replaced at random."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' column names."""
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_dataframe(spark, enumerate(texts))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def assert_fitted_on_all(
    space: LatentSpace,
    idf: np.ndarray,
    target_texts: list[str],
    corpus_texts: list[str],
) -> None:
    """Assert that components are uncorrelated with unit energy, which holds only on the exact training passages."""
    target_terms, corpus_terms = (
        Passages.cut(pa.array(texts)).terms for texts in (target_texts, corpus_texts)
    )
    idf = np.where(
        np.isin(np.arange(TERMS + 1), target_terms[target_terms != TERMS]), idf, 0
    )
    second_moments = 0.0
    for terms in (target_terms, corpus_terms):
        squared_norms = (
            (terms[:, :, None] == terms[:, None, :]).sum(axis=2) * idf[terms] ** 2
        ).sum(axis=1)
        vectors = space.embed(terms) / np.sqrt(squared_norms.clip(1e-12))[:, None]
        second_moments = second_moments + vectors.T @ vectors / len(terms)
    np.testing.assert_allclose(
        second_moments, np.eye(len(second_moments)), rtol=0, atol=1e-5
    )
