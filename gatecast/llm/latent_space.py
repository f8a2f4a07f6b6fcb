"""Latent semantic analysis of passages: TF-IDF over hashed words, reduced by a distributed randomised SVD.

See Halko, Martinsson and Tropp, "Finding Structure with Randomness".
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.llm.arrays import to_list_array, expand_segment_indices
from gatecast.llm.words import extract_normalized_words, iter_text_slices
from gatecast.session import checkpoint

PASSAGE_WORDS = 32
# Number of term hash buckets, which bounds every table in this module. One extra term id pads short passages.
TERMS = 2**18

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_PRODUCT_BLOCK_ROWS = 512
_BAND_ROWS = 32
# Pairs among this many most frequent terms are summed in a dense 64 MiB array per task; the rest are summed by sorting.
_COMMON_TERMS = 4096
_RARE_PAIRS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Passages:
    """Texts split into passages of ``PASSAGE_WORDS`` words. A text's last passage overlaps to reach full length.

    ``words`` holds the word hashes of all texts, delimited by the offsets in ``borders``. Each passage has a
    ``text`` index, a ``start`` offset into ``words`` and a row of ``terms``.
    """

    words: np.ndarray
    borders: np.ndarray
    text: np.ndarray
    start: np.ndarray
    terms: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array) -> Passages:
        words = extract_normalized_words(texts)
        hashes = words.hashes()
        text_idx, passage_idx = expand_segment_indices(
            -(-words.counts // PASSAGE_WORDS)
        )
        start = words.borders[text_idx] + np.minimum(
            passage_idx * PASSAGE_WORDS,
            (words.counts - PASSAGE_WORDS).clip(0)[text_idx],
        )
        word_indices = start[:, None] + np.arange(PASSAGE_WORDS)
        terms = (hashes.view(np.int64) & (TERMS - 1)).take(word_indices, mode="clip")
        terms[word_indices >= words.borders[text_idx + 1, None]] = TERMS
        return cls(hashes, words.borders, text_idx, start, terms)

    def words_of(self, text_idx: int) -> np.ndarray:
        return self.words[self.borders[text_idx] : self.borders[text_idx + 1]]


@dataclass(frozen=True)
class CorpusProfile:
    """A corpus's ``texts``, its number of ``passages``, and the passage-level IDF of every term."""

    texts: DataFrame
    passages: int
    idf: np.ndarray


@dataclass(frozen=True)
class LatentSpace:
    """IDF-weighted latent term vectors. Out-of-vocabulary terms map to a final row of zeros."""

    row_of_term: np.ndarray
    vectors: np.ndarray

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Project each passage's TF-IDF vector into the latent space."""
        return _sum_rows(self.vectors, self.row_of_term[terms])


def profile_corpus(texts: DataFrame) -> CorpusProfile:
    """Compute the passage count and each term's passage-level IDF from the ``text`` column."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(TERMS + 1, np.int64)
        num_passages = 0
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                terms = np.sort(
                    Passages.cut(batch["text"][chunk]).terms.astype(np.int32), axis=1
                )
                doc_freqs += np.bincount(
                    terms[np.diff(terms, axis=1, prepend=-1) > 0], minlength=TERMS + 1
                )
                num_passages += len(terms)
        # The padding term needs no frequency, so reuse its slot for the passage count.
        doc_freqs[TERMS] = num_passages
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial = texts.select("text").mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    totals = partial.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    doc_freqs = np.zeros(TERMS + 1)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    num_passages = int(doc_freqs[TERMS])
    return CorpusProfile(
        texts.select("text"), num_passages, np.log((2 + num_passages) / (1 + doc_freqs))
    )


def fit_latent_space(
    wanted: np.ndarray, corpus: CorpusProfile, rank: int, seed: int
) -> LatentSpace:
    """Compute the top right singular vectors of the query passages (``wanted``) stacked on all corpus passages.

    The vocabulary is limited to query terms, since only those can contribute to similarity with a query. Rows are
    L2-normalised, and the two sets have equal total weight: the space discriminates between query passages, while
    the corpus supplies term co-occurrence. Each component is divided by its singular value; otherwise the first
    few, which only capture a passage's language, would make all passages look similar.
    """
    vocabulary = np.unique(wanted[wanted != TERMS])
    term_to_row = np.full(TERMS + 1, len(vocabulary), np.int32)
    term_to_row[vocabulary] = np.arange(len(vocabulary))
    idf = np.append(corpus.idf[vocabulary], 0)

    frequency_order = np.append(np.argsort(idf[:-1], kind="stable"), len(vocabulary))
    gram_matrix = _compute_gram_matrix(
        wanted, corpus, np.argsort(frequency_order)[term_to_row], idf[frequency_order]
    )

    product = np.random.default_rng(seed).standard_normal(
        (len(idf), min(rank + _OVERSAMPLING, len(idf)))
    )
    for _ in range(_POWER_ITERATIONS + 1):
        basis = np.linalg.qr(product).Q
        product[frequency_order] = _multiply_gram_matrix(
            gram_matrix, basis[frequency_order]
        )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    top_indices = np.flatnonzero(eigenvalues > 1e-9 * eigenvalues[-1])[-rank:]
    components = (
        basis @ eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])
    )
    return LatentSpace(term_to_row, (idf[:, None] * components).astype(np.float32))


def _compute_gram_matrix(
    wanted: np.ndarray, corpus: CorpusProfile, term_to_row: np.ndarray, idf: np.ndarray
) -> DataFrame:
    """Compute the lower triangle of ``A.T @ A`` for the TF-IDF matrix A in one scan of the corpus.

    This is sufficient for the SVD, and its size is bounded by the vocabulary. Each output row is a band of
    ``_BAND_ROWS`` matrix rows starting at ``first``, with the ``sums`` of its nonzero ``cells`` (row-major indices).
    """
    spark = corpus.texts.sparkSession
    vocab_size = len(idf)
    query_weight = 1 / len(wanted)
    corpus_weight = 1 / max(corpus.passages, len(wanted))
    term_to_row = term_to_row.astype(np.int32)

    def map_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch["terms"].flatten().to_numpy().reshape(-1, PASSAGE_WORDS)
            for batch in batches
        )
        return _compute_partial_gram(
            (term_to_row[terms] for terms in chunks), idf, query_weight
        )

    def map_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            Passages.cut(batch["text"][chunk]).terms
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        )
        return _compute_partial_gram(
            (term_to_row[terms] for terms in chunks), idf, corpus_weight
        )

    def sum_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BAND_ROWS * vocab_size)
        for start_row, cells, sums in _deserialize_bands(batches):
            total[cells] += sums
        yield _serialize_band(start_row, np.flatnonzero(total), total[total != 0])

    schema = "first long, cells binary, sums binary"
    query_bands = spark.createDataFrame(
        pa.table({"terms": _to_passage_lists(wanted)})
    ).mapInArrow(map_queries, schema)
    bands = (
        query_bands.union(corpus.texts.mapInArrow(map_corpus, schema))
        .groupBy("first")
        .applyInArrow(sum_bands, schema)
    )
    return checkpoint(bands).coalesce(spark.sparkContext.defaultParallelism)


def _compute_partial_gram(
    chunks: Iterable[np.ndarray], idf: np.ndarray, weight: float
) -> Iterator[pa.RecordBatch]:
    """Yield per-band partial sums for passages given as vocabulary indices. A band may be emitted more than once."""
    dense_sums = np.zeros(_triangular_offset(min(len(idf), _COMMON_TERMS)))
    rare_cells, rare_products, num_buffered = [np.zeros(0, np.int64)], [np.zeros(0)], 0
    start_rows = np.arange(0, len(idf) + _BAND_ROWS, _BAND_ROWS)
    band_offsets = _triangular_offset(start_rows)

    def iter_rare_bands() -> Iterator[pa.RecordBatch]:
        cells, inverse = np.unique(np.concatenate(rare_cells), return_inverse=True)
        sums = np.bincount(inverse, np.concatenate(rare_products))
        for start_row, (start, end) in zip(
            start_rows, pairwise(np.searchsorted(cells, band_offsets))
        ):
            if start < end:
                yield _serialize_band(
                    start_row,
                    cells[start:end] - _triangular_offset(start_row),
                    weight * sums[start:end],
                )

    for vocab_indices in chunks:
        for cells, products in _iter_pair_products(vocab_indices, idf):
            is_rare = cells >= len(dense_sums)
            if is_rare.any():
                if num_buffered >= _RARE_PAIRS_PER_BATCH:
                    yield from iter_rare_bands()
                    rare_cells, rare_products, num_buffered = [], [], 0
                rare_cells.append(cells[is_rare])
                rare_products.append(products[is_rare])
                num_buffered += len(rare_cells[-1])
                cells, products = cells[~is_rare], products[~is_rare]
            # Arrays serialised to a task carry a copy of their dtype, which makes ``add.at`` several times slower.
            np.add.at(dense_sums, cells, products.view(np.float64))
    yield from iter_rare_bands()
    for start_row, (start, end) in zip(start_rows, pairwise(band_offsets)):
        cells = np.flatnonzero(dense_sums[start:end])
        if len(cells):
            yield _serialize_band(start_row, cells, weight * dense_sums[start + cells])


def _iter_pair_products(
    vocab_indices: np.ndarray, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield lower-triangle indices and products for all entry pairs in each passage's L2-normalised TF-IDF vector."""
    vocab_indices = np.sort(vocab_indices, axis=1)
    run_starts = np.flatnonzero(np.diff(vocab_indices, axis=1, prepend=-1))
    terms = vocab_indices.take(run_starts).astype(np.int64)
    counts = np.diff(run_starts, append=vocab_indices.size)
    in_vocab = terms < len(idf) - 1
    passage_idx, position = expand_segment_indices(
        np.bincount(run_starts[in_vocab] // PASSAGE_WORDS)
    )
    terms = terms[in_vocab]
    tfidf = counts[in_vocab] * idf[terms]
    tfidf /= np.sqrt(np.bincount(passage_idx, tfidf**2).clip(1e-12))[passage_idx]
    row_offsets = _triangular_offset(terms)
    for lag in range(PASSAGE_WORDS):
        right = np.flatnonzero(position >= lag)
        left = right - lag
        yield row_offsets[right] + terms[left], tfidf[right] * tfidf[left]


def _triangular_offset(row: np.ndarray | int) -> np.ndarray | int:
    return row * (row + 1) // 2


def _serialize_band(
    start_row: int, cells: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "first": [start_row],
            "cells": [cells.astype(np.int32).tobytes()],
            "sums": [sums.tobytes()],
        }
    )


def _deserialize_bands(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start_row, cells, sums in zip(
            batch["first"], batch["cells"], batch["sums"]
        ):
            yield start_row.as_py(), np.frombuffer(
                cells.as_buffer(), np.int32
            ), np.frombuffer(sums.as_buffer())


def _multiply_gram_matrix(gram_matrix: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``. Tasks multiply each band and its transpose; results are summed by row block."""

    def multiply_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros(basis.shape)
        for start_row, cells, sums in _deserialize_bands(batches):
            end_row = min(start_row + _BAND_ROWS, len(basis))
            band = np.zeros((end_row - start_row, end_row))
            band.put(
                np.flatnonzero(np.tri(*band.shape, start_row, dtype=bool))[cells], sums
            )
            product[start_row:end_row] += band @ basis[:end_row]
            product[:end_row] += (
                np.tril(band, start_row - 1).T @ basis[start_row:end_row]
            )
        start_rows = range(0, len(basis), _PRODUCT_BLOCK_ROWS)
        blocks = [
            product[start_row : start_row + _PRODUCT_BLOCK_ROWS].tobytes()
            for start_row in start_rows
        ]
        yield pa.record_batch({"first": list(start_rows), "block": blocks})

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = total + sum(
                np.frombuffer(block.as_buffer()) for block in batch["block"]
            )
        yield pa.record_batch({"first": batch["first"][:1], "block": [total.tobytes()]})

    schema = "first long, block binary"
    blocks = sorted(
        gram_matrix.mapInArrow(multiply_bands, schema)
        .groupBy("first")
        .applyInArrow(sum_blocks, schema)
        .collect()
    )
    return np.concatenate([np.frombuffer(row.block) for row in blocks]).reshape(
        basis.shape
    )


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` selected by each row of ``indices``."""
    total = np.zeros((len(indices), table.shape[1]), table.dtype)
    for column in indices.T:
        total += table.take(column, axis=0)
    return total


def _to_passage_lists(terms: np.ndarray) -> pa.ListArray:
    return to_list_array(terms.ravel(), np.arange(len(terms) + 1) * PASSAGE_WORDS)
