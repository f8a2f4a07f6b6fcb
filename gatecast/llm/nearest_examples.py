"""Exact k-nearest-neighbour search by TF-IDF cosine similarity over any number of labelled examples.

Texts and examples are represented by their term counts. The search adds the column ``NEAREST``, an array of examples
by descending similarity. Ties are broken by ascending ``main_term`` (an example's highest-weighted term), then by id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatecast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    reduce_segments,
    expand_segment_indices,
)
from gatecast.llm.block_max import BlockMaxIndex
from gatecast.operators.joins import lookup_join
from gatecast.session import checkpoint

NEAREST = "_nearest"

_POSTINGS_PER_PART = 1_000_000
_QUERIES_PER_BLOCK = 20_000
_NEAREST_TYPE = (
    "array<struct<example_id long, toxic boolean, cosine double, main_term int>>"
)


@dataclass(frozen=True)
class ExampleIndex:
    """In-memory index of examples that fit in a single task. Searching it requires no shuffle."""

    idf: np.ndarray
    index: BlockMaxIndex
    ids: np.ndarray
    is_toxic: np.ndarray
    main_terms: np.ndarray

    @classmethod
    def build(cls, examples: pa.Table, idf: np.ndarray) -> ExampleIndex:
        """Build the index, ordering examples by their highest-weighted term so that similar ones share a block."""
        examples = examples.sort_by("doc_id")
        terms, weights, offsets = _build_tfidf_vectors(
            examples["counts"].combine_chunks(), idf
        )
        example_indices = expand_segment_indices(np.diff(offsets))[0]
        main_terms = terms[np.lexsort((-weights, example_indices))[offsets[:-1]]]
        order = np.argsort(main_terms, kind="stable")
        index = BlockMaxIndex.build(
            np.argsort(order)[example_indices], terms, weights, len(idf)
        )
        ids, is_toxic = (
            examples[name].to_numpy()[order] for name in ("doc_id", "toxic")
        )
        return cls(idf, index, ids, is_toxic, main_terms[order])

    def with_nearest(self, df: DataFrame, term_counts: Column, k: int) -> DataFrame:
        def search(batch: pa.Array) -> pa.Array:
            return self.nearest(batch, k)

        return df.withColumn(NEAREST, F.arrow_udf(search, _NEAREST_TYPE)(term_counts))

    def nearest(self, term_counts: pa.ListArray, k: int) -> pa.Array:
        terms, weights, offsets = _build_tfidf_vectors(term_counts, self.idf)
        empty_result = np.zeros(0, np.int64), np.zeros(0)
        results = [
            (
                self.index.nearest(terms[start:end], weights[start:end], k)
                if start < end
                else empty_result
            )
            for start, end in pairwise(offsets.tolist())
        ]
        rows, cosines = map(np.concatenate, zip(empty_result, *results))
        fields = [self.ids[rows], self.is_toxic[rows], cosines, self.main_terms[rows]]
        nearest = pa.StructArray.from_arrays(
            fields, ["example_id", "toxic", "cosine", "main_term"]
        )
        return to_list_array(
            nearest,
            lengths_to_offsets([len(matched_rows) for matched_rows, _ in results]),
        )


@dataclass(frozen=True)
class PartitionedExampleIndex:
    """Distributed index that searches every partition with each block of distinct queries and merges the results."""

    idf: np.ndarray
    examples: DataFrame
    parts: int

    def with_nearest(self, df: DataFrame, term_counts: Column, k: int) -> DataFrame:
        df = df.withColumn("_query", term_counts)
        queries = checkpoint(df.select("_query").distinct()).filter(
            F.size("_query") > 0
        )
        joined = lookup_join(
            df, checkpoint(self._search(queries, k)), "_query", "left"
        ).drop("_query")
        return joined.withColumn(
            NEAREST, F.coalesce(NEAREST, F.array().cast(_NEAREST_TYPE))
        )

    def _search(self, queries: DataFrame, k: int) -> DataFrame:
        idf = self.idf
        bucket_counts = {
            "part": self.parts,
            "block": queries.count() // _QUERIES_PER_BLOCK + 1,
        }

        def bucket_and_replicate(
            df: DataFrame, key: str, bucket_col: str, replica_col: str
        ) -> DataFrame:
            df = df.withColumn(
                bucket_col,
                F.pmod(F.xxhash64(key), bucket_counts[bucket_col]).cast("int"),
            )
            df = df.withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(bucket_counts[replica_col] - 1))),
            )
            return df.repartition(math.prod(bucket_counts.values()), *bucket_counts)

        def search(query_block: pa.Table, example_partition: pa.Table) -> pa.Table:
            batch = query_block["_query"].combine_chunks()
            return pa.table(
                {
                    "_query": batch,
                    NEAREST: ExampleIndex.build(example_partition, idf).nearest(
                        batch, k
                    ),
                }
            )

        blocks = bucket_and_replicate(queries, "_query", "block", "part").groupBy(
            *bucket_counts
        )
        partitions = bucket_and_replicate(
            self.examples, "doc_id", "part", "block"
        ).groupBy(*bucket_counts)
        matches = blocks.cogroup(partitions).applyInArrow(
            search, f"{queries.schema.toDDL()}, {NEAREST} {_NEAREST_TYPE}"
        )
        matches = matches.select("_query", F.explode(NEAREST).alias("example"))
        sort_key = F.struct(-F.col("example.cosine"), "example.main_term", "example")
        top_k = F.slice(F.array_sort(F.collect_list(sort_key)), 1, k)
        return matches.groupBy("_query").agg(top_k["example"].alias(NEAREST))


def index_examples(
    examples: DataFrame, idf: np.ndarray, k: int
) -> ExampleIndex | PartitionedExampleIndex:
    """Index ``examples`` (``doc_id``, ``toxic``, ``counts``) for searches of up to ``k`` neighbours.

    Examples with identical term counts tie in every search, so only the first ``k`` of them can ever be returned.
    """
    row_number = F.row_number().over(Window.partitionBy("counts").orderBy("doc_id"))
    candidates = checkpoint(
        examples.withColumn("place", row_number)
        .filter(F.col("place") <= k)
        .drop("place")
    )
    num_parts = math.ceil(
        (candidates.agg(F.sum(F.size("counts"))).first()[0] or 0) / _POSTINGS_PER_PART
    )
    return (
        PartitionedExampleIndex(idf, candidates, num_parts)
        if num_parts > 1
        else ExampleIndex.build(candidates.toArrow(), idf)
    )


def _build_tfidf_vectors(
    term_counts: pa.ListArray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms, weights and offsets of L2-normalised TF-IDF vectors with logarithmic term frequency."""
    terms, frequencies = (field.to_numpy() for field in term_counts.flatten().flatten())
    lengths = term_counts.value_lengths().to_numpy()
    weights = (1 + np.log(frequencies)) * idf[terms]
    offsets = lengths_to_offsets(lengths)
    return (
        terms,
        weights
        / np.repeat(np.sqrt(reduce_segments(np.add, weights**2, offsets)), lengths),
        offsets,
    )
