"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language whose
static tree encodes it in the fewest bits, using escape method C with exclusions (Moffat,
"Implementing the PPM Data Compression Scheme").

Encoding a byte only reads the branch keyed by the two preceding bytes, plus the top two levels of the tree. Trees
too large for one task are therefore partitioned by branch, and the per-partition code lengths are summed.

A string of up to seven bytes is packed into one integer: a sentinel 1 bit, then its bytes in big-endian order.
A *gram* is a packed string interpreted as a context followed by the next byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.columns import array_literal
from gatecast.llm.arrays import (
    to_list_array,
    find_sorted,
    reduce_segments,
    find_run_offsets,
)
from gatecast.llm.tables import select_id_and_text, row_key
from gatecast.llm.words import (
    sliding_uint64_view,
    make_text_udf,
    iter_text_slices,
    to_utf8_buffer,
)
from gatecast.operators.bounded import TooLargeError, collect_bounded
from gatecast.operators.joins import lookup_join
from gatecast.operators.ordered import add_group_row_numbers
from gatecast.session import checkpoint

Grams = TypeVar("Grams", np.ndarray, Column)

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
MAX_PART_GRAMS = 8_000_000

_EMPTY_CONTEXT = 1
_MAX_ORDER = 6
# Grams below this value have a context shorter than two bytes and are replicated to every model partition.
_FIRST_BRANCH_GRAM = 256**3


@dataclass(frozen=True)
class ContextTree:
    """Static PPM model for one language, stored as code lengths in bits.

    Any byte seen after a context was also seen after that context's suffix. The bytes excluded by an escape
    therefore depend only on the escaping context, so the savings from exclusion are precomputed in ``escape_bits``.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a tree from sorted ``grams`` of all orders, which must include each gram's lower-order suffix."""
        offsets = find_run_offsets(grams >> 8)
        contexts = grams[offsets[:-1]] >> 8
        num_successors = np.diff(offsets)
        totals = reduce_segments(np.add, counts, offsets) + num_successors
        is_root = contexts == _EMPTY_CONTEXT
        excluded = reduce_segments(
            np.add, counts[np.searchsorted(grams, _drop_first_byte(grams))], offsets
        )
        suffix_totals = totals[np.searchsorted(contexts, _drop_first_byte(contexts))]
        remaining_mass = np.where(
            is_root,
            np.maximum(256 - num_successors, 1) / 256,
            1 - excluded / suffix_totals,
        )
        gram_bits = np.log2(np.repeat(totals, num_successors) / counts)
        return cls(
            grams,
            gram_bits,
            contexts,
            np.log2(totals / num_successors * remaining_mass),
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each gram's last byte, backing off to shorter contexts until one matches."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        while len(grams):
            is_known, indices = find_sorted(self.grams, grams)
            bits[pending[is_known]] += self.gram_bits[indices]
            grams = grams[~is_known]
            pending = pending[~is_known]
            has_context, indices = find_sorted(self.contexts, grams >> 8)
            bits[pending[has_context]] += self.escape_bits[indices]
            is_unseen = grams >> 8 == _EMPTY_CONTEXT
            bits[pending[is_unseen]] += 8
            grams = _drop_first_byte(grams[~is_unseen])
            pending = pending[~is_unseen]
        return bits


@dataclass(frozen=True)
class ModelPartition:
    """Partition ``number`` (out of ``parts``) of every language's tree, sized to fit in one task."""

    order: int
    number: int
    parts: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return this partition's bits per text (rows) and language (columns), looking up each distinct gram once."""
        grams, offsets = _extract_longest_grams(texts, self.order)
        encoded = pc.dictionary_encode(grams)
        distinct_grams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        sort_order = np.argsort(distinct_grams)
        local_indices = sort_order[
            _get_gram_partition(distinct_grams[sort_order], self.parts) == self.number
        ]
        lengths = np.zeros((len(texts), len(self.trees)))
        bits = np.zeros(len(distinct_grams))
        for lang_idx, tree in enumerate(self.trees.values()):
            bits[local_indices] = tree.code_lengths(distinct_grams[local_indices])
            lengths[:, lang_idx] = reduce_segments(np.add, bits[indices], offsets)
        return lengths


@dataclass(frozen=True)
class LanguageModel:
    """Gram ``counts`` (``lang``, ``gram``, ``count``) for all ``languages``, which are sorted by name."""

    order: int
    languages: list[str]
    counts: DataFrame
    parts: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte``.

        Texts are scored in full. ``score`` is the predicted language's posterior probability under a uniform
        prior, and ties are broken by language name. If a text is null or has no letters, or the model has no
        languages, the result is ``und`` with score 0 and null ``bits_per_byte``. Empty input gives empty output.
        Texts are scanned once per model partition and never shuffled.
        """
        scored = self._code_lengths(select_id_and_text(docs)).withColumn(
            "fewest", F.array_min("bits")
        )
        min_bits = F.col("fewest")
        is_classifiable = F.col("has_letter") & min_bits.isNotNull()
        best_lang = F.get(
            array_literal(self.languages, "string"),
            F.array_position("bits", min_bits).cast("int") - 1,
        )
        normalizer = F.aggregate(
            "bits", F.lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
        )
        return scored.select(
            "doc_id",
            F.when(is_classifiable, best_lang)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(is_classifiable, 1 / normalizer).otherwise(0.0).alias("score"),
            F.when(is_classifiable, min_bits / F.col("n_bytes")).alias("bits_per_byte"),
        )

    def part(self, partition_id: int) -> ModelPartition:
        """Collect one model partition's counts and build its context trees."""
        gram = F.col("gram")
        counts = self.counts.filter(
            (gram < _FIRST_BRANCH_GRAM)
            | (_get_gram_partition(gram, self.parts) == partition_id)
        )
        if counts.count() > MAX_PART_GRAMS:
            raise TooLargeError(
                f"more than {MAX_PART_GRAMS:,} grams in one part; lower part_grams or the order"
            )
        table, trees = counts.toArrow(), {}
        for language in self.languages:
            lang_counts = table.filter(pc.equal(table["lang"], language)).sort_by(
                "gram"
            )
            trees[language] = ContextTree.from_counts(
                lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy()
            )
        return ModelPartition(self.order, partition_id, self.parts, trees)

    def _code_lengths(self, texts: DataFrame) -> DataFrame:
        """Compute each row's ``bits`` for every language, summed across model partitions."""
        has_letter = F.col("text").rlike(r"\p{L}").alias("has_letter")
        n_bytes = F.octet_length("text").alias("n_bytes")
        base = texts.select(
            "doc_id", row_key(), has_letter, n_bytes, self._bits_in_part(0)
        )
        if self.parts == 1:
            return base
        partials = (
            texts.select(row_key(), self._bits_in_part(partition_id))
            for partition_id in range(1, self.parts)
        )
        partials = reduce(
            DataFrame.union,
            (checkpoint(partial.dropDuplicates(["row_key"])) for partial in partials),
        )
        sums = F.array(
            *(F.sum(F.col("bits")[lang_idx]) for lang_idx in range(len(self.languages)))
        )
        joined = lookup_join(
            checkpoint(base),
            checkpoint(partials.groupBy("row_key").agg(sums.alias("rest"))),
            "row_key",
        )
        return joined.withColumn("bits", F.zip_with("bits", "rest", lambda x, y: x + y))

    def _bits_in_part(self, partition_id: int) -> Column:
        partition = self.part(partition_id)

        def compute_code_lengths(texts: pa.Array) -> pa.Array:
            return to_list_array(
                partition.code_lengths(texts).ravel(),
                np.arange(len(texts) + 1) * len(partition.trees),
            )

        return make_text_udf(compute_code_lengths, "array<double>")("text").alias(
            "bits"
        )


def fit_language_model(
    examples: DataFrame,
    order: int = 3,
    part_grams: int = 4_000_000,
    grams_per_language: int | None = None,
) -> LanguageModel:
    """Fit a PPM model per ``lang`` on the ``text`` column of ``examples``, with contexts of up to ``order`` bytes.

    Rows with a null language or text are ignored; duplicate rows are counted. Counts are pre-aggregated before
    the shuffle, so a dominant language does not cause skew. By default all counts are kept, in model partitions of
    about ``part_grams`` grams. To trade exactness for fewer partitions, set ``grams_per_language`` to prune each
    tree to its most frequent grams; pruned grams back off to shorter contexts.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {_MAX_ORDER}")
    valid = examples.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    partial = valid.mapInArrow(
        lambda batches: _count_grams(batches, order),
        "lang string, gram long, count long",
    )
    longest_grams = partial.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    gram = F.col("gram")
    sentinels = [256**length for length in range(1, order + 2)]
    suffixes = F.array_compact(
        F.array(*(F.when(gram >= bit, gram % bit + bit) for bit in sentinels))
    )
    all_orders = longest_grams.select(
        "lang", F.explode(suffixes).alias("gram"), "count"
    )
    counts = all_orders.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    if grams_per_language is not None:
        # A suffix is at least as frequent as its gram and has a smaller packed value, so it is never pruned first.
        ranked = add_group_row_numbers(counts, ["lang"], [F.desc("count"), "gram"])
        counts = ranked.filter(F.col("position") < grams_per_language).select(
            *counts.columns
        )
    counts = checkpoint(counts)
    tree_sizes = dict(
        collect_bounded(counts.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    return LanguageModel(
        order,
        sorted(tree_sizes),
        counts,
        max(math.ceil(sum(tree_sizes.values()) / part_grams), 1),
    )


def _get_gram_partition(grams: Grams, num_partitions: int) -> Grams:
    """Return each gram's model partition, using a multiplicative hash of the last two bytes of its context."""
    return (grams % _FIRST_BRANCH_GRAM - grams % 256) * 40_503 % 65_537 % num_partitions


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = [
                pc.value_counts(_extract_longest_grams(texts[chunk], order)[0])
                for chunk in iter_text_slices(texts)
            ]
            counts_table = pa.Table.from_struct_array(pa.chunked_array(counts))
            sums = counts_table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            columns = {
                "lang": pa.repeat(language, len(sums)),
                "gram": sums["values"],
                "count": sums["counts_sum"],
            }
            yield from pa.table(columns).to_batches()


def _extract_longest_grams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one gram per byte, with up to ``order`` context bytes from the same text, and the text offsets."""
    data, offsets = to_utf8_buffer(texts)
    trailing_windows = sliding_uint64_view(
        np.concatenate([np.zeros(7, np.uint8), data]), ">"
    )[: len(data)]
    sentinel = 256 ** (order + 1)
    grams = trailing_windows.astype(np.int64) & (sentinel - 1) | sentinel
    for position in range(order):
        prefix_indices = offsets[:-1][np.diff(offsets) > position] + position
        sentinel = 256 ** (position + 1)
        grams[prefix_indices] = grams[prefix_indices] & (sentinel - 1) | sentinel
    return grams, offsets


def _drop_first_byte(packed_strings: np.ndarray) -> np.ndarray:
    """Drop the first byte of each packed string. Empty strings are unchanged."""
    sentinels = 256 ** np.arange(_MAX_ORDER + 2)
    suffix_sentinel = sentinels[
        (np.searchsorted(sentinels, packed_strings, "right") - 2).clip(0)
    ]
    return packed_strings & (suffix_sentinel - 1) | suffix_sentinel
