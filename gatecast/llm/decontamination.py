"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

Each pair of adjacent document passages forms a window, so any passage of an item fits within one window.
Windows similar to an item passage in the latent space become candidates. Candidates are then verified on lexical
evidence alone: the longest common subsequence (LCS) with the item, whether the item's answer is present, and
whether a long span of the item is quoted verbatim.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.functions.randomness import DEFAULT_SEED
from gatecast.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    profile_corpus,
)
from gatecast.llm.tables import select_id_and_text, row_key
from gatecast.llm.words import make_text_udf
from gatecast.operators.bounded import create_small_dataframe
from gatecast.operators.joins import lookup_join
from gatecast.session import checkpoint

_CLOSING_WORDS = 4
# A shorter common subsequence is treated as coincidental, unless it covers the whole item.
_MIN_COMMON_WORDS = 8
_MAX_PRODUCTS_PER_BATCH = 2**20
_LEAK_FIELDS = (
    "item_id long, first_word long, end_word long, quoted_words long, "
    "cosine double, lcs_share double, answer_found boolean"
)
_LEAK_TYPE = pa.struct(
    {name: pa.int64() for name in ("item_id", "first_word", "end_word", "quoted_words")}
    | {"cosine": pa.float64(), "lcs_share": pa.float64(), "answer_found": pa.bool_()}
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    The latent space has ``rank`` dimensions and is fitted on the benchmark and the whole corpus; like the
    frequency counts and the search itself, the fit covers every passage. A window is a candidate if its cosine
    similarity to an item passage is at least ``min_cosine`` and it covers at least ``min_coverage`` of that
    passage's vector. It is a leak if the LCS with the surrounding text covers ``min_lcs_share`` of the item's
    words (``min_lcs_share_with_answer`` if the answer is also present), or if ``min_quoted_words`` consecutive
    words match, regardless of item length. The benchmark is processed in chunks of about ``part_bytes`` to bound
    the data collected to the driver and sent to tasks. Each chunk takes two scans of the corpus.
    """

    rank: int = 256
    min_cosine: float = 0.2
    min_coverage: float = 0.4
    min_lcs_share: float = 0.55
    min_lcs_share_with_answer: float = 0.3
    min_quoted_words: int = PASSAGE_WORDS
    part_bytes: int = 2**20
    seed: int = DEFAULT_SEED


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for each row of ``docs``, highest LCS share first and empty if there are none.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``, which defaults to the item's
    last four words. Each leak has the ``item_id``, the compared document span (``first_word``, ``end_word``),
    the length of the longest verbatim match (``quoted_words``), the latent ``cosine``, the ``lcs_share``
    and ``answer_found``.

    Matching ignores case and punctuation and covers the full text. Texts and items that are null or have no
    words produce no matches, nor does an empty benchmark. Items are deduplicated. Each row is evaluated on its
    own text, even if ids are null or duplicated. Empty input produces empty output.
    """
    leaks = _find_leak_matches(docs, benchmark, config).distinct()
    sortable_leak = F.struct(
        -F.col("lcs_share"), F.struct(*_LEAK_TYPE.names).alias("leak")
    )
    leaks_by_row = leaks.groupBy("row_key").agg(
        F.sort_array(F.collect_list(sortable_leak))["leak"].alias("leaks")
    )
    empty_leaks = F.array().cast(f"array<struct<{_LEAK_FIELDS}>>")
    doc_keys = docs.select(F.col("doc_id").cast("long"), row_key())
    return lookup_join(
        doc_keys, checkpoint(leaks_by_row), "row_key", how="left"
    ).select("doc_id", F.coalesce("leaks", empty_leaks).alias("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_leaks`` detects a leak, leaving the rest unchanged."""
    contaminated_keys = checkpoint(
        _find_leak_matches(docs, benchmark, config).select("row_key").distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key())
    return lookup_join(
        keyed_docs, contaminated_keys, "row_key", how="left_anti"
    ).select("row.*")


def common_subsequence_length(one: list, other: list) -> int:
    """Return the LCS length using Hyyrö's bit-parallel algorithm, with one bit per element of ``one``."""
    match_masks: dict = {}
    for position, element in enumerate(one):
        match_masks[element] = match_masks.get(element, 0) | 1 << position
    unmatched = full_mask = (1 << len(one)) - 1
    for element in other:
        if matches := unmatched & match_masks.get(element, 0):
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(one) - unmatched.bit_count()


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one benchmark chunk: its item ids, passages, answers and latent space."""

    item_ids: list[int | None]
    items: Passages
    answers: Passages
    space: LatentSpace
    directions: np.ndarray
    lengths: np.ndarray
    search: LeakSearchConfig

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the best match per leaked item for each text."""
        passages = Passages.cut(texts)
        best_matches: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        seen = set()
        for window_idx, passage_idx, cosine in self._candidates(passages):
            doc_idx = int(passages.text[window_idx])
            item_idx = int(self.items.text[passage_idx])
            start = self._likely_start(passages, window_idx, passage_idx)
            if start is None or (doc_idx, item_idx, start) in seen:
                continue
            seen.add((doc_idx, item_idx, start))
            leak = self._compare(passages.words_of(doc_idx), item_idx, start)
            if leak and leak["lcs_share"] > best_matches[doc_idx].get(item_idx, {}).get(
                "lcs_share", 0
            ):
                best_matches[doc_idx][item_idx] = leak | {"cosine": cosine}
        return pa.array(
            [list(matches.values()) for matches in best_matches], pa.list_(_LEAK_TYPE)
        )

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (window index, item passage index, cosine) candidates. Windows are indexed by their first passage."""
        has_next = np.append(passages.text[1:] == passages.text[:-1], False)
        batch_size = max(_MAX_PRODUCTS_PER_BATCH // max(self.directions.shape), 1)
        for start in range(0, len(passages.text), batch_size):
            vectors = self.space.embed(passages.terms[start : start + batch_size + 1])
            vectors[:-1] += (
                vectors[1:] * has_next[start : start + len(vectors) - 1, None]
            )
            windows = vectors[:batch_size]
            norms = np.sqrt(np.einsum("ij,ij->i", windows, windows))
            projections = windows @ self.directions.T
            coverage_hits = np.flatnonzero(
                projections > self.search.min_coverage * self.lengths
            )
            window_idx, passage_idx = np.divmod(coverage_hits, len(self.lengths))
            cosines = projections[window_idx, passage_idx] / norms[window_idx]
            mask = cosines >= self.search.min_cosine
            yield from zip(
                (start + window_idx[mask]).tolist(),
                passage_idx[mask].tolist(),
                cosines[mask].tolist(),
            )

    def _likely_start(
        self, passages: Passages, window_idx: int, passage_idx: int
    ) -> int | None:
        """Estimate the item's start offset in the document from the alignment with the most matching words."""
        doc_idx = passages.text[window_idx]
        item_idx = self.items.text[passage_idx]
        doc_offset = passages.start[window_idx] - passages.borders[doc_idx]
        item_offset = self.items.start[passage_idx] - self.items.borders[item_idx]
        window_words = passages.words_of(doc_idx)[
            doc_offset : doc_offset + 2 * PASSAGE_WORDS
        ]
        item_words = self.items.words_of(item_idx)[
            item_offset : item_offset + PASSAGE_WORDS
        ]
        window_pos, item_pos = np.nonzero(window_words[:, None] == item_words)
        if not len(window_pos):
            return None
        return (
            int(
                doc_offset
                - item_offset
                + np.bincount(window_pos - item_pos + PASSAGE_WORDS).argmax()
            )
            - PASSAGE_WORDS
        )

    def _compare(self, words: np.ndarray, item_idx: int, start: int) -> dict | None:
        """Return the item's leak near ``start``, or None. The span is padded by half the item length on each side."""
        item_words = self.items.words_of(item_idx)
        lo = max(start - len(item_words) // 2, 0)
        hi = min(start + len(item_words) + len(item_words) // 2, len(words))
        lcs_length = common_subsequence_length(
            item_words.tolist(), words[lo:hi].tolist()
        )
        if lcs_length < min(_MIN_COMMON_WORDS, len(item_words)):
            return None
        answer = self.answers.words_of(item_idx)
        answer = answer if len(answer) else item_words[-_CLOSING_WORDS:]
        answer_found = (
            answer.tobytes() in words[lo : hi + PASSAGE_WORDS + len(answer)].tobytes()
        )
        min_share = (
            self.search.min_lcs_share_with_answer
            if answer_found
            else self.search.min_lcs_share
        )
        lcs_share = lcs_length / len(item_words)
        quoted_words = _longest_aligned_match(words, item_words, start)
        if lcs_share < min_share and quoted_words < self.search.min_quoted_words:
            return None
        leak = {
            "first_word": lo,
            "end_word": hi,
            "lcs_share": lcs_share,
            "answer_found": answer_found,
        }
        return leak | {"item_id": self.item_ids[item_idx], "quoted_words": quoted_words}


def _longest_aligned_match(
    words: np.ndarray, item_words: np.ndarray, start: int
) -> int:
    """Return the length of the longest contiguous match with ``item_words`` aligned to ``words`` at ``start``."""
    overlap = words[max(start, 0) : start + len(item_words)]
    mismatches = np.flatnonzero(overlap != item_words[max(-start, 0) :][: len(overlap)])
    return int(np.diff(mismatches, prepend=-1, append=len(overlap)).max()) - 1


def _find_leak_matches(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return one row per contaminated document row and leaked item, with the document's ``row_key``."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.col("text").cast("string"),
        answer.cast("string").alias("answer"),
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))).first()[0]
        or 0
    )
    num_chunks = math.ceil(total_bytes / config.part_bytes)
    texts = select_id_and_text(docs)
    corpus_profile = profile_corpus(texts)

    match_dfs = [
        create_small_dataframe(
            docs.sparkSession, [], f"row_key struct<id long, text long>, {_LEAK_FIELDS}"
        )
    ]
    for chunk_id in range(num_chunks):
        chunk = (
            items.filter(F.pmod(F.xxhash64(*items.columns), num_chunks) == chunk_id)
            .toArrow()
            .sort_by("text")
        )
        passages, answers = (
            Passages.cut(chunk[name].combine_chunks()) for name in ("text", "answer")
        )
        if not len(passages.terms):
            continue
        space = fit_latent_space(
            passages.terms, corpus_profile, config.rank, config.seed
        )
        vectors = space.embed(passages.terms)
        norms = np.linalg.norm(vectors, axis=1).clip(1e-9)
        index = _BenchmarkIndex(
            chunk["item_id"].to_pylist(),
            passages,
            answers,
            space,
            vectors / norms[:, None],
            norms,
            config,
        )
        leaks = F.inline(
            make_text_udf(index.leaks, f"array<struct<{_LEAK_FIELDS}>>")("text")
        )
        # Round the cosine: in single precision, its last digits depend on which batch the window was in.
        match_dfs.append(
            checkpoint(
                texts.select(row_key(), leaks).withColumn(
                    "cosine", F.round("cosine", 3)
                )
            )
        )
    return reduce(DataFrame.union, match_dfs)
