"""Word shingle sets and their MinHash sketches for near-duplicate detection."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from gatecast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    reduce_segments,
    find_run_offsets,
    splitmix64_mix,
    expand_segment_indices,
)
from gatecast.llm.words import split_on_whitespace

Count = TypeVar("Count", int, np.ndarray, Column)

SKETCH_SCHEMA = "size long, fingerprint string, half_keys array<long>"


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's shingle set contains its distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two texts are near
    duplicates if their sets have a Jaccard similarity of at least ``percent``.

    Banding is tensored (Andoni and Indyk, "Efficient Algorithms for Substring Near Neighbor Problem"): a text has
    ``half_keys`` keys of ``hashes_per_half`` minhashes each, and every pair of them is the key of one LSH table.
    With the defaults, 60 minhashes cover 190 tables that would otherwise need 1,140.
    """

    shingle_words: int = 5
    percent: int = 80
    half_keys: int = 20
    hashes_per_half: int = 3

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.half_keys < 2
            or self.hashes_per_half < 1
        ):
            raise ValueError(f"{self} is out of range")

    def miss_chance(self, jaccard: float) -> float:
        """Return the false negative probability at this similarity: the chance that fewer than two half keys match."""
        match_probability = jaccard**self.hashes_per_half
        return (1 - match_probability) ** (self.half_keys - 1) * (
            1 + (self.half_keys - 1) * match_probability
        )

    def full_set(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )

    def is_enough(self, intersection_size: Count, size_sum: Count) -> Count:
        """Check whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return (intersection_size > 0) & (
            100 * intersection_size >= self.percent * (size_sum - intersection_size)
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as one flat array with per-text offsets."""
        shingles, offsets = self._shingle_hashes(texts)
        sorted_hashes = (
            np.sort(shingles[start:end]) for start, end in pairwise(offsets.tolist())
        )
        sets = [hashes[find_run_offsets(hashes)[:-1]] for hashes in sorted_hashes]
        return np.concatenate([shingles[:0], *sets]), lengths_to_offsets(
            [len(hashes) for hashes in sets]
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each shingle set's ``size``, ``fingerprint`` (shared only by identical sets) and ``half_keys``."""
        hashes, offsets = self.hashed_sets(texts)
        digests = (
            hashlib.blake2b(hashes[start:end], digest_size=16)
            for start, end in pairwise(offsets.tolist())
        )
        sizes = np.diff(offsets)
        fingerprints = pa.array([digest.hexdigest() for digest in digests], pa.string())
        half_keys = to_list_array(
            self._half_keys(hashes, offsets).ravel(),
            np.arange(len(offsets)) * self.half_keys,
        )
        return pa.StructArray.from_arrays(
            [sizes, fingerprints, half_keys], ["size", "fingerprint", "half_keys"]
        )

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_on_whitespace(pc.ascii_lower(texts))
        hashes = words.hashes()
        counts = np.minimum(
            words.counts, (words.counts - self.shingle_words + 1).clip(1)
        )
        text_indices, positions = expand_segment_indices(counts)
        starts = words.borders[text_indices] + positions
        text_ends = words.borders[text_indices + 1]
        shingles = hashes[starts]
        for step in range(1, self.shingle_words):
            extended = splitmix64_mix(shingles) + hashes.take(
                starts + step, mode="clip"
            )
            shingles = np.where(starts + step < text_ends, extended, shingles)
        return splitmix64_mix(shingles), lengths_to_offsets(counts)

    def _half_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each text's half keys. Each minhash permutes the hashes with its own odd multiplier."""
        num_hashes = self.half_keys * self.hashes_per_half
        factors = splitmix64_mix(
            np.arange(1, num_hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)
        minhashes = np.stack(
            [
                reduce_segments(np.minimum, shingles * factor, offsets)
                for factor in factors
            ],
            axis=1,
        )
        return (
            splitmix64_mix(minhashes)
            .reshape(-1, self.half_keys, self.hashes_per_half)
            .sum(axis=2)
            .view(np.int64)
        )
