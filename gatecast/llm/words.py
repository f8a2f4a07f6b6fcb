"""Vectorised tokenisation and word hashing for Arrow text batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gatecast.llm.arrays import (
    lengths_to_offsets,
    reduce_segments,
    find_run_offsets,
    splitmix64_mix,
    expand_segment_indices,
)

# Intermediate arrays use tens of bytes per byte of text, so batches are processed in slices to limit memory use.
SLICE_BYTES = 2**20

_NOT_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_NOT_PUNCTUATION = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``slice_bytes`` each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in pairwise(
        find_run_offsets(lengths_to_offsets(lengths)[:-1] // slice_bytes)
    ):
        yield slice(int(start), int(end))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column. ``func`` must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
            or [func(texts)]
        )

    return F.arrow_udf(apply, return_type)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte window starting at each position as a uint64, zero-padded past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Tokenised texts, stored as byte ranges of ``data``. ``borders[i]`` is the index of the first word of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.borders)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        windows = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        sums = splitmix64_mix(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        word_idx, chunk_idx = expand_segment_indices(n_tail_chunks)
        word_idx = long_idx[word_idx]
        offsets = 8 * (chunk_idx + 1)
        tail_chunks = (
            windows[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        sums[long_idx] += reduce_segments(
            np.add,
            splitmix64_mix(splitmix64_mix(tail_chunks) + offsets.view(np.uint64)),
            lengths_to_offsets(n_tail_chunks),
        )
        return splitmix64_mix(sums)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = to_utf8_buffer(texts)
    return _find_word_spans(
        data, offsets, _classify_bytes(data, _NOT_WHITESPACE), breaks=offsets
    )


def extract_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words without punctuation. Each kana or CJK ideograph is treated as one word."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    in_word = _classify_bytes(data, _NOT_PUNCTUATION)
    lead_byte_idx = np.flatnonzero((data == 0xC2) | (data >= 0xE2))
    prefixes = data[lead_byte_idx].astype(np.int32) << 8 | data[lead_byte_idx + 1]
    # Detect Latin-1 symbols, general and CJK punctuation, and kana and ideographs by their first two UTF-8 bytes.
    symbols = lead_byte_idx[prefixes <= 0xC2BF]
    punctuation = lead_byte_idx[np.isin(prefixes, (0xE280, 0xE281, 0xE380))]
    ideographs = lead_byte_idx[(prefixes > 0xE380) & (prefixes <= 0xE9BF)]
    in_word[symbols[:, None] + np.arange(2)] = False
    in_word[punctuation[:, None] + np.arange(3)] = False
    return _find_word_spans(
        data,
        offsets,
        in_word,
        breaks=np.concatenate([offsets, ideographs, ideographs + 3]),
    )


def _classify_bytes(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(lookup_table), bool)


def _find_word_spans(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, breaks: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[breaks] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
