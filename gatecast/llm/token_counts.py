"""Exact token counts for texts of any length, using overlap resynchronisation.

A large text is split into overlapping chunks, which are encoded with offsets in separate tasks. Near its ends, a
chunk may be encoded differently from the full text. Adjacent chunks are therefore merged within their overlap (the
*seam*) at a shared token boundary that is *stable*: the tokenizer provably splits there regardless of context.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from gatecast.llm.arrays import reduce_segments
from gatecast.llm.tables import select_id_and_text
from gatecast.llm.words import make_text_udf, to_utf8_buffer
from gatecast.operators.joins import lookup_join
from gatecast.session import checkpoint

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_OVERLAP_GROWTH_FACTOR = 8
_BOUNDARIES_PER_SEAM = 8
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_CHARS = 64
_WORDS_PER_CALL = 256
_BOUNDARIES = pa.map_(pa.int64(), pa.int64())
_SEAM_SCHEMA = pa.schema(
    {
        "digest": pa.string(),
        "seam": pa.int64(),
        "left": _BOUNDARIES,
        "right": _BOUNDARIES,
    }
)


class ByteLevelEncoder:
    """A byte-level BPE tokenizer, loaded from a ``tokenizers`` JSON file.

    The pre-tokenizer splits a text into runs of letters, digits, other symbols and whitespace, each with at most
    one leading space or apostrophe, and BPE never merges across those splits. The end of a run of letters, digits
    or non-whitespace characters is therefore stable, unless it falls inside a special token.
    Tokenizers that do not meet these assumptions are rejected.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        special_tokens = config.get("added_tokens") or []
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        alters_text = (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or config["model"].get("dropout")
        )
        has_context_sensitive_tokens = any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in special_tokens
        )
        if not uses_byte_level_regex or alters_text or has_context_sensitive_tokens:
            raise ValueError(
                f"{path} is no plain byte-level tokenizer, so no boundary can be proven stable"
            )
        self._margin = max(
            (len(token["content"]) for token in special_tokens), default=1
        )
        self._word_tokens: dict[str, int] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, chunk: str) -> Encoding:
        return self._tokenizer.encode(chunk, add_special_tokens=False)

    def stable_boundaries(
        self, chunk: str, encoding: Encoding, start: int, end: int
    ) -> Iterator[tuple[int, int]]:
        """Yield each stable boundary in ``chunk[start:end]`` as (character offset from ``start``, token offset).

        Positions near either end are skipped, because a special token may have been truncated there.
        """
        for position in range(
            start + self._margin, min(end, len(chunk)) - self._margin
        ):
            before = chunk[position - 1]
            after = chunk[position]
            if (before.isalnum() and not after.isalnum()) or (
                after.isspace() and not before.isspace()
            ):
                if encoding.char_to_word(position - 1) != encoding.char_to_word(
                    position
                ):
                    yield position - start, encoding.char_to_token(position)

    def count(self, chunks: pa.Array) -> pa.Array:
        """Count the tokens in each chunk. Word ends are stable, so a task encodes each distinct word only once."""
        data, chunk_offsets = to_utf8_buffer(chunks)
        is_boundary = _mark_word_ends(data)
        is_boundary[chunk_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        counts = self._count_words(encoded.dictionary.to_numpy(zero_copy_only=False))
        return pa.array(
            reduce_segments(
                np.add,
                counts[encoded.indices.to_numpy()],
                np.searchsorted(word_offsets, chunk_offsets),
            )
        )

    def _count_words(self, words: np.ndarray) -> np.ndarray:
        cache = self._word_tokens
        token_counts = np.array([cache.get(word, -1) for word in words], np.int64)
        cache_misses = np.flatnonzero(token_counts < 0)
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                words[indices].tolist(), is_pretokenized=True, add_special_tokens=False
            )
            token_counts[indices] = np.bincount(
                encoding.word_ids, minlength=len(indices)
            )
        if len(cache) < _WORD_CACHE_SIZE:
            new_entries = zip(words[cache_misses], token_counts[cache_misses].tolist())
            cache.update(
                (word, count)
                for word, count in new_entries
                if len(word) <= _MAX_CACHED_WORD_CHARS
            )
        return token_counts


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = 65_536,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (chunks merged) for each row of ``docs``.

    The count equals that of tokenizing the full text without adding BOS or EOS tokens; each special token in the
    text counts as one. The tokenizer defaults to ``byte_bpe_50k.json`` in the directory ``$TOKENIZER_DIR``.
    If adjacent chunks cannot be aligned, the text is retried with eight times the overlap, until at worst it is
    a single chunk. Null and empty texts count as 0, and empty input gives empty output. Only multi-chunk texts are
    shuffled, and they are deduplicated before encoding.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    encoder = ByteLevelEncoder(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    texts = select_id_and_text(docs).withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    )
    is_large = F.col("n_bytes") > chunk_chars + overlap_chars
    n_tokens = make_text_udf(encoder.count, "long")("text").alias("n_tokens")
    small_counts = texts.filter(~is_large).select(
        "doc_id", "n_bytes", n_tokens, F.lit(1).cast("long").alias("n_chunks")
    )

    large_texts = checkpoint(
        texts.filter(is_large).withColumn("digest", F.sha2("text", 256))
    )
    pending = large_texts.select("digest", "text").dropDuplicates(["digest"])
    finished = []
    while True:
        merged = checkpoint(
            _merge_chunk_counts(
                _encode_chunks(pending, encoder, chunk_chars, overlap_chars)
            )
        )
        finished.append(merged.filter("aligned").drop("aligned"))
        failed = merged.filter("NOT aligned").select("digest")
        if failed.isEmpty():
            break
        pending = lookup_join(pending, failed, "digest", how="left_semi")
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 4 * overlap_chars)
    large_counts = lookup_join(
        large_texts.drop("text"), reduce(DataFrame.unionByName, finished), "digest"
    )
    return small_counts.unionByName(large_counts.drop("digest"))


def _encode_chunks(
    texts: DataFrame, encoder: ByteLevelEncoder, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Emit two rows per chunk, one for each adjacent seam, mapping stable boundaries to token offsets in the chunk.

    A chunk is the ``right`` side of the preceding seam and the ``left`` side of the following one. The start and
    end of the text are treated as seams with a single boundary and zero tokens on their outer side.
    """

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            starts = range(0, max(len(row["text"]) - overlap_chars, 1), chunk_chars)
            for index, start in enumerate(starts):
                chunk = row["text"][start : start + chunk_chars + overlap_chars]
                record = {
                    "digest": row["digest"],
                    "number": index,
                    "is_last": start == starts[-1],
                    "chunk": chunk,
                }
                yield pa.RecordBatch.from_pylist([record])

    def find_boundaries(
        chunk: str, encoding: Encoding, start: int
    ) -> list[tuple[int, int]]:
        boundaries = encoder.stable_boundaries(
            chunk, encoding, start, start + overlap_chars
        )
        return list(islice(boundaries, _BOUNDARIES_PER_SEAM))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sentinel = [(0, 0)]
        for row in _iter_rows(batches):
            chunk = row["chunk"]
            index = row["number"]
            encoding = encoder.encode(row["chunk"])
            before = (
                {"right": find_boundaries(chunk, encoding, 0)}
                if index
                else {"left": sentinel, "right": sentinel}
            )
            if row["is_last"]:
                after = {"left": [(0, len(encoding))], "right": sentinel}
            else:
                after = {"left": find_boundaries(chunk, encoding, chunk_chars)}
            seams = [row | before | {"seam": index}, row | after | {"seam": index + 1}]
            yield pa.RecordBatch.from_pylist(seams, _SEAM_SCHEMA)

    chunks = texts.mapInArrow(
        split_into_chunks, "digest string, number long, is_last boolean, chunk string"
    )
    seam_ddl = "digest string, seam long, left map<long, long>, right map<long, long>"
    return chunks.repartition("digest", "number").mapInArrow(encode, seam_ddl)


def _merge_chunk_counts(seam_sides: DataFrame) -> DataFrame:
    """Return ``n_tokens`` and ``n_chunks`` per text, and whether every seam is ``aligned`` at a shared boundary.

    Each chunk contributes the tokens between its two merge points: the later token offset minus the earlier one.
    """
    seams = seam_sides.groupBy("digest", "seam").agg(
        *(F.first(side, True).alias(side) for side in ("left", "right"))
    )
    merge_point = F.array_min(
        F.array_intersect(F.map_keys("left"), F.map_keys("right"))
    )
    token_delta = F.try_element_at("left", merge_point) - F.try_element_at(
        "right", merge_point
    )
    return seams.groupBy("digest").agg(
        F.sum(token_delta).alias("n_tokens"),
        (F.count("*") - 1).alias("n_chunks"),
        F.every(merge_point.isNotNull()).alias("aligned"),
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows individually, so that only one large text at a time is materialised as a Python string."""
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a character known not to be whitespace."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    # In UTF-8, all non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    may_follow_space = (
        (padded[2:] <= 0x20)
        | (padded[1:-1] == 0xC2)
        | ((padded[:-2] >= 0xE1) & (padded[:-2] <= 0xE3))
    )
    return np.append((data == 0x20) | (data == 0x0A), False) & ~may_follow_space
