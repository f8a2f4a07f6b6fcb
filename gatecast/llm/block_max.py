"""Exact nearest neighbour search over sparse vectors using a block-max inverted index.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gatecast.llm.arrays import (
    reduce_segments,
    find_run_offsets,
    expand_segment_indices,
)

BLOCK_ROWS = 64


@dataclass(frozen=True)
class BlockMaxIndex:
    """Posting lists split into *segments*: the postings of one term within one block of ``BLOCK_ROWS`` rows.

    Each segment stores its maximum weight, giving an upper bound on block scores without reading any postings.
    Bounds are tightest when similar rows have adjacent indices.
    """

    term_segments: np.ndarray
    segment_blocks: np.ndarray
    segment_maxima: np.ndarray
    segment_postings: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        vocabulary_size: int,
    ) -> BlockMaxIndex:
        """Build the index from unique (row, term) entries with positive weights."""
        order = np.lexsort((rows, terms))
        (blocks, positions), terms, weights = (
            np.divmod(rows[order], BLOCK_ROWS),
            terms[order],
            weights[order],
        )
        offsets = find_run_offsets(terms.astype(np.int64) << 32 | blocks)
        term_segments = np.searchsorted(
            terms[offsets[:-1]], np.arange(vocabulary_size + 1)
        )
        maxima = reduce_segments(np.maximum, weights, offsets)
        return cls(
            term_segments,
            blocks[offsets[:-1]],
            maxima,
            offsets,
            positions.astype(np.uint8),
            weights,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive inner product with the query vector, and their scores.

        Ties are broken by lowest row index. Blocks are scanned in growing batches by descending upper bound.
        Once there are ``k`` results, blocks whose bound is below the k-th score are pruned.
        """
        term_idx, positions = expand_segment_indices(
            self.term_segments[terms + 1] - self.term_segments[terms]
        )
        segments = self.term_segments[terms][term_idx] + positions
        query_weights = weights[term_idx]
        blocks = self.segment_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self.segment_maxima[segments]
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 4
        while len(pending):
            batch_blocks = np.sort(pending[:batch_size])
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            selected = np.flatnonzero(np.isin(blocks, batch_blocks, kind="table"))
            starts = self.segment_postings[segments[selected]]
            ends = self.segment_postings[segments[selected] + 1]
            segment_idx, positions = expand_segment_indices(ends - starts)
            postings = starts[segment_idx] + positions
            bins = (
                np.searchsorted(batch_blocks, blocks[selected])[segment_idx]
                * BLOCK_ROWS
                + self.places[postings]
            )
            batch_scores = np.bincount(
                bins, query_weights[selected][segment_idx] * self.weights[postings]
            )
            hits = np.flatnonzero(
                batch_scores >= scores[-1] if len(scores) == k else batch_scores
            )
            rows = np.concatenate(
                [
                    rows,
                    batch_blocks[hits // BLOCK_ROWS] * BLOCK_ROWS + hits % BLOCK_ROWS,
                ]
            )
            scores = np.concatenate([scores, batch_scores[hits]])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(top_k) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return rows, scores
