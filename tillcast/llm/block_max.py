"""Exact nearest-neighbour search by cosine similarity using a block-max inverted index (after Ding and Suel, 2011).

Indexed vectors are grouped into blocks, and each term's posting list is split at block boundaries into *segments* that
store their maximum weight. These maxima give an upper bound on a query's similarity to any vector in a block. Blocks
are scanned in descending order of bound and pruned once their bound falls below the current k-th best score.
"""

from __future__ import annotations

import numpy as np

from tillcast.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    segment_sums,
    split_by_cost,
)
from tillcast.llm.term_vectors import TopKMatches, SparseVectors

BLOCK_SIZE = 32

# Round cosine similarities so that equal scores tie regardless of summation order.
COSINE_DECIMALS = 12

_POSTINGS_PER_STRIP = 1 << 21


class BlockMaxIndex:
    """Index of unit vectors with non-negative weights. Bounds are tighter when ``order`` clusters similar vectors."""

    def __init__(
        self,
        vectors: SparseVectors,
        vocab_size: int,
        order: np.ndarray,
        block_size: int = BLOCK_SIZE,
    ):
        self.order = order
        self.block_size = block_size
        self.blocks = vectors.count // block_size + 1
        postings = vectors.pick(order).inverted(vocab_size)
        block_ids, positions = np.divmod(postings.terms, block_size)
        keys, starts = np.unique(
            owners(postings.offsets) * self.blocks + block_ids, return_index=True
        )
        self.segments = SparseVectors(
            positions.astype(np.int32),
            postings.values,
            np.append(starts, len(block_ids)),
        )
        term_offsets = lengths_to_offsets(
            np.bincount(keys // self.blocks, minlength=vocab_size)
        )
        self.maxima = SparseVectors(
            keys % self.blocks,
            np.maximum.reduceat(postings.values, starts),
            term_offsets,
        )
        self.holders = np.diff(postings.offsets)
        self.blocks_read = 0

    def nearest(self, queries: SparseVectors, k: int) -> SparseVectors:
        """Return the IDs and cosine similarities of the ``k`` nearest vectors to each unit-length query, best first.

        Ties are broken by lowest ID. Vectors that share no terms with the query are excluded.
        """
        top_k = TopKMatches(queries.count, k, 0.0)
        costs = (
            segment_sums(self.holders[queries.terms], queries.offsets)
            + self.blocks * self.block_size
        )
        for batch in split_by_cost(costs, _POSTINGS_PER_STRIP):
            matches = self._search(queries.pick(np.arange(queries.count)[batch]), k)
            top_k.offer(matches.queries + batch.start, matches.ids, matches.scores)
        return SparseVectors(
            top_k.ids,
            top_k.scores,
            lengths_to_offsets(np.bincount(top_k.queries, minlength=queries.count)),
        )

    def _search(self, queries: SparseVectors, k: int) -> TopKMatches:
        top_k = TopKMatches(queries.count, k, 0.0)
        sizes = np.diff(self.maxima.offsets)[queries.terms]
        segments = concat_ranges(self.maxima.offsets[queries.terms], sizes)
        weights = queries.values.repeat(sizes)
        query_block_ids = (
            owners(queries.offsets).repeat(sizes) * self.blocks
            + self.maxima.terms[segments]
        )
        bounds = np.bincount(
            query_block_ids,
            weights * self.maxima.values[segments],
            queries.count * self.blocks,
        )
        bounds = bounds.reshape(-1, self.blocks).round(COSINE_DECIMALS)
        scan_size = 1
        while (is_candidate := (bounds > 0) & (bounds >= top_k.bars[:, None])).any():
            scan_size = min(2 * scan_size, self.blocks)
            selected = np.flatnonzero(
                is_candidate
                & (
                    bounds
                    >= np.partition(bounds, -scan_size, axis=1)[:, -scan_size, None]
                )
            )
            row_lookup = np.full(bounds.size, -1)
            row_lookup[selected] = np.arange(len(selected))
            scan_indices = np.flatnonzero(row_lookup[query_block_ids] >= 0)
            postings = self.segments.pick(segments[scan_indices])
            source_indices = scan_indices[owners(postings.offsets)]
            score_indices = (
                row_lookup[query_block_ids[source_indices]] * self.block_size
                + postings.terms
            )
            scores = np.bincount(
                score_indices, weights[source_indices] * postings.values
            )
            rows, positions = np.divmod(hits := np.flatnonzero(scores), self.block_size)
            query_ids, block_ids = np.divmod(selected[rows], self.blocks)
            top_k.offer(
                query_ids,
                self.order[block_ids * self.block_size + positions],
                scores[hits].round(COSINE_DECIMALS),
            )
            bounds.put(selected, 0)
            self.blocks_read += len(selected)
        return top_k
