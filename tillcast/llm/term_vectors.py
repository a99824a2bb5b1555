"""Shared data structures for term-based search operators: sparse vectors and a per-query top-k accumulator."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillcast.llm.arrays import (
    ArrowColumn,
    unpack_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    segment_sums,
    to_list_array,
)

# A term is a run of non-separators: ASCII letters, digits and any non-ASCII characters.
TERM_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format: vector ``i`` has the ``terms`` and ``values`` at ``offsets[i]:offsets[i + 1]``."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counting(cls, terms: np.ndarray, offsets: np.ndarray) -> SparseVectors:
        """Build a term frequency vector for each segment, sorted by term id. Negative ids are ignored."""
        valid_idx = np.flatnonzero(terms >= 0)
        packed_keys, counts = np.unique(
            (owners(offsets)[valid_idx] << 32) + terms[valid_idx], return_counts=True
        )
        return cls(
            packed_keys & 0xFFFFFFFF,
            counts,
            packed_keys.searchsorted(np.arange(len(offsets)) << 32),
        )

    @classmethod
    def of_lists(cls, terms: ArrowColumn, values: ArrowColumn) -> SparseVectors:
        """Build vectors from Arrow list columns of term ids and values."""
        (term_ids, offsets), flat_values = (
            unpack_list_array(terms),
            unpack_list_array(values)[0],
        )
        return cls(
            term_ids.astype(np.int64),
            flat_values.astype(np.result_type(flat_values, np.int64)),
            offsets,
        )

    def as_lists(self) -> list[pa.Array]:
        """Return the terms and their counts as two Arrow list columns."""
        return [
            to_list_array(values.astype(np.int32), self.offsets)
            for values in (self.terms, self.values)
        ]

    @property
    def count(self) -> int:
        """The number of vectors."""
        return len(self.offsets) - 1

    def squares(self) -> np.ndarray:
        """Return the squared L2 norm of each vector."""
        return segment_sums(self.values.astype(float) ** 2, self.offsets)

    def pick(self, indices: np.ndarray) -> SparseVectors:
        """Select vectors by index. Indices may repeat."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        entry_idx = concat_ranges(self.offsets[indices], sizes)
        return SparseVectors(
            self.terms[entry_idx], self.values[entry_idx], lengths_to_offsets(sizes)
        )

    def inverted(self, vocab_size: int) -> SparseVectors:
        """Build an inverted index with a posting list of vector indices and values for each of ``vocab_size`` terms."""
        order = self.terms.astype(np.min_scalar_type(vocab_size)).argsort(kind="stable")
        doc_freqs = np.bincount(self.terms, minlength=vocab_size)
        return SparseVectors(
            owners(self.offsets)[order],
            self.values[order],
            lengths_to_offsets(doc_freqs),
        )


class TopKMatches:
    """Tracks each query's top ``count`` matches scoring above ``floor``, sorted by query, descending score, then id.

    ``bars`` holds each query's score threshold for new candidates, which is ``floor`` until it has ``count`` matches.
    """

    def __init__(self, num_queries: int, count: int, floor: float):
        self.count = count
        self.floor = floor
        self.bars = np.full(num_queries, floor)
        self.queries = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)
        self.scores = np.full(0, floor)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate matches into the current top-k and update the score thresholds."""
        eligible_idx = np.flatnonzero(
            (scores > self.floor) & (scores >= self.bars[queries])
        )
        current = (self.queries, self.ids, self.scores)
        candidates = (queries, ids, scores)
        queries, ids, scores = (
            np.append(old, new[eligible_idx]) for old, new in zip(current, candidates)
        )
        order = np.lexsort((ids, -scores, queries))
        ranks = concat_ranges(1, np.bincount(queries))
        top_k_idx = order[ranks <= self.count]
        kth_idx = order[ranks == self.count]
        self.queries, self.ids, self.scores = (
            queries[top_k_idx],
            ids[top_k_idx],
            scores[top_k_idx],
        )
        self.bars[queries[kth_idx]] = scores[kth_idx]
