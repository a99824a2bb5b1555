"""Vectorised counting of word id sequences in a HAT-trie (Askitis and Sinha, 2007).

Sequences are the columns of a zero-padded matrix of non-negative ids. Nearly all of them are stored in hash
containers small enough to fit in the CPU cache. The trie above the containers stays shallow and keeps them ordered,
so spilling a sorted run only requires sorting each container.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np

from tillcast.functions.batches import splitmix64
from tillcast.llm.arrays import lengths_to_offsets

BURST_SIZE = 1 << 15

SequenceCounts = tuple[np.ndarray, np.ndarray]


class HatTrie:
    """Trie node that range-partitions sequences by first word id. ``edges`` holds each child's lower bound.

    A container with more than ``burst_size`` sequences bursts (splits) at its median first word. If at least half of
    its sequences start with that word, the word gets a dedicated node that stores only their suffixes.
    """

    def __init__(self, width: int, burst_size: int = BURST_SIZE):
        self.width, self.burst_size = width, burst_size
        self.edges: list[int] = [0]
        self.children: list[HatTrie | HashContainer] = [HashContainer(width)]

    def __len__(self) -> int:
        return sum(map(len, self.children))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add positive counts for a batch of sequences, which may contain duplicates."""
        child_indices = (np.searchsorted(self.edges, keys[0], "right") - 1).astype(
            np.min_scalar_type(len(self.edges))
        )
        order = child_indices.argsort(kind="stable")
        offsets = lengths_to_offsets(np.bincount(child_indices))
        # Iterate in reverse so that a burst does not shift the indices of unprocessed children.
        for index in np.flatnonzero(np.diff(offsets))[::-1].tolist():
            child = self.children[index]
            key_indices = order[offsets[index] : offsets[index + 1]]
            child.add(
                keys[-child.width :].take(key_indices, axis=1), counts[key_indices]
            )
            if isinstance(child, HashContainer) and len(child) > self.burst_size:
                self._burst(index)

    def in_order(self) -> Iterator[SequenceCounts]:
        """Yield all sequences in ascending order with their counts, one container at a time."""
        for edge, child in zip(self.edges, self.children):
            if isinstance(child, HashContainer):
                keys, counts = child.entries()
                order = np.lexsort(keys[::-1])
                yield keys.take(order, axis=1), counts[order]
            else:
                yield from (
                    (np.insert(keys, 0, edge, axis=0), counts)
                    for keys, counts in child.in_order()
                )

    def _burst(self, index: int) -> None:
        keys, counts = self.children[index].entries()
        median = int(np.partition(keys[0], len(counts) // 2)[len(counts) // 2])
        edges = [median]
        children = [HashContainer(self.width), HashContainer(self.width)]
        if self.width > 1 and 2 * np.count_nonzero(keys[0] == median) >= len(counts):
            edges.append(median + 1)
            children.insert(1, HatTrie(self.width - 1, self.burst_size))
        self.edges[index + 1 : index + 1], self.children[index : index + 1] = (
            edges,
            children,
        )
        self.add(keys, counts)


class HashContainer:
    """Open-addressing hash table that maps sequences to counts. A count of 0 marks an empty slot."""

    def __init__(self, width: int):
        self.width = width
        self._clear(1)

    def __len__(self) -> int:
        return self.size

    def entries(self) -> SequenceCounts:
        """Return the sequences and their counts in arbitrary order."""
        occupied = np.flatnonzero(self.counts > 0)
        return self.keys.take(occupied, axis=1), self.counts[occupied]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts by vectorised probing. If distinct keys collide on an empty slot, all but one keep probing."""
        if (min_capacity := 3 * (self.size + len(counts)) // 2) >= len(self.counts):
            keys, counts = (
                np.concatenate(arrays, axis=-1)
                for arrays in zip(self.entries(), (keys, counts))
            )
            self._clear(1 << min_capacity.bit_length())
        slots, step = hash_sequences(keys), 0
        while len(slots):
            slots = (slots + step) & (len(self.counts) - 1)
            step = step + 1
            free = np.flatnonzero(self.counts[slots] == 0)
            is_equal = True
            for stored, incoming in zip(self.keys, keys):
                stored[slots[free]] = incoming[free]
                is_equal &= stored[slots] == incoming
            np.add.at(self.counts, slots, counts * is_equal)
            pending = np.flatnonzero(~is_equal)
            keys, counts, slots = (
                keys.take(pending, axis=1),
                counts[pending],
                slots[pending],
            )
        self.size = int(np.count_nonzero(self.counts))

    def _clear(self, capacity: int) -> None:
        self.keys, self.counts, self.size = (
            np.zeros((self.width, capacity), np.int64),
            np.zeros(capacity, np.int64),
            0,
        )


def hash_sequences(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each sequence."""
    return reduce(lambda hashes, ids: splitmix64(hashes + ids), keys, 0)


def merge_sorted_runs(sequences: np.ndarray, counts: np.ndarray) -> SequenceCounts:
    """Merge concatenated sorted runs (one sequence per row) and sum the counts of duplicate sequences."""
    # Big-endian bytes preserve the rows' lexicographic order, and the stable sort only has to merge the existing runs.
    order = (
        sequences.astype(">i8")
        .view(f"S{8 * sequences.shape[1]}")
        .ravel()
        .argsort(kind="stable")
    )
    merged = sequences.take(order, axis=0)
    starts = np.flatnonzero(
        np.append(True, reduce(np.logical_or, (merged[1:] != merged[:-1]).T))
    )
    return merged.take(starts, axis=0), np.add.reduceat(counts[order], starts)
