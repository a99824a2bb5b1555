"""Near-duplicate detection for embeddings, by collision counting over sorted one-dimensional projections.

Two unit vectors collide in a random projection if one falls in a window centred on the other. For a pair at the
similarity threshold, the collision count is binomial, which determines the minimum count for the target recall.
Cosine similarity is computed only for candidate pairs that reach that count.

A window is a contiguous range of a sorted projection, so it is the difference of two prefixes. Prefixes are stored as
bitsets, and collisions are counted for 64 pairs at a time. Each label is partitioned into blocks along one additional
sorted projection, the *sweep*. Two blocks are compared in a tile only if they lie within a wide window of each other.
Tiles return counts and spanning stars, never the matching pairs.

Each window covers a fixed fraction of a label's rows, so counting, unlike verification, is quadratic in label size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, batched, product
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import lengths_to_offsets
from tillcast.llm.components import (
    connected_components,
    merge_labels,
    with_component_id,
)
from tillcast.llm.vectors import unit_vectors, valid_vector_or_null, vector_matrix
from tillcast.operators.lookup import Lookup
from tillcast.operators.ranking import number_rows
from tillcast.session import checkpoint

BLOCK_ROWS = 8192

# Candidate window half-widths, as multiples of the distance between two unit vectors at the similarity threshold.
_CANDIDATE_WIDTHS = [tenths / 10 for tenths in range(5, 31)]
_MAX_PROJECTIONS = 128

_BITSET_ROWS, _STRIP_ROWS = 1024, 256
_GROUP_KEY = ["label", "dimension"]


class Calibration(NamedTuple):
    """Filter parameters: number of projections, collision window half-width and minimum collision count."""

    projections: int
    half_window: float
    required: int


@dataclass(frozen=True)
class CollisionFilter:
    """Candidate filter that accepts pairs with cosine similarity >= ``threshold`` with probability >= ``recall``.

    The false negative budget is split evenly between collision counting and the sweep.
    """

    threshold: float
    recall: float = 0.999999
    false_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if not all(
            0 < value < 1 for value in (self.threshold, self.recall, self.false_rate)
        ):
            raise ValueError(
                "Threshold, recall and false rate must lie between 0 and 1."
            )

    @property
    def calibration(self) -> Calibration:
        """The parameters with the fewest projections that accept at most ``false_rate`` of orthogonal pairs."""
        candidates = {}
        distance = math.sqrt(2 - 2 * self.threshold)
        for trials, width in product(
            range(4, _MAX_PROJECTIONS + 1, 4), _CANDIDATE_WIDTHS
        ):
            near_pmf, far_pmf = (
                _binomial_pmf(trials, math.erf(width * scale))
                for scale in (1 / math.sqrt(2), distance / 2)
            )
            min_collisions = sum(
                cdf <= (1 - self.recall) / 2 for cdf in accumulate(near_pmf)
            )
            candidates[sum(far_pmf[min_collisions:])] = Calibration(
                trials, width * distance, min_collisions
            )
            if min(candidates) <= self.false_rate:
                break
        return candidates[min(candidates)]

    @property
    def sweep_window(self) -> float:
        """The distance along the sweep projection within which two vectors must be compared."""
        return NormalDist().inv_cdf(1 - (1 - self.recall) / 4) * math.sqrt(
            2 - 2 * self.threshold
        )

    def sweep(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's position along the sweep projection."""
        positions = np.zeros(len(vectors))
        dimensions = vectors.value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            direction = np.random.default_rng([self.seed, 1]).standard_normal(dimension)
            mask = dimensions == dimension
            positions[mask] = unit_vectors(vectors.filter(mask)) @ direction
        return pa.array(positions)


def near_duplicates(
    embeddings: DataFrame,
    test: CollisionFilter,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's integer ``key``, ``n_links``, ``component_id`` (its component's minimum key) and ``kept``.

    Rows are linked if they share a ``label`` (when given) and dimension, and their double-precision cosine similarity
    meets the threshold. Rows with a null key or label, or a null, empty, zero or non-finite vector, are never linked.
    Rows with a null key have a null component and are kept. Exact duplicates link to each other, and rows with the same
    key share a component. Other columns are ignored, and empty input gives an empty result.
    """
    label_col = F.col(label) if label else F.lit(0)
    df = embeddings.select(
        F.col(key).cast("long").alias("id"),
        label_col.alias("label"),
        valid_vector_or_null(embeddings, vector).alias("vector"),
    )
    digest = F.concat_ws(
        ":", *[F.hex(F.xxhash64(F.lit(seed), "label", "vector")) for seed in (1, 2)]
    )
    is_valid = F.expr("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    df = df.withColumn("digest", F.when(is_valid, digest))
    sweep_udf = F.arrow_udf(lambda vectors: test.sweep(vectors), "double")
    distinct_vectors = checkpoint(
        df.dropna(subset="digest")
        .groupBy("digest", "label", F.size("vector").alias("dimension"))
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        .withColumn("place", sweep_udf("vector"))
    )

    link_tile = partial(_link_duplicates_in_tile, test, test.calibration)
    tiles = _tiles(distinct_vectors, test, block_rows).groupBy(
        *_GROUP_KEY, "low", "high"
    )
    linked = checkpoint(
        tiles.applyInArrow(
            lambda tile: link_tile(tile),
            "digest string, id long, root long, links long",
        )
    )

    exact_duplicates = distinct_vectors.filter("copies > 1").select(
        "digest", "id", F.col("copies") - 1
    )
    link_counts = linked.drop("root").union(exact_duplicates).groupBy("digest")
    link_counts = Lookup(
        link_counts.agg(F.min("id").alias("first_id"), F.sum("links").alias("n_links")),
        ["digest"],
    )
    with_counts = checkpoint(
        link_counts.attach(df.select("id", "digest"), spread_by=["id"]).drop("digest")
    )
    components = connected_components(
        linked.select("id", "root").union(with_counts.select("id", "first_id"))
    )
    return with_component_id(with_counts.fillna(0, "n_links"), components).select(
        F.col("id").alias(key),
        "n_links",
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _binomial_pmf(trials: int, p: float) -> list[float]:
    return [
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials + 1)
    ]


def _tiles(
    distinct_vectors: DataFrame, test: CollisionFilter, block_rows: int
) -> DataFrame:
    """Replicate each vector to the tiles (``low``, ``high``) pairing its ``block`` with blocks in the sweep window."""
    ranked = number_rows(
        distinct_vectors,
        ["place", "digest"],
        "rank",
        by=_GROUP_KEY,
        start=0,
        as_type="bigint",
    )
    blocked = ranked.withColumn("block", F.expr(f"rank DIV {block_rows}"))
    spans = checkpoint(
        blocked.groupBy(*_GROUP_KEY, "block").agg(
            F.array(F.min("place"), F.max("place")).alias("span")
        )
    )
    block_pairs = spans.join(spans.toDF(*_GROUP_KEY, "other", "other_span"), _GROUP_KEY)
    block_pairs = block_pairs.filter(
        F.expr("greatest(other_span[0] - span[1], span[0] - other_span[1])")
        <= test.sweep_window
    )
    neighbours = Lookup(
        block_pairs.groupBy(*_GROUP_KEY, "block").agg(
            F.collect_list("other").alias("others")
        ),
        [*_GROUP_KEY, "block"],
    )
    paired = neighbours.attach(blocked, spread_by=["digest"]).withColumn(
        "other", F.explode("others")
    )
    tile_key = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    return paired.select(
        *_GROUP_KEY, *tile_key, "block", "digest", "id", "copies", "vector"
    )


class SortedProjections:
    """Sorted index of projected vectors (one row per projection), with window bounds around each of ``centres``."""

    def __init__(self, projected: np.ndarray, centres: np.ndarray, half_width: float):
        self.orders = projected.argsort(axis=1)
        sorted_values = np.take_along_axis(projected, self.orders, axis=1)
        self.firsts, self.ends = (
            np.array(
                [
                    values.searchsorted(bound, side)
                    for values, bound in zip(sorted_values, bounds)
                ]
            )
            for bounds, side in (
                (centres - half_width, "left"),
                (centres + half_width, "right"),
            )
        )

    def passing(self, min_collisions: int, start: int, num_centres: int) -> np.ndarray:
        """Return bitsets of the vectors from ``start`` that reach ``min_collisions``, for the first ``num_centres``.

        The binary counters are initialised so that only counts of at least ``min_collisions`` overflow the highest bit.
        """
        bitsets = self._windows(start, num_centres)
        num_bits = len(self.orders).bit_length()
        for bit in range(num_bits):
            bitsets = _carry_save_add(
                bitsets, ~np.uint64(0) if -min_collisions >> bit & 1 else np.uint64(0)
            )
        return reduce(np.bitwise_or, bitsets)

    def _windows(self, start: int, num_centres: int) -> Iterator[np.ndarray]:
        for order, first, end in zip(
            self.orders - start,
            self.firsts[:, :num_centres],
            self.ends[:, :num_centres],
        ):
            is_member = (order >= 0) & (order < _BITSET_ROWS)
            members = order.compress(is_member).astype(np.uint64)
            prefix_counts = lengths_to_offsets(is_member)
            prefixes = np.zeros((len(members) + 1, _BITSET_ROWS // 64), np.uint64)
            prefixes[np.arange(1, len(prefixes)), members // 64] = (
                np.uint64(1) << members % 64
            )
            prefixes = prefixes.cumsum(axis=0)
            yield prefixes.take(prefix_counts[end], axis=0) ^ prefixes.take(
                prefix_counts[first], axis=0
            )


def _carry_save_add(
    bitsets: Iterable[np.ndarray], sum_bits: np.ndarray
) -> Iterator[np.ndarray]:
    """Add bitsets to the bit plane ``sum_bits``, two at a time, and yield the carries for the next plane."""
    for left, *right in batched(bitsets, 2):
        right = right[0] if right else np.uint64(0)
        half_sum = left ^ right
        yield left & right | sum_bits & half_sum
        sum_bits = sum_bits ^ half_sum


def _iter_candidate_pairs(
    projected: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
    calibration: Calibration,
) -> Iterator:
    """Yield batches of (queries, targets, candidate pair mask). Pairs within a single block are emitted only once."""
    index = SortedProjections(
        projected[:, targets], projected[:, queries], calibration.half_window
    )
    for start in range(0, len(targets), _BITSET_ROWS):
        target_batch = targets[start : start + _BITSET_ROWS]
        bitsets = index.passing(
            calibration.required, start, queries.searchsorted(target_batch[-1])
        )
        candidate_rows = np.flatnonzero(bitsets.any(axis=1))
        for strip in np.split(
            candidate_rows, range(_STRIP_ROWS, len(candidate_rows), _STRIP_ROWS)
        ):
            is_candidate = np.unpackbits(
                bitsets[strip].view(np.uint8),
                axis=1,
                count=len(target_batch),
                bitorder="little",
            ).view(bool)
            is_candidate &= queries[strip, None] < target_batch
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            yield queries[strip][row_mask], target_batch[column_mask], is_candidate[
                np.ix_(row_mask, column_mask)
            ]


def _link_duplicates_in_tile(
    test: CollisionFilter, calibration: Calibration, tile: pa.Table
) -> pa.Table:
    """Return the number of linked rows and the local component root for each vector with a match in the tile."""
    tile = tile.sort_by([("block", "ascending"), ("id", "ascending")])
    ids, copies, block = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    matrix, norms = vector_matrix(tile["vector"])
    directions = np.random.default_rng([test.seed, 0]).standard_normal(
        (calibration.projections, matrix.shape[1])
    )
    queries, targets = (
        np.flatnonzero(block == tile[name][0].as_py()) for name in ("low", "high")
    )
    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for left, right, is_candidate in _iter_candidate_pairs(
        directions @ matrix.T / norms, queries, targets, calibration
    ):
        similarities = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        )
        is_match = is_candidate & (similarities >= test.threshold)
        link_counts[left] += is_match @ copies[right]
        link_counts[right] += copies[left] @ is_match
        left_indices, right_indices = np.nonzero(is_match)
        labels = merge_labels(labels, left[left_indices], right[right_indices])
    return pa.table(
        {"digest": tile["digest"], "id": ids, "root": ids[labels], "links": link_counts}
    ).filter(link_counts > 0)
