"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under several global token orders.

Two sets that meet the threshold share a prefix token under *every* token order. A pair is verified only if it
passes all of these filters:

1. Hash order. Only a short prefix of each set is shuffled, and a set is kept only if other sets share enough of it.
2. Rarest first, by exact frequency among the remaining sets. Widely quoted passages sort last, so they generate no
   candidates. Ties are broken by the first set containing the token, so a prefix spans few passages.
   Sets that share a prefix token are grouped into the *neighbourhood* of the smallest id among them, the ``leader``.
   Length and positional filters prune sets with no possible match there, and texts are fetched only for the rest.
3. Additional pseudo-random orders, applied to each candidate pair from the second filter.

Identical sets are deduplicated before the join. Candidate pairs are never shuffled. Shingles are compared as 64-bit
hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.batches import splitmix64
from tillcast.llm.arrays import (
    unpack_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from tillcast.llm.components import connected_components, with_component_id
from tillcast.llm.frames import (
    pack_row,
    hash_partition_id,
    replicate_to_tiles,
    compute_num_partitions,
    unpack_row,
)
from tillcast.llm.texts import WordBatch, slice_batches, text_or_empty
from tillcast.llm.token_counts import TOKENS_PER_TASK, TokenCounts, apply_with_counts
from tillcast.operators.lookup import KeySet, Lookup
from tillcast.session import checkpoint_as_table

# The first filter extends each prefix by this fraction of the set size, so it can require that many shared tokens
# instead of one. This keeps a document from passing on just a quoted line or two.
EXTRA_PREFIX_FRACTION = 0.06

# Fixed cost added to each set's token count when sizing blocks, to limit the number of tiny sets per block.
_SET_OVERHEAD = 200

_SET_KEY = ["size", "sum_a", "sum_b"]
_MEMBERS_SCHEMA = (
    "leader long, id long, digest long, size long, reach long, prefix array<long>"
)
_SIMILAR_PAIRS_SCHEMA = "left_id long, right_id long, jaccard double"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if their sets of ``words``-word shingles have a Jaccard index of at least ``threshold``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer words is a single shingle.
    """

    words: int = 5
    threshold: float = 0.8
    further_orders: int = 2

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and the threshold must be above 0 and at most 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def least_overlap(self, sizes: np.ndarray | int) -> np.ndarray:
        """Return a set's minimum overlap with any similar set, which is also the minimum size of a similar set."""
        numerator, denominator = self.ratio
        return -(-sizes * numerator // denominator)

    def pair_overlap(self, combined_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for two sets to be similar, given the sum of their sizes."""
        numerator, denominator = self.ratio
        return -(-combined_sizes * numerator // (numerator + denominator))

    def prefix_length(
        self, sizes: np.ndarray | int, num_shared: np.ndarray | int = 1
    ) -> np.ndarray:
        """Return the prefix length covering the first ``num_shared`` tokens shared with a similar set, in any order."""
        return np.minimum(sizes - self.least_overlap(sizes) + num_shared, sizes)

    def sets(self, batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles of the ``text`` column and their per-row offsets."""
        return WordBatch(batch["text"]).shingle_sets(self.words)


class JaccardJoin:
    """Similarity self-join on ``docs``. The constructor runs the first two filters; the methods finish the join.

    ``key`` must be an integer column. Null, empty and whitespace-only texts have no shingles and never match, nor do
    rows with a null key. Rows sharing a key count as one document with the matches of all its texts. Other columns are
    ignored. Texts are never truncated, the threshold is inclusive, and empty input gives empty results.
    ``tokens_per_task`` controls task size and never affects the result; a longer text is not split across tasks.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: JaccardSimilarity = JaccardSimilarity(),
        *,
        key: str = "doc_id",
        text: str = "text",
        tokens_per_task: int = TOKENS_PER_TASK,
    ):
        self.docs = docs
        self.similarity = similarity
        self.key = key
        self.tokens_per_task = tokens_per_task
        self._columns = F.col(key).cast("long").alias("id"), text_or_empty(text).alias(
            "text"
        )
        texts = docs.select(*self._columns)
        schema = "id long, size long, sum_a long, sum_b long, prefix array<long>"
        sketches = texts.mapInArrow(partial(_sketch_sets, similarity), schema)
        self._sketches = checkpoint_as_table(
            sketches.withColumn("number", F.monotonically_increasing_id())
        )

        valid_sketches = self._sketches.filter("size > 0 AND id IS NOT NULL")
        set_groups = valid_sketches.groupBy(*_SET_KEY).agg(
            F.min("id").alias("first_id"),
            F.min_by("number", "id").alias("first_number"),
            F.count("*").alias("copies"),
        )
        with_groups = Lookup(set_groups.filter("copies > 1"), _SET_KEY).attach(
            valid_sketches, spread_by=["number"]
        )
        self._copies = with_groups.filter("id != first_id").select("id", "first_id")
        distinct_sets = with_groups.filter(
            "copies IS NULL OR number = first_number"
        ).select("id", "size", "prefix")

        map_with_counts = partial(apply_with_counts, tokens_per_task=tokens_per_task)
        prefix_fraction = 1 - similarity.threshold + EXTRA_PREFIX_FRACTION
        candidates = checkpoint_as_table(
            map_with_counts(
                distinct_sets,
                lambda lot: unpack_list_array(lot["prefix"]),
                partial(_filter_by_prefix_overlap, similarity),
                "id long, size long",
                total_tokens=_sum_column(
                    valid_sketches, F.ceil(F.col("size") * prefix_fraction) + 1
                ),
            )
        )
        texts = texts.withColumn("digest", F.xxhash64("text"))
        rarest_prefixes = checkpoint_as_table(
            map_with_counts(
                KeySet(candidates.select("id")).members(texts).distinct(),
                similarity.sets,
                partial(_compute_rarest_prefixes, similarity),
                "id long, digest long, size long, prefix array<long>",
                total_tokens=_sum_column(candidates, F.col("size")),
                with_holders=True,
            )
        )
        neighbours = map_with_counts(
            rarest_prefixes,
            lambda lot: unpack_list_array(lot["prefix"]),
            partial(_join_neighbourhoods, similarity),
            _MEMBERS_SCHEMA,
            total_tokens=_sum_column(rarest_prefixes, F.size("prefix")),
            with_holders=True,
        )
        members = checkpoint_as_table(
            self._regroup_by_size(checkpoint_as_table(neighbours))
        )
        member_texts = (
            KeySet(members.select("id")).members(texts).dropDuplicates(["id", "digest"])
        )
        self._members = checkpoint_as_table(
            members.join(member_texts, ["id", "digest"]).drop("digest")
        )

    def components(self) -> DataFrame:
        """Return each row's ``key``, ``n_shingles`` and ``component_id``, the smallest key in its connected component."""
        labelled = with_component_id(self._sketches, self._connect())
        return labelled.select(
            F.col("id").alias(self.key),
            F.col("size").alias("n_shingles"),
            "component_id",
        )

    def deduplicated(self) -> DataFrame:
        """Return one input row per component: the one with the smallest key, breaking ties by smallest text."""
        rows = KeySet(self._connect().select("id")).others(
            self.docs.select(pack_row(self.docs), *self._columns)
        )
        duplicate_ids = KeySet(
            self._sketches.groupBy("id")
            .count()
            .filter("count > 1 AND id IS NOT NULL")
            .select("id")
        )
        if not duplicate_ids.row_count:
            return unpack_row(rows)
        first_rows = (
            duplicate_ids.members(rows)
            .groupBy("id")
            .agg(F.min_by("row", "text").alias("row"))
        )
        return unpack_row(duplicate_ids.others(rows)).union(unpack_row(first_rows))

    def copies(self) -> DataFrame:
        """Return ``key`` and ``first_id`` for documents with the same shingle set as a smaller key, ``first_id``."""
        return self._copies.distinct().toDF(self.key, "first_id")

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets as ``left_id < right_id`` and ``jaccard``.

        Each set is identified by its smallest key. A group of n near-duplicates produces O(n^2) pairs, a cost that
        ``components`` avoids.
        """
        members = self._members.withColumns(
            {"component_id": F.col("id"), "settled": F.lit(False)}
        )
        edges = self._verify(self._tiles(members), every_link=True)
        return edges.groupBy("left_id", "right_id").agg(
            F.max("jaccard").alias("jaccard")
        )

    def _regroup_by_size(self, neighbours: DataFrame) -> DataFrame:
        """Split each neighbourhood at size gaps that no similar pair can span, and drop sets with no possible match.

        Each subgroup is rekeyed by its smallest id, merging it with subgroups of other neighbourhoods that share that
        key. A document quoting a thousand texts thus leaves all their neighbourhoods and is compared with its
        near-duplicates only once.
        """
        bucket_width = math.log(1.001 / self.similarity.threshold)
        neighbours = neighbours.withColumn(
            "grade", F.floor(F.log("size") / bucket_width)
        )
        agg_funcs = {"sets": F.sum, "first": F.min, "least": F.min, "most": F.max}
        buckets = neighbours.groupBy("leader", "grade").agg(
            F.count("*"), F.min("id"), F.min("size"), F.max(self._room)
        )
        buckets = buckets.toDF("leader", "grade", *agg_funcs)
        island_id = F.col("grade") - F.row_number().over(
            Window.partitionBy("leader").orderBy("grade")
        )
        stats = {
            name: agg(name).over(Window.partitionBy("leader", "gaps"))
            for name, agg in agg_funcs.items()
        }
        islands = Lookup(
            buckets.withColumn("gaps", island_id).withColumns(stats).filter("sets > 1"),
            ["leader", "grade"],
        )
        candidates = islands.attach(neighbours, spread_by=["id"]).filter(
            (self._room >= F.col("least")) & F.expr("size <= most")
        )
        return candidates.groupBy(
            F.col("first").alias("leader"), "id", "digest", "size"
        ).agg(
            F.max("reach").alias("reach"),
            F.flatten(F.collect_list("prefix")).alias("prefix"),
        )

    @property
    def _room(self) -> Column:
        """The maximum size of a matching set, given the overlap upper bound ``reach``."""
        numerator, denominator = self.similarity.ratio
        return F.expr(f"reach * {numerator + denominator} DIV {numerator} - size")

    def _connect(self) -> DataFrame:
        """Compute connected components without verifying pairs that are already connected.

        An oversized neighbourhood is first split into blocks, and its most representative set, the hub, is replicated
        to each block. This resolves a group of near-duplicates in linear time. Only sets left outside the hub's
        component are then compared with all the others.
        """
        hub = F.max_by("id", F.struct(F.col("reach") / F.col("size"), "id")).alias(
            "hub"
        )
        block_counts = self._members.groupBy("leader").agg(
            self._blocks(F.lit(True)).alias("blocks"), hub
        )
        skewed_groups = Lookup(block_counts.filter("blocks > 1"), ["leader"])
        members = skewed_groups.attach(self._members, spread_by=["id"])
        num_blocks = F.coalesce("blocks", F.lit(1))
        hub_blocks = F.when(
            F.col("id") == F.col("hub"), F.sequence(F.lit(0), num_blocks - 1)
        )
        blocked = members.withColumn(
            "block",
            F.explode(
                hub_blocks.otherwise(
                    F.array(hash_partition_id(num_blocks, "id", "text"))
                )
            ),
        )
        diagonal_tiles = blocked.withColumns(
            {"low": F.col("block"), "high": F.col("block"), "component_id": F.col("id")}
        )
        components = connected_components(
            self._verify(diagonal_tiles).drop("jaccard").union(self._copies)
        )
        if not skewed_groups.row_count:
            return components

        hubs = with_component_id(
            skewed_groups.table.selectExpr("leader", "hub AS id"), components
        )
        hubs = Lookup(
            hubs.selectExpr("leader", "component_id AS hub_component"), ["leader"]
        )
        skewed = hubs.attach(
            with_component_id(members.filter("blocks > 1"), components),
            spread_by=["id"],
        )
        skewed = skewed.select(
            *self._members.columns,
            "component_id",
            F.expr("component_id = hub_component AS settled"),
        )
        tiles = self._tiles(self._settle_unreachable(checkpoint_as_table(skewed)))
        new_edges = checkpoint_as_table(self._verify(tiles).drop("jaccard"))
        return (
            components
            if new_edges.isEmpty()
            else connected_components(new_edges.union(components))
        )

    def _settle_unreachable(self, members: DataFrame) -> DataFrame:
        """Recompute ``settled`` to avoid comparing near-duplicates that all fall just below the threshold.

        A set's ``reach`` caps the size of its matches at ``_room``. Two sets whose caps are below their own sizes
        cannot match, nor can a set whose cap is below a pivot match one of at least that size. Any pivot therefore
        gives exact results; each neighbourhood uses the one that minimizes the number of unsettled sets.
        """
        settled = F.col("settled")
        size = F.col("size")
        size_cap = self._room
        pivot = F.coalesce("pivot", F.lit(0))
        deltas = members.filter(settled | (size_cap < size)).withColumn(
            "pivot", F.when(settled, size).otherwise(size_cap) + 1
        )
        deltas = deltas.groupBy("leader", "pivot").agg(
            (F.count_if(~settled) - F.count_if(settled)).alias("gain")
        )
        gains = deltas.withColumn(
            "gain", F.sum("gain").over(Window.partitionBy("leader").orderBy("pivot"))
        )
        best_pivots = (
            gains.filter("gain > 0")
            .groupBy("leader")
            .agg(F.max_by("pivot", "gain").alias("pivot"))
        )
        with_pivot = Lookup(best_pivots, ["leader"]).attach(members, spread_by=["id"])
        return with_pivot.withColumn(
            "settled", (settled & (size >= pivot)) | (size_cap < F.least(size, pivot))
        )

    def _blocks(self, condition: Column) -> Column:
        """Return the number of blocks needed for the sets in a group that satisfy ``condition``."""
        weight = F.sum(F.when(condition, F.col("size") + _SET_OVERHEAD).otherwise(0))
        return F.least(
            F.ceil(4 * weight / self.tokens_per_task), F.count_if(condition)
        ).cast("int")

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Replicate sets so that every pair in a neighbourhood shares a tile, unless both are ``settled``."""
        settled = F.col("settled")
        unsettled_blocks = F.col("loose")
        settled_blocks = F.col("firm")
        block_aggs = self._blocks(~settled).alias("loose"), self._blocks(settled).alias(
            "firm"
        )
        block_counts = members.groupBy("leader").agg(*block_aggs)
        members = (
            Lookup(block_counts.filter(unsettled_blocks > 0), ["leader"])
            .attach(members, spread_by=["id"])
            .filter(unsettled_blocks > 0)
        )
        block = F.when(
            settled, unsettled_blocks + hash_partition_id(settled_blocks, "id", "text")
        ).otherwise(hash_partition_id(unsettled_blocks, "id", "text"))
        return replicate_to_tiles(
            members.withColumn("block", block),
            F.when(settled, unsettled_blocks).otherwise(
                unsettled_blocks + settled_blocks
            ),
        )

    def _verify(self, tiled: DataFrame, *, every_link: bool = False) -> DataFrame:
        """Find similar pairs within each tile. Most tiles hold two or three sets, so they go to Python in batches."""
        num_partitions = compute_num_partitions(
            tiled.sparkSession,
            _sum_column(tiled, F.col("size")),
            max(self.tokens_per_task // 8, 1),
        )
        columns = [
            "leader",
            "low",
            "high",
            "block",
            "id",
            "component_id",
            "text",
            "reach",
            "prefix",
        ]
        # Assign a neighbourhood's large tiles to consecutive partitions, since hashing alone could make them collide.
        partition_id = F.pmod(
            F.hash("leader", F.nullif("low", "high")).cast("long") + F.col("high"),
            F.lit(num_partitions),
        )
        grouped = tiled.select(*columns, partition_id.alias("lot")).groupBy("lot")
        similarity = self.similarity
        return grouped.applyInArrow(
            lambda tiles: _verify_tiles(similarity, tiles, every_link),
            _SIMILAR_PAIRS_SCHEMA,
        )


def _sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _extra_prefix_lengths(sizes: np.ndarray) -> np.ndarray:
    return np.ceil(sizes * EXTRA_PREFIX_FRACTION).astype(np.int64)


def _sketch_sets(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each set's size, two checksums that identify it, and its extended prefix in hash order."""
    for batch in slice_batches(batches):
        tokens, offsets = similarity.sets(batch)
        sizes = np.diff(offsets)
        hashes = splitmix64(tokens)
        lengths = similarity.prefix_length(sizes, _extra_prefix_lengths(sizes))
        prefixes = to_list_array(
            hashes[concat_ranges(offsets[:-1], lengths)], lengths_to_offsets(lengths)
        )
        columns = [
            batch["id"],
            sizes,
            segment_sums(tokens, offsets),
            segment_sums(hashes, offsets),
            prefixes,
        ]
        yield pa.record_batch(columns, ["id", *_SET_KEY, "prefix"])


def _filter_by_prefix_overlap(
    similarity: JaccardSimilarity, lot: pa.Table, prefixes: TokenCounts
) -> pa.Table:
    """Keep sets with at least as many shared prefix tokens as a match with the smallest similar set requires."""
    min_shared = _extra_prefix_lengths(similarity.least_overlap(lot["size"].to_numpy()))
    return lot.select(["id", "size"]).filter(
        segment_sums(prefixes.counts > 1, prefixes.offsets) >= min_shared
    )


def _compute_rarest_prefixes(
    similarity: JaccardSimilarity, lot: pa.Table, sets: TokenCounts
) -> pa.Table:
    """Return the tokens of each set's rarest-first prefix that occur in another set. They form the prefix's tail."""
    sizes = np.diff(sets.offsets)
    lengths = similarity.prefix_length(sizes)
    prefix_idx = np.lexsort((sets.holders, sets.counts, owners(sets.offsets)))[
        concat_ranges(sets.offsets[:-1], lengths)
    ]
    is_shared = sets.counts[prefix_idx] > 1
    num_shared = segment_sums(is_shared, lengths_to_offsets(lengths))
    prefixes = to_list_array(
        sets.tokens[prefix_idx[is_shared]], lengths_to_offsets(num_shared)
    )
    return pa.table(
        {"id": lot["id"], "digest": lot["digest"], "size": sizes, "prefix": prefixes}
    ).filter(num_shared > 0)


def _join_neighbourhoods(
    similarity: JaccardSimilarity, lot: pa.Table, prefixes: TokenCounts
) -> pa.Table:
    """Return one row per set and leader, with the shared prefix tokens that first occur in that leader's prefix.

    ``reach`` counts the set's tokens from the first of those onward. It is an upper bound on the overlap with any set
    whose first common token is one of them.
    """
    sizes = lot["size"].to_numpy()
    lengths = np.diff(prefixes.offsets)
    positions = concat_ranges(similarity.prefix_length(sizes) - lengths, lengths)
    columns = {
        "row": owners(prefixes.offsets),
        "leader": prefixes.holders,
        "token": prefixes.tokens,
        "at": positions,
    }
    shared = pa.table(columns).filter(prefixes.counts > 1)
    grouped = shared.group_by(["row", "leader"], use_threads=False).aggregate(
        [("token", "list"), ("at", "min")]
    )
    row_idx = grouped["row"].to_numpy()
    return pa.table(
        {
            "leader": grouped["leader"],
            "id": lot["id"].take(row_idx),
            "digest": lot["digest"].take(row_idx),
            "size": sizes[row_idx],
            "reach": sizes[row_idx] - grouped["at_min"].to_numpy(),
            "prefix": to_list_array(*unpack_list_array(grouped["token_list"])),
        }
    )


def _verify_tiles(
    similarity: JaccardSimilarity, lot: pa.Table, every_link: bool
) -> pa.Table:
    tile_key = ["leader", "low", "high"]
    lot = lot.sort_by(
        [*((name, "ascending") for name in tile_key), ("reach", "descending")]
    )
    sets, prefixes = (
        np.split(values, offsets[1:-1])
        for values, offsets in (similarity.sets(lot), unpack_list_array(lot["prefix"]))
    )
    columns = {
        name: lot[name].to_numpy()
        for name in (*tile_key, "block", "id", "component_id", "reach")
    }
    is_tile_boundary = np.any(
        [columns[name][1:] != columns[name][:-1] for name in tile_key], axis=0
    )
    edges = []
    for rows in np.split(np.arange(len(lot)), np.flatnonzero(is_tile_boundary) + 1):
        ids = columns["id"][rows].tolist()
        join_sides = (
            rows
            if columns["low"][rows[0]] == columns["high"][rows[0]]
            else columns["block"][rows]
        )
        members = [_CandidateSet(similarity, sets[row], prefixes[row]) for row in rows]
        pairs = _iter_similar_pairs(
            similarity,
            members,
            columns["reach"][rows],
            join_sides,
            columns["component_id"][rows],
            every_link,
        )
        edges += [(*sorted((ids[i], ids[j])), jaccard) for i, j, jaccard in pairs]
    records = np.array(
        edges, [("left_id", "i8"), ("right_id", "i8"), ("jaccard", "f8")]
    )
    return pa.table({name: records[name].copy() for name in records.dtype.names})


class _CandidateSet:
    """A shingle set with its prefixes under the rarest-first order and each additional pseudo-random order."""

    def __init__(
        self,
        similarity: JaccardSimilarity,
        tokens: np.ndarray,
        rarest_prefix: np.ndarray,
    ):
        length = similarity.prefix_length(len(tokens))
        hash_prefixes = [
            np.sort(splitmix64(tokens + seed))[:length]
            for seed in range(1, similarity.further_orders + 1)
        ]
        self.tokens = tokens
        self.prefixes = [
            set(prefix.tolist()) for prefix in (rarest_prefix, *hash_prefixes)
        ]

    def is_candidate(self, other: _CandidateSet) -> bool:
        return not any(map(set.isdisjoint, self.prefixes, other.prefixes))

    def overlap(self, other: _CandidateSet) -> int:
        return np.count_nonzero(
            self.tokens.take(self.tokens.searchsorted(other.tokens), mode="clip")
            == other.tokens
        )


def _iter_similar_pairs(
    similarity: JaccardSimilarity,
    members: list[_CandidateSet],
    max_overlap: np.ndarray,
    join_sides: np.ndarray,
    components: np.ndarray,
    every_link: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield similar pairs across join sides and components. Unless ``every_link``, each pair merges its components."""
    sizes = np.array([len(member.tokens) for member in members])
    for i, member in enumerate(members[:-1]):
        min_overlap = similarity.pair_overlap(sizes[i] + sizes)
        is_eligible = (
            (np.minimum(max_overlap[i], max_overlap) >= min_overlap)
            & (join_sides != join_sides[i])
            & (components != components[i])
        )
        for j in (np.flatnonzero(is_eligible[i:]) + i).tolist():
            if components[j] != components[i] and member.is_candidate(members[j]):
                overlap = member.overlap(members[j])
                if overlap >= min_overlap[j]:
                    yield i, j, overlap / (sizes[i] + sizes[j] - overlap)
                    if not every_link:
                        components[components == components[j]] = components[i]
