"""Extract collocations: frequent phrases that occur far more often than their subphrase frequencies would predict.

Each task counts phrases in a HAT-trie keyed by word ids. When the trie is full, its subtrees are spilled as sorted
runs, range-partitioned by first word id, and each partition's runs are merged after the shuffle. To avoid skew, phrases
that start with a very common word are spread across all partitions instead.

A phrase cannot be more frequent than any of its subphrases, so words are counted first, then bigrams of frequent words,
then longer phrases made of frequent bigrams. Tasks look up frequent subphrases in a Bloom filter of bounded size.
An undersized filter only admits extra candidates, so the counts are exact at any filter size.

A word id is a 62-bit hash of the word and its language, so no dictionary is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.batches import splitmix64
from tillcast.llm.arrays import (
    unpack_binary_array,
    lengths_to_offsets,
    owners,
    to_binary_array,
    to_list_array,
)
from tillcast.llm.frames import compute_num_partitions, top_k_per_group
from tillcast.llm.hat_trie import HatTrie, merge_sorted_runs, hash_sequences
from tillcast.llm.texts import WordBatch, slice_batches, text_or_empty
from tillcast.operators.lookup import Lookup
from tillcast.session import checkpoint_as_table, run_concurrently

# Phrases never span these delimiters.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
UNDETERMINED_LANGUAGE = "und"
SCORE_SCALE = 1000

# Per-task spill threshold and maximum Bloom filter size. Neither affects the result.
IDS_PER_TASK = 1 << 22
BLOOM_FILTER_BYTES = 32 << 20

_BLOOM_FILTER_SHIFTS = (58, 52, 46)
_WORD_COUNTS_SCHEMA = "lang string, id long, hash long, word string, count long"


@dataclass(frozen=True)
class PhraseRules:
    """Thresholds for candidate phrases: 2 to ``longest`` words and at least ``min_count`` occurrences.

    A candidate is absorbed (excluded) if a longer one containing it has at least ``absorbed_share`` of its occurrences.
    """

    longest: int = 5
    min_count: int = 100
    absorbed_share: float = 1.0

    def __post_init__(self):
        if self.longest < 2 or self.min_count < 1 or not 0 < self.absorbed_share <= 1:
            raise ValueError(
                "Phrases need two words and one occurrence, and the share must be above 0 and at most 1."
            )


class PhraseCounts:
    """Per-language counts of the words and candidate phrases in ``docs``, including overlapping occurrences.

    Texts are split into segments on ``SEGMENT_DELIMITERS``, then into words on spaces and tabs, with A-Z lower-cased.
    A null text is treated as empty and a null language as ``und``. Texts are never truncated. Duplicate rows are
    counted separately, other columns are ignored, and empty input yields no phrases.
    """

    def __init__(
        self,
        docs: DataFrame,
        rules: PhraseRules = PhraseRules(),
        *,
        text: str = "text",
        lang: str = "lang",
        ids_per_task: int = IDS_PER_TASK,
        filter_bytes: int = BLOOM_FILTER_BYTES,
    ):
        spark, self.rules = docs.sparkSession, rules
        language = F.coalesce(
            F.make_valid_utf8(F.col(lang).cast("string")), F.lit(UNDETERMINED_LANGUAGE)
        )
        texts_df = docs.select(
            language, F.xxhash64(language), text_or_empty(text)
        ).toDF("lang", "salt", "text")
        partial_counts_df = texts_df.mapInArrow(
            partial(_count_words, ids_per_task // 8), _WORD_COUNTS_SCHEMA
        )
        words_df = checkpoint_as_table(
            partial_counts_df.groupBy("lang", "id", "hash", "word").agg(
                F.sum("count").alias("count")
            )
        )
        self.totals = words_df.groupBy("lang").agg(F.sum("count").alias("n"))
        self.words = frequent_df = words_df.filter(F.col("count") >= rules.min_count)

        total_words = words_df.agg(F.sum("count")).first()[0] or 0
        hot_word_filter = BloomFilter.of(
            words_df.filter(F.col("count") > ids_per_task // 64), filter_bytes
        )
        phrase_dfs = []
        for lengths in filter(None, (range(2, 3), range(3, rules.longest + 1))):
            num_partitions = compute_num_partitions(
                spark, total_words * len(lengths) * lengths[-1], ids_per_task
            )
            filters = spark.sparkContext.broadcast(
                [BloomFilter.of(frequent_df, filter_bytes).cells, hot_word_filter.cells]
            )
            count_and_spill = partial(
                _count_phrases,
                lengths,
                filters,
                num_partitions,
                ids_per_task // lengths[-1],
            )
            runs_df = texts_df.drop("lang").mapInArrow(
                count_and_spill, "part int, ids binary, counts binary"
            )
            phrase_dfs.append(
                frequent_df := checkpoint_as_table(
                    _merge_spilled_runs(runs_df, lengths[-1], rules.min_count)
                )
            )
            filters.destroy()
        self.phrases = reduce(DataFrame.union, phrase_dfs).select("ids", "count")

    def collocations(self) -> DataFrame:
        """Return each unabsorbed candidate's ``lang``, ``phrase`` and the statistics of its lowest-scoring split.

        A split's ``score`` is exactly ``floor(1000 * a * n / (l * r))``, where ``a`` is the phrase count, ``l`` and ``r``
        are the left and right subphrase counts, and ``n`` is the language's total word count. Ties use the first split.
        """
        ids = F.col("ids")
        size = F.size("ids")
        split_pos = F.col("cut")
        subphrases_df = self.words.select(F.array("id"), "count").union(
            self.phrases.filter(size < self.rules.longest)
        )
        # Checking one-word extensions is enough: if any longer candidate absorbs a phrase, one of these does too.
        prefix_and_suffix = F.explode(
            F.array(F.slice(ids, 1, size - 1), F.slice(ids, 2, size))
        ).alias("ids")
        extensions_df = self.phrases.filter(size > 2).select(prefix_and_suffix, "count")
        extensions_df = extensions_df.groupBy("ids").agg(F.max("count").alias("most"))
        tables = {
            "part": subphrases_df.toDF("part", "f"),
            "id": self.words.select("id", "lang", "word"),
            "lang": self.totals,
        }
        lookup_builders = [
            partial(Lookup, table, [join_key]) for join_key, table in tables.items()
        ]
        count_lookup, word_lookup, total_lookup = run_concurrently(
            subphrases_df.sparkSession, lookup_builders
        )

        share = Fraction(self.rules.absorbed_share).limit_denominator(10_000)
        is_unabsorbed = (
            F.coalesce("most", F.lit(0)) * share.denominator
            < F.col("count") * share.numerator
        )
        unabsorbed_df = self.phrases.join(extensions_df, "ids", "left").filter(
            is_unabsorbed
        )
        splits_df = unabsorbed_df.select(
            "ids", F.col("count").alias("a"), F.posexplode("ids").alias("cut", "id")
        )
        for name, subphrase in (
            ("l", F.slice(ids, 1, split_pos)),
            ("r", F.slice(ids, split_pos + 1, size)),
        ):
            splits_df = count_lookup.attach(
                splits_df.withColumn("part", subphrase), spread_by=["ids"]
            ).withColumnRenamed("f", name)
        splits_df = total_lookup.attach(
            word_lookup.attach(splits_df, spread_by=["ids"]), spread_by=["ids"]
        )

        phrase_count, total_words, left_count, right_count = (
            F.col(name).cast("decimal(38, 0)") for name in "anlr"
        )
        score = F.call_function(
            "div", phrase_count * total_words * SCORE_SCALE, left_count * right_count
        ).alias("score")
        min_split_df = splits_df.groupBy("ids", "lang", "a", "n").agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("cut", "word")))["word"], " "
            ).alias("phrase"),
            F.min(F.when(split_pos > 0, F.struct(score, "cut", "l", "r"))).alias("at"),
        )
        return min_split_df.select(
            "lang", "phrase", "a", "at.l", "at.r", "n", "at.score"
        )

    def best(self, count: int) -> DataFrame:
        """Return the top ``count`` collocations per language with their ``rank``: by score, frequency, then UTF-8 bytes."""
        ranked_df = top_k_per_group(
            self.collocations(),
            ["lang"],
            [F.desc("score"), F.desc("a"), "phrase"],
            count,
            "phrase",
        )
        return ranked_df.select(
            "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
        )


class BloomFilter(NamedTuple):
    """Blocked Bloom filter with no false negatives. Each hash sets a few bits in one of the 64-bit ``cells``."""

    cells: np.ndarray

    @classmethod
    def of(cls, members_df: DataFrame, max_bytes: int) -> BloomFilter:
        """Build a filter from the ``hash`` column, with about one cell per member, capped at ``max_bytes``."""
        cells = np.zeros(
            1
            << min(members_df.count().bit_length(), max(max_bytes.bit_length() - 4, 0)),
            np.int64,
        )
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(hash >> {shift} & 63))"
                for shift in _BLOOM_FILTER_SHIFTS
            )
        )
        cell_masks = (
            members_df.groupBy(F.col("hash").bitwiseAND(len(cells) - 1))
            .agg(F.bit_or(bitmask))
            .toArrow()
        )
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False means definitely absent; True may be a false positive."""
        bitmask = reduce(
            np.bitwise_or,
            [1 << (hashes >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS],
        )
        return self.cells[hashes & (len(self.cells) - 1)] & bitmask == bitmask


def _merge_spilled_runs(runs_df: DataFrame, width: int, min_count: int) -> DataFrame:
    def merge_partition(partition: pa.Table) -> pa.Table:
        ids, counts = (
            unpack_binary_array(partition[name])[0].view(np.int64)
            for name in ("ids", "counts")
        )
        ids, counts = merge_sorted_runs(ids.reshape(-1, width), counts)
        ids = ids[counts >= min_count]
        counts = counts[counts >= min_count]
        id_lists = to_list_array(
            ids[ids > 0], lengths_to_offsets((ids > 0).sum(axis=1))
        )
        return pa.table(
            {"ids": id_lists, "hash": hash_sequences(ids.T), "count": counts}
        )

    return runs_df.groupBy("part").applyInArrow(
        merge_partition, "ids array<long>, hash long, count long"
    )


def _compute_word_ids(batch: pa.RecordBatch) -> tuple[WordBatch, np.ndarray]:
    words = WordBatch(batch["text"], SEGMENT_DELIMITERS + b" \t")
    salted_hashes = splitmix64(
        words.hashes + batch["salt"].to_numpy().repeat(np.diff(words.offsets))
    )
    return words, (salted_hashes & (1 << 62) - 1) + 1


def _count_words(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered_batches = []
    for batch in slice_batches(batches):
        words, ids = _compute_word_ids(batch)
        indices, counts = _sum_counts_by_id(ids, 1)
        columns = {
            "lang": batch["lang"].take(owners(words.offsets)[indices]),
            "id": ids[indices],
        }
        columns |= {
            "hash": hash_sequences([ids[indices]]),
            "word": words.spellings(indices),
            "count": counts,
        }
        combined = pa.Table.from_batches([*buffered_batches, pa.record_batch(columns)])
        indices, counts = _sum_counts_by_id(
            combined["id"].to_numpy(), combined["count"].to_numpy()
        )
        buffered_batches = (
            combined.drop_columns("count")
            .take(indices)
            .append_column("count", [counts])
            .to_batches()
        )
        if len(indices) > capacity:
            yield from buffered_batches
            buffered_batches = []
    yield from buffered_batches


def _sum_counts_by_id(
    ids: np.ndarray, counts: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct id, and the sum of that id's counts."""
    encoded = pa.array(ids).dictionary_encode()
    codes, (indices, sums) = encoded.indices.to_numpy(), np.zeros(
        (2, len(encoded.dictionary)), np.int64
    )
    indices[codes] = np.arange(len(ids))
    np.add.at(sums, codes, counts)
    return indices, sums


def _iter_candidate_phrases(
    batch: pa.RecordBatch, lengths: range, frequent_filter: BloomFilter
) -> Iterator[np.ndarray]:
    """For each length, yield the phrases whose subphrases of ``lengths[0] - 1`` words all pass ``frequent_filter``."""
    (words, ids), subphrase_length = _compute_word_ids(batch), lengths[0] - 1
    can_extend = np.ones(len(ids) + 1, bool)
    can_extend[words.offsets] = can_extend[
        words.starts.searchsorted(np.flatnonzero(words.is_among(SEGMENT_DELIMITERS)))
    ] = False
    starts, is_frequent = np.arange(len(ids)), np.zeros(len(ids), bool)
    for length in range(1, lengths[-1] + 1):
        if length == subphrase_length:
            is_frequent[starts] = frequent_filter.may_hold(
                hash_sequences([ids[starts + i] for i in range(subphrase_length)])
            )
        if length >= subphrase_length:
            starts = starts.compress(is_frequent[starts + length - subphrase_length])
        if length > subphrase_length:
            yield np.pad(
                ids[starts + np.arange(length)[:, None]],
                ((0, lengths[-1] - length), (0, 0)),
            )
        starts = starts.compress(can_extend[starts + length])


def _count_phrases(
    lengths: range,
    filters: Broadcast,
    parts: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (frequent_filter, hot_word_filter), trie = map(BloomFilter, filters.value), HatTrie(
        lengths[-1]
    )
    for batch in slice_batches(batches):
        for phrases in _iter_candidate_phrases(batch, lengths, frequent_filter):
            trie.add(phrases, np.ones(phrases.shape[1], np.int64))
            if len(trie) > capacity:
                yield _spill(trie, hot_word_filter, parts)
                trie = HatTrie(lengths[-1])
    if len(trie):
        yield _spill(trie, hot_word_filter, parts)


def _spill(trie: HatTrie, hot_word_filter: BloomFilter, parts: int) -> pa.RecordBatch:
    """Serialize the trie's phrase counts as one sorted run per non-empty partition."""

    def assign_partitions(keys: np.ndarray) -> np.ndarray:
        partition_keys = np.where(
            hot_word_filter.may_hold(hash_sequences(keys[:1])),
            hash_sequences(keys),
            keys[0],
        )
        return ((partition_keys >> 31 & (1 << 31) - 1) * parts >> 31).astype(
            np.min_scalar_type(parts)
        )

    ids, counts, partition_ids = map(
        np.concatenate,
        zip(
            *(
                (keys.T, freqs, assign_partitions(keys))
                for keys, freqs in trie.in_order()
            )
        ),
    )
    order = partition_ids.argsort(kind="stable")
    sizes = np.bincount(partition_ids)
    offsets = lengths_to_offsets(sizes[sizes > 0])
    runs = to_binary_array(ids[order].ravel(), offsets * trie.width), to_binary_array(
        counts[order], offsets
    )
    return pa.record_batch(
        [np.flatnonzero(sizes).astype(np.int32), *runs], ["part", "ids", "counts"]
    )
