"""Join derived lookup tables of any size to fact rows, handling key skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import or_zero
from tillcast.session import checkpoint, shuffle_partitions

BROADCAST_SETTING = "spark.tillcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
HOT_KEY_SAMPLE_FRACTION = 0.01

# Slices are hash-partitioned across tasks, so they must be small for the load to balance despite collisions.
SLICES_PER_TASK = 16

COVERING_RANGES = 32
LONGEST_PREFIX = 24

# Maximum number of 64-bit words in a Bloom filter. Keeps the false positive rate low for a few million keys.
FILTER_WORDS = 1 << 20


class Lookup:
    """A lookup table with one row per key, computed once and then left-joined to fact rows.

    The table is broadcast if its estimated size is at most ``spark.tillcast.broadcastBytes``. Otherwise it uses a
    shuffle join, and each hot key is salted in proportion to its share of the fact rows.
    Null keys never match unless ``match_nulls`` enables a null-safe join. For an already materialised table, pass
    its row count and the sum of ``estimate_row_bytes`` as ``measured`` to skip the checkpoint and size estimation.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        *,
        match_nulls: bool = False,
        measured: tuple[int, int] | None = None,
    ):
        self.table = table if measured else checkpoint(table)
        self.keys = list(keys)
        self.match_nulls = match_nulls
        self.values = [name for name in table.columns if name not in self.keys]
        self.row_count, size_bytes = (
            measured
            or self.table.agg(F.count("*"), F.sum(estimate_row_bytes(table))).first()
        )
        broadcast_threshold = int(
            table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self.is_small = (size_bytes or 0) <= broadcast_threshold

    def attach(
        self,
        facts: DataFrame,
        *,
        spread_by: Sequence[str] = ("row_no",),
        key_source: DataFrame | None = None,
    ) -> DataFrame:
        """Left-join the table's value columns to ``facts``. They are null for unmatched keys.

        ``spread_by`` names columns that distinguish rows with the same key. The salt is their hash rather than a
        random number, so task retries send every row to the same partition. ``key_source`` is an optional, cheaper
        DataFrame with the same keys, used to detect hot keys.
        """
        table, keys = self.table, self.keys
        output_columns = [*facts.columns, *self.values]
        if not self.is_small:
            hot_keys = F.broadcast(
                _salts_per_hot_key(facts if key_source is None else key_source, keys)
            )
            facts, table = (
                df.withColumn("_hash", F.xxhash64(*keys)).join(
                    hot_keys, "_hash", "left"
                )
                for df in (facts, table)
            )
            num_salts = F.coalesce("_salts", F.lit(1))
            facts = facts.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts))
            table = table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            keys = ["_hash", "_salt", *keys]
        return self._join(facts, table, keys, "left").select(output_columns)

    def _join(
        self, facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        table = table.select(
            *[F.col(key).alias(f"_key{key}") for key in keys], *self.values
        )
        key_pairs = [(F.col(key), F.col(f"_key{key}")) for key in keys]
        join_conditions = [
            left.eqNullSafe(right) if self.match_nulls else left == right
            for left, right in key_pairs
        ]
        return facts.join(
            F.broadcast(table) if self.is_small else table, join_conditions, how
        )


class KeySet(Lookup):
    """A set of distinct keys for semi- and anti-joins against a table with few rows per key.

    As long as the set is small enough to broadcast, that table is scanned without a shuffle.
    """

    def __init__(self, keys: DataFrame):
        super().__init__(keys.distinct(), keys.columns, match_nulls=True)
        self._covers: dict[str, Column] = {}

    def cover(self, key: str) -> Column:
        """Return a range predicate on ``key`` that covers the whole set and can be pushed down to a Parquet scan.

        Keys are grouped into a few ranges by prefix, so an old outlier does not widen the range of recent keys.
        """
        if key not in self._covers:
            group_key = F.col(key)
            if self.row_count > COVERING_RANGES:
                prefixes = [
                    F.left(group_key.cast("string"), F.lit(length))
                    for length in range(LONGEST_PREFIX)
                ]
                counts = self.table.agg(
                    *[F.approx_count_distinct(prefix, 0.2) for prefix in prefixes]
                ).first()
                group_key = [
                    prefix
                    for prefix, count in zip(prefixes, counts)
                    if count <= COVERING_RANGES
                ][-1]
            ranges = self.table.groupBy(group_key).agg(F.min(key), F.max(key)).collect()
            predicates = [
                F.col(key).isNull() if low is None else F.col(key).between(low, high)
                for _, low, high in ranges
            ]
            self._covers[key] = reduce(or_, predicates, F.lit(False))
        return self._covers[key]

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (left semi-join)."""
        return self._join(rows, self.table, self.keys, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (left anti-join)."""
        return self._join(rows, self.table, self.keys, "left_anti")


class KeyBloomFilter:
    """A Bloom filter built from a column of ``xxhash64`` key hashes. It is always small enough to broadcast.

    It has no false negatives. The false positive rate grows with the number of keys.
    """

    def __init__(self, hashes: DataFrame, keys: Sequence[str]):
        word_index, bitmask = self._place(hashes[0])
        self.keys = list(keys)
        self.words = checkpoint(
            hashes.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches, without a shuffle."""
        word_index, bitmask = self._place(F.xxhash64(*self.keys))
        joined_df = rows.join(
            F.broadcast(self.words), word_index == F.col("_word"), "left"
        )
        might_contain = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return joined_df.filter(might_contain).drop("_word", "_bits"), joined_df.filter(
            ~might_contain
        ).drop("_word", "_bits")

    @staticmethod
    def _place(key_hash: Column) -> tuple[Column, Column]:
        """Return a key's word index and the mask of its three bits. Only the low six bits of a shift amount are used."""
        one = F.lit(1).cast("bigint")
        shifts = [F.shiftright(key_hash, offset).cast("int") for offset in (46, 52, 58)]
        bits = [F.call_function("shiftleft", one, shift) for shift in shifts]
        return F.pmod(key_hash, FILTER_WORDS), reduce(Column.bitwiseOR, bits)


def join_lookups(
    facts: DataFrame, lookups: Sequence[Lookup], *, needed: Column | None = None
) -> DataFrame:
    """Join several lookups to ``facts``. Rows where ``needed`` is false skip any shuffle and may get null values."""
    if needed is None or all(lookup.is_small for lookup in lookups):
        return reduce(
            lambda df, lookup: lookup.attach(df, key_source=facts), lookups, facts
        )
    return join_lookups(facts.filter(needed), lookups).unionByName(
        facts.filter(~needed), allowMissingColumns=True
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size in bytes of a row of string, binary, numeric array and fixed-width columns."""
    string_sizes = [
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    array_sizes = [
        8 * F.array_size(name) for name, dtype in df.dtypes if dtype.startswith("array")
    ]
    return reduce(
        add, map(or_zero, string_sizes + array_sizes), F.lit(16 * len(df.columns))
    )


def _salts_per_hot_key(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the salt count for each hot key: one per equal-sized slice of ``facts`` that its rows fill.

    A key is hot if it exceeds one slice, so the number of slices bounds the result size. Sampling only affects
    how the join is partitioned, never its output.
    """
    num_slices = SLICES_PER_TASK * shuffle_partitions(facts.sparkSession)
    sample = facts.select(F.xxhash64(*keys).alias("_hash")).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts = checkpoint(sample.groupBy("_hash").count())
    slices_per_key = (
        F.col("count") * num_slices / F.lit(counts.agg(F.sum("count")).first()[0] or 1)
    )
    return counts.filter(slices_per_key > 1).select(
        "_hash", F.ceil(slices_per_key).alias("_salts")
    )
