"""Deduplication and surrogate keys. "First" always means the lowest position in the export, not arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.lookup import KeyBloomFilter, Lookup
from tillcast.operators.ranking import number_rows

POSITION_COLUMN = "row_no"


def keep_first(
    df: DataFrame,
    keys: Sequence[str] | None,
    position_col: str = POSITION_COLUMN,
    *,
    repeats: KeyBloomFilter | None = None,
) -> DataFrame:
    """Keep the first row per key, treating nulls as equal. Without keys, compare all columns except the position.

    Spark runs a filter on ``row_number() == 1`` as a window group limit on both sides of the shuffle. Each map
    task therefore emits one row per key, so a heavily duplicated key does not cause skew.

    If given, ``repeats`` must be a Bloom filter containing every duplicate key. Rows that do not match it skip the
    sort and shuffle, at the cost of reading ``df`` twice.
    """
    if repeats:
        candidates_df, unique_df = repeats.split(df)
        return unique_df.unionByName(keep_first(candidates_df, keys, position_col))
    keys = list(keys or [name for name in df.columns if name != position_col])
    # Sorting by the hash of a composite key first avoids most comparisons of long, similar strings.
    partition_keys = keys if len(keys) == 1 else [F.xxhash64(*keys), *keys]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(position_col)
    )
    return (
        df.withColumn("_copy_number", row_number)
        .filter(F.col("_copy_number") == 1)
        .drop("_copy_number")
    )


def build_duplicate_key_filter(df: DataFrame, keys: Sequence[str]) -> KeyBloomFilter:
    """Build a Bloom filter of duplicate keys, treating nulls as equal. Only key hashes are counted and shuffled."""
    counts = df.groupBy(F.xxhash64(*keys).alias("_hash")).count()
    return KeyBloomFilter(counts.filter(F.col("count") > 1).select("_hash"), keys)


def distinct_rows(df: DataFrame, position_col: str = POSITION_COLUMN) -> DataFrame:
    """Deduplicate on all columns except the position, returning the first position and the row count as ``copies``.

    Only candidate duplicates are aggregated, so no task holds the other rows in memory. This reads a batch ``df``
    three times, so pass a materialised table.
    """
    value_columns = [name for name in df.columns if name != position_col]

    def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
        grouped_df = rows.groupBy(*value_columns).agg(
            F.min(position_col).alias(position_col), F.count("*").alias("copies")
        )
        return grouped_df.select(*df.columns, "copies")

    if df.isStreaming or not value_columns:
        return deduplicate_with_counts(df)
    candidates_df, unique_df = build_duplicate_key_filter(df, value_columns).split(df)
    return deduplicate_with_counts(candidates_df).unionByName(
        unique_df.withColumn("copies", F.lit(1).cast("bigint"))
    )


def with_surrogate_key(
    df: DataFrame,
    columns: Sequence[str],
    name: str,
    position_col: str = POSITION_COLUMN,
) -> DataFrame:
    """Add the surrogate key ``<name>_sk``, numbering distinct combinations of ``columns`` from 1 in first-seen order.

    Null is treated as a distinct value. Appending later rows never changes an existing key.
    """
    first_seen = df.groupBy(*columns).agg(F.min(position_col).alias("first_seen"))
    surrogate_keys = number_rows(
        first_seen, ["first_seen"], f"{name}_sk", as_type="bigint"
    ).drop("first_seen")
    return Lookup(surrogate_keys, columns, match_nulls=True).attach(
        df, spread_by=[position_col]
    )
