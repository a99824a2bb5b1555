"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_RANKING_PARTITIONS = 1024


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct so that their names cannot collide with intermediate columns."""
    return F.struct(*[df[index] for index in range(len(df.columns))]).alias("row")


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fields of the ``row`` struct followed by ``extra_columns``, which replace fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in field_names], *extra_columns
    )


def hash_partition_id(num_partitions: Column | int, *columns: str) -> Column:
    """Hash ``columns`` to an id below ``num_partitions``, so that partitioning is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_partitions)).cast("int")


def compute_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return a partition count that caps partitions at roughly ``partition_size``, with at least one per core."""
    return max(
        math.ceil(total_size / partition_size), spark.sparkContext.defaultParallelism
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    salt_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``. A salted first pass limits skew in large groups."""

    def take_top_k(candidates: DataFrame, *extra_keys: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*group_by, *extra_keys).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)

    return take_top_k(
        take_top_k(df, hash_partition_id(_RANKING_PARTITIONS, salt_column))
    )


def replicate_to_tiles(df: DataFrame, num_blocks: Column) -> DataFrame:
    """Replicate each row to the tiles (``low``, ``high``) that pair its ``block`` with each block below ``num_blocks``.

    This distributes a group that is too large for one task: any two of its rows share a tile of at most two blocks.
    """
    paired = df.withColumn(
        "high", F.explode(F.sequence(F.lit(0), num_blocks.cast("int") - 1))
    )
    return paired.withColumns(
        {"low": F.least("block", "high"), "high": F.greatest("block", "high")}
    )
