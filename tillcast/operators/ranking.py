"""Exact ranks, row numbers and percentiles for groups of any size.

A plain window sorts each group in a single task. These operators range-partition the rows, rank each
partition independently, and add a cumulative offset for groups that span partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.functions.numbers import or_zero
from tillcast.session import checkpoint

SortKeys = Sequence[str | Column]

# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
MAX_ROWS_PER_TASK = 1 << 33


def number_rows(
    df: DataFrame,
    order_by: SortKeys,
    output_col: str,
    *,
    by: Sequence[str] = (),
    start: int = 1,
    as_type: str = "int",
) -> DataFrame:
    """Assign consecutive row numbers within each ``by`` group. ``order_by`` should have no ties."""
    if by:
        offset_df, range_window = _build_range_window(df, order_by, by, F.lit(1))
        row_index = F.row_number().over(range_window) - 1
    else:
        # With a single group, the row index within each sorted partition is enough, which avoids a shuffle.
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        offset_df = _with_range_offsets(
            _materialize_ranges(
                sorted_df.withColumn("_place", row_index_in_partition()), by
            ),
            by,
            F.lit(1),
        )
        row_index = F.col("_place")
    return offset_df.select(
        *df.columns,
        (F.col("_carried") + row_index + start).cast(as_type).alias(output_col),
    )


def row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition. It is non-deterministic, so materialise it before use."""
    return F.monotonically_increasing_id() % MAX_ROWS_PER_TASK


def with_running_sum(
    df: DataFrame, order_by: SortKeys, value_col: str, output_col: str
) -> DataFrame:
    """Add the running sum of ``value_col``, including the current row. ``order_by`` should have no ties."""
    offset_df, range_window = _build_range_window(df, order_by, (), F.col(value_col))
    return offset_df.select(
        *df.columns,
        (F.col("_carried") + F.sum(value_col).over(range_window)).alias(output_col),
    )


def with_mid_ranks(
    df: DataFrame, value_col: str, weight_col: str, *, by: Sequence[str] = ()
) -> DataFrame:
    """Rank pre-aggregated observations, where ``weight_col`` holds each row's observation count.

    Adds ``ties``, the number of observations in the group with the same value, and ``mid_rank``, the mean of
    their 1-based ranks. Even a value shared by a third of all orders therefore needs only one row.
    """
    offset_df, range_window = _build_range_window(
        df, [value_col], by, F.col(weight_col)
    )
    cumulative_weight = F.col("_carried") + F.sum(weight_col).over(range_window)
    ties = F.sum(weight_col).over(
        range_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return offset_df.select(
        *df.columns,
        ties.alias("ties"),
        (cumulative_weight - (ties - 1) / 2).alias("mid_rank"),
    )


def exact_percentile(
    df: DataFrame, value_col: str, weight_col: str, quantile: float
) -> float | None:
    """Return the linearly interpolated percentile of pre-aggregated observations, or None if there are none.

    Unlike Spark's ``percentile``, this never holds all distinct values in one task. It reads ``df``
    twice, so pass a materialised table.
    """
    df = df.filter(F.col(value_col).isNotNull())
    total_weight = df.agg(F.sum(weight_col)).first()[0]
    if not total_weight:
        return None
    ranked_df = with_mid_ranks(
        df.groupBy(value_col).agg(F.sum(weight_col).alias(weight_col)),
        value_col,
        weight_col,
    )
    position = (total_weight - 1) * Fraction(str(quantile))
    lower, upper = ranked_df.agg(
        *[
            F.max(
                F.when(
                    F.abs(F.col("mid_rank") - (index + 1)) < F.col("ties") / 2,
                    F.col(value_col),
                )
            )
            for index in (math.floor(position), math.ceil(position))
        ]
    ).first()
    return float(lower + (upper - lower) * (position % 1))


def _build_range_window(
    df: DataFrame, order_by: SortKeys, by: Sequence[str], weight: Column
) -> tuple[DataFrame, WindowSpec]:
    """Return the rows with their ``_carried`` offset, and a window partitioned by group and range."""
    partitioned_df = _materialize_ranges(df.repartitionByRange(*by, *order_by), by)
    offset_df = _with_range_offsets(partitioned_df, by, weight).repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), "_range"
    )
    return offset_df, Window.partitionBy(*_group_keys(by), "_range").orderBy(*order_by)


def _group_keys(by: Sequence[str]) -> list[str]:
    """Return the group columns preceded by their hash, which makes most sort comparisons cheap."""
    return ["_group_hash", *by]


def _materialize_ranges(partitioned_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Checkpoint the range partitions. Their bounds are sampled, so this keeps them stable across reuse and retries."""
    group_hash = F.xxhash64(*by) if by else F.lit(0)
    return checkpoint(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), "_group_hash": group_hash}
        )
    )


def _with_range_offsets(
    partitioned_df: DataFrame, by: Sequence[str], weight: Column
) -> DataFrame:
    """Add the ``_carried`` offset: the total weight of the row's group in preceding range partitions."""
    if partitioned_df.rdd.getNumPartitions() <= 1:
        return partitioned_df.withColumn("_carried", F.lit(0))
    group_keys = _group_keys(by)
    join_keys = [*group_keys, "_range"]
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    offsets = (
        partitioned_df.groupBy(*join_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *[F.col(key).alias(f"_of{key}") for key in join_keys],
            F.sum("_weight").over(preceding_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_of{key}")) for key in join_keys]
    joined_df = partitioned_df.join(F.broadcast(offsets), join_conditions, "left")
    return joined_df.select(
        *partitioned_df.columns, or_zero(F.col("_carried")).alias("_carried")
    )
