"""Approximate aggregations that scan the data once and shuffle mergeable sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.columns import coerce_timestamp, drop_incomplete
from tillcast.operators.series import ALL, TOTAL, with_period

QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}

# Sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def approx_category_orders(items_df: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Count order lines and estimate distinct orders per month, overall and per category.

    A theta sketch is exact up to ``2 ** sketch_bits`` orders and has a standard error of about 1% above that.
    It depends only on the set of IDs, so duplicates and row order do not affect the estimate.
    """
    category_sketches_df = (
        with_period(coerce_timestamp(drop_incomplete(items_df, ["order_id"])))
        .groupBy("period", "category")
        .agg(
            F.count("*").alias("lines"),
            F.theta_sketch_agg(F.xxhash64("order_id"), sketch_bits).alias("sketch"),
        )
    )
    series_df = category_sketches_df.unpivot(
        ["period", "lines", "sketch"],
        [F.lit(ALL).alias(TOTAL), F.col("category")],
        "dimension",
        "series",
    )
    return (
        drop_incomplete(series_df, ["series"])
        .groupBy("dimension", "series", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", sketch_bits)).alias(
                "approx_orders"
            ),
        )
    )


def approx_quantiles(
    df: DataFrame, value_col: str, by: Sequence[str] = (), rank_error: float = 2e-4
) -> DataFrame:
    """Return each group's row count and ``QUANTILES``, with a relative rank error of at most ``rank_error``."""
    estimates = F.percentile_approx(
        value_col, list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        drop_incomplete(df, [value_col])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_frequent_values(
    df: DataFrame, column: str, min_share: float = 0.0015
) -> DataFrame:
    """Find values in roughly ``min_share`` of rows or more, with estimated counts and the exact total row count.

    The frequent-items sketch limits each count's error to a fifth of that threshold.
    """
    max_items_tracked = F.lit(math.ceil(15 / min_share))
    partial_sketches_df = (
        drop_incomplete(df, [column])
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col(column), max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an untyped sketch.
    merged_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_units"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_values = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    return merged_df.select(
        F.inline(top_values).alias(column, "approx_units"), "total_units"
    ).filter(F.col("approx_units") >= min_share * F.col("total_units"))
