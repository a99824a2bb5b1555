"""Check statistical tests and estimates against known values, numerical integration and brute-force results."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    create_df,
    month,
    rows,
    run_reference_sql,
)
from tillcast.operators import sketches
from tillcast.plans import sales, statistics

FIRST = [1, 2, 2, 4, 5, 9]
SECOND = [2, 3, 6, 7, 8, 10, 12]


def create_samples_df(spark, online_amounts, other_amounts):
    records = [(True, float(value)) for value in online_amounts] + [
        (False, float(value)) for value in other_amounts
    ]
    return create_df(spark, "online boolean, amount double", records)


def create_series_df(spark, values):
    return create_df(
        spark,
        "period date, total_revenue double",
        [(month(i), float(value)) for i, value in enumerate(values)],
    )


def integrate_upper_tail(log_density, start):
    """Integrate a density from ``start`` to infinity, using log-spaced offsets from ``start``."""
    log_offsets = np.linspace(-45, 45, 40_001)
    return np.trapezoid(
        np.exp(log_density(start + np.exp(log_offsets)) + log_offsets), log_offsets
    )


def reference_dickey_fuller(x):
    n, diffs = len(x), np.diff(x)

    def fit(lags, nobs):
        indices = range(n - 1 - nobs, n - 1)
        design = np.array([[1, x[i], *diffs[i - lags : i]] for i in indices])
        target = diffs[-nobs:]
        coefficients = np.linalg.lstsq(design, target)[0]
        rss = np.sum((target - design @ coefficients) ** 2)
        if np.linalg.matrix_rank(design) < lags + 2 or rss <= 1e-20 * (target @ target):
            return None
        std_error = math.sqrt(rss / (nobs - lags - 2)) * np.linalg.norm(
            np.linalg.pinv(design)[1]
        )
        return nobs * math.log(rss / nobs) + 2 * lags, coefficients[1] / std_error

    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    candidates = [fit(lags, n - 1 - max_lags) for lags in range(max_lags + 1)]
    if None in candidates:
        return dict.fromkeys(["used_lag", "nobs", "statistic"])
    lags = candidates.index(min(candidates))
    return {
        "used_lag": lags,
        "nobs": n - 1 - lags,
        "statistic": fit(lags, n - 1 - lags)[1],
    }


def test_unit_root_test_matches_reference_dickey_fuller(spark, data_dir):
    histories = defaultdict(list)
    for row in sorted(
        run_reference_sql(data_dir, "monthly_frame"), key=lambda row: row["t"]
    ):
        histories[row["dimension"], row["series"]].append(row["total_revenue"])
    expected = [
        {
            "dimension": dimension,
            "series": name,
            **reference_dickey_fuller(np.array(values)),
        }
        for (dimension, name), values in histories.items()
        if len(values) >= 8
    ]
    assert_same_rows(
        statistics.revenue_unit_root_test(spark, data_dir).drop("p_value"),
        expected,
        relative=1e-7,
    )


def test_approx_order_count_is_exact_for_small_groups(spark, data_dir):
    estimates_df = sales.approx_category_orders(spark, data_dir).withColumnRenamed(
        "approx_orders", "orders"
    )
    assert_same_rows(estimates_df, run_reference_sql(data_dir, "exact_category_orders"))


def test_approx_order_count_for_large_group_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    lines_df = spark.range(100_000).select(
        F.col("id").cast("string").alias("order_id"),
        F.lit("2024-01-05").alias("order_date"),
        F.lit("A").alias("category"),
    )
    estimates = {
        row["approx_orders"]
        for df in (lines_df, lines_df.union(lines_df).repartition(3))
        for row in rows(sketches.approx_category_orders(df))
    }
    assert len(estimates) == 1
    assert estimates.pop() == pytest.approx(100_000, rel=0.04)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    amounts_by_series = defaultdict(list)
    for row in run_reference_sql(data_dir, "series_orders"):
        if row["line_amount"] is not None:
            amounts_by_series[row["dimension"], row["series"]].append(
                row["line_amount"]
            )
    estimates = rows(sales.approx_order_value_quantiles(spark, data_dir))
    assert len(estimates) == len(amounts_by_series)
    for row in estimates:
        sorted_amounts = sorted(amounts_by_series[row["dimension"], row["series"]])
        assert row["n"] == len(sorted_amounts)
        for name, fraction in sketches.QUANTILES.items():
            min_rank = math.floor((fraction - 0.001) * row["n"])
            max_rank = math.ceil((fraction + 0.001) * row["n"]) + 1
            assert (
                sorted_amounts[max(min_rank, 1) - 1]
                <= row[name]
                <= sorted_amounts[min(max_rank, row["n"]) - 1]
            )


def test_approx_top_skus_returns_all_frequent_skus(spark, data_dir):
    counts = run_duckdb_query(
        data_dir,
        "SELECT sku, count(*) AS units FROM raw_order_items WHERE sku IS NOT NULL GROUP BY sku",
    )
    total_units = sum(row["units"] for row in counts)
    expected = [
        {"sku": row["sku"], "approx_units": row["units"], "total_units": total_units}
        for row in counts
        if row["units"] >= 0.0015 * total_units
    ]
    assert_same_rows(sales.approx_top_skus(spark, data_dir), expected)


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 3000
    sku = (
        F.when(bucket < 1000, "third")
        .when(bucket < 1006, "frequent")
        .when(bucket < 1008, "rare")
    )
    df = spark.range(0, 600_000, 1, 8).select(
        sku.otherwise(F.col("id").cast("string")).alias("sku")
    )
    estimates = {
        row["sku"]: row["approx_units"]
        for row in rows(sketches.approx_frequent_values(df, "sku"))
    }
    assert estimates == pytest.approx(
        {"third": 200_000, "frequent": 1200}, abs=0.0003 * 600_000
    )
