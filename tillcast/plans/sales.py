"""Queries that describe sales by month, channel, region, store, weekday and category."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import baskets, sales, sketches, spread
from tillcast.operators.ranking import number_rows
from tillcast.operators.series import (
    DIMENSION_COLUMNS,
    SERIES_KEY,
    explode_dimensions,
    monthly_totals,
)
from tillcast.plans.inputs import (
    load_cleaned_items,
    load_cleaned_orders,
    load_monthly_series,
)
from tillcast.session import checkpoint_as_table, run_concurrently
from tillcast.sources.exports import read_export
from tillcast.sources.schemas import ORDER_ITEMS


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide order count and revenue per month."""
    return sales.monthly_kpis(
        monthly_totals(load_cleaned_orders(spark, data_dir))
    ).drop("aov")


def monthly_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average order value per channel and month."""
    return sales.monthly_kpis(
        monthly_totals(load_cleaned_orders(spark, data_dir), ["channel"]), ["channel"]
    )


def channel_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's revenue, share of total revenue and rank."""
    return sales.revenue_share(load_cleaned_orders(spark, data_dir), "channel")


def region_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts for every region and month combination, to show changes in the regional mix."""
    return sales.monthly_mix(
        monthly_totals(load_cleaned_orders(spark, data_dir), ["region"]), "region"
    )


def calendar_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts by weekday and calendar month, aggregated across years."""
    return sales.calendar_matrix(load_cleaned_orders(spark, data_dir)).drop("revenue")


def channel_calendar_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by channel, weekday and calendar month."""
    return sales.calendar_matrix(load_cleaned_orders(spark, data_dir), ["channel"])


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by order line revenue."""
    return sales.top_categories(load_cleaned_items(spark, data_dir)).drop("basis")


def top_categories_without_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories and their trends for two fallbacks: order totals only, and no amounts at all."""
    items = checkpoint_as_table(
        load_cleaned_items(spark, data_dir).select("order_id", "order_date", "category")
    )
    orders = load_cleaned_orders(spark, data_dir)
    actions = [
        partial(sales.category_leaders, items, df)
        for df in (orders, orders.drop("line_amount"))
    ]
    return DataFrame.union(*run_concurrently(spark, actions))


def allocated_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by revenue, allocating each order's total across its lines."""
    revenues = sales.allocated_revenue(
        load_cleaned_items(spark, data_dir), load_cleaned_orders(spark, data_dir)
    )
    return number_rows(
        revenues, [F.round("revenue", 6).desc(), "category"], "revenue_rank"
    )


def store_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top ten categories by order line count."""
    units = sales.category_totals(
        load_cleaned_items(spark, data_dir), ["store_id"]
    ).drop("revenue")
    return sales.top_rows(units, "units", "category", 10, by=["store_id"])


def top_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and units for the top five categories."""
    return sales.category_trend(load_cleaned_items(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts per channel and basket size, excluding the largest 1% of baskets."""
    return baskets.basket_histogram(load_cleaned_orders(spark, data_dir))


def monthly_revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of monthly revenue per channel, region and store, ranked by median."""
    box_stats = spread.box_stats(
        load_monthly_series(spark, data_dir, list(DIMENSION_COLUMNS)), SERIES_KEY
    )
    return spread.rank_by_median(box_stats, "series", by=["dimension"])


def monthly_revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with unusually high or low revenue for each channel, region and store."""
    return spread.outlier_months(
        load_monthly_series(spark, data_dir, list(DIMENSION_COLUMNS)), SERIES_KEY
    )


def store_region_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of monthly revenue for each store within its region."""
    return spread.store_region_box_stats(load_cleaned_orders(spark, data_dir))


def period_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each series' monthly revenue over the comparison period, as a baseline for forecasts."""
    return spread.describe_period(load_monthly_series(spark, data_dir), SERIES_KEY)


def approx_category_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders per month, overall and per category, from the raw order lines."""
    return sketches.approx_category_orders(read_export(spark, data_dir, ORDER_ITEMS))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of order value, overall and per channel, region and store."""
    return sketches.approx_quantiles(
        explode_dimensions(load_cleaned_orders(spark, data_dir)),
        "line_amount",
        SERIES_KEY,
    )


def approx_top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent SKUs in the raw order lines, with approximate line counts."""
    return sketches.approx_frequent_values(
        read_export(spark, data_dir, ORDER_ITEMS), "sku"
    )
