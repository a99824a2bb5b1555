"""Queries for correlations, regressions, hypothesis tests and revenue seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import (
    baskets,
    correlation,
    hypothesis,
    seasonality,
    stationarity,
)
from tillcast.operators.series import SERIES_KEY, explode_dimensions
from tillcast.plans.inputs import load_cleaned_orders, load_monthly_series


def orders_revenue_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well monthly order count explains monthly revenue for each series."""
    return correlation.orders_revenue_fit(
        load_monthly_series(spark, data_dir), SERIES_KEY
    )


def basket_value_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of basket size and order value, excluding the largest 1% of baskets."""
    return baskets.basket_value_spearman(load_cleaned_orders(spark, data_dir))


def channel_basket_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of basket size (up to 20 items) and order value, per channel and overall."""
    return baskets.channel_basket_spearman(load_cleaned_orders(spark, data_dir))


def basket_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per channel to estimate the order value added by each extra item."""
    return baskets.basket_lines(load_cleaned_orders(spark, data_dir))


def basket_quadratic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic regression per channel to show whether order value flattens or steepens with basket size."""
    return baskets.basket_parabolas(load_cleaned_orders(spark, data_dir))


def online_store_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean value of online orders and all other orders using Welch's t-test."""
    return hypothesis.welch_test(
        hypothesis.online_samples(load_cleaned_orders(spark, data_dir))
    )


def online_store_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the values of online orders and all other orders using the Mann-Whitney U test."""
    return hypothesis.mann_whitney(
        hypothesis.online_samples(load_cleaned_orders(spark, data_dir))
    )


def month_effect_kruskal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kruskal-Wallis test of order value by calendar month, overall and per channel, region and store."""
    return hypothesis.month_effect(
        explode_dimensions(load_cleaned_orders(spark, data_dir)), SERIES_KEY
    )


def revenue_unit_root_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each monthly revenue series for stationarity using the augmented Dickey-Fuller test."""
    return stationarity.unit_root_test(load_monthly_series(spark, data_dir), SERIES_KEY)


def fill_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing months in each monthly revenue series."""
    return seasonality.fill_month_gaps(load_monthly_series(spark, data_dir), SERIES_KEY)


def revenue_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each monthly revenue series for lags of up to two years."""
    return seasonality.autocorrelation(load_monthly_series(spark, data_dir), SERIES_KEY)


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each monthly revenue series into trend, yearly seasonality and residual."""
    return seasonality.seasonal_decomposition(
        load_monthly_series(spark, data_dir), SERIES_KEY
    )
