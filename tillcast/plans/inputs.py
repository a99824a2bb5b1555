"""Input loaders shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.categories import build_article_lookup
from tillcast.operators.cleaning import clean_items, clean_orders, enrich_orders
from tillcast.operators.features import feature_inputs
from tillcast.operators.series import (
    DIMENSIONS,
    SERIES_KEY,
    explode_dimensions,
    monthly_totals,
)
from tillcast.session import checkpoint_as_table
from tillcast.sources.exports import read_export
from tillcast.sources.schemas import ORDER_ITEMS, ORDERS


def load_cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned orders with all columns; column pruning skips those a query does not select."""
    return clean_orders(read_export(spark, data_dir, ORDERS))


def load_cleaned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned order lines."""
    return clean_items(read_export(spark, data_dir, ORDER_ITEMS))


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned orders, imputing missing categories from their order lines."""
    return enrich_orders(
        read_export(spark, data_dir, ORDERS),
        build_article_lookup(load_cleaned_items(spark, data_dir)),
    )


def load_monthly_series(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = DIMENSIONS,
    features: Sequence[str] = (),
) -> DataFrame:
    """Load monthly totals for the company and for each channel, region and store."""
    return monthly_totals(
        explode_dimensions(load_cleaned_orders(spark, data_dir), dimensions),
        SERIES_KEY,
        features,
    )


def materialize_feature_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the feature input columns of the enriched orders, because encoding reads them twice."""
    orders_df = enriched_orders(spark, data_dir)
    return checkpoint_as_table(orders_df.select(feature_inputs(orders_df)))
