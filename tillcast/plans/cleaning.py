"""Queries that profile and clean the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import calendar_parts
from tillcast.operators import categories, cleaning, dedup, profiling
from tillcast.operators.columns import drop_incomplete, nan_as_null
from tillcast.plans.inputs import (
    load_cleaned_items,
    load_cleaned_orders,
    enriched_orders,
)
from tillcast.sources.exports import read_export
from tillcast.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, RETAIL_EXPORTS

CLEAN_ORDER_COLUMNS = (
    "row_no order_id order_date customer_phone line_amount total_items_net channel store_id region gender "
    "is_online year_month month quarter avg_amount_per_item"
).split()


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each raw export."""
    return profiling.per_table(
        _read_raw_exports(spark, data_dir), profiling.table_shape
    )


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five rows of the order export."""
    return profiling.preview(nan_as_null(read_export(spark, data_dir, ORDERS)))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw exports."""
    return profiling.per_table(
        _read_raw_exports(spark, data_dir), profiling.missing_report
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw export that duplicate an earlier row's key."""
    keys = (cleaning.ORDER_KEY, cleaning.LINE_KEY, cleaning.CUSTOMER_KEY)
    exports = zip(_read_raw_exports(spark, data_dir).items(), keys)
    return profiling.per_table(
        {name: profiling.duplicate_audit(df, key) for (name, df), key in exports}
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders (keeping the first row), cast types, and normalise channel, store and region."""
    return load_cleaned_orders(spark, data_dir).select(CLEAN_ORDER_COLUMNS)


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines (keeping the first row), flag online lines and impute missing categories."""
    return load_cleaned_items(spark, data_dir)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers (keeping the first row) and fill missing activity metrics with zero."""
    return cleaning.clean_customers(read_export(spark, data_dir, CUSTOMERS))


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's article list and cleaned summary columns, imputing missing categories from its articles."""
    return enriched_orders(spark, data_dir).select(
        "row_no", "order_id", "items_id_list", *cleaning.SUMMARY_COLUMNS
    )


def flag_online_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw order row's online flag with its channel to expose mismatches."""
    flagged_df = cleaning.compare_online_flags(read_export(spark, data_dir, ORDERS))
    return flagged_df.select(
        "row_no", "order_id", "flag_online", "channel_online", *cleaning.PLACE_COLUMNS
    )


def order_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar attributes of each cleaned order."""
    calendar_cols = calendar_parts(F.col("order_date"))
    return (
        load_cleaned_orders(spark, data_dir)
        .withColumns(calendar_cols)
        .select("row_no", *calendar_cols)
    )


def sku_category_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's most frequent category across its raw lines, with agreement statistics."""
    labelled_df = drop_incomplete(
        read_export(spark, data_dir, ORDER_ITEMS), ["category"]
    )
    return categories.group_mode(labelled_df, "sku", "category").drop("missing_rows")


def category_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a category from each product description by stripping trailing colours and sizes."""
    return categories.parse_description_categories(
        read_export(spark, data_dir, ORDER_ITEMS)
    )


def category_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing line categories filled by each imputation step."""
    return categories.CategoryImputer(read_export(spark, data_dir, ORDER_ITEMS)).audit()


def item_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's last non-null category from the cleaned order lines."""
    return categories.article_categories(load_cleaned_items(spark, data_dir))


def distinct_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw order lines and count each row's occurrences."""
    return dedup.distinct_rows(nan_as_null(read_export(spark, data_dir, ORDER_ITEMS)))


def item_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw line a dense surrogate key for its store and SKU, in first-seen order."""
    items_df = read_export(spark, data_dir, ORDER_ITEMS).select(
        "row_no", "store_id", "sku"
    )
    return dedup.with_surrogate_key(items_df, ["store_id", "sku"], "store_sku")


def _read_raw_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        export.name: read_export(spark, data_dir, export) for export in RETAIL_EXPORTS
    }
