"""Clean raw exports into typed, normalised and deduplicated orders, order lines and customers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import detect_format_index, year_month
from tillcast.functions.lists import (
    SEPARATOR,
    split_on_commas,
    distinct_pieces,
    flatten_list,
    list_contains,
    list_elements,
)
from tillcast.functions.numbers import amount_per_item, or_zero
from tillcast.functions.text import is_one_of, recode, truthy
from tillcast.operators.categories import CategoryImputer, fill_top_category
from tillcast.operators.columns import (
    coerce_counts,
    coerce_timestamp,
    conform_columns,
    ensure_columns,
    fill_unknown,
    nan_as_null,
    numeric_columns,
    existing_columns,
    transform_columns,
)
from tillcast.operators.dedup import (
    POSITION_COLUMN,
    keep_first,
    build_duplicate_key_filter,
)
from tillcast.operators.lookup import KeyBloomFilter, Lookup

ONLINE = "Online"
PLACE_COLUMNS = ("store_id", "region")
SUMMARY_COLUMNS = ("top_category", "top_region", "top_location")

ORDER_KEY = ("order_id",)
LINE_KEY = ("item_id", "order_id", "order_date", "customer_phone", "sku")
CUSTOMER_KEY = ("customer_id",)

# Source column names for an order's item count, in priority order.
QUANTITY_COLUMNS = ("total_items_net", "total_items", "items_qty", "quantity")

# Maps the Hebrew region names in the exports to English.
REGION_NAMES = {
    "מרכז": "Central",
    "ירושלים": "Jerusalem",
    "דרום": "South",
    "חיפה": "Haifa",
}

# Customer columns whose names contain one of these are activity metrics, where null means zero.
ACTIVITY_KEYWORDS = ("count", "num", "orders", "spend", "purchase")


def clean_orders(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return the first row per order, with normalised labels, cast types and derived columns.

    Dates and labels are computed before the shuffle, so a pushed-down filter cannot make Spark re-evaluate
    them. Numeric casts run after it, because a single stage would generate a method too large for the JVM to compile.
    """
    deduped_df = keep_first(
        normalise_order_labels(coerce_timestamp(raw_df, formats=date_formats)),
        ORDER_KEY,
    )
    return with_order_features(cast_order_columns(deduped_df))


def audit_order_date_parsing(
    raw_df: DataFrame, date_formats: Sequence[str]
) -> DataFrame:
    """Return each cleaned order's ``date_text``, matching ``format_no`` and parsed date, for testing date formats."""
    orders = clean_orders(
        raw_df.withColumn("date_text", F.col("order_date")), date_formats
    )
    format_index = detect_format_index(F.col("date_text"), date_formats).alias(
        "format_no"
    )
    return orders.select(
        POSITION_COLUMN,
        "order_id",
        "date_text",
        format_index,
        "order_date",
        "year_month",
    )


def cast_order_columns(orders: DataFrame) -> DataFrame:
    """Cast the order date and count columns, and replace NaN with null."""
    if existing_columns(orders, QUANTITY_COLUMNS):
        orders = conform_columns(orders, {"total_items_net": QUANTITY_COLUMNS})
    return coerce_counts(coerce_timestamp(nan_as_null(orders)))


def normalise_order_labels(orders: DataFrame) -> DataFrame:
    """Normalise channel, store and region to plain strings, and add ``is_online``."""
    orders = mark_online_orders(
        fill_unknown(orders, ["top_location", "channel", "gender"])
    )
    return translate_regions(
        transform_columns(orders, ["channel", *PLACE_COLUMNS], flatten_list)
    )


def mark_online_orders(orders: DataFrame, default_region: str = ONLINE) -> DataFrame:
    """Derive ``is_online`` from the channel list and set the store and region of online orders to ``Online``.

    Any other order without a region gets ``default_region``.
    """
    is_online = (
        list_contains(F.col("channel"), "online")
        if "channel" in orders.columns
        else F.lit(False)
    )
    flagged_df = _set_online_location(
        orders.withColumn("is_online", is_online), F.col("is_online")
    )
    return flagged_df.fillna({"region": default_region})


def compare_online_flags(raw_df: DataFrame, default_region: str = ONLINE) -> DataFrame:
    """Like ``mark_online_orders``, but also use the source flag and return both indicators as separate columns."""
    flagged_df = raw_df.withColumns(
        {
            "flag_online": truthy(F.col("is_online")),
            "channel_online": list_contains(F.col("channel"), "online"),
        }
    )
    return _set_online_location(
        flagged_df, F.col("flag_online") | F.col("channel_online")
    ).fillna({"region": default_region})


def translate_regions(
    df: DataFrame,
    translations: Mapping[str, str] = REGION_NAMES,
    *,
    within_lists: bool = False,
) -> DataFrame:
    """Translate region names by exact match. Multi-region values are unchanged unless ``within_lists`` is set."""

    def translate(region: Column) -> Column:
        return recode(region, translations)

    def translate_list(regions: Column) -> Column:
        return F.array_join(F.transform(split_on_commas(regions), translate), SEPARATOR)

    return transform_columns(
        df, ["region"], translate_list if within_lists else translate
    )


def with_order_features(orders: DataFrame) -> DataFrame:
    """Add ``year_month``, ``month``, ``quarter`` and, given an item count, ``avg_amount_per_item``."""
    date = F.col("order_date")
    features = {
        "year_month": year_month(date),
        "month": F.month(date),
        "quarter": F.quarter(date),
    }
    if "total_items_net" in orders.columns:
        features["avg_amount_per_item"] = amount_per_item(
            F.col("line_amount"), F.col("total_items_net")
        )
    return orders.withColumns(features)


def enrich_orders(
    raw_df: DataFrame, article_lookup: Lookup, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Look up missing categories, run ``clean_orders``, deduplicate summary values and parse the article list."""
    orders = clean_orders(fill_top_category(raw_df, article_lookup), date_formats)
    return transform_columns(
        transform_columns(orders, SUMMARY_COLUMNS, distinct_pieces),
        ["items_id_list"],
        list_elements,
    )


def clean_items(
    raw_df: DataFrame,
    imputer: CategoryImputer | None = None,
    date_formats: Sequence[str] = (),
    duplicate_filter: KeyBloomFilter | None = None,
) -> DataFrame:
    """Impute missing categories, then run ``normalise_items``. Duplicate lines count towards the imputation."""
    return normalise_items(
        (imputer or CategoryImputer(raw_df)).fill(raw_df),
        date_formats,
        duplicate_filter,
    )


def build_duplicate_line_filter(raw_df: DataFrame) -> KeyBloomFilter | None:
    """Build the duplicate key filter for ``normalise_items``, or return None without ``item_id``. Useful for wide rows."""
    return (
        build_duplicate_key_filter(
            nan_as_null(raw_df), existing_columns(raw_df, LINE_KEY)
        )
        if "item_id" in raw_df.columns
        else None
    )


def normalise_items(
    raw_df: DataFrame,
    date_formats: Sequence[str] = (),
    duplicate_filter: KeyBloomFilter | None = None,
) -> DataFrame:
    """Deduplicate order lines, keeping the first row per key, and normalise their dates and labels.

    The key uses the unparsed date. Without ``item_id``, only exact duplicates are dropped.
    """
    dedup_keys = (
        existing_columns(raw_df, LINE_KEY) if "item_id" in raw_df.columns else None
    )
    return normalise_item_columns(
        keep_first(nan_as_null(raw_df), dedup_keys, repeats=duplicate_filter),
        date_formats,
    )


def normalise_item_columns(
    items: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse each order line's date and normalise its store and region."""
    parsed_df = coerce_timestamp(items, formats=date_formats)
    return translate_regions(mark_online_items(fill_unknown(parsed_df, ["store_id"])))


def mark_online_items(items: DataFrame) -> DataFrame:
    """Set the store and region to ``Online`` where the channel equals "online" (case-insensitive)."""
    if "channel" not in items.columns:
        return items
    return _set_online_location(items, is_one_of(F.col("channel"), ["online"]))


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Keep the first row per customer and zero-fill activity metrics. Without an ID column, drop only exact duplicates."""
    return keep_first(
        zero_fill_activity(nan_as_null(raw_df)), existing_columns(raw_df, CUSTOMER_KEY)
    )


def zero_fill_activity(customers: DataFrame) -> DataFrame:
    """Replace null with zero in numeric columns whose names contain one of ``ACTIVITY_KEYWORDS``."""
    activity_columns = [
        name
        for name in numeric_columns(customers)
        if any(keyword in name.lower() for keyword in ACTIVITY_KEYWORDS)
    ]
    return transform_columns(customers, activity_columns, or_zero)


def _set_online_location(df: DataFrame, is_online: Column) -> DataFrame:
    df = ensure_columns(df, PLACE_COLUMNS)
    return transform_columns(
        df,
        PLACE_COLUMNS,
        lambda location: F.when(is_online, ONLINE).otherwise(location.cast("string")),
    )
