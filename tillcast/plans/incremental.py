"""Queries that incrementally update a stored table from a batch delivery or a stream, and return it.

Each query stores its tables in ``folder``. Reuse the same folder to process only new data; if it is omitted,
a new folder under ``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import parse_timestamp
from tillcast.operators.categories import build_article_lookup
from tillcast.operators.ranking import number_rows
from tillcast.plans.inputs import load_cleaned_items, load_cleaned_orders
from tillcast.session import new_run_folder
from tillcast.sources.exports import read_export, stream_export
from tillcast.sources.schemas import DELIVERY_LINES, ORDER_ITEMS, ORDERS
from tillcast.streaming.categories import (
    AllocatedRevenueStream,
    ArticleLookupStream,
    OrderCategoryStream,
)
from tillcast.streaming.deliveries import OrderLedger, ingest_delivery
from tillcast.streaming.forecasts import LedgerForecasts
from tillcast.streaming.lines import CleanLinesStore
from tillcast.streaming.orders import CleanOrdersStream, StoreRevenueStream

RECENT_LINES_START = datetime.date(2025, 7, 1)


def ingest_order_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse the delivered CSV files into typed records, marking invalid ones ``rejected`` and quarantining them."""
    return ingest_delivery(
        read_export(spark, data_dir, DELIVERY_LINES),
        folder or new_run_folder(spark, "delivery"),
    )


def merge_order_delivery(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    delivery: int | None = None,
) -> DataFrame:
    """Insert a delivery's new orders into the cleaned orders table and return the table."""
    return _build_merged_ledger(spark, data_dir, folder, delivery).read_orders()


def refresh_monthly_kpis(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    delivery: int | None = None,
) -> DataFrame:
    """Refresh the monthly totals per store after a delivery of late-arriving orders."""
    ledger = _build_merged_ledger(spark, data_dir, folder, delivery)
    ledger.refresh_months()
    return ledger.read_months()


def refresh_revenue_forecast(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Refresh each series' stored forecast with late-arriving orders and return the before and after values."""
    forecasts = LedgerForecasts(_build_merged_ledger(spark, data_dir, folder))
    forecasts.refresh()
    return forecasts.read_movement()


def order_delivery_ledger(
    spark: SparkSession, data_dir: str, folder: str | None = None, runs: int = 2
) -> DataFrame:
    """Ingest files in name order, in ``runs`` separately committed batches, and return record outcomes per file."""
    ledger = _initialize_ledger(spark, data_dir, folder)
    lines_df = read_export(spark, data_dir, DELIVERY_LINES)
    files_df = number_rows(
        lines_df.select("file_name").distinct(),
        ["file_name"],
        "turn",
        start=0,
        as_type="bigint",
    )
    files_by_run = files_df.groupBy(
        F.floor(F.col("turn") * runs / max(files_df.count(), 1))
    )
    for _, first_file, last_file in sorted(
        files_by_run.agg(F.min("file_name"), F.max("file_name")).collect()
    ) or [(0, "", "")]:
        ledger.merge(
            lines_df.filter(F.col("file_name").between(first_file, last_file)),
            file_by_file=True,
        )
    ledger.refresh_files()
    return ledger.read_files()


def refresh_item_categories(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    since: datetime.date = RECENT_LINES_START,
) -> DataFrame:
    """Return each stored line's and order's category before and after merging lines dated ``since`` or later."""
    items_df = read_export(spark, data_dir, ORDER_ITEMS)
    lines_store = CleanLinesStore(spark, folder or new_run_folder(spark, "lines"))
    is_recent = (parse_timestamp(F.col("order_date")).cast("date") >= since).eqNullSafe(
        True
    )
    lines_store.open(read_export(spark, data_dir, ORDERS), items_df.filter(~is_recent))
    lines_store.merge(items_df.filter(is_recent))
    return lines_store.read_categories()


def stream_clean_orders(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the cleaned orders table from the raw order stream."""
    job = CleanOrdersStream(spark, folder or new_run_folder(spark, "clean-orders"))
    job.start(stream_export(spark, data_dir, ORDERS)).awaitTermination()
    return job.read()


def stream_store_monthly_revenue(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update each store's monthly revenue, order count and average order value from the raw order stream."""
    job = StoreRevenueStream(spark, folder or new_run_folder(spark, "store-revenue"))
    job.start(stream_export(spark, data_dir, ORDERS)).awaitTermination()
    return job.read()


def stream_item_category_lookup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update each article's latest category from the raw order line stream."""
    job = ArticleLookupStream(spark, folder or new_run_folder(spark, "article-lookup"))
    job.start(stream_export(spark, data_dir, ORDER_ITEMS)).awaitTermination()
    return job.read()


def stream_order_categories(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return streamed orders that arrived without a category, imputing it from the stored article lookup."""
    article_lookup = build_article_lookup(load_cleaned_items(spark, data_dir))
    job = OrderCategoryStream(
        spark, folder or new_run_folder(spark, "order-categories"), article_lookup
    )
    job.start(stream_export(spark, data_dir, ORDERS)).awaitTermination()
    return job.read().drop("items_id_list")


def stream_allocated_revenue(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update monthly category revenue from the raw order and order line streams."""
    job = AllocatedRevenueStream(
        spark, folder or new_run_folder(spark, "allocated-revenue")
    )
    job.start(
        stream_export(spark, data_dir, ORDERS),
        stream_export(spark, data_dir, ORDER_ITEMS),
    ).awaitTermination()
    return job.read()


def _initialize_ledger(
    spark: SparkSession, data_dir: str, folder: str | None
) -> OrderLedger:
    ledger = OrderLedger(spark, folder or new_run_folder(spark, "ledger"))
    ledger.open(load_cleaned_orders(spark, data_dir))
    return ledger


def _build_merged_ledger(
    spark: SparkSession, data_dir: str, folder: str | None, delivery: int | None = None
) -> OrderLedger:
    ledger = _initialize_ledger(spark, data_dir, folder)
    ledger.merge(read_export(spark, data_dir, DELIVERY_LINES), delivery)
    return ledger
