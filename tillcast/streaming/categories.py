"""Streaming jobs that derive article categories, order categories and category revenue from raw orders and lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.numbers import (
    running_total_measures,
    running_total,
    snap_to_zero,
)
from tillcast.operators.categories import categorise_orders, latest_label_per_key
from tillcast.operators.cleaning import LINE_KEY, ORDER_KEY, cast_order_columns
from tillcast.operators.columns import drop_incomplete
from tillcast.operators.dedup import POSITION_COLUMN
from tillcast.operators.lookup import KeySet, Lookup
from tillcast.operators.sales import order_shares
from tillcast.operators.series import with_period
from tillcast.session import run_concurrently
from tillcast.sources.upserts import VERSION_COLUMN, KeyedTable
from tillcast.streaming.changes import (
    SIGN_COLUMN,
    upsert_totals,
    union_signed_changes,
    read_signed_changes,
    start_stream,
    store_first_rows,
    upsert_state,
)

# Allocated shares of an order's amount need a larger decimal scale than currency values.
SHARE_DECIMALS = 10


class ArticleLookupStream:
    """Maintains an article-to-category lookup in ``folder``, using each article's latest line with a category."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.articles = KeyedTable(spark, f"{folder}/articles", ["item_id"])

    def start(
        self, raw_items: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        latest_labels = latest_label_per_key(raw_items, "item_id", "category")
        return start_stream(
            latest_labels, partial(upsert_state, self.articles), self.folder, interval
        )

    def read(self) -> DataFrame | None:
        """Return one row per article with a category, or None before the first batch."""
        return self.articles.read()


class OrderCategoryStream:
    """Fills missing order categories from a static article lookup and appends those orders to ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, articles: Lookup):
        self.folder, self.articles = folder, articles
        self.orders = KeyedTable(spark, f"{folder}/orders", [POSITION_COLUMN])

    def start(
        self, raw_orders: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        unlabelled = raw_orders.filter(F.col("top_category").isNull()).select(
            POSITION_COLUMN, "order_id", "items_id_list"
        )
        return start_stream(unlabelled, self.apply, self.folder, interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of orders. Each order is self-contained, so no state is needed."""
        self.orders.upsert(categorise_orders(batch_df, self.articles), batch_id)

    def read(self) -> DataFrame | None:
        """Return one row per enriched order record, or None before the first batch."""
        history = self.orders.history()
        return None if history is None else history.drop(VERSION_COLUMN)


class AllocatedRevenueStream:
    """Maintains monthly category revenue in ``folder``, allocating each order's total across its lines.

    Orders and their lines may arrive out of order. Whenever either changes, the order's previous allocation is
    retracted and the new one is added. Line counts are pre-aggregated per order and category, so even an order
    with very many lines is reallocated from a few rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.orders = KeyedTable(spark, f"{folder}/orders", ORDER_KEY)
        self.lines = KeyedTable(
            spark, f"{folder}/lines", LINE_KEY, sorted_by="order_id"
        )
        self.line_counts = KeyedTable(
            spark, f"{folder}/line_counts", ["order_id", "category"]
        )
        self.months = KeyedTable(
            spark, f"{folder}/category_months", ["category", "period"]
        )

    def start(
        self, raw_orders: DataFrame, raw_items: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. Both streams are unioned into one query and share its checkpoint."""
        orders = cast_order_columns(raw_orders).select(
            POSITION_COLUMN, "order_id", "order_date", "line_amount"
        )
        lines = raw_items.select(POSITION_COLUMN, *LINE_KEY, "category")
        orders, lines = (
            drop_incomplete(df, ["order_id"]).select(F.struct("*").alias(kind))
            for kind, df in (("order", orders), ("line", lines))
        )
        return start_stream(
            orders.unionByName(lines, allowMissingColumns=True),
            self.apply,
            self.folder,
            interval,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, in which each row holds either an ``order`` or a ``line`` struct."""
        orders, lines = (
            drop_incomplete(batch_df, [kind]).select(f"{kind}.*")
            for kind in ("order", "line")
        )
        actions = [
            partial(store_first_rows, self.orders, orders, batch_id),
            partial(self._count_lines, lines, batch_id),
        ]
        run_concurrently(self.spark, actions)
        if self.orders.has_earlier(batch_id):
            changed_ids = [
                table.changes(batch_id).select("order_id")
                for table in (self.orders, self.line_counts)
            ]
            changed_keys = KeySet(DataFrame.union(*changed_ids))
            lookups = [
                partial(table.before_and_after, batch_id, changed_keys)
                for table in (self.orders, self.line_counts)
            ]
            retracted, added = map(self._shares, *run_concurrently(self.spark, lookups))
            changes = union_signed_changes(added, retracted)
        else:
            changes = union_signed_changes(
                self._shares(
                    self.orders.changes(batch_id), self.line_counts.changes(batch_id)
                )
            )
        upsert_totals(self.months, changes, batch_id)

    def read(self) -> DataFrame | None:
        """Return one row per category and month with allocated lines, or None before the first batch."""
        totals = self.months.read()
        if totals is None:
            return None
        revenue = snap_to_zero(running_total()).alias("revenue")
        return totals.filter(F.col("line_count") > 0).select(
            "category", "period", revenue, "line_count"
        )

    def _count_lines(self, lines: DataFrame, batch_id: int) -> None:
        store_first_rows(self.lines, lines, batch_id)
        changes = drop_incomplete(
            read_signed_changes(self.lines, batch_id), ["category"]
        )
        upsert_totals(
            self.line_counts,
            changes.select(
                "order_id", "category", SIGN_COLUMN, F.lit(1).alias("lines")
            ),
            batch_id,
        )

    @staticmethod
    def _shares(orders: DataFrame, line_counts: DataFrame) -> DataFrame:
        shares = order_shares(
            line_counts.filter(F.col("lines") > 0), with_period(orders)
        )
        return drop_incomplete(shares, ["share"]).select(
            "category",
            "period",
            *running_total_measures(F.col("share"), SHARE_DECIMALS),
            F.col("lines").alias("line_count"),
        )
