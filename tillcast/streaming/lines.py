"""Merge deliveries of order lines into the cleaned dataset and update the affected categories.

Missing line categories are imputed from label counts across all lines, and orders without a category derive it from
their articles. A new line can therefore change historical rows. Each step propagates only the rows that changed:

    lines -> label counts per product -> fill values -> stored lines needing imputation -> articles -> their orders

Only the label counts (``votes``, one row per product and label) are read in full. Lines and orders are looked up by
key and rewritten only if their category changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.categories import (
    PRODUCT_COLUMNS,
    CategoryImputer,
    article_categories,
    categorise_orders,
)
from tillcast.operators.cleaning import LINE_KEY, enrich_orders, normalise_item_columns
from tillcast.operators.columns import ensure_columns, nan_as_null
from tillcast.operators.dedup import POSITION_COLUMN, keep_first
from tillcast.operators.lookup import KeySet, Lookup, join_lookups
from tillcast.operators.profiling import per_table
from tillcast.session import checkpoint, checkpoint_as_table, run_concurrently
from tillcast.sources.upserts import VERSION_COLUMN, KeyedTable
from tillcast.streaming.changes import (
    REPLACED_COLUMN,
    upsert_totals,
    union_signed_changes,
    store_first_rows,
)
from tillcast.streaming.deliveries import INITIAL_VERSION

PRODUCT_KEY = ("sku", "subcategory")

# Lines are keyed by the raw date string, kept separately because cleaning converts order_date to a timestamp.
_STORED_LINE_KEY = tuple(
    "date_text" if name == "order_date" else name for name in LINE_KEY
)
_INTERNAL_COLUMNS = ("date_text", "has_gap", "delivered", "previous", REPLACED_COLUMN)


class CleanLinesStore:
    """Maintains cleaned lines and enriched orders in ``folder``, matching a full recompute over all lines received.

    Rows are identified by ``row_no``, so a redelivered row counts only once towards imputation. Deduplication uses row
    position rather than arrival order. Every step is idempotent, so it can be retried after an interruption.
    """

    def __init__(
        self, spark: SparkSession, folder: str, date_formats: Sequence[str] = ()
    ):
        self.spark = spark
        self.date_formats = date_formats
        self.arrivals = KeyedTable(spark, f"{folder}/arrivals", [POSITION_COLUMN])
        self.positions = KeyedTable(spark, f"{folder}/positions", [POSITION_COLUMN])
        self.votes = KeyedTable(spark, f"{folder}/votes", PRODUCT_COLUMNS)
        self.fills = KeyedTable(spark, f"{folder}/fills", PRODUCT_KEY)
        self.lines = KeyedTable(
            spark, f"{folder}/items", _STORED_LINE_KEY, sorted_by="order_id"
        )
        self.articles = KeyedTable(spark, f"{folder}/articles", ["item_id"])
        self.orders = KeyedTable(spark, f"{folder}/orders", [POSITION_COLUMN])
        self.listings = KeyedTable(
            spark, f"{folder}/listings", ["item_id", POSITION_COLUMN]
        )

    def open(self, raw_orders: DataFrame, raw_items: DataFrame) -> None:
        """Clean and store the initial exports. No-op if the store is already initialised."""
        if self.listings.has(INITIAL_VERSION):
            return
        self._take_in(_ensure_line_columns(raw_items), INITIAL_VERSION)
        raw_orders = ensure_columns(raw_orders, ["top_category", "items_id_list"])
        flagged = raw_orders.withColumn("has_gap", F.col("top_category").isNull())
        enriched = enrich_orders(flagged, self._article_lookup(), self.date_formats)
        self.orders.upsert(
            enriched.withColumn("previous", F.col("top_category")), INITIAL_VERSION
        )
        item_id = F.explode(F.array_distinct("items_id_list")).alias("item_id")
        self.listings.upsert(
            self.orders.changes(INITIAL_VERSION)
            .filter("has_gap")
            .select(item_id, POSITION_COLUMN),
            INITIAL_VERSION,
        )

    def merge(self, raw_items: DataFrame) -> None:
        """Complete any interrupted delivery, then ingest the rows not already received."""
        if not self.listings.has(INITIAL_VERSION):
            raise ValueError("Open the ledger first.")
        latest_version = max(self.arrivals.versions(), default=INITIAL_VERSION)
        self._finish(latest_version)
        existing_positions = KeySet(
            self.positions.history(
                matching=KeySet(raw_items.select(POSITION_COLUMN))
            ).select(POSITION_COLUMN)
        )
        new_lines = checkpoint_as_table(
            keep_first(
                existing_positions.others(_ensure_line_columns(raw_items)),
                [POSITION_COLUMN],
            )
        )
        if not new_lines.isEmpty():
            self.arrivals.upsert(new_lines, latest_version + 1)
            self._finish(latest_version + 1)

    def read_items(self) -> DataFrame:
        """Return the cleaned order lines."""
        return self.lines.read().drop(*_INTERNAL_COLUMNS)

    def read_orders(self) -> DataFrame:
        """Return the cleaned and enriched orders."""
        return self.orders.read().drop(*_INTERNAL_COLUMNS)

    def read_categories(self) -> DataFrame:
        """Return each row's current ``category``, its category at initial load (``previous``) and its ``row_state``."""
        orders = self.orders.read().withColumns(
            {"category": F.col("top_category"), "delivered": F.lit(False)}
        )
        is_unchanged = F.col("category").eqNullSafe(F.col("previous"))
        row_state = (
            F.when(F.col("delivered"), "inserted")
            .when(is_unchanged, "unchanged")
            .otherwise("updated")
        )
        columns = POSITION_COLUMN, row_state.alias("row_state"), "previous", "category"
        return per_table(
            {
                "items": self.lines.read().select(*columns),
                "orders": orders.select(*columns),
            }
        )

    def _finish(self, delivery: int) -> None:
        if not self.orders.has(delivery):
            self._take_in(self.arrivals.changes(delivery), delivery)
            self._revise_orders(delivery)

    def _take_in(self, raw_items: DataFrame, delivery: int) -> None:
        """Ingest a delivery, writing two versions of the lines table: updates first, then inserts."""
        tasks = [
            partial(self.positions.upsert, raw_items.select(POSITION_COLUMN), delivery),
            partial(self._vote, raw_items, delivery),
        ]
        run_concurrently(self.spark, tasks)
        if delivery > INITIAL_VERSION and not self.lines.has(2 * delivery - 1):
            self.lines.upsert(self._revised_lines(delivery), 2 * delivery - 1)
        if not self.lines.has(2 * delivery):
            self._insert_lines(raw_items, delivery)
        if not self.articles.has(delivery):
            self.articles.upsert(self._changed_articles(delivery), delivery)

    def _vote(self, raw_items: DataFrame, delivery: int) -> None:
        """Update the label counts and upsert any new or changed fill values."""
        if self.fills.has(delivery):
            return
        upsert_totals(
            self.votes,
            union_signed_changes(
                raw_items.select(*PRODUCT_COLUMNS, F.lit(1).alias("lines"))
            ),
            delivery,
        )
        fill_values = CategoryImputer(self.votes.read(), weight="lines").product_fills()
        self.fills.upsert(
            (
                fill_values.subtract(self.fills.read())
                if delivery > INITIAL_VERSION
                else fill_values
            ),
            delivery,
        )

    def _revised_lines(self, delivery: int) -> DataFrame:
        """Return stored lines whose imputed category has changed. Finding them scans only a few columns."""
        changed_fills = Lookup(
            self.fills.changes(delivery), PRODUCT_KEY, match_nulls=True
        )

        def join_changed_fills(lines: DataFrame) -> DataFrame:
            # Label counts only increase, so a changed fill value is never null.
            return changed_fills.attach(lines.filter("has_gap")).filter(
                F.col("fill").isNotNull()
            )

        affected_lines = join_changed_fills(
            self.lines.read(
                matching=KeySet(
                    join_changed_fills(self.lines.history()).select(*_STORED_LINE_KEY)
                )
            )
        )
        changed_lines = affected_lines.filter(
            ~F.col("fill").eqNullSafe(F.col("category"))
        )
        return changed_lines.withColumn("category", F.col("fill")).drop("fill")

    def _insert_lines(self, raw_items: DataFrame, delivery: int) -> None:
        is_category_missing = F.col("category").isNull()
        fill_lookup = Lookup(self.fills.read(), PRODUCT_KEY, match_nulls=True)
        category = F.coalesce("category", "fill")
        is_delivered = F.lit(delivery > INITIAL_VERSION)
        columns = {
            "category": category,
            "date_text": F.col("order_date").cast("string"),
            "has_gap": is_category_missing,
        }
        columns |= {
            "delivered": is_delivered,
            "previous": F.when(~is_delivered, category),
        }
        imputed = (
            join_lookups(raw_items, [fill_lookup], needed=is_category_missing)
            .withColumns(columns)
            .drop("fill")
        )
        cleaned = normalise_item_columns(nan_as_null(imputed), self.date_formats)
        if delivery > INITIAL_VERSION:
            existing_lines = self.lines.history().drop(VERSION_COLUMN, REPLACED_COLUMN)
            cleaned = (
                existing_lines.limit(0)
                .unionByName(cleaned, allowMissingColumns=True)
                .to(existing_lines.schema)
            )
        store_first_rows(self.lines, cleaned, 2 * delivery)

    def _changed_articles(self, delivery: int) -> DataFrame:
        """Return articles whose last labelled line is new or updated, with their prior category as ``previous``.

        Each article's stored source line is compared only with the changed lines. All of an article's lines are read
        only if deduplication replaced its source line with a newly delivered row.
        """
        inserted_lines = self.lines.changes(2 * delivery)
        if delivery == INITIAL_VERSION:
            return article_categories(inserted_lines).withColumn(
                "previous", F.lit(None).cast("string")
            )
        columns = ["item_id", "category", POSITION_COLUMN]
        updated_lines = self.lines.changes(2 * delivery - 1)
        replaced_positions = KeySet(
            inserted_lines.select(f"{REPLACED_COLUMN}.{POSITION_COLUMN}").dropna()
        )
        changed_lines = checkpoint(
            inserted_lines.select(columns).union(
                replaced_positions.others(updated_lines.select(columns))
            )
        )
        source_lines = self.articles.read(
            matching=KeySet(changed_lines.select("item_id"))
        )
        source_lines = checkpoint(
            source_lines.withColumnRenamed("source_row_no", POSITION_COLUMN).select(
                columns
            )
        )
        candidates = changed_lines.union(
            replaced_positions.others(source_lines)
            .join(changed_lines, POSITION_COLUMN, "left_anti")
            .select(columns)
        )
        if (
            invalidated_item_ids := KeySet(
                replaced_positions.members(source_lines).select("item_id")
            )
        ).row_count:
            candidates = candidates.union(
                self.lines.read(matching=invalidated_item_ids).select(columns)
            )
        return article_categories(candidates).join(
            source_lines.selectExpr("item_id", "category AS previous"),
            "item_id",
            "left",
        )

    def _revise_orders(self, delivery: int) -> None:
        changed_articles = self.articles.changes(delivery).filter(
            ~F.col("category").eqNullSafe(F.col("previous"))
        )
        affected_listings = self.listings.history(
            matching=KeySet(changed_articles.select("item_id"))
        )
        orders = self.orders.read(
            matching=KeySet(affected_listings.select(POSITION_COLUMN))
        )
        recategorised = categorise_orders(
            orders.withColumn("_stored", F.col("top_category")), self._article_lookup()
        )
        changed_orders = recategorised.filter(
            ~F.col("top_category").eqNullSafe(F.col("_stored"))
        )
        self.orders.upsert(changed_orders.select(orders.columns), delivery)

    def _article_lookup(self) -> Lookup:
        return Lookup(self.articles.read().select("item_id", "category"), ["item_id"])


def _ensure_line_columns(raw_items: DataFrame) -> DataFrame:
    return ensure_columns(raw_items, [*LINE_KEY, "subcategory", "category"])
