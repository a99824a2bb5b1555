"""Product category imputation: by mode for order lines, and from their lines for orders."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillcast.functions.lists import SEPARATOR, distinct_pieces, list_elements
from tillcast.functions.numbers import or_zero
from tillcast.functions.text import category_from_text
from tillcast.operators.columns import conform_columns, drop_incomplete, ensure_columns
from tillcast.operators.dedup import POSITION_COLUMN
from tillcast.operators.lookup import Lookup, join_lookups
from tillcast.session import checkpoint

PRODUCT_COLUMNS = ("sku", "subcategory", "category")

# Source columns for an order line's article id and category, in order of preference.
ARTICLE_COLUMNS = {
    "item_id": ("item_id", "sku"),
    "category": ("top_category", "category"),
}


def group_mode(
    df: DataFrame, key: str, value: str, weight: str | None = None
) -> DataFrame:
    """Return the most frequent non-null ``value`` for each non-null key, breaking ties by smallest value.

    ``votes`` counts the rows with the mode, ``known_rows`` and ``missing_rows`` the non-null and null
    rows, and ``label_count`` the distinct values. The mode is null if all of a key's values are null.
    """
    row_count = F.count("*") if weight is None else F.sum(weight)
    value_counts = (
        drop_incomplete(df, [key]).groupBy(key, value).agg(row_count.alias("_rows"))
    )
    has_value = F.col(value).isNotNull()
    non_null_count = F.when(has_value, F.col("_rows"))
    return value_counts.groupBy(key).agg(
        F.min_by(value, F.when(has_value, F.struct(-F.col("_rows"), value))).alias(
            value
        ),
        or_zero(F.max(non_null_count)).alias("votes"),
        or_zero(F.sum(non_null_count)).alias("known_rows"),
        F.count(value).alias("label_count"),
        or_zero(F.sum(F.when(~has_value, F.col("_rows")))).alias("missing_rows"),
    )


def mode_fill_values(
    df: DataFrame, key: str, target: str, weight: str | None = None
) -> DataFrame:
    """For each key with nulls in ``target``, return the mode as ``<key>_fill`` and the null count as ``<key>_gaps``."""
    modes = group_mode(df, key, target, weight).filter(F.col("missing_rows") > 0)
    return modes.select(
        key,
        F.col(target).alias(f"{key}_fill"),
        F.col("missing_rows").alias(f"{key}_gaps"),
    )


def impute_by_mode(df: DataFrame, key: str, target: str) -> DataFrame:
    """Fill a null ``target`` with the most frequent value for its key, if there is one."""
    joined = join_lookups(
        df,
        [Lookup(mode_fill_values(df, key, target), [key])],
        needed=F.col(target).isNull(),
    )
    return joined.withColumn(target, F.coalesce(target, f"{key}_fill")).select(
        *df.columns
    )


def parse_description_categories(items: DataFrame) -> DataFrame:
    """Parse a category from each distinct product description."""
    descriptions = (
        drop_incomplete(items, ["subcategory"]).select("subcategory").distinct()
    )
    return descriptions.withColumn("category", category_from_text(F.col("subcategory")))


class CategoryImputer:
    """Imputes missing order line categories using lookups built from the lines themselves.

    A null category is filled with the mode for its SKU, then with the mode for its description
    (including lines filled in the first step), and finally with a category parsed from the description.
    The lines are scanned once and counted per SKU, description and category. For pre-aggregated input,
    ``weight`` names the column holding each row's line count.
    """

    def __init__(self, items: DataFrame, weight: str | None = None):
        line_count = F.count("*") if weight is None else F.sum(weight)
        counts = (
            ensure_columns(items, PRODUCT_COLUMNS)
            .groupBy(*PRODUCT_COLUMNS)
            .agg(line_count.alias("lines"))
        )
        self.tallies = checkpoint(counts)

        sku_fills = mode_fill_values(self.tallies, "sku", "category", "lines").filter(
            F.col("sku_fill").isNotNull()
        )
        self.by_sku = Lookup(sku_fills, ["sku"])

        after_sku = self.by_sku.attach(
            self.tallies, spread_by=["subcategory", "category"]
        )
        after_sku = after_sku.withColumn("category", F.coalesce("category", "sku_fill"))
        description_fills = mode_fill_values(
            after_sku, "subcategory", "category", "lines"
        ).withColumn(
            "text_fill",
            F.when(
                F.col("subcategory_fill").isNull(),
                category_from_text(F.col("subcategory")),
            ),
        )
        self.by_description = Lookup(description_fills, ["subcategory"])

    def fill(self, items: DataFrame) -> DataFrame:
        """Return the order lines with missing categories imputed where possible."""
        items = ensure_columns(items, PRODUCT_COLUMNS)
        joined = join_lookups(
            items, [self.by_sku, self.by_description], needed=F.col("category").isNull()
        )
        category = F.coalesce("category", "sku_fill", "subcategory_fill", "text_fill")
        return joined.withColumn("category", category).select(*items.columns)

    def product_fills(self) -> DataFrame:
        """Return the imputed category as ``fill`` for each ``sku`` and ``subcategory`` with uncategorised lines."""
        uncategorised = self.by_sku.attach(
            self.tallies.filter(F.col("category").isNull()), spread_by=["subcategory"]
        )
        fill = F.coalesce("sku_fill", "subcategory_fill", "text_fill").alias("fill")
        return self.by_description.attach(uncategorised, spread_by=["sku"]).select(
            "sku", "subcategory", fill
        )

    def audit(self) -> DataFrame:
        """Count the uncategorised lines before and after each step, and the lines each step filled."""
        by_description = self.by_description.table
        step_counts = [
            self.tallies.filter(F.col("category").isNull()).select(
                F.col("lines").alias("missing")
            ),
            self.by_sku.table.select(F.col("sku_gaps").alias("after_sku")),
            *[
                drop_incomplete(by_description, [f"{source}_fill"]).select(
                    F.col("subcategory_gaps").alias(f"after_{source}")
                )
                for source in ("subcategory", "text")
            ],
        ]
        counts = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), step_counts
        )
        totals = counts.agg(
            *[or_zero(F.sum(name)).alias(name) for name in counts.columns]
        )

        steps, missing = [], F.col("missing")
        for step in ("before", "after_sku", "after_subcategory", "after_text"):
            filled = F.lit(0).cast("bigint") if step == "before" else F.col(step)
            missing -= filled
            fields = {
                "step": F.lit(step),
                "missing_rows": missing,
                "filled_rows": filled,
            }
            steps.append(
                F.struct(*[column.alias(name) for name, column in fields.items()])
            )
        return totals.select(F.inline(F.array(*steps)))


def latest_label_per_key(df: DataFrame, key: str, label: str) -> DataFrame:
    """Return each key's latest non-null label, that row's position and the number of labelled rows.

    The aggregates do not depend on arrival order, so this also works on a streaming DataFrame.
    """
    return (
        drop_incomplete(df, [key, label])
        .groupBy(key)
        .agg(
            F.max_by(label, POSITION_COLUMN).alias(label),
            F.max(POSITION_COLUMN).alias("source_row_no"),
            F.count("*").alias("labelled_rows"),
        )
    )


def article_categories(items: DataFrame) -> DataFrame:
    """Map each ``item_id`` to the ``category`` of its latest labelled line."""
    # Picking the latest label needs a sort. Hash-aggregate first so that only one row per article and label is sorted.
    labels = (
        conform_columns(items, ARTICLE_COLUMNS)
        .groupBy("item_id", "category")
        .agg(F.max(POSITION_COLUMN).alias(POSITION_COLUMN))
    )
    return latest_label_per_key(labels, "item_id", "category").drop("labelled_rows")


def build_article_lookup(items: DataFrame) -> Lookup:
    """Build a lookup of ``article_categories`` with ``item_id`` as the join key."""
    return Lookup(article_categories(items).select("item_id", "category"), ["item_id"])


def categorise_orders(orders: DataFrame, article_lookup: Lookup) -> DataFrame:
    """Set every order's ``top_category`` to the categories of the articles in ``items_id_list``, in list order.

    ``listed_items`` counts the list's elements and ``matched_items`` those found in the lookup. The order's columns
    are kept on its first exploded row to avoid a join back; each group is bounded by the size of one order's list.
    """
    item_list = F.col("items_id_list")
    elements = (
        item_list
        if isinstance(orders.schema["items_id_list"].dataType, ArrayType)
        else list_elements(item_list)
    )
    exploded = orders.select(
        "*", F.posexplode_outer(elements).alias("_place", "_article")
    )
    order_struct = F.struct(
        *[
            name
            for name in orders.columns
            if name not in (POSITION_COLUMN, "top_category")
        ]
    )
    exploded = exploded.select(
        POSITION_COLUMN,
        "_place",
        F.col("_article").alias("item_id"),
        F.when(or_zero(F.col("_place")) == 0, order_struct).alias("_order"),
    )
    matched_category = F.when(
        F.col("category").isNotNull(), F.struct("_place", "category")
    )
    regrouped = (
        article_lookup.attach(exploded, spread_by=[POSITION_COLUMN, "_place"])
        .groupBy(POSITION_COLUMN)
        .agg(
            F.first("_order", ignorenulls=True).alias("_order"),
            F.count("_place").cast("int").alias("listed_items"),
            F.count("category").cast("int").alias("matched_items"),
            F.array_join(
                F.sort_array(F.collect_list(matched_category))["category"], SEPARATOR
            ).alias("_found"),
        )
    )
    top_category = distinct_pieces(F.col("_found")).alias("top_category")
    return regrouped.select(
        POSITION_COLUMN, "_order.*", "listed_items", "matched_items", top_category
    )


def fill_top_category(orders: DataFrame, article_lookup: Lookup) -> DataFrame:
    """Apply ``categorise_orders`` where ``top_category`` is null. Other orders pass through without a shuffle."""
    orders = ensure_columns(orders, ["top_category"])
    if "items_id_list" not in orders.columns:
        return orders
    is_unlabelled = F.col("top_category").isNull()
    filled = categorise_orders(orders.filter(is_unlabelled), article_lookup).select(
        *orders.columns
    )
    return orders.filter(~is_unlabelled).unionByName(filled)
