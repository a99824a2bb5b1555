"""Maintain cleaned orders and monthly store revenue from a stream of raw orders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.numbers import running_total_measures, running_total
from tillcast.operators.cleaning import (
    ORDER_KEY,
    normalise_order_labels,
    cast_order_columns,
)
from tillcast.operators.columns import drop_incomplete
from tillcast.operators.dedup import POSITION_COLUMN
from tillcast.operators.series import with_period
from tillcast.sources.upserts import KeyedTable
from tillcast.streaming.changes import (
    SIGN_COLUMN,
    upsert_totals,
    read_signed_changes,
    start_stream,
    store_first_rows,
    upsert_state,
)

STORE_MONTH_KEY = ("store_id", "period")
ORDER_COLUMNS = (
    POSITION_COLUMN,
    "order_id",
    "order_date",
    "line_amount",
    "total_items_net",
    "channel",
    "store_id",
    "region",
)


class CleanOrdersStream:
    """Maintains the cleaned, deduplicated orders table in ``folder``.

    Spark's state store holds the first row of each order, so the cost of a micro-batch is independent of table size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.orders = KeyedTable(spark, f"{folder}/orders", ORDER_KEY)

    def start(
        self, raw_orders: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        first_row = F.min_by(F.struct(*ORDER_COLUMNS), POSITION_COLUMN).alias("first")
        deduplicated = (
            cast_order_columns(raw_orders)
            .groupBy(*ORDER_KEY)
            .agg(first_row)
            .select("first.*")
        )
        return start_stream(
            normalise_order_labels(deduplicated),
            partial(upsert_state, self.orders),
            self.folder,
            trigger_interval,
        )

    def read(self) -> DataFrame | None:
        """Return one row per order, or None before the first micro-batch."""
        return self.orders.read()


class StoreRevenueStream:
    """Maintains each store's monthly revenue, order count and average order value in ``folder``.

    When a duplicate with a lower position arrives, the row it replaces is retracted from its monthly totals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.orders = KeyedTable(spark, f"{folder}/orders", ORDER_KEY)
        self.months = KeyedTable(spark, f"{folder}/store_months", STORE_MONTH_KEY)

    def start(
        self, raw_orders: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        cleaned = normalise_order_labels(cast_order_columns(raw_orders))
        order_stream = cleaned.select(
            POSITION_COLUMN, "order_id", "order_date", "line_amount", "store_id"
        )
        return start_stream(order_stream, self.apply, self.folder, trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate and upsert a micro-batch of typed, normalised orders, then update the monthly totals."""
        store_first_rows(self.orders, batch_df, batch_id)
        upsert_totals(
            self.months,
            compute_monthly_measures(
                read_signed_changes(self.orders, batch_id), ["store_id"]
            ),
            batch_id,
        )

    def read(self) -> DataFrame | None:
        """Return one row per store and month with dated orders, or None before the first micro-batch."""
        totals = self.months.read()
        return None if totals is None else to_monthly_totals(totals, ["store_id"])


def compute_monthly_measures(
    changes: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return each changed order's additive monthly measures: row count, non-null ID and amount counts, and revenue."""
    return with_period(drop_incomplete(changes, group_columns)).select(
        *group_columns,
        "period",
        SIGN_COLUMN,
        F.lit(1).alias("rows"),
        F.col("order_id").isNotNull().cast("int").alias("ids"),
        F.col("line_amount").isNotNull().cast("int").alias("amounts"),
        *running_total_measures(F.col("line_amount")),
    )


def to_monthly_totals(totals: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Derive revenue, order count and average order value from stored sums of ``compute_monthly_measures``."""
    return totals.filter(F.col("rows") > 0).select(
        *group_columns,
        "period",
        running_total().alias("total_revenue"),
        F.col("ids").alias("num_orders"),
        F.try_divide(running_total(), F.col("amounts")).alias("avg_order_value"),
    )
