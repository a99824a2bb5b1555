"""Ingest CSV deliveries of orders and maintain the orders table, monthly totals and per-file ingestion metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import money_sum, or_zero, running_total
from tillcast.operators.cleaning import ORDER_KEY, normalise_order_labels
from tillcast.operators.dedup import POSITION_COLUMN, keep_first
from tillcast.operators.deliveries import ORDER_FIELDS, parse_delivery
from tillcast.operators.lookup import KeySet
from tillcast.operators.ranking import with_running_sum
from tillcast.session import run_concurrently
from tillcast.sources.files import safe_overwrite_writer
from tillcast.sources.upserts import VERSION_COLUMN, KeyedTable
from tillcast.streaming.changes import upsert_totals, union_signed_changes
from tillcast.streaming.orders import (
    ORDER_COLUMNS,
    STORE_MONTH_KEY,
    compute_monthly_measures,
)

INITIAL_VERSION = 0

# Files are keyed by name and content hash, so a file redelivered with different content is ingested again.
FILE_KEY = ("file_name", "content")
FILE_METRICS = (
    "record_rows",
    "rejected_rows",
    "known_rows",
    "inserted_rows",
    "repeated_rows",
    "inserted_revenue",
)


def ingest_delivery(lines: DataFrame, folder: str) -> DataFrame:
    """Write parsed rows to ``records``, and the file name, position and text of rejected rows to ``quarantine``.

    Returns the records read back from storage.
    """
    parsed = parse_delivery(lines).withColumn(
        "line_text", F.when(F.col("rejected"), F.col("line_text"))
    )
    records = _write_and_reload(parsed, f"{folder}/records")
    _write_and_reload(
        records.filter("rejected").select(POSITION_COLUMN, "file_name", "line_text"),
        f"{folder}/quarantine",
    )
    return records.select(POSITION_COLUMN, "file_name", "rejected", *ORDER_FIELDS)


class OrderLedger:
    """Maintains cleaned orders, monthly totals and per-file metrics in ``folder`` as deliveries arrive.

    The orders table is append-only. Every step is idempotent, so it can be retried after an interruption.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.orders = KeyedTable(spark, f"{folder}/orders", ORDER_KEY)
        self.months = KeyedTable(spark, f"{folder}/store_months", STORE_MONTH_KEY)
        self.files = KeyedTable(spark, f"{folder}/files", FILE_KEY)

    def open(self, cleaned_orders: DataFrame) -> None:
        """Write the initial snapshot of orders, before any deliveries."""
        null_file_name = F.lit(None).cast("string").alias("file_name")
        self.orders.upsert(
            cleaned_orders.select(*ORDER_COLUMNS, null_file_name), INITIAL_VERSION
        )

    def merge(
        self,
        lines: DataFrame,
        delivery: int | None = None,
        *,
        file_by_file: bool = False,
    ) -> None:
        """Ingest unprocessed files, deduplicate their orders and insert those not already stored.

        Deduplication keeps the first row by position, or by file name and then position if ``file_by_file`` is set.
        Delivery numbers start at 1 and default to the next available. Reusing one for new files raises ValueError.
        """
        if not self.orders.has(INITIAL_VERSION) or (
            delivery is not None and delivery <= INITIAL_VERSION
        ):
            raise ValueError("Open the ledger first, and number deliveries from 1.")
        latest_version = self.orders.versions()[-1]
        delivery = delivery or latest_version + 1
        incoming_files = lines.groupBy("file_name").agg(
            F.sum(F.xxhash64("line_text").cast("decimal(28, 0)")).alias("content")
        )
        if latest_version > INITIAL_VERSION:
            self.refresh_files()
            incoming_files = KeySet(self.files.history().select(*FILE_KEY)).others(
                incoming_files
            )
            new_file_names = KeySet(incoming_files.select("file_name"))
            if not new_file_names.row_count:
                return
            if delivery <= latest_version:
                raise ValueError(
                    f"New files need a delivery number above {latest_version}, not {delivery}."
                )
            lines = new_file_names.members(lines)

        def stage_new_orders() -> DataFrame:
            accepted = ingest_delivery(lines, self._staged(delivery)).filter(
                ~F.col("rejected")
            )
            existing_keys = KeySet(
                self.orders.history(
                    matching=KeySet(accepted.select(*ORDER_KEY))
                ).select(*ORDER_KEY)
            )
            sort_key = (
                F.struct("file_name", POSITION_COLUMN)
                if file_by_file
                else F.col(POSITION_COLUMN)
            )
            return keep_first(
                existing_keys.others(normalise_order_labels(accepted)).withColumn(
                    "_turn", sort_key
                ),
                ORDER_KEY,
                "_turn",
            )

        new_orders, _ = run_concurrently(
            self.spark,
            [
                stage_new_orders,
                partial(
                    _write_and_reload, incoming_files, f"{self._staged(delivery)}/files"
                ),
            ],
        )
        self.orders.upsert(new_orders.select(*ORDER_COLUMNS, "file_name"), delivery)

    def refresh_months(self) -> None:
        """Add each unprocessed batch of orders to the affected monthly store totals."""
        for version in self.orders.versions():
            if not self.months.has(version):
                measures = compute_monthly_measures(
                    union_signed_changes(self.orders.changes(version)), ["store_id"]
                )
                upsert_totals(
                    self.months,
                    measures.withColumn(
                        "delivered", F.lit(int(version > INITIAL_VERSION))
                    ),
                    version,
                )

    def refresh_files(self) -> None:
        """Compute and store per-file metrics for each delivery that does not have them yet."""
        for delivery in self.orders.versions():
            if delivery > INITIAL_VERSION and not self.files.has(delivery):
                self.files.upsert(self._account(delivery), delivery)

    def read_orders(self) -> DataFrame:
        """Return one row per order, with ``origin`` set to ``stored`` (initial load) or ``delivered``."""
        origin = F.when(F.col(VERSION_COLUMN) == INITIAL_VERSION, "stored").otherwise(
            "delivered"
        )
        return self.orders.history().select(origin.alias("origin"), *ORDER_COLUMNS)

    def read_months(self) -> DataFrame:
        """Return monthly totals; ``row_state`` shows whether all, some or none of a row's orders came from deliveries."""
        delivered_count = F.col("delivered")
        row_state = (
            F.when(delivered_count == 0, "unchanged")
            .when(delivered_count == F.col("rows"), "inserted")
            .otherwise("updated")
        )
        return self.months.read().select(
            *STORE_MONTH_KEY,
            F.col("ids").alias("order_count"),
            running_total().alias("revenue"),
            row_state.alias("row_state"),
        )

    def read_files(self) -> DataFrame:
        """Return per-file ingestion metrics and ``stored_orders``, the table's row count after loading that file.

        For a file redelivered with different content, metrics are summed and the row count is as of its latest load.
        """
        file_metrics = with_running_sum(
            self.files.history(),
            [VERSION_COLUMN, "file_name"],
            "inserted_rows",
            "so_far",
        )
        stored_count = (
            F.col("so_far")
            + self.orders.history()
            .filter(F.col(VERSION_COLUMN) == INITIAL_VERSION)
            .count()
        )
        totals = [
            *map(F.sum, FILE_METRICS[:-1]),
            money_sum("inserted_revenue"),
            F.max(stored_count),
        ]
        return (
            file_metrics.groupBy("file_name")
            .agg(*totals)
            .toDF("file_name", *FILE_METRICS, "stored_orders")
        )

    def _account(self, delivery: int) -> DataFrame:
        """Compute a delivery's per-file metrics. Accepted rows count as ``known_rows`` unless the file inserted their order."""
        records, files = (
            self.spark.read.parquet(f"{self._staged(delivery)}/{name}")
            for name in ("records", "files")
        )
        rejected = F.col("rejected")
        inserted = F.col("inserted")
        new_orders = self.orders.changes(delivery).selectExpr(
            "file_name", "order_id", "line_amount", "1 AS inserted"
        )
        per_order = (
            records.select("file_name", "order_id", rejected)
            .unionByName(new_orders, allowMissingColumns=True)
            .groupBy("file_name", "order_id")
            .agg(
                F.count_if(rejected).alias("rejected"),
                F.count_if(~rejected).alias("accepted"),
                F.count(inserted).alias("inserted"),
                F.max("line_amount").alias("line_amount"),
            )
        )
        accepted = F.col("accepted")
        row_counts = [
            accepted + rejected,
            rejected,
            accepted * (1 - inserted),
            inserted,
            (accepted - 1) * inserted,
        ]
        per_file = per_order.groupBy("file_name").agg(
            *map(F.sum, row_counts), money_sum("line_amount")
        )
        file_metrics = files.join(
            per_file.toDF("file_name", *FILE_METRICS), "file_name", "left"
        )
        return file_metrics.select(
            *FILE_KEY, *[or_zero(F.col(name)).alias(name) for name in FILE_METRICS]
        )

    def _staged(self, delivery: int) -> str:
        return f"{self.folder}/deliveries/{delivery}"


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    safe_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
