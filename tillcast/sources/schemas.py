"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BASKET_AMOUNTS = (
    "department_women_amount",
    "department_men_amount",
    "department_kids_amount",
    "season1_group_amount",
    "season2_group_amount",
    "size_group_s_amount",
    "size_group_m_amount",
    "size_group_l_amount",
    "size_group_kid_amount",
)
BASKET_COUNTS = (
    "num_items_distinct",
    "clothing_items",
    "other_items",
    "total_bags",
    "total_shipments",
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


@dataclass(frozen=True)
class ExportSpec:
    """The name, declared schema and required columns of an input table."""

    name: str
    schema: StructType
    required: tuple[str, ...]

    def validate(self, columns: Iterable[str]) -> None:
        """Raise ``MissingColumnsError`` if any required column is missing from ``columns``."""
        missing = sorted(set(self.required) - set(columns))
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )


def _schema(*runs: tuple[DataType, Iterable[str]]) -> StructType:
    return StructType(
        [StructField(name, dtype) for dtype, names in runs for name in names]
    )


ORDERS = ExportSpec(
    "raw_orders",
    _schema(
        (LongType(), ["row_no"]),
        (StringType(), ["order_id", "order_date", "customer_phone"]),
        (DoubleType(), ["line_amount"]),
        (
            StringType(),
            [
                "total_items_net",
                "channel",
                "store_id",
                "region",
                "is_online",
                "items_id_list",
            ],
        ),
        (
            StringType(),
            [
                "top_category",
                "top_region",
                "top_location",
                "top_department",
                "top_size_group",
                "gender",
            ],
        ),
        (BooleanType(), ["coupon_used", "is_return_order"]),
        (DoubleType(), BASKET_AMOUNTS),
        (LongType(), BASKET_COUNTS),
    ),
    required=("row_no", "order_id", "order_date", "line_amount"),
)

ORDER_ITEMS = ExportSpec(
    "raw_order_items",
    _schema(
        (LongType(), ["row_no"]),
        (
            StringType(),
            [
                "item_id",
                "order_id",
                "order_date",
                "customer_phone",
                "sku",
                "category",
                "subcategory",
            ],
        ),
        (StringType(), ["channel", "store_id", "region"]),
        (DoubleType(), ["line_amount"]),
    ),
    required=("row_no", "order_id"),
)

CUSTOMERS = ExportSpec(
    "raw_customers",
    _schema(
        (LongType(), ["row_no"]),
        (StringType(), ["customer_id", "customer_phone", "gender"]),
        (LongType(), ["age"]),
        (StringType(), ["first_purchase_date"]),
        (LongType(), ["orders_in_3m"]),
        (DoubleType(), ["spend_in_3m"]),
        (LongType(), ["orders_in_6m"]),
        (DoubleType(), ["spend_in_6m"]),
        (LongType(), ["num_returns"]),
        (DoubleType(), ["avg_discount"]),
        (LongType(), ["loyalty_points"]),
        (StringType(), ["remark"]),
    ),
    required=("row_no",),
)

RETAIL_EXPORTS = (ORDERS, ORDER_ITEMS, CUSTOMERS)

DELIVERY_LINES = ExportSpec(
    "order_csv_lines",
    _schema((LongType(), ["row_no"]), (StringType(), ["file_name", "line_text"])),
    required=("row_no", "file_name", "line_text"),
)

DRIVER_PLANS = ExportSpec(
    "driver_plans",
    _schema(
        (StringType(), ["store_id"]),
        (DateType(), ["plan_month"]),
        (DoubleType(), ["num_orders", "avg_order_value"]),
    ),
    required=("store_id", "plan_month", "num_orders", "avg_order_value"),
)

SCENARIOS = ExportSpec(
    "what_if_scenarios",
    _schema(
        (LongType(), ["scenario_id"]),
        (StringType(), ["scenario_name"]),
        (DoubleType(), ["orders_mult", "aov_mult"]),
    ),
    required=("scenario_id", "orders_mult", "aov_mult"),
)
