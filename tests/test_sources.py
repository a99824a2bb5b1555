"""Round-trip tests for readers and writers."""

import csv
import datetime
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_column, rows, run_reference_sql
from tillcast.operators.deliveries import parse_delivery
from tillcast.sources import exports
from tillcast.sources.schemas import (
    CUSTOMERS,
    DELIVERY_LINES,
    ORDERS,
    MissingColumnsError,
)


def test_read_export_raises_on_missing_required_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"row_no": [1], "order_id": ["A"]}), tmp_path / "raw_orders.parquet"
    )
    with pytest.raises(MissingColumnsError, match="line_amount, order_date"):
        exports.read_export(spark, str(tmp_path), ORDERS)


def test_read_export_casts_columns_to_schema_types(spark, tmp_path):
    source_data = {
        "row_no": pa.array([1], pa.int32()),
        "order_id": [77],
        "order_date": [datetime.datetime(2024, 3, 10, 2, 30, 0, 500)],
        "line_amount": ["n/a"],
        "items_id_list": [[1, None, 2]],
        "note": ["kept"],
    }
    pq.write_table(pa.table(source_data), tmp_path / "raw_orders.parquet")
    (order,) = rows(exports.read_export(spark, str(tmp_path), ORDERS))
    assert list(order.values()) == [
        1,
        "77",
        "2024-03-10 02:30:00",
        None,
        "[1,2]",
        "kept",
    ]


def test_read_csv_export_casts_columns_and_preserves_row_order(spark, tmp_path):
    # Synthetic customer data.
    header = [
        "",
        "customer_id",
        "age",
        "spend_in_6m",
        "remark",
        "purchases.total",
        "ratio",
        "member",
        "code",
    ]
    records = [
        ["0", "007", "41.0", "12.5", 'says "hi",\non two lines', "3", "1", "True", "1"],
        ["1", "NA", "old", "NaN", " padded ", "", "0.5", "false", "x"],
    ]
    with open(tmp_path / "customers.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *records])
    customers_df = exports.read_csv_export(
        spark, str(tmp_path / "customers.csv"), CUSTOMERS
    )
    assert [data_type for _, data_type in customers_df.dtypes[-4:]] == [
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert [list(row.values())[1:] for row in rows(customers_df.orderBy("row_no"))] == [
        ["007", 41, 12.5, 'says "hi",\non two lines', 3, 1.0, True, "1"],
        [None, None, None, " padded ", None, 0.5, False, "x"],
    ]


def test_row_order_is_preserved_across_files_and_input_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 1)
    for file_name, ages in (
        ("a.csv", range(10)),
        ("b.csv", range(10, 900)),
        ("c.csv", range(900, 1000)),
    ):
        (tmp_path / file_name).write_text("\n".join(["age", *map(str, ages)]))
    customers_df = exports.read_csv_export(spark, str(tmp_path), CUSTOMERS)
    assert collect_column(customers_df, "age") == list(range(1000))


def test_parsed_delivery_files_match_reference_sql(spark, small_dir, tmp_path):
    for line in (
        pq.read_table(f"{small_dir}/{DELIVERY_LINES.name}.parquet")
        .sort_by("row_no")
        .to_pylist()
    ):
        with open(tmp_path / line["file_name"], "a", encoding="utf-8") as file:
            print(line["line_text"] or "", file=file)
    parsed_df = parse_delivery(exports.read_delivery_files(spark, str(tmp_path))).drop(
        "row_no", "file_name", "line_text"
    )
    expected = [
        {name: row[name] for name in parsed_df.columns}
        for row in run_reference_sql(small_dir, "ingest_order_csv")
    ]
    assert_same_rows(parsed_df, expected)
