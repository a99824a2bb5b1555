"""Parse order deliveries: CSV files that each have their own header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.csv_fields import (
    count_fields,
    has_open_quote,
    null_words_as_null,
    split_fields,
    unquote,
)
from tillcast.functions.dates import parse_timestamp
from tillcast.functions.numbers import parse_amount, parse_count
from tillcast.operators.cleaning import QUANTITY_COLUMNS
from tillcast.operators.dedup import POSITION_COLUMN
from tillcast.operators.lookup import Lookup

ORDER_FIELDS = (
    "order_id",
    "order_date",
    "customer_phone",
    "line_amount",
    "total_items_net",
    "channel",
    "store_id",
    "region",
    "items_id_list",
)
HEADER_ALIASES = {field: (field,) for field in ORDER_FIELDS} | {
    "total_items_net": QUANTITY_COLUMNS
}
PARSERS = {
    "order_date": parse_timestamp,
    "line_amount": parse_amount,
    "total_items_net": parse_count,
}


def parse_delivery(lines: DataFrame) -> DataFrame:
    """Parse ``(row_no, file_name, line_text)`` rows into ``ORDER_FIELDS`` using each file's header.

    Empty lines and headers are skipped. A line with an unclosed quote or more fields than its header is flagged
    as ``rejected`` and its order fields are null. Missing trailing fields and unparseable values become null.
    Headers are resolved once per file and joined to the lines, so a large file can be parsed in parallel.
    """
    text = F.col("line_text")
    lines = lines.filter(text != "")
    records = (
        Lookup(_parse_file_headers(lines), ["file_name"])
        .attach(lines)
        .filter(F.col(POSITION_COLUMN) > F.col("header_row"))
        .withColumn(
            "fields",
            F.transform(F.transform(split_fields(text), unquote), null_words_as_null),
        )
        .withColumn(
            "rejected",
            has_open_quote(text) | (count_fields(text) > F.col("header_width")),
        )
    )
    extracted_df = records.withColumns(
        {
            field: F.when(~F.col("rejected"), F.try_element_at("fields", f"{field}_at"))
            for field in ORDER_FIELDS
        }
    )
    typed_df = extracted_df.withColumns(
        {field: parse(F.col(field)) for field, parse in PARSERS.items()}
    )
    return typed_df.select(
        POSITION_COLUMN, "file_name", "rejected", *ORDER_FIELDS, "line_text"
    )


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header position and column count, and each order field's 1-based index as ``<field>_at``."""
    headers = lines.groupBy("file_name").agg(
        F.min(POSITION_COLUMN).alias("header_row"),
        F.min_by("line_text", POSITION_COLUMN).alias("header"),
    )
    parsed_headers = headers.withColumn(
        "names", F.transform(split_fields(F.col("header")), unquote)
    )
    field_indices = [
        F.coalesce(*[F.nullifzero(F.array_position("names", name)) for name in aliases])
        .cast("int")
        .alias(f"{field}_at")
        for field, aliases in HEADER_ALIASES.items()
    ]
    return parsed_headers.select(
        "file_name", "header_row", F.size("names").alias("header_width"), *field_indices
    )
