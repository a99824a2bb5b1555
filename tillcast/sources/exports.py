"""Batch and streaming readers for the raw Parquet and CSV exports."""

from __future__ import annotations

import re
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillcast.functions.numbers import parse_count
from tillcast.functions.text import is_one_of
from tillcast.operators.dedup import POSITION_COLUMN
from tillcast.operators.lookup import Lookup
from tillcast.operators.ranking import (
    MAX_ROWS_PER_TASK,
    number_rows,
    row_index_in_partition,
)
from tillcast.session import checkpoint_as_table, run_concurrently
from tillcast.sources.csv_records import read_csv_text
from tillcast.sources.files import escape_glob
from tillcast.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    RETAIL_EXPORTS,
    ExportSpec,
)

# CSV file names of the three exports.
CSV_NAMES = {
    ORDERS.name: "order_spec.csv",
    ORDER_ITEMS.name: "item_spec.csv",
    CUSTOMERS.name: "customer_spec.csv",
}

# Unnamed columns are row indexes written by other tools and must not be treated as features.
_INDEX_COLUMN_PATTERN = re.compile(r"_c\d+|Unnamed: \d+")

# CSV string parsers by target type, narrowest first. Each returns null for values it cannot parse.
_CSV_PARSERS = {
    "boolean": lambda column: F.when(
        is_one_of(column, ["true", "false"]), column.try_cast("boolean")
    ),
    "bigint": parse_count,
    "double": lambda column: column.try_cast("double"),
}


class RetailTables(NamedTuple):
    """The three tables of a retail dataset, raw or cleaned."""

    orders: DataFrame
    items: DataFrame
    customers: DataFrame


def export_path(folder: str, spec: ExportSpec, file_format: str = "parquet") -> str:
    """Return the path of an export under ``folder``. It may be a single file or a folder of files."""
    return (
        f"{folder}/{CSV_NAMES[spec.name]}"
        if file_format == "csv"
        else f"{folder}/{spec.name}.parquet"
    )


def read_export(spark: SparkSession, folder: str, spec: ExportSpec) -> DataFrame:
    """Read a Parquet export from its default path under ``folder``."""
    return read_with_schema(spark, export_path(folder, spec), spec)


def read_with_schema(spark: SparkSession, path: str, spec: ExportSpec) -> DataFrame:
    """Read a Parquet table and cast its columns to the export's declared types.

    Missing required columns raise an error, missing optional columns are not added, and undeclared columns are kept.
    """
    df = _sanitize_column_names(spark.read.parquet(path))
    spec.validate(df.columns)
    actual_types = {field.name: field.dataType for field in df.schema}
    to_cast = [
        field
        for field in spec.schema
        if actual_types.get(field.name, field.dataType) != field.dataType
    ]
    return (
        df.withColumns(
            {field.name: _cast_to_declared_type(df, field) for field in to_cast}
        )
        if to_cast
        else df
    )


def stream_export(
    spark: SparkSession,
    folder: str,
    spec: ExportSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet export as a stream that picks up new files."""
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a plain path to a single file, but accepts a glob matching a file or a folder.
    return reader.parquet(f"{escape_glob(folder)}/{{{spec.name}.parquet}}")


def read_raw_tables(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> RetailTables:
    """Read the raw orders, order lines and customers from ``folder``."""

    def read_table(spec: ExportSpec) -> DataFrame:
        if file_format == "csv":
            return read_csv_export(spark, export_path(folder, spec, file_format), spec)
        return read_export(spark, folder, spec)

    return RetailTables(
        *run_concurrently(spark, [partial(read_table, spec) for spec in RETAIL_EXPORTS])
    )


def read_csv_export(spark: SparkSession, path: str, spec: ExportSpec) -> DataFrame:
    """Read CSV files with a common header into the export's declared types. Large files are split across tasks.

    Null markers become null, undeclared columns get the narrowest type that fits all their values, and
    a zero-based ``row_no`` is added unless the files already have one. Malformed records raise an error.
    """
    columns = _sanitize_column_names(
        spark.read.csv(path, header=True, escape='"')
    ).columns
    spec.validate([*columns, POSITION_COLUMN])
    column_indexes = {
        name: index
        for index, name in enumerate(columns)
        if not _INDEX_COLUMN_PATTERN.fullmatch(name)
    }
    fields = [
        F.col("fields")[index].alias(name) for name, index in column_indexes.items()
    ]
    raw_df = read_csv_text(spark, path).select(
        fields if POSITION_COLUMN in columns else [POSITION_COLUMN, *fields]
    )

    declared_types = {
        field.name: field.dataType.simpleString() for field in spec.schema
    }
    column_types = _infer_types(raw_df.drop(*declared_types)) | declared_types
    parsers = _CSV_PARSERS | {"boolean": lambda column: column.try_cast("boolean")}
    to_parse = [
        name
        for name, dtype in raw_df.dtypes
        if dtype == "string" and column_types[name] in parsers
    ]
    return raw_df.withColumns(
        {name: parsers[column_types[name]](F.col(name)) for name in to_parse}
    )


def read_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivery files at ``path`` as one ``(row_no, file_name, line_text)`` row per line."""
    lines = _with_row_positions(spark.read.text(path))
    return lines.select(
        POSITION_COLUMN,
        F.col("_file").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def _sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace dots and backticks in column names with underscores, since Spark would parse them as syntax."""
    sanitized = [re.sub(r"[.`]", "_", name) for name in df.columns]
    return (
        df
        if sanitized == df.columns
        else df.withColumnsRenamed(dict(zip(df.columns, sanitized)))
    )


def _cast_to_declared_type(df: DataFrame, field: StructField) -> Column:
    """Cast a column to its declared type. Arrays are serialized as JSON, without null elements."""
    column = F.col(field.name)
    if df.schema[field.name].dataType.typeName() == "array":
        return F.to_json(F.array_compact(column))
    if df.schema[field.name].dataType.typeName().startswith("timestamp"):
        column = F.substring_index(column.cast("string"), ".", 1)
    return column.try_cast(field.dataType)


def _with_row_positions(df: DataFrame) -> DataFrame:
    """Add ``_file`` and an increasing, non-consecutive ``row_no`` to a file scan, ordered by file name and line.

    Each task reads its file split in order, so only the splits are numbered and the rows need no sort.
    The indexed rows are checkpointed first to keep the row numbers stable across reads.
    """
    indexed_df = checkpoint_as_table(
        df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            row_index_in_partition().alias("_line"),
        )
    )
    keys = ["_file", "_start"]
    splits = Lookup(
        number_rows(
            indexed_df.select(*keys).distinct(),
            keys,
            "_part",
            start=0,
            as_type="bigint",
        ),
        keys,
    )
    position = F.col("_part") * MAX_ROWS_PER_TASK + F.col("_line")
    return splits.attach(indexed_df, spread_by=["_line"]).select(
        position.alias(POSITION_COLUMN), *df.columns, "_file"
    )


def _infer_types(df: DataFrame) -> dict[str, str]:
    """Map each column to the first ``_CSV_PARSERS`` type that fits all its values, or string if none or all null."""
    if not df.columns:
        return {}
    type_exprs = []
    for name in df.columns:
        value_count = F.nullifzero(F.count(name))
        matches = [
            F.when(F.count(parse(F.col(name))) == value_count, dtype)
            for dtype, parse in _CSV_PARSERS.items()
        ]
        type_exprs.append(F.coalesce(*matches, F.lit("string")).alias(name))
    return df.agg(*type_exprs).first().asDict()
