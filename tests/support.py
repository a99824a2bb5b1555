"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.plans import sql
from tillcast.sources import schemas
from tillcast.sources.schemas import ExportSpec

EXPORTS = [value for value in vars(schemas).values() if isinstance(value, ExportSpec)]


class Stopped(Exception):
    """Raised to simulate a crash."""


def create_df(
    spark: SparkSession, schema: str | StructType, records: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(struct.names, record))
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, column: str, order_by: str = "row_no") -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[column] for row in sorted(rows(df), key=lambda row: row[order_by])]


def month(offset: int, first_year: int = 2020) -> datetime.date:
    """Return the first day of the month ``offset`` months after January of ``first_year``."""
    return datetime.date(first_year + offset // 12, offset % 12 + 1, 1)


def write_export(
    data_dir: Path, export: ExportSpec, records: Sequence[Mapping], part: int = 0
) -> None:
    """Write one Parquet part file to an export in ``data_dir``. Missing fields are written as null."""
    path = data_dir / f"{export.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(export.schema)),
        path / f"part-{part:03d}.parquet",
    )


def run_duckdb_query(
    data_dir: str | Path, statement: str, extra_tables: Sequence[str] = ()
) -> list[dict]:
    """Run a DuckDB query over the exports and ``extra_tables`` in ``data_dir`` and return its rows as dicts."""
    with duckdb.connect() as connection:
        for name in (*[export.name for export in EXPORTS], *extra_tables):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        result = connection.execute(statement)
        columns = [description[0] for description in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def run_reference_sql(data_dir: str | Path, query_name: str) -> list[dict]:
    """Run one of the library's reference SQL queries in DuckDB and return its rows as dicts."""
    return run_duckdb_query(data_dir, sql.build_statement(query_name))


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    *,
    relative: float = 1e-9,
    absolute: float = 1e-6,
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not expected:
        return
    assert set(actual[0]) == set(expected[0])
    float_cols = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float)
    }
    exact_cols = sorted(set(expected[0]) - float_cols)

    def sort_key(row: dict) -> tuple:
        return [repr(row[name]) for name in exact_cols], [
            round(row[name] or 0, 4) for name in sorted(float_cols)
        ]

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name, value in expected_row.items():
            if name in float_cols and None not in (value, row[name]):
                assert math.isclose(
                    row[name], value, rel_tol=relative, abs_tol=absolute
                ), (name, row, expected_row)
            else:
                assert row[name] == value, (name, row, expected_row)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
