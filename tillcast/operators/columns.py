"""Generic row-level cleaning transforms. Each skips columns that are missing from its input."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tillcast.functions.dates import from_epoch_millis, parse_timestamp
from tillcast.functions.numbers import finite, parse_count

UNKNOWN = "Unknown"
COUNT_COLUMNS = ("total_items_net", "num_items", "num_products", "quantity")


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the given order."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in ``df``."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def transform_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to each of ``columns`` that exists in ``df``."""
    transformed = {
        name: transform(F.col(name)) for name in existing_columns(df, columns)
    }
    return df.withColumns(transformed) if transformed else df


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null. Spark would otherwise sort NaN and +inf above every finite number."""
    return transform_columns(
        df, [name for name, dtype in df.dtypes if dtype in ("double", "float")], finite
    )


def coerce_timestamp(
    df: DataFrame, column: str = "order_date", formats: Sequence[str] = ()
) -> DataFrame:
    """Convert date strings, epoch milliseconds or dates to ``timestamp_ntz``. Unparseable values become null."""
    if dict(df.dtypes).get(column) in (None, "timestamp_ntz"):
        return df
    dtype = df.schema[column].dataType
    value = F.col(column)
    if isinstance(dtype, StringType):
        return df.withColumn(column, parse_timestamp(value, formats))
    if isinstance(dtype, NumericType):
        in_range = F.abs(value.cast("double")) < 1e13
        return df.withColumn(
            column, from_epoch_millis(F.when(in_range, value.cast("bigint")))
        )
    return df.withColumn(column, value.cast("timestamp_ntz"))


def coerce_counts(df: DataFrame, columns: Iterable[str] = COUNT_COLUMNS) -> DataFrame:
    """Convert count columns to integers. Fractional and invalid values become null."""
    columns = set(columns)
    numeric = set(numeric_columns(df))
    df = transform_columns(
        df, columns - numeric, lambda text: parse_count(text.cast("string"))
    )
    return transform_columns(
        df,
        columns & numeric,
        lambda number: F.when(number % 1 == 0, number.try_cast("bigint")),
    )


def fill_unknown(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ``columns`` to string and fill nulls with ``Unknown``."""
    return transform_columns(
        df, columns, lambda label: F.coalesce(label.cast("string"), F.lit(UNKNOWN))
    )


def conform_columns(
    df: DataFrame, candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Populate each target column from its first existing candidate. Add any still missing as null string columns."""
    for target, sources in candidates.items():
        available = existing_columns(df, sources)
        if available and available[0] != target:
            df = df.withColumn(target, F.col(available[0]))
    return ensure_columns(df, candidates)


def ensure_columns(
    df: DataFrame, columns: Iterable[str], dtype: str = "string"
) -> DataFrame:
    """Add any missing ``columns`` as nulls of type ``dtype``."""
    missing = {
        name: F.lit(None).cast(dtype) for name in columns if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    is_complete = F.lit(True)
    for name in columns:
        is_complete &= F.col(name).isNotNull()
    return df.filter(is_complete)
