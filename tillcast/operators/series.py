"""Monthly time series in long format: one table for all series, keyed by the ``by`` columns and ``period``.

Orders are aggregated by month before any per-series operation. Each series then has at most one row per
calendar month regardless of order volume, which keeps window partitions and collected arrays small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.functions.dates import MONTHS_PER_YEAR, cyclic_month_features, month_start
from tillcast.functions.numbers import money_sum, or_zero, snap_to_zero
from tillcast.operators.columns import drop_incomplete

SERIES_KEY = ("dimension", "series")
TOTAL, ALL = "total", "ALL"
DIMENSION_COLUMNS = {"channel": "channel", "region": "region", "store": "store_id"}
DIMENSIONS = (TOTAL, *DIMENSION_COLUMNS)

TRAINING = "Training"
VALIDATION = "Validation"
FORECAST = "Forecast"
SEASON_LENGTH = MONTHS_PER_YEAR


@dataclass(frozen=True)
class Horizons:
    """The number of trailing months to hold out for validation and of future months to forecast."""

    validation: int = 6
    future: int = 6


def explode_dimensions(
    orders_df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Emit each row once per series it belongs to, so that a single aggregation covers every dimension.

    The series are the company total (``total``, ``ALL``) and the row's non-null channel, region and store.
    """
    labels = {
        f"_{name}": F.lit(ALL) if name == TOTAL else F.col(DIMENSION_COLUMNS[name])
        for name in dimensions
    }
    values = [F.col(f"_{name}").alias(name) for name in dimensions]
    return drop_incomplete(
        orders_df.withColumns(labels).unpivot(orders_df.columns, values, *SERIES_KEY),
        ["series"],
    )


def with_period(df: DataFrame) -> DataFrame:
    """Drop rows without an ``order_date`` and add the first day of its month as ``period``."""
    return drop_incomplete(df, ["order_date"]).withColumn(
        "period", month_start(F.col("order_date"))
    )


def monthly_totals(
    orders_df: DataFrame, by: Sequence[str] = (), features: Sequence[str] = ()
) -> DataFrame:
    """Aggregate revenue, order count, average order value and feature means (nulls as 0) per observed month."""
    revenue = money_sum("line_amount")
    return (
        with_period(drop_incomplete(orders_df, by))
        .groupBy(*by, "period")
        .agg(
            revenue.alias("total_revenue"),
            F.count("order_id").alias("num_orders"),
            F.try_divide(revenue, F.count("line_amount")).alias("avg_order_value"),
            *[
                snap_to_zero(F.avg(or_zero(F.col(name).cast("double")))).alias(name)
                for name in features
            ],
        )
    )


def monthly_line_totals(items_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``monthly_totals`` from order lines, counting an order once in each group where it has a line."""
    order_totals_df = (
        with_period(drop_incomplete(items_df, by))
        .groupBy(*by, "period", "order_id")
        .agg(money_sum("line_amount").alias("line_amount"))
    )
    revenue = money_sum("line_amount")
    order_count = F.count("order_id")
    return order_totals_df.groupBy(*by, "period").agg(
        revenue.alias("total_revenue"),
        order_count.alias("num_orders"),
        (revenue / F.greatest(order_count, F.lit(1))).alias("avg_order_value"),
    )


def time_ordered_window(by: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and ordered by ``period``."""
    return Window.partitionBy(*by).orderBy("period")


def full_series_window(by: Sequence[str]) -> WindowSpec:
    """Return an unbounded window over a series that shares its sort with ``time_ordered_window``."""
    return time_ordered_window(by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def in_window(name: str) -> Column:
    """Return whether a timeline row belongs to the named window."""
    return F.col("window_name") == name


def build_timeline(
    monthly_df: DataFrame, by: Sequence[str] = (), horizons: Horizons = Horizons()
) -> DataFrame:
    """Build each series' modelling timeline: observed months followed by future months with null measures.

    ``t`` is a 0-based row index, not a calendar offset. ``window_name`` is Training, Validation or Forecast, and
    ``step`` is the 1-based position within the last two. ``n_months`` and ``train_rows`` are per-series counts.
    """
    t = F.col("t")
    n_months = F.col("n_months")
    train_rows = F.col("train_rows")
    timeline_df = monthly_df.withColumns(
        {
            "t": F.row_number().over(time_ordered_window(by)) - 1,
            "n_months": F.count("*").over(full_series_window(by)).cast("int"),
        }
    )
    if horizons.future:
        offset = F.col("_ahead")
        measures = {
            name: F.when(offset == 0, F.col(name))
            for name in monthly_df.columns
            if name not in (*by, "period")
        }
        max_offset = F.when(t == n_months - 1, horizons.future).otherwise(0)
        timeline_df = (
            timeline_df.withColumn(
                "_ahead", F.explode(F.sequence(F.lit(0), max_offset))
            )
            .withColumns(
                {"period": F.add_months("period", offset), "t": t + offset, **measures}
            )
            .drop("_ahead")
        )
    return timeline_df.withColumn(
        "train_rows", F.greatest(n_months - horizons.validation, F.lit(0))
    ).withColumns(
        {
            "window_name": F.when(t >= n_months, FORECAST)
            .when(t >= train_rows, VALIDATION)
            .otherwise(TRAINING),
            "step": F.when(t >= n_months, t - n_months + 1).when(
                t >= train_rows, t - train_rows + 1
            ),
            **cyclic_month_features(F.col("period")),
        }
    )


def with_seasonal_naive(
    timeline_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    horizons: Horizons = Horizons(),
) -> DataFrame:
    """Add a ``naive`` struct that forecasts ``columns`` by repeating the last season before the row's window.

    With less than one season of history, the last known month is carried forward instead.
    """
    values, step = F.struct(*columns), F.col("step")

    def get_last_row_before(origin_col: str) -> Column:
        return F.first(
            F.when(F.col("t") == F.col(origin_col) - 1, values), ignorenulls=True
        ).over(full_series_window(by))

    last_known = F.when(in_window(FORECAST), get_last_row_before("n_months")).otherwise(
        get_last_row_before("train_rows")
    )
    naive = F.when(F.col("t") - step + 1 < SEASON_LENGTH, last_known)
    for lag in range(
        SEASON_LENGTH,
        max(horizons.validation, horizons.future) + SEASON_LENGTH,
        SEASON_LENGTH,
    ):
        naive = naive.when(
            step <= lag, F.lag(values, lag).over(time_ordered_window(by))
        )
    return timeline_df.withColumn("naive", naive)


def collect_in_time_order(value_col: str, condition: Column | None = None) -> Column:
    """Return an aggregate that collects a series' values into an array ordered by ``period``."""
    entry = F.struct("period", value_col)
    return F.sort_array(
        F.collect_list(entry if condition is None else F.when(condition, entry))
    )[value_col]


def with_series_aggregates(
    monthly_df: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, Column],
    keep: Column | None = None,
) -> DataFrame:
    """Add per-series aggregates, such as a fitted model, to each row, optionally filtering the output by ``keep``.

    Rows are collected into an array during the aggregation and exploded afterwards. Unlike joining back,
    this reads the input once and needs no shuffle beyond the one that already partitioned it by series.
    """
    row = F.struct(*[name for name in monthly_df.columns if name not in by])
    aggregated_df = monthly_df.groupBy(*by).agg(
        F.collect_list(row if keep is None else F.when(keep, row)).alias("_rows"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return aggregated_df.select(*by, F.inline("_rows"), *aggregates)
