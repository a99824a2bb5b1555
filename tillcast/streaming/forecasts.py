"""Incrementally update monthly series, models and forecasts as deliveries of late-arriving orders are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import or_zero
from tillcast.operators.forecasting import DRIVER_MODEL, build_fitted_timeline
from tillcast.operators.lookup import KeySet
from tillcast.operators.series import (
    FORECAST,
    SERIES_KEY,
    explode_dimensions,
    in_window,
    with_period,
)
from tillcast.sources.upserts import KeyedTable
from tillcast.streaming.changes import upsert_totals, union_signed_changes
from tillcast.streaming.deliveries import INITIAL_VERSION, OrderLedger
from tillcast.streaming.orders import to_monthly_totals, compute_monthly_measures


class LedgerForecasts:
    """Maintains each series' monthly totals, driver regression and forecast alongside an order ledger."""

    def __init__(self, ledger: OrderLedger):
        self.orders = ledger.orders
        self.months = KeyedTable(
            ledger.spark, f"{ledger.folder}/series_months", [*SERIES_KEY, "period"]
        )
        self.models = KeyedTable(
            ledger.spark, f"{ledger.folder}/series_models", SERIES_KEY
        )

    def refresh(self) -> None:
        """Update monthly totals for each unprocessed batch of orders, and refit only the affected series."""
        for version in self.orders.versions():
            if self.models.has(version):
                continue
            upsert_totals(
                self.months,
                compute_monthly_measures(
                    explode_dimensions(
                        union_signed_changes(self.orders.changes(version))
                    ),
                    SERIES_KEY,
                ),
                version,
            )
            affected_series = self.months.read(
                before=version + 1,
                matching=KeySet(self.months.changes(version).select(*SERIES_KEY)),
            )
            monthly_totals = to_monthly_totals(affected_series, SERIES_KEY)
            forecast_periods = build_fitted_timeline(
                monthly_totals, SERIES_KEY, [DRIVER_MODEL]
            ).filter(in_window(FORECAST))
            prediction = F.struct(
                "period",
                DRIVER_MODEL.score(DRIVER_MODEL.naive_inputs()).alias("predicted"),
            )
            model = F.first(DRIVER_MODEL.name)
            forecast = F.sort_array(F.collect_list(prediction))
            self.models.upsert(
                forecast_periods.groupBy(*SERIES_KEY).agg(
                    model.alias("model"), forecast.alias("forecast")
                ),
                version,
            )

    def read_movement(self) -> DataFrame:
        """Compare forecasts before and after the latest delivery, with the count of dated orders it inserted per series."""
        latest_version = self.models.versions()[-1]
        join_keys = [*SERIES_KEY, "period"]
        previous, current = (
            self.models.read(before=before)
            .select(*SERIES_KEY, F.inline("forecast"), F.lit(True))
            .toDF(*join_keys, *aliases)
            for before, aliases in (
                (max(latest_version, INITIAL_VERSION + 1), ("previous", "was")),
                (latest_version + 1, ("predicted", "is")),
            )
        )
        delivered_orders = with_period(
            explode_dimensions(
                self.orders.changes(latest_version).filter(
                    F.lit(latest_version > INITIAL_VERSION)
                )
            )
        )
        row_state = (
            F.when(F.col("was").isNull(), "added")
            .when(F.col("is").isNull(), "dropped")
            .otherwise("kept")
        )
        comparison = previous.join(current, join_keys, "full").join(
            delivered_orders.groupBy(*SERIES_KEY).count(), list(SERIES_KEY), "left"
        )
        new_order_count = or_zero(F.col("count")).alias("new_orders")
        return comparison.select(
            *join_keys,
            row_state.alias("row_state"),
            new_order_count,
            "previous",
            "predicted",
        )
