"""Tests for multi-series forecasting, with a NumPy reference implementation that fits each series separately."""

from collections import defaultdict
from statistics import mean

import numpy as np
import pytest

from tests.support import (
    collect_column,
    run_duckdb_query,
    create_df,
    month,
    rows,
    run_reference_sql,
)
from tillcast.operators import forecasting
from tillcast.operators.forecasting import DEFAULT_FEATURES, DRIVERS
from tillcast.operators.regression import Regression
from tillcast.operators.series import Horizons
from tillcast.plans import forecasts

CALENDAR_FEATURES = ("month_sin", "month_cos", "t")


class ReferenceModel:
    """Reference regression for a single series. ``held_out`` and ``future`` hold the validation and forecast rows."""

    def __init__(
        self, history, inputs=DRIVERS, calendar=CALENDAR_FEATURES, min_rows=12
    ):
        origin = history[-1]["period"]
        future_rows = [
            {"period": month(origin.month + step, origin.year), "total_revenue": None}
            for step in range(6)
        ]
        self.line = [
            row | self.calendar_terms(row["period"], t)
            for t, row in enumerate([*history, *future_rows])
        ]
        self.training, self.held_out, self.future = (
            self.line[:-12],
            self.line[-12:-6],
            self.line[-6:],
        )
        self.inputs, self.calendar, self.fitted = (
            inputs,
            calendar,
            len(self.training) >= min_rows,
        )
        if self.fitted:
            x = np.array(
                [
                    [row[term] or 0 for term in (*inputs, *calendar)]
                    for row in self.training
                ],
                float,
            )
            y = np.array([row["total_revenue"] for row in self.training])
            self.slopes = np.linalg.lstsq(
                x - x.mean(axis=0), y - y.mean(), rcond=1e-12
            )[0]
            self.intercept = y.mean() - x.mean(axis=0) @ self.slopes

    @staticmethod
    def calendar_terms(period, t):
        angle = 2 * np.pi * period.month / 12
        return {
            "t": t,
            "month_sin": round(np.sin(angle), 12),
            "month_cos": round(np.cos(angle), 12),
        }

    def score(self, row, input_values):
        features = [*input_values, *[row[term] for term in self.calendar]]
        return (
            float(self.intercept + self.slopes @ features)
            if self.fitted and None not in input_values
            else None
        )

    def predict(self, row, lag=12, factors=None):
        lagged_row = self.line[max(row["t"] - lag, 0)]
        factors = factors or [1] * len(self.inputs)
        return self.score(
            row,
            [
                (lagged_row.get(name) or 0) * factor
                for name, factor in zip(self.inputs, factors)
            ],
        )

    def errors(self, lag=12):
        abs_errors = [
            abs(row["total_revenue"] - self.predict(row, lag)) for row in self.held_out
        ]
        abs_errors = [error if error >= 1e-6 else 0.0 for error in abs_errors]
        rel_errors = [
            error / max(abs(row["total_revenue"]), 2**-52)
            for error, row in zip(abs_errors, self.held_out)
        ]
        return {"mae": mean(abs_errors), "mape": mean(rel_errors)}


@pytest.fixture(scope="module")
def histories(data_dir):
    by_series = defaultdict(dict)
    for row in run_reference_sql(data_dir, "monthly_frame") + run_reference_sql(
        data_dir, "monthly_feature_means"
    ):
        by_series[row["dimension"], row["series"]].setdefault(row["period"], {}).update(
            row
        )
    return [
        (
            {"dimension": dimension, "series": name},
            [by_period[period] for period in sorted(by_period)],
        )
        for (dimension, name), by_period in by_series.items()
    ]


@pytest.fixture(scope="module")
def driver_models(histories):
    return [(key, ReferenceModel(history)) for key, history in histories]


@pytest.fixture(scope="module")
def feature_models(histories):
    return [
        (key, ReferenceModel(history, DEFAULT_FEATURES, (), 24))
        for key, history in histories
    ]


@pytest.fixture(scope="module")
def scenarios(data_dir):
    return run_duckdb_query(
        data_dir, "SELECT scenario_id, orders_mult, aov_mult FROM what_if_scenarios"
    )


def reference_backtest(models, **lags):
    return [
        key
        | {"period": row["period"], "actual": row["total_revenue"]}
        | {name: model.predict(row, lag) for name, lag in lags.items()}
        for key, model in models
        for row in model.held_out
    ]


def reference_forecast(models):
    return [
        key
        | {"period": row["period"], "step": step, "predicted": model.predict(row)}
        | {"predicted_uplift": model.predict(row, factors=[1.1] * len(model.inputs))}
        for key, model in models
        for step, row in enumerate(model.future, start=1)
    ]


def get_month_range(records):
    return {"start_month": records[0]["period"], "end_month": records[-1]["period"]}


def create_sequential_series(spark, length):
    return create_df(
        spark, "period date, value int", [(month(i), i + 1) for i in range(length)]
    )


def test_seasonal_naive_repeats_last_season_beyond_one_year(spark):
    future_df = forecasting.future_inputs(
        create_sequential_series(spark, 14),
        inputs=["value"],
        horizons=Horizons(future=15),
    )
    assert collect_column(future_df, "value", "step") == [*range(3, 15), 3, 4, 5]


def test_seasonal_naive_repeats_last_value_for_short_series(spark):
    future_df = forecasting.future_inputs(
        create_sequential_series(spark, 5),
        inputs=["value"],
        horizons=Horizons(future=3),
    )
    assert collect_column(future_df, "value", "step") == [5, 5, 5]


def test_collinear_features_get_minimum_norm_coefficients_in_original_units(spark):
    records = [
        (month(i), float(i), 1000.0 * i, 0.1, 7 + (1 + 1000**2) * float(i))
        for i in range(10)
    ]
    monthly_df = create_df(
        spark,
        "period date, a double, b double, c double, total_revenue double",
        records,
    )
    model = Regression("fit", ("a", "b", "c"), min_rows=2)
    fit = forecasting.regression_coefficients(
        monthly_df, model=model, horizons=Horizons(validation=0)
    ).first()
    assert (fit.intercept, fit.coef_a, fit.coef_b, fit.coef_c) == pytest.approx(
        (7, 1, 1000, 0)
    )
