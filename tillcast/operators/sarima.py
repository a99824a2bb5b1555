"""Seasonal ARIMA (1,1,1)(1,1,1) with a twelve-month season, fitted to every series in a table.

With the backshift operator B and ``w = (1 - B)(1 - B^12) y``, the one-step residuals ``e`` satisfy

    (1 - ar B)(1 - seasonal_ar B^12) w = (1 + ma B)(1 + seasonal_ma B^12) e

and the coefficients minimise their sum of squares (Box-Jenkins conditional likelihood). Spark distributes
the series across tasks, and each task vectorises the fit over all series in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.batches import iter_series_blocks, matrix_to_list_array
from tillcast.functions.numbers import snap_to_zero
from tillcast.operators.series import (
    FORECAST,
    SEASON_LENGTH,
    TRAINING,
    VALIDATION,
    Horizons,
    in_window,
    collect_in_time_order,
)

MIN_MONTHS = 2 * SEASON_LENGTH
FIT_COLUMNS = ("baseline_sse", "ar", "ma", "seasonal_ar", "seasonal_ma", "sse")

# Keep coefficients inside the unit circle so that forecasts do not diverge.
COEFFICIENT_BOUND = 0.99

# Stop when the relative SSE improvement is below the minimum, or no step improves it even at maximum damping.
MIN_IMPROVEMENT = 1e-8
MAX_DAMPING = 1e8

RESTART_STEP = 0.01
MIN_RESTART_IMPROVEMENT = 1e-4


class Sarima:
    """SARIMA as column expressions over a timeline. Future months use a refit on the full history."""

    inputs = ()

    def fits(self, horizons: Horizons) -> dict[str, Column]:
        """Return the aggregates that forecast each series' validation and future months."""
        return {
            "sarima_validation": sarima_forecast_agg(
                in_window(TRAINING), horizons.validation
            ),
            "sarima_future": sarima_forecast_agg(~in_window(FORECAST), horizons.future),
        }

    def score(self) -> Column:
        """Return the row's prediction, or null for training rows and series that are too short."""
        forecast = F.when(in_window(VALIDATION), F.col("sarima_validation")).otherwise(
            F.col("sarima_future")
        )
        return snap_to_zero(F.try_element_at(forecast, "step"))


def sarima_forecast_agg(
    is_history: Column, steps: int, value_col: str = "total_revenue"
) -> Column:
    """Return an aggregate forecasting ``steps`` rows past the ``is_history`` rows; null with fewer than 24 of them."""
    if not steps:
        return F.lit(None).cast("array<double>")

    @F.arrow_udf("array<double>")
    def forecast_sarima(histories: pa.Array) -> pa.Array:
        forecasts = np.full((len(histories), steps), np.nan)
        for indices, block in iter_series_blocks(histories, pad=True):
            forecasts[indices] = _forecast(block.T, steps).T
        return matrix_to_list_array(forecasts)

    history = collect_in_time_order(value_col, is_history)
    return forecast_sarima(F.when(F.size(history) >= MIN_MONTHS, history))


def sarima_coefficients(
    monthly_df: DataFrame, by: Sequence[str] = (), value_col: str = "total_revenue"
) -> DataFrame:
    """Fit every series with at least 24 months. ``baseline_sse`` is the SSE with all coefficients set to 0."""

    @F.arrow_udf("array<double>")
    def fit_sarima(histories: pa.Array) -> pa.Array:
        fits = np.full((len(histories), len(FIT_COLUMNS)), np.nan)
        for indices, block in iter_series_blocks(histories, pad=True):
            w, observed = _difference_series(block.T)
            coefficients, sse = _fit(w, observed)
            fits[indices] = np.column_stack(
                [_sequential_sum(w * w), coefficients.T, sse]
            )
        return matrix_to_list_array(fits)

    series_df = (
        monthly_df.groupBy(*by)
        .agg(collect_in_time_order(value_col).alias("values"))
        .filter(F.size("values") >= MIN_MONTHS)
    )
    fitted_df = series_df.select(
        *by, F.size("values").alias("n_months"), fit_sarima("values").alias("fit")
    )
    return fitted_df.select(
        *by,
        "n_months",
        *[F.col("fit")[index].alias(name) for index, name in enumerate(FIT_COLUMNS)],
    )


# In the helpers below, the first axis is time and the last axis is the series.


def _sequential_sum(terms: np.ndarray) -> np.ndarray:
    """Sum strictly in time order, so that a series' result never depends on the shape of its batch."""
    return np.cumsum(terms, axis=0)[-1]


def _backshift(x: np.ndarray, lag: int) -> np.ndarray:
    shifted = np.zeros_like(x)
    shifted[lag:] = x[:-lag]
    return shifted


def _apply_lag_polynomial(
    x: np.ndarray, coefficient: np.ndarray, lag: int
) -> np.ndarray:
    """Compute ``(1 + coefficient B^lag) x``."""
    return x + coefficient * _backshift(x, lag)


def _invert_lag_polynomial(
    x: np.ndarray, coefficient: np.ndarray | float, lag: int
) -> np.ndarray:
    """Compute ``x / (1 + coefficient B^lag)``."""
    result = x.copy()
    for start in range(lag, len(x), lag):
        rows = result[start : start + lag]
        rows -= coefficient * result[start - lag : start][: len(rows)]
    return result


def _difference_series(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the differenced series ``w``, zero-padded at the end, and a mask of its observed values."""
    w = np.ascontiguousarray(np.diff(y[SEASON_LENGTH:] - y[:-SEASON_LENGTH], axis=0))
    return np.nan_to_num(w), ~np.isnan(w)


def _residuals(
    w: np.ndarray, observed: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    ar, ma, seasonal_ar, seasonal_ma = coefficients
    return observed * _invert_lag_polynomial(
        _invert_lag_polynomial(
            _apply_lag_polynomial(
                _apply_lag_polynomial(w, -ar, 1), -seasonal_ar, SEASON_LENGTH
            ),
            ma,
            1,
        ),
        seasonal_ma,
        SEASON_LENGTH,
    )


def _fit(w: np.ndarray, observed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted coefficients and their sum of squared errors (SSE).

    Starting from zero, the optimiser can stall on a plateau. It restarts from the best neighbouring point
    whenever a small perturbation of one coefficient lowers the SSE enough.
    """
    coefficients = np.zeros((4, w.shape[1]))
    sse = np.zeros(w.shape[1])
    perturbations = RESTART_STEP * np.vstack([np.eye(4), -np.eye(4)])[..., None]
    active = np.arange(w.shape[1])
    initial_coefficients = coefficients.copy()
    while len(active):
        active_series = w[:, active], observed[:, active]
        coefficients[:, active], sse[active] = _descend(
            *active_series, initial_coefficients
        )
        neighbours = np.clip(
            coefficients[:, active] + perturbations,
            -COEFFICIENT_BOUND,
            COEFFICIENT_BOUND,
        )
        neighbour_sse = np.array(
            [
                _sequential_sum(_residuals(*active_series, neighbour) ** 2)
                for neighbour in neighbours
            ]
        )
        stalled = np.flatnonzero(
            neighbour_sse.min(axis=0) < sse[active] * (1 - MIN_RESTART_IMPROVEMENT)
        )
        active = active[stalled]
        initial_coefficients = neighbours[
            neighbour_sse.argmin(axis=0)[stalled], :, stalled
        ].T
    return coefficients, sse


def _descend(
    w: np.ndarray, observed: np.ndarray, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Levenberg-Marquardt from ``coefficients``, dropping series from the active set as they converge."""
    residuals = _residuals(w, observed, coefficients)
    sse = _sequential_sum(residuals**2)
    damping = np.full(len(sse), 0.1)
    active = np.flatnonzero(sse > 0)
    while len(active):
        trial = _damped_step(
            coefficients[:, active],
            residuals[:, active],
            observed[:, active],
            (damping * sse)[active],
        )
        trial_residuals = _residuals(w[:, active], observed[:, active], trial)
        trial_sse = _sequential_sum(trial_residuals**2)
        improvement = 1 - trial_sse / sse[active]
        is_better = improvement > 0
        improved = active[is_better]
        coefficients[:, improved], residuals[:, improved] = (
            trial[:, is_better],
            trial_residuals[:, is_better],
        )
        sse[improved] = trial_sse[is_better]
        damping[active] = np.maximum(
            damping[active] * np.where(is_better, 0.4, 5.0), 1e-8
        )
        active = active[
            np.where(
                is_better,
                (improvement > MIN_IMPROVEMENT) & (trial_sse > 0),
                damping[active] < MAX_DAMPING,
            )
        ]
    return coefficients, sse


def _damped_step(
    coefficients: np.ndarray,
    residuals: np.ndarray,
    observed: np.ndarray,
    damping: np.ndarray,
) -> np.ndarray:
    """Return the next trial coefficients, holding fixed any whose bound constraint is active."""
    factors = zip((-1, 1, -1, 1), coefficients, (1, 1, SEASON_LENGTH, SEASON_LENGTH))
    derivatives = [
        -_backshift(_invert_lag_polynomial(residuals, sign * value, lag), lag)
        for sign, value, lag in factors
    ]
    jacobian = np.stack(derivatives, axis=1) * observed[:, None]
    gradient = _sequential_sum(jacobian * residuals[:, None])
    is_free = (np.abs(coefficients) < COEFFICIENT_BOUND) | (gradient * coefficients > 0)
    jacobian *= is_free
    hessian = _sequential_sum(jacobian[:, :, None] * jacobian[:, None]).T + damping[
        :, None, None
    ] * np.eye(4)
    step = np.linalg.solve(hessian, (gradient * is_free).T[..., None])[..., 0].T
    return np.clip(coefficients - step, -COEFFICIENT_BOUND, COEFFICIENT_BOUND)


def _forecast(y: np.ndarray, steps: int) -> np.ndarray:
    """Fit the model, forecast with future residuals set to zero, and invert the differencing."""
    w, observed = _difference_series(y)
    ar, ma, seasonal_ar, seasonal_ma = coefficients = _fit(w, observed)[0]
    padding = np.zeros((steps, y.shape[1]))
    residuals = np.vstack([_residuals(w, observed, coefficients), padding])
    w = _invert_lag_polynomial(
        _invert_lag_polynomial(
            _apply_lag_polynomial(
                _apply_lag_polynomial(residuals, ma, 1), seasonal_ma, SEASON_LENGTH
            ),
            -ar,
            1,
        ),
        -seasonal_ar,
        SEASON_LENGTH,
    )

    series = np.arange(y.shape[1])
    future_indices = (~np.isnan(y)).sum(axis=0) + np.arange(steps)[:, None]
    y = np.vstack([y, padding])
    for t in future_indices:
        y[t, series] = (
            y[t - 1, series]
            + y[t - SEASON_LENGTH, series]
            - y[t - SEASON_LENGTH - 1, series]
            + w[t - SEASON_LENGTH - 1, series]
        )
    return y[future_indices, series]
