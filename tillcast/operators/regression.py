"""Least squares regression as an aggregate expression, so a single job fits one model per series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.batches import iter_series_blocks, matrix_to_list_array
from tillcast.functions.numbers import or_zero, snap_to_zero
from tillcast.operators.series import TRAINING, Horizons, in_window

# Variation below this fraction of a column's norm is treated as floating-point noise.
RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Regression:
    """A linear model of monthly revenue, built from column expressions over a timeline.

    ``inputs`` are not known in advance and must be assumed for a forecast; ``calendar`` terms are known.
    The fitted ``[intercept, slopes...]`` are stored in the column ``name``, which is null for series with
    fewer than ``min_rows`` training rows.
    """

    name: str
    inputs: tuple[str, ...]
    calendar: tuple[str, ...] = ()
    min_rows: int = 24

    @property
    def terms(self) -> tuple[str, ...]:
        """The regressor names, in the same order as the slopes."""
        return (*self.inputs, *self.calendar)

    def fits(self, horizons: Horizons) -> dict[str, Column]:
        """Return the aggregate that fits each series on its training rows. It is null if there are no terms."""
        if not self.terms:
            return {self.name: F.max(F.lit(None).cast("array<double>"))}
        terms = [or_zero(F.col(term)) for term in self.terms]
        return {
            self.name: least_squares(
                terms, F.col("total_revenue"), in_window(TRAINING), self.min_rows
            )
        }

    def is_fitted(self) -> Column:
        """Return whether the row's series had enough history to be fitted."""
        return F.col(self.name).isNotNull()

    def own_inputs(self) -> list[Column]:
        """Return the month's actual inputs. Scoring them gives best-case accuracy, not a true forecast."""
        return [or_zero(F.col(name)) for name in self.inputs]

    def naive_inputs(self, factors: Sequence[float] | None = None) -> list[Column]:
        """Return the seasonal naive inputs, optionally scaled by ``factors``."""
        values = [or_zero(F.col("naive")[name]) for name in self.inputs]
        return (
            values
            if factors is None
            else [value * factor for value, factor in zip(values, factors, strict=True)]
        )

    def effects(self, inputs: Sequence[Column]) -> list[Column]:
        """Return each term's contribution (slope times value), matching ``inputs`` to the leading terms."""
        return [
            F.col(self.name)[index] * value
            for index, value in enumerate(inputs, start=1)
        ]

    def score(self, inputs: Sequence[Column]) -> Column:
        """Predict revenue from ``inputs`` and the row's calendar terms."""
        effects = self.effects([*inputs, *map(F.col, self.calendar)])
        return snap_to_zero(sum(effects, F.col(self.name)[0]))


def least_squares(
    terms: Sequence[Column], target: Column, condition: Column, min_rows: int = 1
) -> Column:
    """Return an aggregate that fits ``[intercept, slopes...]`` on a small group, such as a monthly series.

    If the solution is not unique, as with constant or collinear terms, the minimum-norm slopes are returned.
    """
    num_cols = len(terms) + 1

    @F.arrow_udf("array<double>")
    def fit_least_squares(samples: pa.Array) -> pa.Array:
        coefficients = np.full((len(samples), num_cols), np.nan)
        for indices, block in iter_series_blocks(samples):
            coefficients[indices] = _solve_least_squares(
                block.reshape(len(indices), -1, num_cols)
            )
        return matrix_to_list_array(coefficients)

    rows = F.collect_list(
        F.when(
            condition, F.array(*[value.cast("double") for value in (*terms, target)])
        )
    )
    return fit_least_squares(
        F.when(F.size(rows) >= min_rows, F.flatten(F.sort_array(rows)))
    )


def _solve_least_squares(samples: np.ndarray) -> np.ndarray:
    """Solve least squares by SVD for a batch of ``rows x (terms + target)`` matrices.

    Decomposing the data instead of its covariance matrix preserves precision. Columns are scaled to unit
    norm before determining the rank, so terms on different scales (order counts, sines) are treated equally.
    """
    means = samples.mean(axis=1, keepdims=True)
    x, y = np.split(samples - means, [-1], axis=2)
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    has_variance = norms > RANK_TOLERANCE * np.linalg.norm(
        samples[..., :-1], axis=1, keepdims=True
    )
    scale = has_variance / np.where(has_variance, norms, 1)

    u, singular_values, vt = np.linalg.svd(x * scale, full_matrices=False)
    rank_mask = (singular_values > RANK_TOLERANCE)[..., None]
    coordinates = (
        rank_mask * (u.mT @ y) / np.where(rank_mask, singular_values[..., None], 1)
    )
    slopes = (vt * scale).mT @ coordinates

    # With collinear terms the minimum-norm solution depends on scaling, so solve again in the original units.
    is_collinear = rank_mask.sum(axis=(1, 2)) < has_variance.sum(axis=(1, 2))
    directions = (vt * rank_mask * norms * has_variance)[is_collinear]
    slopes[is_collinear] = (
        np.linalg.pinv(directions, rcond=1e-14) @ coordinates[is_collinear]
    )
    return np.concatenate([means[..., -1:] - means[..., :-1] @ slopes, slopes], axis=1)[
        ..., 0
    ]
