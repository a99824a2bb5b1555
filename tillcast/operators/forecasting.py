"""Revenue backtests and forecasts for every series in a monthly table.

A single shuffle partitions the data by series. Timeline construction, fitting and scoring then run in the
same stage. The revenue *drivers* are the number of orders and the average order value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import money_sum, or_zero, snap_to_zero
from tillcast.operators.columns import drop_incomplete, nan_as_null
from tillcast.operators.evaluation import (
    absolute_error,
    forecast_errors,
    relative_error,
    stack_models,
)
from tillcast.operators.regression import Regression
from tillcast.operators.sarima import Sarima
from tillcast.operators.series import (
    FORECAST,
    SEASON_LENGTH,
    SERIES_KEY,
    TRAINING,
    VALIDATION,
    Horizons,
    in_window,
    build_timeline,
    full_series_window,
    with_period,
    with_seasonal_naive,
    with_series_aggregates,
)
from tillcast.session import checkpoint

DRIVERS = ("num_orders", "avg_order_value")
DRIVER_MODEL = Regression(
    "driver_model",
    DRIVERS,
    calendar=("month_sin", "month_cos", "t"),
    min_rows=SEASON_LENGTH,
)
SARIMA = Sarima()

# Order features to use when no feature selection result is available.
DEFAULT_FEATURES = (
    "avg_amount_per_item",
    "total_items_net",
    "department_women_amount",
    "num_items_distinct",
    "season2_group_amount",
    "size_group_s_amount",
    "season1_group_amount",
    "department_men_amount",
    "clothing_items",
    "size_group_l_amount",
)
FEATURE_MODEL = Regression("feature_model", DEFAULT_FEATURES)

# The default plan assumes 10% growth over last season for every input.
PLANNED_GROWTH = 1.10


class WhatIfScenario(NamedTuple):
    """Multipliers for the order count and the average order value."""

    orders_mult: float = PLANNED_GROWTH
    aov_mult: float = PLANNED_GROWTH


def build_fitted_timeline(
    monthly_df: DataFrame,
    by: Sequence[str],
    models: Sequence[Regression | Sarima],
    horizons: Horizons = Horizons(),
    *,
    keep_training: bool = False,
) -> DataFrame:
    """Fit ``models`` per series and return the validation and forecast months with the columns needed for scoring."""
    naive_columns = list(
        dict.fromkeys(
            ["total_revenue", *[name for model in models for name in model.inputs]]
        )
    )
    timeline = with_seasonal_naive(
        build_timeline(monthly_df.select(*by, "period", *naive_columns), by, horizons),
        naive_columns,
        by,
        horizons,
    )
    fits = {name: fit for model in models for name, fit in model.fits(horizons).items()}
    return with_series_aggregates(
        timeline, by, fits, keep=None if keep_training else ~in_window(TRAINING)
    )


def future_inputs(
    monthly_df: DataFrame,
    by: Sequence[str] = (),
    inputs: Sequence[str] = DRIVERS,
    horizons: Horizons = Horizons(),
) -> DataFrame:
    """Return the calendar terms and seasonal-naive ``inputs`` for each series' forecast months."""
    timeline = with_seasonal_naive(
        build_timeline(monthly_df, by, horizons), inputs, by, horizons
    )
    return timeline.filter(in_window(FORECAST)).select(
        *by, "period", "step", "t", "month_sin", "month_cos", "naive.*"
    )


def regression_coefficients(
    monthly_df: DataFrame,
    by: Sequence[str] = (),
    model: Regression = DRIVER_MODEL,
    horizons: Horizons = Horizons(),
) -> DataFrame:
    """Return the coefficients fitted on each series' training rows. ``status`` is ``too_short`` if there are too few."""
    timeline = build_timeline(monthly_df, by, replace(horizons, future=0))
    fits = timeline.groupBy(*by).agg(
        F.max("train_rows").alias("train_rows"),
        model.fits(horizons)[model.name].alias(model.name),
    )
    coef_names = ["intercept", *[f"coef_{term}" for term in model.terms]]
    return fits.select(
        *by,
        "train_rows",
        F.when(model.is_fitted(), "ok").otherwise("too_short").alias("status"),
        *[
            snap_to_zero(F.col(model.name)[index]).alias(name)
            for index, name in enumerate(coef_names)
        ],
    )


def regression_backtest(
    monthly_df: DataFrame,
    by: Sequence[str] = (),
    model: Regression = DRIVER_MODEL,
    horizons: Horizons = Horizons(),
) -> DataFrame:
    """Score the holdout months with both actual and seasonal-naive inputs.

    ``predicted_true`` uses the actual inputs and gives an upper bound on accuracy. ``predicted_naive`` uses
    the previous season's inputs, which would have been available at forecast time.
    """
    return build_fitted_timeline(
        monthly_df, by, [model], replace(horizons, future=0)
    ).select(
        *by,
        "period",
        F.col("total_revenue").alias("actual"),
        model.score(model.own_inputs()).alias("predicted_true"),
        model.score(model.naive_inputs()).alias("predicted_naive"),
    )


def regression_forecast(
    monthly_df: DataFrame,
    by: Sequence[str] = (),
    model: Regression = DRIVER_MODEL,
    horizons: Horizons = Horizons(),
    growth_factors: Sequence[float] | None = None,
) -> DataFrame:
    """Forecast from last season's inputs. ``predicted_uplift`` scales those inputs by ``growth_factors``.

    Uses the same fit as the backtest. To refit on all months, set the validation horizon to zero.
    """
    growth_factors = growth_factors or [PLANNED_GROWTH] * len(model.inputs)
    future_df = build_fitted_timeline(monthly_df, by, [model], horizons).filter(
        in_window(FORECAST)
    )
    return future_df.select(
        *by,
        "period",
        "step",
        model.score(model.naive_inputs()).alias("predicted"),
        model.score(model.naive_inputs(growth_factors)).alias("predicted_uplift"),
    )


def planned_forecast(
    monthly_df: DataFrame,
    plans: DataFrame,
    by: Sequence[str] = (),
    model: Regression = DRIVER_MODEL,
    horizons: Horizons = Horizons(),
) -> DataFrame:
    """Forecast from the inputs in ``plans`` for each series and ``period``, returning them as ``planned_<input>``.

    Plan rows are deduplicated, and plans outside the forecast window are ignored. A month without a plan has a null
    prediction and ``has_plan`` set to false. Raises ``ValueError`` if ``plans`` is missing a required column.
    """
    future_df = build_fitted_timeline(monthly_df, by, [model], horizons).filter(
        in_window(FORECAST)
    )
    planned_columns = [f"planned_{name}" for name in model.inputs]
    predicted = F.col("planned_revenue").alias("predicted")
    return attach_plan(future_df, plans, by, model).select(
        *by, "period", *planned_columns, "has_plan", predicted
    )


def attach_plan(
    timeline: DataFrame, plans: DataFrame, by: Sequence[str], model: Regression
) -> DataFrame:
    """Add ``planned_<input>``, ``has_plan`` and ``planned_revenue`` to the forecast months of a fitted timeline."""
    if missing := [
        name for name in (*by, "period", *model.inputs) if name not in plans.columns
    ]:
        raise ValueError(f"The plan lacks columns: {', '.join(missing)}")
    planned_columns = [f"planned_{name}" for name in model.inputs]
    deduped_plans = (
        nan_as_null(plans)
        .groupBy(*by, "period", F.lit(FORECAST).alias("window_name"))
        .agg(
            *[
                F.max(name).alias(alias)
                for name, alias in zip(model.inputs, planned_columns)
            ],
            F.lit(True).alias("has_plan"),
        )
    )
    joined_df = timeline.join(
        deduped_plans, [*by, "period", "window_name"], "left"
    ).fillna(False, "has_plan")
    return joined_df.withColumn(
        "planned_revenue", model.score([F.col(name) for name in planned_columns])
    )


def aggregate_company_plan(store_plans: DataFrame) -> DataFrame:
    """Aggregate plans that have both drivers into a store count, total orders and weighted order value per ``period``."""
    complete_plans = (
        drop_incomplete(nan_as_null(store_plans), DRIVERS)
        .select("store_id", "plan_month", *DRIVERS)
        .distinct()
    )
    num_orders, order_value = map(F.col, DRIVERS)
    total_orders = snap_to_zero(F.sum(num_orders))
    return complete_plans.groupBy(F.col("plan_month").alias("period")).agg(
        F.count("*").alias("planned_stores"),
        total_orders.alias("planned_orders"),
        snap_to_zero(F.try_divide(F.sum(num_orders * order_value), total_orders)).alias(
            "planned_order_value"
        ),
    )


def company_plan_timeline(
    monthly_df: DataFrame,
    store_plans: DataFrame,
    horizons: Horizons = Horizons(),
    scenario: WhatIfScenario = WhatIfScenario(),
) -> DataFrame:
    """Return actual company revenue followed by forecasts for the store plans, the baseline and the default plan."""
    timeline = build_fitted_timeline(
        monthly_df, SERIES_KEY, [DRIVER_MODEL], horizons, keep_training=True
    )
    company_plan = aggregate_company_plan(store_plans).withColumn(
        "window_name", F.lit(FORECAST)
    )
    planned_inputs = [F.col("planned_orders"), F.col("planned_order_value")]
    forecasts = {
        "planned_revenue": DRIVER_MODEL.score(planned_inputs),
        "baseline": DRIVER_MODEL.score(DRIVER_MODEL.naive_inputs()),
        "default_plan": DRIVER_MODEL.score(DRIVER_MODEL.naive_inputs(scenario)),
    }
    return timeline.join(company_plan, ["period", "window_name"], "left").select(
        "period",
        "window_name",
        F.col("total_revenue").alias("actual"),
        or_zero(F.col("planned_stores")).alias("planned_stores"),
        *planned_inputs,
        *[
            F.when(in_window(FORECAST), forecast).alias(name)
            for name, forecast in forecasts.items()
        ],
    )


def sarima_backtest(
    monthly_df: DataFrame, by: Sequence[str] = (), horizons: Horizons = Horizons()
) -> DataFrame:
    """Forecast the holdout months with a seasonal ARIMA model fitted on the training months only."""
    return build_fitted_timeline(
        monthly_df, by, [SARIMA], replace(horizons, future=0)
    ).select(
        *by,
        "period",
        F.col("total_revenue").alias("actual"),
        SARIMA.score().alias("predicted"),
    )


def sarima_forecast(
    monthly_df: DataFrame, by: Sequence[str] = (), horizons: Horizons = Horizons()
) -> DataFrame:
    """Forecast the future months with a seasonal ARIMA model fitted on the whole history."""
    return build_fitted_timeline(
        monthly_df, by, [SARIMA], replace(horizons, validation=0)
    ).select(*by, "period", "step", "n_months", SARIMA.score().alias("predicted"))


def upper_bound_inputs(
    model: Regression, growth_factors: Sequence[float] | None = None
) -> list[Column]:
    """Return inputs for upper-bound accuracy: actuals where known, otherwise last season's times ``growth_factors``."""
    input_pairs = zip(model.own_inputs(), model.naive_inputs(growth_factors))
    return [
        F.when(in_window(FORECAST), naive).otherwise(actual)
        for actual, naive in input_pairs
    ]


def regression_variants(
    monthly_df: DataFrame,
    by: Sequence[str],
    models: dict[str, Regression],
    horizons: Horizons = Horizons(),
) -> DataFrame:
    """Return ``true_<name>`` and ``naive_<name>`` predictions for each model that can be fitted to a series."""
    variants = {}
    for name, model in models.items():
        variants[f"true_{name}"] = {"predicted": model.score(upper_bound_inputs(model))}
        variants[f"naive_{name}"] = {"predicted": model.score(model.naive_inputs())}
    timeline = build_fitted_timeline(monthly_df, by, list(models.values()), horizons)
    return drop_incomplete(stack_models(timeline, by, variants), ["predicted"])


def baseline_predictions(
    scenario: WhatIfScenario = WhatIfScenario(),
) -> dict[str, Column]:
    """Return prediction columns for the three baseline models. ``true_drivers`` uses ``scenario`` in forecast months."""
    return {
        "naive_drivers": DRIVER_MODEL.score(DRIVER_MODEL.naive_inputs()),
        "true_drivers": DRIVER_MODEL.score(upper_bound_inputs(DRIVER_MODEL, scenario)),
        "sarima": SARIMA.score(),
    }


def compare_predictions(
    timeline: DataFrame, by: Sequence[str], predictions: dict[str, Column]
) -> DataFrame:
    """Return actual revenue and one prediction column per model by period. Predictions are null in training months."""
    prediction_columns = [
        F.when(~in_window(TRAINING), prediction).alias(name)
        for name, prediction in predictions.items()
    ]
    return timeline.select(
        *by,
        "period",
        "window_name",
        F.col("total_revenue").alias("actual"),
        *prediction_columns,
    )


def forecast_timeline(
    monthly_df: DataFrame,
    by: Sequence[str] = (),
    horizons: Horizons = Horizons(),
    scenario: WhatIfScenario = WhatIfScenario(),
) -> DataFrame:
    """Return each series' actual revenue with the baseline predictions for its validation and forecast months."""
    timeline = build_fitted_timeline(
        monthly_df, by, [DRIVER_MODEL, SARIMA], horizons, keep_training=True
    )
    return compare_predictions(timeline, by, baseline_predictions(scenario))


def best_model_forecast(
    monthly_df: DataFrame, by: Sequence[str] = (), horizons: Horizons = Horizons()
) -> DataFrame:
    """Forecast each series with the regression or SARIMA model, whichever has the lower holdout MAPE."""
    timeline = build_fitted_timeline(
        monthly_df, by, [DRIVER_MODEL, SARIMA], horizons
    ).filter(DRIVER_MODEL.is_fitted())

    def holdout_mape(model: str) -> Column:
        return F.avg(relative_error(F.col("total_revenue"), F.col(model))).over(
            full_series_window(by)
        )

    is_sarima_better = F.col("sarima_mape") < F.col("regression_mape")
    return (
        timeline.withColumns(baseline_predictions())
        .withColumns(
            {
                "regression_mape": holdout_mape("naive_drivers"),
                "sarima_mape": holdout_mape("sarima"),
            }
        )
        .filter(in_window(FORECAST))
        .select(
            *by,
            "period",
            "step",
            "regression_mape",
            "sarima_mape",
            F.when(is_sarima_better, "sarima")
            .otherwise("naive_drivers")
            .alias("model"),
            F.when(is_sarima_better, F.col("sarima"))
            .otherwise(F.col("naive_drivers"))
            .alias("predicted"),
        )
    )


def rolling_origin_backtest(
    monthly_df: DataFrame,
    by: Sequence[str] = (),
    model: Regression = DRIVER_MODEL,
    test_rows: int = 6,
) -> DataFrame:
    """Run a rolling-origin backtest in which fold k excludes a series' last ``k * test_rows`` rows.

    ``naive_mae`` is the error of the seasonal-naive revenue baseline, which the model should beat.
    """
    desc_window = Window.partitionBy(*by).orderBy(F.desc("period"))
    unbounded_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_excluded_rows = F.least(
        F.row_number().over(desc_window) - 1,
        F.count("*").over(unbounded_window) - model.min_rows - test_rows,
    )
    folds = (
        monthly_df.withColumn(
            "last_fold", F.floor(max_excluded_rows / test_rows).cast("int")
        )
        .filter(F.col("last_fold") >= 0)
        .withColumn("fold", F.explode(F.sequence(F.lit(0), "last_fold")))
    )
    validation_df = build_fitted_timeline(
        folds, [*by, "fold"], [model], Horizons(test_rows, 0)
    ).filter(in_window(VALIDATION))
    actual = F.col("total_revenue")
    return validation_df.groupBy(*by, "fold", "train_rows").agg(
        F.min("period").alias("test_start"),
        *forecast_errors(actual, model.score(model.naive_inputs())),
        F.avg(absolute_error(actual, F.col("naive.total_revenue"))).alias("naive_mae"),
    )


def seasonal_naive_forecast(
    items: DataFrame, key: str = "sku", months: int = 6
) -> DataFrame:
    """Forecast units and revenue per ``key`` beyond the latest month, using the same month a year earlier.

    A month without sales counts as zero. Keys with less than a season of history fall back to the latest month.
    """
    monthly_sales = checkpoint(
        with_period(drop_incomplete(items, [key]))
        .groupBy(key, "period")
        .agg(F.count("*").alias("units"), money_sum("line_amount").alias("revenue"))
    )
    last_period = F.lit(monthly_sales.agg(F.max("period")).first()[0]).cast("date")
    months_ago = F.months_between(last_period, "period").cast("int")
    step = F.col("step")
    last_season = F.map_from_entries(
        F.collect_list(
            F.when(
                months_ago < SEASON_LENGTH,
                F.struct(months_ago, F.struct("units", "revenue")),
            )
        )
    )
    reference_months_ago = F.when(
        F.col("oldest") >= SEASON_LENGTH - 1, F.pmod(-step, F.lit(SEASON_LENGTH))
    ).otherwise(0)
    reference_sales = F.try_element_at("last_season", reference_months_ago)
    return (
        monthly_sales.groupBy(key)
        .agg(F.max(months_ago).alias("oldest"), last_season.alias("last_season"))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(months))))
        .select(
            key,
            F.add_months(last_period, step).alias("period"),
            or_zero(reference_sales["units"]).alias("predicted_units"),
            or_zero(reference_sales["revenue"]).alias("predicted_revenue"),
        )
    )
