"""Queries that backtest and forecast the revenue of every series, and score what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import evaluation, forecasting, sarima, scenarios
from tillcast.operators.cleaning import normalise_items
from tillcast.operators.forecasting import (
    DEFAULT_FEATURES,
    DRIVER_MODEL,
    DRIVERS,
    FEATURE_MODEL,
)
from tillcast.operators.series import (
    SERIES_KEY,
    VALIDATION,
    Horizons,
    in_window,
    monthly_line_totals,
    build_timeline,
)
from tillcast.plans.inputs import load_cleaned_items, load_monthly_series
from tillcast.session import checkpoint, new_run_folder
from tillcast.sources.exports import read_export
from tillcast.sources.reports import write_report
from tillcast.sources.schemas import DRIVER_PLANS, ORDER_ITEMS, SCENARIOS

BACKTEST_ONLY = Horizons(future=0)


def monthly_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly modelling table with calendar terms, flagging each series' last six rows as holdout."""
    timeline_df = build_timeline(
        load_monthly_series(spark, data_dir), SERIES_KEY, BACKTEST_ONLY
    )
    is_holdout = in_window(VALIDATION).alias("is_holdout")
    return timeline_df.select(
        *SERIES_KEY,
        "period",
        "total_revenue",
        *DRIVERS,
        "t",
        "month_sin",
        "month_cos",
        is_holdout,
    )


def future_driver_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regression inputs for each series' next six months using seasonal naive drivers."""
    return forecasting.future_inputs(load_monthly_series(spark, data_dir), SERIES_KEY)


def driver_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each series' revenue on order count, order value, seasonality and trend; return the coefficients."""
    return forecasting.regression_coefficients(
        load_monthly_series(spark, data_dir), SERIES_KEY
    )


def backtest_true_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout months with their actual drivers to measure the regression's best-case accuracy."""
    backtest_df = forecasting.regression_backtest(
        load_monthly_series(spark, data_dir), SERIES_KEY
    )
    return backtest_df.drop("predicted_naive").withColumnRenamed(
        "predicted_true", "predicted"
    )


def backtest_naive_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout months with seasonal naive drivers, as a real regression forecast would."""
    backtest_df = forecasting.regression_backtest(
        load_monthly_series(spark, data_dir), SERIES_KEY
    )
    return backtest_df.drop("predicted_true").withColumnRenamed(
        "predicted_naive", "predicted"
    )


def driver_regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of revenue per series from seasonal naive drivers, with and without a 10% uplift."""
    return forecasting.regression_forecast(
        load_monthly_series(spark, data_dir), SERIES_KEY
    )


def planned_driver_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's revenue from its planned order count and average order value."""
    stores_df = load_monthly_series(spark, data_dir, ["store"]).withColumnRenamed(
        "series", "store_id"
    )
    plans_df = read_export(spark, data_dir, DRIVER_PLANS).withColumnRenamed(
        "plan_month", "period"
    )
    forecast_df = forecasting.planned_forecast(stores_df, plans_df, ["store_id"]).drop(
        "has_plan"
    )
    return forecast_df.withColumnsRenamed(
        {
            "planned_num_orders": "planned_orders",
            "planned_avg_order_value": "planned_order_value",
        }
    )


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest and six-month forecast for each product category with enough history."""
    monthly_df = monthly_line_totals(load_cleaned_items(spark, data_dir), ["category"])
    timeline_df = forecasting.build_fitted_timeline(
        monthly_df, ["category"], [DRIVER_MODEL]
    ).filter(DRIVER_MODEL.is_fitted())
    predicted = DRIVER_MODEL.score(DRIVER_MODEL.naive_inputs()).alias("predicted")
    return timeline_df.select(
        "category",
        "period",
        "window_name",
        F.col("total_revenue").alias("actual"),
        predicted,
    )


def sku_seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of units and revenue per SKU by repeating the same month of the previous year."""
    return forecasting.seasonal_naive_forecast(
        normalise_items(read_export(spark, data_dir, ORDER_ITEMS)), "sku"
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six-month backtest from origins six months apart, alongside the seasonal naive baseline error."""
    return forecasting.rolling_origin_backtest(
        load_monthly_series(spark, data_dir), SERIES_KEY
    )


def monthly_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' monthly revenue and the monthly means of ten order features."""
    return _monthly_features(spark, data_dir).drop(*DRIVERS)


def selected_feature_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a regression on ten monthly features, using both actual and seasonal naive values."""
    return forecasting.regression_backtest(
        _monthly_features(spark, data_dir), SERIES_KEY, FEATURE_MODEL
    )


def selected_feature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of revenue per series from ten seasonal naive features, with and without a 10% uplift."""
    return forecasting.regression_forecast(
        _monthly_features(spark, data_dir), SERIES_KEY, FEATURE_MODEL
    )


def sarima_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SARIMA coefficients of each revenue series with at least two years of history."""
    return sarima.sarima_coefficients(load_monthly_series(spark, data_dir), SERIES_KEY)


def sarima_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest SARIMA with each series' last six months held out."""
    return forecasting.sarima_backtest(load_monthly_series(spark, data_dir), SERIES_KEY)


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next six months with SARIMA."""
    return forecasting.sarima_forecast(load_monthly_series(spark, data_dir), SERIES_KEY)


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' actual revenue and baseline model predictions on a single timeline."""
    return forecasting.forecast_timeline(
        load_monthly_series(spark, data_dir), SERIES_KEY
    )


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months per series with regression or SARIMA, whichever performs better in the backtest."""
    return forecasting.best_model_forecast(
        load_monthly_series(spark, data_dir), SERIES_KEY
    )


def forecast_accuracy_ranking(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Rank the four regression variants per series by holdout error, and also write the result as CSV."""
    models = {"drivers": DRIVER_MODEL, "features": FEATURE_MODEL}
    predictions_df = forecasting.regression_variants(
        _monthly_features(spark, data_dir), SERIES_KEY, models, BACKTEST_ONLY
    )
    ranking_df = checkpoint(evaluation.accuracy_ranking(predictions_df, SERIES_KEY))
    write_report(ranking_df, report_path or new_run_folder(spark, "accuracy"))
    return ranking_df


def regression_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise actual and predicted revenue of the two driver models per series, for validation and forecast."""
    predictions_df = forecasting.regression_variants(
        load_monthly_series(spark, data_dir), SERIES_KEY, {"drivers": DRIVER_MODEL}
    )
    return evaluation.model_summary(predictions_df, SERIES_KEY)


def driver_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each what-if scenario on every series by scaling the regression's drivers."""
    return _score_scenarios(spark, data_dir).drop("orders_mult", "aov_mult")


def proportional_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each what-if scenario by scaling the feature model's forecast directly, since it has no drivers."""
    forecast_df = selected_feature_forecast(spark, data_dir)
    scenarios_df = read_export(spark, data_dir, SCENARIOS)
    return scenarios.proportional_scenarios(forecast_df, scenarios_df, SERIES_KEY).drop(
        "orders_mult", "aov_mult"
    )


def scenario_summary(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Summarise each scenario's total uplift per series and window for planners, and also write it as CSV."""
    summary_df = checkpoint(
        scenarios.scenario_summary(_score_scenarios(spark, data_dir), SERIES_KEY)
    )
    write_report(summary_df, report_path or new_run_folder(spark, "scenarios"))
    return summary_df


def _monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_monthly_series(spark, data_dir, features=DEFAULT_FEATURES)


def _score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.driver_scenarios(
        load_monthly_series(spark, data_dir),
        read_export(spark, data_dir, SCENARIOS),
        SERIES_KEY,
    )
