"""Tests for physical plan structure and checkpoint locations."""

import re
from types import SimpleNamespace

import pytest

from tests.support import get_physical_plan
from tillcast.plans import cleaning, forecasts, inputs, sales, statistics
from tillcast.session import checkpoint_as_table, get_shared_folder

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


def test_query_prunes_unused_columns(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(sales.monthly_kpis(spark, small_dir)),
    )
    assert re.findall(r"(\w+):", schema) == [
        "row_no",
        "order_id",
        "order_date",
        "line_amount",
    ]


@pytest.mark.parametrize(
    "query",
    [cleaning.clean_orders, cleaning.clean_order_items, cleaning.clean_customers],
)
def test_cleaning_uses_one_shuffle_and_no_python_udfs(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


# Each query shuffles by order, by month and by series. Spark loses the output partitioning after a model fit,
# so queries that regroup the few scored months of each series need a fourth shuffle.
@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (statistics.seasonal_decomposition, 3),
        (forecasts.forecast_timeline, 3),
        (forecasts.driver_scenarios, 3),
        (forecasts.best_model_forecast, 4),
        (forecasts.regression_model_summary, 4),
        (forecasts.rolling_origin_backtest, 4),
    ],
)
def test_series_queries_scan_orders_once_without_joins(
    spark, small_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[row_no", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Join|Cartesian|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_orders,
        inputs.enriched_orders,
        forecasts.monthly_feature_means,
        statistics.basket_linear_fit,
    ],
)
def test_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, small_dir, configure, capsys, query
):
    configure("spark.sql.adaptive.enabled", "false")
    query(spark, small_dir).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert method_sizes and all(
        0 < size < JIT_METHOD_SIZE_LIMIT for size in method_sizes
    )


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in checkpoint_as_table(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
