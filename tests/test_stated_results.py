"""Tests that every query expressible in SQL returns the same result as its reference SQL."""

import pytest

from tests.support import assert_same_rows, run_reference_sql
from tillcast.plans import cleaning, forecasts, incremental, sales, sql, statistics

QUERIES = [
    getattr(module, name)
    for module in (cleaning, sales, statistics, forecasts, incremental)
    for name in sql.names()
    if hasattr(module, name)
]

# SQL has no tail probability functions, so the reference queries for these statistics omit the p-value.
STATISTICS = {
    "orders_revenue_line": statistics.orders_revenue_fit,
    "basket_value_correlation": statistics.basket_value_spearman,
    "channel_basket_correlation": statistics.channel_basket_spearman,
    "welch_statistic": statistics.online_store_welch_test,
    "mann_whitney_statistic": statistics.online_store_mann_whitney,
    "kruskal_statistic": statistics.month_effect_kruskal,
}

LOOKUP_OR_RANK_QUERIES = [
    cleaning.item_surrogate_keys,
    sales.monthly_revenue_box_stats,
    incremental.ingest_order_csv,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", QUERIES, ids=name_of)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_reference_sql(data_dir, query.__name__)
    result_df = query(spark, data_dir)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", STATISTICS)
def test_statistic_matches_reference_sql_with_many_partitions(
    spark, data_dir, as_if_large, name
):
    assert_same_rows(
        STATISTICS[name](spark, data_dir).drop("p_value"),
        run_reference_sql(data_dir, name),
    )


@pytest.mark.parametrize("query", LOOKUP_OR_RANK_QUERIES, ids=name_of)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, data_dir, as_if_large, query
):
    assert_same_rows(
        query(spark, data_dir), run_reference_sql(data_dir, query.__name__)
    )
