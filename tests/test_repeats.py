"""Tests that deduplication skips grouping unique rows and stays exact even with a saturated Bloom filter."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, rows
from tillcast.operators import lookup
from tillcast.operators.dedup import distinct_rows, build_duplicate_key_filter


def test_duplicate_key_filter_separates_duplicates_from_unique_rows(spark):
    df = spark.range(5000).selectExpr("id AS row_no", "string(id % 4990) AS sku")
    candidates_df, unique_df = build_duplicate_key_filter(df, ["sku"]).split(df)
    assert (candidates_df.count(), unique_df.count()) == (20, 4980)


@pytest.mark.parametrize("words", [1, lookup.FILTER_WORDS])
def test_distinct_rows_matches_group_by(spark, monkeypatch, words):
    monkeypatch.setattr(lookup, "FILTER_WORDS", words)
    edge_cases = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        (None, "a", 0.0),
        *[(None, None, None), ("", "", float("nan"))] * 2,
    ]
    records = [*edge_cases, *((str(i % 170), "b", 1.5) for i in range(200))]
    schema = "row_no long, sku string, label string, amount double"
    df = create_df(
        spark, schema, [(row_no, *row) for row_no, row in enumerate(records)]
    )
    agg_df = df.groupBy("sku", "label", "amount").agg(
        F.min("row_no").alias("row_no"), F.count("*").alias("copies")
    )
    actual, expected = (
        result.withColumn("amount", F.expr("string(amount)"))
        for result in (distinct_rows(df), agg_df)
    )
    assert_same_rows(actual, rows(expected))
