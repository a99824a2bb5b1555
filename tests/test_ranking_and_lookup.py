"""Tests that ranking and joins return exact results and keep partitions balanced under key skew."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_column,
    create_df,
    get_physical_plan,
    rows,
)
from tillcast.operators.dedup import keep_first, with_surrogate_key
from tillcast.operators.lookup import Lookup
from tillcast.operators.ranking import exact_percentile, number_rows, with_mid_ranks

CELL_SCHEMA = "row_no bigint, shop string, value double, n bigint"


@pytest.fixture(scope="module")
def cells():
    rng = random.Random(11)
    shops = ["big"] * 6 + [None] * 3 + ["a", "b"]
    return [
        {
            "row_no": row_no,
            "shop": rng.choice(shops),
            "value": rng.randint(-40, 40) / 2,
            "n": rng.randint(1, 4),
        }
        for row_no in range(900)
    ]


def test_mid_ranks_match_brute_force(spark, as_if_large, cells):
    def count_matching(cell, predicate):
        return sum(
            other["n"]
            for other in cells
            if other["shop"] == cell["shop"] and predicate(other["value"])
        )

    expected = []
    for cell in cells:
        ties = count_matching(cell, cell["value"].__eq__)
        expected.append(
            cell
            | {
                "ties": ties,
                "mid_rank": count_matching(cell, cell["value"].__gt__) + (ties + 1) / 2,
            }
        )
    ranked_df = with_mid_ranks(
        create_df(spark, CELL_SCHEMA, cells), "value", "n", by=["shop"]
    )
    assert_same_rows(ranked_df, expected)
    partition_sizes = Counter(
        row["task"]
        for row in rows(ranked_df.withColumn("task", F.spark_partition_id()))
    )
    assert max(partition_sizes.values()) < len(cells) / 4


def test_row_numbers_are_consecutive_globally_and_per_group(spark, as_if_large, cells):
    df = create_df(spark, CELL_SCHEMA, cells)
    order_by = [F.desc("value"), "row_no"]
    sorted_cells = sorted(cells, key=lambda cell: (-cell["value"], cell["row_no"]))
    assert_same_rows(
        number_rows(df, order_by, "place", start=0),
        [cell | {"place": i} for i, cell in enumerate(sorted_cells)],
    )

    shop_counts, expected = Counter(), []
    for cell in sorted_cells:
        shop_counts[cell["shop"]] += 1
        expected.append(cell | {"place": shop_counts[cell["shop"]]})
    assert_same_rows(number_rows(df, order_by, "place", by=["shop"]), expected)


@pytest.mark.parametrize("fraction", [0.0, 0.37, 0.99, 1.0])
def test_exact_percentile_matches_numpy(spark, as_if_large, cells, fraction):
    sample = cells[:25]
    observations = [cell["value"] for cell in sample for _ in range(cell["n"])]
    percentile = exact_percentile(
        create_df(spark, CELL_SCHEMA, sample), "value", "n", fraction
    )
    assert percentile == pytest.approx(np.quantile(observations, fraction))


def test_ranking_handles_empty_input(spark):
    empty_df = create_df(spark, CELL_SCHEMA, [])
    assert exact_percentile(empty_df, "value", "n", 0.5) is None
    assert rows(number_rows(empty_df, ["value"], "place")) == []


@pytest.mark.parametrize("hot", ["hot", "unknown", None])
def test_large_lookup_distributes_hot_key_across_partitions(spark, as_if_large, hot):
    row_id = F.col("id")
    join_key = F.when(row_id % 2 == 0, F.lit(hot).cast("string")).otherwise(
        (row_id % 2000).cast("string")
    )
    facts_df = spark.range(60_000).select(row_id.alias("row_no"), join_key.alias("key"))
    lookup_df = create_df(
        spark,
        "key string, label string",
        [(key, f"label {key}") for key in ["hot", *map(str, range(1500))]],
    )
    lookup = Lookup(lookup_df, ["key"])
    joined_rows = rows(
        lookup.attach(facts_df).withColumn("task", F.spark_partition_id())
    )

    labels = {row["key"]: row["label"] for row in rows(lookup_df)}
    assert not lookup.is_small
    assert sorted(row["row_no"] for row in joined_rows) == list(range(60_000))
    assert all(row["label"] == labels.get(row["key"]) for row in joined_rows)
    assert max(Counter(row["task"] for row in joined_rows).values()) < 60_000 / 4


def test_lookup_is_broadcast_only_within_size_threshold(spark, configure):
    lookup_df = create_df(spark, "key string, label string", [("k", "x" * 5000)])
    facts_df = create_df(spark, "row_no bigint, key string", [(1, "k")])
    assert "BroadcastHashJoin" in get_physical_plan(
        Lookup(lookup_df, ["key"]).attach(facts_df)
    )
    configure("spark.tillcast.broadcastBytes", 4000)
    assert not Lookup(lookup_df, ["key"]).is_small


def test_keep_first_partially_deduplicates_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).select(
        (999 - F.col("id")).alias("row_no"), F.nullifzero(F.col("id") % 3).alias("key")
    )
    deduplicated_df = keep_first(df, ["key"])
    assert collect_column(deduplicated_df, "key") == [None, 2, 1]
    assert "Partial" in get_physical_plan(deduplicated_df).partition("Exchange")[2]


def test_surrogate_keys_distinguish_nulls_from_strings_and_are_stable_on_append(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", None),
        ("a|b", "c"),
        ("a", "b|c"),
    ]
    df = create_df(
        spark,
        "row_no bigint, x string, y string",
        [(10 * i, *pair) for i, pair in enumerate(pairs)],
    )
    assert collect_column(with_surrogate_key(df, ["x", "y"], "pair"), "pair_sk") == [
        1,
        2,
        3,
        1,
        4,
        5,
    ]
    assert collect_column(
        with_surrogate_key(df.filter("row_no < 30"), ["x", "y"], "pair"), "pair_sk"
    ) == [1, 2, 3]
