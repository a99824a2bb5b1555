"""Tests that incrementally merging order line deliveries gives the same dataset as a full recompute."""

import pytest

from tests.support import Stopped, assert_same_rows, create_df, rows, run_reference_sql
from tillcast.operators.lookup import KeyBloomFilter
from tillcast.sources import upserts
from tillcast.sources.exports import read_export
from tillcast.sources.schemas import ORDER_ITEMS, ORDERS
from tillcast.streaming.lines import CleanLinesStore

LINES_SCHEMA = "row_no long, item_id string, order_id string, sku string, subcategory string, category string"


def test_merge_updates_only_affected_rows(spark, tmp_path):
    initial_lines = [
        (10, "a", "O1", "A", "cap", "Hats"),
        (11, "a", "O2", "A", "cap", None),
        (12, "b", "O1", None, "cap", None),
        (13, "c", "O1", "C", "plain sock red", None),
        (14, "d", "O1", "D", None, "Belts"),
        (15, "d", "O2", "D", None, "Ties"),
        (16, "e", "O1", "E", None, None),
    ]
    # Duplicate rows 1 and 2 both count, so Caps outnumbers Hats. Row 3 supersedes row 15; row 20 duplicates row 16.
    delivery = [
        (1, "a", "O3", "A", "cap", "Caps"),
        (2, "a", "O3", "A", "cap", "Caps"),
        (3, "d", "O2", "D", None, "Ties"),
        (20, "e", "O1", "E", None, "Bags"),
    ]
    baskets = [
        ("['a', 'c', 'b']", None),
        ("d", None),
        ("a", "Gifts"),
        ("c, unknown", None),
        ("e", None),
        ("a", " , "),
    ]
    columns = "row_no", "order_id", "items_id_list", "top_category"
    orders = [
        dict(zip(columns, (row_no, str(row_no), *basket)))
        for row_no, basket in enumerate(baskets)
    ]
    store = CleanLinesStore(spark, str(tmp_path))
    store.open(
        create_df(spark, ORDERS.schema, orders),
        create_df(spark, LINES_SCHEMA, initial_lines),
    )
    store.merge(create_df(spark, LINES_SCHEMA, delivery * 2))
    store.merge(create_df(spark, LINES_SCHEMA, [*delivery, *[initial_lines[0]] * 3]))
    assert sorted(tuple(row.values()) for row in rows(store.read_categories())) == [
        ("items", 1, "inserted", None, "Caps"),
        ("items", 3, "inserted", None, "Ties"),
        ("items", 10, "unchanged", "Hats", "Hats"),
        ("items", 11, "updated", "Hats", "Caps"),
        ("items", 12, "updated", "Hats", "Caps"),
        ("items", 13, "unchanged", "Plain Sock", "Plain Sock"),
        ("items", 14, "unchanged", "Belts", "Belts"),
        ("items", 16, "updated", None, "Bags"),
        ("orders", 0, "updated", "Hats, Plain Sock", "Caps, Plain Sock"),
        ("orders", 1, "updated", "Ties", "Belts"),
        ("orders", 2, "unchanged", "Gifts", "Gifts"),
        ("orders", 3, "unchanged", "Plain Sock", "Plain Sock"),
        ("orders", 4, "updated", None, "Bags"),
        ("orders", 5, "unchanged", None, None),
    ]
    assert store.arrivals.versions() == [1]
    assert (store.lines.changes(1).count(), store.orders.changes(1).count()) == (3, 3)


def test_overlapping_unordered_deliveries_match_full_recompute_after_crashes(
    spark, small_dir, tmp_path, stop_at
):
    items_df = read_export(spark, small_dir, ORDER_ITEMS)
    store = CleanLinesStore(spark, str(tmp_path))
    first_df, second_df, third_df = (
        items_df.filter(f"pmod(hash(row_no), 3) = {bucket}") for bucket in range(3)
    )
    store.open(read_export(spark, small_dir, ORDERS), first_df)
    for table, committed in [("votes", True), ("items", False), ("articles", True)]:
        stop_at(table, committed)
        with pytest.raises(Stopped):
            CleanLinesStore(spark, str(tmp_path)).merge(second_df)
    store.merge(third_df.union(second_df))
    assert_same_rows(
        store.read_items(), run_reference_sql(small_dir, "clean_order_items")
    )
    for query_name in ("clean_orders", "enrich_orders"):
        expected = run_reference_sql(small_dir, query_name)
        assert_same_rows(store.read_orders().select(*expected[0]), expected)
    assert sum(row["lines"] for row in rows(store.votes.read())) == items_df.count()


def test_merge_raises_if_store_is_not_opened(spark, tmp_path):
    with pytest.raises(ValueError, match="Open the ledger"):
        CleanLinesStore(spark, str(tmp_path)).merge(create_df(spark, LINES_SCHEMA, []))


def test_large_table_read_shuffles_only_keys_upserted_by_later_batches(
    spark, tmp_path, monkeypatch
):
    original_split, splits = KeyBloomFilter.split, []
    monkeypatch.setattr(
        KeyBloomFilter,
        "split",
        lambda self, df: splits.append(original_split(self, df)) or splits[-1],
    )
    monkeypatch.setattr(upserts, "LARGE_BYTES", 0)
    for version, keys in enumerate([[None, *range(100)], [None, 7, 200], [200]]):
        batch_df = create_df(
            spark, "key long, batch int", [(key, version) for key in keys]
        )
        upserts.KeyedTable(spark, str(tmp_path), ["key"]).upsert(batch_df, version)
    latest_rows = upserts.KeyedTable(spark, str(tmp_path), ["key"]).read().collect()
    assert len(latest_rows) == 102 and dict(latest_rows) == dict.fromkeys(
        range(100), 0
    ) | {None: 1, 7: 1, 200: 2}
    assert [df.count() for df in splits[0]] == [6, 99]
