"""Test that incremental jobs match the batch result regardless of arrival order or failure point."""

import random
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    EXPORTS,
    Stopped,
    assert_same_rows,
    collect_column,
    create_df,
    rows,
    run_reference_sql,
    write_export,
)
from tillcast.operators.forecasting import regression_forecast
from tillcast.operators.lookup import KeySet
from tillcast.operators.series import SERIES_KEY, explode_dimensions, monthly_totals
from tillcast.plans import incremental
from tillcast.sources.exports import stream_export
from tillcast.sources.schemas import DELIVERY_LINES, ORDER_ITEMS, ORDERS
from tillcast.sources.upserts import KeyedTable
from tillcast.streaming.deliveries import OrderLedger
from tillcast.streaming.orders import StoreRevenueStream


def shuffle_and_split_export(data_dir, export):
    records = pq.read_table(f"{data_dir}/{export.name}.parquet").to_pylist()
    random.Random(1).shuffle(records)
    return records[::2], records[1::2]


@pytest.mark.parametrize(
    ("query", "streams", "table", "committed"),
    [
        (incremental.stream_clean_orders, [ORDERS], "orders", False),
        (incremental.stream_store_monthly_revenue, [ORDERS], "store_months", True),
        (incremental.stream_item_category_lookup, [ORDER_ITEMS], "articles", True),
        (incremental.stream_order_categories, [ORDERS], "orders", True),
        (
            incremental.stream_allocated_revenue,
            [ORDERS, ORDER_ITEMS],
            "line_counts",
            False,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_batch_after_out_of_order_input_and_failure(
    spark, data_dir, tmp_path, stop_at, query, streams, table, committed
):
    input_dir = tmp_path / "inbox"
    tables_dir = str(tmp_path / "tables")
    for export in EXPORTS:
        if export not in streams:
            shutil.copytree(
                f"{data_dir}/{export.name}.parquet",
                input_dir / f"{export.name}.parquet",
            )
    splits = [
        (export, shuffle_and_split_export(data_dir, export)) for export in streams
    ]

    for export, (early, _) in splits:
        write_export(input_dir, export, early, part=0)
    query(spark, str(input_dir), tables_dir)

    for export, (_, late) in splits:
        write_export(input_dir, export, late[50:], part=1)
    stop_at(table, committed)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        query(spark, str(input_dir), tables_dir)

    for export, (_, late) in splits:
        write_export(input_dir, export, late[:50], part=2)
    assert_same_rows(
        query(spark, str(input_dir), tables_dir),
        run_reference_sql(data_dir, query.__name__),
    )


def test_late_row_with_lower_row_no_reassigns_order_store_and_month(spark, tmp_path):
    order = {"order_id": "A", "channel": "Store"}
    later = order | {
        "row_no": 9,
        "store_id": "1",
        "order_date": "2024-05-05",
        "line_amount": 0.1,
    }
    earlier = order | {
        "row_no": 2,
        "store_id": "2",
        "order_date": "2019-01-01",
        "line_amount": 7.0,
    }
    for part, record in enumerate([later, earlier]):
        write_export(tmp_path, ORDERS, [record], part)
    job = StoreRevenueStream(spark, str(tmp_path / "tables"))
    assert job.read() is None
    job.start(
        stream_export(spark, str(tmp_path), ORDERS, files_per_batch=1)
    ).awaitTermination()
    assert job.months.versions() == [0, 1]
    assert [
        (row["store_id"], row["period"].year, row["total_revenue"])
        for row in rows(job.read())
    ] == [("2", 2019, 7.0)]


def test_retracting_large_amount_preserves_precision(spark, tmp_path):
    sale = {"channel": "Store", "store_id": "1", "order_date": "2024-05-05"}
    batches = [
        [(5, "A", 1e15), (6, "B", 10.1234), (7, "C", 1e300)],
        [(1, "A", 1.0), (2, "C", 0.0)],
    ]
    for part, batch in enumerate(batches):
        records = [
            sale | dict(zip(("row_no", "order_id", "line_amount"), order))
            for order in batch
        ]
        write_export(tmp_path, ORDERS, records, part)
        totals = incremental.stream_store_monthly_revenue(
            spark, str(tmp_path), str(tmp_path / "tables")
        )
    assert collect_column(totals, "total_revenue", "period") == [11.1234]


def test_allocating_and_retracting_large_amount_preserves_precision(spark, tmp_path):
    lines = [
        {"row_no": n, "order_id": order, "sku": str(n), "category": "Hats"}
        for n, order in enumerate("AAAB")
    ]
    write_export(
        tmp_path,
        ORDER_ITEMS,
        [*lines, {"row_no": 9, "order_id": "A", "category": "Bags"}],
    )
    revenues = []
    for part, batch in enumerate(
        [[(5, "A", 1e18), (6, "B", 10.1234)], [(1, "A", 1.0)]]
    ):
        columns = "row_no", "order_id", "line_amount", "order_date"
        write_export(
            tmp_path,
            ORDERS,
            [dict(zip(columns, (*order, "2024-05-05"))) for order in batch],
            part,
        )
        totals = incremental.stream_allocated_revenue(
            spark, str(tmp_path), str(tmp_path / "tables")
        )
        revenues.append(collect_column(totals, "revenue", "category"))
    assert revenues == [[2.5e17, 7.5e17], [0.25, 10.8734]]


def test_successive_deliveries_merge_idempotently(spark, tmp_path):
    def merge_delivery(order_id, **options):
        input_dir = tmp_path / order_id
        lines = ["order_id,line_amount", f"{order_id},2.5", "S1,9"]
        write_export(input_dir, ORDERS, [{"row_no": 0, "order_id": "S1"}])
        records = [
            {"row_no": row_no, "file_name": "a.csv", "line_text": line}
            for row_no, line in enumerate(lines)
        ]
        write_export(input_dir, DELIVERY_LINES, records)
        merged = incremental.merge_order_delivery(
            spark, str(input_dir), str(tmp_path / "ledger"), **options
        )
        return collect_column(merged, "order_id", "order_id")

    assert merge_delivery("N1") == ["N1", "S1"]
    assert (
        merge_delivery("N2")
        == merge_delivery("N1")
        == merge_delivery("N2", delivery=2)
        == ["N1", "N2", "S1"]
    )
    with pytest.raises(ValueError, match="above 2"):
        merge_delivery("N3", delivery=1)
    file_stats = rows(
        OrderLedger(spark, str(tmp_path / "ledger"))
        .read_files()
        .orderBy("stored_orders")
    )
    assert [tuple(row.values()) for row in file_stats] == [
        ("a.csv", 4, 0, 2, 2, 0, 5.0, 3)
    ]


def test_file_stats_are_unaffected_by_run_count_or_failure(
    spark, small_dir, tmp_path, stop_at
):
    stop_at("files", committed=False)
    with pytest.raises(Stopped):
        incremental.order_delivery_ledger(spark, small_dir, str(tmp_path), runs=5)
    resumed = incremental.order_delivery_ledger(spark, small_dir, str(tmp_path), runs=1)
    assert_same_rows(resumed, run_reference_sql(small_dir, "order_delivery_ledger"))


def test_forecast_refresh_matches_full_recompute_after_failure(
    spark, data_dir, tmp_path, stop_at
):
    stop_at("series_months", committed=True)
    with pytest.raises(Stopped):
        incremental.refresh_revenue_forecast(spark, data_dir, str(tmp_path))
    changes = incremental.refresh_revenue_forecast(spark, data_dir, str(tmp_path))

    def recompute_forecast(orders):
        forecast = rows(
            regression_forecast(monthly_totals(orders, SERIES_KEY), SERIES_KEY)
        )
        return {
            (row["dimension"], row["series"], row["period"]): row["predicted"]
            for row in forecast
        }

    merged = explode_dimensions(
        OrderLedger(spark, str(tmp_path)).read_orders().filter("order_date IS NOT NULL")
    )
    before = recompute_forecast(merged.filter("origin = 'stored'"))
    after = recompute_forecast(merged)
    delivered = Counter(
        (row["dimension"], row["series"])
        for row in rows(merged.filter("origin = 'delivered'"))
    )
    states = {
        key: "added" if key not in before else "kept" if key in after else "dropped"
        for key in before | after
    }
    expected = [
        (*key, state, delivered[key[:2]], before.get(key), after.get(key))
        for key, state in states.items()
    ]
    assert_same_rows(
        changes, [dict(zip(changes.columns, row)) for row in expected], relative=1e-7
    )


def test_key_lookup_avoids_full_table_scan(spark, tmp_path, configure):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    ids = spark.range(400_000)
    stored = ids.selectExpr("format_string('ORD-%07d', id) AS key", "id").union(
        spark.sql("SELECT NULL, -1")
    )
    table.upsert(stored.repartition(4), 0)
    configure("spark.sql.adaptive.enabled", "false")
    matched = table.read(
        matching=KeySet(stored.filter("id IN (-1, 17) OR id >= 399000").select("key"))
    )
    assert sorted(row.id for row in matched.collect()) == [
        -1,
        17,
        *range(399_000, 400_000),
    ]
    scan = matched._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.nodeName().startswith("Scan parquet")
        and scan.metrics().apply("numOutputRows").value() < 40_000
    )


def test_delivery_is_counted_exactly_once_across_failures_and_retries(
    spark, data_dir, tmp_path, stop_at
):
    ledger_dir = str(tmp_path / "ledger")
    for table in ("orders", "store_months"):
        stop_at(table, committed=table == "store_months")
        with pytest.raises(Stopped):
            incremental.refresh_monthly_kpis(spark, data_dir, ledger_dir)
    refreshed = incremental.refresh_monthly_kpis(
        spark, data_dir, ledger_dir, delivery=2
    )
    assert_same_rows(refreshed, run_reference_sql(data_dir, "refresh_monthly_kpis"))
    assert_same_rows(
        OrderLedger(spark, ledger_dir).read_orders(),
        run_reference_sql(data_dir, "merge_order_delivery"),
    )

    lines = {
        row["row_no"]: row
        for row in pq.read_table(
            f"{data_dir}/{DELIVERY_LINES.name}.parquet"
        ).to_pylist()
    }
    rejected = [
        lines[row["row_no"]]
        for row in run_reference_sql(data_dir, "ingest_order_csv")
        if row["rejected"]
    ]
    assert_same_rows(
        spark.read.parquet(f"{ledger_dir}/deliveries/1/quarantine"), rejected
    )


def test_merge_into_unopened_ledger_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="Open the ledger"):
        OrderLedger(spark, str(tmp_path)).merge(
            create_df(spark, DELIVERY_LINES.schema, []), delivery=1
        )


def test_keyed_table_returns_latest_rows_before_and_after_compaction(spark, tmp_path):
    def create_batch(*records):
        return create_df(spark, "key string, value int", records)

    def read_values(**options):
        return {
            row["key"]: row["value"]
            for row in rows(KeyedTable(spark, str(tmp_path), ["key"]).read(**options))
        }

    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(create_batch(("a", 1), (None, 1)), 0)
    table.upsert(create_batch((None, 2), ("b", 2)), 1)
    table.upsert(create_batch(("ignored", 9)), 1)
    table.upsert(create_batch(("a", 5)), 5)
    with pytest.raises(ValueError, match="later than 3"):
        table.upsert(create_batch(), 3)

    for _ in range(2):
        assert read_values() == {"a": 5, None: 2, "b": 2}
        assert read_values(
            before=5, matching=KeySet(create_batch((None, 0), ("a", 0)).select("key"))
        ) == {"a": 1, None: 2}
        table.compact()
    assert {
        path.split("/")[-2].split("-")[0] for path in table.read(before=5).inputFiles()
    } == {"snapshot"}


def test_keyed_table_auto_compacts_at_batch_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillcast.sources.upserts.BATCHES_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for version in range(6):
        table.upsert(
            create_df(spark, "key int, value int", [(version % 4, version)]), version
        )
    assert {row["key"]: row["value"] for row in rows(table.read())} == {
        0: 4,
        1: 5,
        2: 2,
        3: 3,
    }
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2
