"""Incremental table updates from signed change records.

Each change record has a ``sign``: 1 for an insertion and -1 for a retraction. Each step reads its table's
state from before the batch, so replaying a batch after a restart produces the same changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.dedup import POSITION_COLUMN, keep_first
from tillcast.operators.lookup import KeySet
from tillcast.session import checkpoint
from tillcast.sources.upserts import KeyedTable

SIGN_COLUMN = "sign"
REPLACED_COLUMN = "replaced"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def store_first_rows(table: KeyedTable, arrivals: DataFrame, version: int) -> None:
    """Deduplicate and upsert incoming rows, keeping the first row per key by export position.

    A row with an earlier position replaces the stored one, no matter how late it arrives. The previous row is
    saved in the ``replaced`` column, so it can be retracted without a second table scan.
    """
    if table.has(version):
        return
    deduped = keep_first(arrivals, table.keys)
    if table.has_earlier(version):
        deduped = checkpoint(deduped)
        existing = table.read(
            before=version, matching=KeySet(deduped.select(table.keys))
        )
        existing = existing.select(F.struct(*arrivals.columns).alias(REPLACED_COLUMN))
        joined = deduped.join(
            existing,
            [F.col(key).eqNullSafe(F.col(REPLACED_COLUMN)[key]) for key in table.keys],
            "left",
        )
        table.upsert(
            joined.filter(
                F.col(REPLACED_COLUMN).isNull()
                | (F.col(POSITION_COLUMN) < F.col(REPLACED_COLUMN)[POSITION_COLUMN])
            ),
            version,
        )
    else:
        table.upsert(
            deduped.withColumn(
                REPLACED_COLUMN, F.lit(None).cast(arrivals.schema.toNullable())
            ),
            version,
        )


def read_signed_changes(table: KeyedTable, version: int) -> DataFrame:
    """Return the rows ``store_first_rows`` wrote in a batch as insertions, and those they replaced as retractions."""
    added = table.changes(version)
    if not table.has_earlier(version):
        return union_signed_changes(added.drop(REPLACED_COLUMN))
    return union_signed_changes(
        added.drop(REPLACED_COLUMN),
        added.filter(F.col(REPLACED_COLUMN).isNotNull()).select(f"{REPLACED_COLUMN}.*"),
    )


def union_signed_changes(
    added: DataFrame, retracted: DataFrame | None = None
) -> DataFrame:
    """Union added rows (sign 1) and retracted rows (sign -1) into one DataFrame of change records."""
    changes = added.withColumn(SIGN_COLUMN, F.lit(1))
    return (
        changes
        if retracted is None
        else changes.unionByName(retracted.withColumn(SIGN_COLUMN, F.lit(-1)))
    )


def upsert_totals(table: KeyedTable, changes: DataFrame, version: int) -> None:
    """Add the signed measures in ``changes`` to the running totals of the affected keys.

    Measures should use exact types, such as integers or decimals, so that retractions leave no rounding error.
    """
    if table.has(version):
        return
    measures = [
        name for name in changes.columns if name not in (*table.keys, SIGN_COLUMN)
    ]
    totals = changes.groupBy(table.keys).agg(
        *[F.sum(F.col(name) * F.col(SIGN_COLUMN)).alias(name) for name in measures]
    )
    if table.has_earlier(version):
        deltas = checkpoint(totals)
        existing = table.read(
            before=version, matching=KeySet(deltas.select(table.keys))
        )
        totals = (
            deltas.unionByName(existing)
            .groupBy(table.keys)
            .agg(*[F.sum(name).alias(name) for name in measures])
        )
    table.upsert(totals, version)


def upsert_state(table: KeyedTable, updated: DataFrame, version: int) -> None:
    """Upsert the rows updated by a stateful query.

    A replayed batch must still be executed even if its rows are already stored, so that the state store commits.
    """
    if table.has(version):
        updated.write.format("noop").mode("overwrite").save()
    table.upsert(updated, version)


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch of ``stream_df``, resuming from the checkpoint in ``folder``.

    Without a trigger ``interval``, the query stops after processing all available data. Keys never expire, so
    state is kept on disk in RocksDB unless the session configures its own state store provider.
    """
    conf = stream_df.sparkSession.conf
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{folder}/progress")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    if conf.get(STATE_STORE_SETTING, None):
        return writer.start()
    conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE_SETTING)
