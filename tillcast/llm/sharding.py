"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A row is assigned to the first node clockwise from its key's hash
whose shard is not full. No shard exceeds its capacity, and adding a shard reassigns few rows.

Rows are assigned in ring order, so all rows between two nodes go to the same shard until it fills up. Assignment
therefore needs only the row count per node, and a row's rank in that order determines its shard and slot.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.batches import splitmix64
from tillcast.llm.frames import pack_row, unpack_row
from tillcast.operators.lookup import Lookup
from tillcast.operators.ranking import number_rows
from tillcast.session import checkpoint_as_table

VIRTUAL_NODES = 256


class ConsistentHashRing:
    """Sorted virtual node hashes (``points``) and their shards (``owners``). Hashes are derived from the shard id."""

    def __init__(self, num_shards: int, virtual_nodes: int = VIRTUAL_NODES):
        owners, replicas = np.divmod(
            np.arange(num_shards * virtual_nodes), virtual_nodes
        )
        points = splitmix64(splitmix64(owners + 1) + replicas)
        self.points = np.sort(points)
        self.owners = owners[np.argsort(points)]

    def walk(
        self, node_counts: Iterable[tuple[int, int]], capacities: Sequence[int]
    ) -> np.ndarray:
        """Assign the rows of each ``(node, count)`` in order, returning runs of (start rank, shard, start slot)."""
        owners = self.owners.tolist()
        loads = [0] * len(capacities)
        runs = []
        rank = 0
        for node, remaining in node_counts:
            while remaining:
                shard = owners[node % len(owners)]
                if num_assigned := min(remaining, capacities[shard] - loads[shard]):
                    runs.append((rank, shard, loads[shard]))
                    loads[shard] += num_assigned
                    rank = rank + num_assigned
                    remaining = remaining - num_assigned
                node += 1
        return np.array(runs, np.int64).reshape(-1, 3)


def shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's row limit: the mean load times ``1 + slack``, or an even split if ``slack`` is zero."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    order_by: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's position in its shard), both zero-based and contiguous.

    Without ``slack``, shard sizes differ by at most one; more slack reassigns fewer rows when shards are added. Rows
    that share a key are assigned first, sorted by ``order_by``, so they are co-located unless their shard fills up.
    Null is treated as a regular key, and duplicate rows each get a slot. Existing ``shard`` and ``slot`` columns are
    replaced and all others are preserved. Empty input gives empty output. At most two counts per virtual node are
    collected to the driver.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be a shard and a virtual node at least, and slack cannot be negative."
        )
    ring = ConsistentHashRing(num_shards, virtual_nodes)
    keyed = df.select(
        pack_row(df), F.xxhash64(key).alias("point"), F.col(order_by).alias("tie")
    )
    keyed = checkpoint_as_table(keyed)
    duplicate_keys = Lookup(
        keyed.groupBy("point").count().filter("count > 1"), ["point"]
    )
    flagged = (
        duplicate_keys.attach(keyed, spread_by=["tie"])
        .withColumn("alone", F.col("count").isNull())
        .drop("count")
    )

    next_node = F.arrow_udf(
        lambda points: pa.array(ring.points.searchsorted(points.to_numpy())), "long"
    )
    counts_df = flagged.groupBy("alone", next_node("point")).count()
    node_counts = [(node, count) for _, node, count in sorted(counts_df.collect())]
    num_rows = sum(count for _, count in node_counts)
    start_ranks, run_shards, start_slots = ring.walk(
        node_counts, shard_capacities(num_rows, num_shards, slack)
    ).T

    def lookup_assignments(ranks: pa.Array) -> pa.Array:
        run_idx = start_ranks.searchsorted(ranks.to_numpy(), "right") - 1
        slots = start_slots[run_idx] + ranks.to_numpy() - start_ranks[run_idx]
        return pa.StructArray.from_arrays(
            [run_shards[run_idx].astype(np.int32), slots], ["shard", "slot"]
        )

    ranked = number_rows(
        flagged, ["alone", "point", "tie"], "turn", start=0, as_type="long"
    )
    assigned = ranked.select(
        "row",
        F.arrow_udf(lookup_assignments, "shard int, slot long")("turn").alias("seat"),
    )
    return unpack_row(assigned.select("row", "seat.*"), "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet to a new ``path``, partitioned by shard and sorted by slot. Large shards span multiple tasks."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
