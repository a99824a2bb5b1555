"""Distributed connected components, with each component labelled by its minimum vertex id."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.lookup import Lookup
from tillcast.session import checkpoint

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(id, component_id)`` for each vertex connected to a smaller one by ``edges``, which has two id columns.

    Each task contracts its partition of the edges into stars. Each edge is then redirected to its grandparent (pointer
    jumping), and the edges are repartitioned by their larger endpoint, until only disjoint stars remain. The edge count
    never grows, and to avoid skew the root of a large component is only used as an aggregation key or salted join key.
    """
    endpoints = F.greatest(*edges.columns).alias("id"), F.least(*edges.columns).alias(
        "component_id"
    )
    edges = checkpoint(
        edges.select(*endpoints).filter(F.col("id") != F.col("component_id"))
    )
    num_partitions = math.ceil(edges.count() / links_per_task)
    while num_partitions:
        stars = checkpoint(
            edges.repartition(num_partitions, "id").mapInArrow(
                _contract_edges, "id long, component_id long"
            )
        )
        roles = stars.toDF("vertex", "parent").union(
            stars.select("component_id", F.lit(None))
        )
        is_parent = F.max(F.col("parent").isNull()).cast("int")
        role_counts = roles.groupBy("vertex").agg(
            F.min("parent").alias("up"), (F.count("parent") + is_parent).alias("roles")
        )
        unconverged = Lookup(
            role_counts.filter("roles > 1").selectExpr("vertex AS component_id", "up"),
            ["component_id"],
        )
        if not unconverged.row_count:
            return stars
        edges = unconverged.attach(stars, spread_by=["id"]).selectExpr(
            "id", "coalesce(up, component_id) AS component_id"
        )
    return edges


def with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` by joining on ``id``. A row with no edges forms its own component."""
    return df.join(components, "id", "left").withColumn(
        "component_id", F.coalesce("component_id", "id")
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left``/``right`` pair and return updated ``labels``, the minimum vertex in each one's component."""
    while (differs := labels[left] != labels[right]).any():
        left = labels[left[differs]]
        right = labels[right[differs]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        ids, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = ids[merge_labels(np.arange(len(ids)), *indices.reshape(2, -1))]
        yield pa.record_batch(
            {"id": ids[ids != roots], "component_id": roots[ids != roots]}
        )
