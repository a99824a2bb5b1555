"""Look up corpus-wide counts for each row's tokens without shuffling one row per token.

Rows are hashed into *partitions* of bounded size (the ``lot`` column). Each partition pre-aggregates its tokens and
sends the distinct ones, packed in arrays, to the *bucket* that owns their hash range. Each bucket sums the counts
across partitions and returns the totals in request order. Even a token that appears in a third of all rows is
therefore sent only once per partition, and no token table is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.arrays import unpack_list_array, owners, to_list_array
from tillcast.llm.frames import hash_partition_id, compute_num_partitions

TOKENS_PER_TASK = 1 << 20

_REQUEST_SCHEMA = (
    "bucket int, asker int, tokens array<long>, counts array<long>, holders array<long>"
)
_RESPONSE_SCHEMA = "bucket int, asker int, counts array<long>, holders array<long>"
_NO_REQUESTER = -1
_NO_DOC_ID = np.iinfo(np.int64).max

TokenExtractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


class TokenCounts(NamedTuple):
    """A partition's tokens by row, their counts, and the minimum row id containing each repeated token (``holders``)."""

    tokens: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray
    holders: np.ndarray | None


def apply_with_counts(
    rows: DataFrame,
    tokens_of: TokenExtractor,
    finish: Callable[[pa.Table, TokenCounts], pa.Table],
    schema: str,
    *,
    total_tokens: int,
    counted_in: DataFrame | None = None,
    with_holders: bool = False,
    tokens_per_task: int = TOKENS_PER_TASK,
) -> DataFrame:
    """Call ``finish`` on each partition of ``rows`` with its token counts. Tokens must be well-mixed 64-bit hashes.

    Counts are computed from ``rows``, unless ``counted_in`` provides a lookup table of ``token`` and ``count``.
    ``with_holders`` requires an ``id`` column. ``total_tokens`` is only used to size the partitions and buckets.
    """
    num_partitions = compute_num_partitions(
        rows.sparkSession, total_tokens, tokens_per_task
    )
    # Exclude doubles from the partition key: their last bit may differ when a task is retried on another machine.
    partitioned = rows.withColumn(
        "lot",
        hash_partition_id(
            num_partitions, *[name for name, dtype in rows.dtypes if dtype != "double"]
        ),
    )
    occurrence_weight = int(counted_in is None)

    def request_counts(partition: pa.Table) -> pa.Table:
        tokens, offsets = tokens_of(partition)
        doc_ids = partition["id"].to_numpy()[owners(offsets)] if with_holders else None
        distinct, _, counts, doc_ids = _aggregate_counts(
            tokens, occurrence_weight, doc_ids
        )
        return _build_requests(
            partition["lot"][0].as_py(), num_partitions, distinct, counts, doc_ids
        )

    def emit_lookup_counts(batches):
        for batch in batches:
            distinct, _, counts, _ = _aggregate_counts(
                batch["token"].to_numpy(), batch["count"].to_numpy(), None
            )
            yield from _build_requests(
                _NO_REQUESTER, num_partitions, distinct, counts, None
            ).to_batches()

    def build_responses(bucket: pa.Table) -> pa.Table:
        tokens, offsets = unpack_list_array(bucket["tokens"])
        doc_ids = unpack_list_array(bucket["holders"])[0] if with_holders else None
        _, inverse, counts, doc_ids = _aggregate_counts(
            tokens, unpack_list_array(bucket["counts"])[0], doc_ids
        )
        doc_ids = np.where(counts > 1, doc_ids, 0)[inverse] if with_holders else None
        columns = {
            "counts": to_list_array(counts[inverse], offsets),
            "holders": _lists_or_nulls(doc_ids, offsets),
        }
        return pa.table(
            {"bucket": bucket["bucket"], "asker": bucket["asker"]} | columns
        )

    def finalize_partition(partition: pa.Table, responses: pa.Table) -> pa.Table:
        tokens, offsets = tokens_of(partition)
        inverse = np.unique(tokens, return_inverse=True)[1]
        responses = responses.sort_by("bucket")
        doc_ids = (
            unpack_list_array(responses["holders"])[0][inverse]
            if with_holders
            else None
        )
        return finish(
            partition,
            TokenCounts(
                tokens,
                offsets,
                unpack_list_array(responses["counts"])[0][inverse],
                doc_ids,
            ),
        )

    requests = partitioned.groupBy("lot").applyInArrow(request_counts, _REQUEST_SCHEMA)
    if counted_in is not None:
        requests = requests.union(
            counted_in.select("token", "count").mapInArrow(
                emit_lookup_counts, _REQUEST_SCHEMA
            )
        )
    responses = (
        requests.groupBy("bucket")
        .applyInArrow(build_responses, _RESPONSE_SCHEMA)
        .filter(f"asker != {_NO_REQUESTER}")
    )
    return (
        partitioned.toDF(*partitioned.columns)
        .groupBy("lot")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(finalize_partition, schema)
    )


def _aggregate_counts(
    tokens: np.ndarray, counts: np.ndarray | int, doc_ids: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct tokens, the inverse indices, and each token's total count and minimum document id."""
    distinct, inverse = np.unique(tokens, return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    min_doc_ids = None
    np.add.at(sums, inverse, counts)
    if doc_ids is not None:
        np.minimum.at(
            min_doc_ids := np.full(len(distinct), _NO_DOC_ID), inverse, doc_ids
        )
    return distinct, inverse, sums, min_doc_ids


def _build_requests(
    requester_id: int,
    num_buckets: int,
    tokens: np.ndarray,
    counts: np.ndarray,
    doc_ids: np.ndarray | None,
) -> pa.Table:
    """Build one request row per bucket. Buckets own ascending hash ranges, so responses align with the sorted tokens."""
    bucket_ids, starts = np.unique(
        ((tokens >> 32) + (1 << 31)) * num_buckets >> 32, return_index=True
    )
    offsets = np.append(starts, len(tokens))
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int32),
            "asker": np.full(len(bucket_ids), requester_id, np.int32),
            "tokens": to_list_array(tokens, offsets),
            "counts": to_list_array(counts, offsets),
            "holders": _lists_or_nulls(doc_ids, offsets),
        }
    )


def _lists_or_nulls(values: np.ndarray | None, offsets: np.ndarray) -> pa.Array:
    return (
        pa.nulls(len(offsets) - 1, pa.list_(pa.int64()))
        if values is None
        else to_list_array(values, offsets)
    )
