"""Cosine nearest neighbour search using randomly rotated one-bit codes (RaBitQ: Gao and Long, 2024).

Each unit vector is mean-centred, randomly rotated and quantized to its sign bits. These bits and three scalars give
an unbiased estimate of its cosine similarity to any query, along with an error bound. The exact similarity is computed
only if the upper bound could still place the vector in the top k.

The index is searched in place. Queries are broadcast in blocks of bounded size, and tasks emit only ids and scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.arrays import unpack_binary_array, to_binary_array
from tillcast.llm.frames import hash_partition_id
from tillcast.llm.term_vectors import TopKMatches
from tillcast.llm.vectors import unit_vectors, valid_vector_or_null, vector_matrix
from tillcast.session import checkpoint_as_table

CODE_BITS = 256

# Size of one broadcast query block, counted in 8-byte values (vector components plus results).
VALUES_PER_QUERY_BLOCK = 1 << 22

# Error bound in standard deviations. A neighbour is missed only if its similarity is underestimated by more than this.
CONFIDENCE = 3.5

_STRIP_ROWS, _CODES_PER_STEP = 128, 8192
_SEEDS_PER_NEIGHBOUR = 6
_RERANK_VALUES = 1 << 20
_ROUNDING_TOLERANCE = 1e-5
_CODE_SCHEMA = "code binary, scale double, shift double, error double"


@dataclass(frozen=True)
class Quantizer:
    """Centroid and rotation matrix for vectors of a given dimension. Vectors shorter than ``bits`` are zero-padded."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def draw(cls, centre: np.ndarray, bits: int, seed: int) -> Quantizer:
        """Create a quantizer with a uniformly random rotation."""
        code_bits = 64 * math.ceil(max(bits, len(centre)) / 64)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((code_bits, len(centre)))
        )
        return cls(centre, (q * np.sign(r.diagonal())).T)

    def encode(self, normalized: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Encode unit vectors as packed sign bits, with correction and error factors for similarity estimates."""
        residual = normalized - self.centre
        code_bits = self.rotation.shape[1]
        rotated = residual @ self.rotation
        squared_norm = (residual * residual).sum(axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norm, l1_norm, out=np.zeros(len(normalized)), where=l1_norm > 0
        )
        return {
            "code": to_binary_array(
                np.packbits(rotated > 0),
                np.arange(len(normalized) + 1) * code_bits // 8,
            ),
            "scale": scale,
            "shift": residual @ self.centre,
            "error": np.sqrt(
                np.maximum(code_bits * scale**2 - squared_norm, 0) / (code_bits - 1)
            ),
        }

    def estimator(self, codes: pa.Table):
        """Return a function that estimates cosine similarities and standard errors for unit queries against ``codes``.

        The inverse rotation is applied to the signs once, so an estimate costs one product per dimension, not per bit.
        """
        scale, shift, error = (
            codes[name].to_numpy().astype(np.float32)
            for name in ("scale", "shift", "error")
        )
        bits = np.unpackbits(unpack_binary_array(codes["code"])[0]).reshape(
            len(codes), -1
        )
        decoded = (
            self.rotation.astype(np.float32)
            @ (2 * bits.T.astype(np.float32) - 1)
            * scale
        )

        def estimate(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            residual = queries - self.centre
            cosines = residual.astype(np.float32) @ decoded + shift
            cosines += (queries @ self.centre).astype(np.float32)[:, None]
            return cosines, np.outer(
                np.linalg.norm(residual, axis=1).astype(np.float32), error
            )

        return estimate


class OneBitIndex:
    """Index that stores the valid vectors of ``embeddings`` with their one-bit codes. ``key`` must be an integer column.

    Rows with a null key or a null, empty, zero or non-finite vector are dropped from both the index and the queries.
    Only vectors of the same dimension are compared. Duplicate rows are indexed separately. Other columns are ignored.
    Searching an empty index returns no rows.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
        bits: int = CODE_BITS,
        seed: int = 0,
    ):
        self.key, self.vector = key, vector
        valid_df = self._usable(embeddings)
        sums_df = valid_df.mapInArrow(
            _compute_partial_sums, "dimension int, axis long, total double, count long"
        )
        totals_df = sums_df.groupBy("dimension", "axis").agg(
            F.sum("total").alias("total"), F.sum("count").alias("count")
        )
        self.sizes, quantizers = {}, {}
        for dimension, axis_totals in _group_by_dimension(
            totals_df.toArrow().sort_by("axis")
        ):
            self.sizes[dimension] = num_vectors = axis_totals["count"][0].as_py()
            quantizers[dimension] = Quantizer.draw(
                axis_totals["total"].to_numpy() / num_vectors, bits, seed
            )
        self.quantizers = quantizers

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dimension, group in _group_by_dimension(batch):
                    codes = quantizers[dimension].encode(unit_vectors(group["vector"]))
                    yield pa.record_batch(
                        dict(zip(group.column_names, group.columns)) | codes
                    )

        input_schema = ", ".join(" ".join(column) for column in valid_df.dtypes)
        self.table = checkpoint_as_table(
            valid_df.mapInArrow(encode_batches, f"{input_schema}, {_CODE_SCHEMA}")
        )

    def search(
        self,
        queries: DataFrame,
        count: int,
        *,
        confidence: float = CONFIDENCE,
        block_values: int = VALUES_PER_QUERY_BLOCK,
    ) -> DataFrame:
        """Return the top ``count`` neighbours found per query: ``query_id``, 1-based ``rank``, the key and ``score``.

        ``queries`` must have the index's key and vector columns. The score is the exact double-precision cosine
        similarity. Ties are broken by ascending key, and self-matches (same key) are excluded. Queries are deduplicated
        by key, keeping the smallest vector. The index is scanned once per query block and is never shuffled.
        """
        query_df = (
            self._usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
        )
        query_df = query_df.withColumn("dimension", F.size("vector")).filter(
            F.col("dimension").isin(list(self.sizes))
        )
        query_df = checkpoint_as_table(query_df)
        num_blocks = math.ceil(
            (query_df.agg(F.sum(F.col("dimension") + 3 * count)).first()[0] or 1)
            / block_values
        )

        def search_block(block_id: int) -> DataFrame:
            block = query_df.sparkSession.sparkContext.broadcast(
                query_df.filter(
                    hash_partition_id(num_blocks, "id") == block_id
                ).toArrow()
            )
            scan_partition = partial(
                _search_codes, self.quantizers, block, count, confidence
            )
            hits_df = checkpoint_as_table(
                self.table.mapInArrow(
                    scan_partition, "query_id long, id long, score double"
                )
            )
            block.destroy()
            return hits_df

        candidates_df = reduce(DataFrame.union, map(search_block, range(num_blocks)))
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), F.col("id").alias(self.key), "score"
        )
        return ranked_df.filter(F.col("rank") <= count)

    def _usable(self, df: DataFrame) -> DataFrame:
        vectors_df = df.select(
            F.col(self.key).cast("long").alias("id"),
            valid_vector_or_null(df, self.vector).alias("vector"),
        )
        return vectors_df.dropna().withColumn("dimension", F.size("vector"))


class NeighbourScanner:
    """Running top-k neighbours for a small batch of same-dimension queries. ``reranked`` counts exact comparisons."""

    def __init__(self, queries: pa.Table, count: int, confidence: float = CONFIDENCE):
        self.ids, (self.vectors, self.lengths) = queries[
            "id"
        ].to_numpy(), vector_matrix(queries["vector"])
        self.leaders = TopKMatches(len(queries), count, -np.inf)
        self.confidence = confidence
        self.reranked = 0

    def visit(
        self,
        batch: pa.RecordBatch,
        estimate: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    ) -> None:
        """Update the top k from a batch of indexed rows, reranking the best estimates first to prune more of the rest."""
        cosines, errors = estimate(self.vectors / self.lengths[:, None])
        cosines[self.ids[:, None] == batch["id"].to_numpy()] = -np.inf
        upper_bounds = cosines + self.confidence * errors + _ROUNDING_TOLERANCE
        num_seeds = min(_SEEDS_PER_NEIGHBOUR * self.leaders.count, len(batch))
        is_seed = (
            cosines >= np.partition(cosines, -num_seeds, axis=1)[:, -num_seeds, None]
        )
        for mask in (is_seed, ~is_seed):
            pairs = np.argwhere(mask & (upper_bounds > self.leaders.bars[:, None]))
            for chunk in np.array_split(
                pairs, len(pairs) * self.vectors.shape[1] // _RERANK_VALUES + 1
            ):
                if len(chunk):
                    self._rerank(batch, *chunk.T)

    def _rerank(
        self, batch: pa.RecordBatch, query_indices: np.ndarray, row_indices: np.ndarray
    ) -> None:
        unique_rows, inverse = np.unique(row_indices, return_inverse=True)
        vectors, norms = vector_matrix(batch["vector"].take(unique_rows))
        scores = (self.vectors[query_indices] * vectors[inverse]).sum(axis=1) / (
            self.lengths[query_indices] * norms[inverse]
        )
        self.leaders.offer(query_indices, batch["id"].to_numpy()[row_indices], scores)
        self.reranked += len(row_indices)


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    dimensions = rows["dimension"].to_numpy()
    return (
        (dimension, rows.filter(dimensions == dimension))
        for dimension in np.unique(dimensions).tolist()
    )


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimension, group in _group_by_dimension(batch):
            sums = {
                "total": unit_vectors(group["vector"]).sum(axis=0),
                "count": np.full(dimension, len(group)),
            }
            group_keys = {
                "dimension": np.full(dimension, dimension, np.int32),
                "axis": np.arange(dimension),
            }
            yield pa.record_batch(group_keys | sums)


def _search_codes(
    quantizers: Mapping[int, Quantizer],
    queries: Broadcast,
    count: int,
    confidence: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's nearest neighbours within one partition of the index."""
    scanners = {
        dimension: [
            NeighbourScanner(group[i : i + _STRIP_ROWS], count, confidence)
            for i in range(0, len(group), _STRIP_ROWS)
        ]
        for dimension, group in _group_by_dimension(queries.value)
    }
    for chunk in (
        batch[i : i + _CODES_PER_STEP]
        for batch in batches
        for i in range(0, len(batch), _CODES_PER_STEP)
    ):
        for dimension, group in _group_by_dimension(chunk):
            estimate = quantizers[dimension].estimator(group)
            for scanner in scanners.get(dimension, ()):
                scanner.visit(group, estimate)
    for scanner in chain(*scanners.values()):
        top_k = scanner.leaders
        yield pa.record_batch(
            {
                "query_id": scanner.ids[top_k.queries],
                "id": top_k.ids,
                "score": top_k.scores,
            }
        )
