"""Exact top-k lexical search using maximum inner product search with norm buckets (LEMP: Teflioudi et al., 2015).

Documents are vectors of BM25 *impacts*, queries are vectors of term weights, and the score is their integer inner
product. Each task sorts its documents by descending vector norm and scans them in buckets, tracking the current top k
for each query. The lowest of those scores is the query's pruning *threshold*:

1. Skip a bucket if, by the Cauchy-Schwarz inequality, its largest-norm vector cannot reach the threshold.
2. In the remaining buckets, compute partial scores over the query's highest-contributing (*focus*) coordinates. Bound
   the contribution of the other coordinates by their maxima in the bucket and by the residual norms of both vectors.
3. Compute exact scores for the candidates that could still reach the threshold.

Queries are broadcast in blocks of bounded size. Only each task's top hits are shuffled, never the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    unpack_list_array,
    lengths_to_offsets,
    owners,
    segment_sums,
    split_by_cost,
)
from tillcast.llm.frames import hash_partition_id, top_k_per_group
from tillcast.llm.term_vectors import TERM_SEPARATORS, TopKMatches, SparseVectors
from tillcast.llm.texts import WordBatch, slice_batches, text_or_empty
from tillcast.session import checkpoint_as_table

# These limit broadcast size and task memory. They do not affect the result.
TERMS_PER_BLOCK = 1 << 18
IMPACTS_PER_BATCH = 1 << 21
BUCKET_SIZE = 512

# A query's lowest-contributing coordinates are excluded from the focus set as long as their combined upper bound
# stays within this fraction of its threshold.
_UNFOCUSED_FRACTION = 0.3
_CELLS_PER_STRIP = 1 << 20
_BOUND_SLACK = 1 + 1e-6


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, with k1 in tenths and b in percent.

    ``num_docs`` counts documents with at least one term, and ``total_terms`` counts all their term occurrences.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 cannot be negative, and b must be from 0 to 100 percent."
            )

    def weight(self, doc_freq: int, num_docs: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def impacts(
        self,
        term_freqs: SparseVectors,
        doc_lengths: np.ndarray,
        num_docs: int,
        total_terms: int,
    ) -> SparseVectors:
        """Return saturated term frequencies, in millionths, given each document's length in terms."""
        length_norms = [
            100 - self.b_percent + self.b_percent * length * num_docs // total_terms
            for length in doc_lengths.tolist()
        ]
        damping = self.k1_tenths * np.array(length_norms, np.int64).repeat(
            np.diff(term_freqs.offsets)
        )
        return term_freqs._replace(
            values=1_000_000_000
            * term_freqs.values
            // (1000 * term_freqs.values + damping)
        )


def search(
    docs_df: DataFrame,
    queries_df: DataFrame,
    count: int,
    scoring: Bm25 = Bm25(),
    *,
    key: str = "doc_id",
    query_key: str = "item_id",
    text: str = "text",
    query_text: str = "text",
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``count`` documents with a positive score for each query.

    The output columns are ``query_key``, ``rank`` (1-based), ``key`` and ``score``.

    Terms are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased, compared as 64-bit
    hashes. Texts are not truncated, and null or empty text has no terms. Terms are deduplicated within a query. Ties
    are broken by the integer ``key``. Duplicate documents are counted and ranked separately; documents with a null key
    contribute to the statistics but are never returned. Query rows with the same key, including null, are merged into
    one query. Other columns are ignored, and the result is empty if either input is empty.
    """
    texts_df = docs_df.select(
        F.col(key).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    query_terms_df = queries_df.select(
        F.col(query_key).alias("query"), text_or_empty(query_text).alias("text")
    )
    query_terms_df = checkpoint_as_table(
        query_terms_df.mapInArrow(
            _extract_query_terms, f"query {query_terms_df.dtypes[0][1]}, term long"
        ).distinct()
    )
    num_terms, num_queries = query_terms_df.agg(
        F.count("*"), F.count_distinct("query")
    ).first()
    num_blocks = max(
        math.ceil((num_terms + num_queries * count / 8) / terms_per_block), 1
    )
    hit_dfs = [
        _search_query_block(
            texts_df,
            query_terms_df.where(hash_partition_id(num_blocks, "query") == n),
            count,
            scoring,
        )
        for n in range(num_blocks)
    ]
    ranked_df = top_k_per_group(
        reduce(DataFrame.union, hit_dfs),
        ["query"],
        [F.desc("score"), "id"],
        count,
        "id",
    )
    return ranked_df.select(
        F.col("query").alias(query_key), "rank", F.col("id").alias(key), "score"
    )


def _search_query_block(
    texts_df: DataFrame, query_terms_df: DataFrame, count: int, scoring: Bm25
) -> DataFrame:
    """Return each task's top hits for one query block. Document vectors include only the block's query terms."""
    sc = texts_df.sparkSession.sparkContext
    block = (
        query_terms_df.groupBy("query")
        .agg(F.collect_list("term").alias("terms"))
        .toArrow()
    )
    hashes, offsets = unpack_list_array(block["terms"])
    vocabulary, term_ids = np.unique(hashes, return_inverse=True)
    vocabulary_bc = sc.broadcast(vocabulary)
    schema = "id long, size long, terms array<int>, counts array<int>"
    vectors_df = checkpoint_as_table(
        texts_df.mapInArrow(partial(_count_terms, vocabulary_bc), schema).where(
            "size > 0"
        )
    )
    vocabulary_bc.destroy()

    num_docs, total_terms = vectors_df.agg(F.count("*"), F.sum("size")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, doc_freq in (
        vectors_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        weights[term] = scoring.weight(doc_freq, num_docs)
    queries_bc = sc.broadcast(
        (block["query"], (term_ids, weights[term_ids], offsets), len(vocabulary))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_keys, query_arrays, vocab_size = queries_bc.value
        searcher = NormBucketSearch(SparseVectors(*query_arrays), vocab_size, count)
        for table in _coalesce_batches(batches):
            term_freqs = SparseVectors.of_lists(table["terms"], table["counts"])
            impacts = scoring.impacts(
                term_freqs, table["size"].to_numpy(), num_docs, total_terms
            )
            searcher.visit(table["id"].to_numpy(), impacts)
        top_k = searcher.leaders
        yield from pa.table(
            {
                "query": query_keys.take(top_k.queries),
                "id": top_k.ids,
                "score": top_k.scores,
            }
        ).to_batches()

    candidates_df = vectors_df.where("id IS NOT NULL AND size(terms) > 0")
    hits_df = checkpoint_as_table(
        candidates_df.mapInArrow(
            search_partition,
            f"query {query_terms_df.dtypes[0][1]}, id long, score long",
        )
    )
    queries_bc.destroy()
    return hits_df


class _NormBucket(NamedTuple):
    """Documents with similar norms: their IDs, squared norms, posting lists and the maximum impact of each term."""

    ids: np.ndarray
    squares: np.ndarray
    postings: SparseVectors
    peaks: np.ndarray


class NormBucketSearch:
    """Incremental top-k search for a set of queries.

    ``visited`` counts the query-document pairs that survive bucket pruning, and ``rescored`` those scored exactly.
    """

    def __init__(
        self,
        queries: SparseVectors,
        vocab_size: int,
        count: int,
        bucket_size: int = BUCKET_SIZE,
    ):
        self.queries = queries
        self.width = vocab_size
        self.bucket_size = bucket_size
        self.leaders = TopKMatches(queries.count, count, 0)
        self.lengths = np.sqrt(queries.squares())
        self.visited = self.rescored = 0

    def visit(self, doc_ids: np.ndarray, impacts: SparseVectors) -> None:
        """Search a batch of documents and update each query's top-k matches."""
        squared_norms = impacts.squares()
        for rows in np.split(
            np.argsort(-squared_norms),
            range(self.bucket_size, len(doc_ids), self.bucket_size),
        ):
            active_queries = np.flatnonzero(
                self.lengths * math.sqrt(squared_norms[rows[0]]) * _BOUND_SLACK
                >= self.leaders.bars
            )
            if not len(active_queries):
                break
            bucket_impacts = impacts.pick(rows)
            max_impacts = np.zeros(self.width, np.int64)
            np.maximum.at(max_impacts, bucket_impacts.terms, bucket_impacts.values)
            bucket = _NormBucket(
                doc_ids[rows],
                squared_norms[rows],
                bucket_impacts.inverted(self.width),
                max_impacts,
            )
            costs = segment_sums(
                np.diff(bucket.postings.offsets)[self.queries.terms],
                self.queries.offsets,
            ) + len(rows)
            for chunk in split_by_cost(costs[active_queries], _CELLS_PER_STRIP):
                self._search(bucket, active_queries[chunk])

    def _search(self, bucket: _NormBucket, query_indices: np.ndarray) -> None:
        queries = self.queries.pick(query_indices)
        thresholds = np.maximum(self.leaders.bars[query_indices], 1)
        query_rows = owners(queries.offsets)
        term_bounds = queries.values * bucket.peaks[queries.terms]
        order = np.lexsort((term_bounds, query_rows))
        prefix_sums = lengths_to_offsets(term_bounds[order])
        focus = order[
            prefix_sums[1:] - prefix_sums[queries.offsets[query_rows]]
            > _UNFOCUSED_FRACTION * thresholds[query_rows]
        ]
        residual_queries = queries._replace(values=queries.values.copy())
        residual_queries.values[focus] = term_bounds[focus] = 0

        shape = (len(query_indices), len(bucket.ids))
        postings = bucket.postings.pick(queries.terms[focus])
        query_entries = focus[owners(postings.offsets)]
        flat_indices = query_rows[query_entries] * shape[1] + postings.terms
        impacts = postings.values.astype(float)
        partial_scores, focus_squared_norms = (
            np.bincount(flat_indices, impacts * factor, math.prod(shape)).reshape(shape)
            for factor in (queries.values[query_entries], impacts)
        )
        norm_bounds = np.sqrt(
            (bucket.squares * _BOUND_SLACK - focus_squared_norms)
            * residual_queries.squares()[:, None]
        )
        upper_bounds = partial_scores + np.minimum(
            norm_bounds, segment_sums(term_bounds, queries.offsets)[:, None]
        )
        candidate_queries, candidate_docs = np.nonzero(
            upper_bounds * _BOUND_SLACK >= thresholds[:, None]
        )
        self.visited, self.rescored = (
            self.visited + upper_bounds.size,
            self.rescored + len(candidate_docs),
        )
        for chunk in split_by_cost(
            np.diff(queries.offsets)[candidate_queries], _CELLS_PER_STRIP
        ):
            scores = _compute_exact_scores(
                queries.pick(candidate_queries[chunk]), candidate_docs[chunk], bucket
            )
            self.leaders.offer(
                query_indices[candidate_queries[chunk]],
                bucket.ids[candidate_docs[chunk]],
                scores,
            )


def _compute_exact_scores(
    queries: SparseVectors, doc_rows: np.ndarray, bucket: _NormBucket
) -> np.ndarray:
    """Return the integer inner product of each query with the bucket document at its entry in ``doc_rows``."""
    postings = bucket.postings
    num_docs = len(bucket.ids)
    posting_keys = owners(postings.offsets) * num_docs + postings.terms
    lookup_keys = queries.terms * num_docs + doc_rows[owners(queries.offsets)]
    indices = np.minimum(posting_keys.searchsorted(lookup_keys), len(posting_keys) - 1)
    return segment_sums(
        queries.values
        * postings.values[indices]
        * (posting_keys[indices] == lookup_keys),
        queries.offsets,
    )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        terms = WordBatch(batch["text"], TERM_SEPARATORS)
        yield pa.record_batch(
            {"query": batch["query"].take(owners(terms.offsets)), "term": terms.hashes}
        )


def _count_terms(
    known: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = pd.Index(known.value)
    for batch in slice_batches(batches):
        terms = WordBatch(batch["text"], TERM_SEPARATORS)
        term_freqs = SparseVectors.counting(
            vocabulary.get_indexer(terms.hashes), terms.offsets
        )
        columns = [batch["id"], np.diff(terms.offsets), *term_freqs.as_lists()]
        yield pa.record_batch(columns, ["id", "size", "terms", "counts"])


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_impacts = [], 0
    for batch in batches:
        buffer.append(batch)
        num_impacts += len(batch["terms"].flatten())
        if num_impacts >= IMPACTS_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer, num_impacts = [], 0
    if num_impacts:
        yield pa.Table.from_batches(buffer)
