"""Test both pruning indexes against brute force on small matrices with many ties, duplicates and all-zero rows."""

from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.test_lexical_search import to_sparse_vectors
from tillcast.llm.block_max import COSINE_DECIMALS, BlockMaxIndex
from tillcast.llm.lexical_search import NormBucketSearch

WIDTH = 6

SIZES = st.integers(1, 7)


def matrix_strategy(*values):
    shapes = st.tuples(st.integers(1, 24), st.just(WIDTH))
    return arrays(
        np.int64, shapes, elements=st.sampled_from([0, 0, *values]), fill=st.nothing()
    )


def brute_force_top_k(scores, ids, top_k):
    return [
        sorted((-score, doc_id) for score, doc_id in zip(row, ids) if score > 0)[:top_k]
        for row in scores
    ]


def normalise_rows(matrix):
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


@settings(deadline=None, database=None, max_examples=300)
@given(
    matrix_strategy(1, 333_333, 999_999, 1_000_000),
    matrix_strategy(1, 693, 25_000),
    SIZES,
    SIZES,
    SIZES,
    st.integers(0, 99),
)
def test_norm_bucket_search_is_exact_for_any_batching(
    doc_vectors, query_vectors, top_k, bucket_size, num_batches, seed
):
    ids = np.random.default_rng(seed).permutation(len(doc_vectors)) - 3
    searcher = NormBucketSearch(
        to_sparse_vectors(query_vectors), WIDTH, top_k, bucket_size
    )
    for batch in np.array_split(
        np.arange(len(doc_vectors)), min(num_batches, len(doc_vectors))
    ):
        searcher.visit(ids[batch], to_sparse_vectors(doc_vectors[batch]))
    expected = [
        (query_id, *hit)
        for query_id, hits in enumerate(
            brute_force_top_k(query_vectors @ doc_vectors.T, ids, top_k)
        )
        for hit in hits
    ]
    assert (
        list(
            zip(
                searcher.leaders.queries, -searcher.leaders.scores, searcher.leaders.ids
            )
        )
        == expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    matrix_strategy(1, 2, 1000),
    matrix_strategy(1, 2, 1000),
    SIZES,
    SIZES,
    st.integers(0, 99),
)
def test_block_max_index_is_exact_for_any_example_order(
    examples, query_vectors, top_k, block_size, seed
):
    examples, query_vectors, order = (
        normalise_rows(examples),
        normalise_rows(query_vectors),
        np.random.default_rng(seed).permutation(len(examples)),
    )
    neighbour_ids, scores, offsets = BlockMaxIndex(
        to_sparse_vectors(examples), WIDTH, order, block_size
    ).nearest(to_sparse_vectors(query_vectors), top_k)
    cosines = sum(
        np.outer(*columns) for columns in zip(query_vectors.T, examples.T)
    ).round(COSINE_DECIMALS)
    hits = list(zip(-scores, neighbour_ids))
    assert [hits[start:end] for start, end in pairwise(offsets)] == brute_force_top_k(
        cosines, range(len(examples)), top_k
    )
