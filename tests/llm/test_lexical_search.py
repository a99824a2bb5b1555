"""Test lexical search against brute-force scoring of all query-document pairs."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    huge_text,
    generate_words,
    run_reference_sql,
    terms,
)
from tests.support import assert_same_rows, create_df, rows
from tillcast.llm import queries
from tillcast.llm.lexical_search import Bm25, NormBucketSearch, search
from tillcast.llm.term_vectors import SparseVectors

ITEMS_SCHEMA = "item_id string, text string"


def reference_search(docs, items, top_k, k1=20, b=50):
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    num_docs = len(term_freqs)
    total_length = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    terms_by_item = defaultdict(set)
    results = []
    norms = [
        100 - b + b * tf.total() * num_docs // total_length for _, tf in term_freqs
    ]
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))
    for item_id, query_terms in terms_by_item.items():
        idf = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        scores = [
            (
                -sum(
                    idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                    for t in query_terms
                    if t in tf
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(term_freqs, norms)
            if doc_id is not None
        ]
        top_hits = enumerate(sorted(scores)[:top_k], 1)
        results += [
            {"item_id": item_id, "rank": rank, "doc_id": doc_id, "score": -score}
            for rank, (score, doc_id) in top_hits
            if score
        ]
    return results


def to_sparse_vectors(matrix):
    row, term = np.nonzero(matrix)
    return SparseVectors(
        term, matrix[row, term], row.searchsorted(np.arange(len(matrix) + 1))
    )


def test_bucket_and_coordinate_pruning_skips_most_pairs_and_returns_exact_top_k():
    rng = np.random.default_rng(0)
    doc_vectors = (
        rng.integers(1, 9, (4000, 60))
        * (rng.random((4000, 60)) < 0.2)
        * rng.integers(1, 30, (4000, 1)) ** 2
    )
    doc_vectors[::50] = doc_vectors[doc_vectors.sum(axis=1).argmax()]
    query_vectors = rng.integers(1, 9, (40, 60)) * (rng.random((40, 60)) < 0.2)
    ids = rng.permutation(4000)
    searcher = NormBucketSearch(
        to_sparse_vectors(query_vectors), 60, 10, bucket_size=64
    )
    for batch in (slice(0, 2500), slice(2500, None)):
        searcher.visit(ids[batch], to_sparse_vectors(doc_vectors[batch]))
    expected = [
        (n, *hit)
        for n, scores in enumerate(query_vectors @ doc_vectors.T)
        for hit in sorted(zip(-scores, ids))[:10]
    ]
    assert (
        list(
            zip(
                searcher.leaders.queries, -searcher.leaders.scores, searcher.leaders.ids
            )
        )
        == expected
    )
    assert (
        searcher.visited < 0.4 * 40 * 4000
        and searcher.rescored < 0.2 * searcher.visited
    )


@pytest.mark.parametrize(
    ("scoring", "terms_per_block"),
    [(Bm25(20, 50), 10**6), (Bm25(0, 100), 150)],
    ids=str,
)
def test_ranking_handles_ties_edge_cases_and_column_collisions(
    spark, scoring, terms_per_block
):
    rng = random.Random(1)
    texts = [
        " ".join(generate_words(rng, rng.choice([2, 9, 40, 200]))) for _ in range(1300)
    ]
    docs = [
        *enumerate([*texts, *[texts[0]] * 30, *EDGE_CASE_TEXTS]),
        (None, texts[1]),
        (2, texts[2]),
        (-4, "ONE-two_é É"),
    ]
    items = [
        (f"q{n}", text)
        for n, text in enumerate([*texts[:6], *EDGE_CASE_TEXTS, "unheard-of"])
    ]
    items += [("q0", texts[0]), ("q1", "one"), (None, "ka"), (None, "lo")]
    docs_df = create_df(
        spark,
        "doc_id int, text string, score int, id int, item_id int",
        [(*doc, 1, 2, 3) for doc in docs],
    )
    result_df = search(
        docs_df.repartition(2),
        create_df(spark, ITEMS_SCHEMA, items),
        20,
        scoring,
        terms_per_block=terms_per_block,
    )
    assert_same_rows(
        result_df,
        reference_search(docs, items, 20, scoring.k1_tenths, scoring.b_percent),
    )


def test_long_text_is_not_truncated_as_document_or_query(spark):
    texts = [huge_text() + " finale", "ka lo", "other"]
    items = [("end", "Finale"), ("all", texts[0])]
    result_df = search(
        create_documents_df(spark, texts),
        create_df(spark, ITEMS_SCHEMA, items),
        5,
        Bm25(20, 50),
    )
    assert_same_rows(result_df, reference_search(list(enumerate(texts)), items, 5))


def test_empty_input_and_zero_weight_terms_return_no_results(spark):
    assert (
        rows(
            search(
                create_documents_df(spark, []),
                create_df(spark, ITEMS_SCHEMA, [("a", "word")]),
                5,
            )
        )
        == []
    )
    assert (
        rows(
            search(
                create_documents_df(spark, ["word"]),
                create_df(spark, ITEMS_SCHEMA, []),
                5,
            )
        )
        == []
    )
    assert (
        rows(
            search(
                create_documents_df(spark, ["word"] * 600),
                create_df(spark, ITEMS_SCHEMA, [("a", "word")]),
                5,
            )
        )
        == []
    )


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    result_df = queries.benchmark_matches(spark, corpus_dir)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, run_reference_sql(corpus_dir, "benchmark_matches"))
