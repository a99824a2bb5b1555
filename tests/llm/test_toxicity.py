"""Test the toxicity scorer: exact nearest neighbours, learned vocabulary, and accuracy on held-out labels."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    huge_text,
    is_held_out,
    generate_words,
    read_sample_table,
    terms,
    copy_with_flipped_holdout_labels,
)
from tests.llm.test_lexical_search import to_sparse_vectors
from tests.support import collect_column, create_df, rows
from tillcast.llm import queries
from tillcast.llm.block_max import BlockMaxIndex
from tillcast.llm.toxicity import (
    STEM_BYTES,
    HashedTerms,
    fit_toxicity_model,
    with_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Insults made up for the test.
INSULTS = ["grobnik", "zurgle", "fnord", "blägg", "quazzy", "wretchox"]


@pytest.fixture(scope="module")
def texts():
    """Every fourth text has insults. Forty of those are shuffled duplicates with benign words found nowhere else."""
    rng = random.Random(0)
    docs = [
        [
            *generate_words(rng, rng.randint(5, 300)),
            *rng.choices(INSULTS, k=rng.randint(1, 4) * (doc_id % 4 == 0)),
        ]
        for doc_id in range(800)
    ]
    docs[:160:4] = [["fnord", "zurgle", "meadow", "picnic", "sunshine"]] * 40
    return [" ".join(rng.sample(words, len(words))) for words in docs]


@pytest.fixture(scope="module")
def model(spark, texts):
    return fit_toxicity_model(
        create_documents_df(spark, texts),
        create_df(spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(600)]),
    )


def test_index_skips_most_blocks_and_returns_exact_neighbours():
    rng = np.random.default_rng(0)
    matrix = rng.random((3100, 200)) * (rng.random((3100, 200)) < 0.01) * 0.3
    matrix[np.arange(3100), rng.integers(0, 200, 3100)] = 1
    matrix[::40] = matrix[-1]
    examples, query_vectors = np.split(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), [3000]
    )
    index = BlockMaxIndex(
        to_sparse_vectors(examples),
        200,
        examples.argmax(axis=1).argsort(),
        block_size=16,
    )
    nearest = index.nearest(to_sparse_vectors(query_vectors), 7)
    cosines = (query_vectors @ examples.T).round(12)
    assert (
        nearest.terms.tolist()
        == np.argsort(-cosines, kind="stable")[:, :7].ravel().tolist()
    )
    assert nearest.values == pytest.approx(-np.sort(-cosines)[:, :7].ravel())
    assert index.blocks_read < 0.05 * len(query_vectors) * index.blocks


def test_neighbours_and_scores_match_brute_force(spark, texts, model):
    corpus_words = sorted({word for text in texts for word in terms(text)})
    in_vocabulary = dict(
        zip(
            corpus_words,
            np.isin(
                HashedTerms(pa.array(corpus_words)).hashes, model.vocabulary
            ).reshape(-1, 2),
        )
    )

    def count_terms(text):
        candidates = [
            pair
            for word in terms(text)
            for pair in zip((word, word.encode()[:STEM_BYTES]), in_vocabulary[word])
        ]
        return Counter(
            [term for term, is_selected in candidates if is_selected]
            + [None] * len(terms(text))
        )

    term_freqs = list(map(count_terms, texts))
    idf = {
        term: 1 + math.log(801 / (n + 1))
        for term, n in Counter(term for tf in term_freqs for term in tf).items()
    }
    matrix = np.array(
        [
            [(1 + math.log(tf[term])) * idf[term] if tf[term] else 0 for term in idf]
            for tf in term_freqs
        ]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    for row in rows(with_toxicity(create_documents_df(spark, texts), model)):
        cosines = (matrix[:600] @ matrix[row["doc_id"]]).round(12)
        nearest_ids = np.argsort(-cosines, kind="stable")[:9]
        vote = np.average(
            nearest_ids % 4 == 0, weights=(1.05 - cosines[nearest_ids]) ** -2
        )
        assert [
            (neighbour["id"], neighbour["toxic"]) for neighbour in row["neighbours"]
        ] == [(n, n % 4 == 0) for n in nearest_ids]
        assert [
            neighbour["cosine"] for neighbour in row["neighbours"]
        ] == pytest.approx(cosines[nearest_ids])
        assert row["score"] == pytest.approx(
            1 / (1 + math.exp(-model.curve[0] - model.curve[1] * vote)), abs=1e-9
        )
        assert (row["score"] > 0.5) == (row["doc_id"] % 4 == 0)


def test_matches_stems_and_ignores_benign_words_from_duplicates(spark, model):
    text_with_toxic_suffix = huge_text() + " fnord zurgle" * 9
    eval_texts = [
        "You GROBNIKS, you Zurgling grobniks!",
        "A picnic in the meadow, in sunshine.",
        text_with_toxic_suffix,
    ]
    scored_df = with_toxicity(create_documents_df(spark, eval_texts), model)
    assert collect_column(scored_df, "words", "doc_id") == [
        ["grobniks", "zurgling"],
        [],
        ["fnord", "zurgle"],
    ]
    assert np.round(collect_column(scored_df, "score", "doc_id")).tolist() == [1, 0, 1]


def test_scores_are_calibrated_under_noisy_labels_and_sampling_respects_limits(
    spark, texts
):
    rng = random.Random(1)
    docs_df = create_documents_df(spark, texts)
    toxic_probs = np.tile([0.75, 0.05, 0.05, 0.05], 200)
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(rng.random() < toxic_probs[n])) for n in range(600)],
    )
    scores = np.array(
        collect_column(
            with_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df)),
            "score",
            "doc_id",
        )
    )
    for mask in (scores[600:] >= 0.5, scores[600:] < 0.5):
        assert mask.sum() > 25 and scores[600:][mask].mean() == pytest.approx(
            toxic_probs[600:][mask].mean(), abs=0.1
        )
    assert len(fit_toxicity_model(docs_df, labels_df, max_examples=7).ids) == 7
    assert (
        0
        < len(
            fit_toxicity_model(
                docs_df, labels_df, max_postings=40
            ).index.segments.values
        )
        <= 40
    )


def test_handles_edge_case_rows_and_labels_and_column_collisions(spark):
    records = [
        (i or None, text, "old", 1, 2) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs_df = create_df(
        spark, "doc_id long, text string, score string, row int, verdict int", records
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(None, 1), (1, None), (1, 0), (3, 1), (3, 0), (4, 7), (5, 1), (8, 0), (99, 1)],
    )
    fitted_model = fit_toxicity_model(docs_df, labels_df)
    scored = rows(with_toxicity(docs_df, fitted_model))
    assert dict(zip(fitted_model.ids, fitted_model.labels)) == {
        1: 0,
        3: 0.5,
        5: 1,
        8: 0,
    }
    assert list(scored[0]) == [
        "doc_id",
        "text",
        "row",
        "verdict",
        "score",
        "words",
        "neighbours",
    ]
    assert scored[:9] == scored[9:] and 0 < scored[0]["score"] == scored[1]["score"] < 1


def test_scores_default_to_one_half_without_labels(spark):
    fitted_model = fit_toxicity_model(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_column(
        with_toxicity(create_documents_df(spark, ["text", None]), fitted_model),
        "score",
        "doc_id",
    ) == [0.5, 0.5]
    assert rows(with_toxicity(create_documents_df(spark, []), fitted_model)) == []


def test_predicts_held_out_sample_labels_without_leakage(
    spark, large_corpus_dir, tmp_path
):
    scored = {
        row["doc_id"]: row
        for row in rows(queries.toxicity_scores(spark, large_corpus_dir))
    }
    flipped_df = queries.toxicity_scores(
        spark, copy_with_flipped_holdout_labels(large_corpus_dir, tmp_path, "toxic")
    )
    assert scored == {row["doc_id"]: row for row in rows(flipped_df)}
    for doc_id, row in scored.items():
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(doc_id),
            row["score"] >= 0.5,
        )
    held_out = [
        row
        for row in read_sample_table(large_corpus_dir, "labels")
        if is_held_out(row["doc_id"])
    ]
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        predictions = [
            scored[row["doc_id"]]["predicted"]
            for row in held_out
            if row["toxic"] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)
