"""Test the Jaccard join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_words,
    read_sample_table,
    reference_components,
    words,
)
from tests.support import collect_column, create_df, rows
from tillcast.llm import queries
from tillcast.llm.jaccard import JaccardJoin, JaccardSimilarity


def reference_shingles(text, shingle_size):
    tokens = words(text)
    return frozenset(
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    )


def brute_force_similar_pairs(sets, threshold):
    similarities = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]) or 1))
        for a, b in combinations(sets, 2)
    )
    return {
        (a, b): float(jaccard)
        for a, b, jaccard in similarities
        if jaccard >= Fraction(str(threshold))
    }


def assert_components(result_df, texts, similarity):
    shingles = {
        doc_id: reference_shingles(text, similarity.words)
        for doc_id, text in texts.items()
    }
    labels = reference_components(
        shingles, brute_force_similar_pairs(shingles, similarity.threshold)
    )
    assert sorted(tuple(row.values()) for row in rows(result_df)) == [
        (n, len(shingles[n]), labels[n]) for n in sorted(shingles)
    ]


@pytest.fixture(scope="module")
def texts():
    """Near duplicates around the threshold, a transitive chain, a shared passage, exact duplicates and edge cases."""
    rng = random.Random(3)
    original = generate_words(rng, 120)
    long_text = generate_words(rng, 260)
    passage = generate_words(rng, 60)
    corpus = [replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(70)]
    corpus += [" ".join(long_text[start : start + 100]) for start in range(0, 150, 6)]
    corpus += [
        " ".join(passage + generate_words(rng, rng.randint(1, 50))) for _ in range(50)
    ]
    corpus += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(40)]
    corpus += [corpus[0].upper(), *[corpus[1]] * 20, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("similarity", "tokens_per_task"),
    [
        (JaccardSimilarity(4, 0.85), 12_000),
        (JaccardSimilarity(5, 0.8), 10**6),
        (JaccardSimilarity(2, 0.5), 10**6),
    ],
)
def test_components_are_exact_in_small_and_large_tasks(
    spark, texts, similarity, tokens_per_task
):
    join = JaccardJoin(
        create_documents_df(spark, texts), similarity, tokens_per_task=tokens_per_task
    )
    assert_components(join.components(), dict(enumerate(texts)), similarity)


def test_clusters_near_duplicates_of_varying_length_around_threshold(spark):
    rng = random.Random(5)
    original = [f"w{i}" for i in range(140)]
    texts = [
        replace_random_words(
            rng, original[: 140 - rng.choice([0, 0, 0, 1, 3, 9])], rng.randint(1, 5)
        )
        for _ in range(300)
    ]
    join = JaccardJoin(
        create_documents_df(spark, texts),
        JaccardSimilarity(4, 0.85),
        tokens_per_task=20_000,
    )
    assert_components(
        join.components(), dict(enumerate(texts)), JaccardSimilarity(4, 0.85)
    )


def test_finds_all_pairs_and_duplicates_without_broadcast(spark, texts, as_if_large):
    join = JaccardJoin(create_documents_df(spark, texts), tokens_per_task=25_000)
    first_id_by_shingles = {}
    canonical_ids = {
        n: first_id_by_shingles.setdefault(reference_shingles(text, 5), n)
        for n, text in enumerate(texts)
        if words(text)
    }
    actual = {
        (row["left_id"], row["right_id"]): row["jaccard"] for row in rows(join.pairs())
    }
    assert actual == brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in first_id_by_shingles.items()}, 0.8
    )
    assert dict(tuple(row.values()) for row in rows(join.copies())) == {
        n: first_id for n, first_id in canonical_ids.items() if n != first_id
    }


def test_handles_ties_null_and_duplicate_ids_and_column_collisions(spark):
    letters = "a b c d e f g h i j k l m n o p q r s t"
    records = [
        (1, letters),
        (2, letters[:33]),
        (3, letters[8:]),
        (None, letters),
        (None, letters),
    ]
    records += [
        (7, "x y"),
        (7, "x y"),
        (7, "z"),
        (6, "Z"),
        (9, "w w"),
        (9, "v"),
        (10, None),
        (11, None),
    ]
    df = create_df(
        spark,
        "doc_id int, text string, id string, row int",
        [(*record, "i", 0) for record in records],
    )
    join = JaccardJoin(df, JaccardSimilarity(1, 0.85))
    labels = {row["doc_id"]: row["component_id"] for row in rows(join.components())}
    assert labels == {1: 1, 2: 1, 3: 3, None: None, 6: 6, 7: 6, 9: 9, 10: 10, 11: 11}
    expected = [records[i] for i in (0, 2, 3, 4, 8, 10, 11, 12)]
    assert sorted(
        (tuple(row.values()) for row in rows(join.deduplicated())), key=repr
    ) == sorted(((*record, "i", 0) for record in expected), key=repr)


def test_long_documents_are_not_replicated_per_quoted_text(spark):
    rng = random.Random(1)
    short_docs = [
        [f"w{doc_id}x{position}" for position in range(100)] for doc_id in range(5000)
    ]
    long_doc = [word for text in short_docs for word in text]
    texts = [
        *map(
            " ".join, [*short_docs, *[text[1:] for text in short_docs[:2000]], long_doc]
        ),
        replace_random_words(rng, long_doc, 9),
    ]
    join = JaccardJoin(create_documents_df(spark, texts), JaccardSimilarity(4, 0.85))
    assert collect_column(join.components(), "component_id", "doc_id") == [
        *range(5000),
        *range(2000),
        7000,
        7000,
    ]
    assert join._members.selectExpr("sum(length(text))").first()[0] <= sum(
        map(len, texts)
    )


def test_overlapping_documents_of_equal_length_are_not_replicated_per_pair(spark):
    rng = random.Random(2)
    docs = [
        [
            f"w{min(i, j)}x{max(i, j)}x{position}"
            for j in range(100)
            for position in range(40)
        ]
        for i in range(100)
    ]
    texts = [*map(" ".join, docs), *[replace_random_words(rng, doc, 5) for doc in docs]]
    join = JaccardJoin(create_documents_df(spark, texts), JaccardSimilarity(4, 0.85))
    assert (
        collect_column(join.components(), "component_id", "doc_id") == [*range(100)] * 2
    )
    assert join._members.selectExpr("sum(length(text))").first()[0] <= 3 * sum(
        map(len, texts)
    )


def test_empty_input_has_no_components(spark):
    assert rows(JaccardJoin(create_documents_df(spark, [])).components()) == []


def test_sample_corpus_matches_brute_force(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(small_dir, "documents")
    }
    assert_components(
        queries.similar_documents(spark, small_dir), texts, JaccardSimilarity(4, 0.85)
    )
