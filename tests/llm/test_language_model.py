"""Test that the language model has exact counts, is normalised, and beats the unigram baseline on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    huge_text,
    generate_words,
    read_sample_table,
    words,
)
from tests.support import collect_column, create_df, rows
from tillcast.llm import queries
from tillcast.llm.language_model import (
    FIRST_WORD_ROW,
    TAIL_CLASS_SIZE,
    LocalNetwork,
    TokenBatch,
    fit_language_model,
    score_texts,
)
from tillcast.llm.log_bilinear import (
    CLASS_SIZE,
    SHARED_ROWS,
    QUANTIZATION_STEP,
    EMBEDDING_DIM,
    AdagradTrainer,
    get_band_ids,
)
from tillcast.llm.texts import BATCH_BYTES_SETTING

# A small vocabulary head puts most words in the tail, and small training chunks give each round several chunks.
LARGE_CORPUS_OPTIONS = {
    "head_rows": FIRST_WORD_ROW + 2 * CLASS_SIZE,
    "lot_bytes": 100_000,
    "rounds": 2,
}


def tokens(text):
    return [*words(text), None]


def assert_scores_match_counts(row, text, counts):
    doc_tokens = tokens(text)
    base_score = sum(math.log10(counts[token] + 1) for token in doc_tokens) - len(
        doc_tokens
    ) * math.log10(counts.total() + len(counts) + 1)
    assert (row["n_tokens"], row["n_known"]) == (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
    )
    assert (
        row["base_score"] == pytest.approx(base_score, rel=1e-10)
        and -math.inf < row["score"] < 0
    )


@pytest.fixture(scope="module")
def texts():
    """Texts in two synthetic languages."""
    rng = random.Random(0)
    return [
        " ".join("xy"[doc_id % 2] + word for word in generate_words(rng, 200))
        for doc_id in range(300)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    return fit_language_model(
        create_documents_df(spark, texts, parts=1), **LARGE_CORPUS_OPTIONS
    )


def test_word_probabilities_sum_to_one_for_each_context(model):
    network = LocalNetwork(
        model.head(),
        model.rows.toArrow().sort_by("number")[model.head_rows :].to_batches(),
    )
    token_ids = np.arange(SHARED_ROWS, model.row_count)
    mass_fractions = np.ones(model.row_count)
    for word in rows(model.rare_counts):
        mass_fractions[word["shape"]] += word["count"] + 1
    mass_fractions[SHARED_ROWS:FIRST_WORD_ROW] /= network.weights[
        SHARED_ROWS:FIRST_WORD_ROW
    ]
    assert model.row_count > model.head_rows + 500
    for context in [
        (FIRST_WORD_ROW, FIRST_WORD_ROW + 1),
        (SHARED_ROWS, token_ids[-1]),
        (token_ids[-9], FIRST_WORD_ROW + 70),
    ]:
        log_probs = network.log10_probabilities(
            np.stack(np.broadcast_arrays(*context, token_ids)), model.band_weights
        )
        assert 10**log_probs @ mass_fractions[token_ids] == pytest.approx(1, rel=1e-5)


def test_scores_match_token_by_token_reference(spark, texts, model):
    model_rows = sorted(rows(model.rows), key=lambda row: row["number"])
    vectors = np.array([np.frombuffer(row["vector"], np.int8) for row in model_rows])
    embeddings, outputs = np.hsplit(vectors * float(QUANTIZATION_STEP), 2)
    weights = np.array([row["weight"] for row in model_rows])
    row_ids = np.arange(len(model_rows))
    classes = row_ids - row_ids % np.where(
        row_ids < model.head_rows, CLASS_SIZE, TAIL_CLASS_SIZE
    )
    band_weights = np.bincount(
        get_band_ids(row_ids)[SHARED_ROWS:], weights[SHARED_ROWS:]
    )
    vocabulary = {row["token"]: row["number"] for row in model_rows[FIRST_WORD_ROW:]}
    counts = Counter(token for text in texts for token in tokens(text))

    def reference_score(text):
        batch, score = TokenBatch(pa.array([text])), 0
        token_ids = [
            vocabulary.get(token, shape)
            for token, shape in zip(batch.hashes, batch.shapes)
        ]
        padded = [token_ids[-1]] * 2 + token_ids
        for token, first, second, target in zip(
            tokens(text), padded, padded[1:], token_ids
        ):
            predicted = np.append(
                (
                    np.append(embeddings[first], embeddings[second])
                    @ embeddings[: 2 * EMBEDDING_DIM]
                )[:-1],
                1,
            )
            odds = np.exp(outputs @ predicted)
            band = get_band_ids(target)
            in_class = classes == classes[target]
            class_prob = (
                odds[band]
                * weights[in_class].sum()
                / (odds[: len(band_weights)] @ band_weights)
            )
            score += math.log10(
                class_prob
                * odds[target]
                * (counts[token] + 1)
                / (odds[in_class] @ weights[in_class])
            )
        return score

    eval_texts = [*texts[:4], "", "xka never seen ylo"]
    for row in rows(score_texts(create_documents_df(spark, eval_texts), model)):
        assert_scores_match_counts(row, eval_texts[row["doc_id"]], counts)
        assert row["score"] == pytest.approx(
            reference_score(eval_texts[row["doc_id"]]), rel=1e-5
        )
        assert (
            row["doc_id"] >= 4
            or row["score"] > row["base_score"] + 0.2 * row["n_tokens"]
        )


def test_model_and_scores_are_independent_of_partitioning_and_batch_size(
    spark, texts, model, configure
):
    expected = collect_column(
        score_texts(create_documents_df(spark, texts, parts=1), model),
        "score",
        "doc_id",
    )
    configure(BATCH_BYTES_SETTING, 9000)
    partitioned_model = fit_language_model(
        docs_df := create_documents_df(spark, texts, parts=32), **LARGE_CORPUS_OPTIONS
    )
    assert collect_column(partitioned_model.rows, "vector", "number") == collect_column(
        model.rows, "vector", "number"
    )
    assert collect_column(
        score_texts(docs_df, partitioned_model), "score", "doc_id"
    ) == pytest.approx(expected, rel=1e-6)


def test_gradient_matches_finite_difference_of_contrastive_loss():
    rng = np.random.default_rng(1)
    size = SHARED_ROWS + 9
    examples = rng.integers(SHARED_ROWS, size, (3, 64))
    bands = np.arange(size) % 3
    band_probs = np.array([0.5, 0.3, 0.2])
    trainer = AdagradTrainer(
        rng.integers(-12, 13, (size, 2 * EMBEDDING_DIM), np.int8),
        bands,
        np.zeros(size),
        band_probs,
        seen=0,
    )

    def loss(embeddings, outputs):
        predicted = (
            embeddings[examples[:2].T].reshape(64, -1) @ embeddings[: 2 * EMBEDDING_DIM]
        )
        odds = np.exp(predicted[:, :-1] @ outputs[:, :-1].T + outputs[:, -1]) / 8
        total = 0
        for i, (row_odds, target) in enumerate(zip(odds, examples[2])):
            negatives = examples[2, 32:40] if i < 32 else examples[2, :8]
            total += np.log1p(
                [*1 / row_odds[[target, bands[target]]], *row_odds[negatives]]
            ).sum() + 8 * band_probs @ np.log1p(row_odds[:3])
        return total

    weights = np.array([trainer.embeddings, trainer.outputs], float)
    step = rng.normal(0, 1e-6, (2, size, EMBEDDING_DIM))
    derivatives = [
        delta[indices].ravel() @ gradient
        for delta, (indices, gradient) in zip(step, trainer.gradients(examples))
    ]
    assert sum(derivatives) == pytest.approx(
        (loss(*weights + step) - loss(*weights - step)) / 2, rel=1e-4
    )


def test_learns_word_order_from_two_word_context(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"a{suffix} and b{suffix}" for suffix in rng.choices(range(6), k=100))
        for _ in range(200)
    ]
    model = fit_language_model(create_documents_df(spark, texts, parts=2))
    seen_score, unseen_score = collect_column(
        score_texts(create_documents_df(spark, ["a1 and b1", "a1 and b2"]), model),
        "score",
        "doc_id",
    )
    assert seen_score > unseen_score + 1


def test_learns_bigrams_for_words_outside_top_thousand(spark):
    rng = random.Random(0)
    common_words = [f"word{i}" for i in range(1100)]
    texts = [
        " ".join([*rng.sample(common_words, len(common_words)), "hot sun wet rain"])
        for _ in range(200)
    ]
    model = fit_language_model(
        create_documents_df(spark, [*texts, " ".join(common_words)], parts=1)
    )
    bigrams_df = create_documents_df(
        spark, ["hot sun", "wet sun", "wet rain", "hot rain"]
    )
    hot_sun, wet_sun, wet_rain, hot_rain = collect_column(
        score_texts(bigrams_df, model), "score", "doc_id"
    )
    assert hot_sun > wet_sun + 0.5 and hot_sun + wet_rain > wet_sun + hot_rain + 1
    assert model.row_count - FIRST_WORD_ROW == len(
        {token for text in texts for token in tokens(text)}
    )


def test_counts_are_exact_for_rare_words_and_edge_cases(spark):
    train_texts = [*EDGE_CASE_TEXTS, huge_text(), "one two two three", "three threes"]
    model = fit_language_model(create_documents_df(spark, train_texts), rounds=2)
    records = [
        (i % 5 or None, text, 0)
        for i, text in enumerate([*train_texts, *train_texts, "never seen one"])
    ]
    scored = rows(
        score_texts(
            create_df(spark, "doc_id long, text string, score int", records), model
        )
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert Counter(row["doc_id"] for row in scored) == Counter(
        record[0] for record in records
    )
    for row in rows(
        score_texts(
            create_documents_df(spark, [record[1] for record in records]), model
        )
    ):
        assert_scores_match_counts(row, records[row["doc_id"]][1], counts)


def test_handles_empty_input(spark):
    model = fit_language_model(create_documents_df(spark, []), rounds=1)
    assert rows(score_texts(create_documents_df(spark, []), model)) == []
    assert_scores_match_counts(
        rows(score_texts(create_documents_df(spark, ["a b"]), model))[0],
        "a b",
        Counter(),
    )


def test_beats_unigram_baseline_on_held_out_sample_documents(spark, corpus_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_table(corpus_dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in set(texts) - held_out for token in tokens(texts[doc_id])
    )
    scored = rows(queries.language_model_scores(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in scored) == sorted(texts)
    for row in scored:
        assert_scores_match_counts(row, texts[row["doc_id"]], counts)
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out,
            counts.total(),
        )
    assert (
        np.mean(
            [
                (row["score"] - row["base_score"]) / row["n_tokens"]
                for row in scored
                if row["held_out"]
            ]
        )
        > 0.1
    )
