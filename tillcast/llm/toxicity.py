"""Toxicity scoring by k-nearest neighbours on TF-IDF cosine similarity, with the neighbours returned as evidence.

A few words make a text toxic, while cosine similarity over all its words would mostly measure language and topic. The
features are therefore the *predictive* terms (words and their stems), selected using the labels. One extra feature
holds the total word count, so that a long text with a single match stays close to texts with none.

Neighbours come from an exact search of a block-max index and cast inverse-distance-weighted votes. Platt scaling,
fitted on the examples' leave-one-out votes, calibrates the result to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from tillcast.llm.block_max import BlockMaxIndex
from tillcast.llm.frames import pack_row, unpack_row
from tillcast.llm.term_vectors import TERM_SEPARATORS, SparseVectors
from tillcast.llm.texts import (
    WordBatch,
    map_texts,
    slice_batches,
    hash_spans,
    text_or_empty,
)
from tillcast.session import checkpoint_as_table

NEIGHBOURS = 9
STEM_BYTES = 5

# Limits on the training sample, which also bound the size of the index shipped to every task.
MAX_EXAMPLES = 50_000
MAX_POSTINGS = 2_000_000
MAX_TERMS = 1 << 14

# A term is predictive if it alone makes a text toxic with at least this probability. The estimate is smoothed with a
# pseudo-count of non-toxic texts containing the term, and discounts roughly this many toxic texts as chance.
_LEAST_EFFECT = 0.1
_HARMLESS_PRIOR = 8.0
_CHANCE_BLAME = 0.5
_FIT_ITERATIONS = 40

# Added to every distance, so that an example with an identical vector does not get all the weight.
_NEAR_THRESHOLD = 0.05

# Index of the total word count feature. Predictive terms are indexed from 1.
_ALL_WORDS = 0
_NEIGHBOUR_SCHEMA = "struct<id: long, cosine: double, toxic: double>"
_PREDICTION_SCHEMA = f"struct<score: double, words: array<string>, neighbours: array<{_NEIGHBOUR_SCHEMA}>>"


class HashedTerms:
    """Hashed terms for a batch of texts. Each word yields two hashes: the full word and its prefix (stem)."""

    def __init__(self, texts: pa.Array):
        self.words = words = WordBatch(texts, TERM_SEPARATORS)
        stem_hashes = ~hash_spans(
            words.data, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)
        )
        self.hashes = np.column_stack([words.hashes, stem_hashes]).ravel()
        self.offsets = 2 * words.offsets

    def numbers(self, vocabulary: pd.Index) -> np.ndarray:
        """Return each term's feature index, or -1 if it is out of vocabulary."""
        positions = vocabulary.get_indexer(self.hashes)
        return positions + (positions >= 0)

    def counts(self, term_ids: np.ndarray) -> SparseVectors:
        """Return each text's feature counts. A text with no words gets a word count of 1."""
        terms, counts, offsets = SparseVectors.counting(term_ids, self.offsets)
        word_counts = np.maximum(np.diff(self.words.offsets), 1)
        starts = offsets[:-1]
        terms = np.insert(terms, starts, _ALL_WORDS)
        counts = np.insert(counts, starts, word_counts)
        return SparseVectors(terms, counts, offsets + np.arange(len(offsets)))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: predictive terms, per-feature IDF, indexed examples and Platt scaling coefficients."""

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)

    def votes(self, nearest: SparseVectors) -> np.ndarray:
        """Return the toxic fraction of each text's neighbours, weighted by inverse squared distance."""
        weights = (1 - nearest.values + _NEAR_THRESHOLD) ** -2
        toxic, total = (
            segment_sums(weights * factor, nearest.offsets)
            for factor in (self.labels[nearest.terms], 1)
        )
        return toxic / np.where(total > 0, total, 1)

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's score, words matching a predictive term in full or by stem, and nearest examples."""
        terms = HashedTerms(texts)
        term_ids = terms.numbers(pd.Index(self.vocabulary))
        nearest = self.index.nearest(
            tf_idf(terms.counts(term_ids), self.idf), self.neighbours
        )
        scores = _sigmoid(self.curve[0] + self.curve[1] * self.votes(nearest)).round(10)
        match_indices = np.unique(np.flatnonzero(term_ids >= 0) // 2)
        words = to_list_array(
            terms.words.spellings(match_indices),
            match_indices.searchsorted(terms.words.offsets),
        )
        examples = self.ids[nearest.terms], nearest.values, self.labels[nearest.terms]
        examples = to_list_array(
            pa.StructArray.from_arrays(examples, ["id", "cosine", "toxic"]),
            nearest.offsets,
        )
        return pa.StructArray.from_arrays(
            [scores, words, examples], ["score", "words", "neighbours"]
        )


def tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalised vectors of ``(1 + ln count) * idf``."""
    weighted = counts._replace(values=(1 + np.log(counts.values)) * idf[counts.terms])
    return weighted._replace(
        values=weighted.values / np.sqrt(weighted.squares())[owners(counts.offsets)]
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    neighbours: int = NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_postings: int = MAX_POSTINGS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``. Document frequencies use all of ``docs``.

    The training sample is bounded: whole documents are taken in hash order of their integer key, up to ``max_examples``
    and up to ``max_postings`` postings of the top ``max_terms`` candidate terms. Other labels, null keys and keys with
    no document are ignored. A key with several labels gets their mean, and each of its rows is an example. With no
    labels, every score is 0.5.
    """
    texts = docs.select(
        F.col(key).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    targets = labels.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("double").alias("label")
    )
    targets = (
        targets.where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = (
        targets.join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"))
        .limit(max_examples)
    )
    sample = texts.join(F.broadcast(checkpoint_as_table(sampled_labels)), "id")

    candidate_terms = _select_candidate_terms(sample, max_terms)
    examples = _limit_examples(sample, candidate_terms, max_postings)
    ids = examples["id"].to_numpy()
    targets = examples["label"].to_numpy()
    counts = SparseVectors.of_lists(examples["terms"], examples["counts"])
    is_predictive = (
        estimate_term_effects(counts, targets, len(candidate_terms) + 1)
        >= _LEAST_EFFECT
    )
    is_predictive[_ALL_WORDS] = True
    keep_mask = is_predictive[counts.terms]
    vocabulary = candidate_terms[is_predictive[1:]]
    counts = SparseVectors(
        lengths_to_offsets(is_predictive)[counts.terms[keep_mask]],
        counts.values[keep_mask],
        lengths_to_offsets(keep_mask)[counts.offsets],
    )

    idf = _compute_idf(texts, vocabulary)
    vectors = tf_idf(counts, idf)
    # Only the first k + 1 duplicates of a vector can ever be among the k nearest, even with one of them left out.
    rows = np.flatnonzero(_duplicate_ranks(vectors) <= neighbours)
    indexed_vectors = vectors.pick(rows)
    index = BlockMaxIndex(
        indexed_vectors, len(idf), _similarity_sort_order(indexed_vectors)
    )
    model = ToxicityModel(vocabulary, idf, index, ids[rows], targets[rows], neighbours)
    return replace(
        model,
        curve=_fit_platt_scaling(
            *_leave_one_out_votes(docs, model, vectors, ids, targets)
        ),
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1 based only on the full text, and its evidence columns.

    ``words`` lists the text's predictive words. ``neighbours`` holds the ``id``, ``cosine`` and ``toxic`` label of the
    nearest examples, with ties broken by smallest id. Null or empty text is scored like any text without predictive
    words, and long text is not truncated. All rows are preserved, including duplicates. Existing columns with these
    three names are replaced and all others are preserved. Empty input gives empty output.
    """
    scored = docs.select(
        pack_row(docs),
        map_texts(text, lambda: model.judge, _PREDICTION_SCHEMA).alias("verdict"),
    )
    scored = scored.select("row", "verdict.*").withColumn(
        "words", F.array_distinct("words")
    )
    return unpack_row(scored, "score", "words", "neighbours")


def estimate_term_effects(
    counts: SparseVectors, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Estimate the probability that each term alone makes a text toxic (noisy-OR, by expectation maximisation).

    A toxic text's terms compete for responsibility, so its benign words are explained away even if it has many duplicates.
    """
    rows = owners(counts.offsets)
    smoothed_doc_freq = (
        np.bincount(counts.terms, minlength=num_features) + _HARMLESS_PRIOR
    )
    terms = counts.terms[labels[rows] > 0]
    rows = rows[labels[rows] > 0]
    effects = np.full(num_features, 1e-3)
    for _ in range(_FIT_ITERATIONS):
        toxic_prob = -np.expm1(np.bincount(rows, np.log1p(-effects)[terms]))
        responsibility = effects * np.bincount(
            terms, labels[rows] / toxic_prob[rows], num_features
        )
        effects = np.maximum(
            responsibility
            * responsibility
            / (responsibility + _CHANCE_BLAME)
            / smoothed_doc_freq,
            1e-9,
        )
    return effects


def _select_candidate_terms(sample: DataFrame, limit: int) -> np.ndarray:
    """Return the top terms by z-score of their toxic rate against the base rate, requiring a z-score of at least 2."""
    term_counts = sample.mapInArrow(
        _count_terms, "term long, toxic double, holders long"
    )
    num_examples, num_toxic = sample.agg(F.count("*"), F.sum("label")).first()
    rate = (num_toxic or 0) / max(num_examples, 1)
    z_score = F.try_divide(
        F.sum("toxic") - rate * F.sum("holders"),
        F.sqrt(rate * (1 - rate) * F.sum("holders")),
    )
    term_scores = term_counts.groupBy("term").agg(
        F.round(z_score, 9).alias("excess"), F.sum("toxic").alias("toxic")
    )
    top_terms = (
        term_scores.where("excess >= 2 AND toxic > 1")
        .orderBy(F.desc("excess"), "term")
        .limit(limit)
    )
    return top_terms.toArrow()["term"].to_numpy()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        terms = HashedTerms(batch["text"])
        term_ids, unique_hashes = pd.factorize(terms.hashes)
        counts = SparseVectors.counting(term_ids, terms.offsets)
        toxic_counts = np.bincount(
            counts.terms, batch["label"].to_numpy()[owners(counts.offsets)]
        ).astype(float)
        yield pa.record_batch(
            {
                "term": unique_hashes,
                "toxic": toxic_counts,
                "holders": np.bincount(counts.terms),
            }
        )


def _limit_examples(
    sample: DataFrame, candidate_terms: np.ndarray, max_postings: int
) -> pa.Table:
    """Collect as many examples as fit in ``max_postings``, sorted by id, with their candidate term counts."""

    def count_candidates(texts: pa.Array) -> pa.Array:
        terms = HashedTerms(texts)
        counts = terms.counts(terms.numbers(pd.Index(candidate_terms)))
        return pa.StructArray.from_arrays(counts.as_lists(), ["terms", "counts"])

    features = map_texts(
        "text",
        lambda: count_candidates,
        "struct<terms: array<int>, counts: array<int>>",
    ).alias("found")
    examples = sample.select("id", "label", features).select(
        "id", "label", "found.*", F.xxhash64("id").alias("draw")
    )
    examples = checkpoint_as_table(examples)
    posting_counts = (
        examples.groupBy("draw").agg(F.sum(F.size("terms"))).toArrow().sort_by("draw")
    )
    over_limit = posting_counts["draw"].to_numpy()[
        np.cumsum(posting_counts[1].to_numpy()) > max_postings
    ]
    return (
        (
            examples.where(F.col("draw") < int(over_limit[0]))
            if len(over_limit)
            else examples
        )
        .toArrow()
        .sort_by("id")
    )


def _compute_idf(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute each feature's smoothed IDF, ``1 + ln((num_docs + 1) / (doc_freq + 1))``."""

    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_index = pd.Index(vocabulary)
        doc_freq = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slice_batches(batches):
            terms = HashedTerms(batch["text"])
            np.add.at(doc_freq, terms.counts(terms.numbers(vocab_index)).terms, 1)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freq), "holders": doc_freq[doc_freq > 0]}
        )

    totals = (
        texts.select("text")
        .mapInArrow(count_doc_freq, "term long, holders long")
        .groupBy("term")
        .sum("holders")
        .toArrow()
    )
    doc_freq = np.zeros(len(vocabulary) + 1)
    doc_freq[totals[0].to_numpy()] = totals[1].to_numpy()
    return 1 + np.log((doc_freq[_ALL_WORDS] + 1) / (doc_freq + 1))


def _duplicate_ranks(vectors: SparseVectors) -> np.ndarray:
    """Return the number of identical vectors preceding each vector."""
    entry_bytes = (
        np.column_stack([vectors.terms, vectors.values.view(np.int64)])
        .view(np.uint8)
        .ravel()
    )
    digests = hash_spans(
        entry_bytes, 16 * vectors.offsets[:-1], 16 * vectors.offsets[1:]
    )
    return pd.Series(digests).groupby(digests).cumcount().to_numpy()


def _similarity_sort_order(vectors: SparseVectors) -> np.ndarray:
    """Return indices that sort by first predictive term, then by descending weight of the predictive terms."""
    starts = vectors.offsets[:-1]
    ends = vectors.offsets[1:]
    return np.lexsort(
        (vectors.values[starts], vectors.terms[np.minimum(starts + 1, ends - 1)])
    )


def _leave_one_out_votes(
    docs: DataFrame,
    model: ToxicityModel,
    vectors: SparseVectors,
    ids: np.ndarray,
    labels: np.ndarray,
) -> list[np.ndarray]:
    """Return each example's vote, excluding neighbours with the same id, and its label."""
    list_columns = {
        name: to_list_array(values, vectors.offsets)
        for name, values in zip(("terms", "values"), vectors)
    }
    examples = docs.sparkSession.createDataFrame(
        pa.table({"id": ids, "label": labels} | list_columns)
    )
    votes = examples.mapInArrow(
        partial(_vote, model), "vote double, label double"
    ).toArrow()
    return [
        column.to_numpy()
        for column in votes.sort_by(
            [("vote", "ascending"), ("label", "ascending")]
        ).columns
    ]


def _vote(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = SparseVectors.of_lists(batch["terms"], batch["values"])
        rows, cosines, offsets = model.index.nearest(examples, model.neighbours + 1)
        has_other_id = model.ids[rows] != batch["id"].to_numpy()[owners(offsets)]
        sizes = segment_sums(has_other_id, offsets)
        top_k = np.flatnonzero(has_other_id)[concat_ranges(0, sizes) < model.neighbours]
        nearest = SparseVectors(
            rows[top_k],
            cosines[top_k],
            lengths_to_offsets(np.minimum(sizes, model.neighbours)),
        )
        yield pa.record_batch({"vote": model.votes(nearest), "label": batch["label"]})


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Targets are smoothed so that separable votes give finite coefficients."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = labels * (num_positive + 1) / (num_positive + 2) + (1 - labels) / (
        num_negative + 2
    )
    inputs = np.stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(_FIT_ITERATIONS):
        scores = _sigmoid(coefficients @ inputs)
        hessian = (inputs * scores * (1 - scores)) @ inputs.T + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs @ (scores - targets))
    return tuple(coefficients.tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
