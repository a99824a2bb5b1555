"""Document quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, and labels exist only at the document level. Each passage is encoded from its style
and word features, gated attention weights the passages, and the weighted mean of their encodings is scored. A single
low-quality passage can therefore determine the score of a long document.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.batches import splitmix64
from tillcast.llm.arrays import (
    ArrowColumn,
    unpack_binary_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    to_binary_array,
)
from tillcast.llm.texts import WordBatch, map_texts, text_or_empty
from tillcast.session import checkpoint_as_table

PASSAGE_WORDS = 64
MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_PASSAGES = 80_000

_HIDDEN, _GATES = 32, 16
_STEPS = 800
_BATCH_BAGS = 48
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-5
_WORD_LEARNING_RATE = 0.1

# Classes for the byte histogram. Unlisted bytes fall into one extra catch-all class.
_BYTE_CLASSES = [
    *(
        mark.encode()
        for mark in (
            *string.punctuation,
            " ",
            "\n",
            string.digits,
            string.ascii_uppercase,
        )
    ),
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    bytes(range(128, 256)),
]
_BYTE_TO_CLASS = np.uint8(
    [
        next((n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
        for byte in range(256)
    ]
)
_LONGEST_WORD, _REPEAT_KINDS = 16, 3
_WORD_BUCKETS, _WORD_WIDTH = 1 << 16, 4

# Passage features: square roots of the relative frequencies of byte classes, word lengths and repeated words, plus
# the hash bucket of each distinct word, padded with bucket 0.
PASSAGE_DTYPE = np.dtype(
    [
        ("style", "f2", len(_BYTE_CLASSES) + 1 + _LONGEST_WORD + _REPEAT_KINDS),
        ("words", "u2", PASSAGE_WORDS),
    ]
)


def extract_passage_features(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return passage features and per-text offsets. Each text is fully covered by one or more passages."""
    words = WordBatch(texts)
    word_counts = np.diff(words.offsets)
    text_idx = owners(words.offsets)
    bag_sizes = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    bag_offsets = lengths_to_offsets(bag_sizes)
    passage_idx = (
        bag_offsets[text_idx]
        + concat_ranges(0, word_counts) * bag_sizes[text_idx] // word_counts[text_idx]
    )
    byte_offsets = np.append(words.starts, len(words.data))[
        passage_idx.searchsorted(np.arange(bag_offsets[-1] + 1))
    ]
    byte_offsets[bag_offsets] = words.text_offsets

    def compute_frequencies(
        rows: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = (
            np.bincount(rows * num_bins + bins, minlength=bag_offsets[-1] * num_bins)
            .reshape(-1, num_bins)
            .astype(np.float32)
        )
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    word_keys = splitmix64(words.hashes + text_idx)
    prev_keys = np.where(concat_ranges(0, word_counts) > 0, np.roll(word_keys, 1), 0)
    repeat_masks = (
        word_keys == prev_keys,
        _is_repeated(words.hashes + passage_idx),
        _is_repeated(word_keys + 3 * prev_keys),
    )
    columns = [
        compute_frequencies(
            owners(byte_offsets),
            _BYTE_TO_CLASS[unpack_binary_array(texts)[0]],
            len(_BYTE_CLASSES) + 1,
        ),
        compute_frequencies(
            passage_idx,
            np.minimum(words.ends - words.starts, _LONGEST_WORD) - 1,
            _LONGEST_WORD,
        ),
        *(compute_frequencies(passage_idx, mask, 2)[:, 1:] for mask in repeat_masks),
    ]
    passages = np.zeros(bag_offsets[-1], PASSAGE_DTYPE)
    passages["style"] = np.sqrt(np.hstack(columns))
    buckets = passages["words"]
    buckets[passage_idx, concat_ranges(0, np.bincount(passage_idx))] = words.hashes & (
        _WORD_BUCKETS - 1
    )
    buckets.sort(axis=1)
    buckets[:, 1:] *= buckets[:, 1:] != buckets[:, :-1]
    return passages, bag_offsets


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention layer and the logistic output unit."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, centre: np.ndarray, rng: np.random.Generator) -> AttentionModel:
        """Initialize a model that scores every input 0.5."""
        input_dim = len(centre) + _WORD_WIDTH
        shapes = {
            "encoder": (input_dim, _HIDDEN),
            "content": (_HIDDEN, _GATES),
            "gate": (_HIDDEN, _GATES),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        lengths = {
            "encoder_bias": _HIDDEN,
            "attention": _GATES,
            "output": _HIDDEN,
            "output_bias": 1,
        }
        weights |= {name: np.zeros(length) for name, length in lengths.items()}
        weights["words"] = np.zeros((_WORD_WIDTH, _WORD_BUCKETS))
        return cls(centre, weights)

    def forward(
        self, features: np.ndarray, bag_offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each bag's ``score``, each passage's ``attention`` weight and the intermediate activations."""
        weights = self.weights
        bag_idx = owners(bag_offsets)
        starts = bag_offsets[:-1]
        embeddings = weights["words"].take(features["words"], axis=1).sum(axis=2).T
        inputs = np.hstack([features["style"] - self.centre, embeddings])
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        logits = (content * gate) @ weights["attention"]
        attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_idx])
        attention /= np.add.reduceat(attention, starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        activations = {
            "inputs": inputs,
            "encoded": encoded,
            "content": content,
            "gate": gate,
        }
        return activations | {"attention": attention, "pooled": pooled, "score": score}

    def gradients(
        self, features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean bag-level cross-entropy with respect to each weight."""
        weights = self.weights
        bag_idx = owners(bag_offsets)
        inputs, encoded, content, gate, attention, pooled, score = self.forward(
            features, bag_offsets
        ).values()
        d_output = (score - labels) / len(labels)
        d_pooled = np.outer(d_output, weights["output"])[bag_idx]
        d_logits = attention * ((encoded - pooled[bag_idx]) * d_pooled).sum(axis=1)
        d_product = np.outer(d_logits, weights["attention"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoded *= 1 - encoded**2
        d_embeddings = weights["encoder"][-_WORD_WIDTH:] @ d_encoded.T
        is_word = features["words"] > 0
        passage_idx = np.nonzero(is_word)[0]
        buckets = features["words"][is_word].astype(np.intp)
        return {
            "words": np.array(
                [
                    np.bincount(buckets, row[passage_idx], _WORD_BUCKETS)
                    for row in d_embeddings
                ]
            ),
            "encoder": inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_logits @ (content * gate),
            "output": d_output @ pooled,
            "output_bias": d_output.sum(keepdims=True),
        }


def train_attention_model(
    features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray, seed: int = 0
) -> AttentionModel:
    """Fit a model with Adam on mini-batches of bags.

    Word embeddings use plain SGD instead, so a word gains weight only if its gradient is consistent across many documents.
    """
    rng = np.random.default_rng(seed)
    model = AttentionModel.untrained(
        features["style"].sum(axis=0, dtype=float) / max(len(features), 1), rng
    )
    first_moments = dict.fromkeys(model.weights, 0.0)
    second_moments = dict.fromkeys(model.weights, 0.0)
    for step in range(1, _STEPS + 1 if len(labels) else 0):
        batch_idx = rng.choice(
            len(labels), min(_BATCH_BAGS, len(labels)), replace=False
        )
        sizes = bag_offsets[batch_idx + 1] - bag_offsets[batch_idx]
        gradients = model.gradients(
            features[concat_ranges(bag_offsets[batch_idx], sizes)],
            lengths_to_offsets(sizes),
            labels[batch_idx],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        model.weights["words"] -= (
            _WORD_LEARNING_RATE * (1 - step / _STEPS) * gradients.pop("words")
        )
        for name, gradient in gradients.items():
            gradient += _WEIGHT_DECAY * model.weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            model.weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-5)
            )
    return model


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
) -> AttentionModel:
    """Train the classifier on the documents labelled 0 or 1 in ``labels``.

    The training set is bounded: whole documents are sampled in key hash order, up to ``max_documents`` and
    ``max_passages``. Other labels, null keys and keys without a document are ignored. Duplicate keys use the mean
    label and the lexicographically smallest text. With no labels, the model scores every document 0.5.
    """
    texts = docs.select(F.col(key).alias("id"), text_or_empty(text).alias("text"))
    valid_labels = labels.select(
        F.col(key).alias("id"), F.col(label).cast("float").alias("label")
    ).filter("label IN (0, 1)")
    valid_labels = (
        valid_labels.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = (
        valid_labels.withColumn("draw", F.xxhash64("id"))
        .orderBy("draw", "id")
        .limit(max_documents)
    )

    def encode(batch: pa.Array) -> pa.Array:
        return to_binary_array(*extract_passage_features(batch))

    sampled_docs = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
    sample = sampled_docs.select(
        "draw", "label", map_texts("text", lambda: encode, "binary").alias("features")
    )
    sample = checkpoint_as_table(
        sample.withColumn(
            "passages", F.expr(f"length(features) DIV {PASSAGE_DTYPE.itemsize}")
        )
    )
    sample = sample.filter(F.col("passages") <= max_passages)
    sizes = sample.select("draw", "passages").toArrow().sort_by("draw")
    excess_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["passages"].to_numpy()) > max_passages
    ]
    bags = (
        (
            sample.filter(F.col("draw") < int(excess_hashes[0]))
            if len(excess_hashes)
            else sample
        )
        .orderBy("draw")
        .toArrow()
    )
    features = unpack_binary_array(bags["features"])[0].view(PASSAGE_DTYPE)
    return train_attention_model(
        features,
        lengths_to_offsets(bags["passages"].to_numpy()),
        bags["label"].to_numpy(),
    )


def with_quality_score(
    docs: DataFrame,
    model: AttentionModel,
    output_col: str = "score",
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``output_col`` with the probability of label 1, which depends only on the row's full text.

    Null or empty text is scored as one empty passage, and long texts are not truncated. All rows, including duplicates,
    and all columns are preserved, except that an existing ``output_col`` is replaced. Empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.forward(*extract_passage_features(texts))["score"].round(10)
        )

    return docs.withColumn(output_col, map_texts(text, lambda: score_batch, "double"))


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
