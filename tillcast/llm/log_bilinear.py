"""A log-bilinear trigram language model, trained with noise-contrastive estimation (NCE).

Based on Mnih and Teh (2012). The embeddings of the two context symbols are multiplied by their position matrices and
summed into a predicted vector, whose last coordinate is fixed at 1. A symbol's logit is the dot product of that vector
with its output vector, plus the log of its unigram weight. The unigram distribution is also the noise distribution, so
the untrained model equals the unigram model.

Symbols are numbered by frequency. Consecutive symbols form a *class*, and classes are grouped into frequency *bands*
that double in size and have their own output vectors. The softmax is exact, and its cost does not depend on the
vocabulary size:

    P(symbol) = softmax over the bands * the class's share of its band's weight * softmax over the class
"""

from __future__ import annotations

import numpy as np

from tillcast.functions.batches import splitmix64
from tillcast.llm.arrays import lengths_to_offsets, concat_ranges

# Each row holds a symbol's embedding followed by its output vector, quantized to int8 in units of QUANTIZATION_STEP.
EMBEDDING_DIM = 16
QUANTIZATION_STEP = np.float32(1 / 32)

# The first rows are reserved: their embeddings store the position matrices, and their outputs the band output vectors.
SHARED_ROWS = CLASS_SIZE = 64

_SINGLE_CLASS_BANDS = 16
_LEARNING_RATE = 0.2
_FIRST_SQUARES = 1.0
_SQUARES_PER_EXAMPLE = 0.3
_SMALLEST_BATCH, _LARGEST_BATCH = 512, 8192

# Examples in a group share noise samples, or one class's outputs, so their logits take a single matrix multiplication.
_GROUP, _NOISE_SAMPLES = 32, 8
_GROUPS_PER_SWEEP = 64


def init_rows(row_ids: np.ndarray) -> np.ndarray:
    """Return initial rows with small pseudorandom embeddings, seeded by row ID, and zero output vectors."""
    rows = np.zeros((len(row_ids), 2 * EMBEDDING_DIM), np.int8)
    noise = splitmix64(
        (row_ids[:, None] + 1) * EMBEDDING_DIM + np.arange(EMBEDDING_DIM // 8)
    ).view(np.int8)
    rows[:, :EMBEDDING_DIM] = np.rint(
        noise / np.where(row_ids < SHARED_ROWS, np.float32(9), np.float32(23))[:, None]
    )
    return rows


def get_band_ids(row_ids: np.ndarray) -> np.ndarray:
    """Return the band ID of each symbol. The most frequent classes each get their own band."""
    classes = row_ids // CLASS_SIZE - 1
    return (
        np.minimum(classes, _SINGLE_CLASS_BANDS - 1)
        + np.frexp(classes // _SINGLE_CLASS_BANDS)[1]
    )


class AdagradTrainer:
    """Row-wise Adagrad trainer for quantized ``rows``, which must start with the shared rows.

    The initial accumulators, and so the initial step sizes, are estimated from the number of examples already ``seen``
    and each row's share of them (``unigram_probs``).
    """

    def __init__(
        self,
        rows: np.ndarray,
        bands: np.ndarray,
        unigram_probs: np.ndarray,
        band_probs: np.ndarray,
        seen: int,
    ):
        self.embeddings, self.outputs = (
            half * QUANTIZATION_STEP for half in np.hsplit(rows, 2)
        )
        self.bands = bands
        self.band_shares = band_probs.astype(np.float32)
        self.seen = seen
        self.squares = np.tile(
            (_FIRST_SQUARES + _SQUARES_PER_EXAMPLE * seen * unigram_probs).astype(
                np.float32
            ),
            (2, 1),
        )
        self.squares[:, :SHARED_ROWS] += _SQUARES_PER_EXAMPLE * seen / len(band_probs)
        self.is_touched = np.zeros(len(rows), bool)
        self._slots = np.zeros(len(rows), np.int32)

    def learn(self, examples: np.ndarray) -> None:
        """Train for one shuffled pass over ``examples``, increasing the batch size as training progresses.

        Each column of ``examples`` holds two context row indices and a target row index.
        """
        order = np.random.default_rng(self.seen).permutation(examples.shape[1])
        start = 0
        while start < len(order):
            batch_size = (
                min(max(self.seen // 64, _SMALLEST_BATCH), _LARGEST_BATCH)
                // _GROUP
                * _GROUP
            )
            batch = order[start : start + batch_size]
            start, self.seen = start + batch_size, self.seen + len(batch)
            gradients = self.gradients(
                examples.take(
                    np.resize(batch, -(-len(batch) // _GROUP) * _GROUP), axis=1
                )
            )
            for table, accumulators, gradient in zip(
                (self.embeddings, self.outputs), self.squares, gradients
            ):
                self._descend(table, accumulators, *gradient)

    def gradients(self, examples: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (row indices, gradients) for the embeddings and for the outputs. Indices may contain duplicates.

        The NCE loss covers both the target and its band. Each group uses the first targets of the previous group as
        noise samples. There are few enough bands to compute their noise term in expectation instead of sampling it.
        """
        contexts = examples[:2].T.ravel()
        targets = examples[2]
        example_indices = np.arange(examples.shape[1])
        noise = np.roll(targets.reshape(-1, _GROUP), 1, axis=0)[:, :_NOISE_SAMPLES]
        position_weights = self.embeddings[: 2 * EMBEDDING_DIM]
        band_outputs = self.outputs[: len(self.band_shares)]
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = _predict(inputs, position_weights)
        grouped = predicted.reshape(-1, _GROUP, EMBEDDING_DIM)
        target_outputs = self.outputs.take(targets, axis=0)
        noise_outputs = self.outputs.take(noise, axis=0)

        grad_target = (
            _nce_probability(np.einsum("ij,ij->i", predicted, target_outputs))[:, None]
            - 1
        )
        grad_noise = _nce_probability(grouped @ noise_outputs.mT)
        band_nce_probs = _nce_probability(band_outputs @ predicted.T)
        grad_bands = band_nce_probs * (_NOISE_SAMPLES * self.band_shares[:, None])
        target_band_indices = (
            self.bands[targets] * len(example_indices) + example_indices
        )
        grad_bands.ravel()[target_band_indices] += (
            band_nce_probs.take(target_band_indices) - 1
        )
        grad_predicted = (
            grad_target * target_outputs
            + (grad_noise @ noise_outputs).reshape(predicted.shape)
            + grad_bands.T @ band_outputs
        )
        grad_predicted[:, -1] = 0
        embedding_grads = [
            (contexts, grad_predicted @ position_weights.T),
            (np.arange(len(position_weights)), inputs.T @ grad_predicted),
        ]
        output_grads = [
            (targets, grad_target * predicted),
            (noise, grad_noise.mT @ grouped),
        ]
        output_grads.append((np.arange(len(band_outputs)), grad_bands @ predicted))
        return [
            tuple(np.concatenate(column, axis=None) for column in zip(*parts))
            for parts in (embedding_grads, output_grads)
        ]

    def touched_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the updated rows and their values quantized to int8."""
        indices = np.flatnonzero(self.is_touched)
        halves = (
            np.rint(table[indices] / QUANTIZATION_STEP).clip(-127, 127)
            for table in (self.embeddings, self.outputs)
        )
        return indices, np.hstack([half.astype(np.int8) for half in halves])

    def _descend(
        self,
        table: np.ndarray,
        accumulators: np.ndarray,
        rows: np.ndarray,
        gradients: np.ndarray,
    ) -> None:
        self._slots[rows] = indices = np.arange(len(rows), dtype=np.int32)
        unique_rows = rows.compress(self._slots[rows] == indices)
        self._slots[unique_rows], self.is_touched[unique_rows] = (
            indices[: len(unique_rows)],
            True,
        )
        # View float32 pairs as complex64 to accumulate two values at a time.
        row_grads = np.zeros((len(unique_rows), EMBEDDING_DIM), np.float32)
        pair_indices = np.arange(len(unique_rows) * EMBEDDING_DIM // 2)
        scatter_indices = pair_indices.reshape(len(unique_rows), -1).take(
            self._slots[rows], axis=0
        )
        np.add.at(
            row_grads.view(np.complex64).ravel(),
            scatter_indices.ravel(),
            gradients.view(np.complex64),
        )
        accumulators[unique_rows] = sum_squares = (
            accumulators[unique_rows]
            + np.einsum("ij,ij->i", row_grads, row_grads) / EMBEDDING_DIM
        )
        row_grads *= (_LEARNING_RATE / np.sqrt(sum_squares))[:, None]
        table[unique_rows] = table.take(unique_rows, axis=0) - row_grads


def predict_vectors(rows: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Return the predicted vector for each column of two context row indices."""
    inputs = (
        rows.reshape(-1, EMBEDDING_DIM)
        .take(2 * contexts.T, axis=0)
        .reshape(-1, 2 * EMBEDDING_DIM)
        .astype(np.float32)
    )
    return _predict(
        inputs, rows[: 2 * EMBEDDING_DIM, :EMBEDDING_DIM] * QUANTIZATION_STEP**2
    )


def band_log_probabilities(
    rows: np.ndarray, weights: np.ndarray, predicted: np.ndarray, bands: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each target band, given the unigram ``weights`` of all bands."""
    outputs = _with_priors(rows[: len(weights)], weights)
    log_probs = []
    for start in range(0, len(bands), _GROUP * _GROUPS_PER_SWEEP):
        chunk = slice(start, start + _GROUP * _GROUPS_PER_SWEEP)
        log_probs.append(
            _log_softmax((outputs @ predicted[chunk].T)[None], bands[None, chunk])
        )
    return np.concatenate(log_probs, axis=None)


def member_log_probabilities(
    rows: np.ndarray,
    weights: np.ndarray,
    predicted: np.ndarray,
    targets: np.ndarray,
    class_size: int,
) -> np.ndarray:
    """Return the natural log probability of each target within its class, an aligned block of ``class_size`` rows.

    Targets are sorted by class into tiles, so that a tile's logits are the product of two small matrices.
    """
    classes = targets // class_size
    order = classes.astype(np.min_scalar_type(len(rows) // class_size)).argsort(
        kind="stable"
    )
    counts = np.bincount(classes)
    tile_counts = -(-counts // _GROUP)
    slots = concat_ranges(_GROUP * lengths_to_offsets(tile_counts)[:-1], counts)
    tile_class = np.arange(len(counts)).repeat(tile_counts)
    example_indices = np.zeros((len(tile_class), _GROUP), np.intp)
    log_probs = np.zeros((len(tile_class), _GROUP), np.float32)
    example_indices.put(slots, order)
    for start in range(0, len(example_indices), _GROUPS_PER_SWEEP):
        chunk = slice(start, start + _GROUPS_PER_SWEEP)
        unique_classes, inverse = np.unique(tile_class[chunk], return_inverse=True)
        members = unique_classes[:, None] * class_size + np.arange(class_size)
        outputs = _with_priors(rows.take(members, axis=0), weights[members]).take(
            inverse, axis=0
        )
        log_probs[chunk] = _log_softmax(
            outputs @ predicted.take(example_indices[chunk], axis=0).mT,
            targets[example_indices[chunk]] % class_size,
        )
    result = np.zeros(len(targets))
    result[order] = log_probs.take(slots)
    return result


def _predict(inputs: np.ndarray, position_weights: np.ndarray) -> np.ndarray:
    predicted = inputs @ position_weights
    predicted[:, -1] = 1
    return predicted


def _nce_probability(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(
        0.5 * (logits - np.log(_NOISE_SAMPLES, dtype=np.float32))
    )


def _with_priors(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return dequantized output vectors with the log weight added to the bias. Zero-weight rows are padding."""
    outputs = rows[..., EMBEDDING_DIM:] * QUANTIZATION_STEP
    outputs[..., -1] += np.log(np.maximum(weights, 1e-20), dtype=np.float32)
    return outputs


def _log_softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-softmax at each target row, for a stack of logit matrices with one example per column."""
    logits -= logits.max(axis=1, keepdims=True)
    target_logits = np.take_along_axis(logits, targets[:, None], axis=1)[:, 0]
    return target_logits - np.log(
        np.ones(logits.shape[1], np.float32) @ np.exp(logits, out=logits)
    )
