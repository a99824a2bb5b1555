"""Score documents with a neural language model trained on the corpus itself.

A text is tokenized into words (split on ASCII whitespace, with A-Z lower-cased, compared as 64-bit hashes) followed by
an end token. All training tokens are counted and used to train a log-bilinear network. Every word that reaches a
minimum count enters the vocabulary, as both context and output, so the network grows with the corpus. Rarer words have
too few examples to learn their own vectors, so they share a *shape*: a hash bucket based on their first bytes. A
shape's probability is split among its words, plus one unseen word, in proportion to their add-one smoothed counts.

The network is stored as a table with one row per symbol (word or shape). The *head*, a bounded number of the most
frequent symbols, is broadcast. The remaining *tail* rows are joined to the text partitions that need them, identified
by the ``lot`` column. Each partition emits only the rows it updated.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.batches import splitmix64
from tillcast.llm import log_bilinear
from tillcast.llm.arrays import (
    ArrowColumn,
    unpack_binary_array,
    unpack_list_array,
    lengths_to_offsets,
    segment_sums,
    to_binary_array,
    to_list_array,
)
from tillcast.llm.frames import hash_partition_id, compute_num_partitions
from tillcast.llm.log_bilinear import (
    CLASS_SIZE,
    SHARED_ROWS,
    EMBEDDING_DIM,
    AdagradTrainer,
    get_band_ids,
    init_rows,
)
from tillcast.llm.texts import SLICE_BYTES, WordBatch, slice_batches, text_or_empty
from tillcast.llm.token_counts import TokenCounts, apply_with_counts
from tillcast.operators.ranking import number_rows
from tillcast.session import checkpoint_as_table

MIN_COUNT = 5
TRAINING_ROUNDS = 4
PARTITION_BYTES = 24 << 20

# The head uses 48 bytes per row. Tail classes are small because a partition must fetch each word's entire class.
HEAD_ROWS = 1 << 20
TAIL_CLASS_SIZE = 8

NUM_WORD_SHAPES = 512
FIRST_WORD_ROW = SHARED_ROWS + NUM_WORD_SHAPES

_END_TOKEN = 0
_SHAPE_OF_FIRST_BYTES = (
    SHARED_ROWS + splitmix64(np.arange(1 << 16)) % NUM_WORD_SHAPES
).astype(np.int16)
_EXAMPLES_PER_SHUFFLE = 1 << 19
_ROWS_PER_TASK = 1 << 16

# Conservative estimate of text bytes per rare word, used only to size tasks.
_BYTES_PER_RARE_WORD = 12


class TokenBatch:
    """Token hashes for a batch of texts, with the row index of each token's shape."""

    def __init__(self, texts: ArrowColumn):
        words = WordBatch(texts)
        first_byte = words.data[words.starts]
        second_byte = words.data[np.minimum(words.starts + 1, words.ends - 1)]
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.hashes = np.insert(words.hashes, words.offsets[1:], _END_TOKEN)
        self.shapes = _SHAPE_OF_FIRST_BYTES.take(
            np.insert(
                first_byte.astype(np.uint16) << 8 | second_byte, words.offsets[1:], 0
            )
        )


class LocalNetwork:
    """The model rows available to one task: the ``head``, followed by the fetched ``tail`` rows in order."""

    def __init__(
        self, head: tuple[np.ndarray, ...], tail: Iterable[pa.RecordBatch] = ()
    ):
        tail, self.head_rows = list(tail), len(head[0])
        tokens, weights, rows = zip(head, *map(_rows_to_arrays, tail))
        row_ids = [
            np.arange(self.head_rows),
            *[batch["number"].to_numpy() for batch in tail],
        ]
        self.words = pd.Index(np.concatenate(tokens)[FIRST_WORD_ROW:])
        self.numbers, self.weights, self.rows = (
            np.concatenate([*parts, np.zeros_like(parts[0][:CLASS_SIZE])])
            for parts in (row_ids, weights, rows)
        )
        self.bands = get_band_ids(self.numbers)

    def examples(self, tokens: TokenBatch) -> np.ndarray:
        """Build one column per token: two context rows and its target row. Texts are left-padded with two end tokens."""
        word_indices = self.words.get_indexer(tokens.hashes)
        rows = np.where(word_indices < 0, tokens.shapes, word_indices + FIRST_WORD_ROW)
        examples = np.stack([np.roll(rows, 2), np.roll(rows, 1), rows])
        examples[0, tokens.offsets[:-1]] = rows[-1]
        return examples

    def log10_probabilities(
        self, examples: np.ndarray, band_weights: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each example's target given its context."""
        predicted = log_bilinear.predict_vectors(self.rows, examples[:2])
        targets = examples[2]
        log_probs = -np.log(band_weights)[bands := self.bands[targets]]
        log_probs += log_bilinear.band_log_probabilities(
            self.rows, band_weights, predicted, bands
        )
        for class_size, mask in (
            (CLASS_SIZE, targets < self.head_rows),
            (TAIL_CLASS_SIZE, targets >= self.head_rows),
        ):
            if mask.any():
                target_rows = targets.compress(mask)
                vectors = predicted.compress(mask, axis=0)
                member_log_probs = log_bilinear.member_log_probabilities(
                    self.rows, self.weights, vectors, target_rows, class_size
                )
                class_weights = np.add.reduceat(
                    self.weights, np.arange(0, len(self.weights), class_size)
                )
                log_probs[mask] += member_log_probs + np.log(
                    class_weights[target_rows // class_size]
                )
        return log_probs / np.log(10)


@dataclass(frozen=True)
class LanguageModel:
    """The persisted network, the persisted counts of words too rare for its vocabulary, and corpus token totals.

    ``rows`` has the columns ``number``, ``token``, ``weight`` (the unigram weight) and ``vector``.
    """

    rows: DataFrame
    row_count: int
    head_rows: int
    band_weights: np.ndarray
    rare_counts: DataFrame
    total: int
    distinct: int

    @property
    def has_tail(self) -> bool:
        """Whether the model has more rows than fit in the head."""
        return self.row_count > self.head_rows

    def head(self) -> tuple[np.ndarray, ...]:
        """Collect the tokens, weights and vectors of the rows that are broadcast to every task."""
        return _rows_to_arrays(
            self.rows.where(F.col("number") < self.head_rows)
            .toArrow()
            .sort_by("number")
        )

    def in_lots(
        self, texts_df: DataFrame, num_partitions: int, class_size: int
    ) -> DataFrame:
        """Repartition the texts, prepending the tail classes (of ``class_size`` rows) that hold each partition's words.

        A row's partition and sort position depend only on its ``key`` and ``text``, not on the input partitioning.
        """
        assigned_df = texts_df.withColumn("draw", F.xxhash64("key", "text")).withColumn(
            "lot", hash_partition_id(num_partitions, "draw")
        )
        if self.has_tail:
            tail_df = self.rows.where(F.col("number") >= self.head_rows).selectExpr(
                "*", f"number DIV {class_size} AS run"
            )
            head = texts_df.sparkSession.sparkContext.broadcast(
                self.head()[0][FIRST_WORD_ROW:]
            )
            tail_tokens_df = assigned_df.select("lot", "text").mapInArrow(
                partial(_find_tail_tokens, head), "lot int, token long"
            )
            fetched_df = (
                tail_tokens_df.distinct()
                .join(tail_df, "token")
                .select("lot", "run")
                .distinct()
                .join(tail_df, "run")
            )
            assigned_df = assigned_df.unionByName(
                fetched_df.withColumn("draw", F.col("number")).drop("run"),
                allowMissingColumns=True,
            )
        return assigned_df.repartitionById(num_partitions, "lot").sortWithinPartitions(
            F.col("text").isNotNull(), "draw"
        )


def fit_language_model(
    docs_df: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_count: int = MIN_COUNT,
    rounds: int = TRAINING_ROUNDS,
    head_rows: int = HEAD_ROWS,
    lot_bytes: int = PARTITION_BYTES,
) -> LanguageModel:
    """Count all tokens in ``docs_df`` and train for one epoch. The result is independent of the input partitioning.

    Documents are split into ``rounds`` subsets, each twice the size of the previous one, and processed in partitions of
    about ``lot_bytes``. Each partition trains a local copy of the rows it needs, and each row is then set to the mean
    of its updated copies.

    Words seen at least ``min_count`` times enter the vocabulary, with frequency ties broken by ascending hash. Null
    text is treated as empty (a single end token), and long texts are not truncated. Duplicate rows count each time, and
    other columns are ignored. If the input is empty, every token is unseen.
    """
    if head_rows % CLASS_SIZE or head_rows < FIRST_WORD_ROW:
        raise ValueError(
            f"The head must be a multiple of {CLASS_SIZE} rows, and at least {FIRST_WORD_ROW}."
        )
    texts_df = docs_df.select(
        F.col(key).alias("key"), text_or_empty(text).alias("text")
    )
    model = _init_model(texts_df, min_count, head_rows)
    seen = 0
    texts_df = texts_df.withColumn(
        "round", F.length(F.bin(hash_partition_id(2**rounds - 1, "text", "key") + 1))
    )
    bytes_by_round = dict(
        texts_df.groupBy("round").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    for round_id, round_bytes in sorted(bytes_by_round.items()):
        num_partitions = math.ceil(round_bytes / lot_bytes)
        head = docs_df.sparkSession.sparkContext.broadcast(model.head())
        partitioned_df = model.in_lots(
            texts_df.where(F.col("round") == round_id).drop("round"),
            num_partitions,
            class_size=1,
        )
        updates_df = partitioned_df.mapInArrow(
            partial(_train_partition, head, model.band_weights, seen),
            "number long, trained binary",
        )
        updates_df = updates_df.repartition(
            compute_num_partitions(
                docs_df.sparkSession, model.row_count, _ROWS_PER_TASK
            ),
            "number",
        )
        rows_df = model.rows.join(
            updates_df.mapInArrow(_average_rows, "number long, trained binary"),
            "number",
            "left",
        )
        rows_df = rows_df.select(
            "number", "token", "weight", F.coalesce("trained", "vector").alias("vector")
        )
        model = replace(model, rows=checkpoint_as_table(rows_df))
        seen += (
            model.total * round_bytes // sum(bytes_by_round.values()) // num_partitions
        )
        head.destroy()
    return model


def score_texts(
    docs_df: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` for each row.

    Both scores are log10 probabilities of the full text, regardless of length: ``base_score`` uses add-one smoothed
    unigram counts and ``score`` uses the model. Null text is treated as empty. Rows with null or duplicate keys are
    scored normally, other columns are ignored, and empty input gives an empty result. If the model has no tail, texts
    are scored in their input partitions and only rare-word hashes are shuffled, to look up their counts.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(
        F.col(key).alias("key"), text_or_empty(text).alias("text")
    )
    schema = f"key {texts_df.dtypes[0][1]}, n_tokens long, n_known long, base_score double, score double"
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + _BYTES_PER_RARE_WORD)).first()[0]
        or 0
    )
    if model.has_tail:
        texts_df = model.in_lots(
            texts_df,
            compute_num_partitions(spark, total_bytes, PARTITION_BYTES),
            TAIL_CLASS_SIZE,
        )
    head = spark.sparkContext.broadcast(model.head())
    score_fn = partial(
        _score_partition, head, model.band_weights, model.total + model.distinct
    )
    scored_df = apply_with_counts(
        texts_df.mapInArrow(score_fn, f"{schema}, rare array<long>"),
        lambda lot: unpack_list_array(lot["rare"]),
        _add_rare_word_scores,
        schema,
        total_tokens=total_bytes // _BYTES_PER_RARE_WORD + model.distinct,
        counted_in=model.rare_counts,
    )
    return scored_df.withColumnRenamed("key", key)


def _init_model(texts_df: DataFrame, min_count: int, head_rows: int) -> LanguageModel:
    """Build an untrained model by counting tokens and assigning row IDs. A word's weight is its count plus one."""
    count = F.col("count")
    counts_df = texts_df.select("text").mapInArrow(
        _count_tokens, "token long, shape short, count long"
    )
    counts_df = checkpoint_as_table(
        counts_df.groupBy("token", "shape").agg(F.sum(count).alias("count"))
    )
    num_tokens, num_distinct, vocab_size = counts_df.agg(
        F.sum(count), F.count("*"), F.count_if(count >= min_count)
    ).first()
    rare_df = counts_df.where(count < min_count)
    vocab_df = counts_df.where(count >= min_count)
    unseen_df = texts_df.sparkSession.range(0, FIRST_WORD_ROW, 1, 1).selectExpr(
        "id", f"int(id >= {SHARED_ROWS}) AS weight"
    )
    shapes_df = (
        unseen_df.union(rare_df.select("shape", count + 1))
        .groupBy("id")
        .agg(F.lit(0), F.sum("weight"))
    )
    vocab_df = number_rows(
        vocab_df,
        [F.desc("count"), "token"],
        "number",
        start=FIRST_WORD_ROW,
        as_type="bigint",
    )
    init_vector_udf = F.arrow_udf(
        lambda row_ids: _serialise_vectors(init_rows(row_ids.to_numpy())), "binary"
    )
    rows_df = vocab_df.select("number", "token", (count + 1).alias("weight")).union(
        shapes_df
    )
    rows_df = checkpoint_as_table(
        rows_df.withColumn("vector", init_vector_udf("number"))
    )
    band_udf = F.arrow_udf(
        lambda row_ids: pa.array(get_band_ids(row_ids.to_numpy())), "long"
    )
    bands_df = rows_df.where(F.col("number") >= SHARED_ROWS).select(
        band_udf("number").alias("band"), "weight"
    )
    band_weights = np.array(
        [
            weight
            for _, weight in sorted(bands_df.groupBy("band").sum("weight").collect())
        ],
        float,
    )
    return LanguageModel(
        rows_df,
        FIRST_WORD_ROW + vocab_size,
        head_rows,
        band_weights,
        rare_df,
        num_tokens or 0,
        num_distinct,
    )


def _serialise_vectors(rows: np.ndarray) -> pa.Array:
    return to_binary_array(rows.ravel(), 2 * EMBEDDING_DIM * np.arange(len(rows) + 1))


def _deserialise_vectors(column: ArrowColumn) -> np.ndarray:
    return unpack_binary_array(column)[0].view(np.int8).reshape(-1, 2 * EMBEDDING_DIM)


def _rows_to_arrays(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    return (
        rows["token"].to_numpy(),
        rows["weight"].to_numpy(),
        _deserialise_vectors(rows["vector"]),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 2 * SLICE_BYTES):
        tokens = TokenBatch(batch["text"])
        codes, unique_hashes = pd.factorize(tokens.hashes)
        shapes = np.zeros(len(unique_hashes), np.int16)
        shapes[codes] = tokens.shapes
        yield pa.record_batch(
            {"token": unique_hashes, "shape": shapes, "count": np.bincount(codes)}
        )


def _find_tail_tokens(
    head: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    head_tokens = pd.Index(head.value)
    for batch in slice_batches(batches):
        tokens = TokenBatch(batch["text"])
        partition_ids = batch["lot"].to_numpy().repeat(np.diff(tokens.offsets))
        lookup_keys = pa.record_batch({"lot": partition_ids, "token": tokens.hashes})
        yield lookup_keys.filter(head_tokens.get_indexer(tokens.hashes) < 0)


def _load_network_and_texts(
    head: Broadcast, batches: Iterator[pa.RecordBatch]
) -> tuple[LocalNetwork, Iterator[pa.RecordBatch]]:
    """Build the local network from the head and the partition's leading tail rows, and return it with the text slices."""
    tail, initial_text_batches = [], []
    for batch in batches:
        num_tail_rows = batch["text"].null_count
        tail += [batch[:num_tail_rows]] if num_tail_rows else []
        if num_tail_rows < len(batch):
            initial_text_batches = [batch[num_tail_rows:]]
            break
    return LocalNetwork(head.value, tail), slice_batches(
        chain(initial_text_batches, batches)
    )


def _train_partition(
    head: Broadcast,
    band_weights: np.ndarray,
    seen: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the updated rows.

    Examples are shuffled in fixed-size chunks, so the result does not depend on the input batch size.
    """
    (network, text_batches), total_weight = (
        _load_network_and_texts(head, batches),
        band_weights.sum(),
    )
    trainer = AdagradTrainer(
        network.rows,
        network.bands,
        network.weights / total_weight,
        band_weights / total_weight,
        seen,
    )
    buffer = np.zeros((3, 0), np.intp)
    for batch in text_batches:
        buffer = np.hstack([buffer, network.examples(TokenBatch(batch["text"]))])
        while buffer.shape[1] > _EXAMPLES_PER_SHUFFLE:
            chunk, buffer = np.hsplit(buffer, [_EXAMPLES_PER_SHUFFLE])
            trainer.learn(chunk)
    trainer.learn(buffer)
    updated_indices, rows = trainer.touched_rows()
    yield pa.record_batch(
        {
            "number": network.numbers[updated_indices],
            "trained": _serialise_vectors(rows),
        }
    )


def _average_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the trained copies of each row. Integer sums keep the result independent of input order."""
    row_ids = pd.Index([], np.int64)
    sums = np.zeros((2 * EMBEDDING_DIM + 1, 0), np.int64)
    for batch in batches:
        batch_row_ids = batch["number"].to_numpy()
        if len(
            new_ids := np.unique(batch_row_ids[row_ids.get_indexer(batch_row_ids) < 0])
        ):
            row_ids = pd.Index(np.append(row_ids, new_ids))
            sums = np.pad(sums, ((0, 0), (0, len(new_ids))))
        indices = row_ids.get_indexer(batch_row_ids)
        for total, values in zip(
            sums,
            [*_deserialise_vectors(batch["trained"]).T.astype(np.int64, order="C"), 1],
        ):
            np.add.at(total, indices, values)
    means = np.rint(sums[:-1] / sums[-1]).T.astype(np.int8)
    yield pa.record_batch(
        {"number": row_ids.to_numpy(), "trained": _serialise_vectors(means)}
    )


def _score_partition(
    head: Broadcast,
    band_weights: np.ndarray,
    weight: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score each text with its rare words treated as unseen, and emit their hashes for a later count lookup."""
    network, text_batches = _load_network_and_texts(head, batches)
    for batch in text_batches:
        tokens = TokenBatch(batch["text"])
        examples = network.examples(tokens)
        offsets = tokens.offsets
        is_rare = examples[2] < FIRST_WORD_ROW
        log_weights = np.log10(network.weights[examples[2]])
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(~is_rare, offsets),
                "base_score": segment_sums(
                    log_weights * ~is_rare - np.log10(weight + 1), offsets
                ),
                "score": segment_sums(
                    network.log10_probabilities(examples, band_weights)
                    - log_weights * is_rare,
                    offsets,
                ),
                "rare": to_list_array(
                    tokens.hashes[is_rare],
                    lengths_to_offsets(segment_sums(is_rare, offsets)),
                ),
            }
        )


def _add_rare_word_scores(lot: pa.Table, rare: TokenCounts) -> pa.Table:
    score_delta = segment_sums(np.log10(rare.counts + 1), rare.offsets)
    deltas = {
        "n_known": segment_sums(rare.counts > 0, rare.offsets),
        "base_score": score_delta,
        "score": score_delta,
    }
    totals = {name: lot[name].to_numpy() + delta for name, delta in deltas.items()}
    return pa.table({"key": lot["key"], "n_tokens": lot["n_tokens"]} | totals)
