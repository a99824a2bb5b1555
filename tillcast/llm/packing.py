"""Pack documents into fixed-length training sequences using bounded-space online best-fit bin packing.

``tokenize_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns each piece a sequence and offset, and
``assemble_sequences`` concatenates the pieces.
Token ids are stored in a binary column as little-endian uint32, the format that data loaders memory-map.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    unpack_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from tillcast.llm.frames import pack_row, unpack_row
from tillcast.llm.texts import slice_batches, text_or_empty
from tillcast.llm.tokenizer import WordEncoder, broadcast_tokenizer
from tillcast.session import checkpoint_as_table

MAX_OPEN_BINS = 1 << 15
WAVES_PER_STREAM = 4


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents into one row per piece: ``key``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    ``eos_id`` is appended to every document, so a null or empty text yields one token. Documents longer than
    ``capacity`` are split into full-length pieces, with any remainder as the first piece. Rows with a null or duplicate
    key are processed normally. Other columns are ignored, and empty input yields no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or WordEncoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(*unpack_binary_array(batch["text"]))
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            columns = [
                piece_indices.astype(np.int32),
                ends - lengths,
                lengths,
                to_binary_array(ids, lengths_to_offsets(lengths)),
            ]
            yield pa.record_batch(
                [batch["key"].take(doc_indices), *columns],
                [key, "piece", "start", "length", "ids"],
            )

    texts_df = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    return texts_df.mapInArrow(
        tokenize_and_split,
        f"`{key}` {texts_df.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    length: str = "length",
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, packing pieces contiguously into sequences of at most ``capacity`` tokens.

    A full-length piece forms its own sequence and is not shuffled. Shorter pieces are distributed evenly across
    partitions, each of which keeps at most ``open_bins`` sequences open. They are processed in waves (hash buckets of
    about ``open_bins`` pieces), longest first, so that short pieces fill the space left by long ones.

    All rows are kept, including duplicates. Both columns are null if the length is null, below 1 or above ``capacity``.
    Pieces of equal length keep their input order. Existing ``sequence_id`` and ``offset`` columns are overwritten, and
    all other columns are preserved. Empty input yields no rows.
    """
    size, row_id = F.col("size"), F.col("number")
    checkpointed_df = checkpoint_as_table(
        pieces.select(
            pack_row(pieces),
            F.col(length).alias("size"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    is_short = F.coalesce(size.between(1, capacity - 1), F.lit(False))
    num_waves = max(math.ceil(checkpointed_df.filter(is_short).count() / open_bins), 1)
    num_partitions = math.ceil(num_waves / WAVES_PER_STREAM)

    def assign_bins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bins = OpenBins(capacity, open_bins)
        for sizes in batches:
            yield pa.array(
                [bins.place(piece_size) for piece_size in sizes.to_pylist()],
                pa.list_(pa.int64()),
            )

    partition_id = F.col("wave") % num_partitions
    packed_df = (
        checkpointed_df.filter(is_short)
        .withColumn("wave", F.pmod(F.xxhash64(row_id), F.lit(num_waves)))
        .repartitionById(num_partitions, partition_id.cast("int"))
        .sortWithinPartitions("wave", size.desc(), row_id)
        .withColumn(
            "place", F.arrow_udf(assign_bins, "array<long>").asNondeterministic()(size)
        )
        .select(
            "row",
            2 * (F.col("place")[0] * num_partitions + partition_id) + 1,
            F.col("place")[1],
        )
    )
    is_full = size == capacity
    passthrough_df = checkpointed_df.filter(~is_short).select(
        "row", F.when(is_full, 2 * row_id), F.when(is_full, F.lit(0).cast("long"))
    )
    return unpack_row(
        packed_df.union(passthrough_df).toDF("row", "sequence_id", "offset"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with the concatenated ``ids`` and start ``offsets`` of its pieces."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped_df.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


class OpenBins:
    """Best-fit packer with at most ``limit`` open bins. Bit ``n`` of ``spaces`` is set if one has exactly ``n`` free."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.spaces = self.open = self.started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting bin and return the bin id and offset.

        If no bin fits, open a new one, first closing the fullest bin if the limit has been reached.
        """
        if fit_mask := self.spaces >> length:
            free_space = length + _lowest_set_bit_index(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self.open == self.limit:
                self._take(_lowest_set_bit_index(self.spaces))
            free_space, bin_id = self.capacity, self.started
            self.started += 1
        if remaining := free_space - length:
            self.by_space[remaining].append(bin_id)
            self.spaces |= 1 << remaining
            self.open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self.by_space[free_space]
        if len(bins) == 1:
            self.spaces ^= 1 << free_space
        self.open -= 1
        return bins.pop()


def _lowest_set_bit_index(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
