"""Vectorized extraction of words and word shingles from text batches, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.batches import splitmix64
from tillcast.llm.arrays import (
    ArrowColumn,
    unpack_binary_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    split_by_cost,
)

SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def limit_text_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at twice ``SLICE_BYTES``, unless it is already configured.

    Spark's default batches hold tens of megabytes of text, with several copies in the JVM and the Python worker. Call
    this once if executor memory is limited. No operator changes the setting, and no result depends on it.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def text_or_empty(column: str) -> Column:
    """Sanitize a column for Python workers: cast to valid UTF-8 and replace null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a batch into row ranges of ``target_bytes`` plus at most one text, to bound a task's working memory."""
    return split_by_cost(np.diff(unpack_binary_array(texts)[1]), target_bytes)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    _release_unused_memory()
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], target_bytes)
    )


def map_texts(
    column: str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Apply a mapper to slices of a text column. ``mapper_factory`` creates the mapper once per non-empty task."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_unused_memory()
        mapper = None
        for texts in batches:
            mapper = mapper or mapper_factory()
            yield from (mapper(texts[rows]) for rows in slice_by_bytes(texts))

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and evaluate it twice.
    return F.arrow_udf(map_batches, result_type).asNondeterministic()(
        text_or_empty(column)
    )


def _release_unused_memory() -> None:
    """Release unused Arrow memory: workers are reused, and memory one allocator retains is unavailable to others."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span in eight-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<i8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, num_tail_blocks)
    block_offsets = 8 * concat_ranges(1, num_tail_blocks)
    tail_blocks = (
        blocks[starts[span_idx] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - block_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        splitmix64(splitmix64(tail_blocks) + block_offsets),
        lengths_to_offsets(num_tail_blocks),
    )
    return splitmix64(hashes + lengths)


class WordBatch:
    """A batch of texts split into words on ``separators`` (ASCII whitespace by default), with A-Z lowercased.

    ``starts`` and ``ends`` index into ``data``, and text ``i`` has the words ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(self, texts: ArrowColumn, separators: bytes | None = None):
        data, self.text_offsets = unpack_binary_array(texts)
        self.data = data + (data - ord("A") < 26) * np.uint8(32)
        is_word_byte = (
            ~self.is_among(separators)
            if separators
            else (data != ord(" ")) & (data - ord("\t") > 4)
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.hashes = hash_spans(self.data, self.starts, self.ends)

    def is_among(self, characters: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``data`` that match any of the given ASCII characters."""
        return np.frombuffer(
            self.data.tobytes().translate(
                bytes(byte in characters for byte in range(256))
            ),
            bool,
        )

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(2 * indices).cast(pa.string())

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct hashes of each text's ``width``-word shingles, and per-text offsets.

        A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
        """
        word_counts = np.diff(self.offsets)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = concat_ranges(self.offsets[:-1], shingle_counts)
        text_ends = np.repeat(self.offsets[1:], shingle_counts)
        padded = np.pad(self.hashes, (0, width))
        shingles = padded[starts]
        for step in range(1, width):
            shingles = shingles * 0x2545F4914F6CDD1D + padded[starts + step] * (
                starts + step < text_ends
            )
        shingles = splitmix64(shingles)
        offsets = lengths_to_offsets(shingle_counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_new = np.ones(len(shingles), bool)
        is_new[1:] = shingles[1:] != shingles[:-1]
        is_new[offsets[:-1][shingle_counts > 0]] = True
        return shingles[is_new], lengths_to_offsets(segment_sums(is_new, offsets))
