"""BPE encoding and decoding, with token ids reused for passages that repeat across documents.

A rolling hash splits each text into content-defined chunks, so a passage produces the same chunks regardless of its
position. Chunks are counted across the corpus, and duplicates are encoded once. A boundary may fall inside a word, so
the text around each boundary is re-encoded in a growing window until its tokens match both adjacent chunks.

The token ids of the most frequent chunks are broadcast. There are too many rare duplicate chunks to broadcast, so texts
that consist largely of them are co-located in the same partition. All other texts are encoded without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillcast.llm.arrays import (
    unpack_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from tillcast.llm.frames import pack_row, unpack_row
from tillcast.llm.texts import map_texts, slice_batches, hash_spans, text_or_empty
from tillcast.llm.tokenizer import (
    Decoder,
    TokenIdCache,
    WordEncoder,
    broadcast_tokenizer,
)
from tillcast.operators.lookup import Lookup
from tillcast.session import checkpoint_as_table

CHUNK_BYTES = 256
MAX_BROADCAST_BYTES = 16 << 20
TASK_MEMO_BYTES = 16 << 20

# Shuffling a text costs more than encoding it, unless roughly this fraction of it can be served from the cache.
GATHERED_FRACTION = 0.25

_HASH_WINDOW_BYTES = 16
_HASH_MULTIPLIER = 0x9E3779B1


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text: str = "text",
    with_decoded: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    shared_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add an ``ids`` column with each full text's token ids, and optionally ``decoded`` with the round-tripped text.

    The most frequent duplicate chunks, up to ``shared_bytes`` of text, are encoded once and broadcast. Other chunks are
    encoded and cached per task, and texts that share many of them are co-located, regardless of corpus size. Neither
    ``chunk_bytes`` nor ``shared_bytes`` affects the resulting ids.

    Null or empty texts produce no ids. All rows are preserved, including duplicates, but row order is not. Existing
    columns are preserved unless an added column replaces them. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    duplicates = DuplicateChunks(docs, text, chunk_bytes, shared_bytes)
    common_ids_bc = spark.sparkContext.broadcast(duplicates.common_ids(tokenizer_bc))
    output_fields = {"ids": "array<int>"} | (
        {"decoded": "string"} if with_decoded else {}
    )

    def make_batch_encoder():
        encoder = ChunkEncoder(tokenizer_bc.value, common_ids_bc.value, chunk_bytes)
        decoder = Decoder(encoder.words.tokenizer) if with_decoded else None

        def encode_batch(batch: pa.Array) -> pa.Array:
            ids = to_list_array(*encoder.encode(*unpack_binary_array(batch)))
            return pa.StructArray.from_arrays(
                [ids, decoder(ids)] if decoder else [ids], list(output_fields)
            )

        return encode_batch

    result = map_texts(
        text,
        make_batch_encoder,
        ", ".join(f"{name} {dtype}" for name, dtype in output_fields.items()),
    )
    return (
        duplicates.gathered()
        .withColumn("ids", result)
        .withColumns({name: F.col("ids")[name] for name in output_fields})
    )


def decode(encoded: DataFrame, tokenizer_path: str, *, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text of each id list. Null lists give an empty string; unknown ids are skipped.

    Lists are never truncated. All rows are preserved, including duplicates, as are all columns except an existing
    ``decoded``, which is replaced. Empty input gives an empty result.
    """
    tokenizer_bc = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(Tokenizer.from_str(tokenizer_bc.value)), batches)

    return encoded.withColumn(
        "decoded",
        F.arrow_udf(decode_batches, "string")(F.filter(ids, lambda x: x >= 0)),
    )


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the text boundaries plus the character starts where a rolling hash of the previous 16 bytes is small."""
    hashes = data * np.uint32(_HASH_MULTIPLIER)
    width = 1
    while width < _HASH_WINDOW_BYTES:
        hashes[width:] += hashes[:-width] * np.uint32(
            pow(_HASH_MULTIPLIER, width, 1 << 32)
        )
        width *= 2
    candidates = np.flatnonzero(hashes[:-1] < (1 << 32) // chunk_bytes) + 1
    pos_in_text = (
        candidates - offsets[np.searchsorted(offsets, candidates, "right") - 1]
    )
    boundaries = np.union1d(
        candidates[(pos_in_text >= _HASH_WINDOW_BYTES) & (data[candidates] >> 6 != 2)],
        offsets,
    )
    return np.union1d(
        boundaries[1:][np.diff(boundaries) >= _HASH_WINDOW_BYTES], offsets
    )


class DuplicateChunks:
    """Finds the chunks that occur more than once across all texts in ``docs``.

    The *common* chunks are the most frequent ones that fit within ``shared_bytes``. They are selected using a histogram
    of the counts, which avoids a global sort.
    """

    def __init__(self, docs: DataFrame, text: str, chunk_bytes: int, shared_bytes: int):
        def fingerprint_chunks(batches):
            for batch in slice_batches(batches):
                row_indices, fingerprints, chunks = _split_into_chunks(
                    batch["text"], chunk_bytes
                )
                columns = [
                    batch["digest"].take(row_indices),
                    fingerprints,
                    pc.binary_length(chunks),
                ]
                yield pa.record_batch(columns, ["digest", "fingerprint", "size"])

        self.docs, self.chunk_bytes = docs, chunk_bytes
        self._text = text_or_empty(text).alias("text")
        self._digest = F.xxhash64(text).alias("digest")
        texts = docs.select(self._digest, self._text)
        self._uses = checkpoint_as_table(
            texts.mapInArrow(
                fingerprint_chunks, "digest long, fingerprint long, size int"
            )
        )

        level = 1024 * F.floor(4 * F.log2("count")) + F.pmod("fingerprint", F.lit(1024))
        counts = self._uses.groupBy("fingerprint", "size").count()
        duplicates = checkpoint_as_table(
            counts.filter("count > 1").withColumn("level", level)
        )
        histogram = (
            duplicates.groupBy("level")
            .agg(F.sum("size").alias("size"))
            .toArrow()
            .sort_by([("level", "descending")])
        )
        levels_over_budget = histogram["level"].to_numpy()[
            np.cumsum(histogram["size"].to_numpy()) > shared_bytes
        ]
        is_common = F.col("level") > int(levels_over_budget.max(initial=0))
        self._common = duplicates.filter(is_common)
        self._rare = duplicates.filter(~is_common)

    def common_ids(self, tokenizer_bc: Broadcast) -> dict[bytes, bytes]:
        """Map each common chunk to its token ids. Chunks are deduplicated per task, then globally, before encoding."""
        fingerprints_bc = self.docs.sparkSession.sparkContext.broadcast(
            self._common.toArrow()["fingerprint"].to_numpy()
        )
        chunk_bytes = self.chunk_bytes

        def extract_common_chunks(batches):
            unseen = fingerprints_bc.value
            for batch in slice_batches(batches):
                _, fingerprints, chunks = _split_into_chunks(batch["text"], chunk_bytes)
                indices = pc.index_in(unseen, pa.array(fingerprints))
                unseen = unseen[indices.is_null().to_numpy(zero_copy_only=False)]
                yield pa.record_batch({"chunk": chunks.take(indices.drop_null())})

        def encode_chunks(batches):
            encoder = None
            for batch in batches:
                encoder = encoder or WordEncoder(tokenizer_bc.value)
                yield batch.append_column(
                    "ids",
                    to_binary_array(
                        *encoder.encode(*unpack_binary_array(batch["chunk"]))
                    ),
                )

        distinct_chunks = (
            self.docs.select(self._text)
            .mapInArrow(extract_common_chunks, "chunk binary")
            .distinct()
        )
        encoded = distinct_chunks.mapInArrow(
            encode_chunks, "chunk binary, ids binary"
        ).toArrow()
        return dict(zip(encoded["chunk"].to_pylist(), encoded["ids"].to_pylist()))

    def gathered(self) -> DataFrame:
        """Return ``docs``, with texts made up largely of rare duplicate chunks repartitioned and sorted by anchor.

        A text's anchor is the minimum fingerprint of those chunks. As in MinHash, the chance that two texts share an
        anchor approximates their chunk overlap, so duplicates and revisions are co-located. Spark splits skewed anchors.
        """
        rare_lookup = Lookup(
            self._rare.groupBy("fingerprint").agg(F.max("size").alias("reused")),
            ["fingerprint"],
        )
        anchor = F.min(F.when(F.col("reused").isNotNull(), F.col("fingerprint"))).alias(
            "anchor"
        )
        # Duplicate texts differ only in their input partition, so use the partition id to salt the joins.
        salt = F.spark_partition_id().alias("reader")
        chunks_by_text = rare_lookup.attach(
            self._uses.select("*", salt), spread_by=["reader"]
        ).groupBy("digest")
        reuse_stats = chunks_by_text.agg(
            anchor, (F.sum("reused") / F.sum("size")).alias("share")
        )
        anchor_lookup = Lookup(
            reuse_stats.filter(F.col("share") >= GATHERED_FRACTION).drop("share"),
            ["digest"],
        )
        if not anchor_lookup.row_count:
            return self.docs
        joined = anchor_lookup.attach(
            self.docs.select(pack_row(self.docs), self._digest, salt),
            spread_by=["reader"],
        )
        rebalanced = (
            joined.filter("anchor IS NOT NULL")
            .hint("rebalance", "anchor")
            .sortWithinPartitions("anchor")
        )
        return unpack_row(joined.filter("anchor IS NULL")).union(unpack_row(rebalanced))


def _split_into_chunks(
    texts: pa.Array, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into chunks and return each chunk's source row index, fingerprint and bytes."""
    data, offsets = unpack_binary_array(texts)
    boundaries = find_chunk_boundaries(data, offsets, chunk_bytes)
    row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    return (
        row_indices,
        hash_spans(data, boundaries[:-1], boundaries[1:]),
        to_binary_array(data, boundaries),
    )


class ChunkEncoder:
    """Encodes texts using cached per-chunk token ids. Chunks are matched by their bytes, never by hash alone."""

    def __init__(
        self, tokenizer_json: str, common_ids: Mapping[bytes, bytes], chunk_bytes: int
    ):
        self.words = encoder = WordEncoder(tokenizer_json)
        self.shared = common_ids
        self.chunk_bytes = chunk_bytes

        def encode_uncached(chunks: list[bytes]) -> np.ndarray:
            return to_binary_array(
                *encoder.encode(*unpack_binary_array(pa.array(chunks, pa.binary())))
            ).to_numpy(zero_copy_only=False)

        self.memo = TokenIdCache(encode_uncached, TASK_MEMO_BYTES, common_ids)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of UTF-8 texts and return the token ids and their offsets.

        A window of whole words around each chunk boundary is re-encoded; the rest of the chunk, its core, reuses the
        cached ids. A window's first and last tokens must match the cached tokens at those positions. Otherwise it is
        widened, at worst to the whole text. No token spans two words, so the result is exact.
        """
        if self.memo.room <= 0:
            # Reset the full cache: texts that share chunks arrive consecutively, so recent chunks matter most.
            self.memo = TokenIdCache(self.memo.encode, TASK_MEMO_BYTES, self.shared)
        boundaries = find_chunk_boundaries(data, offsets, self.chunk_bytes)
        cached_ids, cached_offsets = self.memo(to_binary_array(data, boundaries))
        word_boundaries = self.words.cuts(data, offsets)
        reach = np.ones(len(boundaries), np.int64)
        while True:
            window_starts, window_ends = _find_boundary_windows(
                boundaries, reach, word_boundaries, offsets
            )
            core_chunks = np.flatnonzero(window_ends[:-1] < window_starts[1:])
            core_starts = window_ends[core_chunks]
            core_ends = window_starts[core_chunks + 1]
            head_lengths = np.diff(
                self._encode_spans(data, boundaries[core_chunks], core_starts)[1]
            )
            tail_lengths = np.diff(
                self._encode_spans(data, core_ends, boundaries[core_chunks + 1])[1]
            )
            cached_starts = cached_offsets[core_chunks] + head_lengths
            cached_ends = cached_offsets[core_chunks + 1] - tail_lengths

            span_offsets = np.unique(np.concatenate([offsets, core_starts, core_ends]))
            core_spans = np.searchsorted(span_offsets, core_starts)
            reencode_ends = span_offsets[1:].copy()
            reencode_ends[core_spans] = core_starts
            new_ids, new_offsets = self._encode_spans(
                data, span_offsets[:-1], reencode_ends
            )

            all_ids = np.concatenate([cached_ids, new_ids, np.full(1, -1, np.int32)])
            starts = len(cached_ids) + new_offsets[:-1]
            lengths = np.diff(new_offsets)
            head_mismatch = (head_lengths > 0) & (
                all_ids[starts[core_spans] - 1] != all_ids[cached_starts - 1]
            )
            tail_mismatch = (tail_lengths > 0) & (
                all_ids[starts[core_spans]] != all_ids[cached_ends]
            )
            windows_to_widen = np.union1d(
                core_chunks[head_mismatch], core_chunks[tail_mismatch] + 1
            )
            if not len(windows_to_widen):
                starts[core_spans], lengths[core_spans] = (
                    cached_starts,
                    cached_ends - cached_starts,
                )
                return (
                    all_ids[concat_ranges(starts, lengths)],
                    lengths_to_offsets(lengths)[np.searchsorted(span_offsets, offsets)],
                )
            reach[windows_to_widen] *= 2

    def _encode_spans(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.words.encode(
            data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )


def _find_boundary_windows(
    boundaries: np.ndarray,
    reach: np.ndarray,
    word_boundaries: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return windows of ``reach`` words either side of each boundary, clipped to the text and empty at its ends."""
    starts = word_boundaries.take(
        np.searchsorted(word_boundaries, boundaries) - reach, mode="clip"
    )
    ends = word_boundaries.take(
        np.searchsorted(word_boundaries, boundaries, "right") - 1 + reach, mode="clip"
    )
    starts = np.maximum(
        starts, offsets[np.searchsorted(offsets, boundaries, "right") - 1]
    )
    ends = np.minimum(ends, offsets[np.searchsorted(offsets, boundaries)])
    return np.minimum.accumulate(starts[::-1])[::-1], np.maximum.accumulate(ends)
