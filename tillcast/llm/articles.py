"""Deduplicate pages within each host, so that exact and near-duplicates count as one article.

A page is kept if no earlier page on the same host has similar text. Long boilerplate can make different articles look
similar, so a page is also kept if no earlier page has the same headline or similar paragraphs. Texts are similar if
their MinHash signatures match in any LSH band. Pages are ordered by hash, so the result does not depend on
partitioning. No candidate pairs are generated.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.batches import splitmix64
from tillcast.llm.texts import WordBatch
from tillcast.llm.wrappers import ArticleDraft

_SHINGLE_WORDS = 3
_NUM_BANDS = 16

# Hashes per band, giving Jaccard similarity thresholds of about 0.4 for text and 0.6 for paragraphs.
_TEXT_HASHES, _PARAGRAPH_HASHES = 3, 5


def compute_dedup_keys(drafts: Sequence[ArticleDraft]) -> list[list[list[int]]]:
    """Return two lists of deduplication keys per page: one for its text, and one for its paragraphs and headline."""
    by_text = _compute_band_keys([draft.text for draft in drafts], _TEXT_HASHES)
    by_paragraphs = _compute_band_keys(
        [draft.paragraphs for draft in drafts], _PARAGRAPH_HASHES
    )
    by_headline = [
        [zlib.crc32(draft.headline.encode())] if draft.headline else []
        for draft in drafts
    ]
    return [
        [text, paragraphs + headline]
        for text, paragraphs, headline in zip(by_text, by_paragraphs, by_headline)
    ]


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return each ``page`` that sorts first within its host for every key in at least one of its key lists.

    The input must have ``host``, ``page`` and ``keys`` columns.
    """
    key_lists = pages.select(
        "host", "page", F.posexplode("keys").alias("kind", "listed")
    )
    keys = key_lists.select(
        "host",
        "page",
        "kind",
        F.size("listed").alias("size"),
        F.explode("listed").alias("key"),
    )
    first_page_per_key = keys.groupBy(F.xxhash64("host", "key"), "kind").agg(
        F.min("page").alias("page"), F.min_by("size", "page").alias("size")
    )
    return (
        first_page_per_key.groupBy("page", "kind", "size")
        .count()
        .filter("count = size")
        .select("page")
        .distinct()
    )


def _compute_band_keys(texts: Sequence[str], band_size: int) -> list[list[int]]:
    """Compute the MinHash LSH band keys of each text. Empty texts get a placeholder token so they match each other."""
    shingles, offsets = WordBatch(
        pa.array([text or "-" for text in texts], pa.string())
    ).shingle_sets(_SHINGLE_WORDS)
    shingles, keys = shingles.astype(np.uint32), np.tile(
        splitmix64(np.arange(_NUM_BANDS)), (len(texts), 1)
    )
    for factors in (
        splitmix64(np.arange(1, band_size * _NUM_BANDS + 1))
        .astype(np.uint32)
        .reshape(band_size, -1)
        | 1
    ):
        min_hashes = [
            np.minimum.reduceat(shingles * factor, offsets[:-1]) for factor in factors
        ]
        keys = splitmix64(keys + np.stack(min_hashes, axis=1))
    return keys.tolist()
