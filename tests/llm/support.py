"""Synthetic corpora and reference implementations shared by several tests."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import run_duckdb_query, create_df
from tillcast.llm import sql
from tillcast.llm.texts import SLICE_BYTES

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Synthetic edge cases: null, empty, whitespace-only, non-Latin scripts, special tokens and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "ONE two",
    "É é İ ΟΔΟΣ é  x y \u3000 日本語のテキスト 🙂🙂",
    "it's <|endoftext|>a <|startoftext|> 'tis,,. a\r\n\r\nb  c\x0b\x1c \x85 \x00 d ",
    "x" * 3000,
    "ab " * 9000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    """Split a text on ASCII whitespace, lowercasing A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def terms(text: str | None) -> list[str]:
    """Extract runs of letters, digits and non-ASCII characters from a text, lowercasing A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


@cache
def huge_text() -> str:
    """Return a synthetic text larger than ``SLICE_BYTES``, the slice size in which workers process texts."""
    text = " ".join(generate_words(random.Random(0), SLICE_BYTES // 6))
    assert len(text.encode()) > SLICE_BYTES
    return text


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "vi",
        "ön",
        "der",
        "a",
        "the",
        "ist",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, original_words: list[str], num_replacements: int
) -> str:
    """Replace randomly chosen words with random strings and join the result into a text."""
    new_words = list(original_words)
    for _ in range(num_replacements):
        new_words[rng.randrange(len(new_words))] = "".join(
            rng.choices(string.ascii_lowercase, k=7)
        )
    return " ".join(new_words)


def create_documents_df(spark, texts: Iterable[str | None], parts: int = 3):
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(parts)


def read_sample_table(corpus_dir: str, table_name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(Path(corpus_dir) / f"{table_name}.parquet").to_pylist()


def run_reference_sql(corpus_dir: str, statement_name: str) -> list[dict]:
    """Run one of the package's SQL statements in DuckDB against the corpus in ``corpus_dir``."""
    return run_duckdb_query(
        corpus_dir, sql.load_statement(statement_name), ["documents", "benchmark"]
    )


def copy_with_flipped_holdout_labels(
    corpus_dir: str, target_dir: Path, label_col: str
) -> str:
    """Copy a corpus, flipping every label in the holdout fold (fold 0 of 5), and return the new directory."""
    flipped = [
        row | {label_col: abs(is_held_out(row["doc_id"]) - row[label_col])}
        for row in read_sample_table(corpus_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped), target_dir / "labels.parquet")
    pq.write_table(
        pq.read_table(Path(corpus_dir) / "documents.parquet"),
        target_dir / "documents.parquet",
    )
    return str(target_dir)


def is_held_out(doc_id: int) -> bool:
    """Return whether a document is in the holdout fold (fold 0 of 5)."""
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to its connected component by running label propagation until it converges."""
    labels, edges = {node: node for node in ids}, list(edges)
    while unmerged_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
