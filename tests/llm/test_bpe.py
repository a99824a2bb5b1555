"""Tests that chunk-cached BPE encoding matches the tokenizer exactly, regardless of chunk boundaries."""

import hashlib
import json
import random
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    huge_text,
    generate_words,
    read_sample_table,
)
from tests.support import create_df, rows
from tillcast.llm import bpe, queries
from tillcast.llm.arrays import unpack_binary_array, to_binary_array, to_list_array
from tillcast.llm.tokenizer import broadcast_tokenizer

TOKENIZER_PATHS = [
    queries.tokenizer_path(name)
    for name in (queries.ROUND_TRIP_TOKENIZER, queries.PACKING_TOKENIZER)
]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "the",
    "'s",
    "'",
    ".",
    ",",
    "12",
    "É",
    "\u0301",
    "Σ",
    "\xa0",
    " ",
    "語",
    "<|endoftext|>",
]
MIXED_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=9), max_size=60
).map("".join)


@cache
def encoder(path):
    return bpe.ChunkEncoder(Path(path).read_text(encoding="utf-8"), {}, chunk_bytes=12)


def assert_encoding_matches(chunk_encoder, texts):
    expected = [
        chunk_encoder.words.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        to_list_array(
            *chunk_encoder.encode(*unpack_binary_array(pa.array(texts, pa.string())))
        ).to_pylist()
        == expected
    )


def split_into_chunks(text):
    data, offsets = unpack_binary_array(pa.array([text]))
    return to_binary_array(
        data, bpe.find_chunk_boundaries(data, offsets, 64)
    ).to_pylist()


@pytest.mark.parametrize("path", TOKENIZER_PATHS)
@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(MIXED_TEXT, min_size=1, max_size=4))
def test_encoding_matches_tokenizer_across_chunk_boundaries(path, texts):
    assert_encoding_matches(encoder(path), texts)


def test_encoding_matches_tokenizer_with_cross_word_context():
    tokenizer_config = json.loads(Path(TOKENIZER_PATHS[1]).read_text(encoding="utf-8"))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert_encoding_matches(
        bpe.ChunkEncoder(json.dumps(tokenizer_config), {}, 12),
        [".\n".join(generate_words(random.Random(0), 200))],
    )


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = " ".join(generate_words(random.Random(0), 400))
    assert len(split_into_chunks(passage)) > 20
    assert set(split_into_chunks(passage)[2:-1]) <= set(
        split_into_chunks(f"Some other opening. {passage} And an end.")
    )


def test_shares_only_duplicate_chunks_within_size_limit(spark):
    rng = random.Random(1)
    passage = " ".join(generate_words(rng, 500))
    texts_df = create_documents_df(
        spark, [f"{' '.join(generate_words(rng, 80))} {passage}" for _ in range(4)]
    ).select("text")
    tokenizer_broadcast = broadcast_tokenizer(spark, TOKENIZER_PATHS[0])
    full_cache, capped_cache = (
        bpe.DuplicateChunks(texts_df, "text", 64, limit).common_ids(tokenizer_broadcast)
        for limit in (1 << 20, 600)
    )
    assert (
        set(split_into_chunks(passage)[2:])
        <= set(full_cache)
        <= set(split_into_chunks(passage))
    )
    assert 0 < sum(map(len, capped_cache)) <= 600
    for chunk, ids in full_cache.items():
        assert (
            np.frombuffer(ids, np.int32).tolist()
            == encoder(TOKENIZER_PATHS[0]).words.tokenizer.encode(chunk.decode()).ids
        )


def test_colocates_texts_whose_shared_chunks_exceed_broadcast_limit(spark):
    rng = random.Random(2)
    duplicate_texts, unique_texts = (
        [" ".join(generate_words(rng, 150)) for _ in range(12)] for _ in range(2)
    )
    colocated_rows = rows(
        bpe.DuplicateChunks(
            create_documents_df(spark, duplicate_texts * 3 + unique_texts),
            "text",
            64,
            0,
        ).gathered()
    )
    assert sorted(row["doc_id"] for row in colocated_rows) == list(range(48))
    assert sorted(
        text for text, _ in groupby(row["text"] for row in colocated_rows)
    ) == sorted(duplicate_texts + unique_texts)


def test_encodes_adjacent_duplicates_once_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(bpe, "TASK_MEMO_BYTES", 20_000)
    chunk_encoder = bpe.ChunkEncoder(
        Path(TOKENIZER_PATHS[0]).read_text(encoding="utf-8"), {}, 64
    )
    rng = random.Random(3)
    encoded_chunks = []
    assert_encoding_matches(chunk_encoder, [" ".join(generate_words(rng, 3000))])
    original_encode = chunk_encoder.memo.encode
    text = " ".join(generate_words(rng, 200))
    chunk_encoder.memo.encode = lambda chunks: encoded_chunks.extend(
        chunks
    ) or original_encode(chunks)
    for _ in range(3):
        assert_encoding_matches(chunk_encoder, [text])
    assert encoded_chunks == split_into_chunks(text)


def test_colocated_rows_preserve_ids_and_columns_without_broadcast(spark, as_if_large):
    records = [(text, i, [i, None]) for i, text in enumerate(EDGE_CASE_TEXTS * 3)]
    df = create_df(spark, "body string, anchor int, digest array<int>", records)
    result = rows(
        bpe.encode(df, TOKENIZER_PATHS[1], text="body", chunk_bytes=32, shared_bytes=0)
    )
    tokenizer = encoder(TOKENIZER_PATHS[1]).words.tokenizer
    assert sorted((tuple(row.values()) for row in result), key=lambda row: row[1]) == [
        (*record, tokenizer.encode(record[0] or "").ids) for record in records
    ]


def test_edge_case_and_duplicate_rows_round_trip_exactly(spark):
    texts = [*EDGE_CASE_TEXTS, huge_text(), *EDGE_CASE_TEXTS]
    df = create_df(
        spark,
        "body string, text int, ids string, decoded int",
        [(text, 1, "old", 2) for text in texts],
    )
    result = rows(
        bpe.decode(
            bpe.encode(df, TOKENIZER_PATHS[1], text="body", chunk_bytes=32),
            TOKENIZER_PATHS[1],
        )
    )
    assert [row["body"] for row in result] == texts
    for row in result:
        assert (
            row["ids"]
            == encoder(TOKENIZER_PATHS[1]).words.tokenizer.encode(row["body"] or "").ids
        )
        assert (row["decoded"], row["text"]) == (row["body"] or "", 1)


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([None, -1, 49407, 10**6],)]
    )
    assert [row["decoded"] for row in rows(bpe.decode(df, TOKENIZER_PATHS[0]))] == [
        "",
        "",
        "<|endoftext|>",
    ]
    assert (
        rows(bpe.encode(create_documents_df(spark, []), TOKENIZER_PATHS[0]))
        == rows(bpe.decode(df.limit(0), TOKENIZER_PATHS[0]))
        == []
    )


def test_sample_corpus_checksums_match_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    actual = {
        row["doc_id"]: list(row.values())[1:]
        for row in rows(queries.token_round_trip(spark, small_dir))
    }
    for doc in read_sample_table(small_dir, "documents"):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert actual[doc["doc_id"]] == [
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        ]
