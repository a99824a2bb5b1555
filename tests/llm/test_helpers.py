"""Tests for word splitting, corpus-wide token counts and connected components against pure-Python references."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import reference_components, words
from tests.support import create_df, rows
from tillcast.functions.batches import splitmix64
from tillcast.llm.arrays import unpack_list_array, owners
from tillcast.llm.components import connected_components
from tillcast.llm.texts import WordBatch, slice_by_bytes
from tillcast.llm.token_counts import apply_with_counts


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAzZ@[`É\x00\x08\t\r\x0e \xa0", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    word_batch = WordBatch(pa.array(["cut off", *texts])[1:])
    expected = [words(text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert np.diff(word_batch.offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_words, word_batch.hashes)))
        == len(set(all_words))
        == len(set(word_batch.hashes))
    )


def test_slices_cover_batch_and_end_after_oversized_text():
    texts = pa.array(["a" * size for size in (4, 4, 25, 0, 3, 9, 1)])
    assert [
        (batch_slice.start, batch_slice.stop)
        for batch_slice in slice_by_bytes(texts, 10)
    ] == [(0, 3), (3, 6), (6, 7)]


def test_annotates_each_token_with_corpus_count_and_min_doc_id(spark):
    rng = random.Random(0)
    tokens = splitmix64(np.arange(300)).tolist()
    tokens_by_doc = {
        doc_id: [tokens[0]] * (doc_id % 3) + rng.sample(tokens, doc_id % 7)
        for doc_id in range(200)
    }
    counts = Counter(
        token for doc_tokens in tokens_by_doc.values() for token in doc_tokens
    )

    def flatten(batch, token_counts):
        ids = batch["id"].to_numpy()[owners(token_counts.offsets)]
        return pa.table(
            {
                "id": ids,
                "token": token_counts.tokens,
                "count": token_counts.counts,
                "holder": token_counts.holders,
            }
        )

    df = create_df(spark, "id long, tokens array<long>", tokens_by_doc.items())
    options = {"total_tokens": 800, "tokens_per_task": 50, "with_holders": True}
    schema = "id long, token long, count long, holder long"
    actual = rows(
        apply_with_counts(
            df,
            lambda batch: unpack_list_array(batch["tokens"]),
            flatten,
            schema,
            **options
        )
    )
    assert len(actual) == counts.total()
    for row in actual:
        assert row["count"] == counts[row["token"]]
        assert row["count"] == 1 or row["holder"] == min(
            doc_id for doc_id in tokens_by_doc if row["token"] in tokens_by_doc[doc_id]
        )


def test_connected_components_handles_long_path_large_star_and_self_loops_across_tasks(
    spark,
):
    ids = random.Random(0).sample(range(-1000, 1000), 700)
    star_edges = [(max(ids[200:600]), leaf) for leaf in ids[200:600]]
    edges = [*pairwise(ids[:200]), *star_edges, *zip(ids[600::2], ids[601::2])]
    edges_df = create_df(
        spark, "a long, b long", [*edges, *edges[:9], (5000, None), (None, None)]
    )
    actual = {
        row["id"]: row["component_id"]
        for row in rows(connected_components(edges_df, links_per_task=130))
    }
    assert actual == {
        node: root
        for node, root in reference_components(ids, edges).items()
        if node != root
    }
