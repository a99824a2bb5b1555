"""Test each pipeline stage on a synthetic corpus with low-quality text, duplicates and email addresses."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    huge_text,
    generate_words,
)
from tests.support import collect_column, create_df, rows
from tillcast.llm import queries
from tillcast.session import checkpoint_as_table

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write the corpus and return its directory and the texts expected to reach packing, keyed by document ID."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_docs = [generate_words(rng, rng.randint(150, 700)) for _ in range(60)]
    texts = [
        *map(" ".join, clean_docs),
        *("$$ ".join(generate_words(rng, 200)).upper() for _ in range(30)),
    ]
    texts += [
        texts[0],
        replace_random_words(rng, clean_docs[1], 1),
        " ".join([*generate_words(rng, 200), "ann@mail.example.com"]),
    ]
    records = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    create_df(spark, CORPUS_SCHEMA, records).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(10, 80)]
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir), dict(enumerate(texts[:60])) | {
        92: texts[92].replace("ann@mail.example.com", "[EMAIL]")
    }


def test_packs_only_clean_deduplicated_redacted_text(spark, corpus):
    data_dir, expected = corpus
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    tokens_by_doc = {}
    for piece in sorted(
        rows(corpus_pipeline.run_pipeline(spark, data_dir)),
        key=lambda piece: piece["piece"],
    ):
        tokens_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, corpus, name, stage
):
    records = [
        (100 + i, text, None, None, None, 1, 2, 3)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [records[3], (None, "to a@b.example", "en", "web", 14, 1, 2, 3)]
    df = create_df(spark, f"{CORPUS_SCHEMA}, score int, masked int, row int", records)
    result_df = stage(spark, df, corpus[0])
    assert rows(stage(spark, df.limit(0), corpus[0])) == []
    if name == "packing":
        assert sum(piece["piece"] == 0 for piece in rows(result_df)) == len(records)
        return
    expected = {
        "quality": records,
        "near_duplicates": [*records[:-2], records[-1]],
        "personal_data": [
            *records[:-1],
            (None, "to [EMAIL]", "en", "web", 10, 1, 2, 3),
        ],
    }
    assert result_df.dtypes == df.dtypes
    assert sorted((tuple(row.values()) for row in rows(result_df)), key=repr) == sorted(
        expected[name], key=repr
    )


def test_text_longer_than_one_slice_is_not_truncated_by_any_stage(spark, corpus):
    data_dir = corpus[0]
    texts = [f"{huge_text()} to a@b.example", f"{huge_text()} and a near copy"]
    docs_df = create_df(
        spark,
        CORPUS_SCHEMA,
        [(200 + i, text, "en", "web", len(text)) for i, text in enumerate(texts)],
    )
    docs_df = docs_df.union(queries.read_table(spark, data_dir, "documents"))
    for _, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint_as_table(stage(spark, docs_df, data_dir))
    token_ids = np.frombuffer(
        b"".join(collect_column(docs_df.filter("doc_id >= 200"), "ids", "piece")), "<u4"
    ).tolist()
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    assert token_ids == [
        *tokenizer.encode(f"{huge_text()} to [EMAIL]", add_special_tokens=False).ids,
        queries.EOS_TOKEN_ID,
    ]
