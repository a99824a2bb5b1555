"""Test that shards are balanced, match a sequential hash ring walk, and move few rows when a shard is added."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, read_sample_table
from tests.support import create_df, rows
from tillcast.llm import queries
from tillcast.llm.sharding import (
    ConsistentHashRing,
    assign_shards,
    shard_capacities,
    write_shards,
)


def count_rows_per_shard(assignments):
    """Assert that each shard's slots are contiguous from zero and return the sorted row counts."""
    counts = Counter(row["shard"] for row in assignments)
    assert {(row["shard"], row["slot"]) for row in assignments} == {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }
    return sorted(counts.values())


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assignments_match_sequential_hash_ring_walk(spark, slack):
    df = spark.range(1003).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("point")
    )
    assignments = rows(assign_shards(df, 7, slack=slack, virtual_nodes=3))
    ring = ConsistentHashRing(7, 3)
    shard_sizes = Counter()
    for row in sorted(assignments, key=lambda row: row["point"]):
        node = ring.points.searchsorted(row["point"])
        while (
            shard_sizes[shard := ring.owners[node % 21]]
            == shard_capacities(1003, 7, slack)[shard]
        ):
            node += 1
        assert (row["shard"], row["slot"]) == (shard, shard_sizes[shard])
        shard_sizes[shard] += 1
    assert max(count_rows_per_shard(assignments)) == (158 if slack else 144)


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (
        {row["doc_id"]: row["shard"] for row in rows(assign_shards(df, num_shards))}
        for num_shards in (20, 21)
    )
    assert sum(before[key] != after[key] for key in before) < 2.5 * 20_000 / 21


def test_skewed_and_null_keys_are_balanced_and_written_in_slot_order(
    spark, as_if_large, tmp_path
):
    keys = [None] * 100 + [5] * 99 + [*range(101)]
    df = create_df(
        spark, "doc_id long, shard string, turn int", [(key, "old", 1) for key in keys]
    )
    assigned_df = assign_shards(df, 8)
    assert assigned_df.columns == ["doc_id", "turn", "shard", "slot"]
    assert count_rows_per_shard(rows(assigned_df)) == [37] * 4 + [38] * 4
    write_shards(assigned_df, str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards" / "shard=0").glob("part-*"))
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(38))


def test_empty_input_has_no_shards(spark):
    assert rows(assign_shards(create_df(spark, "doc_id long", []), 3)) == []


def test_null_text_has_same_size_and_checksum_as_empty_text(spark, tmp_path):
    create_documents_df(spark, [None, "", "é"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assignments = rows(queries.document_shards(spark, str(tmp_path)).orderBy("doc_id"))
    assert [(row["size"], row["text_crc32"]) for row in assignments] == [
        (16, 0),
        (16, 0),
        (18, zlib.crc32("é".encode())),
    ]


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, small_dir):
    assignments = rows(queries.document_shards(spark, small_dir))
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_table(small_dir, "documents")
    }
    shards_by_text = defaultdict(list)
    for row in assignments:
        assert (row["size"], row["text_crc32"]) == (
            len(texts[row["doc_id"]]) + 16,
            zlib.crc32(texts[row["doc_id"]]),
        )
        shards_by_text[texts[row["doc_id"]]].append(row["shard"])
    counts = count_rows_per_shard(assignments)
    assert (
        len(counts) == 40 and counts[-1] - counts[0] <= 1 and sum(counts) == len(texts)
    )
    assert all(
        len(set(shards)) == 1 for shards in shards_by_text.values() if len(shards) == 2
    )
