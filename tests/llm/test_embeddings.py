"""Tests for near-duplicate detection and nearest-neighbour search against brute-force cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import read_sample_table, reference_components
from tests.support import collect_column, create_df, rows
from tillcast.functions.batches import matrix_to_list_array
from tillcast.llm import queries
from tillcast.llm.embedding_dedup import (
    CollisionFilter,
    SortedProjections,
    near_duplicates,
)
from tillcast.llm.neighbours import NeighbourScanner, OneBitIndex, Quantizer

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_clustered_vectors(count, dimension=16):
    """Generate labelled vectors of varying norm, in clusters with cosine similarities on both sides of 0.93.

    About a third of the vectors fall in a single cluster, and some are exact duplicates.
    """
    rng = np.random.default_rng(0)
    centres = unit(rng.normal(size=(40, dimension)))[
        rng.integers(-20, 40, count).clip(0)
    ]
    vectors = (centres + rng.normal(size=(count, dimension)) * 0.075) * rng.uniform(
        0.1, 9, (count, 1)
    )
    vectors[::11] = vectors[0]
    return vectors, rng.integers(-3, 3, count).clip(0)


@pytest.mark.parametrize("block_rows", [2048, 90, 9])
def test_near_duplicates_match_brute_force_for_any_block_size(spark, block_rows):
    (vectors, labels), collision_filter = generate_clustered_vectors(
        450
    ), CollisionFilter(0.93)
    adjacency = (
        (unit(vectors) @ unit(vectors).T >= 0.93)
        & (labels == labels[:, None])
        & ~np.eye(450, dtype=bool)
    )
    components = reference_components(range(450), np.argwhere(adjacency).tolist())
    df = create_df(
        spark, EMBEDDINGS_SCHEMA, zip(range(450), vectors.tolist(), labels.tolist())
    )
    actual = sorted(
        tuple(row.values())
        for row in rows(near_duplicates(df, collision_filter, block_rows=block_rows))
    )
    assert actual == [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in range(450)
    ]


def passing(projected, centres, half_window, min_collisions):
    bitsets = SortedProjections(projected, centres, half_window).passing(
        min_collisions, 0, centres.shape[1]
    )
    return np.unpackbits(
        bitsets.view(np.uint8), axis=1, count=projected.shape[1], bitorder="little"
    )


@pytest.mark.parametrize("projections", [1, 7, 16, 45])
def test_bitsets_match_pairwise_collision_counts(projections):
    projected = np.random.default_rng(0).integers(0, 5, (projections, 200))
    counts = (np.abs(projected[:, :50, None] - projected[:, None]) <= 1).sum(axis=0)
    for min_collisions in range(1, projections + 1):
        assert np.array_equal(
            passing(projected, projected[:, :50], 1, min_collisions),
            counts >= min_collisions,
        )


def test_collision_threshold_meets_target_recall_and_rejects_distant_pairs():
    (projections, *filter_params), rng, pass_masks = (
        CollisionFilter(0.93, recall=0.98).calibration,
        np.random.default_rng(0),
        [],
    )
    for _ in range(400):
        projected = rng.normal(size=(projections, 2)) @ np.array(
            [[1, 0.93, 0], [0, (1 - 0.93**2) ** 0.5, 1]]
        )
        pass_masks.append(passing(projected, projected[:, :1], *filter_params)[0])
    assert np.mean(pass_masks, axis=0).tolist() == pytest.approx([1, 1, 0], abs=0.02)


def test_classifies_near_threshold_pairs_in_single_group_of_100k_vectors(spark):
    rng, count = np.random.default_rng(0), 50_000
    base, orthogonal, cosines = *map(
        unit, rng.normal(size=(2, count, 64))
    ), rng.uniform(0.925, 0.935, (count, 1))
    orthogonal = unit(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    df = spark.createDataFrame(
        pa.table(
            {"vec_id": np.arange(2 * count), "embedding": matrix_to_list_array(vectors)}
        )
    )
    result_df = near_duplicates(df, CollisionFilter(0.93), label=None)
    assert (
        collect_column(result_df, "n_links", "vec_id")
        == (cosines[:, 0] >= 0.93).tolist() * 2
    )


def test_invalid_rows_are_unlinked_and_duplicates_are_linked(spark):
    unlinked = [(i, vector, 1) for i, vector in enumerate(INVALID_VECTORS * 2)]
    unlinked += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    linked = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e200, 2e200], 1),
        (32, [1e-200, 2e-200], 1),
    ]
    df = create_df(
        spark,
        f"{EMBEDDINGS_SCHEMA}, digest int, n_links int",
        [(*record, 5, 5) for record in unlinked + linked],
    )
    actual = [
        tuple(row.values()) for row in rows(near_duplicates(df, CollisionFilter(0.93)))
    ]
    expected = [(n, 0, n, True) for n, *_ in unlinked] + [
        (n, 3, 30, n == 30) for n, *_ in linked
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_empty_results(spark):
    empty_df = create_df(spark, EMBEDDINGS_SCHEMA, [])
    assert (
        rows(near_duplicates(empty_df, CollisionFilter(0.93)))
        == rows(OneBitIndex(empty_df).search(empty_df, 5))
        == []
    )


def test_estimates_are_unbiased_with_calibrated_standard_errors():
    rng = np.random.default_rng(0)
    vectors = unit(rng.normal(0.4, 1, (500, 48)))
    query_vectors = unit(rng.normal(0.4, 1, (60, 48)))
    quantizer = Quantizer.draw(vectors.mean(axis=0), bits=128, seed=0)
    codes = pa.table(quantizer.encode(vectors))
    estimates, errors = quantizer.estimator(codes)(query_vectors)
    z_scores = (estimates - query_vectors @ vectors.T) / errors
    assert {len(code) for code in codes["code"].to_pylist()} == {16}
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.1)


def assert_nearest_neighbours(actual, vectors, query_ids, k):
    cosines = (unit(vectors) @ unit(vectors).T).round(13)
    hits = 0
    for query_id in query_ids:
        expected_ids = [
            n for n in np.argsort(-cosines[query_id], kind="stable") if n != query_id
        ][:k]
        neighbours = sorted(
            (row for row in actual if row["query_id"] == query_id),
            key=lambda row: row["rank"],
        )
        assert [row["rank"] for row in neighbours] == list(range(1, k + 1))
        assert all(
            row["score"] == pytest.approx(cosines[query_id, row["vec_id"]], abs=1e-12)
            for row in neighbours
        )
        hits += sum(
            row["vec_id"] == expected_id
            for row, expected_id in zip(neighbours, expected_ids)
        )
    assert len(actual) == len(query_ids) * k and hits >= 0.99 * len(actual)


def test_search_finds_nearest_neighbours_across_blocks_and_breaks_ties_by_id(spark):
    vectors, labels = generate_clustered_vectors(900, 40)
    df = create_df(
        spark, EMBEDDINGS_SCHEMA, zip(range(900), vectors.tolist(), labels.tolist())
    )
    actual = rows(
        OneBitIndex(df.repartition(4)).search(
            df.filter("vec_id % 3 = 0"), 5, block_values=6000
        )
    )
    assert_nearest_neighbours(actual, vectors, range(0, 900, 3), 5)


def test_error_bounds_prune_most_candidates_before_reranking():
    vectors = unit(np.random.default_rng(0).normal(size=(30_000, 64)))
    quantizer = Quantizer.draw(vectors.mean(axis=0), bits=256, seed=0)
    index = pa.record_batch(
        {"id": np.arange(30_000), "vector": matrix_to_list_array(vectors)}
        | quantizer.encode(vectors)
    )
    scanner = NeighbourScanner(index[:100], 5)
    for start in range(0, 30_000, 6000):
        scanner.visit(batch := index[start : start + 6000], quantizer.estimator(batch))
    expected_ids = np.argsort(-vectors[:100] @ vectors.T)[:, 1:6]
    assert (
        scanner.leaders.ids == expected_ids.ravel()
    ).mean() >= 0.99 and scanner.reranked < 0.03 * 100 * 30_000


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    records = [
        *enumerate(INVALID_VECTORS),
        (None, [1, 0]),
        (10, [1, 0]),
        (11, [0, 2]),
        (11, [0, 2]),
        (12, [1]),
    ]
    df = create_df(
        spark,
        "vec_id long, embedding array<double>, score int, id int",
        [(*record, 1, 1) for record in records],
    )
    actual = sorted(tuple(row.values()) for row in rows(OneBitIndex(df).search(df, 5)))
    assert actual == [(10, 1, 11, 0.0), (10, 2, 11, 0.0), (11, 1, 10, 0.0)]


def test_sample_embeddings_match_brute_force(spark, small_dir):
    records = sorted(
        read_sample_table(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in records])
    labels = np.array([row["label"] for row in records])
    assert_nearest_neighbours(
        rows(queries.nearest_neighbours(spark, small_dir)),
        vectors,
        range(0, len(records), 50),
        5,
    )
    link_counts = (
        (unit(vectors) @ unit(vectors).T >= 0.93) & (labels == labels[:, None])
    ).sum(axis=1) - 1
    actual = {
        row["vec_id"]: row["n_links"]
        for row in rows(queries.embedding_duplicates(spark, small_dir))
    }
    assert actual == dict(enumerate(link_counts))
