"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from remitflow.llm import queries
from remitflow.llm.graph_partition import partition_graph, build_knn_graph
from remitflow.llm.neighbours import build_index
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tests.samples import create_df, read_table


def embeddings(spark, rows):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:k], 1)
        )


def recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        expected_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected_pairs)


def generate_clustered_vectors(num_clusters, cluster_size):
    rng = np.random.default_rng(1)
    return (
        5 * rng.normal(size=(num_clusters, 1, 12))
        + rng.normal(size=(num_clusters, cluster_size, 12))
    ).reshape(-1, 12)


@pytest.mark.parametrize("parts", [1, 7, 16])
def test_graph_partitions_are_balanced_with_low_edge_cut(parts):
    graph = build_knn_graph(np.random.default_rng(2).random((1600, 2)), 10)
    labels = partition_graph(graph, parts)
    assert np.ptp(np.bincount(labels, minlength=parts)) <= 1
    assert (labels[graph] != labels[:, None]).mean() < 0.2


def test_few_probes_give_high_recall_on_clustered_vectors(spark):
    vectors = dict(enumerate(generate_clustered_vectors(40, 100).tolist()))
    embeddings_df = embeddings(spark, vectors.items())
    index = build_index(embeddings_df)
    query_df = embeddings_df.filter("vec_id % 50 = 0")
    measured_recall = recall(
        collect_rows(index.search(query_df, 10, probes=3)),
        brute_force_knn(vectors, range(0, 4000, 50), 10),
    )
    assert (
        len(index.sizes) > 30
        and index.sizes.sum() == 4000
        and index.sizes.max() < 2.5 * index.sizes.mean()
    )
    assert index.recall_by_probes(query_df, 10)[2] == measured_recall >= 0.95


def test_tiled_search_handles_skew_and_breaks_ties_by_smallest_id(spark):
    vectors = dict(
        enumerate((1e8 + np.random.default_rng(3).integers(4, size=(400, 3))).tolist())
    )
    vectors |= {vec_id: vectors[0] for vec_id in range(0, 400, 3)}
    embeddings_df = embeddings(spark, vectors.items())
    neighbours_df = build_index(embeddings_df, parts=3).search(
        embeddings_df.filter("vec_id % 4 = 0"), 10, probes=3, tile_rows=40
    )
    assert_same_rows(neighbours_df, brute_force_knn(vectors, range(0, 400, 4), 10))


def test_excess_duplicates_stay_indexed_but_are_pruned_from_candidates(spark):
    vectors = dict(enumerate(generate_clustered_vectors(5, 180).tolist()))
    vectors |= {vec_id: vectors[0] for vec_id in range(0, 900, 3)}
    embeddings_df = embeddings(spark, vectors.items())
    index = build_index(embeddings_df, parts=4)
    assert index.rows.count() == 900
    assert_same_rows(
        index.contenders(5).select("vec_id"),
        [(vec_id,) for vec_id in vectors if vec_id % 3 or vec_id <= 15],
    )
    assert_same_rows(
        index.search(embeddings_df.filter("vec_id < 40"), 5, probes=4),
        brute_force_knn(vectors, range(40), 5),
    )


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [0.0, 2.0], 3: [3.0, 3.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    duplicate_or_null_id_rows = [
        (1, valid_vectors[1]),
        (3, [1.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = embeddings(
        spark,
        [
            *valid_vectors.items(),
            *duplicate_or_null_id_rows,
            *enumerate(invalid_vectors, 4),
        ],
    )
    assert_same_rows(
        build_index(embeddings_df, parts=3).search(embeddings_df, 10, probes=1),
        brute_force_knn(valid_vectors, valid_vectors, 10),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    assert (
        build_index(embeddings(spark, rows))
        .search(embeddings(spark, rows), 10)
        .isEmpty()
    )


def test_query_meets_recall_target_with_exact_distances(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(large_dir, "embeddings")
    }
    expected = list(
        brute_force_knn(
            vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
        )
    )
    actual = collect_rows(queries.nearest_embeddings(spark, large_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert all(
        math.isclose(score, math.dist(vectors[query_id], vectors[vec_id]))
        for query_id, _, vec_id, score in actual
    )
