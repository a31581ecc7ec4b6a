"""Tests for nearest-neighbour search over learned partitions, checked against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from stationbook.llm.neighbours import IndexConfig, nearest_neighbours
from stationbook.llm.queries import embedding_neighbours
from stationbook.llm.router import Router, partition_graph, find_nearest_rows
from stationbook.llm.vectors import normalize_vectors
from tests.llm.support import make_embeddings_df, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_clustered_vectors(count, num_clusters=16):
    rng = np.random.default_rng(count)
    centroids = rng.standard_normal((num_clusters, 24))
    return centroids[np.arange(count) % num_clusters] + 0.4 * rng.standard_normal(
        (count, 24)
    )


def validate_and_compute_recall(result_df, vectors, query_ids, k):
    """Validate ranks, ordering and scores, then return recall@k."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(
        collect_rows(result_df, *RESULT_COLUMNS)
    ):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    assert sorted(neighbours_by_query) == sorted(query_ids)
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), float)
    for query_id, actual in neighbours_by_query.items():
        dot_products = np.cumsum(matrix * np.array(vectors[query_id], float), axis=1)[
            :, -1
        ]
        exact_ranking = sorted(
            (-score, n) for score, n in zip(dot_products.tolist(), ids) if n != query_id
        )
        assert (
            len(actual) == k
            and actual == sorted(set(actual))
            and set(actual) <= set(exact_ranking)
        )
        hits += len(set(actual) & set(exact_ranking[:k]))
    return hits / (k * len(query_ids))


def test_partitions_are_balanced_with_low_edge_cut():
    neighbours = find_nearest_rows(normalize_vectors(make_clustered_vectors(1_601)), 8)
    partition_ids = partition_graph(neighbours, halvings=3)
    assert sorted(np.bincount(partition_ids)) == [200] * 7 + [201]
    assert np.mean(partition_ids[neighbours] != partition_ids[:, None]) < 0.15


def test_routes_unseen_vectors_to_partitions_of_their_neighbours():
    unit_vectors = normalize_vectors(make_clustered_vectors(2_000))
    router = Router.fit(unit_vectors[:1_000], halvings=4)
    partition_ids = router.best(unit_vectors)
    neighbours = find_nearest_rows(unit_vectors, 10)[1_000:]
    top_partitions = router.ranked(unit_vectors[1_000:])[:, :2]
    assert (
        np.mean(
            (partition_ids[neighbours][:, :, None] == top_partitions[:, None]).any(
                axis=2
            )
        )
        > 0.95
    )
    assert np.bincount(partition_ids).max() <= 3 * len(unit_vectors) / 16


def test_recall_on_sample_embeddings(spark, corpus_dir):
    embeddings_df = spark.read.parquet(f"{corpus_dir}/embeddings.parquet")
    vectors = dict(collect_rows(embeddings_df, "vec_id", "embedding"))
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        validate_and_compute_recall(
            embedding_neighbours(spark, corpus_dir), vectors, query_ids, 20
        )
        >= 0.9
    )


def test_recall_with_varying_norms_many_duplicates_and_small_blocks(spark, as_if_large):
    vectors = (
        make_clustered_vectors(3_000) * np.linspace(0.2, 3, 3_000)[:, None]
    ).astype(np.float32)
    vectors[::3] = vectors[-1]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    config = IndexConfig(sample_rows=600, block_rows=150, audit_queries=100)
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 7 = 0"), 10, config
    )
    assert (
        validate_and_compute_recall(
            result_df, dict(enumerate(vectors)), range(0, 3_000, 7), 10
        )
        >= 0.9
    )


def test_handles_few_candidates_ties_and_invalid_vectors(spark):
    valid_rows = [(3, [1, 0]), (1, [2, 5]), (2, [2, -5]), (2, [2, -5]), (4, [-1, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [9, None],
        [math.nan, 9],
        [math.inf, 0],
        [9, 9, 9],
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)]
    embeddings_df = with_conflicting_columns(make_embeddings_df(spark, rows))
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id NOT IN (1, 4)"), 20
    )
    expected_for_duplicate = [(2, 1, 3, 2.0), (2, 2, 4, -2.0), (2, 3, 1, -21.0)]
    expected_for_tie = [(3, 1, 1, 2.0), (3, 2, 2, 2.0), (3, 3, 4, -1.0)]
    assert_same_rows(
        collect_rows(result_df, *RESULT_COLUMNS),
        expected_for_duplicate + expected_for_tie,
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(1, None), (2, None)]])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings_df = make_embeddings_df(spark, rows)
    assert nearest_neighbours(embeddings_df, embeddings_df, 3).count() == 0
