"""Tests for near-duplicate embedding groups, checked against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from stationbook.llm.embedding_duplicates import embedding_duplicate_groups
from stationbook.llm.hnsw import NO_NODE, HnswGraph
from stationbook.llm.queries import embedding_duplicates
from stationbook.llm.shard_search import GraphSearchConfig, Shard, tune_beam_width
from stationbook.llm.vectors import normalize_vectors
from tests.llm.support import (
    make_embeddings_df,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_random_vectors(count, dimensions=32):
    return np.random.default_rng(count).standard_normal((count, dimensions))


def make_near_duplicate_vectors():
    """Generate pairs on both sides of the threshold, a dense cluster, a chain and exact copies."""
    base = make_random_vectors(900)
    angles = np.arange(8)[:, None] * 0.4
    perturbed = (
        base[:200] + make_random_vectors(200) * np.linspace(0.05, 0.7, 200)[:, None]
    )
    cluster = 50 * (base[200] + 0.3 * make_random_vectors(500))
    chain = np.pad(np.hstack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    return np.vstack(
        [base, perturbed, cluster, chain, np.tile(base[0], (100, 1))]
    ).astype(np.float32)


def test_hnsw_search_finds_nearest_neighbours():
    unit_vectors = normalize_vectors(make_random_vectors(3_000, 16))
    queries = normalize_vectors(make_random_vectors(100, 16))
    graph = HnswGraph.build(unit_vectors, degree=8, beam=40)
    assert [len(layer) for layer in graph.layers] == [3_000, 375, 46, 5]
    assert all(layer.max() < len(layer) for layer in graph.layers)
    neighbours, similarities = graph.search(queries, beam=60)
    ground_truth = np.argsort(-queries @ unit_vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(ground_truth, neighbours)
            ]
        )
        > 0.95
    )
    assert similarities == pytest.approx(
        np.take_along_axis(queries @ unit_vectors.T, neighbours, 1), abs=1e-5
    )


@pytest.mark.parametrize("size", [1, 2, 5])
def test_graph_smaller_than_beam_width_returns_each_node_once(size):
    unit_vectors = normalize_vectors(make_random_vectors(size))
    neighbours, _ = HnswGraph.build(unit_vectors, degree=4, beam=8).search(
        unit_vectors[:1], beam=8
    )
    assert sorted(neighbours[0]) == [NO_NODE] * (8 - size) + list(range(size))


def test_beam_width_increases_until_target_recall_is_met():
    config = GraphSearchConfig(recall=0.98, first_beam=1, degree=3, build_beam=4)
    shard = Shard.build(make_random_vectors(2_000), config)
    beam_width, recall = tune_beam_width(shard, shard, config)
    assert 1 < beam_width < 2_000 and recall >= 0.98


def test_finds_duplicate_groups_across_shards(spark, as_if_large):
    vectors = make_near_duplicate_vectors()
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, n == root) for n, root in roots.items()
    ]
    config = GraphSearchConfig(recall=1.0, shard_rows=400)
    result_df = embedding_duplicate_groups(
        make_embeddings_df(spark, enumerate(vectors)), config
    )
    assert_same_rows(collect_rows(result_df, *RESULT_COLUMNS), expected)
    assert set(collect_rows(result_df, "audit_recall")) == {(1.0,)}


def test_invalid_vectors_form_singleton_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 1, 0],
    ]
    valid_rows = [
        (1, [1, 1]),
        (2, [3e38, 3e38]),
        (3, [1e-44, 1e-44]),
        (4, [-1, -1]),
        (4, [-1, -1]),
    ]
    rows = [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors * 2, start=10)]
    result_df = embedding_duplicate_groups(
        with_conflicting_columns(make_embeddings_df(spark, rows))
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *[(4, 1, 4, True)] * 2,
    ]
    assert_same_rows(
        collect_rows(result_df, *RESULT_COLUMNS),
        expected + [(n, 0, n, True) for n in range(10, 24)],
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicate_groups(make_embeddings_df(spark, [])).count() == 0


def test_returns_one_row_per_sample_embedding(spark, corpus_dir):
    ids = collect_rows(spark.read.parquet(f"{corpus_dir}/embeddings.parquet"), "vec_id")
    assert_same_rows(
        collect_rows(embedding_duplicates(spark, corpus_dir), "vec_id"), ids
    )
