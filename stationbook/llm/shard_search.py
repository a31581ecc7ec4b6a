"""Near-duplicate search between two vector shards within a single task.

Graph edges that meet the similarity threshold group a shard into *clusters* of near duplicates. A
search only needs to hit one vector per cluster, because candidate cluster pairs are then compared
exhaustively. Large duplicate groups therefore need no wide beam, and every edge is counted by both
of its endpoints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from stationbook.llm.arrays import block_slices, label_components
from stationbook.llm.hnsw import NO_NODE, HnswGraph
from stationbook.llm.vectors import normalize_vectors

# Candidate search uses single precision, which can underestimate similarity by this much.
_ROUNDING_TOLERANCE = 1e-4
# Maximum number of cosine similarities or beam entries held in memory at once.
_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class GraphSearchConfig:
    """The near-duplicate similarity threshold and the HNSW build and search parameters."""

    threshold: float = 0.9
    # Target recall against brute force. The beam width doubles from ``first_beam`` until it is met.
    recall: float = 0.95
    audit_queries: int = 128
    first_beam: int = 24
    degree: int = 16
    build_beam: int = 40
    shard_rows: int = 65_536
    min_shards: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError("threshold and recall lie above 0 and up to 1")
        if not 2 <= self.degree <= self.build_beam:
            raise ValueError(
                "the degree is at least 2 and at most the beam for building"
            )


@dataclass(frozen=True)
class Shard:
    """Double-precision vectors with their HNSW graph and cluster assignments.

    ``clumps`` holds each vector's cluster id, which is the index of the cluster's first row.
    """

    vectors: np.ndarray
    graph: HnswGraph
    clumps: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, config: GraphSearchConfig) -> Shard:
        """Index and cluster the vectors, which must be in random order."""
        graph = HnswGraph.build(
            normalize_vectors(vectors), config.degree, config.build_beam
        )
        unit_vectors = graph.units
        neighbours = graph.layers[0]
        cosines = np.column_stack(
            [
                np.einsum("ij,ij->i", unit_vectors, unit_vectors[nodes])
                for nodes in neighbours.T
            ]
        )
        rows, cols = np.nonzero((neighbours != NO_NODE) & (cosines >= config.threshold))
        return cls(
            vectors,
            graph,
            label_components(len(unit_vectors), rows, neighbours[rows, cols]),
        )


def find_candidate_cluster_pairs(
    query_shard: Shard, index_shard: Shard, config: GraphSearchConfig
) -> tuple[np.ndarray, float]:
    """Return the candidate (query, index) cluster pairs of two shards and the measured recall."""
    beam_width, recall = tune_beam_width(query_shard, index_shard, config)
    query_rows, cluster_ids = _search_shard(
        query_shard.graph.units, index_shard, beam_width, config
    ).T
    return (
        np.unique(
            np.column_stack([query_shard.clumps[query_rows], cluster_ids]), axis=0
        ),
        recall,
    )


def tune_beam_width(
    query_shard: Shard, index_shard: Shard, config: GraphSearchConfig
) -> tuple[int, float]:
    """Return the first beam width to meet the target recall against brute force, and its recall.

    Real queries rarely have a match, so the evaluation adds worst-case synthetic queries whose
    similarity to an indexed vector is just above the threshold.
    """
    synthetic_queries = _perturb_to_cosine(
        index_shard.graph.units[-config.audit_queries :],
        config.threshold + _ROUNDING_TOLERANCE,
    )
    queries = np.vstack(
        [query_shard.graph.units[-config.audit_queries :], synthetic_queries]
    )
    ground_truth = queries @ index_shard.graph.units.T >= min(
        config.threshold, 1 - _ROUNDING_TOLERANCE
    )
    queries = queries[ground_truth.any(axis=1)]
    ground_truth = ground_truth[ground_truth.any(axis=1)]
    beam_width = config.first_beam
    while True:
        retrieved = np.zeros(ground_truth.shape, bool)
        retrieved[tuple(_search_shard(queries, index_shard, beam_width, config).T)] = (
            True
        )
        recall = np.mean(
            (retrieved[:, index_shard.clumps] & ground_truth).sum(axis=1)
            / ground_truth.sum(axis=1)
        )
        if recall >= config.recall or beam_width >= len(index_shard.clumps):
            return beam_width, float(recall)
        beam_width *= 2


def verify_edges(
    left: Shard, right: Shard, cluster_pairs: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of (left rows, right rows, match mask) using exact cosine similarity."""
    left_clusters = _group_rows_by_cluster(left.clumps)
    right_clusters = _group_rows_by_cluster(right.clumps)
    for left_id, right_id in cluster_pairs:
        left_rows = left_clusters[left_id]
        right_rows = right_clusters[right_id]
        right_vectors = _rescale_vectors(right.vectors[right_rows])
        for block in block_slices(len(left_rows), _MAX_MATRIX_CELLS // len(right_rows)):
            left_vectors = _rescale_vectors(left.vectors[left_rows[block]])
            norm_products = np.outer(
                np.linalg.norm(left_vectors, axis=1),
                np.linalg.norm(right_vectors, axis=1),
            )
            yield left_rows[
                block
            ], right_rows, left_vectors @ right_vectors.T / norm_products >= threshold


def _search_shard(
    queries: np.ndarray, shard: Shard, beam_width: int, config: GraphSearchConfig
) -> np.ndarray:
    """Return candidate (query, cluster) pairs, using brute force if the beam covers the shard."""
    pairs, shard_size = [], len(shard.clumps)
    for block in block_slices(len(queries), _MAX_MATRIX_CELLS // beam_width):
        if beam_width < shard_size:
            nodes, cosines = shard.graph.search(queries[block], beam_width)
        else:
            cosines = queries[block] @ shard.graph.units.T
            nodes = np.broadcast_to(np.arange(shard_size), cosines.shape)
        rows, cols = np.nonzero(cosines >= config.threshold - 2 * _ROUNDING_TOLERANCE)
        flat_indices = np.unique(
            (rows + block.start) * shard_size + shard.clumps[nodes[rows, cols]]
        )
        pairs.append(np.column_stack(np.divmod(flat_indices, shard_size)))
    return np.concatenate(pairs)


def _perturb_to_cosine(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each vector in a random direction to the given cosine similarity with the original."""
    noise = np.random.default_rng(0).standard_normal(unit_vectors.shape)
    noise -= unit_vectors * np.sum(noise * unit_vectors, axis=1, keepdims=True)
    noise /= np.maximum(
        np.linalg.norm(noise, axis=1, keepdims=True), _ROUNDING_TOLERANCE
    )
    return normalize_vectors(
        cosine * unit_vectors + np.sqrt(max(1 - cosine**2, 0)) * noise
    )


def _group_rows_by_cluster(cluster_ids: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cluster_ids, kind="stable")
    unique_ids, starts = np.unique(cluster_ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(order, starts[1:]), strict=True))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, preventing overflow when squared without rounding error."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
