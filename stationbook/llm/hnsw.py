"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Searches are vectorized across queries with NumPy, and nodes are inserted in small batches.
Nodes must be in random order. This lets the first nodes form the upper layers, so each layer is
an adjacency table over a prefix of the nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stationbook.llm.arrays import block_slices

NO_NODE = -1

_INSERT_BATCH = 512
_SEARCH_BATCH = 512

# A beam entry packs a distance, a node id and an expanded flag, so a single sort orders the beam.
_EXPANDED_FLAG = 1
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class HnswGraph:
    """HNSW graph of unit vectors, with one adjacency table per layer, bottom layer first."""

    units: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, unit_vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Link each node to ``degree`` neighbours. The bottom layer allows twice as many."""
        sizes = layer_sizes(len(unit_vectors), degree)
        max_degrees = [2 * degree] + [degree] * (len(sizes) - 1)
        graph = cls(
            unit_vectors,
            [
                np.full(shape, NO_NODE, np.int32)
                for shape in zip(sizes, max_degrees, strict=True)
            ],
        )
        num_inserted = 1
        for level, size in reversed(list(enumerate(sizes))):
            while num_inserted < size:
                batch = np.arange(
                    num_inserted,
                    min(size, num_inserted + min(num_inserted, _INSERT_BATCH)),
                )
                graph._insert(batch, level, degree, beam)
                num_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam`` approximate nearest neighbours per query, with their cosine similarities.

        Queries must be unit vectors. Results are sorted nearest first.
        """
        results = []
        for block in block_slices(len(queries), _SEARCH_BATCH):
            entry_points = self._descend(queries[block], level=0)
            results.append(
                self._explore(queries[block], entry_points, self.layers[0], beam)
            )
        return tuple(np.concatenate(parts) for parts in zip(*results, strict=True))

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point by greedy search through the layers above ``level``."""
        entry_points = np.zeros(len(queries), np.int64)
        for layer in self.layers[:level:-1]:
            entry_points = self._explore(queries, entry_points, layer, 1)[0][:, 0]
        return entry_points

    def _explore(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search in one layer, expanding the nearest unexpanded node until none remain."""
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        candidates = entry_points[:, None]
        while len(active):
            visited_idx = active[:, None], candidates
            new_entries = _pack_entries(
                self._cosines(queries[active], candidates), candidates
            )
            new_entries[visited[visited_idx]] = _EMPTY_ENTRY
            visited[visited_idx] = True
            top_entries = np.sort(np.hstack([beams[active], new_entries]), axis=1)[
                :, :beam_width
            ]
            nearest_unexpanded = np.arange(len(active)), (
                top_entries & _EXPANDED_FLAG
            ).argmin(axis=1)
            selected = top_entries[nearest_unexpanded]
            top_entries[nearest_unexpanded] |= _EXPANDED_FLAG
            beams[active] = top_entries
            has_unexpanded = selected & _EXPANDED_FLAG == 0
            active = active[has_unexpanded]
            candidates = layer[_unpack_entries(selected[has_unexpanded])[0]]
        return _unpack_entries(beams)

    def _insert(self, batch: np.ndarray, level: int, degree: int, beam: int) -> None:
        queries = self.units[batch]
        # Search cannot reach nodes in the same batch, so add the earlier ones as candidates.
        batch_cosines = np.where(
            np.tri(len(batch), k=-1, dtype=bool), queries @ queries.T, -np.inf
        )
        nearest = np.argsort(-batch_cosines, axis=1)[:, :degree]
        batch_candidates = np.where(
            np.take_along_axis(batch_cosines, nearest, 1) > -np.inf,
            batch[nearest],
            NO_NODE,
        )
        entry_points = self._descend(queries, level)
        for layer in self.layers[level::-1]:
            candidates, _ = self._explore(queries, entry_points, layer, beam)
            layer[batch, :degree] = self._diverse(
                batch, np.hstack([candidates, batch_candidates]), degree
            )
            self._link_back(layer, batch, layer[batch, :degree])
            entry_points = candidates[:, 0]

    def _link_back(
        self, layer: np.ndarray, batch: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges, pruning nodes that exceed the maximum degree to leave spare slots."""
        rows, columns = np.nonzero(neighbours != NO_NODE)
        order = np.argsort(neighbours[rows, columns], kind="stable")
        targets, offsets, target_idx = np.unique(
            neighbours[rows, columns][order], return_index=True, return_inverse=True
        )
        slots = np.arange(len(order)) - offsets[target_idx]
        max_degree = layer.shape[1]
        incoming = np.full((len(targets), min(slots.max() + 1, max_degree)), NO_NODE)
        in_bounds = slots < max_degree
        incoming[target_idx[in_bounds], slots[in_bounds]] = batch[rows[order]][
            in_bounds
        ]

        candidates = np.sort(np.hstack([layer[targets], incoming]), axis=1)[:, ::-1]
        overflow = candidates[:, max_degree] != NO_NODE
        pruned_degree = max_degree * 3 // 4
        candidates[overflow, :pruned_degree] = self._diverse(
            targets[overflow], candidates[overflow], pruned_degree
        )
        candidates[overflow, pruned_degree:] = NO_NODE
        layer[targets] = candidates[:, :max_degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select each node's nearest candidates, deprioritizing any closer to one already selected.

        This diversity heuristic preserves edges leading out of dense clusters.
        """
        cosines = np.where(
            candidates == NO_NODE, -np.inf, self._cosines(self.units[nodes], candidates)
        )
        order = np.argsort(-cosines, axis=1, kind="stable")
        candidates, cosines = (
            np.take_along_axis(array, order, 1) for array in (candidates, cosines)
        )
        vectors = self.units[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1).copy() > cosines[:, None, :]
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            remaining = slice(rank + 1, None)
            is_pruned[:, remaining] |= (
                occludes[:, rank, remaining] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, 1, kind="stable")[:, :count], 1
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.units.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def layer_sizes(num_nodes: int, degree: int) -> list[int]:
    """Return the node count per layer, bottom first. Each shrinks by a factor of ``degree``."""
    return (
        [num_nodes, *layer_sizes(num_nodes // degree, degree)]
        if num_nodes >= 2 * degree
        else [num_nodes]
    )


def _pack_entries(cosines: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    # Positive floats keep their sort order when reinterpreted as integers.
    distances = (np.float32(2) - cosines).view(np.int32).astype(np.int64)
    return distances << 32 | nodes << 1


def _unpack_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_empty = entries == _EMPTY_ENTRY
    distances = np.where(
        is_empty, np.inf, (entries >> 32).astype(np.int32).view(np.float32)
    )
    return np.where(is_empty, NO_NODE, (entries & 0xFFFFFFFF) >> 1), 2 - distances
