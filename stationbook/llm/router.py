"""Learned partitioning of a vector space (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small neural
network is then trained to predict which partitions contain a vector's neighbours, which extends
the partitioning to the whole space.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from stationbook.llm.arrays import block_slices, lengths_to_offsets

_NUM_NEIGHBOURS = 10
_SPECTRAL_STEPS, _REFINING_STEPS = 40, 12
_HIDDEN = 128
_EPOCHS = 12
_MIN_STEPS = 200
_BATCH = 256
_LEARNING_RATE = 0.01
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that maps a unit vector to partition logits."""

    centre: np.ndarray
    spread: float
    # Weights and biases of the hidden layer, then those of the output layer.
    parameters: list[np.ndarray]

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, halvings: int) -> Router:
        """Learn ``2 ** halvings`` partitions from a sample of unit vectors."""
        neighbours = find_nearest_rows(
            unit_vectors, min(_NUM_NEIGHBOURS + 1, len(unit_vectors))
        )
        partition_ids = partition_graph(neighbours, halvings)
        rng = np.random.default_rng(0)
        parameters = []
        for fan_in, fan_out in (
            (unit_vectors.shape[1], _HIDDEN),
            (_HIDDEN, 1 << halvings),
        ):
            weights = rng.standard_normal((fan_in, fan_out), np.float32) / math.sqrt(
                fan_in
            )
            parameters += [weights, np.zeros(fan_out, np.float32)]
        centre = unit_vectors.mean(axis=0)
        router = cls(
            centre, max(float(np.std(unit_vectors - centre)), 1e-6), parameters
        )
        router._train(unit_vectors, partition_ids[neighbours], rng)
        return router

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return len(self.parameters[-1])

    def ranked(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self._layers(unit_vectors)[-1], axis=1, kind="stable")

    def best(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._layers(unit_vectors)[-1].argmax(axis=1)

    def _layers(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_biases, output_weights, output_biases = self.parameters
        inputs = (unit_vectors - self.centre) / self.spread
        hidden = np.maximum(inputs @ hidden_weights + hidden_biases, 0)
        return inputs, hidden, hidden @ output_weights + output_biases

    def _train(
        self, unit_vectors: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise cross-entropy with Adam. A row's ``labels`` are its neighbours' partitions."""
        first_moments = [np.zeros_like(param) for param in self.parameters]
        second_moments = [np.zeros_like(param) for param in self.parameters]
        num_steps = max(_EPOCHS * len(unit_vectors) // _BATCH, _MIN_STEPS)
        for step in range(1, num_steps + 1):
            batch_indices = rng.integers(len(unit_vectors), size=_BATCH)
            bias_correction = math.sqrt(1 - _SQUARE_DECAY**step) / (
                1 - _MEAN_DECAY**step
            )
            step_size = _LEARNING_RATE * (1 - step / num_steps) * bias_correction
            gradients = self._gradients(
                unit_vectors[batch_indices], labels[batch_indices]
            )
            for param, first_moment, second_moment, grad in zip(
                self.parameters, first_moments, second_moments, gradients, strict=True
            ):
                first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
                second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _gradients(
        self, unit_vectors: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        inputs, hidden, logits = self._layers(unit_vectors)
        grad_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits /= grad_logits.sum(axis=1, keepdims=True)
        np.subtract.at(
            grad_logits, (np.arange(len(labels))[:, None], labels), 1 / labels.shape[1]
        )
        grad_hidden = grad_logits @ self.parameters[2].T * (hidden > 0)
        return [
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


def find_nearest_rows(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each unit vector's ``k`` nearest neighbours, including itself."""
    neighbours = []
    for block in block_slices(len(unit_vectors), (1 << 21) // len(unit_vectors)):
        order = np.argpartition(unit_vectors[block] @ unit_vectors.T, -k, axis=1)
        neighbours.append(order[:, -k:].copy())
    return np.concatenate(neighbours)


def partition_graph(neighbours: np.ndarray, halvings: int) -> np.ndarray:
    """Assign nodes to partitions by recursive spectral bisection. Sizes differ by at most one.

    Each partition is split at the median of its Fiedler vector, estimated by power iteration. The
    split is refined by moving nodes to the side with most of their neighbours, preserving balance.
    """
    num_nodes = len(neighbours)
    rng = np.random.default_rng(0)
    edges = np.stack(
        [np.repeat(np.arange(num_nodes), neighbours.shape[1]), neighbours.ravel()]
    )
    edges = np.hstack([edges, edges[::-1]])
    partition_ids = np.zeros(num_nodes, np.int64)
    for _ in range(halvings):
        edges = edges[:, partition_ids[edges[0]] == partition_ids[edges[1]]]
        values = rng.standard_normal(num_nodes)
        for _ in range(_SPECTRAL_STEPS):
            values = _average_with_neighbours(values, edges)
            values -= (
                np.bincount(partition_ids, values)
                / np.maximum(np.bincount(partition_ids), 1)
            )[partition_ids]
        for _ in range(_REFINING_STEPS):
            values = _average_with_neighbours(
                _is_in_upper_half(values, partition_ids).astype(float), edges
            )
        partition_ids = 2 * partition_ids + _is_in_upper_half(values, partition_ids)
    return partition_ids


def _average_with_neighbours(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Average each node's value with the values of its neighbours."""
    sums = np.bincount(edges[0], values[edges[1]], len(values))
    return (values + sums) / (1 + np.bincount(edges[0], minlength=len(values)))


def _is_in_upper_half(values: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(values), np.int64)
    ranks[np.lexsort((values, partition_ids))] = np.arange(len(values))
    sizes = np.bincount(partition_ids)
    return ranks - lengths_to_offsets(sizes)[partition_ids] >= sizes[partition_ids] // 2
