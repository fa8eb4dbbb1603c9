"""Learn a partitioning of vector space that keeps nearest neighbours together.

A sample's k-NN graph is split into balanced partitions with few edges between them, and a
classifier extends that partitioning to the whole space. The method is from Dong et al.,
"Learning Space Partitions for Nearest Neighbor Search" (2020).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from changewake.llm.optimize import minimize

GRAPH_DEGREE = 10
DISTANCE_BATCH_SIZE = 2**21

_SMOOTHING_STEPS = 40
_SWAP_PASSES = 20
_RIDGE_PENALTY = 1e-5


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's ``degree`` nearest neighbours, excluding itself."""
    half_sq_norms = (points**2).sum(axis=1) / 2
    batch_size = max(1, DISTANCE_BATCH_SIZE // len(points))
    neighbours = []
    for start in range(0, len(points), batch_size):
        scores = half_sq_norms - points[start : start + batch_size] @ points.T
        np.fill_diagonal(scores[:, start:], np.inf)
        neighbours.append(
            np.argpartition(scores, degree - 1, axis=1)[:, :degree].copy()
        )
    return np.concatenate(neighbours)


def partition_graph(graph: np.ndarray, partitions: int) -> np.ndarray:
    """Assign nodes to partitions by recursive bisection. Partition sizes differ by at most one."""
    src = np.repeat(np.arange(len(graph)), graph.shape[1])
    dst = graph.ravel()
    edges = np.stack([np.append(src, dst), np.append(dst, src)])
    return _partition_recursively(
        edges, len(graph), partitions, np.random.default_rng(0)
    )


def _partition_recursively(
    edges: np.ndarray, num_nodes: int, partitions: int, rng: np.random.Generator
) -> np.ndarray:
    labels = np.zeros(num_nodes, np.int64)
    if partitions > 1:
        half = partitions // 2
        is_left = _bisect(edges, num_nodes, num_nodes * half // partitions, rng)
        for mask, offset, count in (
            (is_left, 0, half),
            (~is_left, half, partitions - half),
        ):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
            labels[mask] = offset + _partition_recursively(
                subgraph_edges, int(mask.sum()), count, rng
            )
    return labels


def _bisect(
    edges: np.ndarray, num_nodes: int, left_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask selecting ``left_size`` nodes with few edges to the rest of the graph.

    Averaging random values over the edges approximates the Fiedler vector, which gives an initial
    cut. Pairs of nodes with more external than internal edges are then swapped to refine it.
    """
    src, dst = edges
    degrees = np.bincount(src, minlength=num_nodes)
    fiedler = rng.standard_normal(num_nodes)
    for _ in range(_SMOOTHING_STEPS):
        fiedler = (fiedler + np.bincount(src, fiedler[dst], num_nodes)) / (1 + degrees)
        fiedler = (fiedler - fiedler.mean()) / (fiedler.std() or 1.0)
    is_left = np.zeros(num_nodes, bool)
    is_left[np.argsort(fiedler, kind="stable")[:left_size]] = True

    for _ in range(_SWAP_PASSES):
        gains = np.bincount(
            src, np.where(is_left[src] == is_left[dst], -1, 1), num_nodes
        )
        by_gain = np.argsort(-gains, kind="stable")
        max_swaps = min(left_size, num_nodes - left_size)
        left_nodes = by_gain[is_left[by_gain]][:max_swaps]
        right_nodes = by_gain[~is_left[by_gain]][:max_swaps]
        # Gains assume that neighbours do not move, so apply only the best half of the swaps.
        num_swaps = np.count_nonzero(gains[left_nodes] + gains[right_nodes] > 0) // 2
        is_left[left_nodes[:num_swaps]], is_left[right_nodes[:num_swaps]] = False, True
    return is_left


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which partitions contain a vector's neighbours."""

    centre: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, partitions: int) -> Self:
        """Train on soft labels: the partition distribution of each point and its neighbours."""
        if partitions == 1:
            return cls(
                np.zeros(sample.shape[1]), np.zeros((sample.shape[1], 1)), np.zeros(1)
            )
        centre = np.median(sample, axis=0)
        scale = float(np.median(np.abs(sample - centre).mean(axis=1))) or 1.0
        points = (sample - centre) / scale
        graph = build_knn_graph(points, min(GRAPH_DEGREE, len(points) - 1))
        labels = partition_graph(graph, partitions)
        targets = np.zeros((len(points), partitions))
        for votes in (labels, *labels[graph].T):
            targets[np.arange(len(points)), votes] += 1 / (1 + graph.shape[1])
        # Clip outliers so that vectors with very large norms do not dominate the loss.
        inputs = np.column_stack([points.clip(-100, 100), np.ones(len(points))])

        def cross_entropy(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = inputs @ params.reshape(-1, partitions)
            logits -= logits.max(axis=1, keepdims=True)
            exp_logits = np.exp(logits)
            totals = exp_logits.sum(axis=1, keepdims=True)
            loss = np.log(totals).mean() - (targets * logits).sum() / len(inputs)
            gradient = inputs.T @ (exp_logits / totals - targets) / len(inputs)
            return (
                loss + _RIDGE_PENALTY / 2 * (params @ params),
                gradient.ravel() + _RIDGE_PENALTY * params,
            )

        fitted_params = minimize(
            cross_entropy, np.zeros(inputs.shape[1] * partitions), steps=60
        )
        *weights, biases = fitted_params.reshape(-1, partitions)
        return cls(centre, np.array(weights) / scale, biases)

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        logits = (vectors - self.centre) @ self.weights + self.biases
        return np.argsort(-logits, axis=1, kind="stable")
