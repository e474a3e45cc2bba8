"""Learned space partitions (Dong et al., 2020): train a classifier to predict a balanced k-NN graph partitioning."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from holdfast.llm.arrays import sizes_to_offsets, minimize_adam, softmax

GRAPH_DEGREE = 10

_ROW_BATCH_SIZE = 256
_SWEEPS = 15


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps normalised vectors to partitions. The last row of `weights` is the bias."""

    weights: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int, steps: int = 80) -> Router:
        """Split the sample's k-NN graph into 2 ** `levels` partitions and learn which hold each vector's neighbours."""
        neighbours = build_knn_graph(sample, min(GRAPH_DEGREE, len(sample) - 1))
        partition_ids = partition_graph(_l2_normalise(sample), neighbours, levels)
        targets = np.zeros((len(sample), 1 << levels), np.float32)
        neighbourhood_labels = np.column_stack(
            [partition_ids, partition_ids[neighbours]]
        )
        np.add.at(
            targets,
            (np.arange(len(sample))[:, None], neighbourhood_labels),
            1 / neighbourhood_labels.shape[1],
        )
        inputs = _build_design_matrix(sample).astype(np.float32)

        def gradient(weights: np.ndarray) -> np.ndarray:
            return (
                inputs.T
                @ (softmax(inputs @ weights.astype(np.float32)) - targets)
                / len(inputs)
                + 1e-4 * weights
            )

        return cls(
            minimize_adam(
                gradient, np.zeros((inputs.shape[1], 1 << levels)), steps, rate=0.1
            )
        )

    @property
    def partitions(self) -> int:
        return self.weights.shape[1]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability. Indexed vectors are stored in the first."""
        return np.argsort(
            -(_build_design_matrix(vectors) @ self.weights), axis=1, kind="stable"
        ).astype(np.int32)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's `degree` nearest neighbours by inner product, excluding the point itself."""
    scaled = (points / np.abs(points).max()).astype(np.float32)
    neighbours = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), _ROW_BATCH_SIZE):
        distances = -scaled[start : start + _ROW_BATCH_SIZE] @ scaled.T
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbours[start : start + _ROW_BATCH_SIZE] = np.argpartition(
            distances, degree, axis=1
        )[:, :degree]
    return neighbours


def partition_graph(
    points: np.ndarray, neighbours: np.ndarray, levels: int
) -> np.ndarray:
    """Recursively bisect the graph `levels` times into balanced partitions with a small edge cut.

    Each bisection scores points by their projection on the partition's principal axis, then iteratively shifts each
    score towards the side that the point's neighbours are on. The split is always at the median score.
    """
    src = np.repeat(np.arange(len(points)), neighbours.shape[1])
    dst = neighbours.ravel()
    edges = np.array([np.append(src, dst), np.append(dst, src)])
    partition_ids = np.zeros(len(points), np.int64)
    for _ in range(levels):
        edges = edges[:, partition_ids[edges[0]] == partition_ids[edges[1]]]
        scores = np.zeros(len(points))
        for partition_id in np.unique(partition_ids):
            scores[partition_ids == partition_id] = _project_on_principal_axis(
                points[partition_ids == partition_id]
            )
        for _ in range(_SWEEPS):
            sides = np.where(_in_upper_half(scores, partition_ids), 1.0, -1.0)
            scores = scores / 2 + np.bincount(edges[0], sides[edges[1]], len(points))
        partition_ids = 2 * partition_ids + _in_upper_half(scores, partition_ids)
    return partition_ids


def _project_on_principal_axis(points: np.ndarray) -> np.ndarray:
    centred = points - points.mean(0)
    projection = centred @ centred[0]
    for _ in range(_SWEEPS):
        projection = centred @ (projection @ centred)
        projection /= np.abs(projection).max() or 1
    return projection


def _in_upper_half(values: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    sizes = np.bincount(partition_ids)
    ranks = np.empty(len(partition_ids), np.int64)
    ranks[np.lexsort([values, partition_ids])] = np.arange(len(partition_ids))
    return ranks - sizes_to_offsets(sizes)[partition_ids] >= sizes[partition_ids] // 2


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_design_matrix(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [_l2_normalise(vectors) * np.sqrt(vectors.shape[1]), np.ones(len(vectors))]
    )
