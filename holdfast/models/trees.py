"""Binary trees stored as flat arrays for vectorized scoring of merchant batches.

Nodes are stored in breadth-first order, so roots come first and a right child follows its sibling. A leaf is
its own left child and has an infinite threshold, so further traversal steps from a leaf are no-ops.
Feature values are matrices with one row per merchant and one column per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.operators.features import FEATURES

# Arrays of about this many elements fit in the CPU cache.
MAX_WORKING_SET_NODES = 40_000

_CHILD_COLUMNS = ("left_id", "right_id")


class Tests(Protocol):
    """The child indices and split conditions needed for tree traversal."""

    left: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray


class Trees(NamedTuple):
    """The trees of one model, in ascending tree id order. `value` is already scaled by the tree's weight."""

    node_id: pa.Array
    root_tree_id: np.ndarray
    root: np.ndarray
    depth: np.ndarray
    parent: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    cover: np.ndarray
    value: np.ndarray


def build_trees(nodes: pa.Table) -> Trees:
    """Build flat tree arrays from node table rows in any order.

    Missing branches and nodes with neither a feature nor a leaf value contribute zero.
    A split with a null threshold routes every merchant to the right.
    """
    levels = list(_iter_levels(nodes))
    nodes, roots = pa.concat_tables(levels), levels[0]
    internal_nodes = np.flatnonzero(_has_children(nodes))
    depth = np.repeat(np.arange(len(levels)), [len(level) for level in levels])
    parent = np.concatenate([np.full(len(roots), -1), np.repeat(internal_nodes, 2)])
    is_split = _has_children(nodes) & nodes["feature"].is_valid().to_numpy()
    root = np.arange(len(nodes))
    left = np.arange(len(nodes))
    reachable = depth == 0
    left[internal_nodes] = np.where(
        is_split[internal_nodes],
        len(roots) + 2 * np.arange(len(internal_nodes)),
        internal_nodes,
    )
    for level in range(1, len(levels)):
        indices = np.flatnonzero(depth == level)
        root[indices], reachable[indices] = (
            root[parent[indices]],
            reachable[parent[indices]] & is_split[parent[indices]],
        )
    return Trees(
        node_id=nodes["node_id"].combine_chunks(),
        root_tree_id=roots["tree_id"].to_numpy(),
        root=root,
        depth=depth,
        parent=parent,
        left=left,
        feature=pc.index_in(nodes["feature"], pa.array(FEATURES))
        .fill_null(0)
        .to_numpy()
        .astype(np.intp),
        threshold=np.where(
            is_split, nodes["threshold"].fill_null(-np.inf).to_numpy(), np.inf
        ),
        cover=nodes["cover"].to_numpy(),
        value=pc.multiply(nodes["tree_weight"], nodes["leaf_value"])
        .fill_null(0)
        .to_numpy()
        * reachable,
    )


def _iter_levels(nodes: pa.Table) -> Iterator[pa.Table]:
    """Yield levels breadth-first: the roots (nodes with no parent), then each level's children in sibling pairs."""
    node_ids = nodes["node_id"].combine_chunks()
    child_ids = pa.concat_arrays(
        [nodes[side].combine_chunks() for side in _CHILD_COLUMNS]
    )
    level = (
        nodes.filter(pc.invert(pc.is_in(node_ids, child_ids)))
        .sort_by("node_id")
        .sort_by("tree_id")
    )
    remaining_visits = 3 * len(nodes)
    while len(level):
        yield level
        if (remaining_visits := remaining_visits - len(level)) < 0:
            raise ValueError("The node table holds a cycle")
        parents = level.filter(_has_children(level))
        children = pa.concat_tables(
            nodes.take(pc.index_in(parents[side], node_ids)) for side in _CHILD_COLUMNS
        )
        level = children.take(
            np.arange(len(children)).reshape(2, len(parents)).T.ravel()
        )


def _has_children(nodes: pa.Table) -> np.ndarray:
    return pc.coalesce(nodes["left_id"], nodes["right_id"]).is_valid().to_numpy()


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of feature vectors to a matrix with one column per feature."""
    return vectors.flatten().to_numpy().reshape(len(vectors), len(FEATURES))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
    )


def traverse_trees(
    trees: Tests,
    values: np.ndarray,
    row_indices: np.ndarray,
    node_indices: np.ndarray,
    level_count: int,
) -> np.ndarray:
    """Descend `level_count` levels from each row's current node and return the resulting node indices."""
    row_offsets = row_indices * values.shape[1]
    for _ in range(level_count):
        feature_values = values.take(row_offsets + trees.feature.take(node_indices))
        node_indices = trees.left.take(node_indices) + (
            feature_values > trees.threshold.take(node_indices)
        )
    return node_indices


def predict_leaves(
    trees: Trees, values: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each merchant batch's row slice and leaf indices, with one row of leaf indices per tree."""
    active_trees_by_level = [
        np.unique(trees.root[trees.depth == level])
        for level in range(1, trees.depth[-1] + 1)
    ]
    roots = np.arange(len(trees.root_tree_id))[:, None]
    batch_size = max(MAX_WORKING_SET_NODES // len(roots), 16)
    for start in range(0, len(values), batch_size):
        row_indices = np.arange(start, min(start + batch_size, len(values)))
        node_indices = np.repeat(roots, len(row_indices), axis=1)
        for active_trees in active_trees_by_level:
            node_indices[active_trees] = traverse_trees(
                trees, values, row_indices, node_indices[active_trees], 1
            )
        yield slice(start, start + batch_size), node_indices


def predict_raw_outputs(trees: Trees, values: np.ndarray) -> np.ndarray:
    """Return the sum of weighted leaf values for each merchant."""
    outputs = np.empty(len(values))
    for batch, leaves in predict_leaves(trees, values):
        outputs[batch] = sum_rows_in_order(trees.value.take(leaves))
    return outputs


def sum_rows_in_order(terms: np.ndarray) -> np.ndarray:
    """Sum each column in row order, so a merchant's floating-point result does not depend on batching."""
    return terms.sum(axis=0) if terms.shape[1] > 1 else terms.cumsum(axis=0)[-1]
