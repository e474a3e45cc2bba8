"""An exact Hamming self-join of 64-bit fingerprints with vantage-point trees (Yianilos, 1993).

Each node partitions fingerprints by their distance to a vantage point. By the triangle inequality, that distance
differs by at most `radius` for two fingerprints within `radius` of each other. The inner branch therefore extends
`radius` past the split threshold, and anything farther is pruned from it without missing a pair. The top of the tree
routes fingerprints to overlapping shards, and each task builds and searches the subtree for its shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.frames import bounded_sample
from holdfast.session import max_shuffle_tasks

LEAF_SIZE = 192

_VANTAGE_CANDIDATES = 3
_MAX_BRANCH_FRACTION = 0.8
_MIN_SPLIT_SIZE = 24
_COMPARISON_BATCH_SIZE = 1 << 20


class Split(NamedTuple):
    vantage: np.uint64
    cut: int
    inner: np.ndarray
    outer: np.ndarray


def find_best_split(fingerprints: np.ndarray, radius: int) -> Split | None:
    """Return the candidate split that minimises the larger branch, or None if the branches overlap too much."""
    best_split = None
    best_size = _MAX_BRANCH_FRACTION * len(fingerprints)
    for vantage in fingerprints[
        np.linspace(0, len(fingerprints) - 1, _VANTAGE_CANDIDATES).astype(int)
    ]:
        distance = np.bitwise_count(fingerprints ^ vantage)
        cumulative_counts = np.bincount(distance, minlength=65 + radius).cumsum()
        max_sizes = np.maximum(
            cumulative_counts[radius:], len(fingerprints) - cumulative_counts[:65]
        )
        threshold = int(max_sizes.argmin())
        if max_sizes[threshold] < best_size:
            best_split = Split(
                vantage, threshold, distance <= threshold + radius, distance > threshold
            )
            best_size = max_sizes[threshold]
    return best_split


def find_pairs_within_radius(
    fingerprints: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield exactly the index pairs within Hamming distance `radius`, in batches of shape (2, n). Pairs may repeat."""
    stack = [np.arange(len(fingerprints))]
    while stack:
        members = stack.pop()
        node_fingerprints = fingerprints[members]
        if len(members) > LEAF_SIZE and (
            split := find_best_split(node_fingerprints, radius)
        ):
            stack += [members[split.inner], members[split.outer]]
            continue
        step = max(1, _COMPARISON_BATCH_SIZE // max(len(members), 1))
        for start in range(0, len(members), step):
            is_close = (
                np.bitwise_count(
                    node_fingerprints[start : start + step, None]
                    ^ node_fingerprints[start:]
                )
                <= radius
            )
            pairs = np.array(np.divmod(np.flatnonzero(is_close), is_close.shape[1]))
            yield members[start + pairs[:, pairs[0] < pairs[1]]]


class ShardTree:
    """The top levels of the tree, with one leaf per shard. Each outer child is stored right after its inner sibling."""

    def __init__(
        self,
        sample: np.ndarray,
        radius: int,
        min_shards: int,
        max_shard_fraction: float,
    ):
        self.radius = radius
        nodes = [(0, 0, -1)]
        leaves = [(-len(sample), 0, sample)]
        while leaves and (
            len(nodes) < 2 * min_shards - 1
            or -leaves[0][0] > max_shard_fraction * len(sample)
        ):
            _, node_id, fingerprints = heapq.heappop(leaves)
            if len(fingerprints) >= _MIN_SPLIT_SIZE and (
                split := find_best_split(fingerprints, radius)
            ):
                nodes[node_id] = (split.vantage, split.cut, len(nodes))
                for branch in (fingerprints[split.inner], fingerprints[split.outer]):
                    heapq.heappush(leaves, (-len(branch), len(nodes), branch))
                    nodes.append((0, 0, -1))
        self.nodes = np.array(
            nodes, [("vantage", np.uint64), ("cut", np.int32), ("inner", np.int32)]
        )

    def route(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and shard ids of the fingerprints that reach a leaf at each tree level."""
        rows = np.arange(len(fingerprints))
        node_ids = np.zeros(len(fingerprints), np.int32)
        while len(rows):
            is_leaf = self.nodes["inner"][node_ids] < 0
            yield rows[is_leaf], node_ids[is_leaf]
            rows = rows[~is_leaf]
            node = self.nodes[node_ids[~is_leaf]]
            distance = np.bitwise_count(fingerprints[rows] ^ node["vantage"])
            is_inner = distance <= node["cut"] + self.radius
            is_outer = distance > node["cut"]
            rows = np.concatenate([rows[is_inner], rows[is_outer]])
            node_ids = np.concatenate(
                [node["inner"][is_inner], node["inner"][is_outer] + 1]
            )


def build_hamming_edges(
    fingerprints_df: DataFrame,
    radius: int,
    shard_size: int = 250_000,
    tree_sample: int = 200_000,
) -> DataFrame:
    """Build (`node`, `root`) edges connecting exactly the ids transitively linked within Hamming distance `radius`.

    `fingerprints_df` is a materialized table of distinct `fingerprint` values, each with an `id`. Each shard reduces
    its pairs to at most one edge per member, so a dense cluster of fingerprints never produces quadratic output.

    The top of the tree is fitted on at most `tree_sample` fingerprints, targeting `shard_size` rows per shard. This
    only affects load balancing: every fingerprint is searched, and any tree gives the same components. Shards with
    fewer than 24 sampled members are not split, so increase `tree_sample` for more than a few billion fingerprints.
    """
    n_rows = fingerprints_df.count()
    sample = _unsigned_fingerprints(
        bounded_sample(
            fingerprints_df.select("fingerprint"), "fingerprint", tree_sample, n_rows
        )
    )
    tree = ShardTree(
        sample,
        radius,
        max_shuffle_tasks(fingerprints_df.sparkSession),
        shard_size / max(n_rows, 1),
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shards in tree.route(_unsigned_fingerprints(batch)):
                yield batch.take(rows).append_column("shard", pa.array(shards))

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        roots = ids[
            _union_find_roots(
                len(ids),
                find_pairs_within_radius(_unsigned_fingerprints(shard), radius),
            )
        ]
        return pa.table({"node": ids[roots != ids], "root": roots[roots != ids]})

    sharded_df = fingerprints_df.select("fingerprint", "id").mapInArrow(
        assign_shards, "fingerprint bigint, id bigint, shard int"
    )
    return sharded_df.groupBy("shard").applyInArrow(
        build_shard_edges, "node bigint, root bigint"
    )


def _unsigned_fingerprints(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _union_find_roots(n_nodes: int, batches: Iterator[np.ndarray]) -> np.ndarray:
    """Return the smallest index in each node's connected component, using vectorised union-find on batches of pairs."""
    parent = np.arange(n_nodes)

    def find(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(grandparent := parent[parent[nodes]], parent[nodes]):
            parent[nodes] = grandparent
        return grandparent

    for pairs in batches:
        while pairs.size:
            pairs = find(pairs)
            pairs = pairs[:, pairs[0] != pairs[1]]
            np.minimum.at(parent, pairs.max(0), pairs.min(0))
    return find(np.arange(n_nodes))
