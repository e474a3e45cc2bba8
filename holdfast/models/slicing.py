"""Slice models that are too large to ship to every task, and apply the slices to merchants.

Raw outputs and SHAP values are additive over leaves. Each leaf belongs to one slice, along with its full path, so
summing over slices gives the exact result. Slices are built on the executors and shuffled to the merchant partitions.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.trees import Trees, build_trees, to_matrix, to_vectors
from holdfast.operators.features import feature_vector
from holdfast.operators.ordering import with_row_number
from holdfast.session import core_count
from holdfast.sources.scratch import materialize, create_small_dataframe

# Maximum number of merchants a task holds in memory while streaming the slices.
MERCHANTS_PER_BLOCK = 50_000

SLICE_KEYS = ["first_tree_id", "part"]

# Returns one row of values per merchant. Results must be additive across slices.
Kernel = Callable[[Trees, np.ndarray], np.ndarray]

# Yields result batches from a (possibly empty) merchant block and all of a model's slices in ascending tree id order.
SliceProcessor = Callable[[pa.RecordBatch, Iterable[Trees]], Iterator[pa.RecordBatch]]


def slice_model(
    nodes: DataFrame, tree_sizes: Mapping[int, int], max_nodes: int
) -> DataFrame:
    """Return a row of serialized `trees` per slice of up to `max_nodes` nodes: consecutive trees or part of a large one."""
    assignments, remaining_capacity = [], 0
    for tree_id, size in sorted(tree_sizes.items()):
        if size > remaining_capacity:
            first_tree_id = tree_id
            remaining_capacity = max_nodes
        assignments.append(
            {
                "tree_id": tree_id,
                "first_tree_id": first_tree_id,
                "is_huge": size > max_nodes,
            }
        )
        remaining_capacity -= size
    slice_lookup = create_small_dataframe(
        nodes.sparkSession,
        assignments,
        "tree_id bigint, first_tree_id bigint, is_huge boolean",
    )
    # Small enough to broadcast: one row per tree.
    assigned_nodes = nodes.join(F.broadcast(slice_lookup), "tree_id")
    sliced = assigned_nodes.where("NOT is_huge").withColumn("part", F.lit(0))
    if max(tree_sizes.values()) > max_nodes:
        sliced = sliced.unionByName(
            _split_large_trees(
                assigned_nodes.where("is_huge"), max_nodes, max(max_nodes // 3, 1)
            )
        )

    def serialize_slice(slice_nodes: pa.Table) -> pa.Table:
        return slice_nodes.select(SLICE_KEYS)[:1].append_column(
            "trees", pa.array([pickle.dumps(tuple(build_trees(slice_nodes)))])
        )

    return materialize(
        sliced.groupBy(SLICE_KEYS).applyInArrow(
            serialize_slice, f"{sliced.select(SLICE_KEYS).schema.toDDL()}, trees binary"
        )
    )


def map_over_slices(
    merchants: DataFrame, slices: DataFrame, processor: SliceProcessor, schema: str
) -> DataFrame:
    """Run `processor` on each block of the materialized `merchants`, streaming all slices in a single job."""
    block_count = max(
        core_count(merchants.sparkSession),
        math.ceil(merchants.count() / MERCHANTS_PER_BLOCK),
    )
    merchant_blocks = merchants.withColumn(
        "block", (F.monotonically_increasing_id() % block_count).cast("int")
    )
    replicated_slices = slices.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    copartitioned = merchant_blocks.unionByName(
        replicated_slices, allowMissingColumns=True
    ).repartitionById(block_count, "block")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch.filter(batch["trees"].is_null()))
            if len(block[-1]) < len(batch):
                serialized_slices = (
                    trees
                    for slice_batch in chain([batch], batches)
                    for trees in slice_batch["trees"].drop_null()
                )
                yield from processor(
                    pa.concat_batches(block),
                    (
                        Trees(*pickle.loads(payload.as_buffer()))
                        for payload in serialized_slices
                    ),
                )

    # Merchant rows have null slice keys, so they sort first.
    return copartitioned.sortWithinPartitions(*SLICE_KEYS).mapInArrow(
        process_partition, schema
    )


def sum_over_slices(
    features: DataFrame, slices: DataFrame, kernel: Kernel, name: str
) -> DataFrame:
    """Add the array column `name` with the `kernel` output summed over all slices."""

    def sum_kernel_outputs(
        block: pa.RecordBatch, model_slices: Iterable[Trees]
    ) -> Iterator[pa.RecordBatch]:
        if len(block):
            values = to_matrix(block["vector"])
            total = sum(kernel(trees, values) for trees in model_slices)
            yield pa.record_batch({"row": block["row"], name: to_vectors(total)})

    merchants = materialize(
        features.select(F.struct("*").alias("row"), feature_vector().alias("vector"))
    )
    schema = (
        f"{merchants.select('row').schema.toNullable().toDDL()}, {name} array<double>"
    )
    return map_over_slices(merchants, slices, sum_kernel_outputs, schema).select(
        "row.*", name
    )


def _split_large_trees(
    nodes: DataFrame, max_nodes: int, leaves_per_part: int
) -> DataFrame:
    """Split trees into parts of consecutive leaves, which usually share ancestors. Retry with fewer if a part is too large."""
    leaves = with_row_number(
        nodes.where("left_id IS NULL AND right_id IS NULL"),
        ["tree_id", "node_id"],
        "leaf_no",
    )
    parents = nodes.select(
        nodes.node_id.alias("parent_id"),
        F.explode(F.array("left_id", "right_id")).alias("node_id"),
    )
    levels = [
        leaves.select(F.ceil(leaves.leaf_no / leaves_per_part).alias("part"), "node_id")
    ]
    while not levels[-1].isEmpty():
        parent_level = (
            levels[-1]
            .join(parents, "node_id")
            .selectExpr("part", "parent_id AS node_id")
        )
        levels.append(
            materialize(parent_level.subtract(reduce(DataFrame.union, levels)))
        )

    parts = materialize(nodes.join(reduce(DataFrame.union, levels), "node_id"))
    if (
        leaves_per_part > 1
        and not parts.groupBy(SLICE_KEYS)
        .count()
        .where(F.col("count") > max_nodes)
        .isEmpty()
    ):
        return _split_large_trees(nodes, max_nodes, leaves_per_part // 2)
    return parts
