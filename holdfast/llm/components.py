"""Distributed connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each step is an aggregation with a map-side combine, followed by a join salted on high-degree nodes, so no task
holds an entire component or adjacency list. The number of iterations is logarithmic in practice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.skew import find_hot_keys_from_counts, salted_join
from holdfast.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Roots have no row of their own. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    src, dst = (pairs_df[name] for name in pairs_df.columns)
    edges_df = pairs_df.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(degrees_df := _compute_degrees(edges_df)):
        # Spark does not automatically split a skewed join when the other side is an aggregate.
        hot_keys = find_hot_keys_from_counts(degrees_df, "centre", "degree")
        edges_df = materialize(_small_star(_large_star(edges_df, hot_keys), hot_keys))
    return edges_df


def _compute_degrees(edges_df: DataFrame) -> DataFrame:
    """Compute the `degree` and smallest neighbour (`least`) of each node (`centre`)."""
    symmetric_df = edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    return materialize(
        symmetric_df.groupBy("centre").agg(
            F.count("*").alias("degree"), F.min("neighbour").alias("least")
        )
    )


def _is_star_forest(degrees_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    return not degrees_df.where("least < centre AND degree > 1").count()


def _large_star(edges_df: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_df = salted_join(edges_df, min_neighbour_df, "root", hot_keys, "left")
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        salted_join(edges_df, min_neighbour_df, "node", hot_keys)
        .select(src.alias("node"), F.col("least").alias("root"))
        .distinct()
    )
