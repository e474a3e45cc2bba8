"""Fit a small decision tree with exact splits to produce interpretable churn rules.

Unlike the ensembles, it evaluates every threshold between adjacent values, so each level requires a distributed
sort of the distinct values of all features. Only the best split for each node is collected to the driver.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns
from holdfast.operators.features import FEATURES, unpivot_features
from holdfast.operators.ordering import with_running_aggregates
from holdfast.operators.sampling import count_classes
from holdfast.sources.scratch import materialize, create_small_dataframe

_MIN_VALUE_GAP = 1e-7
_EPSILON = 1e-12


@dataclass
class _Node:
    node_no: int
    retained: int
    churned: int
    feature: str | None = None
    threshold: float | None = None


def fit_rule_tree(
    features: DataFrame, max_depth: int = 4, min_leaf_rows: int = 10
) -> DataFrame:
    """Fit a class-balanced Gini tree and return its nodes. Node 1 is the root; node k has children 2k and 2k + 1."""
    merchants = materialize(features.select("label", *FEATURES))
    root = _Node(1, *count_classes(merchants).first())
    nodes, level = {1: root}, [root]
    for _ in range(max_depth):
        impure_nodes = [
            node.node_no for node in level if node.retained and node.churned
        ]
        if not impure_nodes:
            break
        node_samples = merchants.withColumn("node_no", _route_to_leaf(nodes, 1)).where(
            F.col("node_no").isin(impure_nodes)
        )
        level = []
        for split in _find_best_splits(node_samples, root, min_leaf_rows).collect():
            parent = nodes[split.node_no]
            parent.feature, parent.threshold = split.feature, split.threshold
            left = _Node(
                2 * parent.node_no, split.earlier_retained, split.earlier_churned
            )
            right = _Node(
                left.node_no + 1,
                parent.retained - left.retained,
                parent.churned - left.churned,
            )
            level += [left, right]
        nodes.update({node.node_no: node for node in level})
    schema = (
        "node_no int, feature string, threshold double, retained bigint, churned bigint"
    )
    return create_small_dataframe(
        features.sparkSession, map(asdict, nodes.values()), schema
    ).selectExpr(
        "node_no", "feature", "threshold", "retained + churned AS merchants", "churned"
    )


def _route_to_leaf(nodes: dict[int, _Node], node_no: int) -> Column:
    node = nodes[node_no]
    if node.feature is None:
        return F.lit(node_no)
    goes_left = F.col(node.feature) <= node.threshold
    return F.when(goes_left, _route_to_leaf(nodes, 2 * node_no)).otherwise(
        _route_to_leaf(nodes, 2 * node_no + 1)
    )


def _find_best_splits(
    node_samples: DataFrame, root: _Node, min_leaf_rows: int
) -> DataFrame:
    value_counts = (
        unpivot_features(node_samples, "node_no", "label")
        .groupBy("node_no", "feature", "feature_value")
        .agg(*alias_columns(retained=F.sum(1 - F.col("label")), churned=F.sum("label")))
    )
    splits = with_running_aggregates(
        value_counts,
        ["node_no", "feature"],
        ["feature_value"],
        sums=["retained", "churned"],
        maxima=["feature_value"],
    )
    parent = (splits.all_retained, splits.all_churned)
    left = (splits.earlier_retained, splits.earlier_churned)
    right = (parent[0] - left[0], parent[1] - left[1])

    def node_weight(retained: Column, churned: Column) -> Column:
        return retained / root.retained + churned / root.churned

    def weighted_gini(retained: Column, churned: Column) -> Column:
        return F.try_divide(
            2 * (retained / root.retained) * (churned / root.churned),
            node_weight(retained, churned),
        )

    impurity_decrease = (
        weighted_gini(*parent) - weighted_gini(*left) - weighted_gini(*right)
    ) / node_weight(*parent)
    threshold = (splits.earlier_feature_value + splits.feature_value) / 2
    rule = F.struct(
        "feature", threshold.alias("threshold"), "earlier_retained", "earlier_churned"
    )
    candidates = materialize(
        splits.where(
            splits.feature_value - splits.earlier_feature_value > _MIN_VALUE_GAP
        )
        .where(F.least(sum(left), sum(right)) >= min_leaf_rows)
        .select("node_no", *alias_columns(decrease=impurity_decrease, rule=rule))
    )
    # Small enough to broadcast: one row per node in the current level.
    max_decrease = candidates.groupBy("node_no").agg(F.max("decrease").alias("best"))
    return (
        candidates.join(
            F.broadcast(max_decrease.where(max_decrease.best > _EPSILON)), "node_no"
        )
        .where(F.col("decrease") >= F.col("best") - _EPSILON)
        .groupBy("node_no")
        .agg(F.min("rule").alias("rule"))
        .select("node_no", "rule.*")
    )
