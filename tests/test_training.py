"""Tests and helpers for model training: hyperparameter sampling and tree validation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from holdfast.models.ensemble import score
from holdfast.models.settings import (
    BOOSTING_SEARCH_SPACE,
    FOREST_SEARCH_SPACE,
    UNLIMITED,
    BoostingParams,
    ForestParams,
    default_candidates,
)
from holdfast.operators.features import FEATURES

DEEP_FOREST = ForestParams(trees=6, max_depth=UNLIMITED, min_leaf_rows=2)
FEW_ROUNDS_BOOSTING = BoostingParams(
    rounds=4, max_depth=3, learning_rate=0.5, l1_penalty=0.1, min_gain=0.1
)
OVERLAPPING_BOOSTING = BoostingParams(
    rounds=12, max_depth=3, learning_rate=0.1, l1_penalty=0.1, min_gain=0.1
)

# These share a model family: "shallow" and "coarse" are variants of "deep" with stricter stopping criteria.
FOREST_SETTINGS = {
    "deep": DEEP_FOREST,
    "shallow": ForestParams(trees=9, max_depth=2, min_leaf_rows=2),
    "coarse": ForestParams(trees=4, max_depth=8, min_leaf_rows=2, min_split_rows=20),
}


def _assign_folds(features):
    return features.withColumn("fold", 1 + features.lctn_id % 3)


def assert_valid_trees(nodes: pd.DataFrame) -> pd.Series:
    """Assert the node table invariants and return each node's depth."""
    nodes_by_id = nodes.set_index("node_id", verify_integrity=True)
    split_nodes = nodes[nodes.feature.notna()]
    depth = pd.Series(0, nodes_by_id.index)
    for node in split_nodes.sort_values("node_id").itertuples():
        depth[[int(node.left_id), int(node.right_id)]] = depth[node.node_id] + 1

    assert (
        sum(depth == 0) == nodes.tree_id.nunique() == len(nodes) - 2 * len(split_nodes)
    )
    assert set(split_nodes.feature) <= set(FEATURES)
    assert (
        split_nodes.drop(columns="leaf_value").notna().all(axis=None)
        and split_nodes.leaf_value.isna().all()
    )
    assert (
        np.isfinite(split_nodes.threshold).all()
        and (split_nodes.gain > 0).all()
        and (nodes.cover > 0).all()
    )
    child_covers = [
        nodes_by_id.cover[split_nodes[side].astype("int64")].to_numpy()
        for side in ("left_id", "right_id")
    ]
    np.testing.assert_array_equal(sum(child_covers), split_nodes.cover)
    assert nodes[nodes.model_name == "forest"].leaf_value.dropna().between(0, 1).all()
    return depth


def test_search_samples_twenty_distinct_candidates_per_search_space():
    assert default_candidates() == default_candidates()
    for candidates, search_space in zip(
        default_candidates().values(), (FOREST_SEARCH_SPACE, BOOSTING_SEARCH_SPACE)
    ):
        assert len(set(candidates)) == 20
        assert all(
            getattr(params, name) in values
            for params in candidates
            for name, values in search_space.items()
        )
