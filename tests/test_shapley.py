"""Verify scores and Shapley values against a brute-force enumeration of feature coalitions."""

from __future__ import annotations

import random
from itertools import combinations
from math import factorial
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.models import shapley
from holdfast.models.ensemble import explain, load_model, load_models
from holdfast.models.trees import build_trees, predict_raw_outputs
from holdfast.operators.features import FEATURES
from holdfast.plans import explanation, scoring
from holdfast.session import SLICE_NODES
from holdfast.sources.tables import SchemaError, read_nodes
from tests import samples
from tests.comparing import assert_same_rows, run_sql
from tests.test_queries_match_sql import SQL_BY_QUERY

# A two-tree forest. The first tree splits on the same feature twice along one path.
FOREST = [
    (0, "forest", 0, 0.5, "days_since_last_tx", 30.0, 1, 4, 100.0, 1.0),
    (1, "forest", 0, 0.5, "tx_count", 5.0, 2, 3, 60.0, 1.0),
    (4, "forest", 0, 0.5, "days_since_last_tx", 90.0, 5, 6, 40.0, 1.0),
    (10, "forest", 1, 0.5, "vol_last_90d", 0.0, 11, 14, 100.0, 1.0),
    (11, "forest", 1, 0.5, "max_gap_days", 600.0, 12, 13, 70.0, 1.0),
    *[
        (
            node_id,
            "forest",
            node_id // 10,
            0.5,
            None,
            None,
            None,
            None,
            cover,
            None,
            value,
        )
        for node_id, cover, value in [
            (2, 20.0, 0.4),
            (3, 40.0, 0.1),
            (5, 10.0, 0.5),
            (6, 30.0, 0.9),
            (12, 35.0, 0.3),
            (13, 35.0, 0.7),
            (14, 30.0, 0.1),
        ]
    ],
]
SPLIT_FEATURES = ["days_since_last_tx", "tx_count", "vol_last_90d", "max_gap_days"]


def _coalition_value(
    nodes: dict[int, dict], merchant: dict[str, float], coalition: set[str]
) -> float:
    def expected_value(node: dict) -> float:
        if node["feature"] is None:
            return node["leaf_value"]
        left = nodes[node["left_id"]]
        right = nodes[node["right_id"]]
        if node["feature"] in coalition:
            return expected_value(
                left if merchant[node["feature"]] <= node["threshold"] else right
            )
        return (
            left["cover"] * expected_value(left)
            + right["cover"] * expected_value(right)
        ) / node["cover"]

    child_ids = {
        node[side] for node in nodes.values() for side in ("left_id", "right_id")
    }
    return sum(
        node["tree_weight"] * expected_value(node)
        for key, node in nodes.items()
        if key not in child_ids
    )


def _brute_force_shapley_values(
    nodes: dict[int, dict], merchant: dict[str, float]
) -> list[float]:
    features = {node["feature"] for node in nodes.values()} - {None}
    coalitions = [
        frozenset(subset)
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    ]
    payoffs = {
        coalition: _coalition_value(nodes, merchant, coalition)
        for coalition in coalitions
    }
    values = dict.fromkeys(FEATURES, 0.0)
    for coalition, payoff in payoffs.items():
        for feature in features - coalition:
            num_permutations = factorial(len(coalition)) * factorial(
                len(features) - len(coalition) - 1
            )
            values[feature] += (
                (payoffs[coalition | {feature}] - payoff)
                * num_permutations
                / factorial(len(features))
            )
    return list(values.values())


@pytest.mark.parametrize("seed", range(3))
def test_shap_values_and_predictions_match_brute_force_on_random_trees(seed):
    rng = random.Random(seed)
    table = samples.make_arrow_table(
        "ensemble_nodes", samples.random_nodes(rng, trees=8, depth=7)
    )
    nodes = {node["node_id"]: node for node in table.to_pylist()}
    values = np.array(
        [
            rng.choices([-1.0, 0.0, 1.0, 3.0, 50.0, 500.0], k=len(FEATURES))
            for _ in range(4)
        ]
    )
    merchants = [dict(zip(FEATURES, row)) for row in values]

    expected_shap = [
        _brute_force_shapley_values(nodes, merchant) for merchant in merchants
    ]
    np.testing.assert_allclose(
        shapley.shap_values(build_trees(table), values), expected_shap, atol=1e-12
    )
    expected_outputs = [
        _coalition_value(nodes, merchant, set(FEATURES)) for merchant in merchants
    ]
    np.testing.assert_allclose(
        predict_raw_outputs(build_trees(table), values), expected_outputs, atol=1e-12
    )


def _deep_forest() -> list[tuple]:
    return [
        node
        for node in samples.random_nodes(random.Random(1), trees=5, depth=4)
        if node[1] == "forest"
    ]


def _forbid_driver_collection(session):
    patches = dict.fromkeys(
        ["collect", "toArrow", "toLocalIterator"], mock.Mock(side_effect=AssertionError)
    )
    return mock.patch.multiple(type(session.range(0)), **patches)


def test_shap_values_are_additive_and_batch_independent_on_path_with_all_features():
    depth, rows = 80, []
    for level in range(depth):
        split = (
            FEATURES[level % len(FEATURES)],
            level / depth - 3,
            1000 + level,
            level + 1,
        )
        rows.append((level, "boosted", 1, 1.0, *split, depth + 1.0 - level, 1.0))
        rows.append(
            (
                1000 + level,
                "boosted",
                1,
                1.0,
                None,
                None,
                None,
                None,
                1.0,
                None,
                level % 5 - 2.0,
            )
        )
    rows.append((depth, "boosted", 1, 1.0, None, None, None, None, 1.0, None, 7.0))
    trees = build_trees(samples.make_arrow_table("ensemble_nodes", rows))
    values = np.random.default_rng(0).normal(size=(700, len(FEATURES)))

    actual = shapley.shap_values(trees, values)

    np.testing.assert_allclose(
        actual.sum(axis=1) + 7 / (depth + 1),
        predict_raw_outputs(trees, values),
        atol=1e-11,
    )
    np.testing.assert_allclose(
        shapley.shap_values(trees, values[:1]), actual[:1], atol=1e-13
    )


def test_slicing_oversized_trees_preserves_results(spark, tmp_path):
    boosted = [
        (node_id + 100, "boosted", tree_id + 2, *rest)
        for node_id, _, tree_id, *rest in FOREST
        if tree_id == 0
    ]
    boosted = [
        (*row[:6], *[child and child + 100 for child in row[6:8]], *row[8:])
        for row in boosted
    ]
    data_dir = samples.write_tables(
        tmp_path, samples.edge_case_tables() | {"ensemble_nodes": FOREST + boosted}
    )
    session = spark.newSession()
    session.conf.set(SLICE_NODES.key, "6")

    assert [
        model._slices.count() for model in load_models(read_nodes(session, data_dir))
    ] == [2, 3]
    for query in (
        explanation.shapley_values,
        scoring.node_population,
        scoring.boosting_stage_curve,
    ):
        assert_same_rows(
            query(session, data_dir), run_sql(data_dir, SQL_BY_QUERY[query])
        )


def test_invalid_or_missing_models_raise_schema_error(spark):
    nodes = samples.create_dataframe(spark, "ensemble_nodes", FOREST)
    with pytest.raises(SchemaError, match="tests 'shoe_size', which is not a feature"):
        load_models(nodes.replace("tx_count", "shoe_size"))
    with pytest.raises(SchemaError, match="neither"):
        load_models(nodes.replace("forest", "jungle"))
    with pytest.raises(SchemaError, match="no model 'boosted'"):
        load_model(nodes, "boosted")


def test_incomplete_nodes_are_reported(spark, caplog):
    nodes = samples.create_dataframe(spark, "ensemble_nodes", FOREST)
    (model,) = load_models(
        nodes.withColumn("threshold", F.nullif("threshold", F.lit(5.0)))
    )
    assert model.check().collect() == [("forest", 2, len(FOREST), 1)]
    assert "has 1 incomplete nodes" in caplog.text


def test_build_trees_rejects_cycles():
    cyclic_nodes = [
        FOREST[0],
        (1, "forest", 0, 0.5, "tx_count", 5.0, 1, 3, 60.0, 1.0),
        *FOREST[2:],
    ]
    with pytest.raises(ValueError, match="cycle"):
        build_trees(samples.make_arrow_table("ensemble_nodes", cyclic_nodes))
