"""Test the rule tree against a reference tree built by exhaustive split search."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from holdfast.models.rule_tree import fit_rule_tree
from holdfast.operators.features import FEATURES
from holdfast.plans.features_sql import FEATURE_MATRIX
from holdfast.plans.population import churn_rule_tree
from tests import samples
from tests.comparing import assert_same_rows, to_pandas, run_sql


def _build_brute_force_tree(
    pdf: pd.DataFrame, class_weights: np.ndarray, node_no: int = 1
) -> list[dict]:
    def weighted_gini(subset_labels: np.ndarray) -> float:
        weights = np.bincount(subset_labels, minlength=2) * class_weights
        return weights.sum() * (1 - ((weights / weights.sum()) ** 2).sum())

    labels, splits = pdf.label.to_numpy(), []
    for feature in sorted(FEATURES) if node_no < 16 else []:
        values = pdf[feature].to_numpy(float)
        for low, high in pairwise(np.unique(values)):
            left_mask = values <= low
            if high - low > 1e-7 and min(left_mask.sum(), (~left_mask).sum()) >= 10:
                gain = (
                    weighted_gini(labels)
                    - weighted_gini(labels[left_mask])
                    - weighted_gini(labels[~left_mask])
                )
                splits.append(
                    (gain / class_weights[labels].sum(), feature, (low + high) / 2)
                )
    node = dict(
        node_no=node_no,
        feature=None,
        threshold=None,
        merchants=len(labels),
        churned=labels.sum(),
    )
    best_gain = max([gain for gain, _, _ in splits], default=0)
    if best_gain <= 1e-12:
        return [node]
    _, node["feature"], node["threshold"] = next(
        split for split in splits if split[0] >= best_gain - 1e-12
    )
    left_mask = pdf[node["feature"]] <= node["threshold"]
    return [
        node,
        *_build_brute_force_tree(pdf[left_mask], class_weights, 2 * node_no),
        *_build_brute_force_tree(pdf[~left_mask], class_weights, 2 * node_no + 1),
    ]


def _assert_matches_brute_force_tree(actual, features_pdf: pd.DataFrame) -> None:
    actual = actual.toArrow()
    expected_nodes = _build_brute_force_tree(
        features_pdf, len(features_pdf) / (2 * np.bincount(features_pdf.label))
    )
    assert len(expected_nodes) > 1
    assert_same_rows(actual, pa.Table.from_pylist(expected_nodes, actual.schema))


def test_matches_brute_force_on_edge_case_merchants(spark, odd_dir):
    _assert_matches_brute_force_tree(
        churn_rule_tree(spark, odd_dir), run_sql(odd_dir, FEATURE_MATRIX).to_pandas()
    )


def test_matches_brute_force_with_tied_features_and_many_range_partitions(at_scale):
    features = samples.random_features(at_scale, 300)
    features = features.withColumn("active_days", -features.days_since_last_tx)
    _assert_matches_brute_force_tree(fit_rule_tree(features), to_pandas(features))


@pytest.mark.parametrize("condition", ["label = 0", "false"])
def test_root_is_leaf_for_single_class_or_empty_input(spark, condition):
    features = samples.random_features(spark, 50).where(condition)
    assert [tuple(node) for node in fit_rule_tree(features).collect()] == [
        (1, None, None, features.count(), 0)
    ]
