"""Compute exact SHAP values of tree models for a batch of merchants.

Uses the path-dependent TreeSHAP game of Lundberg, Erion and Lee (2018): a known feature follows the merchant's
branch, and an unknown one follows both branches in proportion to their cover. The game decomposes into a sum over
leaves. If z[j] is the fraction of cover remaining after the splits on feature j along a leaf's path, and o[j] is 1
when the merchant satisfies all of those split conditions, then feature i contributes

    value * (o[i] - z[i]) * integral over t in [0, 1] of the product over j != i of (z[j] (1 - t) + o[j] t).

The integrand is a polynomial, so Gauss-Legendre quadrature is exact with only a few points.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

from holdfast.models.trees import Trees, sum_rows_in_order
from holdfast.operators.features import FEATURES

PAIRS = list(combinations_with_replacement(sorted(FEATURES), 2))

_PAIR_INDEX = np.array(
    [
        [PAIRS.index(tuple(sorted([first, second]))) for second in FEATURES]
        for first in FEATURES
    ]
)

_LEAF_BATCH_SIZE = 16_384
_CONDITION_BATCH_SIZE = 256
_MERCHANT_BATCH_SIZE = 512
_LOOKUP_TABLE_THRESHOLD = 256

# Quadrature points and weights on [-1, 1], keyed by the number of features on a path.
_QUADRATURE = {
    n: np.polynomial.legendre.leggauss((n + 1) // 2)
    for n in range(1, len(FEATURES) + 1)
}


class _LeafPaths(NamedTuple):
    """Leaf paths with the same number of distinct features. Each condition is lower < feature value <= upper."""

    value: np.ndarray
    feature: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    share: np.ndarray


def shap_values(trees: Trees, values: np.ndarray) -> np.ndarray:
    """Return the SHAP value of every feature for every merchant, with the same shape as `values`."""
    values = np.ascontiguousarray(values.T)
    totals = np.zeros(values.shape)
    for paths in _leaf_paths(trees):
        _accumulate_contributions(
            totals, paths.feature, _leaf_contributions, paths, values
        )
    return totals.T


def shap_interaction_values(trees: Trees, values: np.ndarray) -> np.ndarray:
    """Return the SHAP interaction value of each feature pair in `PAIRS` for every merchant.

    A feature's interaction with itself (its main effect) is its SHAP value minus its interactions with all others.
    """
    totals = np.zeros((len(PAIRS), len(values)))
    columns = np.ascontiguousarray(values.T)
    for paths in _leaf_paths(trees):
        first, second = np.triu_indices(paths.feature.shape[1], 1)
        if len(first):
            _accumulate_contributions(
                totals,
                _PAIR_INDEX[paths.feature[:, first], paths.feature[:, second]],
                _leaf_interactions,
                paths,
                columns,
            )
    totals[_PAIR_INDEX.diagonal()] = shap_values(trees, values).T - [
        sum_rows_in_order(totals[pairs]) for pairs in _PAIR_INDEX
    ]
    return totals.T


def _accumulate_contributions(
    totals: np.ndarray,
    output_rows: np.ndarray,
    contribution_fn: Callable,
    paths: _LeafPaths,
    values: np.ndarray,
) -> None:
    """Add `contribution_fn` results to `totals` in place. `output_rows` maps each leaf's features or pairs to rows."""
    condition_count = paths.feature.shape[1]
    lookup_table = None
    if 2**condition_count <= max(values.shape[1], _LOOKUP_TABLE_THRESHOLD):
        # A short path has fewer pass/fail patterns than there are merchants, so precompute each pattern once.
        bits = (
            1
            << np.arange(
                condition_count, dtype=np.min_scalar_type(2**condition_count - 1)
            )
        )[:, None]
        lookup_table = contribution_fn(
            paths, (np.arange(2**condition_count) & bits > 0)[None]
        )
        lookup_offsets = (
            np.arange(output_rows.size).reshape(*output_rows.shape, 1)
            << condition_count
        )
    indices_by_row = {
        row: np.flatnonzero(output_rows == row) for row in np.unique(output_rows)
    }
    for start in range(0, values.shape[1], _MERCHANT_BATCH_SIZE):
        batch = slice(start, start + _MERCHANT_BATCH_SIZE)
        feature_values = values[paths.feature, batch]
        passed = (feature_values > paths.lower[..., None]) & (
            feature_values <= paths.upper[..., None]
        )
        if lookup_table is None:
            contributions = contribution_fn(paths, passed)
        else:
            bitmask = (passed.view(np.uint8) * bits).sum(
                axis=1, keepdims=True, dtype=bits.dtype
            )
            contributions = lookup_table.take(lookup_offsets + bitmask.astype(np.intp))
        contributions = contributions.reshape(output_rows.size, -1)
        for row, indices in indices_by_row.items():
            totals[row, batch] += sum_rows_in_order(contributions[indices])


def _integrand(
    paths: _LeafPaths, passed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weighted product over a path's features, per quadrature point and column of `passed`.

    Also return the multipliers that replace one feature's factor with o - z when its condition passes or fails.
    """
    points, weights = _QUADRATURE[paths.share.shape[1]]
    points = (points + 1) / 2
    weights = weights[:, None] / 2 * paths.value[:, None, None]
    cover_fraction = paths.share[..., None]
    fail_factor = cover_fraction * (1 - points)
    pass_factor = fail_factor + points
    log_ratio = np.log(pass_factor / fail_factor).transpose(0, 2, 1)
    product = np.exp(
        np.log(fail_factor).sum(axis=1)[..., None] + log_ratio @ passed.astype(float)
    )
    return (
        weights * product,
        (1 - cover_fraction) / pass_factor,
        1 / (points[None, None] - 1),
    )


def _leaf_contributions(paths: _LeafPaths, passed: np.ndarray) -> np.ndarray:
    """Evaluate the formula in the module docstring per leaf, path feature and column of `passed`."""
    product, pass_multiplier, fail_multiplier = _integrand(paths, passed)
    return np.where(passed, pass_multiplier @ product, fail_multiplier @ product)


def _leaf_interactions(paths: _LeafPaths, passed: np.ndarray) -> np.ndarray:
    """Like `_leaf_contributions`, but per feature pair: replace both factors and attribute half to each feature."""
    product, pass_multiplier, fail_multiplier = _integrand(paths, passed)
    multipliers = np.where(
        passed[:, :, None], pass_multiplier[..., None], fail_multiplier[..., None]
    )
    first, second = np.triu_indices(paths.feature.shape[1], 1)
    return (
        np.einsum(
            "lpqc,lpqc,lqc->lpc", multipliers[:, first], multipliers[:, second], product
        )
        / 2
    )


def _leaf_paths(trees: Trees) -> Iterator[_LeafPaths]:
    """Yield batches of leaf-to-root paths, merging repeated splits on a feature into one condition."""
    is_leaf = trees.left == np.arange(len(trees.left))
    all_leaves = np.flatnonzero(is_leaf & (trees.parent >= 0) & (trees.value != 0))
    for start in range(0, len(all_leaves), _LEAF_BATCH_SIZE):
        leaves = all_leaves[start : start + _LEAF_BATCH_SIZE]
        lower, upper, cover_fraction = (
            np.full((len(leaves), len(FEATURES)), x) for x in (-np.inf, np.inf, 1.0)
        )
        is_on_path = np.zeros(cover_fraction.shape, bool)
        path, node = np.arange(len(leaves)), leaves
        while node.size:
            parent = trees.parent[node]
            index = (path, trees.feature[parent])
            is_left_child = trees.left[parent] == node
            upper[index] = np.minimum(
                upper[index], np.where(is_left_child, trees.threshold[parent], np.inf)
            )
            lower[index] = np.maximum(
                lower[index], np.where(is_left_child, -np.inf, trees.threshold[parent])
            )
            cover_fraction[index] *= trees.cover[node] / trees.cover[parent]
            is_on_path[index] = True
            has_grandparent = trees.parent[parent] >= 0
            path = path[has_grandparent]
            node = parent[has_grandparent]

        lengths = is_on_path.sum(axis=1)
        for length in np.unique(lengths):
            path_indices = np.flatnonzero(lengths == length)
            for batch in np.array_split(
                path_indices,
                math.ceil(len(path_indices) * length / _CONDITION_BATCH_SIZE),
            ):
                feature = np.nonzero(is_on_path[batch])[1].reshape(-1, length)
                index = (batch[:, None], feature)
                yield _LeafPaths(
                    trees.value[leaves[batch]],
                    feature,
                    lower[index],
                    upper[index],
                    cover_fraction[index],
                )
