"""Hyperparameters, search spaces and split criteria for the random forest and gradient boosting learners.

Both use the same tree builder, driven by three sums per node: target, weight, and size (checked against the
minimum leaf size). For a forest these are the weight of the churned rows, the weight of all rows, and the row
count. For boosting they are the negative gradient and the Hessian of the logistic loss (Chen and Guestrin, 2016),
with the Hessian also serving as the size.
"""

from __future__ import annotations

import itertools
import math
import random
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np

FOREST = "forest"
BOOSTED = "boosted"

SEED = 42
UNLIMITED = -1
N_SEARCH_SAMPLES = 20

# Candidate values for each hyperparameter in the random search.
FOREST_SEARCH_SPACE = {
    "trees": (200, 300, 500),
    "max_depth": (4, 6, 8, 10, UNLIMITED),
    "min_leaf_rows": (2, 5, 10),
    "min_split_rows": (5, 10, 20),
    "split_features": (5, 10, 15),
}
BOOSTING_SEARCH_SPACE = {
    "rounds": (200, 300, 500),
    "max_depth": (3, 4, 5, 6),
    "learning_rate": (0.01, 0.03, 0.05, 0.1),
    "row_share": (0.7, 0.8, 0.9),
    "feature_share": (0.6, 0.7, 0.8),
    "min_leaf_weight": (3.0, 5.0, 10.0),
    "l1_penalty": (0.0, 0.1, 0.5),
    "min_gain": (0.0, 0.1, 0.3),
}

L2_PENALTY = 1.0
MAX_BOOSTED_DEPTH = 10

# How often a row is drawn in a bootstrap sample follows a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_TYPICAL_BOOTSTRAP_COUNT = 4


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters for a class-balanced random forest. Splits reduce Gini impurity and leaves hold probabilities."""

    trees: int = 200
    max_depth: int = 6
    min_leaf_rows: int = 5
    min_split_rows: int = 2
    split_features: int = 5

    kind: ClassVar[str] = FOREST
    min_gain: ClassVar[float] = 0.0

    @property
    def family(self) -> tuple:
        """Grouping key for forests that make the same splits and differ only in their stopping criteria."""
        return self.min_leaf_rows, self.split_features

    def covering(self, other: ForestParams) -> ForestParams:
        """Return parameters for a forest in this family that contains both this forest and `other`."""
        depths = (self.max_depth, other.max_depth)
        return replace(
            self,
            trees=max(self.trees, other.trees),
            max_depth=UNLIMITED if UNLIMITED in depths else max(depths),
            min_split_rows=min(self.min_split_rows, other.min_split_rows),
        )

    @property
    def tree_weight(self) -> float:
        return 1 / self.trees

    @property
    def min_leaf_size(self) -> float:
        return self.min_leaf_rows

    def features_tried(self, feature_count: int) -> int:
        return min(self.split_features, feature_count)

    def class_weights(
        self, train_counts: np.ndarray, population_counts: np.ndarray
    ) -> np.ndarray:
        """Return weights that give both classes the same total weight over the training rows."""
        return train_counts.sum() / (2 * np.maximum(train_counts, 1))

    def times_drawn(self, uniform_draws: np.ndarray) -> np.ndarray:
        counts = sum(
            (uniform_draws > threshold).view(np.uint8)
            for threshold in _POISSON_CDF[:_TYPICAL_BOOTSTRAP_COUNT]
        )
        tail_indices = np.flatnonzero(counts == _TYPICAL_BOOTSTRAP_COUNT)
        counts.put(
            tail_indices, _POISSON_CDF.searchsorted(uniform_draws.take(tail_indices))
        )
        return counts

    def merit(self, node_sums: np.ndarray) -> np.ndarray:
        """Return the node score. Child scores minus the parent's give the gain: the decrease in weighted Gini impurity."""
        return 2 * node_sums[0] * self.leaf_value(node_sums)

    def leaf_value(self, node_sums: np.ndarray) -> np.ndarray:
        return node_sums[0] / np.maximum(node_sums[1], np.finfo(float).tiny)

    def may_split(self, node_sums: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        churned_weight, total_weight, row_count = node_sums
        has_enough_rows = row_count >= max(self.min_split_rows, 2 * self.min_leaf_rows)
        is_below_max_depth = self.max_depth == UNLIMITED or depth < self.max_depth
        return (
            (churned_weight > 0)
            & (churned_weight < total_weight)
            & has_enough_rows
            & is_below_max_depth
        )


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for second-order gradient boosting with logistic loss. Leaves hold log-odds."""

    rounds: int = 200
    max_depth: int = 3
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.7
    min_leaf_weight: float = 1.0
    l1_penalty: float = 0.0
    min_gain: float = 0.0

    kind: ClassVar[str] = BOOSTED

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= MAX_BOOSTED_DEPTH:
            raise ValueError(
                f"Boosted trees need a max_depth from 1 to {MAX_BOOSTED_DEPTH}"
            )

    @property
    def family(self) -> BoostingParams:
        """Each parameter set is its own family: trees depend on all earlier ones, so none can be shared."""
        return self

    def covering(self, other: BoostingParams) -> BoostingParams:
        return self

    @property
    def trees(self) -> int:
        return self.rounds

    @property
    def tree_weight(self) -> float:
        return self.learning_rate

    @property
    def min_leaf_size(self) -> float:
        return self.min_leaf_weight

    def features_tried(self, feature_count: int) -> int:
        return max(int(self.feature_share * feature_count), 1)

    def class_weights(
        self, train_counts: np.ndarray, population_counts: np.ndarray
    ) -> np.ndarray:
        """Weight churned rows by the retained-to-churned ratio across all merchants."""
        return np.array(
            [
                1.0,
                (
                    population_counts[0] / population_counts[1]
                    if population_counts.all()
                    else 1.0
                ),
            ]
        )

    def merit(self, node_sums: np.ndarray) -> np.ndarray:
        """Return the node score. Child scores minus the parent's give the gain: twice the decrease in regularized loss."""
        return np.square(self._pull(node_sums[0])) / (node_sums[1] + L2_PENALTY)

    def leaf_value(self, node_sums: np.ndarray) -> np.ndarray:
        return self._pull(node_sums[0]) / (node_sums[1] + L2_PENALTY)

    def _pull(self, negative_gradient: np.ndarray) -> np.ndarray:
        return (
            negative_gradient
            - negative_gradient.clip(-self.l1_penalty, self.l1_penalty)
            if self.l1_penalty
            else negative_gradient
        )


ModelParams = ForestParams | BoostingParams


def sample_params(
    params_class: type,
    search_space: dict[str, tuple],
    n_samples: int = N_SEARCH_SAMPLES,
    seed: int = SEED,
) -> list:
    """Sample `params_class` instances without replacement from all combinations in `search_space`."""
    grid = list(itertools.product(*search_space.values()))
    samples = random.Random(seed).sample(grid, min(n_samples, len(grid)))
    return [params_class(**dict(zip(search_space, values))) for values in samples]


def default_candidates() -> dict[str, list[ModelParams]]:
    """Return the default hyperparameter search candidates, keyed by learner."""
    return {
        FOREST: sample_params(ForestParams, FOREST_SEARCH_SPACE),
        BOOSTED: sample_params(BoostingParams, BOOSTING_SEARCH_SPACE),
    }
