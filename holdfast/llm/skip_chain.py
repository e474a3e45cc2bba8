"""A skip-chain conditional random field (Sutton and McCallum, 2004), decoded by loopy belief propagation.

Adjacent tokens are connected by transition potentials. Similar but distant tokens are connected by skip edges, which
reward equal labels and introduce cycles, so marginals are approximated by synchronous message passing on all edges.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import GOLDEN_RATIO_64, minimize_adam, softmax

# A message has converged when the relative change of every entry is within this tolerance.
_TOLERANCE = 1e-5
# Messages on a cycle can oscillate indefinitely, so updates beyond this count are increasingly damped.
_UNDAMPED_CHANGES, _DAMPING = 10, np.float32(0.95)


class Graph(NamedTuple):
    """Token features and the edges between tokens.

    `features` has a column per token and a row per feature template. `chain` and `skips` have a column per edge,
    holding its earlier and later token indices. Within each edge set, a token appears at most once at each endpoint.
    """

    features: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


@dataclass(frozen=True)
class SkipChainCRF:
    """Log-potentials: `emissions[label, feature]`, `transitions[earlier, later]`, and `agreement` on skip edges."""

    emissions: np.ndarray
    transitions: np.ndarray
    agreement: float

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        n_labels: int,
        n_features: int,
        penalty: float = 0.05,
        steps: int = 60,
    ) -> SkipChainCRF:
        """Maximise the log-likelihood of `labels` with an L2 `penalty`, using belief propagation for expectations."""
        one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
        observed_counts = [
            one_hot[:, earlier] @ one_hot[:, later].T
            for earlier, later in (graph.chain, graph.skips)
        ]
        distinct, inverse = _distinct_columns(graph.features)

        def build_crf(weights: np.ndarray) -> SkipChainCRF:
            emissions, transitions = np.split(
                weights[:-1].astype(np.float32), [n_labels * n_features]
            )
            return cls(
                emissions.reshape(n_labels, -1),
                transitions.reshape(n_labels, -1),
                float(weights[-1]),
            )

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            crf = build_crf(weights)
            beliefs = _BeliefPropagation(
                crf, graph, crf._local(distinct).take(inverse, axis=1)
            )
            residuals = [
                np.bincount(inverse, row) for row in beliefs.of_tokens() - one_hot
            ]
            emission_grads = [
                np.bincount(distinct.ravel(), np.tile(row, len(distinct)), n_features)
                for row in residuals
            ]
            chain_grad, skip_grad = (
                expected - observed
                for expected, observed in zip(beliefs.of_edges(), observed_counts)
            )
            return (
                np.concatenate(
                    [*emission_grads, chain_grad.ravel(), [np.trace(skip_grad)]]
                )
                + penalty * weights
            )

        return build_crf(
            minimize_adam(
                compute_gradient,
                np.zeros(n_labels * (n_features + n_labels) + 1),
                steps,
                rate=0.6,
            )
        )

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return marginal probabilities with one row per label and one column per token."""
        distinct, inverse = _distinct_columns(graph.features)
        return _BeliefPropagation(
            self, graph, self._local(distinct).take(inverse, axis=1)
        ).of_tokens()

    def _local(self, features: np.ndarray) -> np.ndarray:
        return softmax(
            sum(self.emissions.take(row, axis=1) for row in features), axis=0
        ) + np.float32(1e-12)


class _BeliefPropagation:
    """The converged state of sum-product message passing.

    Only tokens that received an updated message send again. Evidence can therefore propagate any distance, and each
    document's result is independent of the other documents in the graph.
    """

    def __init__(self, crf: SkipChainCRF, graph: Graph, unary_potentials: np.ndarray):
        n_labels = len(crf.transitions)
        self._kinds = [
            _Edges(graph.chain, crf.transitions, unary_potentials.shape[1]),
            _Edges(
                graph.skips, crf.agreement * np.eye(n_labels), unary_potentials.shape[1]
            ),
        ]
        self._beliefs = (
            unary_potentials
            * self._kinds[0].start(unary_potentials)
            * self._kinds[1].start(unary_potentials)
        )
        active_tokens = np.arange(unary_potentials.shape[1])
        while len(active_tokens):
            is_updated = np.zeros(unary_potentials.shape[1], bool)
            for edge_set, endpoint in product(self._kinds, (0, 1)):
                is_updated[edge_set.send(self._beliefs, active_tokens, endpoint)] = True
            active_tokens = np.flatnonzero(is_updated)
            chain_messages, skip_messages = (
                edge_set.received(active_tokens) for edge_set in self._kinds
            )
            self._beliefs[:, active_tokens] = (
                unary_potentials.take(active_tokens, axis=1)
                * chain_messages
                * skip_messages
            )

    def of_tokens(self) -> np.ndarray:
        return _normalise_columns(self._beliefs)

    def of_edges(self) -> list[np.ndarray]:
        return [edge_set.expected_pairs(self._beliefs) for edge_set in self._kinds]


class _Edges:
    """A set of edges that share one pairwise potential, with their messages in both directions."""

    def __init__(self, ends: np.ndarray, log_potential: np.ndarray, n_tokens: int):
        self._ends = ends
        self._potential = np.exp(log_potential - log_potential.max()).astype(np.float32)
        # Messages to the earlier and later endpoints. Tokens with no such edge use the extra all-ones sentinel.
        self._messages = np.ones((2, len(log_potential), ends.shape[1] + 1), np.float32)
        self._edge_of = np.full((2, n_tokens), ends.shape[1])
        np.put_along_axis(self._edge_of, ends, np.arange(ends.shape[1]), axis=1)
        self._changes = np.zeros(ends.shape, np.int16)

    def start(self, unary_potentials: np.ndarray) -> np.ndarray:
        """Initialise messages in both directions and return the product of each token's incoming messages."""
        earlier, later = (unary_potentials.take(ends, axis=1) for ends in self._ends)
        self._messages[0, :, :-1] = _normalise_columns(self._potential @ later)
        self._messages[1, :, :-1] = _normalise_columns(self._potential.T @ earlier)
        return self.received(slice(None))

    def send(self, beliefs: np.ndarray, tokens: np.ndarray, src_end: int) -> np.ndarray:
        """Send messages from the `tokens` at endpoint `src_end` and return the recipients whose message changed."""
        edges = self._edge_of[src_end][tokens]
        dst_end = 1 - src_end
        edges = edges[edges < self._ends.shape[1]]
        cavity_beliefs = beliefs.take(
            self._ends[src_end][edges], axis=1
        ) / self._messages[src_end].take(edges, axis=1)
        old_messages = self._messages[dst_end].take(edges, axis=1)
        new_messages = _normalise_columns(
            (self._potential if src_end else self._potential.T) @ cavity_beliefs
        )
        damped_idx = np.flatnonzero(self._changes[dst_end][edges] > _UNDAMPED_CHANGES)
        step = _DAMPING ** (
            self._changes[dst_end][edges[damped_idx]] - _UNDAMPED_CHANGES
        )
        new_messages[:, damped_idx] = (
            step * new_messages[:, damped_idx]
            + (1 - step) * old_messages[:, damped_idx]
        )
        changed_idx = np.flatnonzero(
            (np.abs(new_messages - old_messages) > _TOLERANCE * old_messages).any(0)
        )
        edges = edges[changed_idx]
        self._messages[dst_end][:, edges] = new_messages.take(changed_idx, axis=1)
        self._changes[dst_end][edges] += 1
        return self._ends[dst_end][edges]

    def received(self, tokens: np.ndarray | slice) -> np.ndarray:
        """Return the product of the incoming messages for each of `tokens`."""
        earlier, later = (
            messages.take(edges[tokens], axis=1)
            for messages, edges in zip(self._messages, self._edge_of)
        )
        return earlier * later

    def expected_pairs(self, beliefs: np.ndarray) -> np.ndarray:
        """Return the expected edge count for each label pair."""
        earlier, later = map(_normalise_columns, self._without_own_message(beliefs))
        return self._potential * (
            (earlier / (earlier * (self._potential @ later)).sum(0)) @ later.T
        )

    def _without_own_message(self, beliefs: np.ndarray) -> list[np.ndarray]:
        return [
            beliefs.take(ends, axis=1) / incoming[:, :-1]
            for ends, incoming in zip(self._ends, self._messages)
        ]


def _distinct_columns(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature columns and each token's index into them. In prose, most columns are duplicates."""
    hashes = np.zeros(features.shape[1], np.uint64)
    for row in features:
        hashes = (hashes + row.astype(np.uint64)) * GOLDEN_RATIO_64
    encoded = pa.array(hashes).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    distinct_idx = np.empty(len(encoded.dictionary), np.intp)
    distinct_idx[inverse] = np.arange(len(inverse))
    return features.take(distinct_idx, axis=1), inverse


def _normalise_columns(columns: np.ndarray) -> np.ndarray:
    return columns / columns.sum(0)
