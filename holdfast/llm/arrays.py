"""Small NumPy routines that several operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of the given sizes, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes `start` to `start + size - 1` of every range, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The indexes at which a value differs from the one before it, including the first."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dense codes that are equal exactly where both inputs are. The inputs must fit in 32 unsigned bits."""
    pairs = first.astype(np.uint64) << 32 | second.astype(np.uint64)
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def to_list_array(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Consecutive runs of `values` as one Arrow list each."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Arrays of one length as the named fields of an Arrow struct."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    """Probabilities in proportion to the exponentials of the scores."""
    weights = np.exp(scores - scores.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)


def minimize_adam(
    gradient: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise a loss by Adam (Kingma and Ba, 2015), with a learning rate that falls to zero."""
    weights, mean, square = start, 0.0, 0.0
    for step in range(1, steps + 1):
        slope = gradient(weights)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.9 * square + 0.1 * slope**2
        warmed = 1 - 0.9**step
        weights = weights - rate * (1 - (step - 1) / steps) * (mean / warmed) / (
            np.sqrt(square / warmed) + 1e-8
        )
    return weights
