"""Temperature mixing: flatten the token distribution over sources, then sample each budget in permuted blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import zero_if_null
from holdfast.llm.frames import wrap_input_row, deterministic_uniform, release
from holdfast.operators.ordering import preceding_rows_window, with_running_aggregates
from holdfast.sources.scratch import materialize

_BISECTION_STEPS = 50


def choose_exponent(
    sizes: np.ndarray,
    source_counts: np.ndarray,
    budget: float,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Choose a sampling exponent from 0 (uniform) to 1 (proportional), given the number of sources of each size.

    Returns the highest exponent at which the weights reach `target_entropy`, a fraction of the maximum entropy. If
    that would repeat a source more than `max_epochs` times within the `budget`, returns the lowest that does not.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (source_counts @ sizes**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = -source_counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy < target_entropy * np.log(source_counts.sum()) - 1e-12

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= max_epochs * (
            1 + 1e-12
        )

    if not is_within_max_epochs(1.0):
        raise ValueError(
            f"A budget of {budget:.0f} tokens needs more than {max_epochs} epochs"
        )
    return max(
        _bisect_threshold(is_below_target_entropy),
        _bisect_threshold(is_within_max_epochs),
    )


def compute_source_weights(
    totals: DataFrame, budget: int | None, target_entropy: float, max_epochs: float
) -> DataFrame:
    """Add `exponent`, `weight` and `epochs` to `totals`, which has one row per source with positive `source_tokens`.

    The bisection reads only the distinct sizes, of which there are at most sqrt(2n) for n tokens.
    """
    histogram = (
        totals.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    token_budget = float(sizes @ source_counts if budget is None else budget)
    exponent = (
        choose_exponent(sizes, source_counts, token_budget, target_entropy, max_epochs)
        if len(sizes)
        else 1.0
    )
    weight = F.pow("source_tokens", exponent) / float(
        source_counts @ sizes**exponent or 1
    )
    epochs = F.round(weight * token_budget / F.col("source_tokens"), 10)
    return totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "epochs": epochs}
    )


def plan_mixture(
    docs: DataFrame,
    token_count: Column,
    target_entropy: float = 0.999,
    max_epochs: float = 4.0,
    budget: int | None = None,
    block_documents: int = 1024,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Plan a mixture of `budget` tokens (the corpus size by default), with one row per sampled document and epoch.

    `token_count` gives each document's size. See `choose_exponent` for the weights. A source's documents are hashed
    into blocks of at most about `block_documents`, and each epoch reads the blocks in a new permutation. The last
    epoch stops at the source's budget, to within half a document. All work is per block, so a large source does not
    cause skew.

    Returns `key`, `source`, `n_tokens`, `epoch` (0-based), the source's `weight` and `epochs`, the `exponent`, and a
    `position` from 0 to 1. Sorting by position interleaves the sources evenly and keeps blocks together.

    A null source is treated as a separate source. Every document counts as at least one token, so null and empty
    texts are sampled too. Duplicate rows and rows with null keys each count as a document. Other columns are ignored,
    empty input gives an empty plan, and the result is independent of partitioning.
    """
    doc_sizes = materialize(
        docs.select(
            F.col(key).alias("id"),
            F.struct(F.col(source).alias("name")).alias("origin"),
            F.greatest(token_count.cast("bigint"), F.lit(1)).alias("n_tokens"),
        )
    )
    doc_blocks = doc_sizes.withColumn(
        "block",
        F.floor(
            deterministic_uniform("id", seed=seed)
            * (doc_sizes.count() // block_documents + 1)
        ),
    )
    block_totals = materialize(
        doc_blocks.groupBy("origin", "block").agg(
            F.sum("n_tokens").alias("block_tokens")
        )
    )
    source_totals = block_totals.groupBy("origin").agg(
        F.sum("block_tokens").alias("source_tokens")
    )
    permuted_blocks = block_totals.withColumn(
        "turn", deterministic_uniform("origin", "block", seed=seed)
    )
    weighted_blocks = with_running_aggregates(
        permuted_blocks, ["origin"], ["turn", "block"], sums=["block_tokens"]
    ).join(
        compute_source_weights(source_totals, budget, target_entropy, max_epochs),
        "origin",
    )

    offset_in_block = F.sum("n_tokens").over(
        preceding_rows_window(
            ["origin", "block"],
            [deterministic_uniform("id", seed=seed), "id", "n_tokens"],
        )
    )
    midpoint = (
        F.col("earlier_block_tokens") + zero_if_null("in_block") + F.col("n_tokens") / 2
    )
    full_epochs = F.floor("epochs")
    in_partial_epoch = midpoint < (F.col("epochs") - full_epochs) * F.col(
        "source_tokens"
    )
    epoch_progress = F.when(
        F.col("epoch") < full_epochs,
        deterministic_uniform("origin", "block", "epoch", seed=seed),
    ).otherwise(F.col("earlier_block_tokens") / F.col("source_tokens"))
    return (
        doc_blocks.join(weighted_blocks, ["origin", "block"])
        .withColumn("in_block", offset_in_block)
        .withColumn("draws", (full_epochs + in_partial_epoch.cast("int")).cast("int"))
        .where("draws > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("draws") - 1)))
        .select(
            F.col("id").alias(key),
            F.col("origin.name").alias(source),
            *["n_tokens", "epoch", "weight", "epochs", "exponent"],
            ((F.col("epoch") + epoch_progress) / F.col("epochs")).alias("position"),
        )
    )


def apply_mixture(docs: DataFrame, plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return each row of `docs` unchanged, once for every epoch in which `plan_mixture` sampled its key.

    Rows are replicated after the join, so each text is shuffled only once. Rows with the same key, including a null
    key, are repeated or dropped together.
    """
    sampled_keys = plan.groupBy(F.col(key).alias("drawn_id")).agg(
        F.max("epoch").alias("last_epoch")
    )
    sampled_docs = wrap_input_row(docs, id=F.col(key)).join(
        sampled_keys, F.col("id").eqNullSafe(F.col("drawn_id"))
    )
    return release(
        sampled_docs.withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Bisect for the point in [0, 1] where `predicate` becomes true, returning 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
