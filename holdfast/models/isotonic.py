"""Calibrate scores to observed rates with exact isotonic regression, per group.

The pool adjacent violators algorithm (PAVA) gives the same fit for any merge order, so each task pools its own score
range before a final merge of the pools. Pools have distinct rates, so n rows produce at most about n ** (2 / 3) pools.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns
from holdfast.models.ensemble import PROBABILITY_DECIMALS
from holdfast.operators.ordering import range_partition, with_running_aggregates

_POOL_COLUMNS = ("low", "high", "positives", "size")


def fit_calibration(scored: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Fit a non-decreasing least-squares regression of `label` on `score`, as steps of `rate` from `low` to `high`."""

    def pool_adjacent_violators(steps: pa.Table) -> pa.Table:
        pools, steps = [], steps.sort_by("low")
        for low, high, positives, size in zip(
            *(steps[name].to_numpy().tolist() for name in _POOL_COLUMNS)
        ):
            while pools and pools[-1][2] * size >= positives * pools[-1][3]:
                low, _, previous_positives, previous_size = pools.pop()
                positives = positives + previous_positives
                size = size + previous_size
            pools.append((low, high, positives, size))
        key_columns = {
            name: pa.repeat(steps[name][0], len(pools)) for name in group_keys
        }
        return pa.table(key_columns | dict(zip(_POOL_COLUMNS, zip(*pools))))

    aggregates = alias_columns(
        low=F.min("score"),
        high=F.max("score"),
        positives=F.sum("label"),
        size=F.count("*"),
    )
    steps = scored.groupBy(*group_keys, "score").agg(*aggregates).drop("score")
    schema = steps.schema.toNullable()
    range_pools = (
        range_partition(steps, [*group_keys, "low"])
        .groupBy(*group_keys, "range_no")
        .applyInArrow(pool_adjacent_violators, schema)
    )
    return (
        range_pools.groupBy(*group_keys)
        .applyInArrow(pool_adjacent_violators, schema)
        .withColumn("rate", F.expr("positives / size"))
    )


def apply_calibration(
    scored: DataFrame, calibration: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add `calibrated_probability`: linear between steps, clipped outside them, and null for groups with no steps.

    Scores and steps are range-partitioned and sorted together to match each score to the last preceding step
    (an as-of join). `lctn_id` breaks ties between equal scores.
    """
    step_window = Window.partitionBy(*group_keys).orderBy("low")
    next_step_columns = alias_columns(
        next_low=F.lead("low").over(step_window),
        next_rate=F.lead("rate").over(step_window),
    )
    step_start = F.when(F.row_number().over(step_window) > 1, F.col("low")).otherwise(
        float("-inf")
    )
    steps = calibration.select(
        *group_keys,
        *alias_columns(
            score=step_start, step=F.struct("high", "rate", *next_step_columns)
        ),
    )
    combined = scored.unionByName(steps, allowMissingColumns=True).withColumn(
        "is_score", F.isnull("step")
    )
    matched = with_running_aggregates(
        combined, group_keys, ["score", "is_score", "lctn_id"], maxima=["step"]
    ).where("is_score")

    step = F.col("earlier_step")
    fraction = F.greatest(matched.score - step.high, F.lit(0.0)) / (
        step.next_low - step.high
    )
    interpolated = step.rate + F.coalesce(
        fraction * (step.next_rate - step.rate), F.lit(0.0)
    )
    return matched.select(
        *scored.columns,
        F.round(interpolated, PROBABILITY_DECIMALS).alias("calibrated_probability"),
    )
