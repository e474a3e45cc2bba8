"""Per-merchant changes in risk and feature contributions between two scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns
from holdfast.functions.tiers import HIGH_RISK_TIER, risk_tier
from holdfast.operators.explanations import strongest_first
from holdfast.operators.status import IS_ACTIVE

CHANGE_COLUMNS = (
    "previous_probability",
    "change_feature",
    "change_contribution",
    "newly_high",
)


def with_risk_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add the `previous_probability`, the feature whose contribution has changed most, and the amount of that change.

    A merchant is `newly_high` if it is in the high tier now and was not an active merchant in that tier before.
    """
    is_high_risk = risk_tier(F.col("churn_probability")).eqNullSafe(HIGH_RISK_TIER)
    previous_cols = alias_columns(
        previous_probability=F.col("churn_probability"),
        previous_contributions=F.col("contributions"),
        was_high=is_high_risk & F.expr(IS_ACTIVE),
    )
    deltas = F.zip_with(
        "contributions", "previous_contributions", lambda curr, prev: curr - prev
    )
    joined = current.join(previous.select("lctn_id", *previous_cols), "lctn_id", "left")
    largest_delta = F.when(F.col("largest.weakness") < 0, F.col("largest"))
    change_cols = alias_columns(
        change_feature=largest_delta.feature,
        change_contribution=largest_delta.contribution,
    )
    newly_high = (is_high_risk & ~F.col("was_high").eqNullSafe(True)).alias(
        "newly_high"
    )
    ranked = joined.withColumn("largest", strongest_first(deltas)[0])
    return ranked.select(
        *current.columns, "previous_probability", *change_cols, newly_high
    )
