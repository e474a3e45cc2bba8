"""Risk tiers and the decision threshold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each tier's display name to its inclusive upper bound on churn probability.
RISK_TIERS = {"🟢 Low": 0.15, "🟡 Medium": 0.35, "🔴 High": 1.0}
HIGH_RISK_TIER = max(RISK_TIERS, key=RISK_TIERS.get)

DECISION_THRESHOLD = 0.5


def risk_tier(probability: Column, at_zero: str | None = None) -> Column:
    """Map a probability to its risk tier. Lower bounds are exclusive, so exactly 0 maps to `at_zero`."""
    tier = F.when(probability <= 0, F.lit(at_zero))
    for name, upper_bound in RISK_TIERS.items():
        tier = tier.when(probability <= upper_bound, name)
    return tier


def predicted_class(probability: Column) -> Column:
    """Return 1 if the churn probability exceeds the decision threshold, otherwise 0."""
    return (probability > DECISION_THRESHOLD).cast("int")
