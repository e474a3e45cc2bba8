"""Distribution drift of each feature between two feature tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns, total
from holdfast.operators.features import FEATURES, unpivot_features
from holdfast.operators.ordering import with_running_aggregates
from holdfast.sources.scratch import materialize, create_small_dataframe

QUANTILES = 10

_PERIODS = ("past", "present")


def compute_feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each feature's population `stability_index` over the baseline deciles and Kolmogorov-Smirnov distance.

    Both are exact, with values rounded to nine decimals. Each decile includes its upper bound, and duplicate bounds
    merge into fewer `bins`. Bin counts in both periods are smoothed by adding 0.5 to avoid log(0) for empty bins.
    """
    cumulative = with_running_aggregates(
        _counts_by_value(baseline, current), ["feature"], ["value"], sums=_PERIODS
    )
    cdfs = [
        F.expr(f"try_divide(earlier_{period} + {period}, all_{period})")
        for period in _PERIODS
    ]
    bin_index = F.expr(
        f"least(({QUANTILES} * earlier_past) div greatest(all_past, 1), {QUANTILES - 1})"
    )
    binned = (
        cumulative.groupBy("feature", "all_past", "all_present", bin_index)
        .agg(
            *[F.sum(period).alias(period) for period in _PERIODS],
            F.max(F.abs(cdfs[0] - cdfs[1])).alias("distance"),
        )
        .withColumn(
            "bins", F.count("*").over(Window.partitionBy("feature")).cast("int")
        )
    )
    expected, actual = (
        F.expr(f"({period} + 0.5D) / (all_{period} + 0.5D * bins)")
        for period in _PERIODS
    )

    def when_both_nonempty(metric: Column) -> Column:
        return F.when(F.expr("max(all_past) > 0 AND max(all_present) > 0"), metric)

    metrics = alias_columns(
        earlier_merchants=F.max("all_past"),
        current_merchants=F.max("all_present"),
        bins=when_both_nonempty(F.max("bins")),
        stability_index=when_both_nonempty(
            F.sum((actual - expected) * F.log(actual / expected))
        ),
        max_distance=when_both_nonempty(F.max("distance")),
    )
    return binned.groupBy("feature").agg(*metrics)


def _counts_by_value(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Count merchants per feature value and period. A zero-count sentinel at infinity ensures the top bin exists."""
    sentinels = [{"feature": name, "feature_value": float("inf")} for name in FEATURES]
    values = create_small_dataframe(
        current.sparkSession, sentinels, "feature string, feature_value double"
    )
    for period, features in zip(_PERIODS, (baseline, current)):
        values = values.unionByName(
            unpivot_features(features).withColumn(period, F.lit(1)),
            allowMissingColumns=True,
        )
    by_value = values.groupBy("feature", F.round("feature_value", 9).alias("value"))
    return materialize(
        by_value.agg(*[total(period).alias(period) for period in _PERIODS])
    )
