"""Approximate distinct counts and quantiles from mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns, zero_if_null
from holdfast.operators.features import unpivot_features

# HyperLogLog with 2^14 registers has a standard error of 0.8%, and stays compact at low cardinality.
PRECISION = 14

TRAILING_DAYS = [7, 30, 90, 180]
PERCENTILES = [5, 25, 50, 75, 95]

# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000


def estimate_distinct_timestamps(transactions: DataFrame) -> DataFrame:
    """Return each merchant's exact `dated_rows` count and approximate distinct timestamp count."""
    sketch = F.hll_sketch_agg(
        F.when(F.isnotnull("tran_dt"), F.xxhash64("tran_dt")), PRECISION
    )
    estimate = F.least(zero_if_null(F.hll_sketch_estimate(sketch)), F.count("tran_dt"))
    return transactions.groupBy("lctn_id").agg(
        *alias_columns(dated_rows=F.count("tran_dt"), active_days=estimate)
    )


def estimate_trailing_merchant_counts(transactions: DataFrame) -> DataFrame:
    """Return exact `transactions` and approximate distinct `merchants` counts per trading day and window length.

    Transactions are pre-aggregated to one sketch per day before the shuffle. Sketches cannot be subtracted, so
    dates are split into window-sized blocks: each window is then a prefix of its own block plus a suffix of
    the previous block, and both are cumulative unions.
    """
    daily_sketches = (
        transactions.where("tran_dt IS NOT NULL")
        .groupBy(F.col("tran_dt").cast("date").alias("tran_day"))
        .agg(
            *alias_columns(
                size=F.count("*"),
                sketch=F.hll_sketch_agg(F.xxhash64("lctn_id"), PRECISION),
            )
        )
    )
    blocks_df = (
        daily_sketches.withColumn("window_days", F.explode(F.lit(TRAILING_DAYS)))
        .withColumn("as_tail", F.explode(F.lit([False, True])))
        .withColumn(
            "block",
            F.expr("floor(unix_date(tran_day) / (window_days + 1)) + int(as_tail)"),
        )
        .withColumn("offset", F.expr("pmod(unix_date(tran_day), window_days + 1)"))
    )
    block_window = Window.partitionBy("window_days", "block")
    is_suffix = blocks_df.as_tail
    prefix_window = block_window.orderBy("offset")
    suffix_window = block_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    segments = [(~is_suffix, prefix_window), (is_suffix, suffix_window)]
    prefix_count, suffix_count = (
        F.sum(F.when(condition, blocks_df.size)).over(window)
        for condition, window in segments
    )
    prefix_sketch, suffix_sketch = (
        F.hll_union_agg(F.when(condition, blocks_df.sketch)).over(window)
        for condition, window in segments
    )
    merged_sketch = F.when(
        suffix_count > 0, F.hll_union(prefix_sketch, suffix_sketch)
    ).otherwise(prefix_sketch)
    totals = {
        "transactions": prefix_count + zero_if_null(suffix_count),
        "merchants": F.hll_sketch_estimate(merged_sketch),
    }
    return (
        blocks_df.withColumns(totals)
        .where(~is_suffix)
        .select("tran_day", "window_days", *totals)
    )


def estimate_feature_percentiles(features: DataFrame) -> DataFrame:
    """Compute the approximate PERCENTILES of each feature by label."""
    percentile_values = F.percentile_approx(
        "feature_value", [percent / 100 for percent in PERCENTILES], RANK_ACCURACY
    )
    return (
        unpivot_features(features, "label")
        .groupBy("label", "feature")
        .agg(
            *alias_columns(
                merchants=F.count("*"),
                found=F.map_from_arrays(F.lit(PERCENTILES), percentile_values),
            )
        )
        .select("*", F.explode("found").alias("percentile", "feature_value"))
        .select("label", "feature", "percentile", "merchants", "feature_value")
    )
