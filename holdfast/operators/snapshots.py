"""Point-in-time feature snapshots for every month end, built without recomputing each month separately."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns
from holdfast.functions.times import (
    max_timestamp_string,
    month_start,
    timestamp_literal,
    full_days_between,
)
from holdfast.operators import spans
from holdfast.operators.features import FEATURES, with_features
from holdfast.operators.ledger import MerchantTransactions
from holdfast.operators.skew import SkewSplit
from holdfast.operators.windows import AGE_BUCKETS, sum_by_age_bucket, window_aggregates

# A row can fall within a trailing window in its own month's snapshot and in up to this many later ones.
_LOOKBACK_MONTHS = AGE_BUCKETS[-1] // 28 + 1

_SNAPSHOT_KEYS = ["lctn_id", "month_end"]
_LIFETIME_COLUMNS = {name: f"lifetime_{name}" for name in spans.MEASURES}

# Timestamps are represented as intervals since this epoch, which Spark subtracts without calendar arithmetic.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


class _MonthEnds:
    """The latest eligible timestamp of each trading month, as literal arrays with one element per month."""

    def __init__(self, transactions: MerchantTransactions):
        month = F.unix_date(month_start(F.col("tran_dt")))
        latest_times = sorted(_latest_eligible_times(transactions, month).items())
        self.count = len(latest_times)
        self.position = F.array_position(
            F.lit([start_day for start_day, _ in latest_times]).cast("array<int>"),
            month,
        )
        end_offsets = [
            timestamp_literal(end_time) - F.expr(_EPOCH) for _, end_time in latest_times
        ]
        self._ends = F.array(*end_offsets).cast("array<interval day to second>")

    def each(self, start_position: Column, num_months: Column | int) -> Column:
        """Explode to one row per month end for `num_months` trading months, beginning at `start_position`."""
        return F.explode(F.slice(self._ends, start_position, num_months))


def _latest_eligible_times(
    transactions: MerchantTransactions, month: Column
) -> dict[int, str]:
    """Return the latest eligible timestamp for each month.

    It nearly always falls on the month's last day with data, so the other days are joined only as a fallback.
    """
    day = F.unix_date(F.col("tran_dt").cast("date"))
    last_days = dict(
        transactions.transactions.where("tran_dt IS NOT NULL")
        .groupBy(month)
        .agg(F.max(day))
        .collect()
    )

    def collect_latest_times(condition: Column) -> dict[int, str]:
        return dict(
            transactions.eligible()
            .where(condition)
            .groupBy(month)
            .agg(max_timestamp_string("tran_dt"))
            .collect()
        )

    latest_times = collect_latest_times(day.isin(list(last_days.values())))
    missing_months = list(last_days.keys() - latest_times.keys())
    return (
        latest_times | collect_latest_times(month.isin(missing_months))
        if missing_months
        else latest_times
    )


def build_monthly_snapshots(
    transactions: MerchantTransactions, months: Collection[date] | None = None
) -> DataFrame:
    """Return `snapshot_month`, `lctn_id` and the features for `months` (start dates), or all trading months."""
    ends = _MonthEnds(transactions)
    dated_histories = transactions.histories().where(F.isnotnull("tran_dt"))
    reference_time = F.expr(_EPOCH) + F.col("month_end")
    month_filter = (
        F.lit(True)
        if months is None
        else month_start(reference_time).isin(list(months))
    )
    bucket_totals = dated_histories.shrink(
        partial(_sum_snapshot_age_buckets, ends=ends)
    ).where(month_filter)
    # Both sides are already partitioned by merchant. A union preserves that, whereas a join would shuffle them again.
    lifetime_df = (
        _lifetimes(dated_histories, ends)
        .where(month_filter)
        .withColumnsRenamed(_LIFETIME_COLUMNS)
    )
    lifetime_aggs = {
        name: F.max(prefixed_name) for name, prefixed_name in _LIFETIME_COLUMNS.items()
    }
    profiles = (
        lifetime_df.select(*_SNAPSHOT_KEYS, *_LIFETIME_COLUMNS.values())
        .unionByName(bucket_totals, allowMissingColumns=True)
        .groupBy(_SNAPSHOT_KEYS)
        .agg(*alias_columns(**lifetime_aggs, **window_aggregates()))
        .withColumn("reference_date", reference_time)
    )
    return with_features(profiles).select(
        month_start(reference_time).alias("snapshot_month"), "lctn_id", *FEATURES
    )


def _lifetimes(histories: SkewSplit, ends: _MonthEnds) -> DataFrame:
    """Compute each merchant's cumulative monthly spans, forward-filling months without transactions."""
    cumulative_df = spans.accumulate_spans(
        spans.summarize_spans(histories, position=ends.position)
    )
    ordered_window = Window.partitionBy(*spans.MERCHANT_KEYS).orderBy("first_tx")
    months_to_fill = (
        F.lead("position", default=ends.count + 1).over(ordered_window)
        - cumulative_df.position
    )
    ranges_df = cumulative_df.withColumn("stands_for", months_to_fill)
    return ranges_df.withColumn(
        "month_end", ends.each(ranges_df.position, ranges_df.stands_for)
    )


def _sum_snapshot_age_buckets(transactions: DataFrame, ends: _MonthEnds) -> DataFrame:
    """Explode each transaction to the snapshots whose windows can include it, then aggregate by age bucket."""
    exploded_df = (
        transactions.withColumn("time", transactions.tran_dt - F.expr(_EPOCH))
        .withColumn("month_end", ends.each(ends.position, 1 + _LOOKBACK_MONTHS))
        .withColumn("age", full_days_between(F.col("time"), F.col("month_end")))
    )
    bucket = F.coalesce(
        *[F.when(exploded_df.age <= max_age, max_age) for max_age in AGE_BUCKETS]
    )
    return sum_by_age_bucket(
        exploded_df.where(exploded_df.age <= AGE_BUCKETS[-1]),
        _SNAPSHOT_KEYS,
        band=bucket,
    )
