"""Trailing time windows, measured back from a reference time in whole 24-hour periods.

The windows overlap, so rows are pre-aggregated into disjoint age buckets (the `band` column) between adjacent
window boundaries. Each row is then summed once, and every window is a sum of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import explode_rows, alias_columns, total
from holdfast.functions.times import subtract_days, full_days_between


class TrailingWindow(NamedTuple):
    """An inclusive age range in days, from `newest` to `oldest`, and its output column names."""

    newest: int
    oldest: int
    count: str
    volume: str
    flag: str

    def holds(self, age: Column) -> Column:
        return (
            age.between(self.newest, self.oldest) if self.newest else age <= self.oldest
        )


WINDOWS = (
    TrailingWindow(0, 7, "tx_count_7d", "vol_last_7d", "in_last_7d"),
    TrailingWindow(0, 30, "tx_count_30d", "vol_last_30d", "in_last_30d"),
    TrailingWindow(0, 90, "tx_count_90d", "vol_last_90d", "in_last_90d"),
    TrailingWindow(0, 180, "tx_count_180d", "vol_last_180d", "in_last_180d"),
    TrailingWindow(31, 60, "tx_count_prev_30d", "vol_prev_30d", "in_prev_30d"),
)

WINDOW_COLUMNS = [window.count for window in WINDOWS] + [
    window.volume for window in WINDOWS
]

# Each bucket is identified by its maximum age in days.
AGE_BUCKETS = sorted(
    {
        age
        for window in WINDOWS
        for age in (window.newest - 1, window.oldest)
        if age >= 0
    }
)


def age_bucket_boundary(
    reference_time: Column, max_age: int = AGE_BUCKETS[-1]
) -> Column:
    """Return the exclusive lower timestamp bound of an age bucket, by default the oldest one."""
    return subtract_days(reference_time, max_age + 1)


def age_bucket(reference_time: Column) -> Column:
    """Return the age bucket of `tran_dt`, or null if it is null or too old for every window."""
    event_time = F.col("tran_dt")
    return F.coalesce(
        *[
            F.when(event_time > age_bucket_boundary(reference_time, max_age), max_age)
            for max_age in AGE_BUCKETS
        ]
    )


def sum_by_age_bucket(
    transactions: DataFrame, keys: Sequence[str] = ("lctn_id",), **buckets: Column
) -> DataFrame:
    """Aggregate `tx_count` and the exact `amount` per key and age bucket."""
    aggs = alias_columns(tx_count=F.count("tran_am"), amount=F.sum("tran_am"))
    return transactions.groupBy(*keys, *alias_columns(**buckets)).agg(*aggs)


def window_contributions() -> dict[str, Column]:
    """Return the contribution of a (`band`, `tx_count`, `amount`) row to each of the WINDOW_COLUMNS."""
    bucket = F.col("band")
    count = F.col("tx_count")
    amount = F.col("amount")
    in_window = {window: window.holds(bucket) for window in WINDOWS}
    counts = {window.count: F.when(in_window[window], count) for window in WINDOWS}
    return counts | {
        window.volume: F.when(in_window[window], amount) for window in WINDOWS
    }


def window_aggregates() -> dict[str, Column]:
    """Return aggregates that roll age buckets up to each window's count and exact volume, or 0 if it is empty."""
    return {
        name: total(contribution)
        for name, contribution in window_contributions().items()
    }


def sum_windows(transactions: DataFrame, reference_time: Column) -> DataFrame:
    """Compute each merchant's window totals using map-side partial aggregation and no sort."""
    return (
        sum_by_age_bucket(transactions, band=age_bucket(reference_time))
        .groupBy("lctn_id")
        .agg(*alias_columns(**window_aggregates()))
    )


def compute_age_bucket_deltas(
    transactions: DataFrame, old_reference: Column, new_reference: Column
) -> DataFrame:
    """Compute count and amount deltas per age bucket when the reference time moves forward or backward."""
    event_time = F.col("tran_dt")
    earlier = F.least(old_reference, new_reference)
    later = F.greatest(old_reference, new_reference)
    crosses_boundary = [
        (event_time > age_bucket_boundary(earlier, max_age))
        & (event_time <= age_bucket_boundary(later, max_age))
        for max_age in AGE_BUCKETS
    ]
    transitions = sum_by_age_bucket(
        transactions.where(reduce(or_, crosses_boundary)),
        old_band=age_bucket(old_reference),
        new_band=age_bucket(new_reference),
    )
    retraction = {
        "band": transitions.old_band,
        "tx_count": -transitions.tx_count,
        "amount": -transitions.amount,
    }
    addition = {
        "band": transitions.new_band,
        "tx_count": transitions.tx_count,
        "amount": transitions.amount,
    }
    return transitions.select("lctn_id", explode_rows(retraction, addition))


def apply_window_deltas(
    totals: DataFrame | None, deltas: Sequence[DataFrame]
) -> DataFrame:
    """Add per-bucket `deltas` to each merchant's window `totals`, starting from zero if `totals` is None."""
    contributions = (
        reduce(DataFrame.unionByName, deltas)
        .withColumns(window_contributions())
        .select("lctn_id", *WINDOW_COLUMNS)
    )
    if totals is not None:
        contributions = contributions.union(totals.select(contributions.columns))
    return contributions.groupBy("lctn_id").agg(
        *[total(name).alias(name) for name in WINDOW_COLUMNS]
    )


def with_window_flags(transactions: DataFrame, reference_time: Column) -> DataFrame:
    """Add each transaction's age and a membership flag per window. All flags are false for null timestamps."""
    with_age_df = transactions.withColumn(
        "days_before_ref", full_days_between(F.col("tran_dt"), reference_time)
    )
    flags = {
        window.flag: window.holds(with_age_df.days_before_ref).eqNullSafe(True)
        for window in WINDOWS
    }
    return with_age_df.withColumns(flags)
