"""Merchant activity over time: lifetime totals, transaction gaps, daily series and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns, zero_if_null, total
from holdfast.functions.times import month_index, month_start, full_days_between
from holdfast.operators.ordering import preceding_rows_window, with_running_aggregates
from holdfast.operators.skew import SkewSplit
from holdfast.operators.spans import MERCHANT_KEYS
from holdfast.operators.status import churn_label
from holdfast.operators.windows import WINDOWS, TrailingWindow


def aggregate_lifetime_stats(transactions: DataFrame) -> DataFrame:
    """Compute the merchant profile aggregates that do not require sorting."""
    return transactions.groupBy("lctn_id").agg(
        F.sum("tran_am").alias("amount"),
        F.count("tran_am").alias("tx_count"),
        F.min("tran_dt").alias("first_tx"),
        F.max("tran_dt").alias("last_tx"),
    )


def compute_transaction_gaps(histories: SkewSplit) -> DataFrame:
    """Return `previous_dt` and `gap_days` for every timestamped transaction except each merchant's first.

    Each non-skewed merchant is sorted within a single task. Hot merchants are range-partitioned by time, with
    the source partition id breaking ties between equal timestamps.
    """
    timestamped = histories.where(F.isnotnull("tran_dt"))
    previous_dt = F.lag("tran_dt").over(
        Window.partitionBy("lctn_id").orderBy("tran_dt")
    )
    timestamp_pairs = timestamped.ordinary.select(
        "lctn_id", previous_dt.alias("previous_dt"), "tran_dt"
    )
    if timestamped.hot is not None:
        hot_timestamps = timestamped.hot.select(
            "lctn_id", "tran_dt", F.spark_partition_id().alias("origin")
        )
        hot_pairs = with_running_aggregates(
            hot_timestamps, ["lctn_id"], ["tran_dt", "origin"], maxima=["tran_dt"]
        )
        timestamp_pairs = timestamp_pairs.union(
            hot_pairs.select("lctn_id", "earlier_tran_dt", "tran_dt")
        )
    gap_days = full_days_between(F.col("previous_dt"), F.col("tran_dt"))
    return timestamp_pairs.where("previous_dt IS NOT NULL").withColumn(
        "gap_days", gap_days
    )


def day_stretches(transactions: DataFrame) -> DataFrame:
    """Return one activity interval per merchant and day, with its first and last timestamps and timestamped row count."""
    timestamp = F.col("tran_dt")
    aggregates = alias_columns(
        first_tx=F.min(timestamp),
        last_tx=F.max(timestamp),
        dated_rows=F.count(timestamp),
    )
    return (
        transactions.groupBy(*MERCHANT_KEYS, timestamp.cast("date").alias("day"))
        .agg(*aggregates)
        .drop("day")
    )


def merge_stretches(stretches: DataFrame, longest_pause: int) -> DataFrame:
    """Merge a merchant's activity intervals that overlap or are at most `longest_pause` full days apart.

    Late-arriving rows can only shorten gaps, so timestamps inside an interval do not need to be retained.
    """
    preceding_window = preceding_rows_window(["lctn_id"], ["first_tx"])
    gap_days = full_days_between(
        F.max("last_tx").over(preceding_window), F.col("first_tx")
    )
    aggregates = alias_columns(
        first_tx=F.min("first_tx"),
        last_tx=F.max("last_tx"),
        dated_rows=F.sum("dated_rows"),
    )
    return (
        stretches.withColumn("is_start", gap_days > longest_pause)
        .withColumn(
            "stretch_no",
            F.count_if("is_start").over(
                preceding_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*MERCHANT_KEYS, "stretch_no")
        .agg(*aggregates)
        .drop("stretch_no")
    )


def with_next_start(stretches: DataFrame) -> DataFrame:
    """Add `next_tx`, the start of the merchant's next activity interval."""
    merchant_window = Window.partitionBy("lctn_id").orderBy("first_tx")
    return stretches.withColumn("next_tx", F.lead("first_tx").over(merchant_window))


def sum_days(transactions: DataFrame, **more: Column) -> DataFrame:
    """Compute `tx_count`, exact `volume` and any extra aggregates in `more` per merchant and calendar date."""
    return (
        transactions.where("tran_dt IS NOT NULL")
        .groupBy("lctn_id", F.col("tran_dt").cast("date").alias("tran_day"))
        .agg(
            *alias_columns(tx_count=F.count("tran_am"), volume=total("tran_am"), **more)
        )
    )


def compute_daily_rolling_totals(daily_totals: DataFrame) -> DataFrame:
    """Compute each trailing window's totals as of every active day, from the output of `sum_days`.

    Each total is the difference of two running totals, so the cost is independent of the window length.
    """
    merchant_window = Window.partitionBy("lctn_id").orderBy("day_no")

    def running_total(column: str, lag_days: int) -> Column:
        return zero_if_null(
            F.sum(column).over(
                merchant_window.rangeBetween(Window.unboundedPreceding, -lag_days)
            )
        )

    def window_total(column: str, window: TrailingWindow) -> Column:
        return running_total(column, window.newest) - running_total(
            column, window.oldest + 1
        )

    return daily_totals.withColumn("day_no", F.unix_date("tran_day")).select(
        "lctn_id",
        "tran_day",
        *[window_total("tx_count", window).alias(window.count) for window in WINDOWS],
        *[window_total("volume", window).alias(window.volume) for window in WINDOWS],
    )


def trading_months(eligible: DataFrame) -> DataFrame:
    """Return one row per merchant and active `month`, with the merchant's churn `label`."""
    columns = alias_columns(label=churn_label(), month=month_start(F.col("tran_dt")))
    return eligible.where("tran_dt IS NOT NULL").select("lctn_id", *columns).distinct()


def compute_cohort_retention(active_months: DataFrame) -> DataFrame:
    """Compute monthly retention from the output of `trading_months`, with cohorts defined by first active month."""
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    months_since = month_index(F.col("month")) - month_index(F.col("cohort_month"))
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("lctn_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(*alias_columns(trading=F.count("*"), churned=F.sum("label")))
        .withColumn("cohort_size", F.first("trading").over(cohort_window))
        .withColumn("cohort_churned", F.first("churned").over(cohort_window))
        .withColumn("retention", F.expr("trading / cohort_size"))
        .drop("churned")
    )
