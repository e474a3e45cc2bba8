"""Spans: mergeable partial aggregates over a contiguous time range of one merchant's history.

Merging consecutive spans gives exactly the same result as aggregating their rows directly. This property is used
to split hot merchants by day, update stored features incrementally and build monthly snapshots. Span columns:

    first_tx, last_tx        earliest and latest timestamp
    dated_rows, active_days  counts of non-null timestamps and of distinct timestamps
    gap_days, max_gap_days   sum and maximum of the whole days between consecutive rows
    tx_count, amount         count and exact sum of the non-null amounts
    squares                  sum of the amounts' squared deviations from their mean
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import explode_rows, alias_columns, zero_if_null, total
from holdfast.functions.times import full_days_between
from holdfast.operators.skew import SkewSplit

MERCHANT_KEYS = ("lctn_id", "churn_status")

# The aggregate function that merges each measure once the cross-span terms have been added.
_MEASURE_AGGREGATORS = {
    "first_tx": F.min,
    "last_tx": F.max,
    "dated_rows": F.sum,
    "active_days": F.sum,
    "gap_days": F.sum,
    "max_gap_days": F.max,
    "tx_count": F.sum,
    "amount": F.sum,
    "squares": F.sum,
}
MEASURES = tuple(_MEASURE_AGGREGATORS)


def summarize_spans(
    histories: SkewSplit, merchant: Sequence[str] = MERCHANT_KEYS, **periods: Column
) -> DataFrame:
    """Aggregate to one span per merchant or, given a named period such as the month, per merchant and period.

    Each period value must cover a single contiguous time range.
    """
    columns = [*merchant, *alias_columns(**periods), "tran_dt", "tran_am"]
    keys = [*merchant, *periods]
    ordinary_spans = _summarize_sorted(histories.ordinary.select(columns), keys)
    if histories.hot is None:
        return ordinary_spans
    return ordinary_spans.unionByName(
        merge(
            histories.alongside(_summarize_by_day(histories.hot.select(columns), keys)),
            keys,
        )
    )


def _order_independent_aggregates() -> list[Column]:
    return alias_columns(
        first_tx=F.min("tran_dt"),
        last_tx=F.max("tran_dt"),
        dated_rows=F.count("tran_dt"),
        tx_count=F.count("tran_am"),
        amount=F.sum("tran_am"),
        squares=F.var_pop("tran_am") * F.count("tran_am"),
    )


def _summarize_sorted(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    ordered_window = Window.partitionBy(
        *[key for key in keys if key != "churn_status"]
    ).orderBy("tran_dt")
    lagged_df = df.withColumn("previous_dt", F.lag("tran_dt").over(ordered_window))
    is_new_time = ~lagged_df.tran_dt.eqNullSafe(lagged_df.previous_dt)
    order_dependent_aggs = alias_columns(
        active_days=F.count_if(is_new_time),
        gap_days=total("gap"),
        max_gap_days=F.max("gap"),
    )
    gaps_df = lagged_df.withColumn(
        "gap", full_days_between(lagged_df.previous_dt, lagged_df.tran_dt)
    )
    return gaps_df.groupBy(*keys).agg(
        *_order_independent_aggregates(), *order_dependent_aggs
    )


def _summarize_by_day(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one span per key and day. No sort is needed, since gaps within a day are 0 whole days.

    Spark deduplicates timestamps map-side and distributes the distinct values across the cluster. They are counted
    on timestamp-only copies of the rows, since each would otherwise carry partial state for all other aggregates.
    """
    null_value = F.lit(None)
    measure_row = {"instant": null_value, "tran_dt": df.tran_dt, "tran_am": df.tran_am}
    timestamp_row = {
        "instant": df.tran_dt,
        "tran_dt": null_value,
        "tran_am": null_value,
    }
    exploded_df = df.select(
        *keys,
        df.tran_dt.cast("date").alias("day"),
        explode_rows(measure_row, timestamp_row),
    )
    intraday_aggs = alias_columns(
        active_days=F.count_distinct("instant"),
        gap_days=F.lit(0),
        max_gap_days=F.when(F.count("tran_dt") > 1, 0),
    )
    return exploded_df.groupBy(*keys, "day").agg(
        *_order_independent_aggregates(), *intraday_aggs
    )


def merge(
    spans: DataFrame, keys: Sequence[str] = MERCHANT_KEYS, **extra_aggs: Column
) -> DataFrame:
    """Merge the spans of each key into one, computing any `extra_aggs` in the same aggregation."""
    measure_aggs = {
        name: aggregate_fn(name) for name, aggregate_fn in _MEASURE_AGGREGATORS.items()
    }
    return (
        _with_cross_span_terms(spans, keys)
        .groupBy(*keys)
        .agg(*alias_columns(**measure_aggs, **extra_aggs))
    )


def accumulate_spans(spans: DataFrame) -> DataFrame:
    """Replace each span's measures with cumulative values since the start of the merchant's history."""
    cumulative_window = (
        Window.partitionBy(*MERCHANT_KEYS)
        .orderBy("first_tx")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_aggs = {
        name: aggregate_fn(name).over(cumulative_window)
        for name, aggregate_fn in _MEASURE_AGGREGATORS.items()
    }
    return _with_cross_span_terms(spans, MERCHANT_KEYS).withColumns(cumulative_aggs)


def _with_cross_span_terms(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the terms that depend on preceding spans, so spans can be merged with plain aggregates.

    These are the gap since the previous span and the parallel variance correction for the difference in means
    (Chan, Golub and LeVeque, 1979). Means are compared as decimals, so equal amounts have a volatility of exactly 0.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("first_tx")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    lagged_df = spans.withColumns(
        {
            "pause": full_days_between(
                F.lag("last_tx").over(ordered_window), spans.first_tx
            ),
            "earlier_count": F.sum("tx_count").over(preceding_window),
            "earlier_amount": F.sum("amount").over(preceding_window),
        }
    )
    count = lagged_df.tx_count
    earlier_count = lagged_df.earlier_count
    scaled_mean_diff = (
        lagged_df.amount * earlier_count - lagged_df.earlier_amount * count
    ).cast("double")
    correction = F.try_divide(
        F.pow(scaled_mean_diff, 2),
        (count + earlier_count).cast("double") * count * earlier_count,
    )
    adjusted_measures = {
        "gap_days": lagged_df.gap_days + zero_if_null("pause"),
        "max_gap_days": F.greatest("max_gap_days", "pause"),
        "squares": lagged_df.squares + zero_if_null(correction),
    }
    return lagged_df.withColumns(adjusted_measures).drop(
        "pause", "earlier_count", "earlier_amount"
    )
