"""Streaming jobs that track inactivity gaps between each merchant's eligible transactions.

State is stored as activity intervals: at most one row per merchant per day, regardless of transaction volume.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns, zero_if_null
from holdfast.functions.times import (
    max_timestamp_string,
    timestamp_literal,
    full_days_between,
)
from holdfast.operators.activity import day_stretches, merge_stretches, with_next_start
from holdfast.operators.features import GAP_COLUMNS, with_gap_stats
from holdfast.operators.ledger import MerchantTransactions
from holdfast.operators.ordering import latest_rows
from holdfast.operators.status import IS_ACTIVE
from holdfast.sources.scratch import materialize
from holdfast.sources.stored import UpsertTable, VersionedTable, hash_bucket
from holdfast.streaming.job import TransactionJob

SILENCE_DAYS = 30


class GapStats(TransactionJob):
    """Maintains each merchant's maximum and average gap. Gaps within an activity interval are always 0 days."""

    def __init__(self, status: DataFrame, folder: str):
        super().__init__(status, folder)
        merge_fn = partial(merge_stretches, longest_pause=0)
        dedup_fn = partial(latest_rows, keys=["lctn_id"])
        self.stretches = UpsertTable(
            self.spark,
            f"{folder}/stretches",
            merge_fn,
            hash_bucket("lctn_id"),
            gather=False,
        )
        self.table = UpsertTable(
            self.spark, f"{folder}/gap_stats", dedup_fn, hash_bucket("lctn_id")
        )

    def arrivals(self, transactions: MerchantTransactions) -> DataFrame:
        return transactions.histories().shrink(day_stretches)

    def merge(self, days: DataFrame, batch: int) -> None:
        new_intervals = materialize(self.stretches.combine(days))
        merged_intervals = self.stretches.upsert(new_intervals, batch).read(
            new_intervals.select("lctn_id").distinct()
        )
        gap_days = zero_if_null(full_days_between(F.col("last_tx"), F.col("next_tx")))
        agg_exprs = alias_columns(
            dated_rows=F.sum("dated_rows"),
            gap_days=F.sum(gap_days),
            max_gap_days=F.when(F.sum("dated_rows") > 1, F.max(gap_days)),
        )
        stats_df = with_gap_stats(
            with_next_start(merged_intervals).groupBy("lctn_id").agg(*agg_exprs)
        )
        self.table.upsert(
            stats_df.select(*GAP_COLUMNS, F.lit(batch).alias("batch")), batch
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch")


class SilenceSpells(TransactionJob):
    """Maintains an alert for each past or ongoing gap longer than SILENCE_DAYS in an active merchant's transactions.

    Ongoing gaps grow whenever the reference time advances, so the alert table is fully overwritten on each batch.
    """

    def __init__(self, status: DataFrame, folder: str):
        super().__init__(status, folder)
        merge_fn = partial(merge_stretches, longest_pause=SILENCE_DAYS)
        self.stretches = UpsertTable(
            self.spark, f"{folder}/stretches", merge_fn, eager=True
        )
        self.table = VersionedTable(self.spark, f"{folder}/silence_spells")

    def merge(self, eligible: DataFrame, batch: int) -> None:
        intervals = self.stretches.upsert(
            self.stretches.combine(day_stretches(eligible)), batch
        ).read()
        reference_time = timestamp_literal(
            intervals.agg(max_timestamp_string("last_tx")).first()[0]
        )
        gap_columns = alias_columns(
            silent_since=F.col("last_tx"),
            resumed_at=F.col("next_tx"),
            silent_days=full_days_between(
                F.col("last_tx"), F.coalesce("next_tx", reference_time)
            ),
        )
        gaps_df = with_next_start(intervals.where(IS_ACTIVE)).select(
            "lctn_id", *gap_columns
        )
        self.table.replace(gaps_df.where(gaps_df.silent_days > SILENCE_DAYS), batch)

    def result(self) -> DataFrame:
        return self.table.read()
