"""Streaming jobs that maintain additive aggregates of eligible transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns
from holdfast.functions.times import month_index
from holdfast.operators.activity import sum_days, aggregate_lifetime_stats
from holdfast.operators.features import (
    LIFETIME_COLUMNS,
    with_amounts,
    with_window_features,
)
from holdfast.operators.window_store import WindowStore
from holdfast.operators.windows import WINDOW_COLUMNS
from holdfast.sources.stored import UpsertTable, VersionedTable, hash_bucket
from holdfast.sources.tables import LOADED_TRANSACTIONS, TRANSACTIONS
from holdfast.streaming.job import TransactionJob

IS_LATE = "loaded_at > tran_dt + INTERVAL 48 HOURS"


class EligibleLog(TransactionJob):
    """Appends every eligible transaction to a table."""

    def __init__(self, status: DataFrame, folder: str):
        super().__init__(status, folder)
        self.table = VersionedTable(self.spark, f"{folder}/eligible_transactions")

    def merge(self, eligible: DataFrame, batch: int) -> None:
        self.table.append(eligible.select(*TRANSACTIONS, "churn_status"), batch)

    def result(self) -> DataFrame:
        return self.table.read()


class LifetimeTotals(TransactionJob):
    """Incrementally updates lifetime totals for the merchants in each micro-batch."""

    def __init__(self, status: DataFrame, folder: str):
        super().__init__(status, folder)
        self.table = UpsertTable(
            self.spark,
            f"{folder}/lifetime_totals",
            _merge_lifetime_totals,
            hash_bucket("lctn_id"),
        )

    def merge(self, eligible: DataFrame, batch: int) -> None:
        self.table.upsert(aggregate_lifetime_stats(eligible), batch)

    def result(self) -> DataFrame:
        return with_amounts(self.table.read()).select(*LIFETIME_COLUMNS)


class DailyActivity(TransactionJob):
    """Incrementally updates daily totals per merchant from each micro-batch.

    The output table serves as the state. Without a watermark, a state store would retain every day indefinitely.
    """

    columns = LOADED_TRANSACTIONS

    def __init__(self, status: DataFrame, folder: str):
        super().__init__(status, folder)
        self.table = UpsertTable(
            self.spark,
            f"{folder}/daily_activity",
            _merge_daily_totals,
            month_index(F.col("tran_day")),
        )

    def merge(self, eligible: DataFrame, batch: int) -> None:
        self.table.upsert(
            sum_days(eligible, late_rows=F.count_if(F.expr(IS_LATE))), batch
        )

    def result(self) -> DataFrame:
        return self.table.read().withColumn("volume", F.col("volume").cast("double"))


class WindowActivity(TransactionJob):
    """Republishes every merchant's trailing-window aggregates after each micro-batch."""

    def __init__(self, status: DataFrame, folder: str):
        super().__init__(status, folder)
        self.store = WindowStore(self.spark, folder)

    def merge(self, eligible: DataFrame, batch: int) -> None:
        self.store.apply(eligible, batch)

    def result(self) -> DataFrame:
        return with_window_features(self.store.windows.read()).select(
            "lctn_id", *WINDOW_COLUMNS
        )


def _merge_lifetime_totals(totals: DataFrame) -> DataFrame:
    sums = alias_columns(amount=F.sum("amount"), tx_count=F.sum("tx_count"))
    return totals.groupBy("lctn_id").agg(
        *sums, *alias_columns(first_tx=F.min("first_tx"), last_tx=F.max("last_tx"))
    )


def _merge_daily_totals(days: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("tx_count", "volume", "late_rows")]
    return days.groupBy("lctn_id", "tran_day").agg(*sums)
