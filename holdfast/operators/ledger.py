"""Transactions eligible for feature computation: those of labelled merchants, up to their churn date."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.membership import bloom_semi_join, bloom_anti_join
from holdfast.functions.times import (
    subtract_days,
    max_timestamp_string,
    timestamp_literal,
)
from holdfast.operators.skew import (
    SkewSplit,
    find_hot_keys_and_latest_time,
    salted_join,
)
from holdfast.operators.status import get_labelled_merchants
from holdfast.sources.scratch import materialize, materialize_and_release_shuffles

RECENT_DAYS = 14


def churn_cutoff() -> Column:
    """Return the churn timestamp, or 00:00 on the churn date if the status table records no time of day."""
    return F.col("churned_date").cast("timestamp_ntz")


def is_within_cutoff(time_col: str = "tran_dt") -> Column:
    """Check whether `time_col` is at or before the cut-off. Always true without a cut-off, even for a null time."""
    return F.isnull("churned_date") | (F.col(time_col) <= churn_cutoff())


class MerchantTransactions:
    """Raw `transactions` together with the labelled `merchants` that determine which of them are eligible."""

    def __init__(self, transactions: DataFrame, merchants: DataFrame):
        self.transactions = transactions
        self.merchants = merchants

    @classmethod
    def of(cls, transactions: DataFrame, status: DataFrame) -> MerchantTransactions:
        """Build from the source tables. Drop conflicting and unlabelled statuses and materialize the rest for reuse."""
        return cls(transactions, materialize(get_labelled_merchants(status)))

    @classmethod
    def without_labels(
        cls, transactions: DataFrame, accounts: DataFrame
    ) -> MerchantTransactions:
        """Build from data without churn labels. Every transaction of a known `lctn_id` is eligible."""
        null_status = {
            "churn_status": F.lit(None).cast("string"),
            "churned_date": F.lit(None).cast("date"),
        }
        return cls(
            transactions, accounts.select("lctn_id").distinct().withColumns(null_status)
        )

    def before(self, end_time: Column) -> MerchantTransactions:
        """Return a copy limited to transactions dated before the literal `end_time`."""
        snapshot = MerchantTransactions(
            self.transactions.where(F.col("tran_dt") < end_time), self.merchants
        )
        snapshot._hot_and_end = self.hot_merchants, end_time
        snapshot._size = self._size
        return snapshot

    @cached_property
    def hot_merchants(self) -> list:
        return self._hot_and_end[0]

    @cached_property
    def _size(self) -> int:
        return self.transactions.count()

    @cached_property
    def _hot_and_end(self) -> tuple[list, Column]:
        hot_merchants, latest_time = find_hot_keys_and_latest_time(
            self.transactions, "lctn_id", "tran_dt", self._size
        )
        return hot_merchants, timestamp_literal(latest_time)

    @cached_property
    def reference_time(self) -> Column:
        """The latest eligible timestamp as a literal. All ages are measured relative to it.

        It nearly always falls in the table's last few days, so those are tried first with a pushed-down filter.
        The whole history is joined only if they contain no eligible row.
        """
        hot_merchants, end_time = self._hot_and_end
        eligible = salted_join(
            self.transactions, self.merchants, "lctn_id", hot_merchants
        ).where(is_within_cutoff())
        last_day, recent = (
            eligible.where(eligible.tran_dt >= subtract_days(end_time, days))
            for days in (1, RECENT_DAYS)
        )
        return timestamp_literal(
            _get_latest_timestamp(last_day)
            or _get_latest_timestamp(recent)
            or _get_latest_timestamp(eligible)
        )

    def eligible(self) -> DataFrame:
        """Return the eligible transactions with their merchant columns, keeping duplicates."""
        return (
            self._separated().join(self.merchants).where(is_within_cutoff()).together()
        )

    def eligible_transactions(self) -> DataFrame:
        """Return the eligible transactions without merchant columns. Most rows have no cut-off, so skip the join."""
        without_cutoff = self.merchants.where("churned_date IS NULL")
        ids_to_check = materialize_and_release_shuffles(
            self.transactions.select("lctn_id")
            .distinct()
            .join(without_cutoff, "lctn_id", "left_anti")
        )
        filtered = MerchantTransactions(
            bloom_semi_join(self.transactions, ids_to_check), self.merchants
        ).eligible()
        return bloom_anti_join(self.transactions, ids_to_check).union(
            filtered.select(self.transactions.columns)
        )

    def histories(self) -> SkewSplit:
        """Return the eligible transactions, partitioned for per-merchant processing."""
        return (
            self._separated()
            .partitioned(self._size)
            .join(self.merchants)
            .where(is_within_cutoff())
        )

    def trading_merchants(self) -> DataFrame:
        """Return merchants with an eligible transaction, and their `first_tx`. Only the earliest row needs checking."""
        earliest = self.transactions.groupBy("lctn_id").agg(
            F.min("tran_dt").alias("first_tx")
        )
        return self.merchants.join(earliest, "lctn_id").where(
            is_within_cutoff("first_tx")
        )

    def with_names(self, per_merchant: DataFrame) -> DataFrame:
        """Add `merchant_name` to a table with one row per merchant. Spark eliminates the join if the name is unused."""
        return per_merchant.join(
            self.merchants.select("lctn_id", "merchant_name"), "lctn_id", "left"
        )

    def _separated(self) -> SkewSplit:
        return SkewSplit.of(self.transactions, "lctn_id", self.hot_merchants)


def _get_latest_timestamp(transactions: DataFrame) -> str | None:
    return transactions.agg(max_timestamp_string("tran_dt")).first()[0]
