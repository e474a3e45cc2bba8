"""Streaming jobs that update features and churn probabilities from transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.models.ensemble import Model, score
from holdfast.operators.feature_store import FeatureStore
from holdfast.operators.ledger import MerchantTransactions
from holdfast.operators.risk import with_risk_tier
from holdfast.operators.status import IS_ACTIVE, get_labelled_merchants
from holdfast.sources.stored import VersionedTable
from holdfast.sources.tables import TRANSACTIONS
from holdfast.streaming.job import StreamJob, TransactionJob


class CurrentFeatures(StreamJob):
    """Logs each micro-batch to a feature store. Refreshes use the current run's `status`, not the first run's."""

    columns = TRANSACTIONS

    def __init__(self, status: DataFrame, folder: str):
        super().__init__(status.sparkSession, folder)
        self.status = status
        self.store = FeatureStore(self.spark, folder)

    def take(self, batch_df: DataFrame, batch: int) -> None:
        self.store.log(batch_df, batch)

    def result(self) -> DataFrame:
        return self.store.refresh(get_labelled_merchants(self.status))


class RiskScores(TransactionJob):
    """Logs each micro-batch to a feature store, then rescores all active merchants.

    Merchants without new transactions are rescored too, because their features change as time advances.
    """

    def __init__(self, status: DataFrame, folder: str, model: Model):
        super().__init__(status, folder)
        self.model = model
        self.store = FeatureStore(self.spark, folder)
        self.table = VersionedTable(self.spark, f"{folder}/risk_scores")

    def arrivals(self, transactions: MerchantTransactions) -> DataFrame:
        return transactions.eligible_transactions()

    def merge(self, eligible: DataFrame, batch: int) -> None:
        self.store.log(eligible, batch)
        scored_df = with_risk_tier(
            score(self.store.refresh(self.merchants).where(IS_ACTIVE), self.model)
        )
        self.table.replace(
            scored_df.select(
                "lctn_id", "reference_date", "churn_probability", "risk_tier"
            ),
            batch,
        )

    def result(self) -> DataFrame:
        return self.table.read()
