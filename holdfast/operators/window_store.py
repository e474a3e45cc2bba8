"""Persisted window totals, updated incrementally per batch without rescanning the full history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.times import timestamp_literal
from holdfast.operators.windows import (
    apply_window_deltas,
    age_bucket,
    age_bucket_boundary,
    compute_age_bucket_deltas,
    sum_by_age_bucket,
)
from holdfast.sources.stored import VersionedTable
from holdfast.sources.tables import TRANSACTIONS


class WindowStore:
    """Stores a log of eligible transactions in `history` and each merchant's exact window totals in `windows`.

    Each batch adds its own rows to the totals. Earlier rows are read only if they cross a window boundary as the
    reference time advances, so advancing by a day reads one day of rows per boundary. Batches whose rows have
    all expired from the longest window are dropped from the log.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.history = VersionedTable(spark, f"{state_dir}/history")
        self.windows = VersionedTable(spark, f"{state_dir}/windows")

    def apply(self, eligible_df: DataFrame, batch_id: int) -> None:
        """Append a batch's eligible rows and update the window totals. Batch ids must be increasing.

        Each table records its last committed batch, so retries are idempotent, and a partially applied
        batch is completed before the next one starts.
        """
        self._catch_up()
        # Sorted files let timestamp filters skip most of the log.
        self.history.append(
            eligible_df.select(*TRANSACTIONS).sortWithinPartitions("tran_dt"), batch_id
        )
        self._catch_up()

    def _catch_up(self) -> None:
        batch_id = self.history.last_batch()
        if batch_id is not None and not self.windows.has_applied(batch_id):
            self._advance_windows(batch_id)
            self._drop_expired()

    def _reference_time(self) -> Column:
        """Return the latest timestamp across all applied batches, as a literal."""
        row = (
            self.windows.exists()
            and self.windows.read()
            .select(F.col("reference_date").cast("string"))
            .first()
        )
        return timestamp_literal(row[0] if row else None)

    def _advance_windows(self, batch_id: int) -> None:
        batch_df = self.history.read_batch(batch_id)
        old_reference = self._reference_time()
        new_reference = timestamp_literal(
            batch_df.agg(
                F.greatest(F.max("tran_dt"), old_reference).cast("string")
            ).first()[0]
        )
        deltas = [sum_by_age_bucket(batch_df, band=age_bucket(new_reference))]
        totals = None
        if self.windows.exists():
            deltas.append(
                compute_age_bucket_deltas(
                    self.history.read_without(batch_id), old_reference, new_reference
                )
            )
            totals = self.windows.read()
        self.windows.replace(
            apply_window_deltas(totals, deltas).withColumn(
                "reference_date", new_reference
            ),
            batch_id,
        )

    def _drop_expired(self) -> None:
        is_within_retention = F.col("tran_dt") > age_bucket_boundary(
            self._reference_time()
        )
        for batch_id in self.history.batches():
            if (
                not self.history.read_batch(batch_id)
                .where(is_within_retention)
                .isEmpty()
            ):
                break
            self.history.drop_batch(batch_id)
