"""Streaming job that applies change records to the status table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.operators.status_store import StatusStore
from holdfast.sources.tables import STATUS_UPDATES
from holdfast.streaming.job import StreamJob


class StatusChanges(StreamJob):
    """Merges each micro-batch into a status store initialized from `status`."""

    columns = STATUS_UPDATES

    def __init__(self, status: DataFrame, folder: str):
        super().__init__(status.sparkSession, folder)
        self.store = StatusStore(self.spark, folder, eager=False).start_from(status)

    def take(self, batch_df: DataFrame, batch: int) -> None:
        self.store.merge(batch_df, batch)

    def result(self) -> DataFrame:
        return self.store.current()
