"""Base classes that give streaming jobs an output directory, checkpointing and catch-up runs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators.ledger import MerchantTransactions
from holdfast.operators.status import get_pinned_merchants
from holdfast.sources.tables import TRANSACTIONS
from holdfast.streaming.feed import FileSource


class StreamJob(ABC):
    """A job that stores its tables and checkpoint under `folder` and resumes from there on restart."""

    columns: dict[str, str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def take(self, batch_df: DataFrame, batch: int) -> None:
        """Process one micro-batch containing the declared `columns`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(self, source: FileSource, **trigger) -> StreamingQuery:
        """Start the query in the background with an optional trigger, such as `processingTime="1 hour"`."""
        writer = source.stream(self.columns).writeStream.foreachBatch(self.take)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source: FileSource) -> DataFrame:
        """Process all available data in micro-batches, then stop and return the result."""
        self.start(source, availableNow=True).awaitTermination()
        return self.result()


class TransactionJob(StreamJob):
    """A job that merges each micro-batch's eligible transactions into tables that hold all of its state.

    Eligibility is based on the `status` snapshot taken on the first run. After a failure, Spark replays the last
    micro-batch. Every write carries the batch ID, so each table applies each batch exactly once. Hot merchant
    keys are detected separately for each micro-batch.
    """

    columns = TRANSACTIONS

    def __init__(self, status: DataFrame, folder: str):
        super().__init__(status.sparkSession, folder)
        self.merchants = get_pinned_merchants(status, folder)

    @abstractmethod
    def merge(self, eligible: DataFrame, batch: int) -> None:
        """Merge the output of `arrivals` for one micro-batch into the job's tables."""

    def arrivals(self, transactions: MerchantTransactions) -> DataFrame:
        """Return a micro-batch's eligible rows. Subclasses may reduce them to the data they need."""
        return transactions.eligible()

    def take(self, batch_df: DataFrame, batch: int) -> None:
        self.merge(self.arrivals(MerchantTransactions(batch_df, self.merchants)), batch)
