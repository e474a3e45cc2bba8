"""Streaming file sources over Parquet landing directories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.files import Folder
from holdfast.sources.stored import COMPRESSION, ROWS_PER_FILE
from holdfast.sources.tables import conform_to_schema

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class FileSource:
    """A landing directory with a declared `schema`. Each file is read only once, so files must be immutable."""

    spark: SparkSession
    folder: str
    schema: StructType | str
    files_per_batch: int = 1000

    @classmethod
    def of_table(cls, spark: SparkSession, table: str) -> FileSource:
        """Create a source from a Parquet table, which may be a single file."""
        # Spark only streams from directories and globs, so use a glob that matches just the one file.
        path = f"{table[:-1]}[{table[-1]}]" if Folder(spark, table).is_file() else table
        return cls(spark, path, spark.read.parquet(table).schema)

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        table: str,
        landing_dir: str,
        min_batches: int = REPLAY_BATCHES,
    ) -> FileSource:
        """Create a source that backfills the Parquet `table` in at least `min_batches`, regardless of its file count.

        Each call copies new files to `landing_dir` exactly once, with rows unchanged, splitting them to produce
        enough micro-batches. A stream on the returned source can therefore resume as the table grows.
        """
        source = cls.of_table(spark, table)
        reader = spark.read.schema(source.schema)
        options = {
            "maxRecordsPerFile": min(
                max(reader.parquet(table).count() // min_batches, 1), ROWS_PER_FILE
            ),
            "compression": COMPRESSION,
            "checkpointLocation": f"{landing_dir}/checkpoint",
        }
        query = (
            source._rows()
            .writeStream.trigger(availableNow=True)
            .start(f"{landing_dir}/files", "parquet", **options)
        )
        query.awaitTermination()
        num_files = len(reader.parquet(f"{landing_dir}/files").inputFiles())
        return cls(
            spark,
            f"{landing_dir}/files",
            source.schema,
            max(num_files // min_batches, 1),
        )

    def stream(self, columns: dict[str, str]) -> DataFrame:
        """Stream all existing and new files, validated against and projected to `columns`."""
        return conform_to_schema(self._rows(), columns, self.folder)

    def _rows(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark skips files more than a week older than the newest file.
        return reader.option("maxFileAge", "36500d").parquet(self.folder)
