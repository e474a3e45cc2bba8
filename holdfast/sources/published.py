"""Output tables, each stored in a plain directory that any tool can read.

A table is written to a staging directory and renamed into place, so readers never see partial or mixed versions. The
previous version is archived under `_superseded`, which Spark and Hadoop readers skip. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from holdfast.session import run_concurrently
from holdfast.sources.files import Folder
from holdfast.sources.stored import ROWS_PER_FILE, VersionedTable


class PublishedTable:
    """A Parquet table at `<output_dir>/<name>`. Sorting its files by name preserves row order."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.folder = Folder(spark, output_dir)

    def exists(self) -> bool:
        return self.folder.exists(self.name)

    def replace(self, df: DataFrame) -> PublishedTable:
        """Overwrite the table with `df`. A failure between the two renames leaves no table until the job is rerun."""
        version_name = f"{self.name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self._writer(df).option("maxRecordsPerFile", ROWS_PER_FILE).save(
            f"{self.folder.path}/_drafts/{version_name}"
        )
        if self.exists():
            self.folder.move(self.name, f"_superseded/{version_name}")
        self.folder.move(f"_drafts/{version_name}", self.name)
        self.schema = df.schema
        return self

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        if not self.exists():
            raise FileNotFoundError(
                f"Nothing has been published at {self.folder.path}/{self.name}"
            )
        return self._reader().load(
            f"{self.folder.path}/{self.name}", schema=self.schema
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")


def publish(tables: Mapping[str, DataFrame], output_dir: str) -> None:
    """Overwrite the named tables under `output_dir` concurrently."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *[
            partial(PublishedTable(spark, output_dir, name).replace, tables[name])
            for name in tables
        ],
    )


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current rows of a job's output, whether it is a `VersionedTable` or a `PublishedTable`."""
    versioned_table = VersionedTable(spark, f"{output_dir}/{name}")
    return (
        versioned_table
        if versioned_table.exists()
        else PublishedTable(spark, output_dir, name)
    ).read()
