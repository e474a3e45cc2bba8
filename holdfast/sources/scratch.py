"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterable
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.session import core_count, is_single_process
from holdfast.sources.files import Folder

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-process session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not is_single_process(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def release_shuffles(computed_df: DataFrame) -> None:
    """Clean up the shuffle files of a DataFrame that has been collected or materialized.

    Spark otherwise waits for garbage collection, so shuffle files from a loop accumulate on executor disks.
    """
    rdd = computed_df.rdd
    # Spark only traverses dependencies it has already resolved; toDebugString() resolves all of them.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(blocking=True)


def materialize_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and clean up the upstream shuffle files."""
    projected_df = rows.select("*")
    checkpointed_df = materialize(projected_df)
    release_shuffles(projected_df)
    return checkpointed_df


class ScopedCheckpoint(AbstractContextManager):
    """Context manager that checkpoints `rows` on construction and deletes the checkpoint on exit."""

    def __init__(self, rows: DataFrame):
        self.rows = materialize_and_release_shuffles(rows)
        checkpoint_path = (
            self.rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        parent_dir, _, self._checkpoint = checkpoint_path.rpartition("/")
        self._folder = Folder(rows.sparkSession, parent_dir)
        self._folder.claim(self._checkpoint)

    def discard(self) -> None:
        self._folder.release(self._checkpoint)

    def __exit__(self, *exc_info: Any) -> None:
        self.discard()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it requires no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def repartition_by_keys(
    rows: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition `rows` by `keys`, using a partition count from `task_count`.

    Without an explicit count, Spark never exceeds the session's shuffle partition setting.
    """
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def repartition_across_cores(materialized_df: DataFrame, key: str) -> DataFrame:
    """Ensure at least one partition per core before an expensive per-row step. Large tables already have enough."""
    num_cores = core_count(materialized_df.sparkSession)
    is_underpartitioned = materialized_df.rdd.getNumPartitions() < num_cores
    return (
        materialized_df.repartition(num_cores, key)
        if is_underpartitioned
        else materialized_df
    )
