"""Incrementally updated tables with atomic commits.

Each write goes to a new subdirectory and is committed by creating a small, numbered manifest under `_versions`
that lists the table's current data directories. An interrupted job leaves either the old version or the new one.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.session import PENDING_BATCHES, task_count
from holdfast.sources.files import Folder
from holdfast.sources.scratch import repartition_by_keys, create_small_dataframe

ROWS_PER_FILE = 10_000_000
COMPRESSION = "zstd"
BUCKETS = 16

_SET_ASIDE = -1


@dataclass
class _Manifest:
    version: int = 0
    schema: dict = field(default_factory=dict)
    parts: dict[str, str] = field(default_factory=dict)
    batch: int | None = None

    def folders(self) -> set[str]:
        return {
            *self.parts.values(),
            *(location.split("/")[0] for location in self.parts.values()),
        }


class VersionedTable:
    """A Parquet table made of named partitions, such as months or appended batches.

    Writes accept an optional, monotonically increasing `batch` ID. Batches that were already applied are skipped,
    so replaying a batch after a failure is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._seen = _Manifest()

    def exists(self) -> bool:
        return self._latest().version > 0

    def last_batch(self) -> int | None:
        return self._latest().batch

    def has_applied(self, batch: int | None) -> bool:
        last_applied = self.last_batch()
        return None not in (batch, last_applied) and batch <= last_applied

    def locations(self) -> list[str]:
        """Return the current data directories, for use by external readers."""
        return [
            f"{self.folder.path}/{location}"
            for location in self._latest().parts.values()
        ]

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._read(lambda part: True)

    def batches(self) -> list[int]:
        """Return the IDs of the appended batches, oldest first."""
        return [
            int(part.removeprefix("batch-"))
            for part in self._latest().parts
            if part.startswith("batch-")
        ]

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows appended in `batch`."""
        return self._read(lambda part: part == f"batch-{batch}")

    def read_without(self, batch: int) -> DataFrame:
        """Read all rows except those appended in `batch`."""
        return self._read(lambda part: part != f"batch-{batch}")

    def replace(self, df: DataFrame, batch: int | None = None) -> VersionedTable:
        """Overwrite the table with `df`, unless `batch` was already applied."""
        return self if self.has_applied(batch) else self.rewrite(df, batch)

    def rewrite(self, df: DataFrame, batch: int | None) -> VersionedTable:
        """Overwrite the table with `df` as of `batch`, even if that batch was already applied."""
        self._commit(self._latest(), df.schema, {"all": self._write(df.write)}, batch)
        return self

    def append(self, df: DataFrame, batch: int | None = None) -> VersionedTable:
        """Append `df`, cast to the table's schema, without rewriting existing rows."""
        if not self.has_applied(batch):
            manifest = self._latest()
            df = df.to(StructType.fromJson(manifest.schema)) if manifest.version else df
            part = f"append-{manifest.version}" if batch is None else f"batch-{batch}"
            self._commit(
                manifest,
                df.schema,
                manifest.parts | {part: self._write(df.write)},
                batch,
            )
        return self

    def drop_batch(self, batch: int) -> None:
        """Remove an appended batch from the table without rewriting any data."""
        manifest = self._latest()
        parts = {
            part: location
            for part, location in manifest.parts.items()
            if part != f"batch-{batch}"
        }
        self._commit(manifest, StructType.fromJson(manifest.schema), parts, None)

    def replace_parts(
        self, df: DataFrame, partition_col: str, parts: Collection[str] | None = None
    ) -> VersionedTable:
        """Overwrite the partitions named in `parts`, or all partitions by default.

        `partition_col` must be a numeric or date column. Each task writes its own files per partition, so there
        is no shuffle.
        """
        manifest = self._latest()
        written = self._write_parts(df.withColumn("part", df[partition_col]))
        retained = {
            part: path
            for part, path in manifest.parts.items()
            if parts is not None and part not in parts
        }
        self._commit(manifest, df.schema, retained | written, None)
        return self

    def _write_parts(self, df: DataFrame) -> dict[str, str]:
        """Write `df` partitioned by the `part` column and return a mapping of partition value to location."""
        location = self._write(df.write.partitionBy("part"))
        partition_dirs = [
            child
            for child in self.folder.children(location)
            if child.startswith("part=")
        ]
        return {
            child.removeprefix("part="): f"{location}/{child}"
            for child in partition_dirs
        }

    def _read(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        manifest = self._latest()
        if not manifest.version:
            raise FileNotFoundError(f"Nothing has been published at {self.folder.path}")
        locations = [
            location
            for part, location in manifest.parts.items()
            if partition_filter(part)
        ]
        return self._read_places(locations, StructType.fromJson(manifest.schema))

    def _read_places(self, locations: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self.folder.path}/{location}" for location in locations]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def _write(self, writer: DataFrameWriter) -> str:
        location = self.folder.reserve("data")
        path = f"{self.folder.path}/{location}"
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            path, compression=COMPRESSION
        )
        return location

    def _manifest(self, version: int) -> _Manifest:
        if version < 1:
            return _Manifest()
        return _Manifest(**json.loads(self.folder.read_text(_manifest_name(version))))

    def _latest(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        version, step = self._seen.version, 1
        while step:
            if self.folder.exists(_manifest_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version != self._seen.version:
            self._seen = self._manifest(version)
        return self._seen

    def _commit(
        self,
        previous: _Manifest,
        schema: StructType,
        parts: dict[str, str],
        batch: int | None,
    ) -> None:
        last_batch = previous.batch if batch is None else batch
        manifest = _Manifest(
            previous.version + 1, schema.toNullable().jsonValue(), parts, last_batch
        )
        self.folder.create_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )
        self._seen = manifest
        # Retain the previous version's files for in-flight queries.
        for location in (
            self._manifest(previous.version - 1).folders() - previous.folders()
        ):
            self.folder.release(location)


class UpsertTable(VersionedTable):
    """A keyed, merge-on-read table whose upsert cost scales with batch size rather than table size.

    The table is partitioned by `part`, an integer derived from the row key, such as its month or hash bucket. Each
    batch adds a segment only to the partitions it has rows for. `combine` merges a key's old and new rows into its
    current rows. It runs on read, and during compaction once a partition has too many segments. An `eager` table,
    intended for large, infrequent batches, compacts on every upsert. Files are sorted by `order`. With `gather`,
    rows are shuffled so that each partition is written as a few files; otherwise each task writes its own files,
    which are only consolidated by compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        part: Column | None = None,
        eager: bool = False,
        order: Sequence[Column | str] = (),
        gather: bool = True,
    ):
        super().__init__(spark, path)
        self.combine = combine
        self._part = part
        self._order = order
        self._gather = gather
        self._may_wait = 0 if eager else PENDING_BATCHES.of(spark)

    def upsert(self, df: DataFrame, batch: int | None = None) -> UpsertTable:
        """Upsert `df`, whose rows must already be merged by key."""
        if self.has_applied(batch):
            return self
        manifest = self._latest()
        if to_compact := {
            part
            for part, num_segments in self._pieces().items()
            if num_segments > self._may_wait
        }:
            df = self.combine(self.read_parts(to_compact).unionByName(df))
        if retained := {
            seg: path
            for seg, path in manifest.parts.items()
            if _segment_partition(seg) not in to_compact
        }:
            df = df.to(StructType.fromJson(manifest.schema))
        locations = self._write_parts(
            self._divided(df, self._part, self._gather or bool(to_compact))
        )
        self._commit(
            manifest,
            df.schema,
            retained | _to_segments(locations, manifest.version, batch),
            batch,
        )
        return self

    def start_over(
        self, df: DataFrame, columns: Sequence[str], exclude: Column, batch: int | None
    ) -> DataFrame:
        """Overwrite the table with `columns` of `df` as of `batch`, even if that batch was already applied.

        `df` must already be merged by key. Rows matching `exclude` are left out of the table and returned with all
        their columns, so one pass produces both outputs. The returned DataFrame is only valid until the next write.
        """
        manifest = self._latest()
        part = F.when(exclude, _SET_ASIDE).otherwise(
            0 if self._part is None else self._part
        )
        locations = self._write_parts(self._divided(df, part, self._gather))
        excluded_location = locations.pop(str(_SET_ASIDE), None)
        self._commit(
            manifest,
            df.select(*columns).schema,
            _to_segments(locations, manifest.version, batch),
            batch,
        )
        return self._read_places(
            [excluded_location] if excluded_location else [], df.schema.toNullable()
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows. Given distinct `keys`, scan only their partitions and return the matching rows."""
        stored_df = super().read()
        if keys is not None:
            stored_df = self.read_parts_of(keys)
            num_partitions = task_count(self.spark, stored_df.count())
            # Use an inner join: Spark would push a semi join below the repartition and shuffle twice.
            distinct_keys = repartition_by_keys(
                keys, num_partitions, *keys.columns
            ).distinct()
            stored_df = repartition_by_keys(
                stored_df, num_partitions, *keys.columns
            ).join(distinct_keys, keys.columns)
        return (
            self.combine(stored_df)
            if max(self._pieces().values(), default=0) > 1
            else stored_df
        )

    def read_parts(self, parts: Collection[int]) -> DataFrame:
        """Read the unmerged rows of the given partitions."""
        return self._read(lambda piece: _segment_partition(piece) in parts)

    def read_parts_of(self, keys: DataFrame) -> DataFrame:
        """Read the unmerged rows of the partitions that `keys` map to."""
        if self._part is None:
            return super().read()
        return self.read_parts(
            {part for (part,) in keys.select(self._part).distinct().collect()}
        )

    def read_written_after(self, batch: int | None) -> DataFrame:
        """Read the segments written after `batch`, unmerged. They may also contain rows from earlier batches."""
        return self._read(
            lambda piece: batch is None or int(piece.rpartition("@")[2]) > batch
        )

    def _pieces(self) -> Counter[int]:
        return Counter(map(_segment_partition, self._latest().parts))

    def _divided(self, df: DataFrame, part: Column | None, gather: bool) -> DataFrame:
        if part is None:
            return df.withColumn("part", F.lit(0))
        tagged_df = df.withColumn("part", part)
        return (
            tagged_df.hint("rebalance", "part") if gather else tagged_df
        ).sortWithinPartitions("part", *self._order)


def hash_bucket(key: str) -> Column:
    """Return a partition expression that assigns each row to a hash bucket by `key`."""
    return F.pmod(F.xxhash64(key), BUCKETS)


def _to_segments(
    locations: dict[str, str], version: int, batch: int | None
) -> dict[str, str]:
    return {
        f"{part}@{version}@{batch}": location for part, location in locations.items()
    }


def _segment_partition(piece: str) -> int:
    return int(piece.partition("@")[0])


def _manifest_name(version: int) -> str:
    return f"_versions/{version:010d}.json"
