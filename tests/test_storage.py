"""Tests for published tables, delimited text exports and idempotent loads."""

from __future__ import annotations

import csv
from itertools import product
from pathlib import Path
from unittest import mock

import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast.plans import scoring
from holdfast.plans.preparation_sql import MERGED_STATUS, eligible_sql
from holdfast.plans.scoring_sql import risk_sql
from holdfast.sources.delimited import DelimitedTable
from holdfast.sources.dumps import DumpLoader
from holdfast.sources.files import Folder
from holdfast.sources.published import PublishedTable, publish, read_published
from holdfast.sources.scratch import get_shared_folder
from holdfast.sources.stored import UpsertTable, VersionedTable
from tests import samples
from tests.comparing import assert_same_rows, to_pandas, run_sql
from tests.stopping import SimulatedInterruption, stop_at_commit


def _read_sorted_ids(table: VersionedTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/numbers").replace(spark.range(2))
    with stop_at_commit("numbers", version=2), pytest.raises(SimulatedInterruption):
        table.replace(spark.range(5))
    assert _read_sorted_ids(VersionedTable(spark, f"{tmp_path}/numbers")) == [0, 1]


def test_replayed_batches_are_skipped_and_readers_see_latest_version(spark, tmp_path):
    reader = VersionedTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2, 0, 3, 4):
        VersionedTable(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )

    assert _read_sorted_ids(reader) == [0, 1, 2, 3, 4]
    assert (reader.read_batch(2).count(), reader.read_without(2).count()) == (1, 4)


def test_cleanup_only_deletes_files_from_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    with mock.patch.object(Folder, "_reserved", set()):
        (previous_run_path,) = (
            VersionedTable(spark, str(tmp_path)).replace(spark.range(1)).locations()
        )

    table = VersionedTable(spark, str(tmp_path))
    current_run_paths = [
        table.replace(spark.range(size)).locations()[0] for size in (2, 3, 4)
    ]

    assert [Path(path).exists() for path in current_run_paths] == [False, True, True]
    assert Path(previous_run_path).exists() and (tmp_path / "notes.txt").exists()


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        read_published(spark, str(tmp_path), "features")


def test_pending_batches_are_merged_on_read_and_compacted_later(at_scale, tmp_path):
    def sum_amounts(df):
        return df.groupBy("id").agg(F.sum("amount").alias("amount"))

    table = UpsertTable(at_scale, str(tmp_path), sum_amounts)
    folder_counts = []
    for batch_id in range(4):
        batch_df = at_scale.range(batch_id + 1).withColumn(
            "amount", F.lit(1).cast("decimal(18,2)")
        )
        folder_counts.append(
            len(table.upsert(batch_df, batch_id).upsert(batch_df, batch_id).locations())
        )

    assert folder_counts == [1, 2, 1, 2]
    assert dict(table.read().collect()) == {0: 4, 1: 3, 2: 2, 3: 1}
    assert dict(table.read(at_scale.range(1, 2)).collect()) == {1: 3}


def test_small_batch_reads_and_rewrites_only_affected_partitions(at_scale, tmp_path):
    table = UpsertTable(
        at_scale, str(tmp_path), lambda df: df.distinct(), F.col("id") % 3
    )
    initial_paths = set(table.upsert(at_scale.range(9), 0).locations())
    for batch_id in (1, 2, 3):
        table.upsert(at_scale.range(9 * batch_id, 9 * batch_id + 1), batch_id)

    assert {Path(path).name for path in initial_paths & set(table.locations())} == {
        "part=1",
        "part=2",
    }
    assert {
        Path(file).parent.name for file in table.read(at_scale.range(4, 5)).inputFiles()
    } == {"part=1"}
    assert _read_sorted_ids(table) == [*range(10), 18, 27]


def test_rerun_leaves_one_directly_readable_copy_and_archives_previous_output(
    spark, tmp_path
):
    for size in (5, 3):
        # Simulate a new process for each run by resetting the set of paths it is allowed to delete.
        with mock.patch.object(Folder, "_reserved", set()):
            DelimitedTable(spark, str(tmp_path), "export").replace(spark.range(size))
            publish({"numbers": spark.range(size)}, str(tmp_path))

    csv_reader = spark.read.options(
        header=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    assert (
        spark.read.csv(f"{tmp_path}/export", header=True).count()
        == csv_reader.csv(str(tmp_path)).count()
        == 3
    )
    assert list(pd.read_parquet(tmp_path / "numbers").id) == [0, 1, 2]
    assert [
        len(pd.read_parquet(archive_path))
        for archive_path in tmp_path.glob("_superseded/numbers-*")
    ] == [5]


def test_delimited_text_round_trip_is_lossless(spark, tmp_path):
    names = [
        *samples.EDGE_NAMES,
        *map("".join, product(["", *'\0\r\n",\\# a'], repeat=3)),
    ]
    rows = [(name, index, 1 / (index + 3), name) for index, name in enumerate(names)]
    df = spark.createDataFrame(
        rows, "first string, id bigint, share double, last string"
    )
    export = DelimitedTable(spark, str(tmp_path), "export").replace(df).replace(df)

    assert_same_rows(export.read(), df, tolerance=0)
    parsed_names = []
    for path in (tmp_path / "export").rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            parsed_names += [row["last"] for row in csv.DictReader(csv_file)]
    assert sorted(parsed_names) == sorted(name or "" for name in names)


def test_dump_files_are_loaded_exactly_once_with_validation_results(spark, tmp_path):
    rows = [
        (line_id, f"day-{line_id % 2}", line)
        for line_id, line in enumerate(samples.DUMP_LINES)
    ]
    dump_df = samples.create_dataframe(spark, "transaction_dump", rows)
    loader = DumpLoader(spark, str(tmp_path))
    with stop_at_commit("quarantine"), pytest.raises(SimulatedInterruption):
        loader.load(dump_df.where("file_name = 'day-0'"))

    verdicts = to_pandas(
        loader.load(dump_df).load(dump_df).verdicts(), "line_id"
    ).verdict

    assert list(verdicts) == [
        verdict for verdict in samples.DUMP_LINES.values() if verdict
    ]
    quarantined = dict(loader.quarantine.read().select("raw_line", "verdict").collect())
    assert quarantined == {
        line: verdict
        for line, verdict in samples.DUMP_LINES.items()
        if verdict not in (None, "ok")
    }


def test_risk_table_upsert_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    table = PublishedTable(spark, str(tmp_path), "risk_table")
    scoring.risk_table_upsert(spark, odd_dir, str(tmp_path))
    merged_files = table.read().inputFiles()

    rerun_result = to_pandas(scoring.risk_table_upsert(spark, odd_dir, str(tmp_path)))

    assert (
        set(rerun_result.outcome) == {"kept"}
        and table.read().inputFiles() == merged_files
    )
    assert_same_rows(
        table.read(),
        run_sql(odd_dir, risk_sql(eligible_sql(status=f"({MERGED_STATUS})"))),
    )


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": None}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
