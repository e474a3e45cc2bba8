"""Test shuffle file cleanup, which deep forests rely on after shuffling merchants once for many trees."""

from __future__ import annotations

from pathlib import Path
from holdfast.sources.scratch import materialize, release_shuffles


def test_release_shuffles_deletes_files_of_completed_job(spark):
    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    existing_files = list_shuffle_files()
    df = spark.range(1000).repartition(3).selectExpr("id % 7 AS key").distinct()
    materialized_df = materialize(df)
    assert list_shuffle_files() - existing_files

    release_shuffles(df)
    assert not list_shuffle_files() - existing_files and materialized_df.count() == 7
