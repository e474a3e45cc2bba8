"""Tests for late data handling and exactly-once recovery in streaming jobs and incremental refreshes."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from holdfast.operators.feature_store import FeatureStore
from holdfast.operators.window_store import WindowStore
from holdfast.plans import features, streams
from holdfast.plans.inputs import load_merchant_transactions
from holdfast.streaming.feed import FileSource
from holdfast.streaming.pauses import GapStats, SilenceSpells
from holdfast.streaming.statuses import StatusChanges
from holdfast.streaming.totals import EligibleLog
from tests import samples
from tests.comparing import assert_same_rows, run_sql
from tests.stopping import SimulatedInterruption, stop_at_commit
from tests.test_queries_match_sql import SQL_BY_QUERY


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes a landing file, processes it with a new job instance and collects the result."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(
        job_cls, rows: list[tuple], table: str = "consolidated_transactions"
    ) -> list:
        pq.write_table(
            samples.make_arrow_table(table, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        job = job_cls(
            samples.create_dataframe(spark, "merchant_status", samples.EDGE_STATUS),
            str(tmp_path),
        )
        return job.catch_up(
            FileSource(
                spark,
                str(landing_dir),
                samples.create_dataframe(spark, table, []).schema,
            )
        ).collect()

    return write_and_process


@pytest.mark.parametrize(
    "job, table",
    [
        (streams.stream_lifetime_totals, "lifetime_totals"),
        (streams.stream_daily_activity, "daily_activity"),
        (streams.stream_window_activity, "windows"),
        (streams.stream_gap_stats, "gap_stats"),
        (streams.stream_silence_spells, "silence_spells"),
        (streams.stream_risk_scores, "risk_scores"),
        (streams.stream_status_upsert, "quarantine"),
        (features.feature_refresh, "months"),
    ],
)
def test_job_resumes_after_interruption_in_second_batch(
    spark, odd_dir, tmp_path, job, table
):
    with stop_at_commit(table, version=2), pytest.raises(
        (SimulatedInterruption, StreamingQueryException), match="stopped"
    ):
        job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)), run_sql(odd_dir, SQL_BY_QUERY[job])
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (streams.stream_lifetime_totals, "lifetime_totals"),
        (streams.stream_daily_activity, "daily_activity"),
    ],
)
def test_batch_published_before_interruption_is_counted_once(
    spark, odd_dir, tmp_path, job, table
):
    with stop_at_commit(table, version=2, publish=True), pytest.raises(
        StreamingQueryException
    ):
        job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)), run_sql(odd_dir, SQL_BY_QUERY[job])
    )


def test_restart_appends_only_new_files_and_preserves_duplicate_rows(deliver):
    payment = (1, "2024-01-01", 5)
    post_churn_payment = (2, "2024-06-01", 5)
    assert len(deliver(EligibleLog, [post_churn_payment])) == 0
    assert len(deliver(EligibleLog, [payment, payment])) == 2
    assert len(deliver(EligibleLog, [payment])) == 3


def test_late_row_splits_longest_gap(deliver):
    assert deliver(GapStats, [(1, "2024-01-01", 1), (1, "2024-01-11", 1)]) == [
        (1, 1, 10, 10.0)
    ]
    assert deliver(GapStats, [(1, "2024-01-04 12:00", 1)]) == [(1, 2, 6, 4.5)]


def test_inactivity_alert_opens_closes_and_is_retracted(deliver):
    def ingest_and_get_alerts(*rows: tuple) -> list[tuple]:
        return [
            (row.resumed_at is None, row.silent_days)
            for row in deliver(SilenceSpells, list(rows))
        ]

    assert (
        ingest_and_get_alerts((1, "2024-01-01", 1), (10, "2024-01-31 23:59", 1)) == []
    )
    assert ingest_and_get_alerts((10, "2024-02-01", 1)) == [(True, 31)]
    assert ingest_and_get_alerts((1, "2024-02-10", 1)) == [(False, 40)]
    assert ingest_and_get_alerts((1, "2024-01-20", 1)) == []


def test_stale_upsert_does_not_restore_deleted_merchant(deliver):
    apply_changes = partial(deliver, StatusChanges, table="status_updates")
    apply_changes([(2, "2024-01-02", "delete", 1)])
    merchants = apply_changes([(1, "2024-01-01", "upsert", 1, "back", "active")])
    assert sorted(row.merchant_id for row in merchants) == list(range(2, 11))


def test_row_ages_out_of_each_window_as_event_time_advances(spark, tmp_path):
    store = WindowStore(spark, str(tmp_path))
    counts = []
    ages = [
        timedelta(days=8, microseconds=-1),
        timedelta(days=8),
        timedelta(days=31),
        timedelta(days=181),
    ]
    batches = [
        (2, None, 1),
        (1, samples.NOW, 1),
        *[(2, samples.NOW + age, 1) for age in ages],
    ]
    for batch_id, row in enumerate(batches):
        batch_df = samples.create_dataframe(spark, "consolidated_transactions", [row])
        store.apply(batch_df, batch_id)
        counts += [
            tuple(windows[1:6])
            for windows in store.windows.read().where("lctn_id = 1").collect()
        ]

    assert counts == [
        (1, 1, 1, 1, 0),
        (1, 1, 1, 1, 0),
        (0, 1, 1, 1, 0),
        (0, 0, 1, 1, 1),
        (0, 0, 0, 0, 0),
    ]
    assert store.history.batches() == [2, 3, 4, 5]


def test_incremental_features_match_full_rebuild_with_late_rows(
    at_scale, odd_dir, tmp_path
):
    ledger = load_merchant_transactions(at_scale, odd_dir)
    quarter = F.quarter("tran_dt") + 4 * (F.year("tran_dt") - 2024) + 1
    arrival_batch = F.when(
        (F.hash("tran_am") % 20 != 0) & (quarter >= 0), quarter
    ).otherwise(4)
    for batch_id in range(5):
        store = FeatureStore(at_scale, str(tmp_path))
        store.log(
            ledger.transactions.where(F.least(arrival_batch, F.lit(4)) == batch_id),
            batch_id,
        )
        stored_df = store.refresh(ledger.merchants)

    assert_same_rows(
        stored_df.select(*features.MATRIX_COLUMNS),
        run_sql(odd_dir, SQL_BY_QUERY[features.feature_matrix]),
    )


def test_late_row_does_not_rewrite_other_month_partitions(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.log(
        samples.create_dataframe(
            spark, "consolidated_transactions", samples.EDGE_TRANSACTIONS
        ),
        0,
    )
    initial_paths = set(store.history.locations())
    store.log(
        samples.create_dataframe(
            spark, "consolidated_transactions", [(1, "2024-02-02", 1)]
        ),
        1,
    )

    assert [
        Path(path).name for path in set(store.history.locations()) ^ initial_paths
    ] == [f"part={12 * 2024 + 2}"]


def test_each_nightly_refresh_matches_full_rebuild(spark, tmp_path):
    status_by_id = {row[0]: row for row in samples.EDGE_STATUS}
    backlog = {
        "consolidated_transactions": [
            (*row, samples.NOW) for row in samples.EDGE_TRANSACTIONS
        ]
    }
    data_dir = samples.write_tables(tmp_path / "data", backlog)
    output_dir = f"{tmp_path}/output"
    nightly_updates = [
        ([], []),
        # A far-future load time, a first status for a merchant with existing rows, and a mid-month churn.
        (
            [(1, "2024-07-02", 3, "2099-01-01")],
            [(99, "new", "active", None), (1, "leaves", "churn", "2024-06-10")],
        ),
        # A null load time, a cleared churn cutoff, and a null label for the most recently active merchant,
        # which moves the reference time backwards.
        (
            [(3, "2024-01-05", 4, None), (9, None, 1, samples.NOW)],
            [(9, "back", "active", None), (99, "new", None)],
        ),
    ]
    for night, (rows, status_changes) in enumerate(nightly_updates):
        status_by_id |= {row[0]: row for row in status_changes}
        status_table = samples.make_arrow_table(
            "merchant_status", [*status_by_id.values()]
        )
        pq.write_table(status_table, f"{data_dir}/merchant_status.parquet")
        _write_transactions_file(data_dir, f"night-{night}", rows)
        if night == 1:
            with stop_at_commit("months", version=2), pytest.raises(
                SimulatedInterruption
            ):
                features.nightly_feature_refresh(spark, data_dir, output_dir)
        expected = run_sql(data_dir, SQL_BY_QUERY[features.feature_matrix])
        assert_same_rows(
            features.nightly_feature_refresh(spark, data_dir, output_dir), expected
        )

    # Empty an already ingested source file; the result would change if it were reprocessed.
    _write_transactions_file(data_dir, "part-0", [])
    assert_same_rows(
        features.nightly_feature_refresh(spark, data_dir, output_dir), expected
    )


@pytest.mark.parametrize(
    "job", [streams.stream_lifetime_totals, streams.stream_daily_activity]
)
def test_backfill_resumes_as_source_files_are_added(spark, tmp_path, job):
    data_dir = samples.write_tables(
        tmp_path / "data", {"merchant_status": samples.EDGE_STATUS}
    )
    for file_index in range(4):
        _write_transactions_file(
            data_dir, f"part-{file_index}", samples.EDGE_TRANSACTIONS[file_index::4]
        )
        assert_same_rows(
            job(spark, data_dir, f"{tmp_path}/output"),
            run_sql(data_dir, SQL_BY_QUERY[job]),
        )
        assert (
            len(list(tmp_path.glob("output/checkpoint/commits/[0-9]*")))
            >= 3 + file_index
        )


def test_merchant_that_becomes_hot_key_is_distributed_across_tasks(at_scale, tmp_path):
    data_dir = samples.write_tables(tmp_path, {"consolidated_transactions": []})
    job = EligibleLog(
        samples.create_dataframe(at_scale, "merchant_status", samples.EDGE_STATUS),
        f"{tmp_path}/output",
    )
    source = FileSource.of_table(
        at_scale, f"{data_dir}/consolidated_transactions.parquet"
    )
    job.catch_up(source)
    for file_index in range(4):
        _write_transactions_file(
            data_dir, f"rush-{file_index}", [(1, "2024-01-01", 5)] * 50
        )

    rows_per_task = job.catch_up(source).groupBy(F.input_file_name()).count()
    assert [row["count"] for row in rows_per_task.collect()] == [50] * 4


def _write_transactions_file(data_dir: str, name: str, rows: list[tuple]) -> None:
    table_dir = Path(data_dir, "consolidated_transactions.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        samples.make_arrow_table("consolidated_transactions", rows),
        table_dir / f"{name}.parquet",
    )
