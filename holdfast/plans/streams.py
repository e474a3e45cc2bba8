"""Backfills for the streaming jobs. Each replays an existing table in micro-batches and returns the result.

Rerunning a backfill with the same `output_dir` resumes it and processes newly added files. To process live data
without copying it, start the same job on a `FileSource` that points at the landing directory.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.inputs import load_model, resolve_output_dir
from holdfast.session import run_concurrently
from holdfast.sources.tables import read_status, table_path
from holdfast.streaming.feed import FileSource
from holdfast.streaming.job import StreamJob
from holdfast.streaming.pauses import GapStats, SilenceSpells
from holdfast.streaming.scores import RiskScores
from holdfast.streaming.statuses import StatusChanges
from holdfast.streaming.totals import (
    DailyActivity,
    EligibleLog,
    LifetimeTotals,
    WindowActivity,
)


def _backfill(
    kind: Callable[[DataFrame, str], StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str = "consolidated_transactions",
) -> DataFrame:
    output_path = resolve_output_dir(spark, output_dir)
    job, source = run_concurrently(
        spark,
        lambda: kind(read_status(spark, data_dir), output_path),
        lambda: FileSource.replay(
            spark, table_path(data_dir, table), f"{output_path}/landing"
        ),
    )
    return job.catch_up(source)


def stream_eligible_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label and filter transactions as they arrive, appending each eligible one exactly once."""
    return _backfill(EligibleLog, spark, data_dir, output_dir)


def stream_lifetime_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each merchant's lifetime totals."""
    return _backfill(LifetimeTotals, spark, data_dir, output_dir)


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily transaction count and volume per merchant, updating past days when late rows arrive."""
    return _backfill(DailyActivity, spark, data_dir, output_dir)


def stream_window_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update trailing-window aggregates as the stream's reference time advances."""
    return _backfill(WindowActivity, spark, data_dir, output_dir)


def stream_gap_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each merchant's maximum and average gap between transactions, handling out-of-order rows."""
    return _backfill(GapStats, spark, data_dir, output_dir)


def stream_silence_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on active merchants with no transactions for over 30 days, closing or retracting alerts as rows arrive."""
    return _backfill(SilenceSpells, spark, data_dir, output_dir)


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain active merchants' churn probabilities and risk tiers using the stored forest."""
    return _backfill(
        partial(RiskScores, model=load_model(spark, model_dir or data_dir)),
        spark,
        data_dir,
        output_dir,
    )


def stream_status_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply status updates as they arrive, handling duplicates and out-of-order delivery."""
    return _backfill(StatusChanges, spark, data_dir, output_dir, "status_updates")
