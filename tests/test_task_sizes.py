"""Test that the task count scales with table size so that rows per task stay bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.ledger import MerchantTransactions
from holdfast.session import HOT_KEY_ROWS, TASK_ROWS
from holdfast.streaming.pauses import GapStats

MAX_ROWS_PER_TASK = 500


@pytest.fixture(scope="module")
def cramped(spark) -> SparkSession:
    session = spark.newSession()
    session.conf.set(TASK_ROWS.key, str(MAX_ROWS_PER_TASK))
    session.conf.set(HOT_KEY_ROWS.key, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def _create_transactions(
    spark: SparkSession, num_rows: int, merchant: str = "id DIV 10"
) -> DataFrame:
    time = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 10 * 3))"
    return spark.range(num_rows).selectExpr(
        f"{merchant} AS lctn_id", f"{time} AS tran_dt", "1.00 AS tran_am"
    )


def _create_merchant_status(spark: SparkSession) -> DataFrame:
    status_exprs = (
        "'shop' AS merchant_name",
        "'active' AS churn_status",
        "date(NULL) AS churned_date",
    )
    return spark.range(1000).selectExpr("id AS merchant_id", *status_exprs)


def _max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_gap_stats_partitions_are_bounded_on_ingest_and_read(cramped, tmp_path):
    job = GapStats(_create_merchant_status(cramped), str(tmp_path))
    daily_df = job.arrivals(
        MerchantTransactions(_create_transactions(cramped, 5000), job.merchants)
    )
    stored_df = job.stretches.upsert(daily_df, 0).read(job.merchants.select("lctn_id"))

    assert (
        _max_partition_rows(daily_df) < 2 * MAX_ROWS_PER_TASK
        and _max_partition_rows(stored_df) < 2 * MAX_ROWS_PER_TASK
    )
    assert stored_df.count() == 5000


def test_merchant_exceeding_task_row_limit_is_hot_key_despite_small_share(cramped):
    transactions = _create_transactions(
        cramped, 10_000, merchant="if(id < 600, 7, id DIV 10)"
    )
    assert MerchantTransactions.of(
        transactions, _create_merchant_status(cramped)
    ).hot_merchants == [7]


@pytest.mark.parametrize("size", [2500, 10_000])
def test_histories_are_sorted_in_bounded_partitions(cramped, size):
    assert (
        _max_partition_rows(
            MerchantTransactions.of(
                _create_transactions(cramped, size), _create_merchant_status(cramped)
            )
            .histories()
            .ordinary
        )
        < 2 * MAX_ROWS_PER_TASK
    )
