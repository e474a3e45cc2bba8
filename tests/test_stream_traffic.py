"""Tests for per-batch shuffle volume in the risk score stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.inputs import load_merchant_transactions, load_model
from holdfast.streaming.scores import RiskScores
from tests.comparing import assert_same_rows
from tests.shuffling import measure_shuffle_writes

NUM_ROWS = 40_000


def _create_transactions(spark: SparkSession, num_merchants: int) -> DataFrame:
    time = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(id))"
    amount = "cast(pmod(hash(id), 100000) / 100 AS decimal(18, 2))"
    return spark.range(NUM_ROWS).selectExpr(
        f"id % {num_merchants} AS lctn_id", f"{time} AS tran_dt", f"{amount} AS tran_am"
    )


def test_large_batch_shuffles_transaction_log_once(spark, odd_dir, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    status_exprs = (
        "'shop' AS merchant_name",
        "'active' AS churn_status",
        "date(NULL) AS churned_date",
    )
    status_df = spark.range(200).selectExpr("id AS merchant_id", *status_exprs)
    job = RiskScores(status_df, str(tmp_path), load_model(spark, odd_dir))
    job.take(_create_transactions(spark, 200), 0)
    shuffled_rows, _ = measure_shuffle_writes(
        spark, lambda: job.take(_create_transactions(spark, 200), 1)
    )

    assert (
        2 * NUM_ROWS <= shuffled_rows < 2.2 * NUM_ROWS and job.result().count() == 200
    )


def test_eligible_transactions_match_join_result(at_scale, odd_dir):
    ledger = load_merchant_transactions(at_scale, odd_dir)
    assert_same_rows(
        ledger.eligible_transactions(),
        ledger.eligible().select(ledger.transactions.columns),
    )
