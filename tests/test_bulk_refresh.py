"""Test that bulk loads shuffle the transaction log once and support later incremental refreshes."""

from __future__ import annotations

from pyspark.sql import functions as F

from holdfast.operators import spans
from holdfast.operators.feature_store import FeatureStore
from holdfast.operators.skew import SkewSplit
from holdfast.plans import features
from holdfast.plans.inputs import load_merchant_transactions
from tests.comparing import assert_same_rows, run_sql
from tests.shuffling import measure_shuffle_writes
from tests.test_queries_match_sql import SQL_BY_QUERY


def test_bulk_load_shuffles_transactions_once(spark, tmp_path):
    num_rows = 40_000
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, int(id DIV 10))"
    transactions = spark.range(num_rows).selectExpr(
        "id % 200 AS lctn_id", f"{timestamp_expr} AS tran_dt", "1.00 AS tran_am"
    )
    merchants = spark.range(200).selectExpr(
        "id AS lctn_id", "'active' AS churn_status", "date(NULL) AS churned_date"
    )
    store = FeatureStore(spark, str(tmp_path))
    shuffle_records, _ = measure_shuffle_writes(
        spark, lambda: (store.log(transactions, 0), store.refresh(merchants))
    )

    assert num_rows <= shuffle_records < 1.1 * num_rows
    assert store.features.read().agg(F.sum("tx_count")).first()[0] == num_rows


def test_incremental_refresh_with_new_statuses_after_bulk_loads(
    at_scale, odd_dir, tmp_path
):
    ledger = load_merchant_transactions(at_scale, odd_dir)
    store = FeatureStore(at_scale, str(tmp_path))
    bucket = F.pmod(F.hash("tran_dt", "tran_am"), 20)
    merchant_subset = ledger.merchants.where("lctn_id % 2 = 0")
    batches = [
        (bucket < 9, merchant_subset),
        (bucket.between(9, 18), merchant_subset),
        (bucket == 19, ledger.merchants),
    ]
    for batch_id, (batch_filter, merchants) in enumerate(batches):
        store.log(ledger.transactions.where(batch_filter), batch_id)
        refreshed_df = store.refresh(merchants)

    assert_same_rows(
        refreshed_df.select(*features.MATRIX_COLUMNS),
        run_sql(odd_dir, SQL_BY_QUERY[features.feature_matrix]),
    )


def test_hot_merchant_shuffle_size_is_bounded_by_distinct_timestamps(spark):
    timestamp_expr = (
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(id)) AS tran_dt"
    )
    transactions = spark.range(40_000).selectExpr(
        "id DIV 40000 AS lctn_id", timestamp_expr, "hash(id) % 100000 * 0.01 AS tran_am"
    )
    _, baseline_bytes = measure_shuffle_writes(
        spark, transactions.select("lctn_id", "tran_dt").distinct().count
    )
    _, span_bytes = measure_shuffle_writes(
        spark,
        spans.summarize_spans(
            SkewSplit.of(transactions, "lctn_id", [0]), ["lctn_id"]
        ).collect,
    )

    assert 0 < span_bytes < 2 * baseline_bytes
