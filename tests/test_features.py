"""Test merchant features against hand-computed values, with alternative column types and physical plan checks."""

from __future__ import annotations

import statistics
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from holdfast.operators.features import FEATURES, build_merchant_features
from holdfast.operators.ledger import MerchantTransactions
from holdfast.plans.features import (
    feature_matrix,
    features_with_cutoff,
    monthly_feature_snapshots,
)
from holdfast.plans.inputs import load_features
from holdfast.sources.published import read_published
from holdfast.sources.stored import VersionedTable
from holdfast.sources.tables import STATUS, TRANSACTIONS, SchemaError, conform_to_schema
from tests import samples
from tests.comparing import assert_same_rows, to_pandas, get_physical_plan

MERCHANTS = [1, 2, 3, 4, 5, 8, 9, 10]

# Computed by hand from samples.EDGE_TRANSACTIONS, one value per merchant in MERCHANTS.
EXPECTED = {
    "days_since_last_tx": [0, 122, 20, 1, 11, 26, 91, 365],
    "recency_ratio": [0, 11.090909, 0, 1, 0.215686, 5.2, 0, 0],
    "max_gap_days": [89, 10, 0, 0, 50, 4, 0, 0],
    "avg_inter_tx_days": [18, 10, 0, 0, 50, 4, 0, 0],
    "tx_count": [11, 2, 1, 3, 2, 0, 1, 2],
    "tx_frequency": [0.06044, 0.015038, 0.047619, 1.5, 0.032258, 0, 0.01087, 0.005464],
    "active_days": [11, 2, 1, 3, 2, 2, 1, 1],
    "tx_count_7d": [2, 0, 0, 3, 0, 0, 0, 0],
    "tx_count_30d": [4, 0, 1, 3, 1, 0, 0, 0],
    "tx_count_90d": [8, 0, 1, 3, 2, 0, 0, 0],
    "tx_count_180d": [10, 2, 1, 3, 2, 0, 1, 0],
    "tx_count_trend_30d": [2, 0, 1, 3, 1, 0, 0, 0],
    "total_tx_amount": [2047, 40, 50, 60, -1, 0, 5, 10],
    "avg_tx_amount": [186.090909, 20, 50, 20, -0.5, 0, 5, 5],
    "amount_cv": [1.704687, 0.673435, 0, 0.47619, 4.242641, 0, 0, 0.707107],
    "amount_per_active_day": [170.583333, 13.333333, 25, 15, -0.333333, 0, 2.5, 5],
    "vol_last_7d": [3, 0, 0, 60, 0, 0, 0, 0],
    "vol_last_30d": [15, 0, 50, 60, 4, 0, 0, 0],
    "vol_last_90d": [255, 0, 50, 60, -1, 0, 0, 0],
    "vol_last_180d": [1023, 40, 50, 60, -1, 0, 5, 0],
    "vol_prev_30d": [48, 0, 0, 0, 0, 0, 0, 0],
    "volume_trend_30d": [-33, 0, 50, 60, 4, 0, 0, 0],
    "ratio_30d_90d": [0.058594, 0, 0.980392, 0.983607, 0, 0, 0, 0],
    "ratio_90d_180d": [0.249023, 0, 0.980392, 0.983607, 0, 0, 0, 0],
    "rolling_volatility": [318.931483, 14.142136, 0, 10, 6.363961, 0, 0, 4.242641],
    "tenure_days": [181, 132, 20, 1, 61, 30, 91, 365],
    "label": [0, 1, 0, 0, 0, 0, 0, 1],
}


def _create_source_dataframes(spark, transactions=samples.EDGE_TRANSACTIONS):
    status = samples.create_dataframe(spark, "merchant_status", samples.EDGE_STATUS)
    return (
        samples.create_dataframe(spark, "consolidated_transactions", transactions),
        status,
    )


@pytest.mark.parametrize(
    "hot_merchants", [[], [1, 2, 4, 8, 9, 10]], ids=["sorted", "by day"]
)
def test_features_match_hand_computed_values(spark, hot_merchants):
    ledger = MerchantTransactions.of(*_create_source_dataframes(spark))
    ledger.hot_merchants = hot_merchants
    actual = to_pandas(build_merchant_features(ledger), "lctn_id")

    assert list(actual.index) == MERCHANTS
    assert list(EXPECTED) == [*FEATURES, "label"]
    assert set(actual.reference_date) == {samples.NOW}
    for column, expected in EXPECTED.items():
        assert list(actual[column]) == pytest.approx(expected, abs=1e-6), column


@pytest.mark.parametrize("hot_merchants", [[], [1, 3]], ids=["sorted", "by day"])
def test_volatility_is_numerically_stable_for_large_amounts(spark, hot_merchants):
    timestamps = [samples.NOW - timedelta(days=7 * week) for week in range(40)]
    low_variance_amounts = [
        Decimal("9999999.90") + Decimal(week % 7) / 100 for week in range(40)
    ]
    rows = [(1, ts, "1234567.89") for ts in timestamps] + [
        (3, *pair) for pair in zip(timestamps, low_variance_amounts)
    ]
    ledger = MerchantTransactions.of(*_create_source_dataframes(spark, rows))
    ledger.hot_merchants = hot_merchants
    volatility = to_pandas(
        build_merchant_features(ledger), "lctn_id"
    ).rolling_volatility

    assert volatility[1] == 0
    assert volatility[3] == pytest.approx(
        float(statistics.stdev(low_variance_amounts)), rel=1e-6
    )


def test_accepts_string_keys_double_amounts_and_uppercase_columns(spark):
    transactions, status = _create_source_dataframes(spark)
    raw_transactions = transactions.select(
        F.col("lctn_id").cast("string").alias("LCTN_ID"),
        F.col("tran_dt").alias("TRAN_DT"),
        F.coalesce(F.col("tran_am").cast("double"), F.lit(float("nan"))).alias(
            "TRAN_AM"
        ),
    )
    raw_status = status.withColumn("merchant_id", status.merchant_id.cast("string"))
    ledger = MerchantTransactions.of(
        conform_to_schema(raw_transactions, TRANSACTIONS, "payments"),
        conform_to_schema(raw_status, STATUS, "status"),
    )
    ledger.hot_merchants = ["1"]

    actual = build_merchant_features(ledger).withColumn(
        "lctn_id", F.col("lctn_id").cast("bigint")
    )
    assert_same_rows(
        actual, build_merchant_features(MerchantTransactions.of(transactions, status))
    )


def test_churn_timestamp_cutoff_keeps_earlier_same_day_transactions(spark):
    timestamps = [
        "2024-03-01",
        "2024-03-01 09:00",
        "2024-03-01 18:00",
        "2024-03-01 18:00:00.000001",
        None,
    ]
    transactions = samples.create_dataframe(
        spark, "consolidated_transactions", [(2, ts, 1) for ts in timestamps]
    )
    status = _create_source_dataframes(spark)[1].withColumn(
        "churned_date", F.expr("TIMESTAMP_NTZ '2024-03-01 18:00:00'")
    )
    (actual,) = features_with_cutoff(
        MerchantTransactions.of(
            transactions, conform_to_schema(status, STATUS, "status")
        )
    ).collect()
    assert (actual.churned_at.hour, actual.churn_day_rows, actual.tx_count) == (
        18,
        2,
        3,
    )


def test_schema_error_lists_all_invalid_columns(spark):
    invalid_df = spark.createDataFrame([], "lctn_id bigint, tran_dt string")
    with pytest.raises(
        SchemaError, match="payments: tran_dt is string.*; tran_am is missing"
    ):
        conform_to_schema(invalid_df, TRANSACTIONS, "payments")


def test_feature_plan_has_one_scan_one_shuffle_and_no_python_udfs(
    spark, small_dir, capsys
):
    plan = get_physical_plan(load_features(spark, small_dir), capsys)

    assert plan.count("Exchange hashpartitioning") == plan.count("FileScan") == 1
    assert "SinglePartition" not in plan
    assert "Python" not in plan
    assert "loaded_at" not in plan


def test_feature_job_publishes_report_and_quarantine(spark, odd_dir, tmp_path):
    matrix = to_pandas(feature_matrix(spark, odd_dir, str(tmp_path)))
    report = read_published(spark, str(tmp_path), "feature_report").first()
    quarantined = to_pandas(read_published(spark, str(tmp_path), "status_quarantine"))

    assert (report.retained, report.churned) == (
        sum(matrix.label == 0),
        sum(matrix.label),
    )
    assert report.churn_rate == f"{matrix.label.mean():.1%}"
    assert report.reference_time == str(samples.NOW)
    assert set(quarantined.verdict) == {"no_id", "conflict", "no_status"}


def test_rerunning_month_overwrites_only_its_partition(spark, odd_dir, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/feature_snapshots")
    initial_snapshots = monthly_feature_snapshots(
        spark, odd_dir, str(tmp_path)
    ).toArrow()
    initial_locations = set(table.locations())

    rerun_snapshots = monthly_feature_snapshots(
        spark, odd_dir, str(tmp_path), months=[date(2024, 3, 1)]
    )

    assert_same_rows(rerun_snapshots, initial_snapshots)
    assert [
        location.rsplit("=")[-1]
        for location in initial_locations - set(table.locations())
    ] == ["2024-03-01"]
