"""Test that monthly snapshots stay partitioned by merchant and use the correct cutoff."""

from __future__ import annotations

import re

from holdfast.operators.ledger import MerchantTransactions
from holdfast.operators.snapshots import build_monthly_snapshots
from tests import samples


def _create_ledger(spark) -> MerchantTransactions:
    status = [(1, "stays", "active", None), (2, "left", "churn", "2024-01-01")]
    rows = [
        (1, "2024-01-10", 1),
        (2, "2024-01-31", 1),
        (2, "2024-02-15", 1),
        (1, "2024-03-10", 1),
    ]
    unmatched_rows = [(merchant_id, "2024-01-05", 1) for merchant_id in range(100, 120)]
    transactions = samples.create_dataframe(
        spark, "consolidated_transactions", rows + unmatched_rows
    )
    return MerchantTransactions.of(
        transactions, samples.create_dataframe(spark, "merchant_status", status)
    )


def test_snapshots_are_not_reshuffled_by_month(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    build_monthly_snapshots(_create_ledger(session)).explain()

    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)", capsys.readouterr().out
    )
    assert shuffle_keys and not any("month_end" in keys for keys in shuffle_keys)


def test_snapshot_cutoff_is_last_eligible_transaction_of_month(spark):
    rows = build_monthly_snapshots(_create_ledger(spark)).collect()
    assert sorted((row.snapshot_month.month, row.tenure_days) for row in rows) == [
        (1, 0),
        (3, 60),
    ]
