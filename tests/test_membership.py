"""Test that join prefilters drop unmatched rows before the shuffle and keep every matching row."""

from __future__ import annotations

from holdfast.functions.membership import bloom_semi_join
from holdfast.operators import feature_store
from holdfast.plans import features
from tests.comparing import assert_same_rows, run_sql
from tests.test_queries_match_sql import SQL_BY_QUERY


def test_prefilter_drops_rows_when_merchants_exceed_in_list_limit(spark):
    transactions = spark.range(40_000).selectExpr("id % 20000 AS lctn_id")
    merchants = spark.range(0, 20_000, 10).toDF("lctn_id")
    filtered_keys = [
        key
        for (key,) in feature_store._prefilter_by_merchant(
            transactions, merchants
        ).collect()
    ]

    assert (
        sum(key % 10 == 0 for key in filtered_keys) == 4000
        and len(filtered_keys) < 4100
    )


def test_bloom_semi_join_matches_keys_of_different_types(spark):
    assert (
        bloom_semi_join(
            spark.range(10), spark.range(10).selectExpr("int(id) AS id")
        ).count()
        == 10
    )


def test_features_match_sql_with_in_list_filter_disabled(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(feature_store, "NAMED_MERCHANTS", 0)
    job = features.feature_refresh_with_status_changes
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, SQL_BY_QUERY[job]))
