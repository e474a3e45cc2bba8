"""Merchant population analyses that do not require a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.times import subtract_days
from holdfast.models.rule_tree import fit_rule_tree
from holdfast.operators import activity, sketches
from holdfast.operators.drift import compute_feature_drift
from holdfast.operators.features import (
    build_lifetime_features,
    build_merchant_features,
    with_window_features,
)
from holdfast.operators.ordering import get_top_n
from holdfast.operators.risk import CALL_LIST_SIZE
from holdfast.operators.separation import compute_feature_separation
from holdfast.operators.status import IS_ACTIVE
from holdfast.operators.survival import survival_curve
from holdfast.operators.windows import WINDOW_COLUMNS
from holdfast.plans.inputs import load_features, load_merchant_transactions

DRIFT_DAYS = 90


def quiet_active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 active merchants with the longest inactivity relative to their average transaction gap."""
    merchant_txns = load_merchant_transactions(spark, data_dir)
    recency_df = merchant_txns.with_names(
        build_lifetime_features(merchant_txns).where(IS_ACTIVE).where("gaps > 0")
    ).select(
        "lctn_id",
        "merchant_name",
        "days_since_last_tx",
        "avg_inter_tx_days",
        "recency_ratio",
    )
    ranked_df = get_top_n(
        recency_df,
        [F.round("recency_ratio", 9).desc(), "lctn_id"],
        CALL_LIST_SIZE,
        "quiet_rank",
    )
    return ranked_df.withColumn("quiet_rank", ranked_df.quiet_rank.cast("int"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each start-month cohort, count the merchants that transact in each later month and those that churned."""
    return activity.compute_cohort_retention(
        load_merchant_transactions(spark, data_dir)
        .histories()
        .shrink(activity.trading_months)
    )


def merchant_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve by tenure, treating merchants that have not churned as right-censored."""
    return survival_curve(load_merchant_transactions(spark, data_dir))


def daily_trailing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's trailing counts, volumes and volume trend for every day it had transactions."""
    rolling_totals_df = activity.compute_daily_rolling_totals(
        load_merchant_transactions(spark, data_dir)
        .histories()
        .shrink(activity.sum_days)
    )
    output_columns = [name for name in WINDOW_COLUMNS if name != "tx_count_prev_30d"]
    return with_window_features(rolling_totals_df).select(
        "lctn_id", "tran_day", *output_columns, "volume_trend_30d"
    )


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's class means and univariate AUC. An AUC close to 0 or 1 suggests label leakage."""
    return compute_feature_separation(load_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift over 90 days to indicate when a model needs retraining."""
    merchant_txns = load_merchant_transactions(spark, data_dir)
    baseline_txns = merchant_txns.before(
        subtract_days(merchant_txns.reference_time, DRIFT_DAYS)
    )
    return compute_feature_drift(
        build_merchant_features(baseline_txns), build_merchant_features(merchant_txns)
    )


def churn_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a four-level decision tree that describes churn with interpretable threshold rules."""
    return fit_rule_tree(load_features(spark, data_dir))


def approx_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's count of distinct transaction timestamps in bounded memory."""
    return sketches.estimate_distinct_timestamps(
        load_merchant_transactions(spark, data_dir).eligible()
    )


def approx_trading_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct merchant count in each trailing window for every day with transactions."""
    return sketches.estimate_trailing_merchant_counts(
        load_merchant_transactions(spark, data_dir).eligible()
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of every feature per class, for checking ranges before training."""
    return sketches.estimate_feature_percentiles(load_features(spark, data_dir))
