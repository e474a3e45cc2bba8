"""Queries for the feature table, its components, incremental refreshes and monthly snapshots."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns, zero_if_null
from holdfast.functions.text import percent_text
from holdfast.functions.times import (
    subtract_days,
    max_timestamp_string,
    start_of_day,
    timestamp_literal,
)
from holdfast.operators import activity, features, spans
from holdfast.operators.feature_store import FeatureStore
from holdfast.operators.features import FEATURES, build_merchant_features
from holdfast.operators.ledger import MerchantTransactions, churn_cutoff
from holdfast.operators.sampling import count_classes
from holdfast.operators.snapshots import build_monthly_snapshots
from holdfast.operators.status import get_labelled_merchants, get_rejected_status_rows
from holdfast.operators.status_store import StatusStore
from holdfast.operators.windows import with_window_flags, sum_windows
from holdfast.plans.inputs import load_merchant_transactions, resolve_output_dir
from holdfast.session import run_concurrently
from holdfast.sources import tables
from holdfast.sources.published import PublishedTable
from holdfast.sources.scratch import materialize
from holdfast.sources.stored import VersionedTable
from holdfast.streaming.feed import FileSource
from holdfast.streaming.scores import CurrentFeatures

log = logging.getLogger(__name__)

MATRIX_COLUMNS = ("lctn_id", *FEATURES, "label")
MAX_PRICE = 1e15
RECENT_LOAD_DAYS = 30


def publish_features(
    merchant_txns: MerchantTransactions, status: DataFrame, folder: str
) -> DataFrame:
    """Publish `features`, `status_quarantine` and the one-row `feature_report`; return the stored features."""
    spark = status.sparkSession
    features_table, quarantine_table, report_table = (
        PublishedTable(spark, folder, name)
        for name in ("features", "status_quarantine", "feature_report")
    )
    run_concurrently(
        spark,
        lambda: features_table.replace(build_merchant_features(merchant_txns)),
        lambda: quarantine_table.replace(
            get_rejected_status_rows(status, merchant_txns.merchants)
        ),
    )
    report_columns = alias_columns(
        churn_rate=percent_text(F.expr("try_divide(churned, retained + churned)")),
        reference_time=merchant_txns.reference_time.cast("string"),
    )
    report_table.replace(
        count_classes(features_table.read()).select("*", *report_columns)
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Published features to %s: %s", folder, report_table.read().first().asDict()
        )
    return features_table.read()


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish a table of 26 features and a churn label per merchant from transactions and statuses."""
    status_df = tables.read_status(spark, data_dir)
    merchant_txns = MerchantTransactions.of(
        tables.read_transactions(spark, data_dir), status_df
    )
    return publish_features(
        merchant_txns, status_df, resolve_output_dir(spark, output_dir)
    ).select(*MATRIX_COLUMNS)


def features_with_cutoff(merchant_txns: MerchantTransactions) -> DataFrame:
    """Return the feature matrix with each merchant's churn time and the count of rows a date-only cutoff would drop."""
    is_on_churn_day = F.col("tran_dt") > start_of_day(churn_cutoff().cast("date"))
    churn_day_counts_df = (
        merchant_txns.eligible().where(is_on_churn_day).groupBy("lctn_id").count()
    )
    cutoffs_df = merchant_txns.merchants.select(
        "lctn_id", churn_cutoff().alias("churned_at")
    ).join(churn_day_counts_df, "lctn_id", "left")
    columns = (
        "lctn_id",
        "churned_at",
        zero_if_null("count").alias("churn_day_rows"),
        *FEATURES,
        "label",
    )
    return (
        build_merchant_features(merchant_txns)
        .join(cutoffs_df, "lctn_id")
        .select(*columns)
    )


def transaction_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible transaction with its age in days and trailing-window flags."""
    merchant_txns = load_merchant_transactions(spark, data_dir)
    reference_time = merchant_txns.reference_time
    return with_window_flags(
        merchant_txns.eligible().select(*tables.TRANSACTIONS), reference_time
    )


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps between each merchant's consecutive transactions."""
    return activity.compute_transaction_gaps(
        load_merchant_transactions(spark, data_dir).histories()
    )


def lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's total and mean amount, transaction count, and first and last transaction times."""
    lifetime_df = activity.aggregate_lifetime_stats(
        load_merchant_transactions(spark, data_dir).eligible()
    )
    return features.with_amounts(lifetime_df).select(*features.LIFETIME_COLUMNS)


def recency_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since each merchant's last and first transaction, as of the latest timestamp in the data."""
    merchant_txns = load_merchant_transactions(spark, data_dir)
    reference_time = merchant_txns.reference_time
    recency_df = features.with_recency_and_tenure(
        activity.aggregate_lifetime_stats(merchant_txns.eligible()).withColumn(
            "reference_date", reference_time
        )
    )
    return recency_df.select(
        "lctn_id", "reference_date", "days_since_last_tx", "tenure_days"
    )


def window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's transaction count and volume per trailing window, with cross-window trends and ratios."""
    merchant_txns = load_merchant_transactions(spark, data_dir)
    reference_time = merchant_txns.reference_time
    return features.with_window_features(
        sum_windows(merchant_txns.eligible(), reference_time)
    )


def gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, maximum and mean of the gaps between each merchant's transactions."""
    lifetime_df = spans.summarize_spans(
        load_merchant_transactions(spark, data_dir).histories()
    )
    return features.with_gap_stats(lifetime_df).select(*features.GAP_COLUMNS)


def activity_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's count of distinct transaction timestamps and the standard deviation of its amounts."""
    lifetime_df = spans.summarize_spans(
        load_merchant_transactions(spark, data_dir).histories()
    )
    return features.with_volatility(lifetime_df).select(
        "lctn_id", "active_days", "rolling_volatility"
    )


def derived_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratio features normalized by each merchant's own history, leaving undefined values null."""
    lifetime_df = features.build_lifetime_features(
        load_merchant_transactions(spark, data_dir)
    )
    return lifetime_df.select(
        "lctn_id", "tx_frequency", "recency_ratio", "amount_cv", "amount_per_active_day"
    )


def calendar_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features with transaction timestamps truncated to midnight, so the time of day has no effect."""
    merchant_txns = load_merchant_transactions(spark, data_dir)
    truncated_df = merchant_txns.transactions.withColumn(
        "tran_dt", start_of_day(F.col("tran_dt").cast("date"))
    )
    return build_merchant_features(
        MerchantTransactions(truncated_df, merchant_txns.merchants)
    ).select(*MATRIX_COLUMNS)


def customer_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same features from the `customer` and `orders` tables, without labels or a churn cutoff."""
    orders_schema = {
        "o_custkey": tables.KEY,
        "o_orderdate": "timestamp_ntz",
        "o_totalprice": "double",
    }
    orders_df = tables.read_table(spark, data_dir, "orders", orders_schema).toDF(
        *tables.TRANSACTIONS
    )
    amount = F.when(F.abs("tran_am") < MAX_PRICE, orders_df.tran_am).cast(tables.MONEY)
    customers_df = tables.read_table(
        spark, data_dir, "customer", {"c_custkey": tables.KEY}
    ).toDF("lctn_id")
    customer_txns = MerchantTransactions.without_labels(
        orders_df.withColumn("tran_am", amount), customers_df
    )
    return build_merchant_features(customer_txns).select(
        F.col("lctn_id").alias("c_custkey"), *FEATURES
    )


def _split_into_deliveries(transactions_df: DataFrame) -> dict[int, DataFrame]:
    """Split transactions by load time into three batches: the backlog, the last 30 days and the latest load."""
    max_loaded_at = timestamp_literal(
        transactions_df.agg(max_timestamp_string("loaded_at")).first()[0]
    )
    loaded_at = transactions_df.loaded_at
    backlog_end = subtract_days(max_loaded_at, RECENT_LOAD_DAYS)
    return {
        1: transactions_df.where(loaded_at.isNull() | (loaded_at <= backlog_end)),
        2: transactions_df.where(
            (loaded_at > backlog_end) & (loaded_at < max_loaded_at)
        ),
        3: transactions_df.where(loaded_at == max_loaded_at),
    }


def _process_deliveries(
    spark: SparkSession,
    folder: str,
    deliveries: dict[int, DataFrame],
    merchants_after: Callable[[int], DataFrame],
) -> DataFrame:
    """Apply each batch not yet recorded in `features_by_delivery`, so runs are resumable and idempotent."""
    store = FeatureStore(spark, folder)
    history_table = VersionedTable(spark, f"{folder}/features_by_delivery")
    for batch_id, batch_df in deliveries.items():
        if not history_table.has_applied(batch_id):
            tasks = partial(store.log, batch_df, batch_id), partial(
                merchants_after, batch_id
            )
            _, merchants_df = run_concurrently(spark, *tasks)
            history_table.append(
                store.refresh(merchants_df).select(
                    F.lit(batch_id).alias("delivery"), *MATRIX_COLUMNS
                ),
                batch_id,
            )
    return history_table.read()


def feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a feature store incrementally from three batches and return its features after each.

    The batches are the backlog, the loads of the last 30 days, and the latest load.
    """
    deliveries = _split_into_deliveries(
        tables.read_loaded_transactions(spark, data_dir)
    )
    merchants_df = materialize(
        get_labelled_merchants(tables.read_status(spark, data_dir))
    )
    return _process_deliveries(
        spark,
        resolve_output_dir(spark, output_dir),
        deliveries,
        lambda batch_id: merchants_df,
    )


def feature_refresh_with_status_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh a feature store incrementally from four batches of transactions and status updates.

    The first three contain the transactions of `feature_refresh`. The last three each contain a third of the updates.
    """
    folder = resolve_output_dir(spark, output_dir)
    updates_df = tables.read_status_updates(spark, data_dir)
    transactions_df = tables.read_loaded_transactions(spark, data_dir)
    status_store = StatusStore(spark, folder).start_from(
        tables.read_status(spark, data_dir)
    )

    def refresh_merchants(batch_id: int) -> DataFrame:
        if batch_id > 1:
            status_store.merge(
                updates_df.where(2 + F.pmod("update_id", 3) == batch_id), batch_id
            )
        return get_labelled_merchants(status_store.current())

    return _process_deliveries(
        spark,
        folder,
        _split_into_deliveries(transactions_df) | {4: transactions_df.limit(0)},
        refresh_merchants,
    )


def nightly_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the published `features` table from the current statuses and any new transaction files.

    Progress is tracked per file, so load times are ignored. Files must be complete on arrival and must not change.
    """
    folder = resolve_output_dir(spark, output_dir)
    source = FileSource.of_table(
        spark, tables.table_path(data_dir, "consolidated_transactions")
    )
    refreshed_df = CurrentFeatures(
        tables.read_status(spark, data_dir), f"{folder}/store"
    ).catch_up(source)
    return (
        PublishedTable(spark, folder, "features")
        .replace(refreshed_df.drop("profile"))
        .read()
        .select(*MATRIX_COLUMNS)
    )


def monthly_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Collection[date] | None = None,
) -> DataFrame:
    """Backfill `feature_snapshots` with month-end features. If `months` is given, recompute only those months."""
    table = VersionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/feature_snapshots"
    )
    snapshots_df = build_monthly_snapshots(
        load_merchant_transactions(spark, data_dir), months
    )
    return table.replace_parts(
        snapshots_df, "snapshot_month", months and [str(month) for month in months]
    ).read()
