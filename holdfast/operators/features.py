"""The 26 behavioural features of a merchant.

Features are derived from a *profile*: the merchant's whole history as one span, its window totals and the
`reference_date`. Batch, incremental and monthly jobs differ only in how they build the profile.
The `with_*` transforms leave undefined values null, and each requires only the profile columns that it uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import full_days_between
from holdfast.operators import spans
from holdfast.operators.ledger import MerchantTransactions
from holdfast.operators.status import churn_label
from holdfast.operators.windows import WINDOWS, age_bucket, window_aggregates

# The model inputs by category, in the order of the feature vector.
FEATURE_GROUPS = {
    "recency": (
        "days_since_last_tx",
        "recency_ratio",
        "max_gap_days",
        "avg_inter_tx_days",
    ),
    "frequency": (
        "tx_count",
        "tx_frequency",
        "active_days",
        "tx_count_7d",
        "tx_count_30d",
        "tx_count_90d",
        "tx_count_180d",
        "tx_count_trend_30d",
    ),
    "monetary": (
        "total_tx_amount",
        "avg_tx_amount",
        "amount_cv",
        "amount_per_active_day",
        "vol_last_7d",
        "vol_last_30d",
        "vol_last_90d",
        "vol_last_180d",
        "vol_prev_30d",
        "volume_trend_30d",
        "ratio_30d_90d",
        "ratio_90d_180d",
        "rolling_volatility",
    ),
    "tenure": ("tenure_days",),
}
FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)

LIFETIME_COLUMNS = (
    "lctn_id",
    "total_tx_amount",
    "avg_tx_amount",
    "tx_count",
    "first_tx",
    "last_tx",
)
GAP_COLUMNS = ("lctn_id", "gaps", "max_gap_days", "avg_inter_tx_days")


def feature_names() -> Column:
    """Return the feature names as an array literal."""
    return F.lit(list(FEATURES))


def feature_vector() -> Column:
    """Return a merchant's feature values as an array, in the same order as `feature_names`."""
    return F.array(*FEATURES).cast("array<double>")


def _with_derived_columns(profiles: DataFrame, **expressions: str) -> DataFrame:
    return profiles.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_amounts(profiles: DataFrame) -> DataFrame:
    """Add the total and the mean amount."""
    return _with_derived_columns(
        profiles,
        total_tx_amount="double(coalesce(amount, 0))",
        avg_tx_amount="try_divide(double(amount), tx_count)",
    )


def with_volatility(profiles: DataFrame) -> DataFrame:
    """Add `rolling_volatility`, the sample standard deviation of all amounts. Despite its name, no window applies."""
    return _with_derived_columns(
        profiles,
        rolling_volatility="if(tx_count > 1, sqrt(squares / (tx_count - 1)), NULL)",
    )


def with_recency_and_tenure(profiles: DataFrame) -> DataFrame:
    """Add the days since the last and the first transaction, as of the `reference_date`."""
    return profiles.withColumns(
        {
            "days_since_last_tx": full_days_between(
                profiles.last_tx, profiles.reference_date
            ),
            "tenure_days": full_days_between(
                profiles.first_tx, profiles.reference_date
            ),
        }
    )


def with_gap_stats(profiles: DataFrame) -> DataFrame:
    """Add the number of gaps between transactions and their mean length."""
    return _with_derived_columns(
        profiles,
        gaps="greatest(dated_rows - 1, 0)",
        avg_inter_tx_days="if(dated_rows > 1, gap_days / (dated_rows - 1), NULL)",
    )


def with_lifetime_features(profiles: DataFrame) -> DataFrame:
    """Add all non-windowed features: amounts, volatility, recency, tenure, gaps and the ratios derived from them."""
    return _with_derived_columns(
        with_gap_stats(
            with_recency_and_tenure(with_volatility(with_amounts(profiles)))
        ),
        tx_frequency="tx_count / (tenure_days + 1)",
        recency_ratio="days_since_last_tx / (avg_inter_tx_days + 1)",
        amount_cv="rolling_volatility / (abs(avg_tx_amount) + 1)",
        amount_per_active_day="total_tx_amount / (active_days + 1)",
    )


def with_window_features(profiles: DataFrame) -> DataFrame:
    """Add the trends and ratios between windows, and cast the decimal volumes to double.

    Volumes stay decimal until this step, so rounding errors cannot produce a zero divisor.
    """
    return _with_derived_columns(
        profiles,
        volume_trend_30d="double(vol_last_30d - vol_prev_30d)",
        tx_count_trend_30d="tx_count_30d - tx_count_prev_30d",
        ratio_30d_90d="try_divide(double(vol_last_30d), double(vol_last_90d + 1))",
        ratio_90d_180d="try_divide(double(vol_last_90d), double(vol_last_180d + 1))",
        **{window.volume: f"double({window.volume})" for window in WINDOWS},
    )


def with_features(profiles: DataFrame) -> DataFrame:
    """Add all features. Nulls are filled with 0 only here, after all divisions."""
    features = with_window_features(with_lifetime_features(profiles))
    return features.fillna(0, FEATURES)


def select_labelled_features(profiles: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the features and select them with `lctn_id`, `label`, `churn_status`, `reference_date`, `extra_cols`."""
    label = churn_label().alias("label")
    return with_features(profiles).select(
        "lctn_id", *FEATURES, label, "churn_status", "reference_date", *extra_cols
    )


def build_lifetime_features(merchant_txns: MerchantTransactions) -> DataFrame:
    """Aggregate each merchant's whole history into one span and add the non-windowed features."""
    lifetimes = spans.summarize_spans(merchant_txns.histories()).withColumn(
        "reference_date", merchant_txns.reference_time
    )
    return with_lifetime_features(lifetimes)


def build_merchant_features(merchant_txns: MerchantTransactions) -> DataFrame:
    """Build labelled features for every merchant with an eligible transaction, shuffling the transactions once."""
    reference_time = merchant_txns.reference_time
    bucket_spans = spans.summarize_spans(
        merchant_txns.histories(), band=age_bucket(reference_time)
    )
    return select_labelled_features(
        spans.merge(bucket_spans, **window_aggregates(), reference_date=reference_time)
    )


def unpivot_features(features: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per merchant and feature, with `id_cols`, `feature` and `feature_value`."""
    return features.unpivot(id_cols, FEATURES, "feature", "feature_value")
