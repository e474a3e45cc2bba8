"""DuckDB reference queries that the tests use to verify the results of `features`."""

from holdfast.operators.features import FEATURES
from holdfast.plans.preparation_sql import (
    days_between_sql,
    eligible_sql,
    merged_status_sql,
)

_COALESCED_FEATURES = ", ".join(f"coalesce({name}, 0) AS {name}" for name in FEATURES)
_LABEL = "(churn_status = 'churn')::INT AS label"


def measures_sql(eligible_query: str, partition_expr: str = "0") -> str:
    """Build a query for all per-merchant metrics, preserving nulls. Each partition has its own reference time."""
    return f"""
    WITH viewed AS (SELECT *, {partition_expr} AS view FROM ({eligible_query})),
    aged AS (
        SELECT *, max(tran_dt) OVER (PARTITION BY view) AS reference_date,
               {days_between_sql("tran_dt", "reference_date")} AS age,
               lag(tran_dt) OVER (PARTITION BY view, lctn_id ORDER BY tran_dt) AS previous_dt,
               {days_between_sql("previous_dt", "tran_dt")} AS gap
        FROM viewed),
    exact AS (
        SELECT view, lctn_id, churn_status, reference_date,
               min(tran_dt) AS first_tx, max(tran_dt) AS last_tx,
               min(age) AS days_since_last_tx, max(age) AS tenure_days, count(DISTINCT tran_dt) AS active_days,
               count(gap) AS gaps, max(gap) AS max_gap_days, sum(gap) / count(gap) AS avg_inter_tx_days,
               count(tran_am) AS tx_count, coalesce(sum(tran_am), 0)::DOUBLE AS total_tx_amount,
               stddev_samp(tran_am) AS rolling_volatility,
               count(tran_am) FILTER (age <= 7) AS tx_count_7d,
               count(tran_am) FILTER (age <= 30) AS tx_count_30d,
               count(tran_am) FILTER (age <= 90) AS tx_count_90d,
               count(tran_am) FILTER (age <= 180) AS tx_count_180d,
               count(tran_am) FILTER (age BETWEEN 31 AND 60) AS tx_count_prev_30d,
               coalesce(sum(tran_am) FILTER (age <= 7), 0) AS v7,
               coalesce(sum(tran_am) FILTER (age <= 30), 0) AS v30,
               coalesce(sum(tran_am) FILTER (age <= 90), 0) AS v90,
               coalesce(sum(tran_am) FILTER (age <= 180), 0) AS v180,
               coalesce(sum(tran_am) FILTER (age BETWEEN 31 AND 60), 0) AS v_prev
        FROM aged GROUP BY view, lctn_id, churn_status, reference_date)
    SELECT *, v7::DOUBLE AS vol_last_7d, v30::DOUBLE AS vol_last_30d, v90::DOUBLE AS vol_last_90d,
           v180::DOUBLE AS vol_last_180d, v_prev::DOUBLE AS vol_prev_30d,
           (v30 - v_prev)::DOUBLE AS volume_trend_30d, tx_count_30d - tx_count_prev_30d AS tx_count_trend_30d,
           v30::DOUBLE / nullif(v90 + 1, 0)::DOUBLE AS ratio_30d_90d,
           v90::DOUBLE / nullif(v180 + 1, 0)::DOUBLE AS ratio_90d_180d,
           total_tx_amount / nullif(tx_count, 0) AS avg_tx_amount,
           days_since_last_tx / (avg_inter_tx_days + 1) AS recency_ratio,
           tx_count / (tenure_days + 1) AS tx_frequency,
           rolling_volatility / (abs(avg_tx_amount) + 1) AS amount_cv,
           total_tx_amount / (active_days + 1) AS amount_per_active_day
    FROM exact"""


def matrix_sql(eligible_query: str) -> str:
    """Build a query for the labelled feature matrix of the given eligible transactions."""
    return f"SELECT lctn_id, {_COALESCED_FEATURES}, {_LABEL} FROM ({measures_sql(eligible_query)})"


_MEASURES = measures_sql(eligible_sql())

FEATURE_MATRIX = matrix_sql(eligible_sql())

TRANSACTION_WINDOWS = f"""
SELECT lctn_id, tran_dt, tran_am, {days_between_sql("tran_dt", "max(tran_dt) OVER ()")} AS days_before_ref,
       coalesce(days_before_ref <= 7, false) AS in_last_7d,
       coalesce(days_before_ref <= 30, false) AS in_last_30d,
       coalesce(days_before_ref <= 90, false) AS in_last_90d,
       coalesce(days_before_ref <= 180, false) AS in_last_180d,
       coalesce(days_before_ref BETWEEN 31 AND 60, false) AS in_prev_30d
FROM ({eligible_sql()})"""

TRANSACTION_GAPS = f"""
SELECT lctn_id, lag(tran_dt) OVER (PARTITION BY lctn_id ORDER BY tran_dt) AS previous_dt, tran_dt,
       {days_between_sql("previous_dt", "tran_dt")} AS gap_days
FROM ({eligible_sql()}) WHERE tran_dt IS NOT NULL QUALIFY previous_dt IS NOT NULL"""

LIFETIME_TOTALS = f"""
SELECT lctn_id, total_tx_amount, avg_tx_amount, tx_count, first_tx, last_tx FROM ({_MEASURES})"""

RECENCY_TENURE = f"SELECT lctn_id, reference_date, days_since_last_tx, tenure_days FROM ({_MEASURES})"

WINDOW_ACTIVITY = f"""
SELECT lctn_id, tx_count_7d, tx_count_30d, tx_count_90d, tx_count_180d, tx_count_prev_30d,
       vol_last_7d, vol_last_30d, vol_last_90d, vol_last_180d, vol_prev_30d,
       volume_trend_30d, tx_count_trend_30d, ratio_30d_90d, ratio_90d_180d
FROM ({_MEASURES})"""

GAP_STATS = f"SELECT lctn_id, gaps, max_gap_days, avg_inter_tx_days FROM ({_MEASURES})"

ACTIVITY_VOLATILITY = (
    f"SELECT lctn_id, active_days, rolling_volatility FROM ({_MEASURES})"
)

DERIVED_RATIOS = f"""
SELECT lctn_id, tx_frequency, recency_ratio, amount_cv, amount_per_active_day FROM ({_MEASURES})"""

CALENDAR_DAY_FEATURES = matrix_sql(
    eligible_sql(
        "(SELECT lctn_id, tran_dt::DATE::TIMESTAMP AS tran_dt, tran_am FROM consolidated_transactions)"
    )
)

_ORDERS = """
    SELECT o_custkey AS lctn_id, o_orderdate AS tran_dt, '' AS churn_status,
           if(abs(o_totalprice) < 1e15, o_totalprice, NULL)::VARCHAR::DECIMAL(18, 2) AS tran_am
    FROM orders SEMI JOIN customer ON o_custkey = c_custkey"""

CUSTOMER_ORDER_FEATURES = (
    f"SELECT lctn_id AS c_custkey, {_COALESCED_FEATURES} FROM ({measures_sql(_ORDERS)})"
)

_CUMULATIVE_DELIVERIES = """(
    SELECT *, unnest(CASE WHEN loaded_at = latest THEN [3]
                          WHEN loaded_at > latest - INTERVAL 30 DAY THEN [2, 3]
                          ELSE [1, 2, 3] END) AS delivery
    FROM (SELECT *, max(loaded_at) OVER () AS latest FROM consolidated_transactions))"""

FEATURES_BY_DELIVERY = f"""
SELECT view AS delivery, lctn_id, {_COALESCED_FEATURES}, {_LABEL}
FROM ({measures_sql(eligible_sql(_CUMULATIVE_DELIVERIES), "delivery")})"""


def _eligible_after_sql(batch_id: int) -> str:
    transactions_query = (
        f"(SELECT * FROM {_CUMULATIVE_DELIVERIES} WHERE delivery = {min(batch_id, 3)})"
    )
    return eligible_sql(
        transactions_query,
        f"({merged_status_sql(f'2 + (update_id % 3 + 3) % 3 <= {batch_id}')})",
    )


FEATURES_UNDER_CHANGING_STATUSES = " UNION ALL ".join(
    f"SELECT {batch_id} AS delivery, * FROM ({matrix_sql(_eligible_after_sql(batch_id))})"
    for batch_id in range(1, 5)
)

_SNAPSHOT_TRANSACTIONS = f"""
    WITH monthly AS (SELECT *, date_trunc('month', tran_dt)::DATE AS month FROM ({eligible_sql()}))
    SELECT * FROM monthly JOIN (SELECT DISTINCT month AS snapshot FROM monthly) ON month <= snapshot"""

MONTHLY_FEATURE_SNAPSHOTS = f"""
SELECT view AS snapshot_month, lctn_id, {_COALESCED_FEATURES} FROM ({measures_sql(_SNAPSHOT_TRANSACTIONS, "snapshot")})"""
