"""DuckDB reference queries used to test the `streams` outputs that have no batch equivalent."""

from holdfast.plans.features_sql import WINDOW_ACTIVITY
from holdfast.plans.preparation_sql import days_between_sql, eligible_sql
from holdfast.plans.scoring_sql import ALL_MERCHANTS_RISK

WINDOW_TOTALS = f"""
SELECT * EXCLUDE (volume_trend_30d, tx_count_trend_30d, ratio_30d_90d, ratio_90d_180d) FROM ({WINDOW_ACTIVITY})"""

DAILY_ACTIVITY = f"""
SELECT lctn_id, tran_dt::DATE AS tran_day, count(tran_am) AS tx_count, coalesce(sum(tran_am), 0)::DOUBLE AS volume,
       count(*) FILTER (loaded_at > tran_dt + INTERVAL 48 HOUR) AS late_rows
FROM ({eligible_sql()}) WHERE tran_dt IS NOT NULL GROUP BY lctn_id, tran_day"""

SILENCE_SPELLS = f"""
SELECT * EXCLUDE (churn_status) FROM (
    SELECT lctn_id, churn_status, tran_dt AS silent_since,
           lead(tran_dt) OVER (PARTITION BY lctn_id ORDER BY tran_dt) AS resumed_at,
           {days_between_sql("tran_dt", "coalesce(resumed_at, max(tran_dt) OVER ())")} AS silent_days
    FROM (SELECT DISTINCT lctn_id, churn_status, tran_dt FROM ({eligible_sql()}) WHERE tran_dt IS NOT NULL))
WHERE churn_status = 'active' AND silent_days > 30"""

CURRENT_RISK_SCORES = f"""
SELECT lctn_id, (SELECT max(tran_dt) FROM ({eligible_sql()})) AS reference_date, churn_probability, risk_tier
FROM ({ALL_MERCHANTS_RISK}) WHERE churn_status = 'active'"""
