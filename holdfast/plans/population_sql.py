"""DuckDB reference queries used to test the `population` plans."""

from holdfast.operators.features import FEATURES
from holdfast.plans.features_sql import FEATURE_MATRIX, matrix_sql, measures_sql
from holdfast.plans.preparation_sql import eligible_sql

QUIET_ACTIVE_MERCHANTS = f"""
SELECT lctn_id, merchant_name, days_since_last_tx, avg_inter_tx_days, recency_ratio,
       row_number() OVER (ORDER BY round(recency_ratio, 9) DESC, lctn_id)::INT AS quiet_rank
FROM ({measures_sql(eligible_sql())})
JOIN (SELECT DISTINCT merchant_id AS lctn_id, merchant_name FROM merchant_status) USING (lctn_id)
WHERE churn_status = 'active' AND gaps > 0
QUALIFY quiet_rank <= 20"""

COHORT_RETENTION = f"""
WITH dated AS (
    SELECT *, date_trunc('month', min(tran_dt) OVER (PARTITION BY lctn_id))::DATE AS cohort_month
    FROM ({eligible_sql()}) WHERE tran_dt IS NOT NULL),
cohorts AS (
    SELECT cohort_month, count(DISTINCT lctn_id) AS cohort_size,
           count(DISTINCT lctn_id) FILTER (churn_status = 'churn') AS cohort_churned
    FROM dated GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, tran_dt::DATE)::INT AS months_since,
       count(DISTINCT lctn_id) AS trading, cohort_size, cohort_churned, trading / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size, cohort_churned"""

DAILY_TRAILING_ACTIVITY = f"""
WITH days AS (
    SELECT lctn_id, tran_dt::DATE AS tran_day, count(tran_am) AS n, coalesce(sum(tran_am), 0) AS volume
    FROM ({eligible_sql()}) WHERE tran_dt IS NOT NULL GROUP BY ALL),
seen AS (
    SELECT today.lctn_id, today.tran_day, today.tran_day - earlier.tran_day AS age, earlier.n, earlier.volume
    FROM days today JOIN days earlier
      ON today.lctn_id = earlier.lctn_id AND earlier.tran_day BETWEEN today.tran_day - 180 AND today.tran_day)
SELECT lctn_id, tran_day,
       sum(if(age <= 7, n, 0))::BIGINT AS tx_count_7d, sum(if(age <= 30, n, 0))::BIGINT AS tx_count_30d,
       sum(if(age <= 90, n, 0))::BIGINT AS tx_count_90d, sum(n)::BIGINT AS tx_count_180d,
       sum(if(age <= 7, volume, 0))::DOUBLE AS vol_last_7d, sum(if(age <= 30, volume, 0))::DOUBLE AS vol_last_30d,
       sum(if(age <= 90, volume, 0))::DOUBLE AS vol_last_90d, sum(volume)::DOUBLE AS vol_last_180d,
       sum(if(age BETWEEN 31 AND 60, volume, 0))::DOUBLE AS vol_prev_30d,
       sum(CASE WHEN age <= 30 THEN volume WHEN age <= 60 THEN -volume END)::DOUBLE AS volume_trend_30d
FROM seen GROUP BY lctn_id, tran_day"""

FEATURE_VALUES = f"""
SELECT lctn_id, label, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS feature_value
FROM ({FEATURE_MATRIX})"""

FEATURE_SEPARATION = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY round(feature_value, 9))
              + (count(*) OVER (PARTITION BY feature, round(feature_value, 9)) - 1) / 2 AS mid_rank
    FROM ({FEATURE_VALUES}))
SELECT feature,
       avg(feature_value) FILTER (label = 1) AS churned_mean, avg(feature_value) FILTER (label = 0) AS other_mean,
       (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM unnest({list(FEATURES)}) names(feature) LEFT JOIN ranked USING (feature)
GROUP BY feature"""

_BASELINE_FEATURES = matrix_sql(
    f"SELECT * FROM ({eligible_sql()}) QUALIFY tran_dt < max(tran_dt) OVER () - INTERVAL 90 DAY"
)

FEATURE_DRIFT = f"""
WITH sides AS MATERIALIZED (
    SELECT is_past, unnest({list(FEATURES)}) AS feature, round(unnest([{", ".join(FEATURES)}]), 9) AS value
    FROM (SELECT true AS is_past, * FROM ({_BASELINE_FEATURES}) UNION ALL SELECT false, * FROM ({FEATURE_MATRIX}))),
sizes AS (
    SELECT feature, count(*) FILTER (is_past) AS n, count(*) FILTER (NOT is_past) AS m,
           list(value ORDER BY value) FILTER (is_past) AS sorted
    FROM unnest({list(FEATURES)}) names(feature) LEFT JOIN sides USING (feature) GROUP BY feature),
edges AS (
    SELECT DISTINCT feature, if(k = 10, 'inf'::DOUBLE, sorted[(k * n + 9) // 10]) AS edge
    FROM (SELECT *, unnest(range(1, 11)) AS k FROM sizes WHERE n > 0 AND m > 0)),
counted AS (
    SELECT feature, edge, count(*) OVER (PARTITION BY feature) AS bins,
           count(*) FILTER (is_past AND value <= edge) AS past,
           count(*) FILTER (NOT is_past AND value <= edge) AS present
    FROM edges JOIN sides USING (feature) GROUP BY feature, edge),
shares AS (
    SELECT feature, bins, (past - lag(past, 1, 0) OVER rising + 0.5) / (n + 0.5 * bins) AS e,
           (present - lag(present, 1, 0) OVER rising + 0.5) / (m + 0.5 * bins) AS c
    FROM counted JOIN sizes USING (feature) WINDOW rising AS (PARTITION BY feature ORDER BY edge)),
distances AS (
    SELECT feature, abs(sum(if(is_past, 1 / n, -1 / m)) OVER (PARTITION BY feature ORDER BY value)) AS distance
    FROM sides JOIN sizes USING (feature) WHERE n > 0 AND m > 0)
SELECT feature, n AS earlier_merchants, m AS current_merchants, bins::INT AS bins, stability_index, max_distance
FROM sizes
LEFT JOIN (SELECT feature, bins, sum((c - e) * ln(c / e)) AS stability_index FROM shares GROUP BY ALL) USING (feature)
LEFT JOIN (SELECT feature, max(distance) AS max_distance FROM distances GROUP BY ALL) USING (feature)"""

SURVIVAL_CURVE = f"""
WITH lives AS (
    SELECT max(max(tran_dt)) OVER ()::DATE AS today, churn_status = 'churn' AND churned_date <= today AS has_left,
           if(has_left, churned_date, today) - min(tran_dt)::DATE AS lifetime_days
    FROM ({eligible_sql()}) WHERE tran_dt IS NOT NULL GROUP BY lctn_id, churn_status, churned_date),
days AS (
    SELECT lifetime_days, sum(count(*)) OVER (ORDER BY lifetime_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (has_left) AS churned, count(*) FILTER (NOT has_left) AS censored
    FROM lives WHERE has_left IS NOT NULL GROUP BY lifetime_days)
SELECT *, product(1 - churned / at_risk) OVER (ORDER BY lifetime_days) AS survival FROM days"""
