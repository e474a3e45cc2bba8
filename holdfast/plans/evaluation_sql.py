"""DuckDB reference queries that the tests use to verify the results of `evaluation`."""

from holdfast.plans.scoring_sql import tier_sql

_VALID_PREDICTIONS = "SELECT * FROM prediction_log WHERE label IN (0, 1) AND NOT isnan(score) AND score BETWEEN 0 AND 1"
_HOLDOUT = f"{_VALID_PREDICTIONS} AND eval_set = 'test'"
_OUT_OF_FOLD = f"{_VALID_PREDICTIONS} AND eval_set != 'test'"

ROC_AUC = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_date, model_name, eval_set ORDER BY score)
              + (count(*) OVER (PARTITION BY run_date, model_name, eval_set, score) - 1) / 2 AS mid_rank
    FROM ({_VALID_PREDICTIONS}))
SELECT run_date, model_name, eval_set, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY run_date, model_name, eval_set"""

MODEL_COMPARISON = f"""
SELECT run_date, model_name, count(auc) FILTER (eval_set != 'test')::INT AS folds,
       avg(auc) FILTER (eval_set != 'test') AS cv_mean, stddev_pop(auc) FILTER (eval_set != 'test') AS cv_std,
       max(auc) FILTER (eval_set = 'test') AS test_auc,
       test_auc IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY run_date ORDER BY round(test_auc, 12) DESC NULLS LAST, model_name != 'forest', model_name
       ) AS is_best
FROM ({ROC_AUC}) GROUP BY run_date, model_name"""

MODEL_SUMMARY = f"""
WITH measured AS (
    SELECT run_date, model_name, unnest(['CV AUC (mean)', 'CV AUC (±std)', 'Test AUC']) AS metric,
           unnest([cv_mean, cv_std, test_auc]) AS value
    FROM ({MODEL_COMPARISON}))
SELECT run_date, metric,
       max(value) FILTER (model_name = 'forest') AS forest, max(value) FILTER (model_name = 'boosted') AS boosted,
       printf('%.4f', round_even(round(forest * 1e10) / 1e6, 0) / 1e4) AS forest_text,
       printf('%.4f', round_even(round(boosted * 1e10) / 1e6, 0) / 1e4) AS boosted_text
FROM measured GROUP BY run_date, metric"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT run_date, model_name, score AS threshold, sum(label) AS positives, sum(1 - label) AS negatives
    FROM ({_HOLDOUT}) GROUP BY ALL
    UNION ALL
    SELECT DISTINCT run_date, model_name, NULL, 0, 0 FROM ({_HOLDOUT}))
SELECT run_date, model_name, row_number() OVER downwards - 1 AS point_no, threshold,
       sum(negatives) OVER downwards / nullif(sum(negatives) OVER model, 0) AS fpr,
       sum(positives) OVER downwards / nullif(sum(positives) OVER model, 0) AS tpr
FROM steps
WINDOW model AS (PARTITION BY run_date, model_name),
       downwards AS (PARTITION BY run_date, model_name ORDER BY threshold DESC NULLS FIRST)"""

AUC_ERRORS = f"""
WITH placed AS (
    SELECT *, if(label = 1,
        (sum(1 - label) OVER upwards - sum(1 - label) OVER tied / 2) / sum(1 - label) OVER model,
        1 - (sum(label) OVER upwards - sum(label) OVER tied / 2) / sum(label) OVER model) AS share
    FROM ({_HOLDOUT})
    WINDOW model AS (PARTITION BY run_date, model_name), tied AS (PARTITION BY run_date, model_name, score),
           upwards AS (PARTITION BY run_date, model_name ORDER BY score)
    QUALIFY min(label) OVER model < max(label) OVER model)
SELECT run_date, model_name, avg(share) FILTER (label = 1) AS auc,
       sqrt(var_pop(share) FILTER (label = 1) / sum(label)
            + var_pop(share) FILTER (label = 0) / sum(1 - label)) AS auc_error
FROM placed GROUP BY run_date, model_name"""

CONFUSION_MATRIX = f"""
SELECT run_date, model_name,
       unnest(['Active', 'Active', 'Churn', 'Churn']) AS actual,
       unnest(['Active', 'Churn', 'Active', 'Churn']) AS predicted,
       unnest([count(*) FILTER (label = 0 AND score <= 0.5), count(*) FILTER (label = 0 AND score > 0.5),
               count(*) FILTER (label = 1 AND score <= 0.5), count(*) FILTER (label = 1 AND score > 0.5)]
       ) AS predictions
FROM ({_HOLDOUT}) GROUP BY run_date, model_name"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_date, model_name, entry,
           sum(predictions) FILTER (actual = entry AND predicted = entry) AS hits,
           sum(predictions) FILTER (actual = entry)::BIGINT AS support,
           coalesce(hits / nullif(sum(predictions) FILTER (predicted = entry), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM (SELECT *, unnest(['Active', 'Churn']) AS entry FROM ({CONFUSION_MATRIX}))
    GROUP BY run_date, model_name, entry)
SELECT run_date, model_name, entry, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT run_date, model_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_date, model_name
UNION ALL
SELECT run_date, model_name, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_date, model_name
UNION ALL
SELECT run_date, model_name, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_date, model_name"""

TIER_CALIBRATION = f"""
SELECT run_date, model_name, coalesce({tier_sql("score")}, 'none') AS risk_tier, count(*) AS predictions,
       sum(label)::BIGINT AS churned, avg(score) AS mean_score, sum(label) / count(*) AS churn_rate
FROM ({_OUT_OF_FOLD}) GROUP BY ALL"""

DECILE_LIFT = f"""
WITH placed AS (
    SELECT *, count(*) OVER model AS size, sum(label) OVER model AS churners,
           (10 * (rank() OVER (model ORDER BY score DESC) - 1) // size + 1)::INT AS decile
    FROM ({_OUT_OF_FOLD}) WINDOW model AS (PARTITION BY run_date, model_name))
SELECT run_date, model_name, decile, count(*) AS predictions, sum(label)::BIGINT AS churned,
       (churned / predictions) / (nullif(churners, 0) / size) AS lift,
       sum(sum(label)) OVER (PARTITION BY run_date, model_name ORDER BY decile) / nullif(churners, 0) AS captured
FROM placed GROUP BY run_date, model_name, decile, size, churners"""

BEST_THRESHOLD = f"""
WITH candidates AS (
    SELECT run_date, model_name, score AS threshold,
           2 * sum(label) OVER downwards / (count(*) OVER downwards + sum(label) OVER model) AS cv_f1
    FROM ({_OUT_OF_FOLD})
    WINDOW model AS (PARTITION BY run_date, model_name),
           downwards AS (PARTITION BY run_date, model_name ORDER BY score DESC)),
best AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY run_date, model_name ORDER BY cv_f1 DESC, threshold DESC) = 1)
SELECT run_date, model_name, threshold, cv_f1,
       coalesce(sum(label) FILTER (score >= threshold) / count(*) FILTER (score >= threshold), 0) AS test_precision,
       coalesce(sum(label) FILTER (score >= threshold) / nullif(sum(label), 0), 0) AS test_recall
FROM best LEFT JOIN ({_HOLDOUT}) USING (run_date, model_name)
GROUP BY run_date, model_name, threshold, cv_f1"""
