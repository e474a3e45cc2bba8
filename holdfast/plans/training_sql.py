"""DuckDB reference query used to test the only `training` result expressible in SQL."""

from holdfast.plans.preparation_sql import eligible_sql

CLASS_BALANCE = f"""
WITH classes AS (
    SELECT label, count(DISTINCT lctn_id) AS merchants
    FROM (VALUES (0), (1)) labels(label) LEFT JOIN ({eligible_sql()}) ON label = (churn_status = 'churn')::INT
    GROUP BY label),
totalled AS (SELECT *, sum(merchants) OVER () AS total FROM classes)
SELECT label, merchants, merchants / nullif(total, 0) AS share, total / nullif(2 * merchants, 0) AS forest_weight,
       if(label = 0, 1, (total - merchants) / nullif(merchants, 0)) AS boosting_weight
FROM totalled"""
