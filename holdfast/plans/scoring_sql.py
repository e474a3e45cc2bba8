"""DuckDB reference queries used to test the `scoring` plans."""

from holdfast.operators.features import FEATURES
from holdfast.plans.features_sql import FEATURE_MATRIX, matrix_sql
from holdfast.plans.preparation_sql import MERGED_STATUS, eligible_sql

ROOTS = """
    SELECT * FROM ensemble_nodes
    ANTI JOIN (SELECT unnest([left_id, right_id]) AS node_id FROM ensemble_nodes) USING (node_id)"""


def tier_sql(probability: str) -> str:
    """Return a SQL expression that maps a probability to its risk tier, or to null if it is 0."""
    return f"""CASE WHEN {probability} > 0.35::DOUBLE THEN '🔴 High'
                    WHEN {probability} > 0.15::DOUBLE THEN '🟡 Medium'
                    WHEN {probability} > 0 THEN '🟢 Low' END"""


def _node_visits_sql(matrix: str) -> str:
    """Return SQL that traverses the trees, producing one row per merchant and visited node."""
    return f"""
    WITH RECURSIVE matrix AS MATERIALIZED ({matrix}),
    merchant_values AS MATERIALIZED (
        SELECT lctn_id, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS value FROM matrix),
    walk AS (
        SELECT lctn_id, label, unnest((SELECT list(node_id) FROM ({ROOTS}))) AS node_id FROM matrix
        UNION ALL
        SELECT lctn_id, label, if(value <= threshold, left_id, right_id)
        FROM walk JOIN ensemble_nodes USING (node_id) JOIN merchant_values USING (lctn_id, feature))
    SELECT * FROM walk JOIN ensemble_nodes USING (node_id)"""


def _scores_sql(matrix: str) -> str:
    return f"""
    SELECT model_name, lctn_id, sum(tree_weight * leaf_value ORDER BY tree_id) AS raw_output,
           round(if(model_name = 'forest', raw_output, 1 / (1 + exp(-raw_output))), 9) AS churn_probability,
           (churn_probability > 0.5)::INT AS predicted
    FROM ({_node_visits_sql(matrix)}) WHERE feature IS NULL GROUP BY model_name, lctn_id"""


def risk_sql(
    eligible_query: str, model: str = "forest", condition: str = "true"
) -> str:
    """Return SQL for the ranked risk table of merchants that match `condition`."""
    return f"""
    SELECT merchant_name, lctn_id, churn_status, churn_probability, {tier_sql("churn_probability")} AS risk_tier,
           row_number() OVER (ORDER BY churn_probability DESC, lctn_id) AS risk_rank
    FROM ({_scores_sql(matrix_sql(eligible_query))})
    JOIN (SELECT DISTINCT lctn_id, merchant_name, churn_status FROM ({eligible_query})) USING (lctn_id)
    WHERE model_name = '{model}' AND {condition}"""


ENSEMBLE_SCORES = _scores_sql(FEATURE_MATRIX)

ALL_MERCHANTS_RISK = risk_sql(eligible_sql())

ACTIVE_RANKING = f"""
SELECT * EXCLUDE (churn_status) FROM ({risk_sql(eligible_sql(), "forest", "churn_status = 'active'")})"""

RISK_TABLE_CHANGES = f"""
SELECT lctn_id,
       CASE WHEN stored.risk_rank IS NULL THEN 'inserted' WHEN fresh.risk_rank IS NULL THEN 'deleted'
            WHEN stored.risk_tier IS DISTINCT FROM fresh.risk_tier THEN 'moved' ELSE 'kept' END AS outcome,
       stored.risk_tier AS old_tier, fresh.risk_tier AS new_tier, fresh.churn_probability
FROM ({ALL_MERCHANTS_RISK}) stored
FULL JOIN ({risk_sql(eligible_sql(status=f"({MERGED_STATUS})"))}) fresh USING (lctn_id)"""

_ACTIVE_SCORES = f"""
    SELECT *, {tier_sql("churn_probability")} AS risk_tier FROM ({ENSEMBLE_SCORES})
    WHERE lctn_id IN (SELECT merchant_id FROM merchant_status WHERE churn_status = 'active')"""

RISK_TIER_COUNTS = f"""
SELECT model_name, risk_tier, count(lctn_id) AS merchants
FROM (SELECT DISTINCT model_name, unnest(['🟢 Low', '🟡 Medium', '🔴 High']) AS risk_tier FROM ensemble_nodes)
LEFT JOIN ({_ACTIVE_SCORES}) USING (model_name, risk_tier)
GROUP BY model_name, risk_tier"""

VOLUME_AT_RISK = f"""
SELECT risk_tier, count(*) AS merchants, sum(greatest(vol_last_90d, 0)) AS volume,
       sum(greatest(vol_last_90d, 0) * churn_probability) AS expected_loss,
       volume / nullif(sum(sum(greatest(vol_last_90d, 0))) OVER (), 0) AS volume_share
FROM ({_ACTIVE_SCORES}) JOIN ({FEATURE_MATRIX}) USING (lctn_id)
WHERE model_name = 'forest' AND risk_tier IS NOT NULL GROUP BY risk_tier"""

MODEL_TIER_AGREEMENT = f"""
WITH scores AS MATERIALIZED ({_ACTIVE_SCORES})
SELECT coalesce(f.risk_tier, 'none') AS forest_tier, coalesce(b.risk_tier, 'none') AS boosted_tier,
       count(*) AS merchants, avg(abs(f.churn_probability - b.churn_probability)) AS mean_difference
FROM scores f JOIN scores b USING (lctn_id)
WHERE f.model_name = 'forest' AND b.model_name = 'boosted' GROUP BY ALL"""

_ELIGIBLE_EARLIER = f"SELECT * FROM ({eligible_sql()}) QUALIFY tran_dt < max(tran_dt) OVER () - INTERVAL 30 DAY"

TIER_MIGRATION = f"""
SELECT lctn_id, earlier.churn_probability AS earlier_probability, earlier.risk_tier AS earlier_tier,
       later.churn_probability, later.risk_tier
FROM ({risk_sql(_ELIGIBLE_EARLIER)}) earlier JOIN ({ALL_MERCHANTS_RISK}) later USING (lctn_id)
WHERE later.churn_status = 'active' AND earlier.risk_tier IS DISTINCT FROM later.risk_tier"""

SPLIT_IMPORTANCE = f"""
WITH weights AS (
    SELECT model_name, feature, if(model_name = 'forest', sum(gain / tree_gain), avg(gain)) AS weight
    FROM (SELECT *, sum(gain) OVER (PARTITION BY model_name, tree_id) AS tree_gain
          FROM ensemble_nodes WHERE feature IS NOT NULL)
    GROUP BY model_name, feature),
shares AS (
    SELECT model_name, feature, coalesce(weight / sum(weight) OVER (PARTITION BY model_name), 0) AS importance
    FROM (SELECT DISTINCT model_name, unnest({list(FEATURES)}) AS feature FROM ensemble_nodes)
    LEFT JOIN weights USING (model_name, feature))
SELECT *, row_number() OVER (
    PARTITION BY model_name ORDER BY round(importance, 9) DESC, feature)::INT AS importance_rank
FROM shares"""

NODE_POPULATION = f"""
WITH RECURSIVE levels AS (
    SELECT node_id, 0 AS depth FROM ({ROOTS})
    UNION ALL
    SELECT unnest([left_id, right_id]), depth + 1 FROM levels JOIN ensemble_nodes USING (node_id)),
reached AS (
    SELECT node_id, count(*) AS size, sum(label) AS churners FROM ({_node_visits_sql(FEATURE_MATRIX)}) GROUP BY node_id)
SELECT node_id, model_name, tree_id, depth, coalesce(size, 0) AS merchants, coalesce(churners, 0)::BIGINT AS churned,
       merchants / (SELECT nullif(count(*), 0) FROM ({FEATURE_MATRIX})) AS merchant_share,
       cover / max(cover) FILTER (depth = 0) OVER (PARTITION BY tree_id) AS cover_share
FROM ensemble_nodes JOIN levels USING (node_id) LEFT JOIN reached USING (node_id)"""

BOOSTING_STAGE_CURVE = f"""
WITH margins AS (
    SELECT tree_id, label,
           coalesce(sum(sum(tree_weight * leaf_value)) OVER (PARTITION BY lctn_id ORDER BY tree_id), 0) AS z
    FROM ({_node_visits_sql(FEATURE_MATRIX)}) WHERE model_name = 'boosted' GROUP BY lctn_id, label, tree_id)
SELECT row_number() OVER (ORDER BY tree_id)::INT AS round_no, avg(ln(1 + exp(if(label = 1, -z, z)))) AS log_loss,
       count(*) FILTER (label = 0 AND round(z, 9) > 0) AS false_positives,
       count(*) FILTER (label = 1 AND round(z, 9) <= 0) AS false_negatives
FROM (SELECT DISTINCT tree_id FROM ensemble_nodes WHERE model_name = 'boosted') LEFT JOIN margins USING (tree_id)
GROUP BY tree_id"""
