"""DuckDB reference queries that the tests use to verify the results of `explanation`.

Shapley values are computed directly from their definition: a weighted sum over the subsets of the features on
each leaf's path. Bitmasks encode both the subsets and the features whose split conditions a merchant satisfies.
"""

from holdfast.operators.features import FEATURE_GROUPS
from holdfast.plans.population_sql import FEATURE_VALUES
from holdfast.plans.preparation_sql import eligible_sql
from holdfast.plans.scoring_sql import ROOTS, risk_sql

BASE_VALUES = f"""
SELECT model_name, count(DISTINCT tree_id) AS trees, count(*) AS leaves,
       sum(tree_weight * leaf_value * cover / root_cover) AS base_value
FROM ensemble_nodes JOIN (SELECT tree_id, max(cover) AS root_cover FROM ({ROOTS}) GROUP BY 1) USING (tree_id)
WHERE left_id IS NULL AND right_id IS NULL GROUP BY model_name"""

_EXPLAINED = f"""
WITH RECURSIVE merchant_values AS MATERIALIZED ({FEATURE_VALUES}),
edges AS MATERIALIZED (
    SELECT child_id, parent.node_id AS parent_id, parent.feature, child.cover / parent.cover AS share,
           if(child_id = parent.right_id, edge, '-inf'::DOUBLE) AS low,
           if(child_id = parent.left_id, edge, 'inf'::DOUBLE) AS high
    FROM (SELECT *, unnest([left_id, right_id]) AS child_id, coalesce(threshold, '-inf') AS edge
          FROM ensemble_nodes) parent
    JOIN ensemble_nodes child ON child.node_id = child_id),
ancestry AS (
    SELECT node_id AS leaf, node_id AS child_id FROM ensemble_nodes WHERE feature IS NULL
    UNION ALL
    SELECT leaf, parent_id FROM ancestry JOIN edges USING (child_id)),
tests AS MATERIALIZED (
    SELECT leaf, feature, max(low) AS low, min(high) AS high, product(share) AS share,
           1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature) - 1) AS bit,
           count(*) OVER (PARTITION BY leaf)::INT AS players
    FROM ancestry JOIN edges USING (child_id) GROUP BY leaf, feature
    QUALIFY count(feature) OVER (PARTITION BY leaf) = players),
outcomes AS MATERIALIZED (
    SELECT lctn_id, leaf, bit_or(if(feature_value > low AND feature_value <= high, bit, 0)) AS passed
    FROM tests JOIN merchant_values USING (feature) GROUP BY lctn_id, leaf),
worths AS MATERIALIZED (
    SELECT leaf, passed, known, product(if(known & bit > 0, (passed & bit > 0)::INT, share)) AS worth
    FROM (SELECT *, unnest(range(1 << players)) AS known FROM tests)
    JOIN (SELECT DISTINCT leaf, passed FROM outcomes) USING (leaf)
    GROUP BY leaf, passed, known),
earnings AS MATERIALIZED (
    SELECT model_name, leaf, passed, tests.feature,
           sum(tree_weight * leaf_value * if(known & bit > 0, worth, -worth)
               * factorial(bit_count(known & ~bit)) * factorial(players - 1 - bit_count(known & ~bit))
               / factorial(players)) AS earned
    FROM worths JOIN tests USING (leaf) JOIN ensemble_nodes ON leaf = node_id
    GROUP BY model_name, leaf, passed, tests.feature),
totals AS (
    SELECT model_name, lctn_id, feature, sum(earned) AS earned
    FROM outcomes JOIN earnings USING (leaf, passed) GROUP BY model_name, lctn_id, feature)
SELECT model_name, lctn_id, feature, feature_value, coalesce(earned, 0) AS contribution,
       row_number() OVER (
           PARTITION BY model_name, lctn_id ORDER BY round(abs(contribution), 9) DESC, feature) AS strength
FROM (SELECT *, unnest(['forest', 'boosted']) AS model_name FROM merchant_values)
LEFT JOIN totals USING (model_name, lctn_id, feature)"""

_DRIVERS = f"""
SELECT model_name, lctn_id, string_agg(
    printf('%s%s (%s%.3f)', if(nanos > 0, '↑', '↓'), feature, if(nanos < 0, '-', '+'),
           (abs(nanos) + 500000) // 1000000 / 1000),
    ' | ' ORDER BY strength) AS top_risk_drivers
FROM (SELECT *, round(contribution * 1e9)::BIGINT AS nanos FROM ({_EXPLAINED}) WHERE strength <= 3)
GROUP BY model_name, lctn_id"""

_ACTIVE_RISK = risk_sql(eligible_sql(), "forest", "churn_status = 'active'")


def explained_ranking_sql(model: str) -> str:
    """Build a query that ranks active merchants by a model's score and includes their risk drivers."""
    return f"""
    SELECT merchant_name, lctn_id, churn_probability, risk_tier, top_risk_drivers, risk_rank
    FROM ({risk_sql(eligible_sql(), model, "churn_status = 'active'")}) JOIN ({_DRIVERS}) USING (lctn_id)
    WHERE model_name = '{model}'"""


SHAPLEY_VALUES = (
    f"SELECT model_name, lctn_id, feature, contribution FROM ({_EXPLAINED})"
)

SHAPLEY_IMPORTANCE = f"""
SELECT model_name, feature, avg(abs(contribution)) AS mean_abs_contribution,
       row_number() OVER (
           PARTITION BY model_name ORDER BY round(mean_abs_contribution, 9) DESC, feature)::INT AS feature_rank
FROM ({_EXPLAINED}) GROUP BY model_name, feature"""

SHAPLEY_DISTRIBUTION = f"""
SELECT lctn_id, feature, feature_value, contribution,
       dense_rank() OVER (ORDER BY round(impact, 9) DESC, feature)::INT AS feature_rank
FROM (
    SELECT *, avg(abs(contribution)) OVER (PARTITION BY feature) AS impact
    FROM ({_EXPLAINED}) WHERE model_name = 'forest')
QUALIFY feature_rank <= 20"""

TOP_RISK_DRIVERS = (
    f"SELECT lctn_id, top_risk_drivers FROM ({_DRIVERS}) WHERE model_name = 'forest'"
)

CALL_LIST = f"{explained_ranking_sql('boosted')} AND risk_rank <= 20"

WATERFALLS = f"""
WITH steps AS (
    SELECT model_name, lctn_id, least(strength, 10)::INT AS step_no,
           if(strength < 10, feature, '17 other features') AS step_feature,
           if(strength < 10, feature_value, NULL) AS step_value, sum(contribution) AS contribution
    FROM ({_EXPLAINED}) WHERE model_name = 'forest' GROUP BY ALL)
SELECT lctn_id, step_no, risk_rank, merchant_name,
       printf('%.1f%%', (round(churn_probability * 1e9)::BIGINT + 500000) // 1000000 / 10) AS probability_text,
       step_feature AS feature, step_value AS feature_value, contribution,
       base_value + sum(contribution) OVER path - contribution AS start_value,
       base_value + sum(contribution) OVER path AS end_value
FROM steps JOIN ({_ACTIVE_RISK}) USING (lctn_id) JOIN ({BASE_VALUES}) USING (model_name)
WHERE risk_rank <= 5
WINDOW path AS (PARTITION BY lctn_id ORDER BY step_no DESC)"""

DRIVER_MIX_BY_TIER = f"""
SELECT risk_tier, feature, round(contribution, 9) > 0 AS raises_risk, count(*) AS merchants,
       merchants / sum(count(*)) OVER (PARTITION BY risk_tier) AS tier_share, avg(contribution) AS mean_contribution
FROM ({_EXPLAINED}) JOIN ({_ACTIVE_RISK}) USING (lctn_id)
WHERE model_name = 'forest' AND strength = 1 AND risk_tier IS NOT NULL
GROUP BY risk_tier, feature, raises_risk"""

FEATURE_GROUP_IMPACT = f"""
SELECT model_name, lctn_id,
       sum(contribution) FILTER (feature IN {FEATURE_GROUPS["recency"]}) AS recency,
       sum(contribution) FILTER (feature IN ('tx_frequency', 'active_days') OR feature ^@ 'tx_count') AS frequency,
       sum(contribution) FILTER (feature IN {FEATURE_GROUPS["monetary"]}) AS monetary,
       sum(contribution) FILTER (feature = 'tenure_days') AS tenure
FROM ({_EXPLAINED}) GROUP BY model_name, lctn_id"""
