"""Test every query that can be expressed in SQL against its reference SQL run in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.plans import (
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    features,
    features_sql,
    population,
    population_sql,
    preparation_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests import samples
from tests.comparing import assert_same_rows, run_sql

SQL_BY_QUERY = {
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.transaction_windows: features_sql.TRANSACTION_WINDOWS,
    features.transaction_gaps: features_sql.TRANSACTION_GAPS,
    features.lifetime_totals: features_sql.LIFETIME_TOTALS,
    features.recency_tenure: features_sql.RECENCY_TENURE,
    features.window_activity: features_sql.WINDOW_ACTIVITY,
    features.gap_stats: features_sql.GAP_STATS,
    features.activity_volatility: features_sql.ACTIVITY_VOLATILITY,
    features.derived_ratios: features_sql.DERIVED_RATIOS,
    features.calendar_day_features: features_sql.CALENDAR_DAY_FEATURES,
    features.customer_order_features: features_sql.CUSTOMER_ORDER_FEATURES,
    features.feature_refresh: features_sql.FEATURES_BY_DELIVERY,
    features.feature_refresh_with_status_changes: features_sql.FEATURES_UNDER_CHANGING_STATUSES,
    features.nightly_feature_refresh: features_sql.FEATURE_MATRIX,
    features.monthly_feature_snapshots: features_sql.MONTHLY_FEATURE_SNAPSHOTS,
    population.quiet_active_merchants: population_sql.QUIET_ACTIVE_MERCHANTS,
    population.cohort_retention: population_sql.COHORT_RETENTION,
    population.daily_trailing_activity: population_sql.DAILY_TRAILING_ACTIVITY,
    population.feature_separation: population_sql.FEATURE_SEPARATION,
    population.feature_drift: population_sql.FEATURE_DRIFT,
    population.merchant_survival: population_sql.SURVIVAL_CURVE,
    evaluation.evaluation_report_run: evaluation_sql.MODEL_COMPARISON,
    evaluation.resampled_auc_spread: evaluation_sql.AUC_ERRORS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.model_summary: evaluation_sql.MODEL_SUMMARY,
    evaluation.tier_calibration: evaluation_sql.TIER_CALIBRATION,
    evaluation.decile_lift: evaluation_sql.DECILE_LIFT,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    scoring.ensemble_scores: scoring_sql.ENSEMBLE_SCORES,
    scoring.all_merchants_risk: scoring_sql.ALL_MERCHANTS_RISK,
    scoring.active_at_risk: scoring_sql.ACTIVE_RANKING,
    scoring.risk_table_export: scoring_sql.ALL_MERCHANTS_RISK,
    scoring.risk_table_upsert: scoring_sql.RISK_TABLE_CHANGES,
    scoring.risk_tier_counts: scoring_sql.RISK_TIER_COUNTS,
    scoring.volume_at_risk: scoring_sql.VOLUME_AT_RISK,
    scoring.model_tier_agreement: scoring_sql.MODEL_TIER_AGREEMENT,
    scoring.tier_migration: scoring_sql.TIER_MIGRATION,
    scoring.node_population: scoring_sql.NODE_POPULATION,
    scoring.boosting_stage_curve: scoring_sql.BOOSTING_STAGE_CURVE,
    scoring.stored_feature_importance: scoring_sql.SPLIT_IMPORTANCE,
    explanation.shapley_values: explanation_sql.SHAPLEY_VALUES,
    explanation.shapley_importance: explanation_sql.SHAPLEY_IMPORTANCE,
    explanation.shapley_distribution: explanation_sql.SHAPLEY_DISTRIBUTION,
    explanation.top_risk_drivers: explanation_sql.TOP_RISK_DRIVERS,
    explanation.driver_mix_by_tier: explanation_sql.DRIVER_MIX_BY_TIER,
    explanation.feature_group_impact: explanation_sql.FEATURE_GROUP_IMPACT,
    explanation.shapley_base_value: explanation_sql.BASE_VALUES,
    explanation.top_at_risk_explained: explanation_sql.CALL_LIST,
    explanation.shapley_waterfall: explanation_sql.WATERFALLS,
    streams.stream_eligible_transactions: preparation_sql.ELIGIBLE_TRANSACTIONS,
    streams.stream_lifetime_totals: features_sql.LIFETIME_TOTALS,
    streams.stream_daily_activity: streams_sql.DAILY_ACTIVITY,
    streams.stream_window_activity: streams_sql.WINDOW_TOTALS,
    streams.stream_gap_stats: features_sql.GAP_STATS,
    streams.stream_silence_spells: streams_sql.SILENCE_SPELLS,
    streams.stream_risk_scores: streams_sql.CURRENT_RISK_SCORES,
    streams.stream_status_upsert: preparation_sql.MERGED_STATUS,
}

# Queries that return rows even when the transactions table is empty.
QUERIES_WITHOUT_TRANSACTIONS = [
    population.feature_separation,
    population.feature_drift,
    streams.stream_risk_scores,
    scoring.risk_tier_counts,
    scoring.node_population,
    scoring.boosting_stage_curve,
]

# Each case is (session fixture name, data directory fixture name, query).
CASES = [
    *[("spark", "small_dir", query) for query in SQL_BY_QUERY],
    *[("at_scale", "odd_dir", query) for query in SQL_BY_QUERY],
    *[("spark", "idle_dir", query) for query in QUERIES_WITHOUT_TRANSACTIONS],
]


@pytest.fixture(scope="module")
def idle_dir(tmp_path_factory) -> str:
    tables = samples.edge_case_tables() | {"consolidated_transactions": []}
    return samples.write_tables(tmp_path_factory.mktemp("idle"), tables)


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since each uses only one core on these small tables."""

    def run_query(session, data_dir, query):
        return query(session, data_dir).toArrow()

    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *map(request.getfixturevalue, case[:2]), case[2])
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[2].__name__}-{case[1]}"
)
def test_query_matches_reference_sql(request, results, case):
    _, data_dir_fixture, query = case
    assert_same_rows(
        results[case].result(),
        run_sql(request.getfixturevalue(data_dir_fixture), SQL_BY_QUERY[query]),
    )
