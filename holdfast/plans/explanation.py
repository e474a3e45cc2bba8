"""Explain the stored models' merchant scores with exact Shapley values.

Models are loaded from `data_dir`, or from `model_dir`, which can be the output directory of any training job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.ensemble import Model, explain, score
from holdfast.models.inspection import base_values, mean_interactions
from holdfast.models.settings import BOOSTED
from holdfast.operators import explanations
from holdfast.operators.risk import AT_RISK_COLUMNS, CALL_LIST_SIZE, get_top_n_by_risk
from holdfast.operators.sampling import sample_merchants
from holdfast.operators.status import IS_ACTIVE
from holdfast.plans.inputs import load_features_and_model, load_features_and_models
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_nodes

SAMPLE_SIZE = 1000


def _explain_all_models(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    features_df, models = load_features_and_models(spark, data_dir, model_dir)
    return explain(features_df, *models)


def _explain_forest(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    return explain(*load_features_and_model(spark, data_dir, model_dir)).drop(
        "merchant_name"
    )


def _explain_top_risk_merchants(
    features_df: DataFrame, model: Model, count: int
) -> DataFrame:
    """Score all active merchants, but explain only the top `count` by risk to limit the cost."""
    return explain(
        get_top_n_by_risk(score(features_df.where(IS_ACTIVE), model), count), model
    )


def shapley_values(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return one Shapley value per stored model, merchant and feature, in probability units (log-odds if boosted)."""
    explained_df = _explain_all_models(spark, data_dir, model_dir)
    return explanations.by_contribution(explained_df, "model_name", "lctn_id").drop(
        "feature_value"
    )


def shapley_base_value(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each stored model's expected output, the baseline for its Shapley values."""
    return base_values(read_nodes(spark, model_dir or data_dir))


def shapley_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank features by mean absolute Shapley value across all merchants."""
    return explanations.mean_impact(
        _explain_all_models(spark, data_dir, model_dir)
    ).drop("merchants")


def shapley_interactions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Decompose Shapley values into main and pairwise effects to identify feature interactions."""
    return mean_interactions(*load_features_and_models(spark, data_dir, model_dir))


def sampled_shapley_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate mean absolute Shapley values from 1,000 random merchants, for when a full run is too expensive."""
    features_df, models = load_features_and_models(spark, data_dir, model_dir)
    importance_df = explanations.mean_impact(
        explain(sample_merchants(features_df, SAMPLE_SIZE), *models)
    )
    return importance_df.selectExpr(
        "model_name", "feature", "merchants AS sample_size", "mean_abs_contribution"
    )


def shapley_distribution(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each merchant's feature values and Shapley values for the stored forest's top 20 features."""
    return explanations.impact_points(
        materialize(_explain_forest(spark, data_dir, model_dir))
    )


def top_risk_drivers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return a text summary per merchant of the three features with the largest impact on its forest score."""
    return explanations.with_drivers(
        _explain_forest(spark, data_dir, model_dir)
    ).select("lctn_id", "top_risk_drivers")


def top_at_risk_explained(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the call list: the boosted model's 20 highest-risk active merchants, with their risk drivers."""
    top_risk_df = _explain_top_risk_merchants(
        *load_features_and_model(spark, data_dir, model_dir, BOOSTED), CALL_LIST_SIZE
    )
    return explanations.with_drivers(top_risk_df).select(*AT_RISK_COLUMNS)


def shapley_waterfall(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return waterfall steps from the forest's base value to the score for the five highest-risk active merchants."""
    top_risk_df = _explain_top_risk_merchants(
        *load_features_and_model(spark, data_dir, model_dir), explanations.WATERFALLS
    )
    return explanations.waterfalls(top_risk_df)


def driver_mix_by_tier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Break down each risk tier's active merchants by top risk driver, for planning targeted outreach."""
    features_df, model = load_features_and_model(spark, data_dir, model_dir)
    return explanations.lead_drivers_by_tier(
        explain(features_df.where(IS_ACTIVE), model)
    )


def feature_group_impact(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Sum Shapley values per model and merchant into recency, frequency, monetary and tenure groups."""
    return explanations.impact_by_group(_explain_all_models(spark, data_dir, model_dir))
