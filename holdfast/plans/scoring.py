"""Score merchants with the stored models and build the derived risk tables.

Models are loaded from `data_dir` by default, or from `model_dir`, the output directory of any training job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.tiers import predicted_class
from holdfast.functions.times import subtract_days
from holdfast.models import inspection
from holdfast.models.ensemble import Model, score
from holdfast.models.settings import BOOSTED, FOREST
from holdfast.operators import risk
from holdfast.operators.features import build_merchant_features
from holdfast.operators.ledger import MerchantTransactions
from holdfast.operators.status import IS_ACTIVE
from holdfast.plans.inputs import (
    load_features_and_model,
    load_features_and_models,
    build_features_with_names,
    load_merchant_transactions,
    load_model,
    resolve_output_dir,
)
from holdfast.plans.preparation import status_upsert
from holdfast.session import run_concurrently
from holdfast.sources.delimited import DelimitedTable
from holdfast.sources.published import PublishedTable
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import SchemaError, read_nodes

MIGRATION_DAYS = 30


def _build_risk_table(features_with_names: DataFrame, model: Model) -> DataFrame:
    scored = score(features_with_names, model).select(
        "merchant_name", "lctn_id", "churn_status", "churn_probability"
    )
    return risk.rank_by_risk(materialize(scored)).select(*risk.ALL_MERCHANT_COLUMNS)


def ensemble_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each merchant's raw output, churn probability and predicted class for each stored model."""
    features, models = load_features_and_models(spark, data_dir, model_dir)
    scored = score(features, *models).select(
        "model_name", "lctn_id", "raw_output", "churn_probability"
    )
    return scored.withColumn("predicted", predicted_class(scored.churn_probability))


def all_merchants_risk(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign risk tiers and ranks to all scored merchants, regardless of status, using the stored forest."""
    return _build_risk_table(*load_features_and_model(spark, data_dir, model_dir))


def active_at_risk(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign risk tiers and ranks to active merchants using the stored forest, skipping costly explanations."""
    features, model = load_features_and_model(spark, data_dir, model_dir)
    return _build_risk_table(features.where(IS_ACTIVE), model).drop("churn_status")


def risk_table_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish the all-merchant risk table as CSV to `risk_export` and read it back."""
    export_table = DelimitedTable(
        spark, resolve_output_dir(spark, output_dir), "risk_export"
    )
    return export_table.replace(all_merchants_risk(spark, data_dir, model_dir)).read()


def risk_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Apply status updates, rescore and merge into `risk_table`, reporting inserts, deletes and tier changes."""
    output_path = resolve_output_dir(spark, output_dir)
    merchant_txns = load_merchant_transactions(spark, data_dir)
    model = load_model(spark, model_dir or data_dir)
    table = PublishedTable(spark, output_path, "risk_table")

    def create_table_if_missing() -> None:
        if not table.exists():
            table.replace(
                _build_risk_table(build_features_with_names(merchant_txns), model)
            )

    def rescore() -> DataFrame:
        updated_txns = MerchantTransactions.of(
            merchant_txns.transactions, status_upsert(spark, data_dir, output_path)
        )
        return _build_risk_table(build_features_with_names(updated_txns), model)

    _, rescored = run_concurrently(spark, create_table_if_missing, rescore)
    return risk.merge_risk_table(table, rescored)


def risk_tier_counts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count active merchants in the low, medium and high risk tiers for each stored model."""
    features, models = load_features_and_models(spark, data_dir, model_dir)
    return risk.count_tiers(
        score(features.where(IS_ACTIVE), *models), [model.name for model in models]
    )


def volume_at_risk(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Aggregate active merchants' recent volume and expected loss from churn by risk tier."""
    features, model = load_features_and_model(spark, data_dir, model_dir)
    return risk.volume_by_tier(score(features.where(IS_ACTIVE), model))


def model_tier_agreement(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count active merchants by forest tier and boosted tier to show the impact of switching models."""
    features, models = load_features_and_models(spark, data_dir, model_dir)
    if len(models) < 2:
        raise SchemaError("Comparing tiers takes both a forest and a boosted model")
    scored = score(features.where(IS_ACTIVE), **{model.name: model for model in models})
    return risk.tier_agreement(scored, FOREST, BOOSTED)


def tier_migration(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return active merchants whose current risk tier differs from their tier computed as of 30 days earlier."""
    merchant_txns = load_merchant_transactions(spark, data_dir)
    reference_time, model = run_concurrently(
        spark,
        lambda: merchant_txns.reference_time,
        lambda: load_model(spark, model_dir or data_dir),
    )

    def compute_tiers(snapshot: MerchantTransactions) -> DataFrame:
        scored = score(build_merchant_features(snapshot).where(IS_ACTIVE), model)
        return risk.with_risk_tier(scored.select("lctn_id", "churn_probability"))

    return (
        compute_tiers(
            merchant_txns.before(subtract_days(reference_time, MIGRATION_DAYS))
        )
        .toDF("lctn_id", "earlier_probability", "earlier_tier")
        .join(compute_tiers(merchant_txns), "lctn_id")
        .where("NOT (earlier_tier <=> risk_tier)")
    )


def stored_feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute split-based feature importance for each stored model."""
    return inspection.split_importance(read_nodes(spark, model_dir or data_dir))


def node_population(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the shares of current merchants and training rows at each stored tree node to detect drift."""
    return inspection.node_traffic(
        *load_features_and_models(spark, data_dir, model_dir)
    )


def boosting_stage_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's loss and errors after each boosting round to help tune the number of rounds."""
    features, model = load_features_and_model(spark, data_dir, model_dir, BOOSTED)
    if model.name != BOOSTED:
        raise SchemaError(f"The node table has no model {BOOSTED!r}")
    return inspection.errors_by_round(features, model)
