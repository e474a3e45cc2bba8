"""Shared helpers for loading query inputs and resolving output directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.ensemble import Model, load_models
from holdfast.models.settings import FOREST
from holdfast.operators.features import build_merchant_features
from holdfast.operators.ledger import MerchantTransactions
from holdfast.session import run_concurrently
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.tables import (
    SchemaError,
    read_nodes,
    read_status,
    read_transactions,
)


def load_merchant_transactions(
    spark: SparkSession, data_dir: str
) -> MerchantTransactions:
    """Load and validate the transaction and status tables, excluding conflicting and unlabelled status rows."""
    return MerchantTransactions.of(
        read_transactions(spark, data_dir), read_status(spark, data_dir)
    )


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source tables and build the labelled features for every merchant."""
    return build_merchant_features(load_merchant_transactions(spark, data_dir))


def build_features_with_names(merchant_txns: MerchantTransactions) -> DataFrame:
    """Build the labelled features for every merchant and add the merchant name."""
    return merchant_txns.with_names(build_merchant_features(merchant_txns))


def load_model(
    spark: SparkSession, model_dir: str, preferred_model: str = FOREST
) -> Model:
    """Load `preferred_model` from a data or training output directory, falling back to the first model found."""
    nodes_df = read_nodes(spark, model_dir)
    models = load_models(
        nodes_df.where(nodes_df.model_name == preferred_model)
    ) or load_models(nodes_df)
    if not models:
        raise SchemaError(f"There is no model in {model_dir}")
    return models[0]


def load_features_and_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    preferred_model: str = FOREST,
) -> tuple[DataFrame, Model]:
    """Load the features (with merchant names) and one stored model concurrently."""
    return run_concurrently(
        spark,
        lambda: build_features_with_names(load_merchant_transactions(spark, data_dir)),
        lambda: load_model(spark, model_dir or data_dir, preferred_model),
    )


def load_features_and_models(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[DataFrame, list[Model]]:
    """Load the features and all stored models concurrently."""
    return run_concurrently(
        spark,
        lambda: load_features(spark, data_dir),
        lambda: load_models(read_nodes(spark, model_dir or data_dir)),
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new path in the shared scratch directory."""
    return output_dir or new_scratch_path(spark, "output")
