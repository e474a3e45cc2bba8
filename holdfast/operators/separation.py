"""Univariate measures of how well each feature separates churned merchants from the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns
from holdfast.operators.features import FEATURES, unpivot_features
from holdfast.operators.metrics import compute_auc
from holdfast.sources.scratch import materialize, create_small_dataframe


def compute_feature_separation(features: DataFrame) -> DataFrame:
    """Compute each feature's per-class means and univariate AUC. The AUC uses values rounded to nine decimals."""
    unpivoted_df = unpivot_features(
        materialize(features.select("label", *FEATURES)), "label"
    )
    class_means = alias_columns(
        churned_mean=F.avg(F.when(unpivoted_df.label == 1, unpivoted_df.feature_value)),
        other_mean=F.avg(F.when(unpivoted_df.label == 0, unpivoted_df.feature_value)),
    )
    auc_df = compute_auc(
        unpivoted_df.withColumn("score", F.round("feature_value", 9)), ["feature"]
    )
    return (
        create_small_dataframe(
            features.sparkSession,
            [{"feature": name} for name in FEATURES],
            "feature string",
        )
        .join(unpivoted_df.groupBy("feature").agg(*class_means), "feature", "left")
        .join(auc_df.select("feature", "auc"), "feature", "left")
    )
