"""Evaluation of the predictions logged by earlier runs.

Only rows with a label of 0 or 1 and a score between 0 and 1 are evaluated. The `eval_set` 'test' is the holdout,
and every other value is a cross-validation fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns
from holdfast.functions.tiers import risk_tier
from holdfast.models.isotonic import apply_calibration, fit_calibration
from holdfast.operators import comparison, metrics
from holdfast.operators.comparison import EVAL_SET, IS_FOLD, IS_HOLDOUT, MODEL
from holdfast.plans.inputs import resolve_output_dir
from holdfast.sources.published import PublishedTable, publish
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import read_predictions


def _read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(spark, data_dir).where(metrics.IS_VALID_PREDICTION)


def _read_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_valid_predictions(spark, data_dir).where(IS_HOLDOUT)


def _read_out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_valid_predictions(spark, data_dir).where(IS_FOLD)


def evaluation_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the reports and `ignored_rows`, and return each model's fold and test AUCs and each run's best model."""
    predictions = read_predictions(spark, data_dir)
    valid_df = predictions.where(metrics.IS_VALID_PREDICTION)
    auc_df = materialize(metrics.compute_auc(valid_df, EVAL_SET))
    count_aggs = alias_columns(
        logged=F.count("*"),
        ignored=F.count("*") - F.count_if(F.expr(metrics.IS_VALID_PREDICTION)),
    )
    reports = comparison.evaluation_reports(auc_df, valid_df.where(IS_HOLDOUT))
    publish(
        {**reports, "ignored_rows": predictions.groupBy(*MODEL).agg(*count_aggs)},
        resolve_output_dir(spark, output_dir),
    )
    return comparison.compare_models(auc_df)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run, model and evaluation set (fold or holdout)."""
    return metrics.compute_auc(_read_valid_predictions(spark, data_dir), EVAL_SET)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `roc_auc` to within 0.004 without sorting the scores."""
    return metrics.compute_approx_auc(
        _read_valid_predictions(spark, data_dir), EVAL_SET
    )


def resampled_auc_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test AUC with its standard error, to show whether model differences exceed sampling noise."""
    return metrics.compute_auc_with_standard_error(
        _read_holdout_predictions(spark, data_dir), MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points of each model's ROC curve on the holdout."""
    return metrics.compute_roc_curve(_read_holdout_predictions(spark, data_dir), MODEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's holdout predictions by actual and predicted class."""
    return metrics.unpivot_confusion_counts(
        metrics.compute_confusion_counts(
            _read_holdout_predictions(spark, data_dir), MODEL
        ),
        MODEL,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and averages, on the holdout."""
    return metrics.build_classification_report(
        metrics.compute_confusion_counts(
            _read_holdout_predictions(spark, data_dir), MODEL
        ),
        MODEL,
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's comparison table: three AUC metrics for the two models, as numbers and formatted strings."""
    return comparison.summary_table(comparison.compare_models(roc_auc(spark, data_dir)))


def tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates per risk tier, using out-of-fold predictions."""
    return metrics.compute_calibration(
        _read_out_of_fold_predictions(spark, data_dir), MODEL
    )


def calibrated_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate holdout scores to out-of-fold churn rates, so the risk tiers reflect observed churn.

    The calibration mapping is published as `score_mapping`, which `apply_calibration` can apply to later scores.
    """
    mapping_table = PublishedTable(
        spark, resolve_output_dir(spark, output_dir), "score_mapping"
    )
    mapping_table.replace(
        fit_calibration(_read_out_of_fold_predictions(spark, data_dir), MODEL)
    )
    scores = (
        _read_holdout_predictions(spark, data_dir)
        .select(*MODEL, "lctn_id", "score")
        .distinct()
    )
    calibrated_df = apply_calibration(scores, mapping_table.read(), MODEL)
    return calibrated_df.withColumn(
        "risk_tier", risk_tier(calibrated_df.calibrated_probability)
    )


def decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and churners captured per decile of the out-of-fold scores, ranked highest first."""
    return metrics.compute_decile_lift(
        _read_out_of_fold_predictions(spark, data_dir), MODEL
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alert threshold that maximizes out-of-fold F1 and evaluate it on the holdout."""
    return metrics.find_best_f1_threshold(
        _read_valid_predictions(spark, data_dir), MODEL, F.expr(IS_HOLDOUT)
    )
