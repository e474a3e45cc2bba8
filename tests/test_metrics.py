"""Test classification metrics and risk tier labels against hand-computed values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from holdfast.functions.tiers import risk_tier
from holdfast.operators import metrics
from tests.comparing import to_pandas


@pytest.fixture
def scored(at_scale):
    rows = [
        (0, 0.0),
        (0, 0.15),
        (1, 0.35),
        (0, 0.35),
        (1, 0.5),
        (0, 0.6),
        (1, 0.8),
        (1, 1.0),
    ]
    return at_scale.createDataFrame(rows, "label int, score double")


def _format_values(spark, values, formatter) -> list[str]:
    df = spark.range(1).select(F.explode(F.lit(values)).alias("value"))
    return [row[0] for row in df.select(formatter(df.value)).collect()]


def test_auc_gives_half_credit_to_tied_scores(scored):
    assert tuple(metrics.compute_auc(scored, []).first()) == (4, 4, 13.5 / 16)


def test_roc_points(scored):
    points = to_pandas(metrics.compute_roc_curve(scored, []), "point_no")
    assert list(points.fpr) == [0, 0, 0, 0.25, 0.25, 0.5, 0.75, 1]
    assert list(points.tpr) == [0, 0.25, 0.5, 0.5, 0.75, 1, 1, 1]


def test_score_at_decision_threshold_predicts_no_churn(scored):
    counts = metrics.compute_confusion_counts(scored, [])
    report = to_pandas(metrics.build_classification_report(counts, []), "entry")

    assert tuple(counts.first()) == (3, 1, 2, 2)
    assert list(report.loc["Churn"]) == pytest.approx([2 / 3, 1 / 2, 4 / 7, 4])
    assert list(report.loc["Active"]) == pytest.approx([3 / 5, 3 / 4, 2 / 3, 4])
    assert report.f1["accuracy"] == 0.625


def test_risk_tier_includes_upper_bound_and_is_null_for_zero(spark):
    tiers = _format_values(
        spark, [0.0, 1e-9, 0.15, 0.150000001, 0.35, 0.350000001, 1.0], risk_tier
    )
    assert tiers == [
        None,
        "🟢 Low",
        "🟢 Low",
        "🟡 Medium",
        "🟡 Medium",
        "🔴 High",
        "🔴 High",
    ]
