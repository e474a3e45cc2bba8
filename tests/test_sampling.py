"""Test that the stratified holdout and folds have exact sizes and depend only on IDs, labels and the seed."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from holdfast.operators.sampling import sample_merchants, split_merchants
from tests.comparing import assert_same_rows, to_pandas


def _create_merchants(spark, num_retained: int, num_churned: int):
    return spark.range(num_retained + num_churned).selectExpr(
        "id AS lctn_id", f"int(id >= {num_retained}) AS label"
    )


def _fold_size_range(folds: pd.Series) -> int:
    sizes = folds.value_counts().reindex(range(1, 6), fill_value=0)
    assert sizes.sum() == len(folds)
    return sizes.max() - sizes.min()


@pytest.mark.parametrize(
    "retained, churned", [(803, 199), (14, 9), (3, 3), (7, 0), (0, 1), (0, 0)]
)
def test_stratified_holdout_and_fold_sizes(at_scale, retained, churned):
    pdf = to_pandas(
        split_merchants(_create_merchants(at_scale, retained, churned)).merchants
    )
    test_pdf = pdf[pdf.is_test]
    train_pdf = pdf[~pdf.is_test]

    assert len(test_pdf) == math.ceil((retained + churned) / 5)
    assert (
        abs(test_pdf.label.sum() * len(pdf) - len(test_pdf) * churned) <= len(pdf) / 2
    )
    assert pdf.search_fold.isna().equals(pdf.is_test)
    for subset, fold_col in ((pdf, "fold"), (train_pdf, "search_fold")):
        assert _fold_size_range(subset[fold_col]) <= 1
        assert all(
            _fold_size_range(subset[subset.label == label][fold_col]) <= 1
            for label in (0, 1)
        )


def test_split_depends_on_seed_but_not_partitioning(spark, at_scale):
    baseline_df = split_merchants(_create_merchants(spark, 400, 100)).merchants
    assert_same_rows(
        baseline_df,
        split_merchants(_create_merchants(at_scale, 400, 100).repartition(7)).merchants,
    )
    reseeded_df = split_merchants(_create_merchants(spark, 400, 100), seed=1).merchants
    assert not to_pandas(baseline_df, "lctn_id").is_test.equals(
        to_pandas(reseeded_df, "lctn_id").is_test
    )


def test_splits_are_uncorrelated_with_ids_and_fold_assignments_are_independent(spark):
    pdf = to_pandas(split_merchants(_create_merchants(spark, 8000, 2000)).merchants)
    correlations = (
        pdf[["lctn_id", "is_test", "fold", "search_fold"]].astype(float).corr()
    )

    assert correlations.lctn_id.drop("lctn_id").abs().max() < 0.04
    assert pd.crosstab(pdf.fold, pdf.search_fold).to_numpy().min() > 250


def test_raises_when_class_has_fewer_merchants_than_folds(spark):
    with pytest.raises(
        ValueError, match="Label 1 has 4 training merchants, fewer than the 5 folds"
    ):
        split_merchants(_create_merchants(spark, 45, 5)).require_full_folds()


def test_sample_is_deterministic_and_uniform(spark):
    merchants = _create_merchants(spark, 9000, 1000)
    sample_df = sample_merchants(merchants, 1000)

    assert_same_rows(sample_df, sample_merchants(merchants.repartition(5), 1000))
    assert to_pandas(sample_df).lctn_id.mean() == pytest.approx(5000, abs=400)
