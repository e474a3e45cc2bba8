"""Class weights, the stratified train/test split and cross-validation fold assignment."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import explode_rows, alias_columns, total
from holdfast.models.settings import SEED
from holdfast.operators.ordering import with_row_number
from holdfast.sources.scratch import ScopedCheckpoint, materialize

TEST_SHARE = Fraction(1, 5)
FOLDS = 5


class DatasetSplit(NamedTuple):
    """Materialized `merchants` with `is_test`, `fold` and `search_fold` columns, and their counts by label."""

    merchants: DataFrame
    class_sizes: tuple[int, int]
    test_sizes: tuple[int, int]
    folds: int

    @property
    def training(self) -> DataFrame:
        return self.merchants.where("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.merchants.where("is_test")

    def require_full_folds(self) -> None:
        """Raise ValueError unless every tuning fold can contain both classes."""
        for label, (class_size, test_size) in enumerate(
            zip(self.class_sizes, self.test_sizes)
        ):
            if class_size - test_size < self.folds:
                raise ValueError(
                    f"Label {label} has {class_size - test_size} training merchants, fewer than the {self.folds} folds"
                )


def count_classes(labelled_df: DataFrame) -> DataFrame:
    """Return a single row with the `retained` and `churned` merchant counts."""
    return labelled_df.agg(
        *alias_columns(retained=total(1 - labelled_df.label), churned=total("label"))
    )


def compute_class_weights(labelled_df: DataFrame) -> DataFrame:
    """Return the size, share and per-model weights of both classes, even if a class has no rows."""
    class_counts = count_classes(labelled_df)
    class_rows = [
        {"label": F.lit(label), "merchants": class_counts[label]} for label in (0, 1)
    ]
    return class_counts.select("*", explode_rows(*class_rows)).selectExpr(
        "label",
        "merchants",
        "try_divide(merchants, retained + churned) AS share",
        "try_divide(retained + churned, 2 * merchants) AS forest_weight",
        "if(label = 0, 1D, try_divide(retained, churned)) AS boosting_weight",
    )


def seeded_merchant_hash(salt: str, seed: int) -> Column:
    """Return a pseudorandom 64-bit hash per merchant that is stable across retries and repartitioning."""
    return F.xxhash64("lctn_id", F.lit(salt), F.lit(seed))


def split_merchants(
    labelled_df: DataFrame,
    test_share: Fraction = TEST_SHARE,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DatasetSplit:
    """Assign a stratified holdout, folds over all merchants, and tuning folds over the training set.

    Each class is ordered by a hash of the merchant id and assigned by position, so the target sizes are met
    exactly and membership depends only on the ids, the labels and the seed.
    """
    with ScopedCheckpoint(labelled_df) as checkpoint:
        return _stratified_split(checkpoint.rows, test_share, num_folds, seed)


def _stratified_split(
    labelled_df: DataFrame, test_share: Fraction, num_folds: int, seed: int
) -> DatasetSplit:
    class_sizes = tuple(count_classes(labelled_df).first())
    test_count = math.ceil(sum(class_sizes) * test_share)
    churned_test_count = round(
        Fraction(test_count * class_sizes[1], max(sum(class_sizes), 1))
    )
    test_sizes = (test_count - churned_test_count, churned_test_count)
    training_sizes = (class_sizes[0] - test_sizes[0], class_sizes[1] - test_sizes[1])

    ranked_df = (
        with_row_number(
            labelled_df,
            ["label", seeded_merchant_hash("split", seed), "lctn_id"],
            "position",
        )
        .withColumn("card", F.col("position") - _value_by_label(1, 1 + class_sizes[0]))
        .withColumn("training_card", F.col("card") - _value_by_label(*test_sizes))
    )
    is_test = ranked_df.training_card < 0
    split_columns = alias_columns(
        is_test=is_test,
        fold=_assign_fold("card", class_sizes, num_folds, seed),
        search_fold=F.when(
            ~is_test, _assign_fold("training_card", training_sizes, num_folds, seed)
        ),
    )
    return DatasetSplit(
        materialize(ranked_df.select(*labelled_df.columns, *split_columns)),
        class_sizes,
        test_sizes,
        num_folds,
    )


def sample_merchants(
    merchants: DataFrame, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Return a deterministic uniform sample without replacement."""
    return merchants.orderBy(seeded_merchant_hash("sample", seed), "lctn_id").limit(
        sample_size
    )


def _value_by_label(retained_value: int, churned_value: int) -> Column:
    return F.when(F.col("label") == 0, retained_value).otherwise(churned_value)


def _assign_fold(
    index_col: str, class_sizes: tuple[int, int], num_folds: int, seed: int
) -> Column:
    """Assign folds round-robin by `index_col`, the merchant's zero-based index within its class.

    Each full block of `num_folds` rows starts at a random fold, so two assignments over the same ordering are
    independent. The two classes' partial blocks take consecutive folds, so overall fold sizes also differ by at most 1.
    """
    block = F.floor(F.col(index_col) / num_folds)
    is_full_block = block < _value_by_label(
        class_sizes[0] // num_folds, class_sizes[1] // num_folds
    )
    offset = F.when(
        is_full_block, F.hash(block, "label", F.lit(index_col), F.lit(seed))
    ).otherwise(_value_by_label(0, class_sizes[0]))
    return (1 + F.pmod(F.col(index_col) + offset, num_folds)).cast("int")
