"""Risk rankings and tier reports for scored merchants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import first_matching_rule, alias_columns
from holdfast.functions.tiers import RISK_TIERS, risk_tier
from holdfast.operators.ordering import SortOrder, with_row_number, get_top_n
from holdfast.sources.published import PublishedTable
from holdfast.sources.scratch import materialize, create_small_dataframe

CALL_LIST_SIZE = 20

_RISK_COLUMNS = ("churn_probability", "risk_tier")
ALL_MERCHANT_COLUMNS = (
    "merchant_name",
    "lctn_id",
    "churn_status",
    *_RISK_COLUMNS,
    "risk_rank",
)
AT_RISK_COLUMNS = (
    "merchant_name",
    "lctn_id",
    *_RISK_COLUMNS,
    "top_risk_drivers",
    "risk_rank",
)

# A merchant's merge outcome is the first one whose condition matches.
_MERGE_OUTCOMES = {
    "inserted": "old IS NULL",
    "deleted": "new IS NULL",
    "kept": "old.risk_tier <=> new.risk_tier",
    "moved": "true",
}


def _risk_sort_order() -> SortOrder:
    return [F.desc("churn_probability"), "lctn_id"]


def with_risk_tier(scored: DataFrame) -> DataFrame:
    """Add `risk_tier`, derived from `churn_probability`."""
    return scored.withColumn("risk_tier", risk_tier(scored.churn_probability))


def rank_by_risk(scored: DataFrame) -> DataFrame:
    """Add `risk_tier` and `risk_rank` to materialized rows, and sort by rank. Ties are broken by merchant id."""
    return with_risk_tier(with_row_number(scored, _risk_sort_order(), "risk_rank"))


def get_top_n_by_risk(scored: DataFrame, n: int = CALL_LIST_SIZE) -> DataFrame:
    """Return the first `n` rows of `rank_by_risk` without a full sort."""
    return with_risk_tier(get_top_n(scored, _risk_sort_order(), n, "risk_rank"))


def count_tiers(scored: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Count `merchants` per model and risk tier, with 0 for the empty tiers of each model in `model_names`."""
    combinations = [
        {"model_name": model, "risk_tier": tier}
        for model in model_names
        for tier in RISK_TIERS
    ]
    placeholders = create_small_dataframe(
        scored.sparkSession, combinations, "model_name string, risk_tier string"
    )
    return (
        with_risk_tier(scored)
        .where("risk_tier IS NOT NULL")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("model_name", "risk_tier")
        .agg(F.count("lctn_id").alias("merchants"))
    )


def volume_by_tier(scored: DataFrame) -> DataFrame:
    """Sum each tier's volume over the last 90 days and its expected loss to churn. Negative net volumes count as 0."""
    volume = F.greatest("vol_last_90d", F.lit(0.0))
    loss = volume * scored.churn_probability
    return (
        with_risk_tier(scored)
        .where("risk_tier IS NOT NULL")
        .groupBy("risk_tier")
        .agg(
            *alias_columns(
                merchants=F.count("*"), volume=F.sum(volume), expected_loss=F.sum(loss)
            )
        )
        .withColumn(
            "volume_share",
            F.try_divide("volume", F.sum("volume").over(Window.partitionBy())),
        )
    )


def tier_agreement(
    probabilities: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Cross-tabulate merchants by the tiers of two probability columns, with their mean absolute difference."""
    tiers = {
        f"{name}_tier": risk_tier(probabilities[name], at_zero="none")
        for name in (first_col, second_col)
    }
    difference = F.abs(probabilities[first_col] - probabilities[second_col])
    metrics = alias_columns(merchants=F.count("*"), mean_difference=F.avg(difference))
    return probabilities.groupBy(*alias_columns(**tiers)).agg(*metrics)


def merge_risk_table(table: PublishedTable, source: DataFrame) -> DataFrame:
    """Insert, update and delete merchants so a stored risk table matches `source`, and return each merchant's outcome.

    The write is skipped if nothing has changed.
    """

    def pack_as_struct(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("lctn_id", F.struct(*source.columns).alias(name))

    joined = materialize(
        pack_as_struct(table.read(), "old").join(
            pack_as_struct(source, "new"), "lctn_id", "full"
        )
    )
    if not joined.where("NOT (old <=> new)").isEmpty():
        table.replace(joined.where("new IS NOT NULL").select("new.*"))
    return joined.select(
        "lctn_id",
        first_matching_rule(_MERGE_OUTCOMES).alias("outcome"),
        F.col("old.risk_tier").alias("old_tier"),
        F.col("new.risk_tier").alias("new_tier"),
        "new.churn_probability",
    )
