"""Deduplication, validation and labelling of the merchant status table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import first_matching_rule, alias_columns
from holdfast.operators.skew import find_hot_keys, salted_join
from holdfast.sources.scratch import materialize
from holdfast.sources.stored import VersionedTable
from holdfast.sources.tables import STATUS

IS_ACTIVE = "churn_status = 'active'"

# The first matching rule sets a status row's verdict. Rows that match a rejection rule get no label.
_REJECTION_RULES = {
    "no_id": "merchant_id IS NULL",
    "conflict": "conflict",
    "no_status": "churn_status IS NULL",
}
_WARNING_RULES = {
    "other_status": "churn_status NOT IN ('active', 'churn')",
    "active_with_date": "churn_status = 'active' AND churned_date IS NOT NULL",
    "churn_without_date": "churn_status = 'churn' AND churned_date IS NULL",
}


def churn_label() -> Column:
    """Return 1 for exactly 'churn'. Other statuses, such as 'Churn' or 'paused', are labelled 0 but are not active."""
    return (F.col("churn_status") == "churn").cast("int")


def deduplicate_merchants(status_df: DataFrame) -> DataFrame:
    """Return one row per non-null merchant id, as `lctn_id`. Its attributes are unreliable if `conflict` is true.

    Comparing each id's minimum and maximum row detects conflicts with map-side aggregation alone.
    """
    attributes = F.struct("merchant_name", "churn_status", "churned_date")
    return (
        status_df.where("merchant_id IS NOT NULL")
        .groupBy("merchant_id")
        .agg(*alias_columns(least=F.min(attributes), greatest=F.max(attributes)))
        .selectExpr(
            "merchant_id AS lctn_id", "least.*", "NOT (least <=> greatest) AS conflict"
        )
    )


def get_labelled_merchants(status_df: DataFrame) -> DataFrame:
    """Return the merchants with exactly one distinct status row and a non-null status."""
    return (
        deduplicate_merchants(status_df)
        .where("NOT conflict AND churn_status IS NOT NULL")
        .drop("conflict")
    )


def get_pinned_merchants(status_df: DataFrame, state_dir: str) -> DataFrame:
    """Return the snapshot of labelled merchants in `state_dir`, creating it when the stream first starts.

    A stream determines eligibility as rows arrive, so it must use the same statuses after a restart.
    """
    table = VersionedTable(status_df.sparkSession, f"{state_dir}/merchants")
    if not table.exists():
        table.replace(get_labelled_merchants(status_df).drop("merchant_name"))
    return table.read()


def validate_status(status_df: DataFrame) -> DataFrame:
    """Return each distinct status row with its `copies` count, a validation `verdict` and a `usable` flag."""
    distinct_df = status_df.groupBy(*STATUS).agg(F.count("*").alias("copies"))
    conflicts = (
        deduplicate_merchants(status_df)
        .where("conflict")
        .selectExpr("lctn_id AS merchant_id", "conflict")
    )
    return (
        salted_join(
            distinct_df,
            conflicts,
            "merchant_id",
            find_hot_keys(status_df, "merchant_id"),
            "left",
        )
        .select(
            *STATUS,
            "copies",
            first_matching_rule(
                _REJECTION_RULES | _WARNING_RULES, otherwise="ok"
            ).alias("verdict"),
        )
        .withColumn("usable", ~F.col("verdict").isin(*_REJECTION_RULES))
    )


def get_rejected_status_rows(status_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Return the rows that `validate_status` rejects, in one pass, by anti-joining the known labelled merchants."""
    rejected_df = status_df.join(
        labelled_df.select(labelled_df.lctn_id.alias("merchant_id")),
        "merchant_id",
        "left_anti",
    )
    return validate_status(materialize(rejected_df)).drop("usable")
