"""Survival analysis of merchant time to churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns
from holdfast.operators.ledger import MerchantTransactions
from holdfast.operators.status import churn_label


def survival_curve(transactions: MerchantTransactions) -> DataFrame:
    """Compute the Kaplan-Meier survival curve over merchant lifetimes, in calendar days.

    A lifetime starts at the first eligible transaction. Merchants that have not churned by the reference date are
    right-censored at that date, and those with an unknown churn date are excluded.
    """
    reference_date = transactions.reference_time.cast("date")
    churn_date = F.col("churned_date").cast("date")
    has_churned = (churn_label() == 1) & (churn_date <= reference_date)
    lifetime = F.datediff(
        F.when(has_churned, churn_date).otherwise(reference_date),
        F.col("first_tx").cast("date"),
    )
    event_counts = (
        transactions.trading_merchants()
        .where(F.isnotnull("first_tx") & has_churned.isNotNull())
        .groupBy(lifetime.cast("bigint").alias("lifetime_days"))
        .agg(
            *alias_columns(
                churned=F.count_if(has_churned), censored=F.count_if(~has_churned)
            )
        )
    )
    # Unpartitioned windows are safe here: there is at most one row per calendar day.
    at_risk = F.sum(event_counts.churned + event_counts.censored).over(
        Window.orderBy(F.desc("lifetime_days"))
    )
    survival = F.product(F.expr("1 - churned / at_risk")).over(
        Window.orderBy("lifetime_days")
    )
    risk_table = event_counts.select(
        "lifetime_days", at_risk.alias("at_risk"), "churned", "censored"
    )
    return risk_table.withColumn("survival", survival)
