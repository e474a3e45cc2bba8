"""A persisted status table maintained by merging change data capture (CDC) records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.skew import find_hot_keys, salted_join
from holdfast.session import run_concurrently
from holdfast.sources.stored import UpsertTable
from holdfast.sources.tables import STATUS, STATUS_UPDATES

_IS_VALID_CHANGE = "merchant_id IS NOT NULL AND change_kind IN ('upsert', 'delete')"


class StatusStore:
    """Stores statuses under `<state_dir>/status` and invalid changes under `<state_dir>/quarantine`.

    Each updated row keeps the metadata of its latest change, and deletes leave a tombstone. Changes may
    therefore be duplicated, arrive out of order or be batched arbitrarily. An `eager` store rewrites
    the table on every merge, which suits large, infrequent merges.
    """

    def __init__(self, spark: SparkSession, state_dir: str, eager: bool = True):
        self._table = UpsertTable(
            spark, f"{state_dir}/status", _apply_changes, eager=eager
        )
        self.quarantine = UpsertTable(
            spark, f"{state_dir}/quarantine", lambda rows: rows.distinct(), eager=eager
        )

    def start_from(self, status_df: DataFrame) -> StatusStore:
        """Initialize the store with the distinct status rows that have an id. No-op if it already exists."""
        if not self._table.exists():
            null_change_columns = {
                name: F.lit(None).cast(data_type)
                for name, data_type in STATUS_UPDATES.items()
                if name not in STATUS
            }
            self._table.upsert(
                status_df.where("merchant_id IS NOT NULL")
                .distinct()
                .withColumns(null_change_columns)
            )
        return self

    def merge(self, updates: DataFrame, batch: int | None = None) -> StatusStore:
        """Apply each merchant's latest change, breaking ties by highest `update_id`. Quarantine invalid changes."""
        is_valid = F.expr(_IS_VALID_CHANGE)
        run_concurrently(
            updates.sparkSession,
            lambda: self._table.upsert(
                _get_latest_changes(updates.where(is_valid)), batch
            ),
            lambda: self.quarantine.upsert(updates.where(~is_valid).distinct(), batch),
        )
        return self

    def current(self) -> DataFrame:
        """Return the current statuses, excluding tombstones, with the `update_id` that last modified each row."""
        return (
            self._table.read()
            .where("change_kind IS DISTINCT FROM 'delete'")
            .select(*STATUS, "update_id")
        )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    change = F.struct(
        "changed_at",
        "update_id",
        "change_kind",
        "merchant_name",
        "churn_status",
        "churned_date",
    )
    return (
        changes.groupBy("merchant_id")
        .agg(F.max(change).alias("latest"))
        .select("merchant_id", "latest.*")
    )


def _apply_changes(rows: DataFrame) -> DataFrame:
    initial_df = rows.where("update_id IS NULL")
    latest_changes = _get_latest_changes(rows.where("update_id IS NOT NULL"))
    unchanged_df = salted_join(
        initial_df,
        latest_changes,
        "merchant_id",
        find_hot_keys(initial_df, "merchant_id"),
        "left_anti",
    )
    return unchanged_df.unionByName(latest_changes)
