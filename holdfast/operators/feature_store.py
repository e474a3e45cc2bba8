"""Incremental feature store that handles new transactions, late data and status changes without a full history scan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import explode_rows
from holdfast.functions.membership import bloom_semi_join
from holdfast.functions.times import (
    max_timestamp_string,
    month_index,
    timestamp_literal,
)
from holdfast.operators import spans
from holdfast.operators.features import select_labelled_features
from holdfast.operators.ledger import (
    MerchantTransactions,
    churn_cutoff,
    is_within_cutoff,
)
from holdfast.operators.ordering import latest_rows
from holdfast.operators.skew import (
    SkewSplit,
    find_hot_keys,
    find_hot_keys_from_counts,
    salted_join,
)
from holdfast.operators.windows import (
    AGE_BUCKETS,
    WINDOW_COLUMNS,
    apply_window_deltas,
    age_bucket,
    compute_age_bucket_deltas,
    sum_by_age_bucket,
    window_aggregates,
)
from holdfast.session import task_count
from holdfast.sources.scratch import repartition_by_keys, materialize
from holdfast.sources.stored import UpsertTable, VersionedTable, hash_bucket
from holdfast.sources.tables import TRANSACTIONS

# Maximum number of merchants in an IN filter, which is pushed down so that Parquet skips other merchants' pages.
NAMED_MERCHANTS = 1000

# Once new rows reach this fraction of the log, a full rebuild moves less data than an incremental update.
# The log must grow by 25% between rebuilds, so all rebuilds together read at most five times its size.
BULK_THRESHOLD = 0.2

_STATUS_COLUMNS = ["lctn_id", "churn_status", "churned_date"]
_MERCHANT_MONTH_KEYS = ["lctn_id", "month"]


class FeatureStore:
    """Stores the labelled `features` of every merchant and the state needed to update them incrementally.

    `history` logs all transactions, eligible or not, partitioned by month and sorted by merchant and time. `months`
    has one span per merchant and month of that log. Neither depends on churn status, so a changed cut-off rereads at
    most the month that it falls in and the months of the trailing windows.

    A batch recomputes only the spans that it has rows in. Merchants without new rows or a new cut-off reuse the
    `profile` stored with their features, which is only advanced to the new reference time. A bulk load, such as the
    initial load, instead rebuilds all spans and profiles from a single shuffle of the log.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.history = UpsertTable(
            spark,
            f"{folder}/history",
            lambda rows: rows,
            F.col("month"),
            order=["lctn_id", "tran_dt"],
            gather=False,
        )
        self.months = UpsertTable(
            spark,
            f"{folder}/months",
            _get_latest_spans,
            hash_bucket("lctn_id"),
            order=_MERCHANT_MONTH_KEYS,
            gather=False,
        )
        self.features = VersionedTable(spark, f"{folder}/features")

    def log(self, transactions: DataFrame, batch: int) -> None:
        """Ingest a batch of raw transactions. Batch numbers must increase; an already applied batch is skipped."""
        metadata = {
            "month": month_index(F.col("tran_dt")),
            "batch": F.lit(batch).cast("bigint"),
        }
        self.history.upsert(
            transactions.where("lctn_id IS NOT NULL")
            .select(*TRANSACTIONS)
            .withColumns(metadata),
            batch,
        )

    def refresh(self, merchants: DataFrame) -> DataFrame:
        """Update the features with all logged transactions, using the statuses of the labelled `merchants`.

        Idempotent: rerunning it changes nothing, and it completes an interrupted refresh.
        """
        batch = self.history.last_batch()
        new_rows = self._logged_since(self.features.last_batch())
        is_bulk = new_rows.count() >= BULK_THRESHOLD * self.history.read().count()
        profiles = (
            self._rebuilt(merchants, batch)
            if is_bulk
            else self._updated(merchants, new_rows, batch)
        )
        profiles = profiles.withColumn(
            "profile", F.struct("churned_date", *spans.MEASURES, *WINDOW_COLUMNS)
        )
        return self.features.rewrite(
            select_labelled_features(profiles, "profile"), batch
        ).read()

    def _rebuilt(self, merchants: DataFrame, batch: int) -> DataFrame:
        """Rebuild all monthly spans and profiles in one pass, and return the profiles.

        Histories are split at month ends, window boundaries and the cut-off. Each segment is aggregated into its month
        and, if it is eligible, into its merchant's lifetime span, whose month is null.
        """
        merchant_txns = MerchantTransactions(
            self.history.read().select(*TRANSACTIONS), _select_churn_status(merchants)
        )
        reference_time = merchant_txns.reference_time
        skew_split = SkewSplit.of(
            merchant_txns.transactions, "lctn_id", merchant_txns.hot_merchants
        )
        histories = skew_split.partitioned(merchant_txns.transactions.count()).join(
            merchant_txns.merchants, how="left"
        )
        is_eligible = (F.isnotnull("churn_status") & is_within_cutoff()).eqNullSafe(
            True
        )
        segment_keys = {
            "own_month": month_index(F.col("tran_dt")),
            "own_band": age_bucket(reference_time),
            "eligible": is_eligible,
        }
        segments = spans.summarize_spans(histories, _STATUS_COLUMNS, **segment_keys)

        groupings = {"month": segments.own_month, "band": F.lit(None)}, {
            "month": F.lit(None),
            "band": segments.own_band,
        }
        exploded = segments.select("*", explode_rows(*groupings)).where(
            "month IS NOT NULL OR eligible"
        )
        merged = spans.merge(
            exploded, [*_STATUS_COLUMNS, "month"], **window_aggregates()
        ).withColumn("batch", F.lit(batch))
        columns = [*_MERCHANT_MONTH_KEYS, *spans.MEASURES, "batch"]
        return self.months.start_over(
            merged, columns, F.isnull("month"), batch
        ).withColumn("reference_date", reference_time)

    def _updated(
        self, merchants: DataFrame, new_rows: DataFrame, batch: int
    ) -> DataFrame:
        """Return all profiles by applying incremental changes to the stored ones."""
        stored = self.features.read() if self.features.exists() else None
        previous_time = (
            None
            if stored is None
            else stored.agg(max_timestamp_string("reference_date")).first()[0]
        )
        hot_keys = list(
            {
                *find_hot_keys(new_rows, "lctn_id"),
                *(
                    find_hot_keys_from_counts(stored, "lctn_id", "tx_count")
                    if previous_time
                    else []
                ),
            }
        )
        self._renew_months(batch, hot_keys)

        merchant_state = materialize(
            _join_stored_profiles(
                merchants, stored if previous_time else None, new_rows
            )
        )
        lifetimes = self._lifetimes(
            merchant_state.where("is_new OR has_arrivals").select(_STATUS_COLUMNS),
            hot_keys,
        )
        if previous_time:
            unchanged = merchant_state.where("NOT (is_new OR has_arrivals)").select(
                *spans.MERCHANT_KEYS, "profile.*"
            )
            lifetimes = lifetimes.unionByName(unchanged.select(lifetimes.columns))
        lifetimes = materialize(lifetimes)
        reference_time = lifetimes.agg(max_timestamp_string("last_tx")).first()[0]

        return (
            lifetimes.join(merchant_state.select("lctn_id", "churned_date"), "lctn_id")
            .join(
                self._windows(
                    merchant_state, previous_time, reference_time, new_rows, hot_keys
                ),
                "lctn_id",
                "left",
            )
            .fillna(0, WINDOW_COLUMNS)
            .withColumn("reference_date", timestamp_literal(reference_time))
        )

    def _logged_since(self, batch: int | None) -> DataFrame:
        rows = self.history.read_written_after(batch)
        return rows if batch is None else rows.where(rows.batch > batch)

    def _renew_months(self, batch: int, hot: Sequence) -> None:
        if not self.months.has_applied(batch):
            new_rows = self._logged_since(self.months.last_batch())
            histories = self._histories(
                new_rows.select(_MERCHANT_MONTH_KEYS).distinct(), hot
            )
            updated_spans = spans.summarize_spans(
                histories, ["lctn_id"], month=F.col("month")
            )
            self.months.upsert(updated_spans.withColumn("batch", F.lit(batch)), batch)

    def _lifetimes(self, merchants: DataFrame, hot: Sequence) -> DataFrame:
        """Build one span per merchant from full months before its cut-off and the eligible rows of a partial month."""
        months = self.months.read_parts_of(merchants)
        churned = merchants.where("churned_date IS NOT NULL").withColumn(
            "month", month_index(churn_cutoff())
        )
        # Spans only ever widen, so if a stale version straddles the cut-off, the latest version does too.
        cutoff_months = bloom_semi_join(
            months, churned.select(_MERCHANT_MONTH_KEYS)
        ).join(churned, _MERCHANT_MONTH_KEYS)
        partial_months = cutoff_months.where(
            is_within_cutoff("first_tx") & ~is_within_cutoff("last_tx")
        ).select(*_STATUS_COLUMNS, "month")
        eligible = self._histories(partial_months.distinct(), hot).where(
            is_within_cutoff()
        )
        truncated_spans = spans.summarize_spans(
            eligible, ["lctn_id"], month=F.col("month")
        )

        # Give truncated spans a higher batch number so that they replace the full month during deduplication.
        merchant_spans = bloom_semi_join(months, merchants.select("lctn_id"))
        merchant_spans = merchant_spans.unionByName(
            truncated_spans.withColumn("batch", F.lit(self.months.last_batch() + 1))
        )
        latest_spans = _get_latest_spans(
            repartition_by_keys(
                merchant_spans,
                task_count(merchant_spans.sparkSession, months.count()),
                "lctn_id",
            )
        )
        return spans.merge(
            latest_spans.join(merchants, "lctn_id").where(is_within_cutoff("last_tx"))
        )

    def _histories(self, merchant_months: DataFrame, hot: Sequence) -> SkewSplit:
        """Read the logged transactions for `merchant_months` and join its columns to them."""
        merchant_months = materialize(merchant_months)
        months = {
            month for (month,) in merchant_months.select("month").distinct().collect()
        }
        rows = _prefilter_by_merchant(
            self.history.read_parts(months),
            merchant_months.select(_MERCHANT_MONTH_KEYS),
        )
        return (
            SkewSplit.of(rows, "lctn_id", hot)
            .partitioned(rows.count(), "month")
            .join(merchant_months, "month")
        )

    def _windows(
        self,
        merchant_state: DataFrame,
        before: str | None,
        now: str | None,
        new_rows: DataFrame,
        hot: Sequence,
    ) -> DataFrame:
        """Compute window totals from scratch for new merchants. For the rest, add new rows, then slide the windows."""

        def filter_eligible(rows: DataFrame, merchants: DataFrame) -> DataFrame:
            return salted_join(
                rows, merchants.select("lctn_id", "churned_date"), "lctn_id", hot
            ).where(is_within_cutoff())

        new_merchants = merchant_state.where("is_new")
        existing_merchants = merchant_state.where("NOT is_new")
        lookback_rows = _prefilter_by_merchant(
            self.history.read_parts(
                _lookback_month_range([now], 0, AGE_BUCKETS[-1] + 1)
            ),
            new_merchants.select("lctn_id"),
        )
        deltas = [
            sum_by_age_bucket(
                filter_eligible(lookback_rows, new_merchants),
                band=age_bucket(timestamp_literal(now)),
            )
        ]
        if not before:
            return apply_window_deltas(None, deltas)
        boundary_months = {
            month
            for bucket in AGE_BUCKETS
            for month in _lookback_month_range([before, now], bucket + 1, bucket + 1)
        }
        deltas += [
            sum_by_age_bucket(
                filter_eligible(new_rows, existing_merchants),
                band=age_bucket(timestamp_literal(before)),
            ),
            compute_age_bucket_deltas(
                filter_eligible(
                    self.history.read_parts(boundary_months), existing_merchants
                ),
                timestamp_literal(before),
                timestamp_literal(now),
            ),
        ]
        return apply_window_deltas(
            existing_merchants.select("lctn_id", "profile.*"), deltas
        )


def _select_churn_status(merchants: DataFrame) -> DataFrame:
    return merchants.withColumn("churned_date", churn_cutoff()).select(_STATUS_COLUMNS)


def _join_stored_profiles(
    merchants: DataFrame, stored: DataFrame | None, new_rows: DataFrame
) -> DataFrame:
    """Join each merchant to its stored `profile`. Set `is_new` if the profile is missing or the cut-off has changed."""
    statuses = _select_churn_status(merchants)
    if stored is None:
        return statuses.withColumns(
            {"is_new": F.lit(True), "has_arrivals": F.lit(True)}
        )
    return (
        statuses.join(stored.select("lctn_id", "profile"), "lctn_id", "left")
        .join(new_rows.groupBy("lctn_id").count(), "lctn_id", "left")
        .withColumn(
            "is_new",
            F.expr("profile IS NULL OR NOT (profile.churned_date <=> churned_date)"),
        )
        .withColumn("has_arrivals", F.isnotnull("count"))
    )


def _prefilter_by_merchant(rows: DataFrame, keys: DataFrame) -> DataFrame:
    ids = [
        key for (key,) in keys.select("lctn_id").limit(NAMED_MERCHANTS + 1).collect()
    ]
    return (
        rows.where(rows.lctn_id.isin(ids))
        if len(ids) <= NAMED_MERCHANTS
        else bloom_semi_join(rows, keys)
    )


def _lookback_month_range(
    times: Sequence[str | None], min_days: int, max_days: int
) -> range:
    """Return the month indexes from `max_days` before the earliest time to `min_days` before the latest."""
    days = [date.fromisoformat(time[:10]).toordinal() for time in times if time]
    if not days:
        return range(0)
    first, last = (
        date.fromordinal(max(day, 1))
        for day in (min(days) - max_days, max(days) - min_days)
    )
    return range(12 * first.year + first.month, 12 * last.year + last.month + 1)


def _get_latest_spans(months: DataFrame) -> DataFrame:
    return latest_rows(months, _MERCHANT_MONTH_KEYS)
