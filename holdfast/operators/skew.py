"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns
from holdfast.functions.times import max_timestamp_string
from holdfast.session import HOT_KEY_ROWS, TASK_ROWS, max_shuffle_tasks, task_count
from holdfast.sources.scratch import repartition_by_keys

# A key with this share of a table is hot even if it has fewer than HOT_KEY_ROWS rows.
DOMINANT_SHARE = 0.2

_SAMPLE_HITS_AT_THRESHOLD = 1000


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the keys, including null, with enough rows to fill at least half a task.

    The number of hot keys is at most about twice the number of shuffle tasks. They are detected from a small
    sample of the key column. The list is only used to route rows, so a false negative or false positive near
    the threshold never changes query results.
    """
    fraction, min_hits = _sampling_params(rows.sparkSession, rows.count())
    sample_counts = (
        rows.select(key).sample(fraction=fraction, seed=0).groupBy(key).count()
    )
    return [
        row[key] for row in sample_counts.where(F.col("count") >= min_hits).collect()
    ]


def find_hot_keys_and_latest_time(
    rows: DataFrame, key: str, time_col: str, row_count: int
) -> tuple[list, str | None]:
    """Return the hot keys (see `find_hot_keys`) and the maximum `time_col` of all rows as a string, in one scan."""
    fraction, min_hits = _sampling_params(rows.sparkSession, row_count)
    sampled_key = F.when(F.rand(0) < fraction, F.struct(key)).alias("drawn")
    key_stats = (
        rows.select(sampled_key, time_col)
        .groupBy("drawn")
        .agg(*alias_columns(count=F.count("*"), latest=F.max(time_col)))
    )
    results = (
        key_stats.groupBy(F.when(F.col("count") >= min_hits, F.col("drawn")))
        .agg(max_timestamp_string("latest"))
        .collect()
    )
    return [key_row[key] for key_row, _ in results if key_row], max(
        (latest for _, latest in results if latest), default=None
    )


def find_hot_keys_from_counts(key_counts: DataFrame, key: str, count_col: str) -> list:
    """Return the hot keys from precomputed row counts per key."""
    threshold = _hot_key_threshold(
        key_counts.sparkSession, key_counts.agg(F.sum(count_col)).first()[0] or 0
    )
    return [
        row[key]
        for row in key_counts.where(F.col(count_col) >= threshold).select(key).collect()
    ]


def _hot_key_threshold(spark: SparkSession, rows: int) -> float:
    half_task_rows = min(rows / (2 * max_shuffle_tasks(spark)), TASK_ROWS.of(spark) / 2)
    return max(
        min(max(half_task_rows, HOT_KEY_ROWS.of(spark)), rows * DOMINANT_SHARE), 1
    )


def _sampling_params(spark: SparkSession, rows: int) -> tuple[float, float]:
    """Return the sampling fraction and the minimum sample count that marks a key as hot."""
    threshold = _hot_key_threshold(spark, rows)
    return min(1.0, _SAMPLE_HITS_AT_THRESHOLD / threshold), min(
        threshold, _SAMPLE_HITS_AT_THRESHOLD
    )


def _is_hot(key: str, hot_keys: Sequence) -> Column:
    return F.col(key).isin([value for value in hot_keys if value is not None])


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot_keys: Sequence, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup`, salting hot keys to spread them across tasks.

    The salt comes from the source partition id, which also spreads exact duplicates. Lookup rows for hot keys
    are replicated for every salt value. Spark still broadcasts the lookup if its measured size is small enough.
    """
    if not hot_keys:
        return rows.join(lookup, key, how)
    num_salts = max_shuffle_tasks(rows.sparkSession)
    is_hot = _is_hot(key, hot_keys)
    salted_df = rows.withColumn(
        "lane",
        F.when(is_hot | F.isnull(key), F.spark_partition_id() % num_salts).otherwise(0),
    )
    replicated_df = lookup.withColumn(
        "lane",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [key, "lane"], how).drop("lane")


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split into rows with `ordinary` (non-skewed) keys and rows with `hot` keys, if any.

    An ordinary key is small enough to be sorted in a single task. Hot rows stay in their input partitions
    until they have been aggregated.
    """

    key: str
    hot_keys: Sequence
    ordinary: DataFrame
    hot: DataFrame | None
    tasks: int | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: str, hot_keys: Sequence) -> SkewSplit:
        """Split `rows` by `hot_keys`. Null keys are dropped because they never match in a join."""
        if all(value is None for value in hot_keys):
            return cls(key, [], rows.where(F.isnotnull(key)), None)
        is_hot = _is_hot(key, hot_keys)
        return cls(key, hot_keys, rows.where(~is_hot), rows.where(is_hot))

    def partitioned(self, estimated_rows: int, *extra_keys: str) -> SkewSplit:
        """Repartition the ordinary rows by key so downstream joins, windows and aggregations share one shuffle."""
        num_tasks = task_count(self.ordinary.sparkSession, estimated_rows)
        return replace(
            self,
            ordinary=repartition_by_keys(
                self.ordinary, num_tasks, self.key, *extra_keys
            ),
            tasks=num_tasks,
        )

    def alongside(self, aggregated_df: DataFrame) -> DataFrame:
        """Co-partition the aggregated hot rows with the ordinary rows so their union preserves partitioning."""
        return repartition_by_keys(aggregated_df, self.tasks, self.key)

    def join(
        self, lookup: DataFrame, *extra_keys: str, how: str = "inner"
    ) -> SkewSplit:
        """Inner or left join to a `lookup` that has few rows per key.

        Only the lookup rows for hot keys are broadcast, and `find_hot_keys` bounds the number of hot keys.
        """
        join_keys = [self.key, *extra_keys]
        joined = replace(self, ordinary=self.ordinary.join(lookup, join_keys, how))
        if self.hot is None:
            return joined
        return replace(
            joined,
            hot=self.hot.join(
                F.broadcast(lookup.where(_is_hot(self.key, self.hot_keys))),
                join_keys,
                how,
            ),
        )

    def where(self, condition: Column) -> SkewSplit:
        hot_df = None if self.hot is None else self.hot.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), hot=hot_df)

    def together(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def shrink(self, aggregate_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Aggregate both parts to a few rows per key and union them, preserving any existing partitioning."""
        if self.hot is None:
            return aggregate_fn(self.ordinary)
        return aggregate_fn(self.ordinary).unionByName(
            self.alongside(aggregate_fn(self.hot))
        )
