"""Row numbers and running totals over groups of any size.

A plain window sends a whole group to one task. These operators range-partition the rows instead,
compute within each partition, and combine the results using one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.columns import alias_columns, zero_if_null
from holdfast.sources.scratch import (
    materialize,
    materialize_and_release_shuffles,
    create_small_dataframe,
)

SortOrder = Sequence[str | Column]


def preceding_rows_window(group_cols: Sequence[str], order: SortOrder) -> WindowSpec:
    """Return a window over the group's rows before the current one. Use only for groups of bounded size."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def range_partition(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Partition `rows` into ranges of similar size and add `range_no`, which increases with the sort order.

    Sampling the range boundaries runs the last stage of `rows` an extra time, so materialize expensive inputs first.
    """
    return rows.repartitionByRange(*order).withColumn(
        "range_no", F.spark_partition_id()
    )


def with_row_number(rows: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Sort by `order`, which must be a total order, and add a 1-based row number as `output_col`."""
    partitioned = range_partition(rows, order).sortWithinPartitions(*order)
    indexed = materialize_and_release_shuffles(
        partitioned.withColumn("place", F.monotonically_increasing_id())
    )
    # Safe to collect: there is one range per shuffle partition, however large the table is.
    offsets, preceding_count = [], 0
    for range_no, size, min_id in sorted(
        indexed.groupBy("range_no").agg(F.count("*"), F.min("place")).collect()
    ):
        offsets.append({"range_no": range_no, "shift": preceding_count + 1 - min_id})
        preceding_count += size
    joined = indexed.join(
        F.broadcast(
            create_small_dataframe(
                rows.sparkSession, offsets, "range_no int, shift bigint"
            )
        ),
        "range_no",
    )
    return joined.select(
        *rows.columns, (F.col("place") + F.col("shift")).alias(output_col)
    )


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add `earlier_<column>`, aggregated over the group's preceding rows, and `all_<column>`, over the whole group.

    Columns in `sums` are summed starting from 0. Columns in `maxima` take the maximum, or null if there is none.
    Group keys must not be null.
    """
    partitioned = materialize(range_partition(rows, [*group_cols, *order]))
    range_keys = [*group_cols, "range_no"]
    aggregates = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }

    def aggregate_over(window: WindowSpec, prefix: str) -> list[Column]:
        return [
            column.over(window).alias(f"{prefix}_{name}")
            for name, column in aggregates.items()
        ]

    per_range = partitioned.groupBy(*range_keys).agg(*alias_columns(**aggregates))
    across_ranges = per_range.select(
        *range_keys,
        *aggregate_over(preceding_rows_window(group_cols, ["range_no"]), "carried"),
        *aggregate_over(Window.partitionBy(*group_cols), "all"),
    )
    return (
        partitioned.select(
            "*", *aggregate_over(preceding_rows_window(range_keys, order), "local")
        )
        .join(across_ranges, range_keys)
        .select(
            *rows.columns,
            *[
                (zero_if_null(f"carried_{n}") + zero_if_null(f"local_{n}")).alias(
                    f"earlier_{n}"
                )
                for n in sums
            ],
            *[
                F.greatest(f"carried_{n}", f"local_{n}").alias(f"earlier_{n}")
                for n in maxima
            ],
            *[f"all_{name}" for name in aggregates],
        )
    )


def get_top_n(rows: DataFrame, order: SortOrder, n: int, output_col: str) -> DataFrame:
    """Return the first `n` rows by `order`, numbered from 1 in `output_col`. Only those rows go to a single task."""
    top_rows = rows.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_rows.withColumn(output_col, F.monotonically_increasing_id() + 1)


def latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `batch`. Assumes at most one row per key and batch."""
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return (
        rows.withColumn("place", F.row_number().over(newest_first))
        .where("place = 1")
        .drop("place")
    )
