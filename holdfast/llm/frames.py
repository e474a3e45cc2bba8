"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def deterministic_uniform(*keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys and seed to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int, seed: int = 0
) -> pa.Table:
    """Collect up to `max_rows` rows with the lowest hashes of `key`, for fitting a model or an index.

    `total_rows` is the approximate input size. Each task prefilters its rows, so the amount of data transferred does
    not grow with the number of tasks.
    """
    sample_key = deterministic_uniform(key, seed=seed)
    return (
        df.where(sample_key < (2 * max_rows + 50) / max(total_rows, 1))
        .orderBy(sample_key)
        .limit(max_rows)
        .toArrow()
        .combine_chunks()
    )


def wrap_input_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_columns` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_columns.items()],
    )


def release(wrapped_df: DataFrame, **output_columns: Column) -> DataFrame:
    """Restore the columns nested by `wrap_input_row` and add `output_columns`, overwriting any with the same name."""
    row = F.col("row")
    for name, column in output_columns.items():
        row = row.withField(f"`{name}`", column)
    return wrapped_df.select(row.alias("row")).select("row.*")


def keyed_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Build a nullable schema from the `key` field of `df` followed by the fields in `columns_ddl`."""
    return StructType([df.schema["key"], *StructType.fromDDL(columns_ddl)]).toNullable()
