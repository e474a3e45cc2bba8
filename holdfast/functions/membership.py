"""Bloom filters that prune non-matching rows before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bloom filter size in 64-bit words. One million keys give a 6% false positive rate.
BITMAP_WORDS = 2**18


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` that match `keys`, plus false positives. Only the bounded-size bitmap is broadcast.

    Equal values of different types hash differently, so `df` is returned unfiltered if the key types differ.
    """
    if df.select(keys.columns).dtypes != keys.dtypes:
        return df
    return _join_bitmap(df, keys, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` that `bloom_semi_join` filters out."""
    if df.select(keys.columns).dtypes != keys.dtypes:
        return df.limit(0)
    return _join_bitmap(df, keys, "left_anti")


def _join_bitmap(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    word_index = F.pmod(F.xxhash64(*keys.columns), BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(*keys.columns), 64)
    )
    bitmap_df = keys.groupBy(word_index.alias("marked_word")).agg(
        F.bit_or(bit_mask).alias("marked_bits")
    )
    join_condition = (word_index == F.col("marked_word")) & (
        bit_mask.bitwiseAND(F.col("marked_bits")) != 0
    )
    return df.join(F.broadcast(bitmap_df), join_condition, how)
