"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and vantage-point tree search."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.components import connected_components
from holdfast.llm.frames import wrap_input_row, release
from holdfast.llm.texts import as_bytes, apply_text_kernel, sanitize_text
from holdfast.llm.vantage import build_hamming_edges
from holdfast.operators.skew import find_hot_keys, salted_join
from holdfast.sources.scratch import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 60_000


def simhash(text: str = "text", shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash per text: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Only A-Z are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle is counted. A text
    with fewer than `shingle_words` words is a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text_bytes, shingle_words) for text_bytes in as_bytes(texts)],
            pa.int64(),
        )

    return apply_text_kernel(kernel, "bigint", sanitize_text(text))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer `key`, `fingerprint` and `component_id` (the smallest key in its connected component).

    Fingerprints within Hamming distance `max_distance` are grouped transitively. Identical fingerprints are
    deduplicated before the search, so any number of exact duplicates costs a single entry.

    Null and empty texts form one group. Rows with the same key are treated as one document, but each gets an output
    row. A row with a null key adds no edges: it takes the component of a keyed row with the same fingerprint, or null
    if there is none. Other columns are ignored, and empty input returns an empty result.
    """
    keyed_df = docs.select(
        F.col(key).cast("bigint").alias("id"),
        simhash(text, shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(keyed_df)
    distinct_df = materialize(
        fingerprints_df.where("id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("id"))
    )
    roots_df = connected_components(
        build_hamming_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "id")
    labels_df = distinct_df.join(roots_df, "id", "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id")
    )
    labelled_df = salted_join(
        fingerprints_df,
        labels_df,
        "fingerprint",
        find_hot_keys(fingerprints_df, "fingerprint"),
        "left",
    )
    return labelled_df.select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest `key` in each group from `near_duplicate_groups`, with all columns unchanged.

    Ties on the key are broken by ascending text. Rows with a null key cannot represent a group and are dropped.
    """
    groups_df = near_duplicate_groups(
        docs, shingle_words, max_distance, key, text
    ).toDF("id", "fingerprint", "root")
    root_ids_df = groups_df.where("id = root").select("id")
    root_rows_df = wrap_input_row(docs, id=F.col(key).cast("bigint")).join(
        root_ids_df, "id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("row")[text])
    )
    return release(root_rows_df.withColumn("place", row_number).where("place = 1"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
