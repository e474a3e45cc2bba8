"""Passage-level deduplication with a sparse suffix array over words.

1. Select a minimiser for each window of `min_words` words: the position of its lowest-hashing n-gram of `seed_words`
   words. Identical windows select the same offset, so only suffixes at minimisers are kept, about one in twenty.
2. Drop suffixes whose seed is unique. Encode the rest as word hashes, up to the bounds of their windows.
3. Sort the suffixes in Spark. Extend each match to the right by comparing adjacent suffixes, then to the left word
   by word. A match of at least `min_words` words that has an earlier occurrence is a repeat.

Hot seeds are salted across multiple tasks. Each task resolves repeats locally and emits one digest per distinct
window. The digests are then compared globally, so no repeat is missed and no candidate pairs are generated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    to_list_array,
    segment_ids,
    factorize_pairs,
    concat_ranges,
    run_starts,
    mix64,
    to_struct_array,
)
from holdfast.llm.texts import (
    Words,
    as_bytes,
    blocks,
    from_raw_bytes,
    apply_text_kernel,
    to_raw_bytes,
    sanitize_text,
)
from holdfast.operators.skew import find_hot_keys, salted_join
from holdfast.sources.scratch import materialize

_SUFFIXES_SCHEMA = (
    "id bigint, seed bigint, lanes int, position int, suffix binary, before binary"
)
_MATCHES_SCHEMA = (
    "id bigint, start int, end int, is_repeat boolean, seed bigint, digest bigint"
)
_CLEANED_SCHEMA = "text string, n_words bigint, removed_words bigint, spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    seed_words: int = 12,
    suffixes_per_bucket: int = 4096,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every passage of at least `min_words` words that also occurs earlier in the corpus.

    The first occurrence is kept, ordered by integer `key` and then by position in the text. Words are split on ASCII
    whitespace and compared by case-sensitive 32-bit hashes. `seed_words` and `suffixes_per_bucket` (the target number
    of suffixes in each salt bucket of a seed) affect performance but not the result.

    Returns for each row: `key`, the cleaned `text`, `n_words` before cleaning, `removed_words`, and the removed
    `spans` as zero-based, end-exclusive word offsets.

    Null texts are treated as empty, and texts without repeats are returned unchanged. Rows with the same key are one
    document: they are not deduplicated against each other and have the same spans removed. Rows with a null key are
    dropped. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("seed_words must lie between 1 and min_words")
    texts_df = docs.select(
        F.col(key).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    ).where("id IS NOT NULL")
    extract_suffixes = partial(
        _extract_suffixes, min_words=min_words, seed_words=seed_words
    )
    shared_minimisers_df = _find_shared_minimisers(
        texts_df, min_words, seed_words, suffixes_per_bucket
    )
    suffix_array_df = (
        texts_df.join(shared_minimisers_df, "id")
        .mapInArrow(extract_suffixes, _SUFFIXES_SCHEMA)
        .repartition("seed", F.pmod(F.xxhash64("id", "position"), F.col("lanes")))
        .sortWithinPartitions("seed", "suffix")
    )
    matches_df = suffix_array_df.mapInArrow(
        partial(_extend_matches, min_words=min_words), _MATCHES_SCHEMA
    )
    occurrence_rank = F.rank().over(
        Window.partitionBy("seed", "digest").orderBy("id", "start")
    )
    repeats_df = (
        matches_df.withColumn("occurrence", occurrence_rank)
        .where("is_repeat OR occurrence > 1")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    )
    cleaned_col = apply_text_kernel(
        _remove_repeats, _CLEANED_SCHEMA, F.col("text"), F.col("repeats")
    )
    cleaned_df = (
        texts_df.join(repeats_df, "id", "left")
        .select("id", cleaned_col.alias("cleaned"))
        .select("id", "cleaned.*")
    )
    return cleaned_df.toDF(key, text, *cleaned_df.columns[2:])


class Minimisers:
    """The minimisers of a block of texts, in position order.

    Each has a word offset in the block (`position`) and a `seed` hash. The windows that selected it span the range
    [`first`, `end`). `counts` holds the number of minimisers per text.
    """

    def __init__(self, texts: pa.Array, min_words: int, seed_words: int):
        self.words = Words(texts)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, as_bytes(self.words.vocabulary)), np.uint32
        )
        self.hashes = vocab_hashes[self.words.codes]
        seeds = np.zeros(max(0, len(self.hashes) - seed_words + 1), np.uint64)
        for shift in range(seed_words):
            seeds = seeds * GOLDEN_RATIO_64 + self.hashes[shift : shift + len(seeds)]
        seeds = mix64(seeds)
        window_starts = self.words.windows(min_words)
        min_positions = _sliding_argmin(seeds, min_words - seed_words + 1)[
            window_starts
        ]
        run_offsets = run_starts(min_positions)
        self.position = min_positions[run_offsets]
        self.first = window_starts[run_offsets]
        self.end = (
            self.first + np.diff(run_offsets, append=len(window_starts)) - 1 + min_words
        )
        self.seed = seeds[self.position].view(np.int64)
        self.counts = np.bincount(
            self.words.text_no[self.position], minlength=len(texts)
        )

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Encode each word range as a binary value with a four-byte hash per word."""
        word_hashes = self.hashes[concat_ranges(starts, ends - starts)]
        return from_raw_bytes(
            word_hashes.view(np.uint8), 4 * sizes_to_offsets(ends - starts), pa.binary()
        )


def _sliding_argmin(seeds: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` seeds, comparing only the upper 32 bits."""
    minima = (seeds >> 32 << 32) | np.arange(len(seeds), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _find_shared_minimisers(
    texts: DataFrame, min_words: int, seed_words: int, suffixes_per_bucket: int
) -> DataFrame:
    """Collect each text's minimisers with a non-unique seed, as index (`number`) and salt bucket count (`lanes`)."""

    def compute_seeds(block: pa.Array) -> pa.Array:
        minimisers = Minimisers(block, min_words, seed_words)
        return to_list_array(minimisers.counts, minimisers.seed)

    doc_seeds_df = materialize(
        texts.select(
            "id",
            apply_text_kernel(compute_seeds, "array<bigint>", F.col("text")).alias(
                "seeds"
            ),
        )
    )
    seeds_df = doc_seeds_df.select("id", F.posexplode("seeds").alias("number", "seed"))
    n_salt_buckets = F.ceil(F.col("count") / suffixes_per_bucket).cast("int")
    shared_seeds_df = (
        seeds_df.groupBy("seed")
        .count()
        .where("count > 1")
        .select("seed", n_salt_buckets.alias("lanes"))
    )
    shared_minimisers_df = salted_join(
        seeds_df, shared_seeds_df, "seed", find_hot_keys(seeds_df, "seed")
    )
    return shared_minimisers_df.groupBy("id").agg(
        F.collect_set(F.struct("number", "lanes")).alias("wanted")
    )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    for block in (batch[rows] for batch in batches for rows in blocks(batch["text"])):
        minimisers = Minimisers(block["text"], min_words, seed_words)
        text_idx = segment_ids(block["wanted"].value_lengths().to_numpy())
        idx_in_text, n_salt_buckets = (
            field.to_numpy() for field in block["wanted"].flatten().flatten()
        )
        in_bounds = idx_in_text < minimisers.counts[text_idx]
        text_idx = text_idx[in_bounds]
        idx_in_block = (
            sizes_to_offsets(minimisers.counts)[text_idx] + idx_in_text[in_bounds]
        )
        position = minimisers.position[idx_in_block]
        yield pa.record_batch(
            {
                "id": block["id"].take(text_idx),
                "seed": minimisers.seed[idx_in_block],
                "lanes": n_salt_buckets[in_bounds],
                "position": (position - minimisers.words.bounds[text_idx]).astype(
                    np.int32
                ),
                "suffix": minimisers.spell(position, minimisers.end[idx_in_block]),
                "before": minimisers.spell(minimisers.first[idx_in_block], position),
            }
        )


def _extend_matches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans around sorted suffixes, plus candidate windows that may match in another batch."""
    for batch in filter(len, batches):
        ids, seeds, positions = (
            batch[name].to_numpy() for name in ("id", "seed", "position")
        )
        left, left_mask = _word_matrix(batch["before"], min_words, flush_right=True)
        right, right_mask = _word_matrix(batch["suffix"], min_words, flush_right=False)
        is_window = (
            np.column_stack([np.ones(len(batch), bool), left_mask[:, :0:-1]])
            & right_mask[:, ::-1]
        )
        corpus_rank = np.unique(
            np.unique(ids, return_inverse=True)[1] << 32 | positions,
            return_inverse=True,
        )[1]
        is_repeat = _find_repeated_windows(
            _common_prefix_lengths(right, right_mask),
            left[:, ::-1],
            is_window,
            corpus_rank,
        )

        rows = np.flatnonzero(is_repeat.any(1))
        start = positions[rows] - (min_words - 1 - is_repeat[rows, ::-1].argmax(1))
        end = positions[rows] - is_repeat[rows].argmax(1) + min_words
        # Confirmed repeats need no further matching, so use id and start as seed and digest to avoid partition skew.
        yield _build_match_batch(ids[rows], start, end, True, ids[rows], start)

        may_span_batches = (
            (batch["lanes"].to_numpy() > 1) | (seeds == seeds[0]) | (seeds == seeds[-1])
        )
        rows, left_offset = np.nonzero(
            is_window & ~is_repeat & may_span_batches[:, None]
        )
        context = np.hstack([left, right])
        digest = np.zeros(len(rows), np.uint64)
        for shift in range(min_words):
            digest = (
                digest * GOLDEN_RATIO_64
                + context[rows, min_words - left_offset + shift]
            )
        start = positions[rows] - left_offset
        yield _build_match_batch(
            ids[rows],
            start,
            start + min_words,
            False,
            seeds[rows],
            digest.view(np.int64),
        )


def _word_matrix(
    encoded: pa.Array, width: int, flush_right: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with `width` word hashes per encoded range, and its validity mask."""
    data, offsets = to_raw_bytes(encoded)
    positions = np.arange(width)[::-1] if flush_right else np.arange(width)
    valid_mask = positions < (np.diff(offsets) // 4)[:, None]
    words = np.zeros(valid_mask.shape, np.uint32)
    words[valid_mask] = data.view(np.uint32)
    return words, valid_mask


def _common_prefix_lengths(suffixes: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in words, of each suffix and its predecessor."""
    is_match = (suffixes[1:] == suffixes[:-1]) & valid_mask[1:] & valid_mask[:-1]
    return np.concatenate([[0], np.logical_and.accumulate(is_match, axis=1).sum(1)])


def _find_repeated_windows(
    lcp: np.ndarray,
    left_context: np.ndarray,
    is_window: np.ndarray,
    corpus_rank: np.ndarray,
) -> np.ndarray:
    """Return a mask of the windows that have an earlier occurrence, indexed by suffix and left offset in words.

    Suffixes share a window if they are in the same contiguous run with a long enough LCP and their left context
    matches up to that offset. Grouping whole runs also finds matches that are not adjacent in sort order.
    """
    is_repeat = np.zeros_like(is_window)
    left_group = np.zeros(len(corpus_rank), np.int32)
    for left_offset in range(np.flatnonzero(is_window.any(0))[-1] + 1):
        right_group = np.cumsum(lcp < is_window.shape[1] - left_offset)
        rows = np.flatnonzero(is_window[:, left_offset])
        window_ids = factorize_pairs(right_group[rows], left_group[rows])
        min_rank = np.full(len(rows), len(corpus_rank))
        np.minimum.at(min_rank, window_ids, corpus_rank[rows])
        is_repeat[rows, left_offset] = corpus_rank[rows] > min_rank[window_ids]
        left_group = factorize_pairs(left_group, left_context[:, left_offset])
    return is_repeat


def _build_match_batch(
    ids: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    is_repeat: bool,
    seed: np.ndarray,
    digest: np.ndarray,
) -> pa.RecordBatch:
    columns = [
        ids,
        start.astype(np.int32),
        end.astype(np.int32),
        np.full(len(ids), is_repeat),
        seed,
        digest,
    ]
    return pa.record_batch(
        columns, ["id", "start", "end", "is_repeat", "seed", "digest"]
    )


def _remove_repeats(texts: pa.Array, repeats: pa.ListArray) -> pa.Array:
    """Merge overlapping repeated spans and remove them along with their trailing whitespace."""
    words = Words(texts)
    text_idx = segment_ids(repeats.value_lengths().fill_null(0).to_numpy())
    start, end = (
        np.minimum(field.to_numpy(), words.counts[text_idx])
        for field in repeats.flatten().flatten()
    )
    # Pad each text with one slot so that spans from adjacent texts are not merged.
    padded_offsets = words.bounds + np.arange(len(words.bounds))
    start_counts, end_counts = (
        np.bincount(padded_offsets[text_idx] + bound, minlength=padded_offsets[-1])
        for bound in (start, end)
    )
    span_bounds = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    text_idx = np.searchsorted(padded_offsets, span_bounds[::2], "right") - 1
    start, end = (
        span_bounds[::2] - padded_offsets[text_idx],
        span_bounds[1::2] - padded_offsets[text_idx],
    )

    data, text_offsets = to_raw_bytes(texts)
    word_offsets = np.append(words.byte_starts, len(data))
    byte_starts = word_offsets[words.bounds[text_idx] + start]
    byte_lengths = (
        np.minimum(
            word_offsets[words.bounds[text_idx] + end], text_offsets[text_idx + 1]
        )
        - byte_starts
    )
    span_counts = np.bincount(text_idx, minlength=len(texts))
    cleaned_offsets = (
        text_offsets - sizes_to_offsets(byte_lengths)[sizes_to_offsets(span_counts)]
    )
    return to_struct_array(
        text=from_raw_bytes(
            np.delete(data, concat_ranges(byte_starts, byte_lengths)),
            cleaned_offsets,
            pa.string(),
        ),
        n_words=words.counts,
        removed_words=np.diff(
            sizes_to_offsets(end - start)[sizes_to_offsets(span_counts)]
        ),
        spans=to_list_array(span_counts, to_struct_array(start=start, end=end)),
    )
