"""Language identification with language-bitmask n-gram filters.

Each language has a Bloom filter of its typical character n-grams. The filters are stored bit-sliced: a cell holds
one bit per language, so ANDing an n-gram's cells gives a bitmask of all matching languages. A text's hits are
counted per language and corrected for each filter's false positive rate before the top language is selected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    segment_ids,
    to_struct_array,
)
from holdfast.llm.frames import wrap_input_row, deterministic_uniform, release
from holdfast.llm.texts import (
    as_strings,
    blocks,
    to_code_points,
    apply_text_kernel,
    sanitize_text,
    translate,
)
from holdfast.sources.scratch import materialize, create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Two odd multipliers that map each n-gram hash to two cell indices.
_HASH_MULTIPLIERS = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_GRAMS_AT_ONCE = 1 << 19
# Standard deviations by which a score must exceed that of text in another language to pass a lowered threshold.
_SIGNIFICANCE_THRESHOLD = 4


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, where bit `i % 8` of `cells[i // 8]` stores the filter for `languages[i]`.

    `coverages` holds the expected score of unseen text in each language and defaults to 1.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray
    coverages: np.ndarray | float = 1.0

    def predict(self, text: str = "text") -> Column:
        """Return a struct of `lang_pred` and `score` for the full text; see `identify_languages`."""
        return apply_text_kernel(
            self._predict, "lang_pred string, score double", sanitize_text(text)
        )

    def accept(self, min_score: float, text: str = "text") -> Column:
        """Return the full text's language, or `und` if it scores below that language's threshold.

        See `filter_by_language_score`.
        """
        return apply_text_kernel(
            lambda texts: self._accept(texts, min_score), "string", sanitize_text(text)
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        language_ids, scores, _ = self._best(texts)
        return to_struct_array(lang_pred=self._names(language_ids), score=scores)

    def _accept(self, texts: pa.Array, min_score: float) -> pa.Array:
        language_ids, scores, ngram_counts = self._best(texts)
        fp_rates = np.append(self.false_positive_rates, 0)[language_ids]
        coverage = np.append(np.broadcast_to(self.coverages, len(self.languages)), 1)[
            language_ids
        ]
        # Standard deviation of the score for text in another language, floored at one hit.
        noise_std = np.sqrt(
            np.maximum(ngram_counts * fp_rates * (1 - fp_rates), 1)
        ) / np.maximum(ngram_counts * (1 - fp_rates), 1e-9)
        thresholds = np.minimum(
            min_score,
            np.maximum(min_score * coverage, _SIGNIFICANCE_THRESHOLD * noise_std),
        )
        return self._names(
            np.where(scores >= thresholds, language_ids, len(self.languages))
        )

    def _names(self, numbers: np.ndarray) -> pa.Array:
        return pa.array([*self.languages, UNDETERMINED]).take(numbers)

    def _best(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top language's index, its score, and the n-gram count for each text."""
        hits, ngram_counts = self._popcounts(texts)
        fp_rates = self.false_positive_rates
        scores = (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        scores = np.column_stack([scores, np.where(ngram_counts == 0, np.inf, -np.inf)])
        language_ids = scores.argmax(1)
        best_scores = np.where(
            language_ids < len(self.languages), scores.max(1).clip(0, 1), 0.0
        )
        return language_ids, best_scores, ngram_counts

    def _popcounts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hit count per filter and the total n-gram count for each text."""
        hits = np.zeros((len(self.cells), len(texts), 8))
        ngram_counts = np.zeros(len(texts), np.int64)
        for hashes, text_ids in _iter_ngram_hashes(texts, self.orders):
            first_idx, second_idx = _cell_indices(hashes, self.cells.shape[1])
            for plane_hits, plane in zip(hits, self.cells):
                masks = plane.take(first_idx) & plane.take(second_idx)
                mask_counts = np.bincount(
                    text_ids * 256 + masks, minlength=len(texts) * 256
                ).reshape(-1, 256)
                plane_hits += mask_counts @ _BYTE_TO_BITS
            ngram_counts += mask_counts.sum(1)
        return np.hstack(hits)[:, : len(self.languages)], ngram_counts


def fit_language_filters(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 20_000,
    orders: Sequence[int] = (3, 5),
    min_share: float = 4e-6,
    min_ratio: float = 0.2,
    cell_bits: int = 20,
) -> LanguageFilters:
    """Fit a Bloom filter for each non-null `label` using full texts.

    `texts_per_language` limits the sample: a language with more distinct texts is downsampled by text hash to that
    many, on average. Exact duplicates count once, so they cannot inflate the sample, lower the sampling rate or
    outweigh the other texts.

    An n-gram whose length is in `orders` is added to a language's filter if it accounts for at least `min_share` of
    that language's n-grams, and its relative frequency is at least `min_ratio` times its maximum across languages.
    The first condition caps a filter at 1 / `min_share` entries, and the second excludes quoted foreign text. The
    model uses 2 ** `cell_bits` bits per language and supports up to `MAX_LANGUAGES` languages.
    """
    spark = labelled_df.sparkSession
    size = 1 << cell_bits
    texts_df = (
        labelled_df.where(F.isnotnull(label))
        .select(F.col(label).cast("string"), sanitize_text(text))
        .toDF("label", "text")
    )
    label_counts_df = texts_df.groupBy("label").agg(
        F.count_distinct(F.xxhash64("text"))
    )
    label_counts = sorted(label_counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    sampling_rates = [
        {"label": name, "language": idx, "rate": texts_per_language / n}
        for idx, (name, n) in enumerate(label_counts)
    ]
    sample_df = texts_df.join(
        F.broadcast(
            create_small_dataframe(
                spark, sampling_rates, "label string, language int, rate double"
            )
        ),
        "label",
    )
    sample_df = (
        sample_df.where(deterministic_uniform("text") < F.col("rate"))
        .select("language", "text")
        .distinct()
    )
    ngrams_df = materialize(
        _select_typical_ngrams(
            _count_ngrams(sample_df, tuple(orders)), min_share, min_ratio
        )
    )
    cells = _build_bit_sliced_cells(ngrams_df, max(1, -(-len(label_counts) // 8)), size)
    fill_ratios = (
        np.concatenate(
            [np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in cells]
        )[: len(label_counts)]
        / size
    )
    coverages = _estimate_coverages(ngrams_df, len(label_counts), min_share)
    return LanguageFilters(
        tuple(name for name, _ in label_counts),
        tuple(orders),
        cells,
        fill_ratios ** len(_HASH_MULTIPLIERS),
        coverages,
    )


def identify_languages(
    docs_df: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the estimated fraction of the text's n-grams that belong to that language.

    Prediction uses the full text and no other column, and requires no shuffle. Null texts and texts without letters
    get `und` with score 0, as do all texts if the model has no languages. Ties resolve to the first language in
    sorted order. Duplicate rows get identical predictions, existing `lang_pred` and `score` columns are replaced,
    and empty input produces empty output.
    """
    predictions_df = wrap_input_row(docs_df, guess=filters.predict(text))
    return release(
        predictions_df, lang_pred=F.col("guess.lang_pred"), score=F.col("guess.score")
    )


def filter_by_language_score(
    docs_df: DataFrame,
    filters: LanguageFilters,
    min_score: float = 0.2,
    text: str = "text",
    label: str = "lang",
) -> DataFrame:
    """Return the rows with an identified language, with `label` set to that language.

    A text must score at least `min_score` times its language's expected score, because the frequent n-grams of a
    large alphabet have low coverage even on clean text. A score below `min_score` itself must also be significantly
    above chance.
    """
    predictions_df = wrap_input_row(docs_df, guess=filters.accept(min_score, text))
    return release(
        predictions_df.where(F.col("guess") != UNDETERMINED), **{label: F.col("guess")}
    )


def _count_ngrams(sample_df: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                partial_counts = [
                    pa.table(
                        np.unique(hashes.view(np.int64), return_counts=True),
                        ["gram", "n"],
                    )
                    for rows in blocks(texts)
                    for hashes, _ in _iter_ngram_hashes(texts[rows], orders)
                ]
                counts = (
                    pa.concat_tables(partial_counts)
                    .group_by("gram", use_threads=False)
                    .aggregate([("n", "sum")])
                )
                columns = {
                    "language": pa.repeat(language, len(counts)),
                    "gram": counts["gram"],
                    "n": counts["n_sum"],
                }
                yield from pa.table(columns).to_batches()

    partial_counts_df = sample_df.mapInArrow(
        count_partition_ngrams, "language int, gram bigint, n bigint"
    )
    return materialize(
        partial_counts_df.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )


def _select_typical_ngrams(
    counts_df: DataFrame, min_share: float, min_ratio: float
) -> DataFrame:
    totals_df = counts_df.groupBy("language").agg(F.sum("n").alias("total"))
    return (
        counts_df.join(F.broadcast(totals_df), "language")
        .select(
            "language",
            "gram",
            "n",
            "total",
            (F.col("n") / F.col("total")).alias("share"),
        )
        .where(F.col("share") >= min_share)
        .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
        .where(F.col("share") >= min_ratio * F.col("top_share"))
        .select("language", "gram", "n", "total")
    )


def _estimate_coverages(
    ngrams_df: DataFrame, num_languages: int, min_share: float
) -> np.ndarray:
    """Estimate the fraction of an unseen text's n-grams that each filter contains, by leaving one occurrence out."""
    is_retained = (F.col("n") > 1) & (F.col("n") - 1 >= min_share * F.col("total"))
    coverages = dict(
        ngrams_df.where(is_retained)
        .groupBy("language")
        .agg(F.sum(F.col("n") / F.col("total")))
        .collect()
    )
    return np.array([coverages.get(language, 0.0) for language in range(num_languages)])


def _build_bit_sliced_cells(
    ngrams_df: DataFrame, num_planes: int, size: int
) -> np.ndarray:
    """Build the `cells` array for all filters.

    Spark aggregates with a bitwise OR per eight-cell word, so no single task processes an entire language.
    """

    def map_to_word_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plane, bit = np.divmod(batch["language"].to_numpy().astype(np.int64), 8)
            for cell in _cell_indices(batch["gram"].to_numpy().view(np.uint64), size):
                word, byte = np.divmod(plane * size + cell, 8)
                yield pa.record_batch({"word": word, "bits": 1 << (8 * byte + bit)})

    word_bits_df = ngrams_df.mapInArrow(map_to_word_bits, "word bigint, bits bigint")
    nonzero_words = (
        word_bits_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(num_planes * size // 8, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8).reshape(num_planes, size)


def _iter_ngram_hashes(
    texts: pa.Array, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all n-gram hashes with their text indices, one order and one bounded-size chunk at a time.

    Letters are lowercased. Each run of non-letters becomes a single separator, as does each end of a text.
    """
    code_points, text_starts = to_code_points(as_strings(texts), "  ")
    letters = translate(
        code_points,
        lambda char: ord(char.lower()[0]) if char.isalpha() else 0,
        np.uint32,
    )
    keep_mask = letters > 0
    keep_mask[1:] |= letters[:-1] > 0
    keep_mask[text_starts[:-1] - 1] = True
    offsets = sizes_to_offsets(
        np.add.reduceat(keep_mask, text_starts[:-1] - 1, dtype=np.int64)
    )
    letters = letters[keep_mask]
    for start in range(0, len(letters), _GRAMS_AT_ONCE):
        chunk = letters[start : start + _GRAMS_AT_ONCE + max(orders) - 1].astype(
            np.uint64
        )
        text_ids = segment_ids(np.diff(offsets.clip(start, start + len(chunk))))
        hashes = np.ones(len(chunk), np.uint64)
        for order in range(1, max(orders) + 1):
            last_chars = slice(order - 1, order - 1 + _GRAMS_AT_ONCE)
            count = len(chunk[last_chars])
            hashes = hashes[:count] * GOLDEN_RATIO_64 + chunk[last_chars]
            if order in orders:
                is_valid = (
                    text_ids[:count] == text_ids[last_chars]
                    if order > 1
                    else chunk[last_chars] > 0
                )
                yield hashes[is_valid], text_ids[:count][is_valid]


def _cell_indices(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    return [
        ((hashes * multiplier) >> (65 - size.bit_length())).view(np.int64)
        for multiplier in _HASH_MULTIPLIERS
    ]
