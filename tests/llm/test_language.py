"""Tests for language filters: held-out accuracy and agreement with exact n-gram sets."""

from __future__ import annotations

import random
import re
import string
import tracemalloc
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm import language
from holdfast.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    filter_by_language_score,
)
from holdfast.llm.queries import document_languages
from tests.llm import samples


def _char_ngrams(text: str, order: int) -> list[str]:
    normalised = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    return [normalised[i : i + order] for i in range(len(normalised) - order + 1)]


def _random_filters(
    num_languages: int, orders: tuple[int, ...] = (3, 5)
) -> LanguageFilters:
    cells = np.random.default_rng(0).integers(
        0, 256, (num_languages // 8, 1 << 12), np.uint8
    )
    return LanguageFilters(
        tuple(map(str, range(num_languages))),
        orders,
        cells,
        np.full(num_languages, 0.25),
    )


def test_held_out_accuracy(spark, medium_dir):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    predictions = document_languages(spark, medium_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]

    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert sum(is_correct) >= 0.98 * len(is_correct) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            samples.generate_text(rng, 50),
            "aa" if zlib.crc32(b"%d" % doc_id) % 5 else "leak",
        )
        for doc_id in range(40)
    ]
    samples.table(spark, rows, samples.DOCUMENT_COLUMNS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    } == {"aa"}


@pytest.mark.parametrize("cell_bits, tolerance", [(22, 0.001), (13, 0.03)])
def test_corrected_score_matches_known_ngram_fraction_despite_false_positives(
    spark, cell_bits, tolerance
):
    rng = random.Random(2)
    train_text, unseen_text = (
        "".join(rng.choices(string.ascii_letters + " ,.1", k=4000)) for _ in range(2)
    )
    filters = fit_language_filters(
        samples.table(spark, [(train_text, "aa")], "text string, lang string"),
        orders=[5],
        cell_bits=cell_bits,
    )
    ngrams = _char_ngrams(train_text + unseen_text, 5)
    train_ngrams = set(_char_ngrams(train_text, 5))
    prediction = identify_languages(
        samples.make_documents(spark, [train_text + unseen_text]), filters
    ).first()

    assert (filters.false_positive_rates[0] > 0.3) == (cell_bits == 13)
    assert prediction.score == pytest.approx(
        sum(ngram in train_ngrams for ngram in ngrams) / len(ngrams), abs=tolerance
    )


def test_handles_more_than_eight_languages_with_tie_and_unknown_script(spark):
    rng = random.Random(3)
    alphabets = {
        f"l{i:02}": string.ascii_lowercase[2 * i :][:2] + " " for i in range(12)
    }
    rows = [
        ("".join(rng.choices(letters, k=900)), lang)
        for lang, letters in alphabets.items()
        for _ in range(30)
    ]
    tied_rows = [(text, "twin") for text, lang in rows if lang == "l00"]
    train_df = samples.table(spark, rows + tied_rows, "text string, lang string")
    filters = fit_language_filters(train_df, texts_per_language=15)
    test_texts = ["".join(rng.choices(letters, k=60)) for letters in alphabets.values()]

    filtered_df = filter_by_language_score(
        samples.make_documents(
            spark, [*test_texts, samples.generate_text(rng, 50, "dd")]
        ),
        filters,
    )
    assert sorted(filtered_df.select("doc_id", "lang").collect()) == list(
        enumerate(alphabets)
    )


def test_keeps_clean_large_alphabet_texts_despite_low_scores(spark):
    # Synthetic language: words of random Chinese characters, with Zipf frequencies and no spaces.
    rng = random.Random(6)
    alphabet = [chr(0x4E00 + i) for i in range(3000)]
    words = ["".join(rng.choices(alphabet, k=rng.randint(1, 2))) for _ in range(20_000)]
    cum_weights = list(accumulate(1 / rank for rank in range(1, len(words) + 1)))
    texts = [
        "".join(rng.choices(words, cum_weights=cum_weights, k=300)) for _ in range(1050)
    ]
    test_texts, train_texts = texts[:50], texts[50:]
    rows = [(text, "wide") for text in train_texts] + [
        (samples.generate_text(rng, 60), "aa") for _ in range(30)
    ]
    filters = fit_language_filters(
        samples.table(spark, rows, "text string, lang string")
    )
    unknown_lang_text = samples.generate_text(rng, 200, "dd")
    noise_texts = [
        "".join(rng.choices(alphabet, k=450)),
        unknown_lang_text,
        f"{unknown_lang_text} {samples.generate_text(rng, 20)}",
    ]

    assert (
        sum(
            len(_char_ngrams(text, order))
            for text in train_texts
            for order in filters.orders
        )
        > 250_000
    )
    assert all(
        row.score < 0.2
        for row in identify_languages(
            samples.make_documents(spark, test_texts), filters
        ).collect()
    )
    filtered_df = filter_by_language_score(
        samples.make_documents(spark, test_texts + noise_texts), filters
    )
    assert sorted(filtered_df.select("doc_id", "lang").collect()) == [
        (doc_id, "wide") for doc_id in range(len(test_texts))
    ]


def test_duplicate_training_texts_do_not_change_filters(spark):
    rng = random.Random(4)
    schema = "text string, lang string"
    rows = [(samples.generate_text(rng, 60, lang), lang) for lang in ["aa", "bb"] * 30]
    mislabelled = (samples.generate_text(rng, 60, "bb"), "aa")
    baseline, with_duplicates = (
        fit_language_filters(
            samples.table(spark, rows + [mislabelled] * copies, schema)
        )
        for copies in (1, 10_000)
    )
    test_df = samples.make_documents(
        spark, [samples.generate_text(rng, 60, lang) for lang in ("aa", "bb")]
    )

    assert sorted(
        filter_by_language_score(test_df, with_duplicates)
        .select("doc_id", "lang")
        .collect()
    ) == [(0, "aa"), (1, "bb")]
    assert np.array_equal(with_duplicates.cells, baseline.cells)


def test_duplicates_exceeding_sample_size_do_not_displace_other_texts(spark):
    rng = random.Random(7)
    rows = [(samples.generate_text(rng, 10), "aa") for _ in range(30)]
    baseline, with_duplicates = (
        fit_language_filters(
            samples.table(spark, rows + rows[:1] * copies, "text string, lang string")
        )
        for copies in (0, 100_000)
    )
    assert np.count_nonzero(with_duplicates.cells != baseline.cells) == 0


@pytest.mark.parametrize("stretch", [1, 4, 50])
def test_chunked_processing_counts_each_ngram_once(monkeypatch, stretch):
    rng = random.Random(5)
    filters = _random_filters(16, orders=(1, 3, 5))
    texts = pa.array(
        [samples.generate_text(rng, num_words) for num_words in (30, 0, 1, 45, 0)]
    )
    expected = filters._popcounts(texts)
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", stretch)
    np.testing.assert_equal(filters._popcounts(texts), expected)


@pytest.mark.parametrize(
    "languages, texts, words", [(8, 1, 1_600_000), (language.MAX_LANGUAGES, 3000, 2)]
)
def test_peak_memory_is_bounded_for_long_text_or_many_languages(
    languages, texts, words
):
    filters = _random_filters(languages)
    batch = pa.array(["kalo " * words] * texts)
    tracemalloc.start()
    filters._predict(batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 200 << 20


def test_handles_edge_case_rows(odd_docs, no_docs):
    predictions_df = identify_languages(odd_docs, fit_language_filters(odd_docs))
    actual = {
        row.doc_id: (row.lang_pred, round(row.score))
        for row in predictions_df.collect()
    }

    assert predictions_df.columns == [
        *odd_docs.columns,
        "lang_pred",
    ] and predictions_df.count() == len(samples.make_edge_case_rows())
    assert [actual[doc_id] for doc_id in (1, 2, 3, 4)] == [("und", 0)] * 4
    assert [actual[doc_id] for doc_id in (5, 7, 8, None)] == [
        ("aa", 1),
        ("bb", 1),
        ("cc", 1),
        ("aa", 1),
    ]
    empty_filters = fit_language_filters(no_docs)
    assert (
        filter_by_language_score(odd_docs, empty_filters).collect()
        == identify_languages(no_docs, empty_filters).collect()
        == []
    )
