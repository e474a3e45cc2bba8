"""Tests comparing quality metrics with a reference implementation and the label model with ground truth."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.quality import Rule, fit_label_model, score_quality
from holdfast.llm.queries import document_quality
from tests.comparing import to_pandas
from tests.llm import samples


def plain_measures(text: str | None) -> tuple[int, ...]:
    word_re = re.compile(r"[^\x20\x09-\x0d]+")
    words = word_re.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_re.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aab#é🙂   \n\n\r ", k=rng.randrange(60)))
        for _ in range(600)
    ]
    results = sorted(score_quality(samples.make_documents(spark, texts)).collect())
    assert [row[1:6] for row in results] == list(map(plain_measures, texts))


def test_label_model_recovers_accuracies_without_labels_and_outperforms_veto_baseline(
    spark,
):
    rng = np.random.default_rng(2)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.6}
    is_good = rng.random(20_000) < 0.7
    votes = {
        name: np.where(is_good == (rng.random(20_000) < accuracy), 1, -1)
        * (rng.random(20_000) < 0.8)
        for name, accuracy in accuracies.items()
    }
    votes_df = spark.createDataFrame(pa.table(votes))
    model = fit_label_model(
        votes_df, [Rule(name, f"{name} < 0", f"{name} > 0") for name in accuracies]
    )
    predictions = to_pandas(
        votes_df.select((model.probability() >= 0.5).alias("kept"))
    ).kept

    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert (
        (predictions == is_good).mean()
        > 0.92
        > 0.7
        > ((np.min([*votes.values()], axis=0) >= 0) == is_good).mean()
    )


def test_predictions_match_held_out_labels(spark, medium_dir):
    scored_df = document_quality(spark, medium_dir)
    results = to_pandas(scored_df)
    labelled = to_pandas(
        scored_df.join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id")
    )
    base_passed = labelled[~labelled.base_failed]

    assert results.base_failed.equals(
        (results.n_words < 50) | (2 * results.n_repeat_words > results.n_words)
    )
    assert not results.kept[results.base_failed].any()
    assert (base_passed.kept == (base_passed.quality == 1)).groupby(
        base_passed.quality
    ).mean().min() > 0.97


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(3)
    texts = [
        samples.generate_text(rng, rng.randint(60, 600), lang)
        for lang in samples.SYLLABLES
        for _ in range(100)
    ]
    assert all(
        row.kept
        for row in score_quality(samples.make_documents(spark, texts)).collect()
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    results = score_quality(odd_docs).collect()
    expected = [
        (doc_id, *plain_measures(text))
        for doc_id, text, *_ in samples.make_edge_case_rows()
    ]

    assert Counter(row[:6] for row in results) == Counter(expected)
    assert Counter(row.doc_id for row in results if row.kept) == Counter(
        [5, 5, 6, 7, 8, None]
    )
    assert score_quality(no_docs).collect() == []
