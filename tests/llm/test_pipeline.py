"""Tests that each corpus pipeline stage processes the previous stage's output. The email address is synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from holdfast.llm.tokens import DEFAULT_TOKENIZER_FILE
from tests.llm import samples


def _run_pipeline(spark, docs_df, tmp_path) -> dict[str, list]:
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/output")
    tables = {
        name: spark.read.parquet(f"{tmp_path}/output/{name}")
        for name, _ in corpus_pipeline.STAGES
    }
    assert [table.dtypes for table in tables.values()][:-1] == [docs_df.dtypes] * 4
    return {name: table.collect() for name, table in tables.items()}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    clean_rows = [
        (
            doc_id,
            samples.generate_text(rng, 100, lang),
            lang,
            "books" if doc_id % 8 else "rare",
        )
        for doc_id, lang in enumerate(["aa", "bb"] * 40, 100)
    ]
    dirty_rows = [
        (200, clean_rows[0][1].upper(), "aa", "web"),
        (201, samples.generate_text(rng, 100, "bb") + " ada@example.org", None, "rare"),
        (202, samples.generate_text(rng, 100, "dd"), None, "web"),
    ]
    return samples.make_edge_case_rows() + clean_rows + dirty_rows


@pytest.fixture(scope="module")
def stages(spark, rows, tmp_path_factory) -> dict[str, list]:
    docs_df = samples.with_conflicting_columns(
        samples.table(spark, rows, samples.DOCUMENT_COLUMNS)
    )
    return _run_pipeline(spark, docs_df, tmp_path_factory.mktemp("corpus"))


def _count_ids(records: list) -> Counter:
    return Counter(row[0] for row in records)


def test_language_id_drops_documents_with_unknown_language(rows, stages):
    assert set(_count_ids(rows) - _count_ids(stages["language_id"])) == {
        1,
        2,
        3,
        4,
        9,
        -10,
        202,
    }
    assert {row.lang for row in stages["language_id"] if row.doc_id in (7, 201)} == {
        "bb"
    }


def test_near_dedup_keeps_one_document_per_group(stages):
    assert _count_ids(stages["language_id"]) - _count_ids(
        stages["near_dedup"]
    ) == Counter([5, 7, 200, None])


def test_redaction_changes_only_pii(stages):
    before, after = (
        {row.doc_id: row.text for row in stages[name]} for name in ("near_dedup", "pii")
    )
    assert after == before | {201: before[201].replace("ada@example.org", "[EMAIL]")}
    assert all(row.n_chars == len(row.text) for row in stages["pii"])


def test_mixing_upsamples_small_sources_up_to_max_epochs(stages):
    assert set(stages["mixing"]) <= set(stages["pii"])
    assert set(
        _count_ids([row for row in stages["mixing"] if row.source == "rare"]).values()
    ) == {2, 3}
    assert _count_ids([row for row in stages["mixing"] if row.source is None]) == {6: 4}


def test_packing_preserves_all_mixture_tokens(stages):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    expected = Counter(
        (row.doc_id, *token)
        for row in stages["mixing"]
        for token in enumerate(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1]
        )
    )
    actual = Counter(
        (row.doc_id, *token)
        for row in stages["packing"]
        for token in enumerate(row.ids, row.start)
    )
    assert not (actual - expected) and not (expected - actual)


def test_empty_corpus_produces_empty_outputs(spark, no_docs, tmp_path):
    assert not any(_run_pipeline(spark, no_docs, tmp_path).values())
