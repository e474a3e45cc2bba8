"""Tests for temperature mixing: the exponent's entropy and epoch constraints, and per-source token budgets."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm.mixing import apply_mixture, choose_exponent, plan_mixture
from holdfast.llm.queries import source_mixture
from tests.comparing import assert_same_rows, to_pandas
from tests.llm import samples

SIZES = np.array([10_000.0, 1000, 100])
ONE_EACH = np.ones(3)


def _weights(exponent: float) -> np.ndarray:
    return SIZES**exponent / (SIZES**exponent).sum()


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "mid", None, "rare"], [70, 20, 7, 3], k=3000)
    rows = [
        (doc_id, source, rng.randint(1, 100)) for doc_id, source in enumerate(sources)
    ]
    return samples.table(spark, rows, "doc_id bigint, source string, size int")


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    uncapped_weights = _weights(
        choose_exponent(SIZES, ONE_EACH, SIZES.sum(), 0.9, max_epochs=100)
    )
    capped_weights = _weights(
        choose_exponent(SIZES, ONE_EACH, SIZES.sum(), 0.9, max_epochs=4)
    )

    assert -(uncapped_weights * np.log(uncapped_weights)).sum() == pytest.approx(
        0.9 * np.log(3)
    )
    assert (capped_weights * SIZES.sum() / SIZES).max() == pytest.approx(4)
    assert choose_exponent(SIZES, ONE_EACH, SIZES.sum(), 0.1, 4) == 1
    assert choose_exponent(SIZES[:1], np.array([5.0]), 100, 1.0, 4) == 1
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(SIZES, ONE_EACH, 5 * SIZES.sum(), 0.9, 4)


def test_each_source_meets_budget_with_full_epochs_and_one_partial_epoch(sized):
    plan_df = plan_mixture(
        sized, F.col("size"), target_entropy=0.9, budget=120_000, block_documents=20
    )
    sampled = to_pandas(plan_df).fillna({"source": ""})
    docs = to_pandas(sized).fillna({"source": ""})
    raw_weights = docs.groupby("source")["size"].sum() ** sampled.exponent[0]

    for source, group in sampled.groupby("source"):
        sample_counts = group.doc_id.value_counts().reindex(
            docs.doc_id[docs.source == source], fill_value=0
        )
        assert group.n_tokens.sum() == pytest.approx(
            120_000 * raw_weights[source] / raw_weights.sum(), abs=50
        )
        assert set(sample_counts) == {
            np.floor(group.epochs.iloc[0]),
            np.ceil(group.epochs.iloc[0]),
        }
        assert group.n_tokens[
            group.position < 0.5
        ].sum() / group.n_tokens.sum() == pytest.approx(0.5, abs=0.08)
    assert (
        sampled.epochs.min() < 1 < 2 < sampled.epochs.max()
        and sampled.position.between(0, 1).all()
    )
    assert not sampled.duplicated(["doc_id", "epoch"]).any()

    repartitioned_plan_df = plan_mixture(
        sized.repartition(5, "size"),
        F.col("size"),
        0.9,
        budget=120_000,
        block_documents=20,
    )
    assert_same_rows(repartitioned_plan_df, plan_df, tolerance=0)
    assert sorted(to_pandas(apply_mixture(sized, plan_df)).doc_id) == sorted(
        sampled.doc_id
    )


def test_job_balances_sources(spark, medium_dir):
    sampled = to_pandas(source_mixture(spark, medium_dir))
    by_source = sampled.groupby("source").agg({"n_tokens": "sum", "weight": "first"})

    assert (
        -(by_source.weight * np.log(by_source.weight)).sum()
        >= 0.999 * np.log(len(by_source)) - 1e-9
    )
    assert (
        by_source.n_tokens - by_source.weight * sampled.n_tokens.sum()
    ).abs().max() <= sampled.n_tokens.max()


def test_handles_edge_case_rows(odd_docs, no_docs):
    result_df = apply_mixture(
        odd_docs, plan_mixture(odd_docs, F.length("text"), target_entropy=0)
    )
    assert result_df.columns == odd_docs.columns
    assert sorted(result_df.collect(), key=repr) == sorted(odd_docs.collect(), key=repr)
    assert (
        apply_mixture(no_docs, plan_mixture(no_docs, F.length("text"))).collect() == []
    )
