"""Test that executor Python memory does not grow with training set size or the number of models applied."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import SparkSession
from holdfast.models.ensemble import Model, explain, load_models, score
from holdfast.session import SLICE_NODES
from tests import samples
from tests.comparing import assert_same_rows, get_physical_plan


def _load_random_models(spark: SparkSession) -> list[Model]:
    return load_models(
        samples.create_dataframe(
            spark, "ensemble_nodes", samples.random_nodes(random.Random(1))
        )
    )


@pytest.mark.parametrize("operator", [score, explain])
def test_multiple_models_share_one_python_worker_per_task(spark, capsys, operator):
    result_df = operator(samples.random_features(spark), *_load_random_models(spark))
    assert get_physical_plan(result_df, capsys).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("sliced", range(3))
def test_multi_model_scoring_matches_single_model_scoring(spark, sliced):
    reference_models = _load_random_models(spark)
    session = spark.newSession()
    sizes = sorted(model.size for model in reference_models)
    session.conf.set(SLICE_NODES.key, [sizes[1], sizes[0], sizes[0] - 1][sliced])
    features = samples.random_features(session, 50)
    models = {model.name: model for model in _load_random_models(session)}
    scored_df = score(features, **models)

    assert sum(model._whole is None for model in models.values()) == sliced
    assert sorted(scored_df.columns) == sorted([*features.columns, *models])
    for model in reference_models:
        expected = score(samples.random_features(spark, 50), model).withColumnRenamed(
            "churn_probability", model.name
        )
        assert_same_rows(
            scored_df.select("lctn_id", model.name),
            expected.select("lctn_id", model.name),
        )
