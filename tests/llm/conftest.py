"""Shared DataFrame fixtures for the text operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.llm import samples


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    docs = samples.table(spark, samples.make_edge_case_rows(), samples.DOCUMENT_COLUMNS)
    return samples.with_conflicting_columns(docs).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return samples.table(spark, [], samples.DOCUMENT_COLUMNS)
