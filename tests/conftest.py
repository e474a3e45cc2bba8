"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from holdfast.session import (
    HOT_KEY_ROWS,
    PENDING_BATCHES,
    SLICE_NODES,
    SUBTREE_ROWS,
    build_session,
)
from tests import samples

# The JVM's optimizing JIT compiler isn't worth its overhead for thousands of tiny queries.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_path_factory.mktemp('derby')} {FAST_JIT_OPTIONS}",
        "spark.buffer.pageSize": "1m",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def at_scale(spark) -> SparkSession:
    """Return a session configured to exercise the large-data code paths on small tables."""
    session = spark.newSession()
    settings = {
        HOT_KEY_ROWS.key: "1",
        SUBTREE_ROWS.key: "60",
        SLICE_NODES.key: "90",
        PENDING_BATCHES.key: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(autouse=True)
def no_database(monkeypatch) -> None:
    for name in ("DB_URL", "DB_HOST", "DB_USERNAME", "DB_PASSWORD", "DB_CONNECTIONS"):
        monkeypatch.delenv(name, raising=False)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.edge_case_tables()
    )
