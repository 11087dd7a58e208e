"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from hourbook import build_session
from tests.tables import generate_messy_tables, worked_example, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "hourbook tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            # The tests run many tiny queries, so the optimizing JIT compiler is not worth its cost.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Prevent AQE from coalescing small inputs into one partition, which would mask bugs."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def small_company():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_company():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_company():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def example(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **worked_example())


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
