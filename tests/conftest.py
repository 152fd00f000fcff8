"""Shared pytest fixtures for the Spark session and test snapshots."""

from __future__ import annotations

import os

import pytest

from marketlake import Lake, build_session
from tests.builders import write_snapshot
from tests.hostile import write_adversarial_snapshot


@pytest.fixture(scope="session", autouse=True)
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def hostile(spark, tmp_path_factory) -> str:
    return write_adversarial_snapshot(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "hostile"])
def snapshot(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "a [lake]")
