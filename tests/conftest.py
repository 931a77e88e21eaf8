"""Shared Spark session and export fixtures."""

import os
from pathlib import Path

import pytest

from hirevault.session import build_session
from hirevault.sources.warehouse import Warehouse
from tests.support.background import CLUSTER_LIKE_CONF
from tests.support.builders import write_export
from tests.support.hostile import generate_fuzz_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with DST exposes any step that fails to treat timestamps as wall-clock time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The suite runs thousands of jobs too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def several_partitions(spark):
    for key, value in CLUSTER_LIKE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in CLUSTER_LIKE_CONF:
        spark.conf.unset(key)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_export(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_export(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def hostile_export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("hostile"), **generate_fuzz_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))
