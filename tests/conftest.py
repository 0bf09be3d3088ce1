"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from tests.hostile import write_adversarial_capture
from wakeline.operators.joins import BROADCAST_LIMIT_SETTING
from wakeline.operators.skew import HOT_KEY_SETTING
from wakeline.runtime.session import build_session
from wakeline.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "wakeline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run many plans over few rows, so the optimizing JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # As on a cluster, Python workers cannot import the library from their working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # DST starts in this zone on 9 March 2025, within the sample data. Results must not be affected.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session that simulates very large data: no broadcast joins and a hot-key threshold of 20 rows."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set(HOT_KEY_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_capture(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hostile")
    write_adversarial_capture(data_dir)
    return str(data_dir)


@pytest.fixture
def lake(spark, tmp_path):
    """Return an empty lake. Streams use only two state store partitions, as each writes several files per batch."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return Lake(session, str(tmp_path / "lake"))
