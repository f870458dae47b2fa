"""Fixtures shared by all tests."""

import itertools
import os
from pathlib import Path

import pytest

from crewledger import build_session
from crewledger.storage.paths import StoragePath
from tests.support.messy import generate_messy_tables
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.crossJoin.enabled": "false",
        # These two settings only reduce the fixed overhead of running many tiny stages.
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        # Use a large UTC offset to expose time zone dependencies.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("crewledger-tests", "local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def many_partitions(spark):
    """A session that forces large-table plans: many shuffle partitions and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """A folder of small source tables with many data quality issues."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def source(tmp_path):
    """A factory that writes rows as source tables in a new folder and returns its path."""
    counter = itertools.count()
    return lambda **tables: write_tables(tmp_path / f"source-{next(counter)}", **tables)


@pytest.fixture
def output(spark, tmp_path):
    """A folder for a job's output."""
    return StoragePath(spark, tmp_path / "output")
