"""Shared fixtures, including a single local Spark session for all tests."""

import os
from pathlib import Path

import pytest

from feedtide.session import build_session
from feedtide.stores.table import KeyedTable
from tests import feed

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # An unusual UTC offset exposes expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with ties, nulls, duplicates and boundary timestamps."""
    return feed.write_tables(
        tmp_path_factory.mktemp("awkward"), **feed.make_edge_case_tables()
    )


@pytest.fixture
def crash_after_every_write(monkeypatch):
    """Make every ``KeyedTable`` write raise immediately after it completes."""
    original_write = KeyedTable._write

    def write_and_crash(*args):
        original_write(*args)
        raise InterruptedError("staged crash")

    monkeypatch.setattr(KeyedTable, "_write", write_and_crash)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a session config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(setting, monkeypatch):
    """Force small inputs through the large-scale code paths: many tasks, salted joins, no broadcasts."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("feedtide.operators.skew.BROADCAST_BYTES", -1)
