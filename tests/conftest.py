"""Shared fixtures: one local Spark session, the test-table folder and a
DuckDB connection with the same tables registered as views."""

from __future__ import annotations

import os
import tempfile

import pytest

from tablecheck import assert_same_rows, duck, duck_rows, spark_rows
from tillguard.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillguard-test-ckpt-"))
    s.conf.set("spark.tillguard.workspace", tempfile.mkdtemp(prefix="tillguard-test-ws-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def compare():
    """compare(df, sql, data_dir, ordered=False): the Spark result equals the
    DuckDB reference SQL over the same tables."""
    cons = {}

    def run(df, sql, data_dir, ordered=False, rel=1e-9, abs_=1e-9):
        if data_dir not in cons:
            cons[data_dir] = duck(data_dir)
        assert_same_rows(spark_rows(df), duck_rows(cons[data_dir], sql), ordered, rel, abs_)

    return run
