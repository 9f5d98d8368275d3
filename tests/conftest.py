"""Shared fixtures: one local Spark session and the table folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from liquida.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "liquida-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="liquida-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(test_data_dir) -> str:
    return f"{test_data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(test_data_dir) -> str:
    path = f"{test_data_dir}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd table folder next to the scale folders")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="liquida-test-")


@pytest.fixture(scope="module")
def monkeypatch_module():
    mp = pytest.MonkeyPatch()
    yield mp
    mp.undo()
