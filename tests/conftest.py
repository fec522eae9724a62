"""Shared Spark session for the tests; data tables come from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from docdigest.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", shuffle_partitions=8, app_name="docdigest-tests",
                            extra={"spark.ui.showConsoleProgress": "false"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docdigest-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def workdir() -> str:
    return tempfile.mkdtemp(prefix="docdigest-test-", dir="/tmp")
