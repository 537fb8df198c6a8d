"""Shared fixture: one local Spark session."""

from __future__ import annotations

import tempfile

import pytest

from lamina.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", app_name="lamina-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="lamina-test-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
