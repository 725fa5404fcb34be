"""Shared fixtures: one local Spark session and scratch folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from linkgraph.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="linkgraph-test-")
    session = build_session(
        "linkgraph-tests",
        master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    checkpoint = os.path.join(scratch, "checkpoints")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoint)
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="linkgraph-run-")
