"""Shared fixture: one local Spark session for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from celltrace.session import builder


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="celltrace-tests-")
    session = (
        builder("celltrace-tests", "local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
