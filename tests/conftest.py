"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from contrail.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    wh = tmp_path_factory.mktemp("warehouse")
    session = build_session(
        "contrail-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.sql.warehouse.dir": str(wh)},
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
