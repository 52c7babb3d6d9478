"""Shared fixtures: one local Spark session, the test-data folders, and an oracle check.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from memberlens.session import build_session
from tests.compare import assert_same_rows, run_duckdb

TABLES = ["shop_order", "delivery_order", "warehouse_dim", "stock_item", "product_dim",
          "product_attr", "member_snapshot", "trial_registration", "member_subscription",
          "sub_purchase", "renewal_reminder", "web_session"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="memberlens-tests-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir("sf0.01")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="memberlens-case-")


__all__ = ["TABLES", "assert_same_rows", "run_duckdb"]
