"""Fixtures for a shared session, a per-test warehouse, and sample tables for Spark and DuckDB."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tallyhouse.session import build_session, changed_settings
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.storage import unique_name
from tests.edge_rows import with_edge_rows
from tests.helpers import connect

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
# "odd" is sf0.01 with extra nulls and duplicates. Override with e.g. TEST_TABLES=sf0.001,sf0.1.
TABLE_SETS = os.environ.get(
    "TEST_TABLES", "odd" if (DATA_ROOT / "odd").is_dir() else "sf0.01"
)


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so test in one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Override session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            changed_settings(spark, {key: value})
        )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{unique_name()}_")


@pytest.fixture(scope="session", params=TABLE_SETS.split(","))
def data_dir(request, tmp_path_factory) -> str:
    return with_edge_rows(DATA_ROOT / request.param, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return str(DATA_ROOT / "sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect(data_dir)
