"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from skyledger.operators import joins
from skyledger.session import build_session
from skyledger.sources.tables import Sources
from skyledger.warehouse.store import Warehouse
from tests.messy_data import generate_messy_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session that uses a time zone with DST and retries failed tasks once."""
    session = build_session(
        "skyledger-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="class")
def as_if_large(spark):
    """Force large-table code paths: no automatic broadcasts, no partition coalescing, and salted joins."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "HOT_KEY_ROWS", 20)
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample of all source tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write the `messy_data` tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture
def messy(spark, messy_dir) -> Sources:
    """Load the messy tables as `Sources`."""
    return Sources.parquet(spark, messy_dir)


@pytest.fixture
def make_sources(spark, tmp_path_factory):
    """Return a factory that writes rows to source tables and loads them as `Sources`."""
    return lambda **tables: Sources.parquet(
        spark, write_tables(tmp_path_factory.mktemp("tables"), tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse that has not been created on disk yet."""
    return Warehouse(spark, tmp_path / "warehouse")
