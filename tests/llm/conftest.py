"""Fixtures for the corpus operator tests."""

import pytest

from skyledger.operators import joins
from tests.support import settings


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Force shuffle joins with hot key salting so that small tables use the large-table code paths."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
