"""Tests for staging output, using synthetic feed rows."""

import json

import pyarrow.parquet as pq

from skyledger.plans.staging import stage_feed
from skyledger.storage.scratch import Scratch
from tests.support import make_feed_row, collect_sorted_rows


def test_staging_writes_narrow_schema_without_data_loss(spark, make_sources):
    invalid_row = make_feed_row(2, flight_date="never", rainfall=None)
    feed = make_sources(
        flight_feed=[make_feed_row(1, airline_code="xa"), invalid_row]
    ).flight_feed
    with Scratch(spark) as scratch:
        staged = stage_feed(feed, scratch)
        assert pq.read_metadata(staged.flights.inputFiles()[0]).num_columns == 25
        flights = collect_sorted_rows(
            staged.flights,
            "date_key",
            "airline_code",
            "airline_spelling",
            "destination_code",
        )
        (rejected_row,) = staged.rejects.collect()
    assert flights == [(20240301, "XA", "xa", "BBB")]
    assert json.loads(rejected_row.record) == invalid_row | {
        "received_at": "2024-03-02T00:00:00.000000"
    }
    assert list(json.loads(rejected_row.record)) == feed.columns
    assert rejected_row.violations == [("flight_date", "unreadable", "never")]
