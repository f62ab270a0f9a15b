"""Tests for repairing and loading quarantined rows."""

import pytest
from pyspark.sql import functions as F

from skyledger.maintenance.quarantine import (
    get_quarantined_rows,
    replay_quarantine,
    default_repairs,
)
from skyledger.plans.loads import load_feed
from skyledger.sources.csv_files import read_documents
from skyledger.warehouse.schema import DIM_AIRLINE, FACT_FLIGHT, QUARANTINE, RELEASED
from tests.support import at, make_feed_row, collect_sorted_rows

FEED_ROWS = [
    make_feed_row(1, flight_number="LATER", temperature="1e9"),
    make_feed_row(2, flight_number="LATER"),
    make_feed_row(
        3, flight_number="TWICE", airline_code="xa", airline_name="NA", rainfall="99999"
    ),
    make_feed_row(
        4, flight_number="TWICE", airline_code="YB", weather_condition="x" * 51
    ),
    make_feed_row(
        5,
        airline_code="ZC",
        airline_name=None,
        flight_date="1.3.2024",
        visibility="1e9",
    ),
]
CSV = """flight_number,flight_date,airline_code,airline_name,origin_airport,destination_airport
C1,2024-03-01,XA,,AAA,BBB
C2,2024-03-01,XA,,AAA,BBB,surplus"""


def _collect_replay_outcomes(replay):
    return collect_sorted_rows(
        replay.rows,
        "source_file",
        "source_row",
        "outcome",
        "violations_left",
        "flight_key",
    )


def test_repaired_rows_are_released_once_and_invalid_rows_stay_quarantined(
    warehouse, make_sources
):
    sources = make_sources(
        flight_feed=FEED_ROWS, feed_drops=[("drop.csv", at("2024-01-01"), CSV)]
    )
    load_feed(warehouse, sources.flight_feed)
    load_feed(warehouse, read_documents(sources.feed_drops))
    quarantined = collect_sorted_rows(warehouse.read(QUARANTINE), "record")
    assert _collect_replay_outcomes(
        replay_quarantine(warehouse, default_repairs())
    ) == [
        ("day.csv", 1, "skipped_stored", 0, None),
        ("day.csv", 3, "inserted", 0, 3),
        ("day.csv", 4, "skipped_duplicate", 0, None),
        ("day.csv", 5, "still_invalid", 2, None),
        ("drop.csv", 1, "inserted", 0, 2),
        ("drop.csv", 2, "still_invalid", 1, None),
    ]
    assert collect_sorted_rows(warehouse.read(DIM_AIRLINE), "airline_code") == [
        ("XA",),
        ("YB",),
    ]

    month_first_date = F.regexp_replace("flight_date", r"(\d+)\.(\d+)\.", "$2/$1/")
    custom_repairs = {"flight_date": month_first_date, "airline_name": F.lit("?")}
    assert _collect_replay_outcomes(
        replay_quarantine(warehouse, {**default_repairs(), **custom_repairs})
    ) == [
        ("day.csv", 5, "inserted", 0, 4),
        ("drop.csv", 2, "still_invalid", 1, None),
    ]
    released = collect_sorted_rows(warehouse.read(RELEASED), "record")
    still_quarantined = collect_sorted_rows(get_quarantined_rows(warehouse), "record")
    assert sorted(released + still_quarantined) == quarantined


def test_replay_after_failed_release_does_not_duplicate_facts(
    warehouse, make_sources, monkeypatch
):
    load_feed(warehouse, make_sources(flight_feed=FEED_ROWS[:1]).flight_feed)
    original_append = warehouse.append

    def fail_on_release(table, rows):
        if table is RELEASED:
            raise OSError("a made-up write failure")
        original_append(table, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "append", fail_on_release)
        replay_quarantine(warehouse, default_repairs())
    replay_quarantine(warehouse, default_repairs())
    assert (warehouse.count(FACT_FLIGHT), get_quarantined_rows(warehouse).count()) == (
        1,
        0,
    )


def test_repair_of_unknown_column_is_rejected(warehouse):
    with pytest.raises(ValueError, match="humidity"):
        replay_quarantine(warehouse, {"humidity": F.lit(None)})
