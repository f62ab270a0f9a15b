"""Tests that repairs, merges and exports tolerate reruns, reordering and interruptions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.exports.mart import export_mart, mart_manifest, read_mart
from skyledger.maintenance import late_changes, repairs, withdrawal
from skyledger.maintenance.corrections import (
    BOOKKEEPING_COLUMNS,
    corrected_flights,
    merge_corrections,
)
from skyledger.maintenance.daily_summary import daily_summary, refresh_summary
from skyledger.maintenance.retention import archive_facts, read_live_and_archived_facts
from skyledger.plans.deliveries import split_deliveries
from skyledger.plans.loads import load_feed
from skyledger.warehouse.catalog import register
from skyledger.warehouse.schema import DIM_AIRLINE, DIM_AIRPORT, FACT_FLIGHT
from skyledger.warehouse.store import Warehouse
from tests.example_data import EXAMPLE_TABLES
from tests.support import (
    assert_same_rows,
    at,
    expected_rows,
    make_feed_row,
    collect_sorted_rows,
)


@pytest.fixture
def example(warehouse, make_sources):
    """Return the example sources after loading their feed into the warehouse."""
    sources = make_sources(**EXAMPLE_TABLES)
    load_feed(warehouse, sources.flight_feed)
    return sources


def test_repairs_preserve_keys_and_are_idempotent(warehouse, example, make_sources):
    airports = warehouse.read(DIM_AIRPORT)
    facts = warehouse.read(FACT_FLIGHT)
    repairs.repair_airports(warehouse, example.airports)
    repaired_arrivals = repairs.repair_overnight_arrivals(
        warehouse, example.flight_feed
    )
    assert collect_sorted_rows(
        repaired_arrivals, "flight_number", "elapsed_minutes", "matches_duration"
    ) == [("XA101", 270, True)]
    updated_airports = warehouse.read(DIM_AIRPORT).exceptAll(airports)
    assert collect_sorted_rows(updated_airports) == [
        (1, "CMB", "Colombo International", "Colombo", "Sri Lanka", "feed")
    ]
    updated_facts = warehouse.read(FACT_FLIGHT).exceptAll(facts)
    assert collect_sorted_rows(updated_facts, "flight_key", "arrival_time") == [
        (2, at("2024-03-01 04:00"))
    ]
    march_files = set(warehouse.read(FACT_FLIGHT, months=[202403]).inputFiles())
    assert (
        set(facts.inputFiles()) & set(warehouse.read(FACT_FLIGHT).inputFiles())
        == march_files
        != set()
    )

    locations = [warehouse.location(table) for table in (DIM_AIRPORT, FACT_FLIGHT)]
    repairs.repair_airports(warehouse, example.airports)
    assert repairs.repair_overnight_arrivals(warehouse, example.flight_feed).isEmpty()
    assert [
        warehouse.location(table) for table in (DIM_AIRPORT, FACT_FLIGHT)
    ] == locations

    load_feed(warehouse, make_sources(flight_feed=[make_feed_row(50)]).flight_feed)
    assert collect_sorted_rows(warehouse.read(FACT_FLIGHT), "flight_key") == [
        (key,) for key in range(1, 6)
    ]
    register(warehouse, "repaired")
    assert collect_sorted_rows(
        warehouse.spark.table("repaired.fact_flight")
    ) == collect_sorted_rows(warehouse.read(FACT_FLIGHT))


def test_corrections_are_order_independent_and_idempotent(
    spark, messy, messy_dir, tmp_path
):
    table = corrected_flights(spark, str(tmp_path), partition_days=1)
    early_batch, late_batch = split_deliveries(messy.flight_feed, ["2024-02-01"])
    merge_results = [
        merge_corrections(table, *args)
        for args in [(late_batch, "late"), (early_batch, "early"), (late_batch, "late")]
    ]
    assert merge_results == [True, True, False]
    stored_rows = collect_sorted_rows(table.read().drop(*BOOKKEEPING_COLUMNS))
    assert_same_rows(stored_rows, expected_rows("fact_correction_upsert", messy_dir))


def test_replayed_late_changes_are_not_double_counted(spark, messy, tmp_path):
    table = late_changes.flight_states(spark, str(tmp_path))
    early_events, late_events = late_changes.split_events(messy, "2024-03-01")
    late_changes.store_flights(table, messy.flights, early_events, "start")
    assert not late_changes.merge_events(
        table, messy.flights, late_events, "March"
    ).isEmpty()
    rows_before_replay = collect_sorted_rows(table.read())
    assert late_changes.merge_events(
        table, messy.flights, late_events, "March"
    ).isEmpty()
    assert collect_sorted_rows(table.read()) == rows_before_replay


def test_summary_and_mart_rewrite_only_changed_partitions(
    spark, warehouse, example, make_sources, tmp_path
):
    summary = daily_summary(spark, str(tmp_path / "summary"), partition_days=1)
    mart_path = str(tmp_path / "mart")
    refresh_summary(summary, warehouse, 1)
    assert export_mart(warehouse, mart_path) == 4
    initial_locations = set(summary.locations().values())
    initial_files = set(read_mart(spark, mart_path).inputFiles())

    late_row = make_feed_row(
        60, flight_date="2024-02-29", departure_delay_minutes="100"
    )
    load_feed(warehouse, make_sources(flight_feed=[late_row]).flight_feed)
    refresh_summary(summary, warehouse, 2)
    refresh_summary(summary, warehouse, 3)
    assert collect_sorted_rows(summary.read()) == [
        (20240229, "XA", 3, 0, 1, 131, 2),
        (20240302, "YB", 2, 1, 1, -3, 1),
    ]
    assert len(initial_locations & set(summary.locations().values())) == 1

    assert export_mart(warehouse, mart_path, months=[202402]) == 3
    assert collect_sorted_rows(
        mart_manifest(read_mart(spark, mart_path)), "month", "flights"
    ) == [(2, 3), (3, 2)]
    unchanged_files = initial_files & set(read_mart(spark, mart_path).inputFiles())
    assert unchanged_files == {
        file for file in initial_files if "year=2024/month=3" in file
    }
    assert collect_sorted_rows(spark.read.parquet(mart_path), "flight_key") == [
        (key,) for key in range(1, 6)
    ]
    assert spark.read.parquet(mart_path, recursiveFileLookup=True).count() == 5


def test_mart_with_duplicate_facts_is_not_published(
    spark, warehouse, example, tmp_path
):
    warehouse.append(
        DIM_AIRLINE,
        warehouse.read(DIM_AIRLINE).withColumn("airline_name", F.lit("Twin")),
    )
    with pytest.raises(RuntimeError, match="8 rows for 4 facts"):
        export_mart(warehouse, str(tmp_path / "mart"))
    with pytest.raises(FileNotFoundError):
        read_mart(spark, str(tmp_path / "mart"))


def _raise_simulated_failure(*_, **__):
    raise OSError("a made-up stop")


def test_archiving_recovers_from_failure_without_reusing_flight_numbers_or_keys(
    spark, warehouse, example, make_sources, tmp_path, monkeypatch
):
    archive_path = str(tmp_path / "archive")
    facts = collect_sorted_rows(warehouse.read(FACT_FLIGHT))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "rewrite", _raise_simulated_failure)
        archive_facts(warehouse, archive_path, date(2024, 3, 2))
    assert [
        archive_facts(warehouse, archive_path, date(2024, 1, 1)) for _ in range(2)
    ] == [2, 0]
    fact_locations = collect_sorted_rows(
        read_live_and_archived_facts(warehouse), "flight_key", "location"
    )
    assert fact_locations == [(1, "archive"), (2, "archive"), (3, "live"), (4, "live")]

    assert archive_facts(warehouse, archive_path, date(2024, 3, 3)) == 2
    assert (
        collect_sorted_rows(spark.read.parquet(archive_path).drop("month_key")) == facts
    )
    load_feed(
        warehouse,
        make_sources(
            flight_feed=[*EXAMPLE_TABLES["flight_feed"], make_feed_row(50)]
        ).flight_feed,
    )
    assert collect_sorted_rows(
        warehouse.read(FACT_FLIGHT), "flight_key", "flight_number"
    ) == [(5, "XA50")]
    with pytest.raises(ValueError, match="archive"):
        archive_facts(warehouse, str(tmp_path / "elsewhere"), date(2024, 3, 3))


def test_withdrawal_recovers_from_failure_and_loads_previously_skipped_flights(
    warehouse, example, make_sources, monkeypatch
):
    later_rows = [make_feed_row(50, flight_number="YB200"), make_feed_row(51)]
    sources = make_sources(
        **{**EXAMPLE_TABLES, "flight_feed": EXAMPLE_TABLES["flight_feed"] + later_rows}
    )
    load_feed(warehouse, sources.flight_feed)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(withdrawal, "sync", _raise_simulated_failure)
        withdrawal.withdraw_files(warehouse, sources, ["feed.csv"])

    for _ in range(2):
        withdrawn_facts = withdrawal.withdraw_files(warehouse, sources, ["feed.csv"])
        assert collect_sorted_rows(
            withdrawn_facts,
            "flight_number",
            "old_src_order",
            "successor",
            "successor_id",
            "flight_key",
        ) == [
            ("XA100", 0, "oltp", 1, 7),
            ("XA101", 1, "none", None, None),
            ("YB200", 3, "feed", 50, 6),
            ("YB201", 4, "none", None, None),
        ]
    assert load_feed(warehouse, sources.flight_feed).inserted == 0
    assert collect_sorted_rows(
        warehouse.read(FACT_FLIGHT).where("flight_key <= 5"), "flight_number"
    ) == [("XA51",)]


def test_withdrawal_reports_facts_remaining_in_archive(
    warehouse, example, tmp_path, caplog
):
    archive_facts(warehouse, str(tmp_path / "archive"), date(2024, 3, 2))
    assert (
        collect_sorted_rows(withdrawal.find_withdrawn_archived_facts(warehouse)) == []
    )
    withdrawn_facts = withdrawal.withdraw_files(warehouse, example, ["feed.csv"])
    assert collect_sorted_rows(withdrawn_facts, "flight_number") == [
        ("YB200",),
        ("YB201",),
    ]
    assert collect_sorted_rows(
        withdrawal.find_withdrawn_archived_facts(warehouse), "flight_number"
    ) == [("XA100",), ("XA101",)]
    assert "2 facts of withdrawn files stay in the archive" in caplog.text
