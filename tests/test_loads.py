"""Tests for loads and syncs: stored data, load reports, failure handling, stopping and resuming."""

import pytest
from pyspark.sql import functions as F

from skyledger.operators.concurrency import run_concurrently
from skyledger.plans import dimensions, facts, loads, queries
from skyledger.plans.deliveries import load_clean_files
from skyledger.plans.sync import SyncError, sync
from skyledger.reports.stored import REPORT_NAMES, report
from skyledger.sources.feed import get_feed_flights, standardise
from skyledger.sources.operational import get_valid_flights
from skyledger.sources.tables import CHILD_TABLES, OPERATIONAL_TABLES, Sources
from skyledger.warehouse import catalog, schema
from skyledger.warehouse.store import KEY_BY_NUMBER, KEY_BY_NUMBER_AND_DATE, Warehouse
from skyledger.warehouse.views import get_flight_details, run_sql
from tests.example_data import EXPECTED_AIRLINE_REPORT, EXAMPLE_TABLES
from tests.support import (
    assert_same_rows,
    at,
    expected_rows,
    make_feed_row,
    get_query_plan,
    collect_sorted_rows,
    write_tables,
)


def _count_table_rows(warehouse):
    return run_concurrently(
        warehouse.spark, *(warehouse.read(table).count for table in schema.STAR_TABLES)
    )


def _files(warehouse):
    tables = (*schema.STAR_TABLES, schema.QUARANTINE)
    return {file for table in tables for file in warehouse.read(table).inputFiles()}


def _get_load_counts(load):
    return (
        load.rows_read,
        load.rejected,
        load.skipped_stored,
        load.skipped_duplicate,
        load.inserted,
    )


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    return Sources.parquet(
        spark, write_tables(tmp_path_factory.mktemp("example"), EXAMPLE_TABLES)
    )


@pytest.fixture(scope="module")
def synced(spark, messy_dir, tmp_path_factory):
    """Return a warehouse synced from the messy tables, along with the sync result."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("synced"))
    return warehouse, sync(warehouse, Sources.parquet(spark, messy_dir))


def test_loads_example_sources_sequentially(warehouse, example):
    assert _get_load_counts(loads.load_feed(warehouse, example.flight_feed)) == (
        5,
        0,
        0,
        1,
        4,
    )
    assert _count_table_rows(warehouse) == [3, 2, 3, 4, 3, 4]
    weather_report = loads.load_weather(warehouse, example.weather_responses)
    assert (_get_load_counts(weather_report), weather_report.weather_members) == (
        (5, 1, 1, 1, 2),
        5,
    )
    assert _get_load_counts(loads.load_operational(warehouse, example)) == (
        6,
        0,
        1,
        1,
        4,
    )
    assert _count_table_rows(warehouse) == [6, 4, 4, 6, 5, 8]

    measures = (
        "delay_minutes",
        "flight_duration_minutes",
        "passenger_count",
        "cancelled_flag",
    )
    assert collect_sorted_rows(
        get_flight_details(warehouse),
        "flight_number",
        "date_key",
        *measures,
        "origin_name",
    ) == [
        ("XA100", 20240229, 15, 270, None, False, "CMB Airport"),
        ("XA101", 20240229, 16, 270, None, False, "DXB Airport"),
        ("XA102", 20240305, 0, 0, 0, True, "CMB Airport"),
        ("YB200", 20240302, 0, 0, None, True, "SIN Airport"),
        ("YB201", 20240302, -3, 0, None, False, "CMB Airport"),
        ("ZC300", 20240303, 45, 300, 2, False, "Doha International"),
        ("ZC301", 20240304, -1, 300, 1, False, "CMB Airport"),
        ("ZC302", 20240304, 0, 0, 0, True, "CMB Airport"),
    ]
    assert [
        tuple(row) for row in report(warehouse).collect()
    ] == EXPECTED_AIRLINE_REPORT


def test_sync_matches_sequential_loads_including_surrogate_keys(
    synced, warehouse, messy
):
    synced_warehouse, result = synced
    sequential_reports = [
        loads.load_feed(warehouse, messy.flight_feed.repartition(3)),
        loads.load_weather(warehouse, messy.weather_responses),
        loads.load_operational(warehouse, messy),
    ]
    assert (result.reports, result.problems) == (sequential_reports, [])
    for table in schema.STAR_TABLES:
        assert collect_sorted_rows(synced_warehouse.read(table)) == collect_sorted_rows(
            warehouse.read(table)
        )


def test_second_sync_writes_no_data_files(synced, messy):
    warehouse, first_result = synced
    files = _files(warehouse)
    second_result = sync(warehouse, messy, verify=False)
    assert (_files(warehouse), second_result.run_no) == (files, 2)
    assert warehouse.count(schema.QUARANTINE) == sum(
        load.invalid_rows for load in first_result.reports
    )


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_warehouse_reports_match_expected_rows(synced, messy_dir, name):
    assert_same_rows(
        collect_sorted_rows(report(synced[0], name)), expected_rows(name, messy_dir)
    )


def test_read_failure_does_not_block_other_sources(warehouse, example):
    non_feed_tables = (*OPERATIONAL_TABLES, "weather_responses")
    result = sync(
        warehouse,
        Sources.of({name: getattr(example, name) for name in non_feed_tables}),
    )
    assert [load.status for load in result.reports] == ["failed", "loaded", "loaded"]
    assert collect_sorted_rows(
        warehouse.read(schema.LOAD_AUDIT), "position", "inserted"
    ) == [(1, 0), (2, 3), (3, 5)]
    with pytest.raises(SyncError, match="feed: KeyError"):
        result.raise_for_failure()


def test_write_failure_does_not_block_other_sources(warehouse, example, monkeypatch):
    add_weather = dimensions.add_weather

    def fail_on_weather_source(target, readings):
        if "weather" in readings:
            raise OSError("a made-up write failure")
        return add_weather(target, readings)

    monkeypatch.setattr(dimensions, "add_weather", fail_on_weather_source)
    result = sync(warehouse, example)
    assert [load.status for load in result.reports] == ["loaded", "failed", "loaded"]
    assert (_count_table_rows(warehouse), result.unsound_tables) == (
        [6, 4, 4, 6, 3, 8],
        [],
    )


def test_load_counts_are_accurate_when_operational_fact_write_fails(
    spark, warehouse, example, tmp_path, monkeypatch
):
    baseline_reports = sync(
        Warehouse(spark, tmp_path / "clean"), example, verify=False
    ).reports
    store_facts = facts.store_facts

    def fail_on_oltp_source(target, df):
        if not df.where("source = 'oltp'").isEmpty():
            raise OSError("a made-up write failure")
        store_facts(target, df)

    monkeypatch.setattr(facts, "store_facts", fail_on_oltp_source)
    *other_reports, failed = sync(warehouse, example).reports
    assert other_reports == baseline_reports[:2]
    assert (failed.status, _get_load_counts(failed), failed.new_airlines) == (
        "failed",
        (6, 0, 0, 0, 0),
        2,
    )


def test_counts_and_delays_exceeding_int32_are_quarantined_with_values(
    spark, warehouse, example
):
    delays = spark.sql("VALUES (2, 3000000000), (4, 20) AS t(flight_id, delay_minutes)")
    tables = {name: getattr(example, name) for name in OPERATIONAL_TABLES} | {
        "flight_delays": Sources.of({"flight_delays": delays}).flight_delays,
        "bookings": spark.sql(
            "VALUES (3L, 2147483648), (7L, 2147483647) AS t(flight_id, passenger_count)"
        ),
    }
    assert loads.load_operational(warehouse, Sources(tables.get)).rejected == 2
    assert collect_sorted_rows(
        warehouse.read(schema.QUARANTINE).select("source_row", F.inline("violations"))
    ) == [
        (2, "delay_minutes", "out_of_range", "3000000000"),
        (3, "passenger_count", "out_of_range", "2147483648"),
    ]
    assert collect_sorted_rows(get_valid_flights(Sources(tables.get)), "flight_id") == [
        (1,),
        (4,),
        (5,),
        (7,),
    ]


def test_numeric_strings_are_cast_without_overflow(spark):
    delays = spark.sql(
        "VALUES ('1', '1e20'), ('2', '-7.9'), ('3', 'late') AS t(flight_id, delay_minutes)"
    )
    assert collect_sorted_rows(Sources.of({"flight_delays": delays}).flight_delays) == [
        (1, 10**20),
        (2, -7),
        (3, None),
    ]


def test_dimension_jobs_do_not_require_child_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, EXAMPLE_TABLES)
    for table in CHILD_TABLES:
        (tmp_path / f"{table}.parquet").unlink()
    jobs = (
        queries.date_dimension_load,
        queries.route_dimension_load,
        queries.fact_surrogate_keys,
    )
    assert run_concurrently(
        spark, *(lambda job=job: job(spark, data_dir).count() for job in jobs)
    ) == [6, 6, 8]


def test_default_report_aggregates_before_its_single_join(synced):
    plan = get_query_plan(report(synced[0]), "simple")
    assert plan.count("Join ") == 1
    assert "HashAggregate(keys=[airline_key" in plan.partition("Join ")[2]


def test_strict_sync_writes_no_rows_from_invalid_source(warehouse, make_sources):
    feed = [*EXAMPLE_TABLES["flight_feed"], make_feed_row(9, airline_code="NA")]
    result = sync(
        warehouse, make_sources(**{**EXAMPLE_TABLES, "flight_feed": feed}), strict=True
    )
    assert result.problems == ["feed: 1 invalid rows (airline_code missing: 1)"]
    assert (_count_table_rows(warehouse), warehouse.count(schema.QUARANTINE)) == (
        [3, 3, 2, 2, 3, 5],
        0,
    )


def test_stopped_sync_writes_dimensions_but_no_facts_and_can_resume(
    spark, warehouse, make_sources
):
    feed = [*EXAMPLE_TABLES["flight_feed"], make_feed_row(9, airline_code="NA")]
    sources = make_sources(**{**EXAMPLE_TABLES, "flight_feed": feed})
    with pytest.raises(loads.LoadStopped):
        sync(warehouse, sources, stop_requested=lambda: True)
    assert _count_table_rows(warehouse) == [6, 4, 4, 6, 5, 0]
    sync(Warehouse(spark, warehouse.path), sources).raise_for_failure()
    assert (_count_table_rows(warehouse), warehouse.count(schema.QUARANTINE)) == (
        [6, 4, 4, 6, 5, 8],
        1,
    )


def test_empty_sources_write_no_facts_or_dimensions(warehouse, make_sources):
    invalid_responses = EXAMPLE_TABLES["weather_responses"][-1:]
    sources = make_sources(
        airlines=EXAMPLE_TABLES["airlines"],
        airports=[(1, None)],
        weather_responses=invalid_responses,
    )
    assert [load.status for load in sync(warehouse, sources).reports] == ["empty"] * 3
    assert not _files(warehouse)
    assert (
        run_sql(
            warehouse, "SELECT * FROM fact_flight JOIN dim_date USING (date_key)"
        ).count()
        == 0
    )


def test_standardise_handles_custom_null_tokens_and_datetime_formats(make_sources):
    feed = [
        make_feed_row(
            1, flight_date="10.3.2024", departure_time="0230", airline_country="-"
        ),
        make_feed_row(2, flight_date=" Mar 4, 2024", arrival_time="-"),
        make_feed_row(3),
        make_feed_row(4, flight_date="30.2.2024"),
    ]
    raw_df = make_sources(flight_feed=feed).flight_feed
    flights = get_feed_flights(
        standardise(raw_df, ["-"], ["d.M.yyyy", "MMM d, yyyy"], ["HHmm"])
    )
    assert collect_sorted_rows(
        flights, "src_order", "departure_time", "arrival_time", "airline_country"
    ) == [
        (1, at("2024-03-10 02:30"), at("2024-03-10 10:00"), None),
        (2, at("2024-03-04 08:00"), at("2024-03-04 00:00"), "Xanadu"),
        (3, at("2024-03-01 08:00"), at("2024-03-01 10:00"), "Xanadu"),
    ]


def test_all_rows_of_rejected_file_are_quarantined(warehouse, make_sources):
    feed = [
        make_feed_row(1, file_name="bad", flight_number="F1", airline_code="ZZ"),
        make_feed_row(2, file_name="bad", temperature="1e3"),
        make_feed_row(3, file_name="good", flight_number="F1"),
    ]
    file_results = load_clean_files(
        warehouse, make_sources(flight_feed=feed).flight_feed
    )
    assert collect_sorted_rows(file_results) == [
        ("bad", 2, 1, 2, False, 0),
        ("good", 1, 0, None, True, 1),
    ]
    assert collect_sorted_rows(warehouse.read(schema.DIM_AIRLINE), "airline_code") == [
        ("XA",)
    ]
    quarantine_df = warehouse.read(schema.QUARANTINE).withColumn(
        "code", F.get_json_object("record", "$.airline_code")
    )
    assert collect_sorted_rows(
        quarantine_df, "source_row", "code", "violations.violation"
    ) == [
        (1, "ZZ", ["file_refused"]),
        (2, "XA", ["out_of_range", "file_refused"]),
    ]


def test_surrogate_key_overflow_fails_load(spark, warehouse, example):
    warehouse.append(
        schema.DIM_WEATHER, spark.range(1).select(F.lit(2**31 - 1).alias("weather_key"))
    )
    with pytest.raises(Exception, match="(?i)overflow"):
        loads.load_weather(warehouse, example.weather_responses)
    assert warehouse.count(schema.DIM_WEATHER) == 1


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO dim_route VALUES (1, 1, 1, 'x')",
        "WITH r AS (SELECT * FROM dim_route) INSERT INTO dim_route SELECT * FROM r",
        "FROM dim_route INSERT INTO dim_route SELECT *",
        "DROP VIEW dim_route",
    ],
)
def test_run_sql_rejects_write_statements(synced, statement):
    files = _files(synced[0])
    with pytest.raises(ValueError, match="read-only"):
        run_sql(synced[0], statement)
    assert _files(synced[0]) == files


def test_warehouse_persists_fact_natural_key_definition(spark, tmp_path):
    Warehouse(spark, tmp_path, KEY_BY_NUMBER_AND_DATE).create()
    assert Warehouse(spark, tmp_path).identity == KEY_BY_NUMBER_AND_DATE
    with pytest.raises(ValueError, match="identified by"):
        Warehouse(spark, tmp_path, KEY_BY_NUMBER)


def test_querying_missing_warehouse_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        run_sql(warehouse, "SELECT 1")


def test_tables_can_be_registered_in_catalog(spark, synced):
    warehouse, _ = synced
    catalog.register(warehouse, "aviation")
    catalog.register(warehouse, "aviation")
    assert (
        spark.table("aviation.fact_flight").count()
        == warehouse.count(schema.FACT_FLIGHT)
        > 0
    )
