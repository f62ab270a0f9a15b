"""Tests that loads, checks and reports scale with the relevant data rather than total warehouse size."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.maintenance.compaction import compact_facts
from skyledger.maintenance.retention import archive_facts
from skyledger.operators import bloom
from skyledger.storage.footers import FooterStats, read_footer_stats_df
from skyledger.warehouse import keys
from skyledger.warehouse.catalog import register
from skyledger.warehouse.keys import NaturalKeyIndex
from skyledger.warehouse.schema import (
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHT,
    STAR_TABLES,
    WEATHER_COLUMNS,
)
from skyledger.warehouse.views import run_sql
from tests import histories
from tests.support import (
    at,
    get_query_plan,
    collect_sorted_rows,
    collect_scan_metrics,
    settings,
)

FEBRUARY_SQL = """SELECT count(*), sum(delay_minutes) FROM {0}fact_flight JOIN {0}dim_date USING (date_key)
    JOIN {0}dim_airline USING (airline_key) WHERE year = 2024 AND month = 2"""


@pytest.fixture
def history(spark, tmp_path):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield histories.build_warehouse_with_history(spark, tmp_path / "star", 6000)


def _list_key_files(warehouse):
    files = Path(warehouse.location(FACT_FLIGHT)).glob("_keys/*/part-*")
    return {f"{file.parent.name}/{file.name}" for file in files}


def _find_unseen_keys(warehouse, first_key, last_key):
    batch_df = histories.facts(warehouse.spark, first_key, last_key)
    unseen_df = NaturalKeyIndex(warehouse, FACT_FLIGHT).unseen(batch_df, batch_df)
    return [key for (key,) in collect_sorted_rows(unseen_df, "flight_key")]


def test_key_lookup_shuffles_only_incoming_batch_and_is_null_safe(spark, history):
    history.append(
        FACT_FLIGHT, histories.facts(spark, 6001, 6001).drop("flight_number")
    )
    flight_numbers = spark.sql(
        "VALUES (NULL), (''), ('null'), (hex(xxhash64(7L))) AS t(flight_number)"
    )
    readings = histories.weather(spark, 5900, 6002)
    new_flight_numbers = NaturalKeyIndex(history, FACT_FLIGHT).unseen(
        flight_numbers, flight_numbers
    )
    new_readings = NaturalKeyIndex(history, DIM_WEATHER).unseen(readings, readings)
    for plan in (
        get_query_plan(new_flight_numbers, "simple"),
        get_query_plan(new_readings, "simple"),
    ):
        batch_side, stored_side = plan.split("Sort [")[1:]
        assert "Exchange" in batch_side
        assert "Exchange" not in stored_side and "Bucketed: true" in stored_side
    assert collect_sorted_rows(new_flight_numbers) == [("",), ("null",)]
    assert collect_sorted_rows(new_readings, "weather_key") == [(6001,), (6002,)]


def test_bucketed_key_index_stays_in_sync_with_table(history, tmp_path, monkeypatch):
    assert _find_unseen_keys(history, 5999, 6002) == [6001, 6002]
    initial_files = _list_key_files(history)
    histories.extend(history, 6001, 6001)
    assert _find_unseen_keys(history, 5999, 6002) == [6002] and initial_files < (
        extended_files := _list_key_files(history)
    )

    archive_facts(history, tmp_path / "archive", at("2024-02-10").date())
    assert (
        _find_unseen_keys(history, 1, 6002) == [6002]
        and _list_key_files(history) == extended_files
    )

    # Simulate a partial write by deleting one index file.
    Path(history.location(FACT_FLIGHT), "_keys", min(initial_files)).unlink()
    assert _find_unseen_keys(history, 1, 6002) == [6002]
    monkeypatch.setattr(keys, "KEYS_PER_BUCKET", 376)
    assert _find_unseen_keys(history, 1, 6002) == [6002]
    assert {file.partition("/")[0] for file in _list_key_files(history)} == {
        "1-4",
        "2-4",
        "3-16",
    }

    updated_number = F.when(F.col("flight_key") == 5, "other").otherwise(
        F.col("flight_number")
    )
    history.rewrite(
        FACT_FLIGHT, lambda facts: facts.withColumn("flight_number", updated_number)
    )
    assert _find_unseen_keys(history, 1, 6002) == [5, 6002]


def test_weather_dimension_is_prefiltered_by_batch_keys(spark, history, monkeypatch):
    batch_df = histories.weather(spark, 101, 300)
    columns = ("weather_key", *WEATHER_COLUMNS)
    candidates_df = NaturalKeyIndex(history, DIM_WEATHER).matching(batch_df)
    assert (
        "Exchange"
        not in get_query_plan(candidates_df, "simple").partition("FileScan")[0]
    )
    expected = collect_sorted_rows(batch_df, *columns)
    actual = collect_sorted_rows(candidates_df, *columns)
    assert set(expected) <= set(actual) and len(actual) < 200 + 0.015 * 6000
    monkeypatch.setattr(bloom, "CAPACITY", 100)
    assert (
        collect_sorted_rows(
            NaturalKeyIndex(history, DIM_WEATHER).matching(batch_df), *columns
        )
        == expected
    )


def test_max_key_is_read_from_parquet_footers(spark, history):
    stats_df = read_footer_stats_df(
        spark, FACT_FLIGHT.schema["flight_key"], history.folders(FACT_FLIGHT)
    )
    assert re.search(
        r"PushedAggregation: \[COUNT\(\*\), MAX\(flight_key\)", get_query_plan(stats_df)
    )
    history.append(DIM_WEATHER, histories.weather(spark, 1, 0))
    assert (history.highest(FACT_FLIGHT), history.extent(DIM_WEATHER)) == (
        6000,
        FooterStats(6000, 6000),
    )
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


def test_single_month_report_prunes_partitions_before_and_after_rewrite(spark, history):
    def assert_pruned(report):
        february = history.read(FACT_FLIGHT, [202402])
        assert collect_scan_metrics(report, FACT_FLIGHT.name)["files"] == len(
            february.inputFiles()
        )
        assert collect_sorted_rows(report) == collect_sorted_rows(
            february.selectExpr("count(*)", "sum(delay_minutes)")
        )

    register(history, "pruned")
    assert_pruned(run_sql(history, FEBRUARY_SQL.format("")))
    history.rewrite(
        FACT_FLIGHT, lambda facts: facts.withColumn("delay_minutes", F.lit(1)), [202401]
    )
    histories.extend(history, 6001, 6100)
    register(history, "pruned")
    assert_pruned(spark.sql(FEBRUARY_SQL.format("pruned.")))
    for predicate in (
        "full_date BETWEEN '2024-02-01' AND '2024-02-29'",
        "month_name = 'February'",
    ):
        assert_pruned(
            run_sql(history, FEBRUARY_SQL.format("").replace("month = 2", predicate))
        )


def test_views_match_stored_tables(spark, history):
    def assert_view_matches_table(table):
        view_df = run_sql(history, f"SELECT * FROM {table.name}")
        table_df = history.read(table)
        assert (view_df.dtypes, collect_sorted_rows(view_df)) == (
            table_df.dtypes,
            collect_sorted_rows(table_df),
        )

    history.rewrite(
        DIM_DATE, lambda dates: dates.withColumn("quarter", F.lit(4)).where("day > 1")
    )
    assert_view_matches_table(DIM_DATE)
    assert_view_matches_table(FACT_FLIGHT)
    history.append(FACT_FLIGHT, histories.facts(spark, 6001, 6001).drop("date_key"))
    compact_facts(history)
    assert_view_matches_table(FACT_FLIGHT)
    register(history, "undated")
    assert spark.table("undated.fact_flight").count() == 6001
