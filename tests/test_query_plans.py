"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from skyledger.jobs import discover_jobs
from skyledger.network import journeys
from skyledger.plans.deliveries import split_deliveries
from skyledger.sources.feed import get_feed_flights
from skyledger.storage.scratch import materialize
from tests.support import get_query_plan, settings

JOBS = discover_jobs()
MAX_JIT_METHOD_BYTES = 8000


@pytest.mark.parametrize(
    "name",
    [
        "oltp_flight_extract",
        "source_reconciliation",
        "connection_opportunities",
        "cancellation_rebooking",
        "airport_peak_hour",
        "duration_outliers",
        "feed_csv_scan",
        "weather_response_decode",
        "stratified_flight_sample",
    ],
)
def test_plan_avoids_cartesian_joins_python_udfs_and_single_partition(
    spark, messy_dir, name
):
    plan = get_query_plan(JOBS[name](spark, messy_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("connection_opportunities", 8), ("cancellation_rebooking", 6)],
)
def test_large_flight_tables_are_scanned_once_with_bounded_shuffles(
    spark, messy_dir, name, shuffles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df = JOBS[name](spark, messy_dir)
        plan = get_query_plan(df, "simple")
    assert not [file for file in df.inputFiles() if file.endswith("/flights.parquet")]
    assert plan.count("FileScan") <= 5 and plan.count("Exchange") <= shuffles


def test_journey_search_iteration_scans_materialized_legs_once(
    spark, messy, monkeypatch
):
    monkeypatch.setattr(
        journeys, "iterate", lambda state, step: step(materialize(state))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        iteration_df = journeys.find_earliest_arrivals(
            messy.flights, "2024-01-01 00:00:00"
        )
        plan = get_query_plan(iteration_df).partition("===== Subqueries")[0]
    assert not [
        file for file in iteration_df.inputFiles() if file.endswith("/flights.parquet")
    ]
    assert len(re.findall(r"ReadSchema: .*actual_departure", plan)) == 1
    assert (
        len(re.findall(r"\) Scan parquet", plan)) == 3
        and len(re.findall(r"\) Exchange", plan)) == 3
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, messy, messy_dir):
    extract_df = JOBS["oltp_flight_extract"](spark, messy_dir)
    assert "struct<flight_id:bigint,booking_status:string>" in get_query_plan(
        extract_df
    )
    delivery_df = split_deliveries(messy.flight_feed, ["2024-01-01"])[0]
    assert re.search(
        r"PushedFilters: .*LessThan\(received_at",
        get_query_plan(get_feed_flights(delivery_df)),
    )


@pytest.mark.parametrize(
    "name",
    ["feed", "feed_csv_scan", "feed_coercion_report", "weather_response_decode"],
)
def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, messy, messy_dir, name
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = (
            get_feed_flights(messy.flight_feed)
            if name == "feed"
            else JOBS[name](spark, messy_dir)
        )
        method_sizes = [
            int(size)
            for size in re.findall(
                r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
            )
        ]
    assert 0 < max(method_sizes) < MAX_JIT_METHOD_BYTES
