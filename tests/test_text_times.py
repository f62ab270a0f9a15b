"""Tests for parsing string timestamps in operational tables."""

from skyledger.functions.temporal import ISO, parse_timestamp
from skyledger.plans.sync import sync
from skyledger.sources.tables import OPERATIONAL_TABLES, Sources
from skyledger.warehouse.schema import FACT_FLIGHT, LOAD_AUDIT, QUARANTINE
from tests.example_data import EXAMPLE_TABLES
from tests.support import at, collect_sorted_rows

STANDARD_FORMAT_CASES = {
    "2024-01-02 15:05:09": "2024-01-02 15:05:09",
    "2024-1-2T5:05": "2024-01-02 05:05",
    "1/2/2024 10:30": "2024-01-02 10:30",
    " 2024/01/02 10:30:00 ": "2024-01-02 10:30",
    "2024-01-02 3:05 PM": "2024-01-02 15:05",
    "3/10/2024 2:30:01 am": "2024-03-10 02:30:01",
    "12/31/1969 12:00 AM": "1969-12-31 00:00",
}
EXTENDED_FORMAT_CASES = {
    "2024-01-02": "2024-01-02 00:00",
    "2024-01-02T15:05:09.25": "2024-01-02 15:05:09.25",
    "10.3.2024 0230": "2024-03-10 02:30",
}
UNPARSEABLE_VALUES = [None, "", "soon", "2024-02-30 10:00", "1/2/2024"]
UNPARSEABLE_VALUES += [f"1/2/2024 {time}" for time in ("NA", "24:00", "13:00 PM")]


def test_parses_mixed_timestamp_formats(spark):
    input_df = spark.createDataFrame(
        [
            (text,)
            for text in [
                *STANDARD_FORMAT_CASES,
                *EXTENDED_FORMAT_CASES,
                *UNPARSEABLE_VALUES,
            ]
        ],
        "text string",
    )
    parsed_df = input_df.select(
        "text",
        *(
            parse_timestamp(input_df.text, extra_formats)
            for extra_formats in ([], ["d.M.yyyy HHmm", ISO])
        ),
    )
    for text, standard_ts, extended_ts in parsed_df.collect():
        assert standard_ts == (
            at(STANDARD_FORMAT_CASES[text]) if text in STANDARD_FORMAT_CASES else None
        ), text
        assert extended_ts == (
            None
            if text in UNPARSEABLE_VALUES
            else at((STANDARD_FORMAT_CASES | EXTENDED_FORMAT_CASES)[text])
        ), text


def test_load_uses_parsed_timestamps_and_counts_parse_failures(
    spark, warehouse, make_sources
):
    flights_df = spark.sql(
        """
        SELECT *, 1 AS airline_id, 1 AS departure_airport_id, 2 AS arrival_airport_id, 'ARRIVED' AS status
        FROM VALUES (11, 'F1', '1/2/2024 10:30', '2024/01/02 11:00:00', '2024-01-02 3:05 PM'),
                    (12, 'F2', '2.1.2024 1030', 'late', NULL),
                    (13, 'F3', '2024-02-30 10:00', '?', '2024-01-02T10:00:00.5')
        AS t(flight_id, flight_number, scheduled_departure, actual_departure, actual_arrival)"""
    )
    typed_sources = make_sources(**EXAMPLE_TABLES)
    tables = {name: getattr(typed_sources, name) for name in OPERATIONAL_TABLES} | {
        "flights": flights_df
    }
    (report,) = sync(
        warehouse, Sources.of(tables, ["d.M.yyyy HHmm", ISO]), ["oltp"], verify=False
    ).reports
    assert report.unreadable_times == {
        "scheduled_departure": 1,
        "actual_departure": 2,
        "actual_arrival": 0,
    }
    assert (
        warehouse.read(LOAD_AUDIT).first().unreadable_times == report.unreadable_times
    )
    measures = "date_key", "delay_minutes", "flight_duration_minutes"
    fact_rows = collect_sorted_rows(
        warehouse.read(FACT_FLIGHT), "source_row", *measures
    )
    assert fact_rows == [(11, 20240102, 30, 245), (12, 20240102, 0, 0)]
    assert "2024-02-30 10:00" in warehouse.read(QUARANTINE).first().record
