"""Tests for CSV ingestion, compared against Python's csv module. All malformed files are synthetic."""

import csv
import gzip
import io
import os
from collections import defaultdict
from datetime import timezone
from random import Random

import pytest

from skyledger.functions.text import MISSING_TOKENS
from skyledger.maintenance.corrections import corrected_flights, merge_corrections
from skyledger.maintenance.repairs import repair_overnight_arrivals
from skyledger.plans.deliveries import load_clean_files
from skyledger.plans.loads import load_csv_folder
from skyledger.plans.queries import feed_csv_load
from skyledger.quality.feed_checks import find_skipped_rows
from skyledger.quality.queries import feed_csv_layouts
from skyledger.sources.csv_files import read_documents, read_folder
from skyledger.sources.queries import feed_csv_scan
from skyledger.sources.tables import FEED_COLUMNS
from skyledger.warehouse.schema import QUARANTINE
from skyledger.warehouse.views import get_flight_details
from tests.support import (
    assert_same_rows,
    at,
    expected_rows,
    collect_sorted_rows,
    run_in_duckdb,
    settings,
    write_tables,
)

SCANNED_COLUMNS = ("file_name", "record_no", *FEED_COLUMNS, "malformed")
HEADER = (
    "flight_number,flight_date,airline_code,airline_name,origin_airport,destination_airport,"
    "departure_time,arrival_time,departure_delay_minutes\n"
)
TINY_SPLITS_CONF = {
    "spark.sql.files.minPartitionNum": "60",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


def _files(data_dir):
    return run_in_duckdb("FROM feed_drops ORDER BY received_at, file_name", data_dir)[1]


def _parse_csv_records(content):
    return [
        row
        for row in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if row
    ]


def _records(files):
    for name, _, content in files:
        rows = _parse_csv_records(content)
        for record_no, fields in enumerate(rows[1:], start=1):
            values = [dict(zip(rows[0], fields)).get(column) for column in FEED_COLUMNS]
            normalized_values = [
                None if value in MISSING_TOKENS else value for value in values
            ]
            yield name, record_no, *normalized_values, len(fields) != len(rows[0])


def _write_folder(folder, files):
    folder.mkdir()
    for name, received_at, content in files:
        (folder / name).write_bytes(content.encode())
        mtime = received_at.replace(tzinfo=timezone.utc).timestamp()
        os.utime(folder / name, (mtime, mtime))
    return str(folder)


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_scan_matches_python_csv_reader(spark, data_dir):
    assert_same_rows(
        collect_sorted_rows(feed_csv_scan(spark, data_dir)),
        list(_records(_files(data_dir))),
    )


def test_csv_load_matches_feed_load_of_same_records(spark, data_dir, tmp_path):
    well_formed = [record for record in _records(_files(data_dir)) if not record[-1]]
    feed = [
        (order, record[0], at("2024-01-01"), *record[2:-1])
        for order, record in enumerate(well_formed)
    ]
    facts = expected_rows(
        "feed_warehouse_load", write_tables(tmp_path, {"flight_feed": feed})
    )
    assert_same_rows(
        collect_sorted_rows(feed_csv_load(spark, data_dir)),
        [fact[:9] + fact[10:] for fact in facts],
    )


@pytest.mark.usefixtures("as_if_large")
class TestLargeFiles:
    @pytest.mark.parametrize("whole_file_bytes", [0, 3000])
    def test_parses_records_across_split_boundaries(
        self, spark, messy_dir, tmp_path, whole_file_bytes
    ):
        folder = _write_folder(tmp_path / "drops", _files(messy_dir))
        with settings(spark, TINY_SPLITS_CONF):
            records = read_folder(spark, folder, whole_file_bytes=whole_file_bytes)
        assert_same_rows(
            collect_sorted_rows(records, *SCANNED_COLUMNS),
            list(_records(_files(messy_dir))),
        )

    def test_long_quoted_fields_and_stray_quotes(self, spark, make_sources, tmp_path):
        rng = Random(1)
        fields = [
            "",
            "a",
            '5" disk',
            'x"',
            '""',
            '"\n"',
            '"a\n,"',
            '",\n""\n"',
            '"' + "line\n\n" * 30 + '"',
        ]
        lines = [",".join(rng.choices(fields, k=rng.randrange(4))) for _ in range(150)]
        files = [
            (
                "odd.csv",
                at("2024-01-01"),
                "\n".join(["flight_number,airline_name", *lines]),
            )
        ]
        with settings(spark, TINY_SPLITS_CONF):
            records = read_folder(
                spark, _write_folder(tmp_path / "drops", files), whole_file_bytes=0
            )
        for df in (records, read_documents(make_sources(feed_drops=files).feed_drops)):
            assert_same_rows(
                collect_sorted_rows(df, *SCANNED_COLUMNS), list(_records(files))
            )


@pytest.mark.parametrize("whole_file_bytes", [0, 2**30])
def test_long_record_stays_intact_and_unclosed_quote_yields_malformed_lines(
    spark, tmp_path, whole_file_bytes
):
    header = "flight_number,airline_name\n"
    long_name = "x\n" * 100_005
    files = [
        ("long.csv", at("2024-01-01"), f'{header}F1,"{long_name}"\nF2,short\n'),
        (
            "open.csv",
            at("2024-01-01"),
            f'{header}F3,"a\nb"\nF4,"never closed\r\nF5,e\n\nF6,f\n',
        ),
    ]
    records = read_folder(
        spark,
        _write_folder(tmp_path / "drops", files),
        whole_file_bytes=whole_file_bytes,
    )
    assert collect_sorted_rows(
        records.where("NOT malformed"), "flight_number", "record_no", "airline_name"
    ) == [
        ("F1", 1, long_name),
        ("F2", 2, "short"),
        ("F3", 1, "a\nb"),
    ]
    malformed_rows = collect_sorted_rows(
        records.where("malformed"), "record_no", "raw_record"
    )
    assert malformed_rows == [(2, 'F4,"never closed'), (3, "F5,e"), (5, "F6,f")]


def test_every_file_is_read_or_reported(spark, warehouse, tmp_path):
    folder = tmp_path / "drops"
    (folder / "older").mkdir(parents=True)
    for name in ("a.csv", "B.CSV", "_c.csv", "d.txt", "e.csv.gz", "older/f.csv"):
        content = f"{HEADER}{name},2024-01-01,XA,Xenon,AAA,BBB,8:00,9:00,0\n".encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    report = load_csv_folder(warehouse, str(folder))
    assert report.unread_files == ("_c.csv", "d.txt", "older")
    assert collect_sorted_rows(get_flight_details(warehouse), "flight_number") == [
        ("B.CSV",),
        ("a.csv",),
        ("e.csv.gz",),
    ]
    assert collect_sorted_rows(
        read_folder(spark, str(folder), ["[C-E].TXT"]), "flight_number"
    ) == [("d.txt",)]


def test_csv_folder_supports_validation_repair_skip_report_and_corrections(
    spark, warehouse, tmp_path
):
    overnight_prefix = HEADER + "N1,2024-01-01,XA,Xenon,AAA,BBB,23:00,1:00,"
    files = [
        ("z first.csv", at("2024-01-01"), f"{overnight_prefix}5\n"),
        ("a second.csv", at("2024-01-02"), f"{overnight_prefix}35\n"),
        ("cut.csv", at("2024-01-03"), f"{overnight_prefix}99,surplus\n"),
    ]
    feed = read_folder(spark, _write_folder(tmp_path / "drops", files))
    file_results = collect_sorted_rows(
        load_clean_files(warehouse, feed), "file_name", "accepted", "facts_inserted"
    )
    assert file_results == [
        ("a second.csv", True, 0),
        ("cut.csv", False, 0),
        ("z first.csv", True, 1),
    ]
    assert collect_sorted_rows(
        repair_overnight_arrivals(warehouse, feed), "elapsed_minutes"
    ) == [(120,)]
    skipped = collect_sorted_rows(
        find_skipped_rows(feed), "src_order.file_name", "reason", "delay_change"
    )
    assert skipped == [("a second.csv", "conflict", 30)]
    corrected = corrected_flights(spark, str(tmp_path / "corrected"))
    merge_corrections(corrected, feed, "all files")
    assert collect_sorted_rows(
        corrected.read(), "first_delay_minutes", "delay_minutes", "versions"
    ) == [(5, 35, 2)]


def test_folder_load_is_idempotent_and_quarantines_by_file_and_record(
    spark, warehouse, tmp_path
):
    header = "flight_number,flight_date,airline_code,airline_name,origin_airport,destination_airport\n"
    early_csv = header + "007,2024-01-01,XA,Xenon,AAA,BBB\n008,2024-01-01\n"
    late_csv = header + "007,2024-01-02,XA,Xenon,AAA,BBB\n009,soon,XA,Xenon,AAA,BBB"
    files = [
        ("b+early 100%.csv", at("2024-01-01"), early_csv),
        ("a late.csv", at("2024-01-02"), late_csv),
    ]
    folder = _write_folder(tmp_path / "drops", files)
    first = load_csv_folder(warehouse, folder)
    rerun = load_csv_folder(warehouse, folder)
    assert (
        first.rows_read,
        first.rejected,
        first.skipped_duplicate,
        first.inserted,
    ) == (4, 2, 1, 1)
    assert (rerun.skipped_stored, rerun.inserted) == (2, 0)
    stored = collect_sorted_rows(
        get_flight_details(warehouse), "flight_number", "date_key", "weather_key"
    )
    assert stored == [("007", 20240101, None)]
    quarantined = collect_sorted_rows(
        warehouse.read(QUARANTINE), "source_file", "source_row", "violations.violation"
    )
    assert [(file, row, reasons[-1]) for file, row, reasons in quarantined] == [
        ("a late.csv", 2, "unreadable"),
        ("b+early 100%.csv", 2, "malformed"),
    ]


def test_malformed_quoting_and_large_fields_do_not_affect_other_files(make_sources):
    large_field = 'say ""hi"",\n' * 50_000
    files = [
        ("broken", at("2024-01-01"), 'flight_number\n"never closed\nF2\n'),
        ("huge", at("2024-01-01"), f'airline_name,flight_number\n"{large_field}",F3\n'),
    ]
    records = read_documents(make_sources(feed_drops=files).feed_drops).where(
        "file_name = 'huge'"
    )
    assert collect_sorted_rows(records, "airline_name", "flight_number") == [
        (large_field.replace('""', '"'), "F3")
    ]


def test_layouts_group_files_by_header(spark, data_dir):
    files_by_header = defaultdict(list)
    for name, received_at, content in _files(data_dir):
        if rows := _parse_csv_records(content):
            files_by_header[tuple(rows[0])].append((received_at, name))
    expected = [
        (
            ",".join(header),
            len(files),
            min(files)[0],
            max(files)[0],
            min(name for _, name in files),
            ",".join(column for column in FEED_COLUMNS if column not in header),
            ",".join(column for column in header if column not in FEED_COLUMNS),
        )
        for header, files in files_by_header.items()
    ]
    assert_same_rows(collect_sorted_rows(feed_csv_layouts(spark, data_dir)), expected)
