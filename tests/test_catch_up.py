"""Tests for incremental ingestion from a folder of CSV files. All files are synthetic."""

import gzip
import os
import threading

import pytest

from skyledger.plans import facts
from skyledger.plans.catch_up import catch_up
from skyledger.sources.csv_files import compute_content_digests, list_files, read_folder
from skyledger.warehouse.schema import FACT_FLIGHT, LOADED_FILES, QUARANTINE
from skyledger.warehouse.store import Warehouse
from tests.support import collect_sorted_rows, settings

HEADER = "flight_number,flight_date,airline_code,airline_name,origin_airport,destination_airport"


def _make_csv_content(*entries):
    records = [
        entry if "," in entry else f"{entry},2024-03-01,XA,Xenon,AAA,BBB"
        for entry in entries
    ]
    return "\n".join([HEADER, *records]).encode()


def _write_file_with_mtime(path, content, epoch_day):
    path.write_bytes(content)
    os.utime(path, (epoch_day * 86_400, epoch_day * 86_400))


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "drops").mkdir()
    return tmp_path / "drops"


def test_loads_only_new_and_changed_files_including_late_arrivals(
    spark, warehouse, folder
):
    def run_catch_up():
        return catch_up(Warehouse(spark, warehouse.path), str(folder))

    compressed = gzip.compress(_make_csv_content("F1", "F2"))
    _write_file_with_mtime(folder / "closed.csv.gz", compressed, 10)
    _write_file_with_mtime(
        folder / "grows 1+1.csv", _make_csv_content("F2", "too,short", "NA"), 11
    )
    _write_file_with_mtime(folder / "swapped.csv", _make_csv_content("F3"), 12)
    _write_file_with_mtime(folder / "touched.csv", _make_csv_content("F4"), 13)
    _write_file_with_mtime(folder / "void.csv", b"", 14)
    _write_file_with_mtime(folder / "notes.txt", b"no feed", 14)
    first_run = run_catch_up()
    assert (first_run.run_no, first_run.report.unread_files) == (1, ("notes.txt",))
    assert collect_sorted_rows(first_run.files) == [
        ("closed.csv.gz", "new", 2, 0, 0, 0, 2),
        ("grows 1+1.csv", "new", 3, 1, 0, 1, 1),
        ("swapped.csv", "new", 1, 0, 0, 0, 1),
        ("touched.csv", "new", 1, 0, 0, 0, 1),
        ("void.csv", "new", 0, 0, 0, 0, 0),
    ]

    # Corrupt the file but keep its size and mtime, so the load fails if it is reopened.
    _write_file_with_mtime(folder / "closed.csv.gz", bytes(len(compressed)), 10)
    _write_file_with_mtime(
        folder / "grows 1+1.csv", _make_csv_content("F2", "too,short", "NA", "F5"), 20
    )
    _write_file_with_mtime(folder / "swapped.csv", _make_csv_content("F6"), 20)
    _write_file_with_mtime(folder / "touched.csv", _make_csv_content("F4"), 20)
    _write_file_with_mtime(folder / "very late.csv", _make_csv_content("F5"), 1)
    assert collect_sorted_rows(run_catch_up().files) == [
        ("closed.csv.gz", "unchanged", 0, 0, 0, 0, 0),
        ("grows 1+1.csv", "changed", 4, 1, 2, 1, 0),
        ("swapped.csv", "changed", 1, 0, 0, 0, 1),
        ("touched.csv", "unchanged", 0, 0, 0, 0, 0),
        ("very late.csv", "new", 1, 0, 0, 0, 1),
        ("void.csv", "unchanged", 0, 0, 0, 0, 0),
    ]
    assert set(collect_sorted_rows(run_catch_up().files, "status", "records_read")) == {
        ("unchanged", 0)
    }
    stored_rows = collect_sorted_rows(
        warehouse.read(FACT_FLIGHT), "flight_key", "flight_number"
    )
    assert stored_rows == list(
        enumerate(["F1", "F2", None, "F3", "F4", "F5", "F6"], start=1)
    )
    assert (warehouse.count(QUARANTINE), warehouse.count(LOADED_FILES)) == (1, 5 + 4)


def test_file_is_marked_loaded_only_after_its_rows_are_stored(
    warehouse, folder, monkeypatch
):
    def raise_write_error(*_):
        raise OSError("a made-up write failure")

    _write_file_with_mtime(folder / "day.csv", _make_csv_content("F1"), 10)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(facts, "store_facts", raise_write_error)
        catch_up(warehouse, str(folder))
    assert collect_sorted_rows(catch_up(warehouse, str(folder)).files) == [
        ("day.csv", "new", 1, 0, 0, 0, 1)
    ]


def test_digest_depends_on_line_order_but_not_input_splits(spark, folder):
    flight_numbers = [f"F{n}" for n in range(100)]
    _write_file_with_mtime(folder / "a.csv", _make_csv_content(*flight_numbers), 1)
    _write_file_with_mtime(
        folder / "b.csv",
        _make_csv_content(
            *flight_numbers[:50],
            flight_numbers[51],
            flight_numbers[50],
            *flight_numbers[52:],
        ),
        1,
    )
    unsplit_digests = collect_sorted_rows(
        compute_content_digests(spark, str(folder), ["a.csv", "b.csv"])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "999"}):
        assert (
            collect_sorted_rows(
                compute_content_digests(spark, str(folder), ["a.csv", "b.csv"])
            )
            == unsplit_digests
        )
    assert unsplit_digests[0][1] != unsplit_digests[1][1]


def test_reading_many_small_files_avoids_per_file_jvm_calls_and_tasks(
    spark, folder, monkeypatch
):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send_command = client.send_command
    test_thread_id = threading.get_ident()

    def spy_send_command(command, *args, **kwargs):
        calls.append(
            threading.get_ident() == test_thread_id and command.startswith("c")
        )
        return original_send_command(command, *args, **kwargs)

    def write_and_read_files(num_files):
        file_names = [f"día {n}+[1].csv" for n in range(num_files)]
        for index, name in enumerate(file_names):
            _write_file_with_mtime(folder / name, _make_csv_content(f"F{index}"), 1)
        calls.clear()
        return (
            list_files(spark, str(folder)),
            read_folder(spark, str(folder), only=file_names[::2]),
            sum(calls),
        )

    monkeypatch.setattr(client, "send_command", spy_send_command)
    *_, baseline_call_count = write_and_read_files(2)
    files_df, records_df, call_count = write_and_read_files(600)
    assert call_count < baseline_call_count + 100
    assert records_df.rdd.getNumPartitions() <= 3 and records_df.sparkSession is spark
    assert files_df.count() == 600
    assert collect_sorted_rows(records_df, "flight_number") == sorted(
        (f"F{n}",) for n in range(0, 600, 2)
    )
