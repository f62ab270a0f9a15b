"""End-to-end CLI tests, from source files to printed reports."""

import csv
import json

from skyledger.cli import main
from skyledger.sources.tables import FEED_COLUMNS
from skyledger.warehouse.schema import FACT_FLIGHT, STAR_TABLES
from skyledger.warehouse.store import Warehouse
from tests import histories
from tests.example_data import EXPECTED_AIRLINE_REPORT, EXAMPLE_TABLES
from tests.support import assert_same_rows, collect_sorted_rows, write_tables


def test_sync_from_csv_files_then_report(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", EXAMPLE_TABLES)
    landing_dir = tmp_path / "drops"
    warehouse_dir = str(tmp_path / "star")
    landing_dir.mkdir()
    with open(landing_dir / "flights.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [FEED_COLUMNS, *(row[3:] for row in EXAMPLE_TABLES["flight_feed"])]
        )

    assert (
        main(["sync", warehouse_dir, "--data", data_dir, "--csv", str(landing_dir)])
        == 0
    )
    assert (
        main(
            [
                "report",
                warehouse_dir,
                "airline_performance",
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert_same_rows(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "report"))),
        EXPECTED_AIRLINE_REPORT,
    )
    capsys.readouterr()
    assert (
        main(
            ["sql", warehouse_dir, "SELECT max(source_file) AS file FROM fact_flight;"]
        )
        == 0
    )
    assert "flights.csv" in capsys.readouterr().out
    assert main(["verify", warehouse_dir]) == 0


def test_migrate_star_schema_then_catch_up_replay_and_compact(spark, tmp_path, capsys):
    def run_and_parse_summary(*args):
        assert main(list(map(str, args))) == 0
        return json.loads(capsys.readouterr().out.partition("\n")[0])

    legacy_warehouse = histories.build_warehouse_with_history(
        spark, tmp_path / "past", 30
    )
    warehouse_dir = tmp_path / "star"
    landing_dir = tmp_path / "drops"
    for table in STAR_TABLES:
        legacy_warehouse.read(table).write.parquet(
            f"{tmp_path}/old/{table.name}.parquet"
        )
    landing_dir.mkdir()
    (landing_dir / "day.csv").write_text(
        ",".join(FEED_COLUMNS[:7]) + "\n5.1.2024,F1,7,,,1,0"
    )

    assert (
        run_and_parse_summary("take-over", warehouse_dir, "--data", tmp_path / "old")[
            "rows"
        ]["fact_flight"]
        == 30
    )
    assert (
        run_and_parse_summary(
            "catch-up", warehouse_dir, "--csv", landing_dir, "--date-format", "d.M.yyyy"
        )["rejected"]
        == 1
    )
    assert run_and_parse_summary("replay", warehouse_dir)["inserted"] == 1
    assert run_and_parse_summary("compact", warehouse_dir)["files_after"] == 1
    assert Warehouse(spark, warehouse_dir).highest(FACT_FLIGHT) == 31


def test_failed_sync_exits_with_error(spark, tmp_path, capsys):
    assert (
        main(
            [
                "sync",
                str(tmp_path / "star"),
                "--data",
                str(tmp_path / "nowhere"),
                "--only",
                "feed",
            ]
        )
        == 1
    )
    assert "feed: " in capsys.readouterr().err


def test_missing_warehouse_prints_one_line_error(spark, tmp_path, capsys):
    assert main(["report", str(tmp_path), "airline_performance"]) == 2
    assert capsys.readouterr().err == f"There is no warehouse at {tmp_path}\n"


def test_jobs_can_be_listed_and_run(spark, messy_dir, capsys):
    assert main(["jobs"]) == 0
    assert "feed_profile" in capsys.readouterr().out
    assert main(["run", "feed_profile", "--data", messy_dir]) == 0
    assert "weather_condition" in capsys.readouterr().out
