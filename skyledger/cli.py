"""Load flight data into a star schema warehouse and run reports on it."""

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date, datetime, timezone
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.temporal import ISO
from skyledger.jobs import discover_jobs
from skyledger.maintenance.compaction import FACTS_PER_FILE, compact_facts
from skyledger.maintenance.quarantine import replay_quarantine, default_repairs
from skyledger.maintenance.retention import archive_facts
from skyledger.maintenance.takeover import take_over
from skyledger.maintenance.withdrawal import withdraw_files
from skyledger.plans.catch_up import catch_up
from skyledger.plans.staging import FEED, OLTP, WEATHER
from skyledger.plans.sync import ALL_SOURCES, sync
from skyledger.reports.stored import REPORT_NAMES, report
from skyledger.session import build_session
from skyledger.sources.csv_files import CSV_PATTERNS, read_folder, unread_files
from skyledger.sources.database import Database, take_snapshot
from skyledger.sources.feed import standardise
from skyledger.sources.tables import OPERATIONAL_TABLES, Sources
from skyledger.sources.weather_polls import PollingConfig
from skyledger.sources.weather_service import default_locations, fetch_weather
from skyledger.storage.scratch import scratch_path
from skyledger.streaming.polling import WeatherPollLoad
from skyledger.warehouse.catalog import register
from skyledger.warehouse.integrity import table_health
from skyledger.warehouse.schema import STAR_TABLES
from skyledger.warehouse.store import KEY_BY_NUMBER_AND_DATE, Warehouse
from skyledger.warehouse.views import run_sql

# Maps JDBC properties to environment variables, which keep credentials out of `ps` output.
_CREDENTIALS = {"user": "SKYLEDGER_DB_USER", "password": "SKYLEDGER_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        return options.command(options)
    except (FileNotFoundError, ValueError, AnalysisException) as exc:
        print(exc, file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *, needs_warehouse: bool = True, outputs_rows: bool = True
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if needs_warehouse:
            subparser.add_argument("warehouse", help="the folder of the warehouse")
        if outputs_rows:
            subparser.add_argument(
                "--output", help="write all rows to this new Parquet folder"
            )
            subparser.add_argument(
                "--show", type=int, default=100, help="otherwise print this many"
            )
        return subparser

    sync_parser = add_command("sync", _sync, outputs_rows=False)
    sync_parser.add_argument(
        "--data", help="a folder of source tables, as <name>.parquet"
    )
    sync_parser.add_argument(
        "--csv", help="take the feed from this folder of CSV files"
    )
    _add_format_arguments(sync_parser)
    sync_parser.add_argument(
        "--weather-url", help="poll the weather service at this address"
    )
    sync_parser.add_argument(
        "--jdbc-url", help="read the operational tables from this database"
    )
    sync_parser.add_argument(
        "--timestamp-format",
        nargs="+",
        default=(),
        help="patterns of its unusual times",
    )
    sync_parser.add_argument(
        "--only", nargs="+", choices=ALL_SOURCES, help="load just these sources"
    )
    sync_parser.add_argument(
        "--strict", action="store_true", help="fail a source that has an invalid row"
    )
    sync_parser.add_argument(
        "--no-verify", action="store_true", help="skip the check of the added keys"
    )
    sync_parser.add_argument(
        "--by-date", action="store_true", help="store a flight number once per day"
    )

    catch_up_parser = add_command("catch-up", _load_incremental)
    catch_up_parser.add_argument(
        "--csv", required=True, help="the growing folder of CSV files"
    )
    _add_format_arguments(catch_up_parser)
    poll_parser = add_command("poll", _poll, outputs_rows=False)
    poll_parser.add_argument(
        "--weather-url", required=True, help="the address of the weather service"
    )
    poll_parser.add_argument(
        "--data", help="a folder that holds weather_locations.parquet"
    )
    poll_parser.add_argument(
        "--every", help='go on polling at this interval, such as "15 minutes"'
    )
    source_group = add_command(
        "take-over", _import_warehouse, outputs_rows=False
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="a folder of the six old tables, as <name>.parquet"
    )
    source_group.add_argument("--jdbc-url", help="the database that holds them")

    add_command("replay", _replay)
    compact_parser = add_command("compact", _compact, outputs_rows=False)
    compact_parser.add_argument(
        "--facts-per-file", type=int, default=FACTS_PER_FILE, help="the most in a file"
    )
    archive_parser = add_command("archive", _archive, outputs_rows=False)
    archive_parser.add_argument("--to", required=True, help="the folder of the archive")
    archive_parser.add_argument(
        "--before", required=True, type=date.fromisoformat, help="the first day to keep"
    )
    withdraw_parser = add_command("withdraw", _withdraw)
    withdraw_parser.add_argument("files", nargs="+", help="the names of the feed files")
    withdraw_parser.add_argument(
        "--data", required=True, help="a folder of source tables, as <name>.parquet"
    )

    add_command("report", _report).add_argument("name", choices=REPORT_NAMES)
    add_command("sql", _sql).add_argument("statement")
    add_command("register", _register, outputs_rows=False).add_argument("database")
    add_command("verify", _verify, outputs_rows=False)
    add_command("jobs", _list_jobs, needs_warehouse=False, outputs_rows=False)
    run_parser = add_command("run", _run_job, needs_warehouse=False)
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that `jobs` lists"
    )
    run_parser.add_argument(
        "--data", required=True, help="a folder of source tables, as <name>.parquet"
    )
    return parser


def _add_format_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--pattern", nargs="+", default=CSV_PATTERNS, help="their names, in any case"
    )
    parser.add_argument(
        "--date-format", nargs="+", default=(), help="their date patterns, if unusual"
    )
    parser.add_argument(
        "--time-format", nargs="+", default=(), help="their time patterns, if unusual"
    )
    parser.add_argument(
        "--missing", nargs="+", default=(), help="their further texts for no value"
    )


def _standardise_records(options: argparse.Namespace, records: DataFrame) -> DataFrame:
    return standardise(
        records, options.missing, options.date_format, options.time_format
    )


def _sync(options: argparse.Namespace) -> int:
    """Load data from the flight feed, the weather service and the operational database."""
    live_sources = {
        FEED: options.csv,
        WEATHER: options.weather_url,
        OLTP: options.jdbc_url,
    }
    source_names = [
        n
        for n in ALL_SOURCES
        if (options.data or live_sources[n]) and n in (options.only or ALL_SOURCES)
    ]
    if not source_names:
        raise SystemExit(
            "Nothing to load: give --data, --csv, --weather-url or --jdbc-url"
        )
    spark = build_session()
    warehouse = Warehouse(
        spark, options.warehouse, KEY_BY_NUMBER_AND_DATE if options.by_date else None
    )
    sources = _sources(spark, options)
    result = sync(
        warehouse,
        sources,
        source_names,
        strict=options.strict,
        verify=not options.no_verify,
    )
    for load_report in result.reports:
        if load_report.source == FEED and options.csv:
            load_report = replace(
                load_report,
                unread_files=tuple(unread_files(spark, options.csv, options.pattern)),
            )
        print(json.dumps({"run_no": result.run_no, **asdict(load_report)}))
    for problem in result.problems:
        print(problem, file=sys.stderr)
    return 1 if result.problems else 0


def _sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    time_formats = (*options.timestamp_format, ISO)
    parquet_sources = Sources.parquet(spark, options.data, time_formats=time_formats)

    @cache
    def get_snapshot() -> Sources:
        database = replace(
            _create_database(spark, options.jdbc_url), time_formats=time_formats
        )
        return take_snapshot(database, scratch_path(spark, "snapshot"))

    def read_table(name: str) -> DataFrame:
        if name == "flight_feed" and options.csv:
            return _standardise_records(
                options, read_folder(spark, options.csv, options.pattern)
            )
        if name == "weather_responses" and options.weather_url:
            locations = (
                parquet_sources.weather_locations
                if options.data
                else default_locations(spark)
            )
            responses_path = f"{options.warehouse}/weather_answers/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
            return fetch_weather(locations, options.weather_url, responses_path)
        if name in OPERATIONAL_TABLES and options.jdbc_url:
            return getattr(get_snapshot(), name)
        return getattr(parquet_sources, name)

    return Sources(read_table)


def _create_database(spark: SparkSession, url: str) -> Database:
    return Database(
        spark,
        url,
        {
            key: os.environ[var]
            for key, var in _CREDENTIALS.items()
            if var in os.environ
        },
    )


def _load_incremental(options: argparse.Namespace) -> int:
    """Incrementally load new and changed files from a CSV directory, and report the status of every file."""
    warehouse = Warehouse(build_session(), options.warehouse)
    result = catch_up(
        warehouse, options.csv, options.pattern, partial(_standardise_records, options)
    )
    print(json.dumps({"run_no": result.run_no, **asdict(result.report)}))
    return _output_results(result.files, options)


def _poll(options: argparse.Namespace) -> int:
    """Poll the weather service once or continuously, and load the responses into the weather dimension."""
    spark = build_session()
    parquet_sources = Sources.parquet(spark, options.data)
    locations = (
        parquet_sources.weather_locations if options.data else default_locations(spark)
    )
    job = WeatherPollLoad(Warehouse(spark, options.warehouse))
    job.poll(
        locations, PollingConfig(options.weather_url), options.every
    ).awaitTermination()
    print(json.dumps(asdict(job.report())))
    return 0


def _import_warehouse(options: argparse.Namespace) -> int:
    """Validate a star schema populated by another loader and import it into a new warehouse."""
    spark = build_session()

    def read_legacy_table(name: str, primary_key: str) -> DataFrame:
        if options.data:
            return spark.read.parquet(f"{options.data}/{name}.parquet")
        database = _create_database(spark, options.jdbc_url)
        return database.read_table(name, database.id_range(name, primary_key))

    legacy_tables = {
        table.name: read_legacy_table(table.name, table.primary_key)
        for table in STAR_TABLES
    }
    print(
        json.dumps(
            asdict(take_over(Warehouse(spark, options.warehouse), legacy_tables))
        )
    )
    return 0


def _replay(options: argparse.Namespace) -> int:
    """Repair the quarantined feed rows, and load those that become valid."""
    result = replay_quarantine(
        Warehouse(build_session(), options.warehouse), default_repairs()
    )
    print(json.dumps(asdict(result.report)))
    return _output_results(result.rows.drop("record"), options)


def _compact(options: argparse.Namespace) -> int:
    """Compact the fact files of each changed month, clustering by airline and route."""
    for month_report in compact_facts(
        Warehouse(build_session(), options.warehouse), options.facts_per_file
    ):
        print(json.dumps(asdict(month_report)))
    return 0


def _register(options: argparse.Namespace) -> int:
    """Register the six warehouse tables in a Spark catalog database."""
    warehouse = Warehouse(build_session(), options.warehouse)
    warehouse.require()
    register(warehouse, options.database)
    return 0


def _archive(options: argparse.Namespace) -> int:
    """Move fact rows older than a cutoff date to an archive."""
    archived_count = archive_facts(
        Warehouse(build_session(), options.warehouse), options.to, options.before
    )
    print(json.dumps({"archived": archived_count}))
    return 0


def _withdraw(options: argparse.Namespace) -> int:
    """Roll back the rows loaded from the given feed files, and load the flights those rows had blocked."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse)
    sources = Sources.parquet(spark, options.data)
    return _output_results(withdraw_files(warehouse, sources, options.files), options)


def _report(options: argparse.Namespace) -> int:
    """Run a standard report on a warehouse."""
    return _output_results(
        report(Warehouse(build_session(), options.warehouse), options.name), options
    )


def _sql(options: argparse.Namespace) -> int:
    """Run a SQL query on the six tables of a warehouse."""
    return _output_results(
        run_sql(Warehouse(build_session(), options.warehouse), options.statement),
        options,
    )


def _verify(options: argparse.Namespace) -> int:
    """Check the unique and foreign key constraints of a warehouse."""
    warehouse = Warehouse(build_session(), options.warehouse)
    warehouse.require()
    health_rows = table_health(warehouse).collect()
    for row in health_rows:
        print(json.dumps(row.asDict()))
    return 1 if any(row.duplicate_rows or row.orphan_rows for row in health_rows) else 0


def _list_jobs(options: argparse.Namespace) -> int:
    """List the built-in jobs."""
    print(
        "\n".join(
            f"{name:33}{inspect.getdoc(job)}" for name, job in discover_jobs().items()
        )
    )
    return 0


def _run_job(options: argparse.Namespace) -> int:
    """Run a built-in job on a directory of source tables."""
    return _output_results(
        discover_jobs()[options.job](build_session(), options.data), options
    )


def _output_results(df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)
    return 0
