"""Load sources into the warehouse. Loads are insert-only, and the first writer wins.

A load validates its whole source before writing, and writes parent tables before child tables. Loads
are idempotent: rerunning an interrupted load completes it, and rerunning a finished one adds nothing.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.concurrency import SparkActionPool
from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup, null_safe_join, unseen
from skyledger.plans import dimensions, facts, staging
from skyledger.plans.additions import InsertCounts
from skyledger.plans.staging import StagedSource
from skyledger.sources.csv_files import CSV_PATTERNS, read_folder, unread_files
from skyledger.sources.database import Database, take_snapshot
from skyledger.sources.feed import row_id
from skyledger.sources.tables import Sources
from skyledger.sources.weather import WMO_LABELS, ConditionLabels
from skyledger.storage.scratch import Scratch
from skyledger.warehouse import schema
from skyledger.warehouse.store import Warehouse

LOADED = "loaded"
EMPTY = "empty"
FAILED = "failed"

_log = logging.getLogger(__name__)


class LoadStopped(Exception):
    """Raised when a load stops on request, after writing dimensions and before writing facts."""


@dataclass(frozen=True)
class LoadReport:
    """Load status and row counts for one source.

    Each row in `rows_read` is counted once: as `rejected`, else as `skipped_stored` if the warehouse or
    an earlier source had its natural key, else as `skipped_duplicate` if an earlier row of this source
    has it, else as `inserted`. `invalid_rows` includes airlines and airports, but excludes unusable
    weather responses. `weather_members` is the row count of the weather dimension after a weather load.
    `unread_files` lists the skipped entries of a CSV folder. `unreadable_times` counts, per column,
    the operational timestamp strings that could not be parsed and were loaded as null.
    """

    source: str
    status: str
    rows_read: int = 0
    rejected: int = 0
    skipped_stored: int = 0
    skipped_duplicate: int = 0
    inserted: int = 0
    invalid_rows: int = 0
    new_dates: int = 0
    new_airlines: int = 0
    new_airports: int = 0
    new_routes: int = 0
    new_weather: int = 0
    weather_members: int | None = None
    error: str | None = None
    unread_files: tuple[str, ...] = ()
    unreadable_times: Mapping[str, int] = field(default_factory=dict)


def load_feed(
    warehouse: Warehouse, feed: DataFrame, strict: bool = False
) -> LoadReport:
    """Load feed rows or CSV records into all five dimensions and the fact table."""
    with Scratch(warehouse.spark) as scratch:
        staged = staging.stage_feed(exclude_withdrawn_files(warehouse, feed), scratch)
        return store(warehouse.create(), [staged], strict)[0]


def load_csv_folder(
    warehouse: Warehouse,
    folder: str,
    strict: bool = False,
    patterns: Sequence[str] = CSV_PATTERNS,
) -> LoadReport:
    """Load all CSV flight files in a folder, oldest first, each using its own header. See also `catch_up`."""
    skipped_files = tuple(unread_files(warehouse.spark, folder, patterns))
    report = load_feed(
        warehouse, read_folder(warehouse.spark, folder, patterns), strict
    )
    return replace(report, unread_files=skipped_files)


def load_operational(
    warehouse: Warehouse, sources: Sources, strict: bool = False
) -> LoadReport:
    """Load the operational tables into four dimensions and the fact table, keeping the lowest ID per key."""
    with Scratch(warehouse.spark) as scratch:
        return store(
            warehouse.create(), [staging.stage_operational(sources, scratch)], strict
        )[0]


def load_operational_database(
    warehouse: Warehouse, database: Database, strict: bool = False
) -> LoadReport:
    """Load one snapshot of the operational database, with per-flight aggregation pushed down to it."""
    with Scratch(warehouse.spark) as scratch:
        return load_operational(
            warehouse, take_snapshot(database, scratch.path("snapshot")), strict
        )


def load_weather(
    warehouse: Warehouse, responses: DataFrame, labels: ConditionLabels = WMO_LABELS
) -> LoadReport:
    """Load weather service responses into the weather dimension. No facts are written."""
    with Scratch(warehouse.spark) as scratch:
        return store(
            warehouse.create(), [staging.stage_weather(responses, scratch, labels)]
        )[0]


def store(
    warehouse: Warehouse,
    sources: Sequence[StagedSource],
    strict: bool = False,
    stop_requested: Callable[[], bool] | None = None,
) -> list[LoadReport]:
    """Write staged sources and return a report for each. Earlier sources take precedence.

    Valid flights add dimension members even if skipped as duplicates. Invalid rows are quarantined,
    unless the load is `strict`, in which case their source fails. Failed and empty sources write nothing.
    `stop_requested` is checked after the dimensions are written.
    """
    statuses = [_get_load_status(staged, strict) for staged in sources]
    loadable_sources = [
        staged for staged, status in zip(sources, statuses) if status == LOADED
    ]
    counts_by_table = _write_dimensions_and_facts(
        warehouse, loadable_sources, stop_requested
    )
    reports = [
        _build_load_report(warehouse, staged, status, counts_by_table)
        for staged, status in zip(sources, statuses)
    ]
    for report in reports:
        _log.info("%s: %s", warehouse.path, report)
    return reports


def quarantine(warehouse: Warehouse, rejects: DataFrame) -> None:
    """Append rejected rows that are not already in the quarantine table."""
    warehouse.append_unseen(schema.QUARANTINE, rejects)


def exclude_withdrawn_files(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Filter out feed rows from files that were withdrawn from the warehouse."""
    if not warehouse.has_files(schema.WITHDRAWN_FILES):
        return feed
    withdrawn_df = warehouse.read(schema.WITHDRAWN_FILES).withColumn(
        "_withdrawn", F.lit(True)
    )
    flagged_df = lookup(feed, withdrawn_df, ["file_name"], row_id(feed))
    return flagged_df.where(F.col("_withdrawn").isNull()).select(*feed.columns)


def recompute_report_counts(
    warehouse: Warehouse,
    tables_before: Mapping[schema.Table, DataFrame],
    staged: StagedSource,
    report: LoadReport,
) -> LoadReport:
    """Recompute the report's counts from the rows the source inserted since the `tables_before` snapshot.

    The counts then cover every attempt to write the source, including those that failed partway.
    """
    candidates_by_table = {
        schema.DIM_WEATHER: (staged.weather, schema.WEATHER_COLUMNS),
        schema.FACT_FLIGHT: (staged.flights, warehouse.identity),
    }
    counts_by_table = {}
    for table, before_df in tables_before.items():
        current_df = warehouse.read(table).where(F.col("source") == staged.source)
        inserted_df = unseen(current_df, before_df, [table.primary_key])
        candidates_df, keys = candidates_by_table.get(table, (None, ()))
        matched_count = 0
        if candidates_df is not None:
            matched_df = null_safe_join(
                candidates_df.groupBy(*keys).count(),
                inserted_df.select(*keys),
                keys,
                "left_semi",
            )
            matched_count = matched_df.agg(F.zeroifnull(F.sum("count"))).first()[0]
        counts_by_table[table] = InsertCounts(
            Counter({staged.source: inserted_df.count()}),
            Counter({staged.source: matched_count}),
        )
    return _build_load_report(
        warehouse, staged, report.status, counts_by_table, report.error
    )


def _get_load_status(staged: StagedSource, strict: bool) -> str:
    if staged.is_empty:
        return EMPTY
    return FAILED if strict and staged.invalid_rows else LOADED


def _write_dimensions_and_facts(
    warehouse: Warehouse,
    sources: Sequence[StagedSource],
    stop_requested: Callable[[], bool] | None,
) -> Mapping[schema.Table, InsertCounts]:
    """Load the dimensions and select new facts concurrently, then append the facts."""
    weather = {s.source: s.weather for s in sources if s.weather is not None}
    flights = {s.source: s.flights for s in sources if s.flights is not None}
    airlines = {s.source: s.airlines for s in sources if s.airlines is not None}
    airports = {s.source: s.airports for s in sources if s.airports is not None}
    rejects = [s.rejects for s in sources if s.invalid_rows]

    counts_by_table = defaultdict(lambda: InsertCounts(Counter(), Counter()))
    if not flights:
        if weather:
            counts_by_table[schema.DIM_WEATHER] = dimensions.add_weather(
                warehouse, weather
            )
        return counts_by_table

    with Scratch(warehouse.spark) as scratch, SparkActionPool(warehouse.spark) as pool:
        facts_future = pool.start(facts.choose_new_facts, warehouse, flights, scratch)
        airports_and_routes_future = pool.start(
            dimensions.add_airports_and_routes, warehouse, airports, flights
        )
        dimension_futures = {
            schema.DIM_AIRLINE: pool.start(
                dimensions.add_airlines, warehouse, airlines
            ),
            schema.DIM_DATE: pool.start(dimensions.add_dates, warehouse, flights),
        }
        if weather:
            dimension_futures[schema.DIM_WEATHER] = pool.start(
                dimensions.add_weather, warehouse, weather
            )
        if rejects:
            quarantine(warehouse, union_all(rejects))
        counts_by_table |= {
            table: future.result() for table, future in dimension_futures.items()
        }
        counts_by_table[schema.DIM_AIRPORT], counts_by_table[schema.DIM_ROUTE] = (
            airports_and_routes_future.result()
        )
        new_facts_df, counts_by_table[schema.FACT_FLIGHT] = facts_future.result()
        if stop_requested and stop_requested():
            raise LoadStopped("Stopped after the dimensions and before the facts")
        if counts_by_table[schema.FACT_FLIGHT].rows.total():
            facts.store_facts(warehouse, new_facts_df)
    return counts_by_table


def _build_load_report(
    warehouse: Warehouse,
    staged: StagedSource,
    status: str,
    counts_by_table: Mapping[schema.Table, InsertCounts],
    error: str | None = None,
) -> LoadReport:
    source = staged.source
    is_weather_only = staged.flights is None
    target_counts = counts_by_table[
        schema.DIM_WEATHER if is_weather_only else schema.FACT_FLIGHT
    ]
    return LoadReport(
        source,
        status,
        rows_read=staged.valid + staged.rejected,
        rejected=staged.rejected,
        skipped_stored=(
            staged.valid - target_counts.copies[source] if status == LOADED else 0
        ),
        skipped_duplicate=target_counts.copies[source] - target_counts.rows[source],
        inserted=target_counts.rows[source],
        invalid_rows=0 if status == EMPTY else staged.invalid_rows,
        new_dates=counts_by_table[schema.DIM_DATE].rows[source],
        new_airlines=counts_by_table[schema.DIM_AIRLINE].rows[source],
        new_airports=counts_by_table[schema.DIM_AIRPORT].rows[source],
        new_routes=counts_by_table[schema.DIM_ROUTE].rows[source],
        new_weather=counts_by_table[schema.DIM_WEATHER].rows[source],
        weather_members=(
            warehouse.count(schema.DIM_WEATHER) if is_weather_only else None
        ),
        error=(error or _describe_rejects(staged)) if status == FAILED else None,
        unreadable_times=staged.unreadable_times,
    )


def _describe_rejects(staged: StagedSource) -> str:
    """Summarize violation counts by rule. Only one row per rule is collected to the driver."""
    violation_counts_df = (
        staged.rejects.selectExpr("inline(violations)")
        .groupBy("column_name", "violation")
        .count()
    )
    reasons = sorted(
        f"{column} {violation}: {count}"
        for column, violation, count in violation_counts_df.collect()
    )
    return f"{staged.invalid_rows} invalid rows ({', '.join(reasons)})"
