"""Run a full sync of the feed, the weather service and the operational database, in that order."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from skyledger.operators.concurrency import SparkActionPool, run_concurrently
from skyledger.operators.frames import from_records
from skyledger.plans import staging
from skyledger.plans.loads import (
    FAILED,
    LoadReport,
    LoadStopped,
    recompute_report_counts,
    store,
    exclude_withdrawn_files,
)
from skyledger.plans.staging import FEED, OLTP, WEATHER, StagedSource
from skyledger.sources.tables import Sources
from skyledger.storage.scratch import Scratch
from skyledger.warehouse.integrity import verify_additions
from skyledger.warehouse.schema import LOAD_AUDIT, STAR_TABLES
from skyledger.warehouse.store import Warehouse

ALL_SOURCES = (FEED, WEATHER, OLTP)
FLIGHT_SOURCES = (FEED, OLTP)

_log = logging.getLogger(__name__)


class SyncError(RuntimeError):
    """Raised when a source fails to load or the warehouse fails its key integrity checks."""


@dataclass(frozen=True)
class SyncResult:
    """A sync's audit run number, per-source reports, and the tables that failed integrity checks."""

    run_no: int
    reports: list[LoadReport]
    unsound_tables: list[str]

    @property
    def problems(self) -> list[str]:
        """Error messages for failed sources and integrity checks; empty if the sync succeeded."""
        failures = [
            f"{r.source}: {r.error}" for r in self.reports if r.status == FAILED
        ]
        return failures + [
            f"{name}: repeated or orphaned keys" for name in self.unsound_tables
        ]

    def raise_for_failure(self) -> None:
        """Raise `SyncError` unless the sync succeeded."""
        if self.problems:
            raise SyncError("; ".join(self.problems))


def sync(
    warehouse: Warehouse,
    sources: Sources,
    source_names: Sequence[str] = ALL_SOURCES,
    *,
    strict: bool = False,
    verify: bool = True,
    stop_requested: Callable[[], bool] | None = None,
) -> SyncResult:
    """Create the warehouse if it does not exist, load the named sources, and log the run.

    Earlier sources take precedence. A failed source is reported and does not stop the others. In a
    `strict` sync, a source with any invalid row fails and writes nothing. `verify` checks the unique
    and foreign keys of all rows added since the last check. If `stop_requested` returns True between the
    dimension and fact writes, `LoadStopped` is raised; the next sync needs only the stored tables to resume.
    """
    warehouse.create()
    with Scratch(warehouse.spark) as scratch, SparkActionPool(warehouse.spark) as pool:
        staging_tasks = {
            FEED: lambda: staging.stage_feed(
                exclude_withdrawn_files(warehouse, sources.flight_feed), scratch
            ),
            WEATHER: lambda: staging.stage_weather(sources.weather_responses, scratch),
            OLTP: lambda: staging.stage_operational(sources, scratch),
        }
        staged_sources, reports = [], []
        for name, future in [
            (name, pool.start(staging_tasks[name])) for name in source_names
        ]:
            try:
                staged_sources.append(future.result())
            except Exception as error:
                reports.append(_build_failure_report(name, error))
        reports += _store_with_failure_isolation(
            warehouse, staged_sources, strict, stop_requested
        )
    reports.sort(key=lambda report: source_names.index(report.source))
    run_no, invalid_tables = run_concurrently(
        warehouse.spark,
        lambda: log_run(warehouse, reports),
        lambda: verify_additions(warehouse) if verify else [],
    )
    return SyncResult(run_no, reports, invalid_tables)


def log_run(warehouse: Warehouse, reports: Sequence[LoadReport]) -> int:
    """Append one run's reports to the audit table and return the run number."""
    run_no = warehouse.highest(LOAD_AUDIT) + 1
    records = [
        {"run_no": run_no, "position": position, **asdict(report)}
        for position, report in enumerate(reports, start=1)
    ]
    warehouse.append(
        LOAD_AUDIT, from_records(warehouse.spark, records, LOAD_AUDIT.columns)
    )
    return run_no


def _store_with_failure_isolation(
    warehouse: Warehouse,
    staged_sources: list[StagedSource],
    strict: bool,
    stop_requested: Callable[[], bool] | None,
) -> list[LoadReport]:
    """Write the sources together; on failure, retry each separately to isolate the failing source."""
    tables_before = {table: warehouse.read(table) for table in STAR_TABLES}
    errors = []

    def try_store(sources: list[StagedSource]) -> list[LoadReport]:
        try:
            return store(warehouse, sources, strict, stop_requested)
        except LoadStopped:
            raise
        except Exception as error:
            errors.append(error)
        if len(sources) == 1:
            return [_build_failure_report(sources[0].source, errors[-1])]
        _log.warning(
            "Storing the sources together failed; storing them in turn",
            exc_info=errors[-1],
        )
        return [try_store([source])[0] for source in sources]

    reports = try_store(staged_sources)
    return (
        [
            recompute_report_counts(warehouse, tables_before, *pair)
            for pair in zip(staged_sources, reports)
        ]
        if errors
        else reports
    )


def _build_failure_report(source: str, error: Exception) -> LoadReport:
    _log.error("The %s source failed", source, exc_info=error)
    return LoadReport(source, FAILED, error=f"{type(error).__name__}: {error}")
