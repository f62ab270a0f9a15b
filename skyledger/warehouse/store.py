"""A star schema warehouse stored as plain Parquet directories under one root path."""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import unseen
from skyledger.storage.files import Folder, is_hidden, read_parquet
from skyledger.storage.footers import FooterStats, read_footer_stats
from skyledger.storage.scratch import Scratch, scratch_path
from skyledger.storage.versions import VersionedFolder
from skyledger.warehouse.layout import MONTH_COLUMN, append_rows, fact_month_key
from skyledger.warehouse.schema import (
    DIM_WEATHER,
    FACT_FLIGHT,
    LOAD_AUDIT,
    MERGED_WEATHER,
    QUARANTINE,
    STAR_TABLES,
    WITHDRAWN_FACTS,
    Table,
)

# Deduplication keys for flight facts. By default, a flight number is unique across all dates.
KEY_BY_NUMBER = ("flight_number",)
KEY_BY_NUMBER_AND_DATE = ("flight_number", "date_key")

_IDENTITY_COLUMNS = (*KEY_BY_NUMBER_AND_DATE, "departure_time", "arrival_time")
_METADATA_FILE = "_warehouse.json"
_INITIAL_VERSION_FOLDER = "v00000000"


class Warehouse:
    """Read and write the tables at `path`, on any file system shared by the cluster.

    Loads append files to a table's current version, with facts partitioned by month. A repair writes
    the affected partitions to a new version and publishes it once complete. Files are never
    deleted. Concurrent writers are not supported.

    `identity` lists the columns used to deduplicate flight facts. It is saved when the
    warehouse is created and can be omitted afterwards.
    """

    def __init__(
        self, spark: SparkSession, path: str, identity: Sequence[str] | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._root = Folder(spark, self.path)
        self._notes = VersionedFolder(spark, self._root.child("_notes"))
        stored_identity = self._recorded_identity()
        self.identity = tuple(identity or stored_identity or KEY_BY_NUMBER)
        if stored_identity and stored_identity != self.identity:
            raise ValueError(
                f"The facts at {self.path} are identified by {stored_identity}, not {self.identity}"
            )
        if not set(self.identity) <= set(_IDENTITY_COLUMNS):
            raise ValueError(
                f"A fact's identity must be chosen from {_IDENTITY_COLUMNS}"
            )

    def create(self) -> "Warehouse":
        """Create the star schema, quarantine and audit tables if they do not exist."""
        tables = (*STAR_TABLES, QUARANTINE, LOAD_AUDIT)
        existing_names = self._root.names()
        for table in tables:
            if table.name not in existing_names:
                Folder(
                    self.spark,
                    self._root.child(f"{table.name}/{_INITIAL_VERSION_FOLDER}"),
                ).create()
        if _METADATA_FILE not in existing_names:
            schemas = {table.name: table.schema.simpleString() for table in tables}
            metadata_json = json.dumps(
                {"identity": self.identity, "tables": schemas}, indent=2
            )
            self._root.publish_text(_METADATA_FILE, metadata_json)
        return self

    def require(self) -> None:
        """Raise if the warehouse does not exist, so a mistyped path is not treated as an empty warehouse."""
        if not self._root.holds(_METADATA_FILE):
            raise FileNotFoundError(f"There is no warehouse at {self.path}")

    def location(self, table: Table) -> str:
        """Return the Parquet directory that new rows are appended to."""
        return f"{self.path}/{table.name}/{self._parts(table)[-1]}"

    def folders(self, table: Table) -> list[str]:
        """Return the table's current data directories, or an empty list if it has no files."""
        return self._paths(table, self._parts(table) if self.has_files(table) else [])

    def month_folders(self) -> dict[int | None, list[str]]:
        """Return the fact partition directories for each month (`yyyyMM`), ordered by month."""
        paths_by_month = defaultdict(list)
        for path in sorted(
            self._paths(FACT_FLIGHT, self._entries(FACT_FLIGHT)),
            key=_parse_partition_month,
        ):
            month = _parse_partition_month(path)
            paths_by_month[int(month) if month.lstrip("-").isdigit() else None].append(
                path
            )
        return dict(paths_by_month)

    def archive_folders(self) -> list[str]:
        """Return the archive directory in a list, or an empty list if no facts are archived."""
        archive_path = self.notes().get("archive")
        return (
            [archive_path]
            if archive_path and Folder(self.spark, archive_path).has_data()
            else []
        )

    def read(self, table: Table, months: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table; later writes do not affect the result.

        For the fact table, pass `months` (`yyyyMM`) to scan only those partitions.
        """
        if months is None:
            return read_parquet(self.spark, table.schema, self.folders(table))
        entries = [
            entry
            for entry in self._entries(table)
            if _may_contain_months(entry, months)
        ]
        return self._read(table, entries).where(fact_month_key().isin(*months))

    def archived_facts(self) -> DataFrame:
        """Read the archived facts. Loads treat these as already stored."""
        return read_parquet(self.spark, FACT_FLIGHT.schema, self.archive_folders())

    def count(self, table: Table) -> int:
        """Return the table's row count."""
        return self.read(table).count() if self.has_files(table) else 0

    def extent(self, table: Table) -> FooterStats:
        """Return the row count and maximum primary key from the Parquet footers."""
        return read_footer_stats(self.spark, table.schema[0], self.folders(table))

    def highest(self, table: Table) -> int:
        """Return the maximum key (the table's first column) from the Parquet footers.

        Returns 0 if no key is positive. Includes archived facts, withdrawn facts and merged weather
        members so that keys are never reused.
        """
        folders = self.folders(table)
        if table is FACT_FLIGHT:
            folders += self.archive_folders() + self.folders(WITHDRAWN_FACTS)
        if table is DIM_WEATHER:
            folders += self.folders(MERGED_WEATHER)
        return max(
            read_footer_stats(self.spark, table.schema[0], folders).highest or 0, 0
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by name. Raises if a key overflows its data type."""
        append_rows(table, df, self.location(table))

    def append_unseen(
        self, table: Table, df: DataFrame, key: Sequence[str] | None = None
    ) -> None:
        """Append rows whose `key` (the natural key by default) is not already in the table."""
        if not self.has_files(table):
            self.append(table, df)
            return
        with Scratch(self.spark) as scratch:
            staged = scratch.save(self.unseen(table, df, key))
            if staged.count:
                self.append(table, staged.rows)

    def unseen(
        self, table: Table, df: DataFrame, key: Sequence[str] | None = None
    ) -> DataFrame:
        """Return rows whose `key` (the natural key by default) is not in the table."""
        join_keys = {
            f"_key_{i}": F.expr(expr) for i, expr in enumerate(key or table.natural_key)
        }
        return unseen(
            df.withColumns(join_keys),
            self.read(table).withColumns(join_keys),
            list(join_keys),
        ).drop(*join_keys)

    def rewrite(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        months: Collection[int] | None = None,
    ) -> None:
        """Rewrite the table, or only the given months, by applying `transform`; see `replace`."""
        self.replace(
            table, lambda df, folder: append_rows(table, transform(df), folder), months
        )

    def replace(
        self,
        table: Table,
        write_fn: Callable[[DataFrame, str], None],
        months: Collection[int] | None = None,
    ) -> None:
        """Call `write_fn` with the existing rows and a new version directory, then publish that version.

        If `months` is given, other partitions keep their files. An interrupted or failed write has no effect.
        """
        entries = self._entries(table)
        versions = self._versions(table)
        retained = [
            entry
            for entry in entries
            if months is not None and not _may_contain_months(entry, months)
        ]
        next_version = versions.next_name()
        write_fn(
            self._read(table, sorted(set(entries) - set(retained))),
            versions.folder.child(next_version),
        )
        versions.publish(next_version, {"kept": retained})

    def has_files(self, table: Table) -> bool:
        """Return whether the table has any data files."""
        return (
            len(self._parts(table)) > 1
            or Folder(self.spark, self.location(table)).has_data()
        )

    def notes(self) -> dict[str, Any]:
        """Return the warehouse properties, such as the archive location."""
        latest = self._notes.latest()
        return latest.note if latest else {}

    def note(self, **properties: Any) -> None:
        """Atomically add or update the properties returned by `notes`."""
        self._notes.publish(self._notes.next_name(), self.notes() | properties)

    def _versions(self, table: Table) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{table.name}")

    def _parts(self, table: Table) -> list[str]:
        """Return the partitions retained from earlier versions, followed by the current version."""
        latest = self._versions(table).latest()
        return (
            [*latest.note.get("kept", ()), latest.name]
            if latest
            else [_INITIAL_VERSION_FOLDER]
        )

    def _entries(self, table: Table) -> list[str]:
        *retained, current_version = self._parts(table)
        names = Folder(self.spark, self.location(table)).names()
        return retained + [
            f"{current_version}/{name}" for name in names if not is_hidden(name)
        ]

    def _read(self, table: Table, entries: Sequence[str]) -> DataFrame:
        return read_parquet(self.spark, table.schema, self._paths(table, entries))

    def _paths(self, table: Table, entries: Sequence[str]) -> list[str]:
        return [f"{self.path}/{table.name}/{entry}" for entry in entries]

    def _recorded_identity(self) -> tuple[str, ...] | None:
        if not self._root.holds(_METADATA_FILE):
            return None
        return tuple(json.loads(self._root.read_text(_METADATA_FILE))["identity"])


def create_scratch_warehouse(
    spark: SparkSession, identity: Sequence[str] = KEY_BY_NUMBER
) -> Warehouse:
    """Return an empty warehouse in the shared scratch directory, scoped to the application's lifetime."""
    return Warehouse(spark, scratch_path(spark, "warehouse"), identity)


def _parse_partition_month(path: str) -> str:
    """Return the raw month value of a fact partition path, or an empty string for any other path."""
    return path.rpartition("/")[2].partition(f"{MONTH_COLUMN}=")[2]


def _may_contain_months(entry: str, months: Collection[int]) -> bool:
    return _parse_partition_month(entry) in ("", *map(str, months))
