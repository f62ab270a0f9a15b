"""Compact the small fact files left by appends and cluster them for data skipping.

Each month's facts are Z-ordered by airline and route, then split into equally sized files with small row
groups. A filter on either key can then skip most row groups using their min/max statistics.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.frames import checksum
from skyledger.operators.ordered import number_rows
from skyledger.operators.z_order import with_z_value
from skyledger.storage.files import Folder, is_hidden, read_parquet
from skyledger.storage.scratch import Scratch
from skyledger.warehouse import layout
from skyledger.warehouse.keys import keeping_keys
from skyledger.warehouse.layout import MONTH_COLUMN, fact_month_key
from skyledger.warehouse.schema import FACT_FLIGHT
from skyledger.warehouse.store import Warehouse

FACTS_PER_FILE = 500_000
CLUSTERED_BY = ("airline_key", "route_key")

_ROW_GROUPS_PER_FILE = 16

_log = logging.getLogger(__name__)


class CompactionError(RuntimeError):
    """Raised when the compacted data does not match the original. The original files remain in use."""


@dataclass(frozen=True)
class MonthCompactionResult:
    """File counts for a `month` (`yyyyMM`) before and after compaction, and whether it was `rewritten`."""

    month: int
    files_before: int
    files_after: int
    rewritten: bool


def compact_facts(
    warehouse: Warehouse, facts_per_file: int = FACTS_PER_FILE
) -> list[MonthCompactionResult]:
    """Rewrite each month changed since its last compaction into as few files as `facts_per_file` allows.

    Rows, values and keys are preserved. The new files are read back and validated against the old ones before
    the warehouse switches to them atomically, so an interruption never loses or duplicates a fact.
    """
    if facts_per_file < 1:
        raise ValueError("facts_per_file must be positive")
    warehouse.require()
    entries_before = _list_month_entries(warehouse)
    changed_months = [
        month
        for month, listings in entries_before.items()
        if not _is_compact(listings, facts_per_file)
    ]
    if changed_months:
        with keeping_keys(warehouse, FACT_FLIGHT):
            warehouse.replace(
                FACT_FLIGHT,
                partial(_write_compacted_files, facts_per_file),
                changed_months,
            )
    entries_after = _list_month_entries(warehouse) if changed_months else entries_before
    results = [
        MonthCompactionResult(
            m,
            _count_files(entries_before[m]),
            _count_files(entries_after[m]),
            m in changed_months,
        )
        for m in entries_before
    ]
    for result in results:
        _log.info("%s: %s", warehouse.path, result)
    return results


def get_fact_file_positions(warehouse: Warehouse) -> DataFrame:
    """Return the facts with a 1-based `file_no` within their month and `row_no` within that file."""
    facts = warehouse.read(FACT_FLIGHT)
    if not warehouse.has_files(FACT_FLIGHT):
        return facts.selectExpr("*", "0 AS file_no", "0L AS row_no")
    positions_df = facts.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index + 1 AS row_no"
    )
    file_no = F.expr(
        f"row_number() OVER (PARTITION BY {MONTH_COLUMN} ORDER BY _file) AS file_no"
    )
    files_df = (
        positions_df.where("row_no = 1")
        .withColumn(MONTH_COLUMN, fact_month_key())
        .select("_file", file_no)
    )
    return positions_df.join(
        Scratch(warehouse.spark).save(files_df).rows, "_file"
    ).drop("_file")


def _write_compacted_files(facts_per_file: int, facts: DataFrame, folder: str) -> None:
    spark = facts.sparkSession
    monthly_stats, z_values_df = run_concurrently(
        spark,
        partial(_compute_monthly_checksums, facts),
        partial(with_z_value, facts, CLUSTERED_BY, "_z"),
    )
    file_counts = {
        month: math.ceil(stats.rows / facts_per_file)
        for month, stats in monthly_stats.items()
    }
    with Scratch(spark) as scratch:
        sort_columns = [MONTH_COLUMN, "_z", *CLUSTERED_BY, "date_key", "flight_key"]
        numbered = number_rows(
            z_values_df.withColumn(MONTH_COLUMN, fact_month_key()),
            sort_columns,
            "_number",
            scratch,
        )
        assigned_df = numbered.rows.withColumn(
            "_file", _file_number(monthly_stats, file_counts)
        )
        sorted_df = assigned_df.repartitionById(
            sum(file_counts.values()), "_file"
        ).sortWithinPartitions(MONTH_COLUMN, "_number")
        rows_per_group = math.ceil(facts_per_file / _ROW_GROUPS_PER_FILE)
        layout.writer(
            FACT_FLIGHT, sorted_df.select(*facts.columns, MONTH_COLUMN), rows_per_group
        ).parquet(folder)

    if (
        _compute_monthly_checksums(read_parquet(spark, FACT_FLIGHT.schema, [folder]))
        != monthly_stats
    ):
        raise CompactionError(
            f"The facts written to {folder} differ from the stored ones"
        )
    for month, count in file_counts.items():
        Folder(spark, f"{folder}/{MONTH_COLUMN}={month}").publish_text(
            _compaction_marker_name(count, facts_per_file), ""
        )


def _compute_monthly_checksums(facts: DataFrame) -> dict[int, Row]:
    """Return the row count (`rows`) and checksum of each month, sorted by month."""
    stats_df = facts.groupBy(fact_month_key()).agg(
        F.count("*").alias("rows"), checksum(facts.columns)
    )
    return {row[0]: row for row in sorted(stats_df.collect())}


def _file_number(
    monthly_stats: Mapping[int, Row], file_counts: Mapping[int, int]
) -> Column:
    """Map a fact's row number to a global output file index. A month's files differ by at most one row."""
    row_counts = [stats.rows for stats in monthly_stats.values()]
    monthly_values = {
        "rows": row_counts,
        "files": file_counts.values(),
        "first_row": accumulate(row_counts, initial=1),
        "first_file": accumulate(file_counts.values(), initial=0),
    }
    lookup_exprs = {
        name: f"map({', '.join(f'{month}, {value}L' for month, value in zip(file_counts, values))})[{MONTH_COLUMN}]"
        for name, values in monthly_values.items()
    }
    return F.expr(
        "int({first_file} + (_number - {first_row}) * {files} div {rows})".format(
            **lookup_exprs
        )
    )


def _list_month_entries(warehouse: Warehouse) -> dict[int, list[list[str]]]:
    """List the entries in each folder of each month. Facts with a null date have no month and are skipped."""
    spark = warehouse.spark
    month_folders = warehouse.month_folders().items()
    return {
        m: [Folder(spark, path).names() for path in paths]
        for m, paths in month_folders
        if m is not None
    }


def _is_compact(listings: Sequence[list[str]], facts_per_file: int) -> bool:
    """Return whether a month has a single folder whose compaction marker matches its file count and size limit.

    Appends only add files and repairs leave no marker, so the file count is enough to detect any change.
    """
    return (
        len(listings) == 1
        and _compaction_marker_name(_count_files(listings), facts_per_file)
        in listings[0]
    )


def _count_files(listings: Sequence[list[str]]) -> int:
    return sum(not is_hidden(name) for names in listings for name in names)


def _compaction_marker_name(file_count: int, facts_per_file: int) -> str:
    return f"_compacted-{file_count}-files-of-{facts_per_file}"
