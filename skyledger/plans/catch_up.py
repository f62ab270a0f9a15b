"""Incrementally load a growing folder of CSV files, reading only new or changed files.

The folder listing is compared with the `loaded_files` table. There is no date watermark, so late-arriving
files are always loaded. Scans are filtered on the `_metadata` column, which Spark uses to prune the listing,
so other files are never opened.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.dedup import keep_last
from skyledger.operators.frames import union_all
from skyledger.plans.loads import LoadReport, store, exclude_withdrawn_files
from skyledger.plans.outcomes import (
    INSERTED,
    SKIPPED_DUPLICATE,
    SKIPPED_STORED,
    with_outcomes,
)
from skyledger.plans.staging import StagedSource, stage_feed
from skyledger.plans.sync import log_run
from skyledger.sources.csv_files import (
    CSV_PATTERNS,
    compute_content_digests,
    list_files,
    read_folder,
    unread_files,
)
from skyledger.storage.scratch import Scratch, materialize
from skyledger.warehouse.schema import FACT_FLIGHT, LOADED_FILES
from skyledger.warehouse.store import Warehouse

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"

_OUTCOMES = ("rejected", SKIPPED_STORED, SKIPPED_DUPLICATE, INSERTED)


@dataclass(frozen=True)
class CatchUpResult:
    """The result of an incremental load: its logged run number, its `report` and a per-file summary.

    `files` lists every file in the folder with its `file_name`, `status`, `records_read` and a count per outcome.
    """

    run_no: int
    report: LoadReport
    files: DataFrame


def catch_up(
    warehouse: Warehouse,
    folder: str,
    patterns: Sequence[str] = CSV_PATTERNS,
    preprocess: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> CatchUpResult:
    """Load all records from the folder's new and changed files in one batch, oldest file first.

    A file whose name, size and modification time match its last load is not opened. One that was only touched
    is opened once, to confirm its content is unchanged. Files are marked as loaded after their rows are stored,
    so an interrupted run can simply be rerun. `preprocess` optionally transforms the records first, as
    `sources.feed.standardise` does.
    """
    spark = warehouse.create().spark
    with Scratch(spark) as scratch:
        files = _list_files_with_status(warehouse, folder, patterns, scratch)
        records = read_folder(
            spark,
            folder,
            patterns,
            only=_names(files.where(F.col("status") != UNCHANGED)),
        )
        staged = stage_feed(
            exclude_withdrawn_files(warehouse, preprocess(records)), scratch
        )
        prev_max_key = warehouse.highest(FACT_FLIGHT)
        (report,) = store(warehouse, [staged])

        counts = _count_outcomes_per_file(warehouse, staged, prev_max_key, scratch)
        file_summary = materialize(
            files.select("file_name", "status")
            .join(counts, "file_name", "left")
            .fillna(0)
        )
        run_no = log_run(warehouse, [report])
        if not (opened_files := files.where("opened")).isEmpty():
            warehouse.append(
                LOADED_FILES, opened_files.withColumn("run_no", F.lit(run_no))
            )
    ignored_files = tuple(unread_files(spark, folder, patterns))
    return CatchUpResult(
        run_no, replace(report, unread_files=ignored_files), file_summary
    )


def _list_files_with_status(
    warehouse: Warehouse, folder: str, patterns: Sequence[str], scratch: Scratch
) -> DataFrame:
    """List the folder's files with their `status`, and the `digest` of those that had to be `opened`."""
    latest_loads = keep_last(warehouse.read(LOADED_FILES), ["file_name"], "run_no")
    last_metadata = latest_loads.select(
        "file_name", F.struct("size", "modified_millis", "digest").alias("last")
    )
    metadata_matches = F.expr(
        "size <=> last.size AND modified_millis <=> last.modified_millis"
    )
    files = list_files(warehouse.spark, folder, patterns).join(
        last_metadata, "file_name", "left"
    )
    files = scratch.save(files.withColumn("opened", ~metadata_matches)).rows

    digests = compute_content_digests(
        warehouse.spark, folder, _names(files.where("opened"))
    )
    has_changed = F.expr("opened AND NOT (size = last.size AND digest <=> last.digest)")
    status = (
        F.when(F.isnull("last"), NEW).when(has_changed, CHANGED).otherwise(UNCHANGED)
    )
    return scratch.save(
        files.join(digests, "file_name", "left").withColumn("status", status)
    ).rows


def _names(files: DataFrame) -> list[str]:
    """Collect the file names. Spark already holds the full listing on the driver to plan a scan."""
    return [row.file_name for row in files.select("file_name").collect()]


def _count_outcomes_per_file(
    warehouse: Warehouse, staged: StagedSource, prev_max_key: int, scratch: Scratch
) -> DataFrame:
    valid = with_outcomes(warehouse, staged.flights, prev_max_key, scratch).select(
        "source_file", "outcome"
    )
    records = union_all(
        [
            valid,
            staged.rejects.select("source_file", F.lit("rejected").alias("outcome")),
        ]
    )
    counts = (
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in _OUTCOMES
    )
    by_file = records.groupBy(F.col("source_file").alias("file_name"))
    return by_file.agg(F.count("*").alias("records_read"), *counts)
