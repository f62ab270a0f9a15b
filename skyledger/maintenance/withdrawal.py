"""Withdraw feed files delivered in error from the warehouse."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import from_records
from skyledger.operators.joins import lookup, null_safe_join, unseen
from skyledger.plans.staging import FEED
from skyledger.plans.sync import FLIGHT_SOURCES, sync
from skyledger.sources.tables import Sources
from skyledger.storage.scratch import Scratch, materialize
from skyledger.warehouse.layout import fact_month_key
from skyledger.warehouse.schema import FACT_FLIGHT, WITHDRAWN_FACTS, WITHDRAWN_FILES
from skyledger.warehouse.store import Warehouse
from skyledger.warehouse.views import get_flight_details

_log = logging.getLogger(__name__)


def withdraw_files(
    warehouse: Warehouse, sources: Sources, files: Collection[str] | DataFrame
) -> DataFrame:
    """Delete the live facts loaded from `files` (names or a DataFrame with `file_name`) and sync again.

    The files are recorded so that this and all later loads exclude them, and flights previously skipped as
    their duplicates are inserted with new keys. Deleted facts are kept in `withdrawn_facts`. Nothing is
    deleted from dimensions or the archive; a warning counts any facts from `find_withdrawn_archived_facts`.
    Every step is idempotent, so a second call completes an interrupted run.

    Returns each deleted fact's natural key and `old_src_order`, with its replacement's source as `successor`
    (`feed`, `oltp` or `none`), source row as `successor_id`, and flight details.
    """
    warehouse.require()
    if not isinstance(files, DataFrame):
        files = from_records(
            warehouse.spark,
            [{"file_name": name} for name in files],
            WITHDRAWN_FILES.columns,
        )
    file_names = materialize(files.select("file_name").distinct())
    warehouse.append_unseen(WITHDRAWN_FILES, file_names)

    with Scratch(warehouse.spark) as scratch:
        live_facts = _filter_facts_by_files(warehouse.read(FACT_FLIGHT), file_names)
        to_delete = scratch.save(live_facts, months=F.collect_set(fact_month_key()))
        if to_delete.count:
            warehouse.append_unseen(WITHDRAWN_FACTS, to_delete.rows)
            months = to_delete.metrics["months"]
            warehouse.rewrite(
                FACT_FLIGHT,
                lambda facts: unseen(facts, to_delete.rows, ["flight_key"]),
                months,
            )
    sync(warehouse, sources, FLIGHT_SOURCES, verify=False).raise_for_failure()
    if "archive" in warehouse.notes() and (
        archived_count := find_withdrawn_archived_facts(warehouse).count()
    ):
        _log.warning(
            "%s: %d facts of withdrawn files stay in the archive",
            warehouse.path,
            archived_count,
        )

    deleted = _filter_facts_by_files(
        warehouse.read(WITHDRAWN_FACTS), file_names
    ).select(*warehouse.identity, F.col("source_row").alias("old_src_order"))
    successors = materialize(
        null_safe_join(
            warehouse.read(FACT_FLIGHT), deleted, warehouse.identity, "left_semi"
        )
    )
    joined = null_safe_join(
        deleted,
        get_flight_details(warehouse, facts=successors),
        warehouse.identity,
        "left",
    )
    renamed = joined.withColumnsRenamed(
        {"source": "successor", "source_row": "successor_id"}
    )
    return renamed.fillna("none", "successor")


def find_withdrawn_archived_facts(warehouse: Warehouse) -> DataFrame:
    """Return facts archived before their files were withdrawn. They still prevent replacements from loading."""
    return _filter_facts_by_files(
        warehouse.archived_facts(), warehouse.read(WITHDRAWN_FILES)
    )


def _filter_facts_by_files(facts: DataFrame, files: DataFrame) -> DataFrame:
    file_names = files.select(F.col("file_name").alias("source_file"))
    return lookup(
        facts.where(F.col("source") == FEED),
        file_names,
        ["source_file"],
        "flight_key",
        "inner",
    )
