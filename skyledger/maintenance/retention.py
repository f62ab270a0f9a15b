"""Archive expired facts. Later loads still deduplicate against the archive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import unseen
from skyledger.storage.files import Folder
from skyledger.storage.scratch import Scratch
from skyledger.warehouse.keys import keeping_keys
from skyledger.warehouse.layout import append_rows, fact_month_key
from skyledger.warehouse.schema import FACT_FLIGHT
from skyledger.warehouse.store import Warehouse
from skyledger.warehouse.views import get_flight_details


def archive_facts(warehouse: Warehouse, archive_path: str, cutoff: date) -> int:
    """Move facts dated before `cutoff`, unchanged, to a month-partitioned Parquet archive; return the count.

    Facts are deleted only after they are archived, and only the affected partitions are rewritten.
    The latest cutoff is persisted, so any later call completes an interrupted run. A warehouse has
    one archive, which must initially be empty.
    """
    warehouse.require()
    archive_path = str(archive_path).rstrip("/")
    metadata = warehouse.notes()
    if metadata.get("archive", archive_path) != archive_path:
        raise ValueError(f"The archive of {warehouse.path} is at {metadata['archive']}")
    if "archive" not in metadata and Folder(warehouse.spark, archive_path).has_data():
        raise ValueError(f"A new archive must be empty, and {archive_path} is not")
    cutoff_key = max(
        cutoff.year * 10_000 + cutoff.month * 100 + cutoff.day,
        metadata.get("first_kept", 0),
    )
    if cutoff_key != metadata.get("first_kept"):
        warehouse.note(archive=archive_path, first_kept=cutoff_key)

    is_expired = F.col("date_key") < cutoff_key
    expired = warehouse.read(FACT_FLIGHT).where(is_expired)
    count, months, min_date_key = expired.agg(
        F.count("*"), F.collect_set(fact_month_key()), F.min("date_key")
    ).first()
    if count:
        with Scratch(warehouse.spark) as scratch:
            archived_keys = (
                warehouse.archived_facts()
                .where(F.col("date_key") >= min_date_key)
                .select("flight_key")
            )
            append_rows(
                FACT_FLIGHT,
                unseen(expired, scratch.save(archived_keys).rows, ["flight_key"]),
                archive_path,
            )
        with keeping_keys(warehouse, FACT_FLIGHT):
            warehouse.rewrite(
                FACT_FLIGHT, lambda facts: facts.where(~is_expired), months
            )
    return count


def read_live_and_archived_facts(warehouse: Warehouse) -> DataFrame:
    """Return the flight details of all facts, each with its `location`: `live` or `archive`."""
    live = warehouse.read(FACT_FLIGHT).withColumn("location", F.lit("live"))
    archived = warehouse.archived_facts().withColumn("location", F.lit("archive"))
    return get_flight_details(warehouse, facts=live.union(archived))
