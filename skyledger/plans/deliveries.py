"""Load the feed as a series of deliveries, or with all-or-nothing validation of each file."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.rules import Rule, passes_rules, violations
from skyledger.functions.temporal import timestamp_ntz_literal
from skyledger.operators.concurrency import SparkActionPool, run_concurrently
from skyledger.operators.evaluation import add_codegen_barrier
from skyledger.operators.joins import lookup
from skyledger.plans.loads import (
    LoadReport,
    load_feed,
    quarantine,
    store,
    exclude_withdrawn_files,
)
from skyledger.plans.staging import FEED, to_quarantine_rows, stage_feed
from skyledger.plans.sync import log_run
from skyledger.sources.feed import row_id, row_order, get_validation_rules
from skyledger.storage.scratch import Scratch, materialize
from skyledger.warehouse.schema import FACT_FLIGHT
from skyledger.warehouse.store import Warehouse


def split_deliveries(feed: DataFrame, cutoffs: Sequence[str]) -> list[DataFrame]:
    """Split the feed by `received_at`; each ascending ISO cutoff starts a new delivery."""
    received_at = F.col("received_at")
    deliveries, remaining = [], feed
    for cutoff in cutoffs:
        deliveries.append(remaining.where(received_at < timestamp_ntz_literal(cutoff)))
        remaining = feed.where(received_at >= timestamp_ntz_literal(cutoff))
    return [*deliveries, remaining]


def load_deliveries(
    warehouse: Warehouse,
    deliveries: Sequence[DataFrame],
    after_each: Callable[[int], None] | None = None,
) -> list[LoadReport]:
    """Load the deliveries sequentially, logging each as a separate run.

    Later deliveries are staged while earlier ones are stored. `after_each` is called with each run number.
    """
    warehouse.create()
    reports = []
    with Scratch(warehouse.spark) as scratch, SparkActionPool(
        warehouse.spark, size=1
    ) as pool:
        filtered_deliveries = [
            exclude_withdrawn_files(warehouse, delivery) for delivery in deliveries
        ]
        for staging_future in [
            pool.start(stage_feed, delivery, scratch)
            for delivery in filtered_deliveries
        ]:
            reports += store(warehouse, [staging_future.result()])
            run_no = log_run(warehouse, reports[-1:])
            if after_each:
                after_each(run_no)
    return reports


def load_clean_files(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Load only the files with no invalid rows, and quarantine every row of the other files.

    Returns each file's validation result and the number of facts it inserted. A rejected file does
    not reserve any flight numbers or add any dimension members.
    """
    rules = get_validation_rules(feed)
    invalid_order = F.when(~passes_rules(rules), row_order(feed)).alias("invalid_order")
    validation_results = materialize(
        add_codegen_barrier(feed.select("file_name", invalid_order))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_rows"),
            F.count("invalid_order").alias("invalid_rows"),
            F.min("invalid_order").alias("first_invalid_order"),
        )
        .withColumn("accepted", F.col("invalid_rows") == 0)
    )

    def filter_by_file_status(accepted: bool) -> DataFrame:
        files = validation_results.where(F.col("accepted") == accepted).select(
            "file_name"
        )
        return lookup(feed, files, ["file_name"], row_id(feed), "inner").select(
            *feed.columns
        )

    file_rule = Rule("file_name", "file_refused", F.lit(True))
    reasons = F.when(passes_rules(rules), violations([file_rule])).otherwise(
        violations([*rules, file_rule])
    )
    rejected_rows = to_quarantine_rows(
        filter_by_file_status(False), reasons, FEED, F.col("file_name"), row_id(feed)
    )
    prev_max_key = warehouse.highest(FACT_FLIGHT)
    run_concurrently(
        warehouse.spark,
        lambda: load_feed(warehouse, filter_by_file_status(True)),
        lambda: quarantine(warehouse, rejected_rows),
    )
    insert_counts = (
        warehouse.read(FACT_FLIGHT)
        .where(F.col("flight_key") > prev_max_key)
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(F.count("*").alias("facts_inserted"))
    )
    return validation_results.join(insert_counts, "file_name", "left").fillna(
        0, "facts_inserted"
    )
