"""Repair quarantined feed rows and load those that pass validation.

The quarantine table is never modified. Loaded rows are appended to the `released` table with their
raw values and outcome, and are excluded from later replays.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.rules import violations
from skyledger.functions.text import null_if_missing
from skyledger.operators.evaluation import evaluate_once
from skyledger.operators.joins import lookup
from skyledger.plans.loads import LoadReport, store, exclude_withdrawn_files
from skyledger.plans.outcomes import with_outcomes
from skyledger.plans.staging import FEED, stage_feed
from skyledger.plans.sync import log_run
from skyledger.sources.feed import FILE_ORDER, feed_rules
from skyledger.sources.tables import FEED_COLUMNS, SCHEMAS
from skyledger.storage.scratch import Scratch, materialize
from skyledger.warehouse import views
from skyledger.warehouse.schema import (
    FACT_FLIGHT,
    QUARANTINE,
    RELEASED,
    WEATHER_COLUMNS,
)
from skyledger.warehouse.store import Warehouse

STILL_INVALID = "still_invalid"

# Maps a feed column to the expression that replaces its invalid values. The expression can reference the raw
# columns, plus `stored_airline_name` and `stored_airline_country`, which are looked up by airline code.
Repairs = Mapping[str, Column]


@dataclass(frozen=True)
class ReplayResult:
    """The load `report` for the rows that became valid, and the results for all replayed `rows`.

    Each row has the quarantine columns plus `violations_left`, `outcome`, and the `flight_key` of
    the resulting fact, if any.
    """

    report: LoadReport
    rows: DataFrame


def default_repairs() -> Repairs:
    """Return repairs that use the stored airline name and null out invalid country and weather values."""
    null_repairs = dict.fromkeys(("airline_country", *WEATHER_COLUMNS), F.lit(None))
    return {
        "airline_name": F.coalesce("stored_airline_name", "airline_name"),
        **null_repairs,
    }


def get_quarantined_rows(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined rows from all sources that have not been released."""
    return warehouse.unseen(RELEASED, warehouse.read(QUARANTINE))


def replay_quarantine(warehouse: Warehouse, repairs: Repairs) -> ReplayResult:
    """Repair and revalidate quarantined feed rows, then load the valid ones in delivery order.

    Repairs apply only to invalid values, and existing facts are unchanged. Malformed records and rows from
    rejected files cannot be repaired, and withdrawn files are excluded. Rows are released only after they are
    written, so an interrupted replay is safe to rerun; its rows are then reported as already stored.
    """
    if unknown_columns := set(repairs) - set(FEED_COLUMNS):
        raise ValueError(f"These are no columns of the feed: {sorted(unknown_columns)}")
    warehouse.require()
    with Scratch(warehouse.spark) as scratch:
        repaired = scratch.save(_apply_repairs(warehouse, repairs)).rows
        valid = repaired.where("violations_left = 0").select(
            "file_name", "src_order", "place", *FEED_COLUMNS
        )
        staged = stage_feed(valid, scratch, order=F.col("place"))
        previous_max_key = warehouse.highest(FACT_FLIGHT)
        (report,) = store(warehouse, [staged])

        loaded = with_outcomes(warehouse, staged.flights, previous_max_key, scratch)
        outcomes = loaded.select("load_order.entry", "outcome", "flight_key")
        replayed = repaired.select("held.*", "violations_left", "place.entry").join(
            outcomes, "entry", "left"
        )
        results = materialize(replayed.fillna(STILL_INVALID, "outcome").drop("entry"))
    if staged.valid:
        warehouse.append(RELEASED, results.where(F.col("outcome") != STILL_INVALID))
        log_run(warehouse, [report])
    return ReplayResult(report, results)


def _apply_repairs(warehouse: Warehouse, repairs: Repairs) -> DataFrame:
    """Parse and repair each quarantined (`held`) feed row, adding a unique `place` and `violations_left`."""
    quarantined = (
        get_quarantined_rows(warehouse)
        .where(F.col("source") == FEED)
        .select(F.struct("*").alias("held"))
    )
    raw = evaluate_once(
        quarantined, raw=F.from_json("held.record", SCHEMAS["flight_feed"])
    ).select("held", "raw.*")
    # CSV records have no `src_order`, so they are ordered by file and use the source row number instead.
    source_row = F.col("held.source_row")
    sort_key = F.struct(
        "src_order",
        *FILE_ORDER,
        source_row,
        F.monotonically_increasing_id().alias("entry"),
    )
    stored_airlines = views.airlines(warehouse).select(
        F.col("airline_code").alias("_code"),
        *(
            F.col(name).alias(f"stored_{name}")
            for name in ("airline_name", "airline_country")
        ),
    )
    keyed = exclude_withdrawn_files(warehouse, raw).withColumn(
        "_code", F.upper(null_if_missing(raw.airline_code))
    )

    invalid_columns = F.col("held.violations.column_name")
    repair_exprs = {
        name: F.when(
            F.array_contains(invalid_columns, name), repair.cast("string")
        ).otherwise(F.col(name))
        for name, repair in repairs.items()
    }
    enriched = lookup(keyed, stored_airlines, ["_code"], source_row).withColumns(
        {"place": sort_key, "src_order": source_row}
    )
    unrepairable = F.array_except(invalid_columns, F.lit(list(FEED_COLUMNS)))
    violations_left = F.size(violations(feed_rules())) + F.size(unrepairable)
    return enriched.withColumns(repair_exprs).withColumn(
        "violations_left", violations_left
    )
