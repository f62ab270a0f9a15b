"""Row-level load outcomes for flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup, null_safe_join
from skyledger.storage.scratch import Scratch
from skyledger.warehouse.schema import FACT_FLIGHT
from skyledger.warehouse.store import Warehouse

SKIPPED_STORED = "skipped_stored"
SKIPPED_DUPLICATE = "skipped_duplicate"
INSERTED = "inserted"


def with_outcomes(
    warehouse: Warehouse, flights: DataFrame, previous_max_key: int, scratch: Scratch
) -> DataFrame:
    """Add `outcome` to staged flights that were just loaded, and `flight_key` to those that were inserted.

    `previous_max_key` is the highest `flight_key` before the load. Only facts with a higher key are read.
    """
    natural_key = warehouse.identity
    new_facts_df = (
        warehouse.read(FACT_FLIGHT)
        .where(F.col("flight_key") > previous_max_key)
        .select(*natural_key, "flight_key")
    )
    first_occurrences_df = flights.groupBy(*natural_key).agg(
        F.min("load_order").alias("_winner")
    )
    inserted_df = scratch.save(
        null_safe_join(first_occurrences_df, new_facts_df, natural_key, "inner")
    ).rows
    is_inserted = F.col("load_order") == F.col("_winner")
    outcome = (
        F.when(is_inserted, INSERTED)
        .when(~is_inserted, SKIPPED_DUPLICATE)
        .otherwise(SKIPPED_STORED)
    )
    joined_df = lookup(flights, inserted_df, natural_key, "load_order", null_safe=True)
    return joined_df.withColumns(
        {"outcome": outcome, "flight_key": F.when(is_inserted, F.col("flight_key"))}
    )
