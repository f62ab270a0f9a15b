"""A flight table that upserts late-arriving corrections instead of dropping them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.dedup import keep_last
from skyledger.sources.feed import FILE_ORDER, get_feed_flights, is_file_feed, row_id
from skyledger.storage.merged_table import (
    DAYS_PER_PARTITION,
    MergedTable,
    partition_by_days,
)
from skyledger.warehouse.store import KEY_BY_NUMBER_AND_DATE

# Columns used only by subsequent merges.
BOOKKEEPING_COLUMNS = ("first_src_order", "flight_date", "first_file", "last_file")

_FILE_STRUCT_TYPE = "struct<received_at: timestamp_ntz, file_name: string>"
_SCHEMA = f"""flight_number string, date_key int, last_src_order bigint, airline_code string,
    delay_minutes int, cancelled_flag boolean, versions bigint, first_delay_minutes int,
    first_src_order bigint, flight_date date, first_file {_FILE_STRUCT_TYPE}, last_file {_FILE_STRUCT_TYPE}"""


def corrected_flights(
    spark: SparkSession, path: str, partition_days: int = DAYS_PER_PARTITION
) -> MergedTable:
    """Return the table at `path`, which holds the latest delivered record per flight number and date."""
    return MergedTable(
        spark,
        path,
        _SCHEMA,
        partition_by_days(F.col("flight_date"), partition_days),
        _combine,
    )


def merge_corrections(
    table: MergedTable, feed_df: DataFrame, delivery_name: str, batch_no: int = 0
) -> bool:
    """Upsert the valid rows of a named delivery, unless it has already been merged.

    Deliveries may arrive out of order. Only partitions containing the delivery's flights are rewritten.
    CSV records are ordered by source file first, and their `src_order` is their record number.
    """
    source_file = (
        F.struct(*FILE_ORDER)
        if is_file_feed(feed_df)
        else F.lit(None).cast(_FILE_STRUCT_TYPE)
    )
    updates_df = get_feed_flights(feed_df).select(
        *KEY_BY_NUMBER_AND_DATE,
        "flight_date",
        "airline_code",
        "delay_minutes",
        "cancelled_flag",
        *(
            F.col(row_id(feed_df)).alias(f"{prefix}_src_order")
            for prefix in ("first", "last")
        ),
        *(source_file.alias(f"{prefix}_file") for prefix in ("first", "last")),
        F.col("delay_minutes").alias("first_delay_minutes"),
        F.lit(1).alias("versions"),
    )
    return table.merge(updates_df, delivery_name, batch_no)


def _combine(rows: DataFrame) -> DataFrame:
    first_seen_order = F.struct("first_file", "first_src_order")
    return keep_last(
        rows,
        KEY_BY_NUMBER_AND_DATE,
        F.struct("last_file", "last_src_order"),
        versions=F.sum("versions"),
        **{
            name: F.min_by(name, first_seen_order)
            for name in ("first_delay_minutes", "first_src_order", "first_file")
        },
    )
