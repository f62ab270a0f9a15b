"""Parquet layout of the tables: facts partitioned by month, and Bloom filters on high-cardinality keys."""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from skyledger.warehouse.schema import DIM_WEATHER, FACT_FLIGHT, WEATHER_COLUMNS, Table

MONTH_COLUMN = "month_key"

# The column whose Bloom filters let small natural key lookups skip row groups. No single weather column
# is selective enough, so the weather dimension's files also store a hash of all five.
LOOKUP_FIELDS = {
    FACT_FLIGHT: StructField("flight_number", StringType()),
    DIM_WEATHER: StructField("weather_hash", LongType()),
}
# A row group of this many rows just fills a maximum-size Bloom filter.
ROW_GROUP_ROWS = 750_000


def fact_month_key() -> Column:
    """Return a fact's month partition key as `yyyyMM`."""
    return (F.col("date_key") / 100).cast("int")


def lookup_value_expr(table: Table) -> Column:
    """Return the expression that computes the table's `LOOKUP_FIELDS` column."""
    return (
        F.xxhash64(*WEATHER_COLUMNS)
        if table is DIM_WEATHER
        else F.col(LOOKUP_FIELDS[table].name)
    )


def append_rows(table: Table, rows: DataFrame, folder: str) -> None:
    """Append rows to a Parquet directory using the table's layout."""
    rows = rows.to(table.schema)
    if table is FACT_FLIGHT:
        rows = rows.withColumn(MONTH_COLUMN, fact_month_key()).sortWithinPartitions(
            MONTH_COLUMN, table.primary_key
        )
    if table is DIM_WEATHER:
        rows = rows.withColumn(LOOKUP_FIELDS[table].name, lookup_value_expr(table))
    writer(table, rows).parquet(folder)


def writer(
    table: Table, rows: DataFrame, row_group_rows: int = ROW_GROUP_ROWS
) -> DataFrameWriter:
    """Return an append-mode writer that preserves row order. `rows` must have all of the layout's columns."""
    df_writer = rows.write.mode("append")
    if lookup_field := LOOKUP_FIELDS.get(table):
        # A lookup tests thousands of values against each filter, so the false positive rate must be very low.
        bloom_options = {
            f"parquet.bloom.filter.enabled#{lookup_field.name}": True,
            f"parquet.bloom.filter.fpp#{lookup_field.name}": 1e-6,
            f"parquet.bloom.filter.candidates.number#{lookup_field.name}": 11,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.max.bytes": 4 * 2**20,
            "parquet.block.row.count.limit": min(row_group_rows, ROW_GROUP_ROWS),
        }
        df_writer = df_writer.options(**bloom_options)
    return df_writer.partitionBy(MONTH_COLUMN) if table is FACT_FLIGHT else df_writer
