"""Data quality checks for the flight feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import exceeds_places, is_number
from skyledger.functions.temporal import is_time, parse_date
from skyledger.functions.text import is_missing, strip
from skyledger.operators import histograms
from skyledger.operators.dedup import keep_first
from skyledger.operators.evaluation import repartition_if_small
from skyledger.operators.frames import explode_variants, union_all
from skyledger.operators.joins import lookup
from skyledger.sources.csv_files import with_header
from skyledger.sources.feed import (
    MINUTE_COLUMNS,
    TIME_COLUMNS,
    convert_feed,
    get_feed_flights,
    row_id,
    row_order,
    get_valid_rows,
)
from skyledger.sources.tables import FEED_COLUMNS
from skyledger.storage.scratch import materialize
from skyledger.warehouse.schema import MEASURES


def find_skipped_rows(feed: DataFrame) -> DataFrame:
    """Find valid rows dropped by flight number deduplication and compare each with the first row.

    `reason` is `other_date`, `copy` (identical raw values) or `conflict`. Raw values are compared
    by SHA-256 digest to avoid shuffling them.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*FEED_COLUMNS)), 256))
    columns = ("src_order", "flight_date", "delay_minutes", "digest")
    valid_rows = convert_feed(get_valid_rows(feed).withColumn("digest", digest)).select(
        "flight_number", *columns
    )
    valid_rows = materialize(valid_rows)
    deduplicated = keep_first(
        valid_rows, ["flight_number"], "src_order", copies=F.count("*")
    )
    first_rows = deduplicated.where(F.col("copies") > 1).select(
        "flight_number", F.struct(*columns).alias("kept")
    )
    joined = lookup(
        valid_rows, first_rows, ["flight_number"], "src_order", "inner", null_safe=True
    )
    reason = (
        F.when(F.col("flight_date") != F.col("kept.flight_date"), "other_date")
        .when(F.col("digest") == F.col("kept.digest"), "copy")
        .otherwise("conflict")
    )
    return joined.where(F.col("src_order") != F.col("kept.src_order")).select(
        "src_order",
        "flight_number",
        F.col("kept.src_order").alias("kept_src_order"),
        reason.alias("reason"),
        (F.col("delay_minutes").cast("bigint") - F.col("kept.delay_minutes")).alias(
            "delay_change"
        ),
    )


def profile_type_coercions(feed: DataFrame) -> DataFrame:
    """Count missing, unreadable, readable and altered values per file and converted column.

    A value is readable if it can be parsed, and also altered if conversion truncates or rounds it.
    """
    columns = ("flight_date", *TIME_COLUMNS, *MINUTE_COLUMNS, *MEASURES)
    column_name = F.col("column_name")
    raw_value = F.col("text")
    is_parseable = (
        F.when(column_name == "flight_date", parse_date(raw_value).isNotNull())
        .when(column_name.isin(*TIME_COLUMNS), is_time(raw_value))
        .otherwise(is_number(raw_value))
    )
    loses_precision = F.when(
        column_name.isin(*MINUTE_COLUMNS), exceeds_places(raw_value, 0)
    ).when(column_name.isin(*MEASURES), exceeds_places(raw_value, 2))
    state = (
        F.when(is_missing(raw_value), "missing")
        .when(~is_parseable, "unreadable")
        .when(loses_precision, "altered")
        .otherwise("exact")
    )
    unpivoted = repartition_if_small(feed, "file_name", row_id(feed)).unpivot(
        "file_name", list(columns), "column_name", "text"
    )
    classified = unpivoted.withColumn("state", state)
    return classified.groupBy("file_name", "column_name").agg(
        F.count_if(F.col("state") == "missing").alias("missing_rows"),
        F.count_if(F.col("state") == "unreadable").alias("unreadable_rows"),
        F.count_if(F.col("state").isin("exact", "altered")).alias("readable_rows"),
        F.count_if(F.col("state") == "altered").alias("altered_rows"),
    )


def find_unmatched_codes(
    feed: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find airline and airport codes in any feed row that have no match in the operational tables.

    `known_when_stripped` flags codes that would match after trimming whitespace.
    """
    kind_by_column = {
        "airline_code": "airline",
        "origin_airport": "airport",
        "destination_airport": "airport",
    }
    exploded_codes = explode_variants(
        *({"kind": F.lit(k), "code": F.col(name)} for name, k in kind_by_column.items())
    )
    counts_per_file = (
        feed.select("file_name", row_order(feed).alias("src_order"), exploded_codes)
        .where(~is_missing(F.col("code")))
        .groupBy("kind", F.upper("code").alias("code"), "file_name")
        .agg(F.count("*").alias("mentions"), F.min("src_order").alias("src_order"))
    )
    feed_codes = counts_per_file.groupBy("kind", "code").agg(
        F.sum("mentions").alias("mentions"),
        F.count("*").alias("files"),
        F.min("src_order").alias("first_src_order"),
    )
    reference_codes = union_all(
        df.select(F.lit(kind).alias("kind"), F.upper(f"{kind}_code").alias("code"))
        for kind, df in {"airline": airlines, "airport": airports}.items()
    )
    code_lookup = reference_codes.distinct().select(
        "kind", F.col("code").alias("bare"), F.lit(True).alias("known")
    )
    return (
        feed_codes.join(reference_codes, ["kind", "code"], "left_anti")
        .withColumn("bare", strip(F.col("code")))
        .join(code_lookup, ["kind", "bare"], "left")
        .select(
            *feed_codes.columns, F.col("known").isNotNull().alias("known_when_stripped")
        )
    )


def profile_file_layouts(files: DataFrame) -> DataFrame:
    """List the distinct headers of whole CSV files, with receipt times and missing or extra columns.

    A column absent from the header silently loads as missing, so an upstream rename is otherwise
    easy to overlook. Column lists are comma-separated. Files with no records are excluded.
    """
    header = F.col("header")
    expected_columns = F.lit(list(FEED_COLUMNS))
    layouts = (
        with_header(files)
        .dropna(subset="header")
        .groupBy(header)
        .agg(
            F.count("*").alias("files"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.min("file_name").alias("example_file"),
        )
    )
    column_lists = {
        "header": header,
        "absent_columns": F.array_except(expected_columns, header),
        "extra_columns": F.array_except(header, expected_columns),
    }
    return layouts.withColumns(
        {name: F.array_join(columns, ",") for name, columns in column_lists.items()}
    )


def delivery_lag(feed: DataFrame) -> DataFrame:
    """Summarize, per flight date, the lag in days until each flight first appeared in the feed."""
    first_seen = (
        get_feed_flights(feed)
        .groupBy("flight_number", "flight_date")
        .agg(F.min("received_at").cast("date").alias("received"))
        .withColumn("lag", F.datediff("received", "flight_date"))
    )
    bins = histograms.histogram(first_seen, ["flight_date"], "lag")
    return (
        histograms.with_cumulative_weight(bins, ["flight_date"], "lag")
        .groupBy("flight_date")
        .agg(
            F.sum("weight").alias("flights"),
            histograms.sum_weight_if(F.col("lag") <= 1).alias("within_1_day"),
            histograms.sum_weight_if(F.col("lag") <= 7).alias("within_7_days"),
            histograms.percentile("lag", 95).alias("lag_95_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )
