"""Staging: read, validate and convert each source once, before writing to the warehouse.

All sources are staged into a common structure so that a single loader can handle them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.rules import Rule, passes_rules, violations
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.evaluation import (
    add_codegen_barrier,
    evaluate_once,
    filter_without_pushdown,
    repartition_if_small,
)
from skyledger.operators.frames import explode_variants, union_all
from skyledger.sources import operational
from skyledger.sources.feed import (
    convert_feed,
    derived_columns,
    row_id,
    row_order,
    get_validation_rules,
)
from skyledger.sources.tables import (
    FEED_COLUMNS,
    FLIGHT_TIME_COLUMNS,
    UNREADABLE_TIMES_COLUMN,
    Sources,
)
from skyledger.sources.weather import (
    ASSUMED_VISIBILITY,
    WMO_LABELS,
    ConditionLabels,
    decode_responses,
)
from skyledger.storage.scratch import Scratch
from skyledger.warehouse.schema import MEASURE_TYPES

FEED, WEATHER, OLTP = "feed", "weather", "oltp"
UNKNOWN_COUNTRY = "Unknown"

_RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class StagedSource:
    """A source ready to load, with counts of its `valid` and `rejected` flights or weather responses.

    `flights` and the candidate `airlines` and `airports` have a `load_order`; deduplication keeps the
    lowest. `weather` has the five weather values. `rejects` holds the invalid rows from all the source's
    tables in the quarantine schema, and `invalid_rows` counts them. DataFrames the source lacks are None.
    `unreadable_times` counts, per column, the operational timestamp strings that could not be parsed.
    """

    source: str
    valid: int
    rejected: int
    flights: DataFrame | None = None
    airlines: DataFrame | None = None
    airports: DataFrame | None = None
    weather: DataFrame | None = None
    rejects: DataFrame | None = None
    invalid_rows: int = 0
    unreadable_times: Mapping[str, int] = field(default_factory=dict)

    @property
    def is_empty(self) -> bool:
        """Whether the source has no flights at all or, for the weather service, no valid responses."""
        return not self.valid and (self.flights is None or not self.rejected)


def stage_feed(
    feed: DataFrame, scratch: Scratch, order: Column | None = None
) -> StagedSource:
    """Stage feed rows in `src_order`, or CSV records in file order, unless `order` is given.

    A single scan validates and converts all rows, keeping raw values only for invalid ones. Every written
    column adds a per-row cost, even when null, so the raw strings are packed into one column and
    derived columns are not written.
    """
    rules = get_validation_rules(feed)
    id_column = row_id(feed)
    is_valid = F.col("is_valid")
    validated_df = add_codegen_barrier(
        evaluate_once(
            repartition_if_small(feed, "file_name", id_column),
            is_valid=passes_rules(rules),
        )
    )
    string_columns = [name for name, dtype in feed.dtypes if dtype == "string"]
    non_string_columns = [name for name in feed.columns if name not in string_columns]
    projected_df = validated_df.select(
        F.col("file_name").alias("source_file"),
        F.col(id_column).alias("source_row"),
        (row_order(feed) if order is None else order).alias("load_order"),
        is_valid,
        F.when(
            ~is_valid,
            F.struct(F.array(*string_columns).alias("_texts"), *non_string_columns),
        ).alias("raw"),
        *FEED_COLUMNS,
    )
    converted_df = convert_feed(projected_df)
    derived_exprs = derived_columns()
    saved = scratch.save(converted_df.drop(*derived_exprs), valid=F.count_if(is_valid))
    staged_df = saved.rows.withColumns(derived_exprs).select(*converted_df.columns)
    flights = staged_df.where(is_valid).drop("is_valid", "raw")
    unpack_exprs = {
        name: F.col("_texts")[index] for index, name in enumerate(string_columns)
    }
    invalid_df = (
        saved.rows.where(~is_valid)
        .select("raw.*")
        .withColumns(unpack_exprs)
        .select(*feed.columns)
    )
    rejected_count = saved.count - saved.metrics["valid"]
    return StagedSource(
        FEED,
        valid=saved.metrics["valid"],
        rejected=rejected_count,
        flights=flights,
        airlines=feed_airline_candidates(flights, "load_order"),
        airports=feed_airport_candidates(flights, "load_order"),
        weather=flights,
        rejects=to_quarantine_rows(
            invalid_df, violations(rules), FEED, F.col("file_name"), id_column
        ),
        invalid_rows=rejected_count,
    )


def stage_operational(sources: Sources, scratch: Scratch) -> StagedSource:
    """Stage the operational flights and all airlines and airports, including unreferenced ones."""
    extract_df, metric_conditions = operational.extract_flights(sources), {
        "valid": passes_rules(operational.flight_rules())
    }
    if UNREADABLE_TIMES_COLUMN in extract_df.columns:
        metric_conditions |= {
            name: F.array_contains(f"{UNREADABLE_TIMES_COLUMN}.column_name", name)
            for name in FLIGHT_TIME_COLUMNS
        }
    saved_extract, saved_parent_rejects = run_concurrently(
        scratch.spark,
        lambda: scratch.save(
            extract_df,
            **{
                name: F.count_if(condition)
                for name, condition in metric_conditions.items()
            },
        ),
        lambda: scratch.save(get_rejected_parent_rows(sources)),
    )
    rejected_count = saved_extract.count - saved_extract.metrics["valid"]
    flights = operational.get_operational_flights(saved_extract.rows).withColumns(
        {"source_row": F.col("flight_id"), "load_order": F.col("flight_id")}
    )
    return StagedSource(
        OLTP,
        valid=saved_extract.metrics["valid"],
        rejected=rejected_count,
        flights=flights,
        airlines=operational_airline_candidates(sources.airlines),
        airports=operational_airport_candidates(sources.airports),
        rejects=get_rejected_flights(saved_extract.rows).unionByName(
            saved_parent_rejects.rows
        ),
        invalid_rows=rejected_count + saved_parent_rejects.count,
        unreadable_times={
            name: n
            for name, n in saved_extract.metrics.items()
            if name in FLIGHT_TIME_COLUMNS
        },
    )


def stage_weather(
    responses: DataFrame, scratch: Scratch, labels: ConditionLabels = WMO_LABELS
) -> StagedSource:
    """Stage weather service responses. Only the `status_code` and `body` columns are required."""
    is_valid = F.col("outcome") == "ok"
    decoded_df = decode_responses(responses.select("status_code", "body"), labels)
    saved = scratch.save(decoded_df, valid=F.count_if(is_valid))
    visibility = F.lit(ASSUMED_VISIBILITY).cast(MEASURE_TYPES["visibility"])
    readings = saved.rows.where(is_valid).withColumn("visibility", visibility)
    valid_count = saved.metrics["valid"]
    return StagedSource(
        WEATHER, valid_count, rejected=saved.count - valid_count, weather=readings
    )


def get_rejected_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    source: str,
    source_file: Column,
    id_column: str,
) -> DataFrame:
    """Return rows that fail validation, with all their violations, in the quarantine schema."""
    invalid_df = filter_without_pushdown(df, ~passes_rules(rules))
    return to_quarantine_rows(
        invalid_df, violations(rules), source, source_file, id_column
    )


def to_quarantine_rows(
    df: DataFrame,
    violations_expr: Column,
    source: str,
    source_file: Column,
    id_column: str,
) -> DataFrame:
    """Convert rows to the quarantine schema: the full record as JSON, its lineage and its violations."""
    return df.select(
        F.lit(source).alias("source"),
        source_file.alias("source_file"),
        F.col(id_column).alias("source_row"),
        F.to_json(F.struct(*df.columns), _RECORD_JSON_OPTIONS).alias("record"),
        violations_expr.alias("violations"),
    )


def get_rejected_flights(extract_df: DataFrame) -> DataFrame:
    """Return invalid rows from the operational extract, with `source_file` set to the table name."""
    return get_rejected_rows(
        extract_df, operational.flight_rules(), OLTP, F.lit("flights"), "flight_id"
    )


def get_rejected_parent_rows(sources: Sources) -> DataFrame:
    """Return invalid airlines and airports, with `source_file` set to the table name."""
    return union_all(
        get_rejected_rows(getattr(sources, table), rules, OLTP, F.lit(table), id_column)
        for table, rules, id_column in [
            ("airlines", operational.airline_rules(), "airline_id"),
            ("airports", operational.airport_rules(), "airport_id"),
        ]
    )


def feed_airline_candidates(flights: DataFrame, order: str) -> DataFrame:
    """Return each distinct airline variant in the converted feed rows, with its earliest load order."""
    return flights.groupBy(
        F.col("airline_spelling").alias("airline_code"),
        "airline_name",
        F.col("airline_country").alias("country"),
    ).agg(F.min(order).alias("load_order"))


def feed_airport_candidates(flights: DataFrame, order: str) -> DataFrame:
    """Build placeholder airport candidates from converted feed rows, which provide only the code.

    Within a row, the origin is ordered before the destination.
    """
    endpoints = explode_variants(
        {"airport_code": F.col("origin_spelling"), "end": F.lit(0)},
        {"airport_code": F.col("destination_spelling"), "end": F.lit(1)},
    )
    first_occurrences_df = (
        flights.select(order, endpoints)
        .groupBy("airport_code", "end")
        .agg(F.min(order).alias(order))
    )
    return first_occurrences_df.select(
        "airport_code",
        F.concat("airport_code", F.lit(" Airport")).alias("airport_name"),
        F.col("airport_code").alias("city"),
        F.lit(UNKNOWN_COUNTRY).alias("country"),
        F.struct(order, "end").alias("load_order"),
    )


def operational_airline_candidates(airlines: DataFrame) -> DataFrame:
    """Return valid airlines from the operational table, using the ID as the load order."""
    valid_df = airlines.where(passes_rules(operational.airline_rules()))
    return valid_df.withColumnRenamed("airline_id", "load_order")


def operational_airport_candidates(airports: DataFrame) -> DataFrame:
    """Return valid airports from the operational table, using the ID as the load order."""
    valid_df = airports.where(passes_rules(operational.airport_rules()))
    return valid_df.withColumnRenamed("airport_id", "load_order")
