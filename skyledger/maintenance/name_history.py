"""SCD Type 2 history of airline names and countries. The airline dimension keeps only the first version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.dedup import keep_last
from skyledger.sources.feed import get_feed_flights


def build_name_history(feed_df: DataFrame) -> DataFrame:
    """Return one row per airline and version, valid from `valid_from` (inclusive) to `valid_to` (exclusive).

    Each day's latest record determines that day's name and country, and any change starts a new version.
    Records are deduplicated to one per airline and day before windowing, so even the largest airline has
    at most one row per day to sort.
    """
    variants_df = (
        get_feed_flights(feed_df)
        .groupBy("airline_code", "flight_date", "airline_name", "airline_country")
        .agg(F.max("src_order").alias("src_order"))
        .withColumnRenamed("airline_country", "country")
    )
    daily_latest_df = keep_last(
        variants_df, ["airline_code", "flight_date"], "src_order"
    )
    airline_window = Window.partitionBy("airline_code").orderBy("flight_date")
    attributes = F.struct("airline_name", "country")
    change_flags_df = daily_latest_df.withColumn(
        "starts", ~attributes.eqNullSafe(F.lag(attributes).over(airline_window))
    )
    valid_to = F.lead("flight_date").over(airline_window)
    return change_flags_df.where("starts").select(
        "airline_code",
        F.row_number().over(airline_window).alias("version_no"),
        "airline_name",
        "country",
        F.col("flight_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
