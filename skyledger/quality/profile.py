"""Basic profiling of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(
    df: DataFrame,
    order_by: str,
    columns: Sequence[str] | None = None,
    sample_size: int = 3,
) -> DataFrame:
    """Return each column's name, position and first values as strings, with the table's row count.

    `columns` defaults to all except `order_by`. Values are taken as is from the rows with the lowest
    `order_by`. Each task contributes only its top N rows, which avoids a full sort.
    """
    columns = columns or [name for name in df.columns if name != order_by]
    string_values = F.array(
        *(F.col(_quote_identifier(name)).cast("string") for name in columns)
    )
    projected = df.select(
        F.col(_quote_identifier(order_by)).alias("place"), string_values.alias("texts")
    )
    sorted_values = F.sort_array(F.collect_list(F.struct("place", "texts")))["texts"]
    sample = (
        projected.orderBy("place").limit(sample_size).agg(sorted_values.alias("shown"))
    )
    exploded = sample.select(
        "shown", F.posexplode(F.lit(list(columns))).alias("index", "column_name")
    )
    return exploded.select(
        "column_name",
        (F.col("index") + 1).alias("position"),
        df.agg(F.count("*")).scalar().alias("row_count"),
        *(
            F.get("shown", n)[F.col("index")].alias(f"value_{n + 1}")
            for n in range(sample_size)
        ),
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
