"""Hierarchical group-median regression for integer targets with extreme outliers.

A prediction starts at the global median. At each level, from coarse to fine, it is blended with
the median of the row's group, whose weight grows with the group's sample size. Groups not seen
in training leave the prediction unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import explode_variants
from skyledger.operators.histograms import histogram, with_median
from skyledger.operators.joins import Lookup, lookup_all
from skyledger.storage.versions import publish_table, read_published


@dataclass(frozen=True)
class GroupingLevel:
    """Grouping keys for one level. `half_trust` is the sample size at which a group's median has weight 0.5."""

    keys: Sequence[Column]
    half_trust: float

    @property
    def group(self) -> Column:
        """The row's group key as a JSON string."""
        return F.to_json(F.array(*(key.cast("string") for key in self.keys)))


def train(
    df: DataFrame, label_col: str, levels: Sequence[GroupingLevel], path: str
) -> None:
    """Publish the exact `median` and the number of `examples` of every group, in one pass."""
    group_keys = [F.lit("all"), *(level.group for level in levels)]
    memberships = explode_variants(
        *({"level": F.lit(i), "group": key} for i, key in enumerate(group_keys))
    )
    bins = histogram(
        df.select(memberships, label_col).dropna(), ["level", "group"], label_col
    )
    medians = with_median(bins, ["level", "group"], label_col, "median")
    model = medians.groupBy("level", "group", "median").agg(
        F.sum("weight").alias("examples")
    )
    publish_table(model, path)


def score(
    df: DataFrame, output_col: str, levels: Sequence[GroupingLevel], path: str
) -> DataFrame:
    """Add the saved model's prediction as `output_col`, and the global median as `baseline`.

    Both are null if the training set was empty.
    """
    model = read_published(df.sparkSession, path)
    global_stats = model.where(F.col("level") == 0).first()
    estimate = baseline = F.lit(global_stats["median"] if global_stats else None).cast(
        "double"
    )
    group_keys, lookups = {}, []
    for level_index, level in enumerate(levels, start=1):
        group_col, stats_col = f"_group_{level_index}", f"_learnt_{level_index}"
        group_weight = F.col("examples") / (F.col("examples") + level.half_trust)
        level_stats = model.where(F.col("level") == level_index).select(
            F.col("group").alias(group_col),
            F.struct("median", group_weight.alias("trust")).alias(stats_col),
        )
        group_keys[group_col] = level.group
        lookups.append(Lookup(level_stats, [group_col]))
        median, weight = (
            F.zeroifnull(f"{stats_col}.{field}") for field in ("median", "trust")
        )
        estimate = (1 - weight) * estimate + weight * median
    joined = lookup_all(df.withColumns(group_keys), lookups, F.struct(*df.columns))
    return joined.select(
        *df.columns, estimate.alias(output_col), baseline.alias("baseline")
    )
