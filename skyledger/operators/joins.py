"""Joins on nullable or heavily skewed keys."""

import math
import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.evaluation import estimated_bytes
from skyledger.operators.frames import explode_variants
from skyledger.operators.sketches import find_frequent_values

# A key is hot if it reaches both this fraction of all rows and this row count.
HOT_KEY_SHARE = 0.002
HOT_KEY_ROWS = 1000

_SALTS_PER_TASK = 32
_MAX_ID_BLOCKS = 2**16
_MAX_ID_RANGES = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but with null-safe equality. It is still an equi-join."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def unseen(
    rows: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose keys are not in `existing`, using a null-safe anti join.

    `among` is an optional table that is cheap to read and contains every key in `rows`. If its keys
    are small enough to broadcast, they prefilter a large `existing` table to avoid shuffling it.
    """
    existing = existing.select(*keys)
    if (
        among is not None
        and not fits_broadcast(existing)
        and fits_broadcast(among.select(*keys))
    ):
        existing = null_safe_join(
            existing, among.select(*keys).distinct(), keys, "left_semi"
        )
    return null_safe_join(rows, existing, keys, "left_anti")


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi-join `rows` to `wanted` if it can be broadcast; otherwise return all rows to avoid a shuffle."""
    return (
        rows.join(wanted, wanted.columns, "left_semi")
        if fits_broadcast(wanted)
        else rows
    )


def build_id_range_filter(rows: DataFrame, key: str, block_bits: int) -> Column:
    """Build a data-skipping predicate from a few ranges that cover the ids in `rows`.

    The ranges are split at the widest gaps between blocks of ids, so an outlier does not widen them.
    """
    block = F.pmod(F.shiftright(key, block_bits), F.lit(_MAX_ID_BLOCKS))
    block_bounds = (
        rows.dropna(subset=key).groupBy(block).agg(F.min(key), F.max(key)).collect()
    )
    spans = []
    for low, high in sorted(bounds[1:] for bounds in block_bounds):
        if spans and low <= spans[-1][1]:
            low = spans[-1][0]
            high = max(spans.pop()[1], high)
        spans.append((low, high))
    widest_gaps = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )[: _MAX_ID_RANGES - 1]
    split_points = sorted({0, *widest_gaps, len(spans)})
    predicates = (
        F.col(key).between(spans[start][0], spans[end - 1][1])
        for start, end in pairwise(split_points)
    )
    return reduce(operator.or_, predicates, F.lit(False))


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per value of `keys`, and its join type `how`: left or inner."""

    table: DataFrame
    keys: Sequence[str]
    how: str = "left"
    null_safe: bool = False


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join a single lookup table to `rows`; see `lookup_all`."""
    return lookup_all(rows, [Lookup(table, keys, how, null_safe)], salt_by)


def lookup_all(
    rows: DataFrame, lookups: Sequence[Lookup], salt_by: Column | str
) -> DataFrame:
    """Join several lookup tables to `rows`, salting skewed join keys.

    Tables under the session's broadcast threshold are left for Spark to broadcast. For larger ones,
    a single pass over `rows` finds the hot keys. Rows with a hot key are spread across tasks by a hash
    of `salt_by`, such as a row id, and only the lookup rows for those keys are replicated.
    """
    key_hashes = {
        i: F.xxhash64(
            *(F.col(key).try_cast(rows.schema[key].dataType) for key in spec.keys)
        )
        for i, spec in enumerate(lookups)
        if not fits_broadcast(spec.table)
    }
    hot_keys = _find_hot_keys(rows, key_hashes)
    for i, spec in enumerate(lookups):
        table, keys = spec.table, list(spec.keys)
        if hot_keys[i]:
            rows, table = _salt(rows, table, key_hashes[i], hot_keys[i], salt_by)
            keys.append("_salt")
        if spec.null_safe:
            rows = null_safe_join(rows, table, keys, spec.how)
        else:
            rows = rows.join(table, keys, spec.how)
    return rows.drop("_salt")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's auto-broadcast threshold."""
    return (
        estimated_bytes(table) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _find_hot_keys(
    rows: DataFrame, key_exprs: Mapping[int, Column]
) -> dict[int, dict[int, float]]:
    """Return each indexed expression's hot values (at most 2 / HOT_KEY_SHARE) with their share of the rows."""
    hot_keys = defaultdict(dict)
    if key_exprs:
        stacked = explode_variants(
            *({"number": F.lit(i), "key": expr} for i, expr in key_exprs.items())
        )
        frequent = find_frequent_values(
            rows.select(stacked), "key", HOT_KEY_SHARE, ["number"]
        )
        for row in frequent.where(F.col("estimated_rows") >= HOT_KEY_ROWS).collect():
            hot_keys[row.number][row.value] = row.estimated_rows / row.total_rows
    return hot_keys


def _salt(
    rows: DataFrame,
    table: DataFrame,
    key: Column,
    key_shares: Mapping[int, float],
    salt_by: Column | str,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join, splitting each hot key into buckets much smaller than an average partition."""
    total_salts = _SALTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keys_sql = ", ".join(f"{value}L" for value in key_shares)
    counts_sql = ", ".join(
        str(math.ceil(share * total_salts)) for share in key_shares.values()
    )
    num_salts = F.expr(
        f"if(_key IN ({keys_sql}), map_from_arrays(array({keys_sql}), array({counts_sql}))[_key], 1)"
    )
    row_salt = F.pmod(F.hash(salt_by), num_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        rows.withColumn("_key", key).withColumn("_salt", row_salt).drop("_key"),
        table.withColumn("_key", key).withColumn("_salt", exploded_salts).drop("_key"),
    )
