"""Prefilter the large side of a join before the shuffle, using a Bloom filter of the other side's keys.

This is a blocked Bloom filter: all bits for a key are in one 64-bit word (Putze, Sanders and Singler,
"Cache-, hash- and space-efficient Bloom filters", 2007). It can therefore be a regular DataFrame of words,
built by an aggregation and probed by a broadcast join. Spark's built-in runtime filter requires a
selective predicate, which an incoming batch lacks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4
_MAX_WORDS = 2**21
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {bit}) & 63))" for bit in (34, 40, 46, 52, 58)
)

# With this many keys, the largest filter has a false positive rate of about 1 in 30.
CAPACITY = 8 * _MAX_WORDS


def likely_among(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], wanted_count: int
) -> DataFrame:
    """Return all rows whose keys are in `wanted` (null-safe), with a false positive rate under 1%.

    `wanted_count` is an upper bound on the distinct keys in `wanted`. The broadcast filter is capped at
    about two million words; approaching or exceeding `CAPACITY` only raises the false positive rate.
    """
    return _probe(rows, wanted, keys, wanted_count, "left_semi")


def surely_not_among(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], wanted_count: int
) -> DataFrame:
    """Return the exact complement of `likely_among`. No returned row has a key in `wanted`."""
    return _probe(rows, wanted, keys, wanted_count, "left_anti")


def _probe(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], wanted_count: int, how: str
) -> DataFrame:
    num_words = min(wanted_count // _KEYS_PER_WORD + 1, _MAX_WORDS)
    key_cols = [F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    hash_cols = {
        "_hash": F.xxhash64(*key_cols, *(key_col.isNull() for key_col in key_cols))
    }
    word_index = F.pmod("_hash", F.lit(num_words))
    mask = F.expr(_BIT_MASK_SQL)
    bloom_filter = (
        wanted.withColumns(hash_cols)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return (
        rows.withColumns(hash_cols)
        .join(F.broadcast(bloom_filter), might_contain, how)
        .drop("_hash")
    )
