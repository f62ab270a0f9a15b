"""Shared helpers for reading document text, building keys and joining results back to documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators import bloom
from skyledger.operators.dedup import keep_first
from skyledger.operators.evaluation import estimated_bytes
from skyledger.operators.joins import lookup
from skyledger.storage.scratch import WriteResult

WORD = r"[^\x20\x09-\x0D]+"

# A materialised table is broadcast only if it is within both limits.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 16 * 2**20


def document_text() -> Column:
    """Return the document text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with a duplicate or null id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def null_safe_key(column: Column | str) -> Column:
    """Build a null-safe join key: a struct with the value as a string in its `name` field."""
    return F.struct(
        (F.col(column) if isinstance(column, str) else column)
        .cast("string")
        .alias("name")
    )


def wrap_rows(docs: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Nest each document in a `row` struct and add `extra_columns`, avoiding column name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deterministically keep one row per key from the output of `wrap_rows`."""
    return keep_first(df, keys, F.xxhash64(F.col("row").cast("string")))


def holdout_fold(num_folds: int) -> Column:
    """Return the document's fold for holdout evaluation, or null if it has no id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def broadcast_if_small(table: WriteResult) -> DataFrame:
    """Return the table's rows with a broadcast hint if its measured size is within the limits.

    Broadcasting avoids shuffling the document text. Larger tables use a shuffle hash join to avoid a sort.
    """
    return (
        F.broadcast(table.rows) if _is_small(table) else table.rows.hint("shuffle_hash")
    )


def attach(
    df: DataFrame,
    table: WriteResult,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with one row per `key`, broadcasting it if small and salting hot keys otherwise."""
    if _is_small(table):
        return df.join(F.broadcast(table.rows), key, how)
    return lookup(df, table.rows, [key], salt_by, how)


def split_join_candidates(
    df: DataFrame, table: WriteResult, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into join candidates and rows whose `key` is definitely not in the table.

    If the table is too large to broadcast, a Bloom filter on its keys lets non-matching rows skip the shuffle,
    at the cost of a second scan. If the table is small or would saturate the filter, all rows are candidates.
    """
    if _is_small(table) or table.count > bloom.CAPACITY:
        return df, df.limit(0)
    hash_columns = {"_key_hash": F.xxhash64(key)}
    bloom_args = (
        df.withColumns(hash_columns),
        table.rows.withColumns(hash_columns),
        list(hash_columns),
        table.count,
    )
    return bloom.likely_among(*bloom_args).drop(*hash_columns), bloom.surely_not_among(
        *bloom_args
    ).drop(*hash_columns)


def _is_small(table: WriteResult) -> bool:
    broadcast_enabled = table.rows.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
    return (
        broadcast_enabled
        and table.count <= BROADCAST_ROWS
        and estimated_bytes(table.rows) <= BROADCAST_BYTES
    )
