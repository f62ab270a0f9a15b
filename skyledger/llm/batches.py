"""Batching helpers that bound Python worker memory by text size in bytes rather than by row count."""

import ctypes
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Item = TypeVar("Item")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_SLICE_BYTES = 2**18
_SPACE = re.compile(rb"\s")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError, AttributeError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def word_slices(text: bytes) -> Iterator[list[bytes]]:
    """Split the text on ASCII whitespace, yielding the words in multiple lists if the text is long.

    A list of words uses about ten times as much memory as the original text.
    """
    start = 0
    while start < len(text):
        space_match = _SPACE.search(text, start + _SLICE_BYTES)
        end = space_match.start() if space_match else len(text)
        yield text[start:end].split()
        start = end


def batch_by_size(
    items: Iterable[Item], limit: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches `limit`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
