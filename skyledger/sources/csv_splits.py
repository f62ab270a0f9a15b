"""Record boundary detection for CSV files read in parallel input splits.

A line break ends a record only if it is outside a quoted field, and a task cannot know the quote
state at the start of its split. Each split is therefore processed for both possible entry states. One
summary row per split then resolves its actual entry state and its line and record offsets.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup
from skyledger.storage.scratch import materialize

# Matches a line or record whose last field has an unclosed quote.
UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'

# Per-line state, assuming the split starts outside (0) or inside (1) quotes: whether the line starts
# inside quotes, and the running count of records started. `lines` is the line number within the split.
_SPLIT_STATE_COLUMNS = ("inside_0", "inside_1", "begun_0", "begun_1", "lines")


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble scanned lines (`file_name`, `received_at`, `split`, `line`) into CSV records.

    Returns the file columns with `record_no` (0 for the header), `unclosed` and `raw_record`. Only
    multiline records are shuffled. After an unclosed quote, each line becomes a separate `unclosed`
    record, which avoids collecting the rest of the file in a single task.
    """
    numbered_df = _number_lines(lines_df)
    keys = ["file_name", "record_no"]
    is_single_line = ~F.col("inside") & (F.col("after_0") == 0)
    parts_df = numbered_df.where(~is_single_line)
    ends_in_quotes = ~F.col("inside") | (F.col("after_1") == 1)
    spans_df = parts_df.groupBy(*keys).agg(
        F.min("line_no").alias("first"), F.min(ends_in_quotes).alias("unclosed")
    )
    parts_df = lookup(
        parts_df, materialize(spans_df.where("unclosed")), keys, "line_no"
    )

    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    closed_df = (
        parts_df.where(F.col("unclosed").isNull())
        .groupBy(*keys, "received_at")
        .agg(record_text.alias("line"))
    )
    line_record_no = F.col("record_no") + F.col("line_no") - F.col("first")
    unclosed_df = parts_df.where(F.col("unclosed") & ~F.col("blank")).withColumn(
        "record_no", line_record_no
    )
    return union_all(
        [numbered_df.where(is_single_line), materialize(closed_df), unclosed_df]
    ).select(
        *keys,
        "received_at",
        F.col("unclosed").isNotNull().alias("unclosed"),
        F.regexp_replace("line", r"\r\z", "").alias("raw_record"),
    )


def _number_lines(lines_df: DataFrame) -> DataFrame:
    """Add `line_no`, `record_no` and `inside`, and drop the empty lines between records."""
    line = F.col("line")
    has_quote = line.contains('"')
    flagged_df = lines_df.withColumns(
        {
            "split_id": F.xxhash64("file_name", "split"),
            "blank": line.isin("", "\r"),
            "after_0": (has_quote & line.rlike(UNCLOSED_QUOTE_PATTERN)).cast("int"),
            "after_1": (
                ~has_quote | F.concat(F.lit('"'), line).rlike(UNCLOSED_QUOTE_PATTERN)
            ).cast("int"),
        }
    )
    states_df = materialize(_count_within_splits(flagged_df))
    joined_df = states_df.join(
        materialize(_compute_split_entry_states(states_df)), ["file_name", "split"]
    ).withColumns(
        {
            "line_no": F.col("lines_before") + F.col("lines"),
            "record_no": F.col("begun_before")
            + _column_for_state("entry", "begun")
            - 1,
            "inside": _column_for_state("entry", "inside") == 1,
        }
    )
    return joined_df.where(F.col("inside") | ~F.col("blank"))


def _compute_split_entry_states(states_df: DataFrame) -> DataFrame:
    """Compute each split's actual `entry` quote state and its record and line offsets within the file.

    A split either resets the state (same exit state for both entry states), preserves it or flips it.
    The entry state is therefore the exit state of the last resetting split, with all later flips applied.
    """
    exit_states = (
        F.max_by(_column_for_state(f"inside_{n}", "after"), "lines").alias(f"exit_{n}")
        for n in (0, 1)
    )
    totals = (F.max(name).alias(name) for name in ("begun_0", "begun_1", "lines"))
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reset_state = F.when(
        F.col("exit_0") == F.col("exit_1"), F.col("exit_0") + F.col("flips")
    )
    return (
        states_df.groupBy("file_name", "split")
        .agg(*exit_states, *totals)
        .withColumn(
            "flips",
            F.count_if(F.col("exit_0") > F.col("exit_1")).over(preceding_window),
        )
        .withColumn(
            "entry",
            (
                F.zeroifnull(F.last(reset_state, True).over(preceding_window))
                + F.col("flips")
            )
            % 2,
        )
        .select(
            "file_name",
            "split",
            "entry",
            F.zeroifnull(
                F.sum(_column_for_state("entry", "begun")).over(preceding_window)
            ).alias("begun_before"),
            F.zeroifnull(F.sum("lines").over(preceding_window)).alias("lines_before"),
        )
    )


def _count_within_splits(lines_df: DataFrame) -> DataFrame:
    """Add `_SPLIT_STATE_COLUMNS`, tracking quote state per line as `_compute_split_entry_states` does per split.

    The lines come directly from the scan and are already ordered. A window would add a shuffle and a sort.
    """

    def add_state_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state_by_split = {}
        for batch in batches:
            split_ids = batch["split_id"].to_numpy()
            for start, end in pairwise(
                [
                    0,
                    *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
                    len(split_ids),
                ]
            ):
                chunk = batch.slice(start, end - start)
                entry_states, totals = state_by_split.get(
                    split_ids[start], (np.array([[0], [1]]), 0)
                )
                after_0 = chunk["after_0"].to_numpy()
                after_1 = chunk["after_1"].to_numpy()
                flips = np.cumsum(after_0 > after_1)
                last_reset_idx = np.maximum.accumulate(
                    np.where(after_0 == after_1, np.arange(len(chunk)), -1)
                )
                exit_states = (
                    np.where(
                        last_reset_idx < 0,
                        entry_states,
                        (after_0 + flips)[last_reset_idx],
                    )
                    + flips
                ) % 2
                in_quotes = np.hstack([entry_states, exit_states[:, :-1]])
                starts_record = (in_quotes == 0) & ~chunk["blank"].to_numpy(
                    zero_copy_only=False
                )
                counts = totals + np.vstack(
                    [starts_record, np.ones(len(chunk), bool)]
                ).cumsum(axis=1)
                state_by_split[split_ids[start]] = exit_states[:, -1:], counts[:, -1:]
                yield pa.record_batch(
                    [*chunk.columns, *in_quotes, *counts],
                    names=[*chunk.column_names, *_SPLIT_STATE_COLUMNS],
                )

    schema = StructType(
        [
            *lines_df.schema,
            *(StructField(name, LongType()) for name in _SPLIT_STATE_COLUMNS),
        ]
    )
    return lines_df.mapInArrow(add_state_columns, schema).drop("split_id")


def _column_for_state(state_column: str, prefix: str) -> Column:
    """Select `<prefix>_0` or `<prefix>_1` depending on whether `state_column` is 0 or 1."""
    return F.when(F.col(state_column) == 0, F.col(f"{prefix}_0")).otherwise(
        F.col(f"{prefix}_1")
    )
