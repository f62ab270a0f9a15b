"""Determine which rows to insert into a table, given candidates from one or more sources.

Candidates map each source name to its rows, earliest source first. Deduplicating them in one step
gives the same rows and keys as loading the sources sequentially, but reads the target table only once.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.dedup import keep_first
from skyledger.operators.frames import named, union_all
from skyledger.operators.joins import unseen
from skyledger.operators.ordered import number_rows
from skyledger.storage.scratch import WriteResult, Scratch
from skyledger.warehouse.keys import NaturalKeyIndex
from skyledger.warehouse.schema import Table
from skyledger.warehouse.store import Warehouse

CandidatesBySource = Mapping[str, DataFrame]


@dataclass(frozen=True)
class InsertCounts:
    """Per-source counts of the new `rows` it supplied and of its candidates with those keys (`copies`)."""

    rows: Counter[str]
    copies: Counter[str]


class InsertPlan:
    """The rows to insert into a table: one for each candidate value of `keys` that is not in `existing`.

    The earliest source with a key supplies its row. Within a source, the row with the lowest
    `load_order` is kept; key-only candidates do not need that column. `sift` is an optional prefilter
    that may drop candidates whose keys already exist, before deduplication.
    """

    def __init__(
        self,
        candidates: CandidatesBySource,
        keys: Sequence[str],
        existing: DataFrame | NaturalKeyIndex,
        sift: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._sources = list(candidates)
        self._keys = list(keys)
        all_candidates = union_all(
            rows.withColumn("_turn", F.lit(i)).withColumnRenamed(
                "load_order", f"_order_{i}"
            )
            for i, rows in enumerate(candidates.values())
        ).transform(sift)
        self._orders = [
            name for name in all_candidates.columns if name.startswith("_order_")
        ]
        copy_counts = {
            f"_copies_{i}": F.count_if(F.col("_turn") == i)
            for i in range(len(candidates))
        }
        if self._orders:
            deduplicated = keep_first(
                all_candidates, keys, F.struct("_turn", *self._orders), **copy_counts
            )
        else:
            deduplicated = all_candidates.groupBy(*keys).agg(
                F.min("_turn").alias("_turn"), *named(copy_counts)
            )
        source = F.lit(self._sources)[F.col("_turn")]
        if isinstance(existing, NaturalKeyIndex):
            new_rows = existing.unseen(deduplicated, among=all_candidates)
        else:
            new_rows = unseen(deduplicated, existing, keys, among=all_candidates)
        self.rows = new_rows.withColumn("source", source)

    def save(self, scratch: Scratch) -> tuple[DataFrame, InsertCounts]:
        """Save and return the new rows and their counts, for a table that needs no surrogate key."""
        saved = scratch.save(self.rows, **self._metrics())
        return saved.rows, self._added(saved)

    def save_with_keys(
        self,
        warehouse: Warehouse,
        table: Table,
        scratch: Scratch,
        in_load_order: bool = False,
    ) -> tuple[DataFrame, InsertCounts]:
        """Save the new rows with consecutive surrogate keys above the current maximum, in source order.

        Within a source, keys are assigned by natural key or load order, so they do not depend on how
        the input is partitioned.
        """
        order = (
            [F.asc_nulls_last(name) for name in self._orders]
            if in_load_order
            else ["_turn", *self._keys]
        )
        saved, max_key = run_concurrently(
            warehouse.spark,
            lambda: number_rows(
                self.rows, order, "_number", scratch, **self._metrics()
            ),
            lambda: warehouse.highest(table),
        )
        return saved.rows.withColumn(
            table.primary_key, F.col("_number") + max_key
        ), self._added(saved)

    def _metrics(self) -> dict[str, Column]:
        source_filters = [F.col("_turn") == i for i in range(len(self._sources))]
        copies = [
            F.zeroifnull(F.sum(F.when(cond, F.col(f"_copies_{i}"))))
            for i, cond in enumerate(source_filters)
        ]
        return {
            "rows": F.array(*map(F.count_if, source_filters)),
            "copies": F.array(*copies),
        }

    def _added(self, saved: WriteResult) -> InsertCounts:
        row_counts, copy_counts = (
            dict(zip(self._sources, saved.metrics[name])) for name in ("rows", "copies")
        )
        return InsertCounts(Counter(row_counts), Counter(copy_counts))
