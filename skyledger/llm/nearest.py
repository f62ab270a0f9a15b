"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

Split two vectors into segments of length w, with means m and standard deviations s. Their squared
distance is at least the sum of w * ((m - m')² + (s - s')²) over the segments (Hwang, Han and Ahn,
"A fast nearest neighbor search algorithm by nonlinear embedding", 2012). These statistics preserve each
vector's norm, so the same bound implies that the inner product is at most the sum of w * (m m' + s s').
Shorter segments give tighter bounds: a pair is checked from coarse to fine against the query's current
k-th best score, and only pairs that pass every check are scored exactly.

Queries and candidates are sorted by nearest pivot and norm, then split into blocks of bounded size. A tile
pairs a query block with a candidate block and is searched by one task. Each query first gets a score
threshold from its most promising tile. The ranges of the two blocks' statistics give an upper bound for all
pairs in a tile, so tiles that cannot reach any threshold are pruned before the shuffle. The remaining tiles
are searched once each, and the results are merged by query.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skyledger.llm.batches import limit_arrow_batches
from skyledger.llm.documents import attach
from skyledger.operators.dedup import keep_last
from skyledger.operators.evaluation import evaluate_once
from skyledger.operators.ordered import number_rows
from skyledger.storage.scratch import WriteResult, Scratch

# Pivots only affect block assignment, never the results.
_PIVOTS_PER_BLOCK = 4
_MAX_PIVOTS = 512
_BOUND_NAMES = ("low", "high")
_TILE_KEY = ["query_block", "candidate_block"]
_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 2048
_COMPONENT_BATCH_SIZE = 2**18
# While more than this fraction of a batch's pairs remain, a matrix product is cheaper than per-pair bounds.
_DENSITY_THRESHOLD = 0.05
# Tolerance for floating-point rounding in the bounds, relative to the product of the norms.
_BOUND_TOLERANCE = 1e-9
_INT64_LIMITS = np.iinfo(np.int64)
_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(embedding: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x), as a double to avoid overflow; null if not finite."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    return F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x)).when(F.abs(x) < math.inf, x),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    segment_lengths: Sequence[int] = (32, 8, 2),
    block_components: int = 2**21,
) -> DataFrame:
    """Return the top `k` `(query_id, rank, vec_id, score)` rows per query, breaking ties by lower `vec_id`.

    Both inputs need a `vec_id` and an integer `vector`; no other column is read. A query never matches
    its own id, and returns fewer rows if there are too few candidates. Shorter vectors are zero-padded.
    Duplicate candidates are ranked separately, duplicate queries are searched once, and distinct
    queries with the same id share one ranking.

    Rows with a null id, vector or component are dropped, and empty input returns no rows. Components may be
    integer-valued doubles of any magnitude; a score that overflows 64 bits raises an error only if it is in
    the top `k`. Each task holds two blocks of about `block_components` values in memory.
    """
    if k < 1:
        raise ValueError("k must be positive")
    limit_arrow_batches(queries.sparkSession)
    search = TiledSearch(queries, candidates, k, segment_lengths, block_components)
    top_k = _rank_matches(search.contenders()).where(F.col("rank") <= k)
    overflow = F.when(
        F.col("score").isin(_INT64_LIMITS.min, _INT64_LIMITS.max),
        F.raise_error("A score exceeds 64 bits"),
    )
    return top_k.withColumn("score", overflow.otherwise(F.col("score")))


class TiledSearch:
    """Groups valid queries and candidates into blocks by similarity and searches each query's first tile."""

    def __init__(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        k: int,
        segment_lengths: Sequence[int],
        block_components: int,
    ):
        self._spark = queries.sparkSession
        self._k = k
        self._lengths = segment_lengths
        self._scratch = Scratch(self._spark)
        with Scratch(self._spark) as staging:
            staged_queries, staged_candidates = (
                staging.save(df, width=F.max(F.size("vector")))
                for df in (
                    _filter_valid_vectors(queries).distinct(),
                    _filter_valid_vectors(candidates),
                )
            )
            self._width = max(
                staged_queries.metrics["width"] or 1,
                staged_candidates.metrics["width"] or 1,
            )
            rows_per_block = math.ceil(block_components / self._width)
            self._candidate_blocks = max(
                math.ceil(staged_candidates.count / rows_per_block), 1
            )
            min_query_blocks = math.ceil(
                self._spark.sparkContext.defaultParallelism / self._candidate_blocks
            )
            self._query_blocks = max(
                math.ceil(staged_queries.count / rows_per_block), min_query_blocks
            )
            pivots = self._pivots(staged_candidates.rows)
            self._candidates = self._in_blocks(
                staged_candidates, pivots, self._candidate_blocks, "candidate_block"
            )
            self._queries = self._in_blocks(
                staged_queries, pivots, self._query_blocks, "query_block"
            )
        self._tiles = self._scratch.save(self._bounded_tiles()).rows
        # Materialize so that every step sees the same tile when several tie on `promise`.
        self._first_tiles = self._scratch.save(
            keep_last(self._tiles, ["query_block"], "promise")
        ).rows
        initial_top_k = _rank_matches(self.matches(self._first_tiles)).where(
            F.col("rank") <= k
        )
        self._first_best = self._scratch.save(initial_top_k).rows
        self._queries = self._scratch.save(self._with_scores_to_match()).rows

    def contenders(self) -> DataFrame:
        """Return a superset of each query's top k matches, from its first tile and all unpruned tiles."""
        initial_matches = self._first_best.drop("rank")
        remaining = self._scratch.save(
            self.needed_tiles().join(self._first_tiles, _TILE_KEY, "left_anti")
        )
        return (
            initial_matches.unionByName(self.matches(remaining.rows))
            if remaining.count
            else initial_matches
        )

    def needed_tiles(self) -> DataFrame:
        """Return the tiles that could reach the `to_match` threshold of at least one of their queries."""
        min_thresholds = self._queries.groupBy("query_block").agg(
            F.min("to_match").alias("to_match")
        )
        meets_threshold = (F.col("bound") >= F.col("to_match")) | (
            F.col("to_match") == _INT64_LIMITS.min
        )
        return (
            self._tiles.join(min_thresholds, "query_block")
            .where(meets_threshold)
            .select(_TILE_KEY)
        )

    def matches(self, tiles: DataFrame) -> DataFrame:
        """Return each query's top k matches within each of the given tiles."""
        width = self._width
        segment_lengths = self._lengths
        k = self._k
        tile_id = F.col("query_block") * self._candidate_blocks + F.col(
            "candidate_block"
        )
        shuffle_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = min(self._query_blocks * self._candidate_blocks, shuffle_partitions)

        def group_by_tile(
            rows: DataFrame, block_col: str, paired_col: str
        ) -> GroupedData:
            # Encode the paired block ids as one string so they are stored once per block, not once per row.
            pairs = tiles.groupBy(block_col).agg(
                F.concat_ws(",", F.collect_list(paired_col)).alias("partners")
            )
            joined = self._scratch.save(
                attach(rows, self._scratch.save(pairs), block_col, "vec_id")
            ).rows
            exploded = joined.withColumn(
                paired_col, F.explode(F.split("partners", ",").cast("array<long>"))
            )
            keyed = exploded.withColumns(
                {"tile": tile_id, "task": (tile_id % num_tasks).cast("int")}
            )
            return (
                keyed.drop(block_col, paired_col, "partners")
                .repartitionById(num_tasks, "task")
                .groupBy("task", "tile")
            )

        def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
            blocks = (
                VectorBlock(rows, width, segment_lengths)
                for rows in (query_rows, candidate_rows)
            )
            has_thresholds = "to_match" in query_rows.column_names
            return search_block(
                *blocks,
                k,
                (
                    query_rows["to_match"].to_numpy()
                    if has_thresholds
                    else _INT64_LIMITS.min
                ),
            )

        query_groups = group_by_tile(self._queries, "query_block", "candidate_block")
        candidate_groups = group_by_tile(
            self._candidates, "candidate_block", "query_block"
        )
        return query_groups.cogroup(candidate_groups).applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )

    def _bounded_tiles(self) -> DataFrame:
        """Return all tiles with a score upper `bound` and a `promise` estimated from range midpoints."""
        candidate_block = F.explode(
            F.sequence(F.lit(0), F.lit(self._candidate_blocks - 1))
        )
        query_ranges = self._ranges(self._queries, "query_block", "q").withColumn(
            "candidate_block", candidate_block
        )
        tile_ranges = query_ranges.join(
            self._ranges(self._candidates, "candidate_block", "c"), "candidate_block"
        )

        def sum_terms(term: Callable[[Column, Column], Column]) -> Column:
            return F.aggregate(
                F.zip_with("q", "c", term), F.lit(0.0), lambda acc, x: acc + x
            )

        bound = sum_terms(
            lambda q, c: F.greatest(
                *(q[a] * c[b] for a in _BOUND_NAMES for b in _BOUND_NAMES)
            )
        ).alias("bound")
        priority = sum_terms(lambda q, c: (q.low + q.high) * (c.low + c.high)).alias(
            "promise"
        )
        return tile_ranges.select(*_TILE_KEY, bound, priority)

    def _with_scores_to_match(self) -> DataFrame:
        """Add each query's threshold: the k-th best score in its first tile, or the int64 minimum if none."""
        kth_best = self._first_best.where(F.col("rank") == self._k)
        kth_scores = kth_best.selectExpr("query_id AS vec_id", "score AS to_match")
        threshold = F.coalesce("to_match", F.lit(_INT64_LIMITS.min))
        return self._queries.join(kth_scores, "vec_id", "left").withColumn(
            "to_match", threshold
        )

    def _pivots(self, candidates: DataFrame) -> np.ndarray:
        """Sample a few candidates per block as pivots, in greedy nearest-neighbor order from the origin."""
        num_pivots = min(_PIVOTS_PER_BLOCK * self._candidate_blocks, _MAX_PIVOTS)
        sample = (
            candidates.orderBy(F.xxhash64("vec_id", "vector"))
            .limit(num_pivots)
            .toArrow()
        )
        remaining = VectorBlock(sample, self._width, []).vectors.astype(float)
        pivots = [np.zeros(self._width)]
        while len(remaining):
            nearest = np.square(remaining - pivots[-1]).sum(axis=1).argmin()
            pivots.append(remaining[nearest].copy())
            remaining = np.delete(remaining, nearest, axis=0)
        return np.array(pivots)

    def _in_blocks(
        self, vectors: WriteResult, pivots: np.ndarray, num_blocks: int, block_col: str
    ) -> DataFrame:
        """Sort the rows by nearest pivot, then by norm, and split them into equal-sized blocks."""

        @F.arrow_udf("pivot long, norm double")
        def compute_sort_key(rows: pa.Array) -> pa.Array:
            block = VectorBlock(pa.Table.from_struct_array(rows), pivots.shape[1], [])
            nearest = (
                np.square(pivots).sum(axis=1) / 2 - block.vectors @ pivots.T
            ).argmin(axis=1)
            return pa.StructArray.from_arrays([nearest, block.norms], ["pivot", "norm"])

        keyed = self._scratch.save(
            vectors.rows.withColumn(
                "at", compute_sort_key(F.struct("vec_id", "vector"))
            )
        ).rows
        numbered = number_rows(keyed, ["at", "vec_id"], "number", self._scratch).rows
        block_id = F.expr(f"(number - 1) * {num_blocks} div {max(vectors.count, 1)}")
        return numbered.select("vec_id", "vector", block_id.alias(block_col))

    def _ranges(self, rows: DataFrame, block_col: str, output_col: str) -> DataFrame:
        """Compute per-block `low` and `high` bounds of the finest statistics and the rounding tolerance."""
        width = self._width
        finest = [min(self._lengths, default=1)]

        def compute_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id in batch[block_col].unique():
                    block = VectorBlock(
                        pa.table(batch.filter(pc.equal(batch[block_col], block_id))),
                        width,
                        finest,
                    )
                    values = np.column_stack(
                        [*block.statistics, math.sqrt(_BOUND_TOLERANCE) * block.norms]
                    )
                    positions = np.arange(values.shape[1])
                    bounds = [values.min(axis=0), values.max(axis=0)]
                    columns = [pa.repeat(block_id, len(positions)), positions, *bounds]
                    yield pa.record_batch(columns, [block_col, "n", *_BOUND_NAMES])

        partial_ranges = rows.mapInArrow(
            compute_ranges, f"{block_col} long, n long, low double, high double"
        )
        ranges = partial_ranges.groupBy(block_col, "n").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
        return ranges.groupBy(block_col).agg(
            F.sort_array(F.collect_list(F.struct("n", *_BOUND_NAMES))).alias(output_col)
        )


class VectorBlock:
    """Vectors with their ids and norms, and one matrix of segment statistics per resolution."""

    def __init__(self, rows: pa.Table, width: int, segment_lengths: Sequence[int]):
        values = pc.list_flatten(rows["vector"]).to_numpy()
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        self.ids = rows["vec_id"].to_numpy()
        signed_min = min(int(values.min(initial=0)), -int(values.max(initial=0)) - 1)
        dtype = (
            np.min_scalar_type(signed_min)
            if signed_min >= _INT64_LIMITS.min
            else np.float64
        )
        self.vectors = np.zeros((len(rows), width), dtype)
        self.vectors[np.arange(width) < lengths[:, None]] = values
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.statistics = [
            self._statistics(length) for length in sorted(segment_lengths, reverse=True)
        ]

    def _statistics(self, segment_length: int) -> np.ndarray:
        num_vectors, width = self.vectors.shape
        padded = np.pad(self.vectors, ((0, 0), (0, -width % segment_length)))
        segments = padded.reshape(
            num_vectors, padded.shape[1] // segment_length, segment_length
        )
        return math.sqrt(segment_length) * np.hstack(
            [segments.mean(axis=2), segments.std(axis=2)]
        )


def search_block(
    queries: VectorBlock, candidates: VectorBlock, k: int, min_score: np.ndarray | int
) -> pa.Table:
    """Return each query's top `k` matches at or above `min_score`, scanning candidates in growing batches."""
    results = [_MATCH_SCHEMA.empty_table()]
    for offset in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        query_batch = np.arange(
            offset, min(offset + _QUERY_BATCH_SIZE, len(queries.ids))
        )
        thresholds = np.broadcast_to(min_score, len(queries.ids))[query_batch]
        top_k = np.empty((3, 0), np.int64)
        start = 0
        while start < len(candidates.ids):
            end = min(
                start + min(max(start, 2 * k), _CANDIDATE_BATCH_SIZE),
                len(candidates.ids),
            )
            query_idx, candidate_idx = prune_candidates(
                queries, query_batch, candidates, np.arange(start, end), thresholds
            )
            scores = _exact_inner_products(
                queries, query_idx, candidates, candidate_idx
            )
            is_match = (scores >= thresholds[query_idx - offset]) & (
                queries.ids[query_idx] != candidates.ids[candidate_idx]
            )
            top_k = np.hstack(
                [
                    top_k,
                    [
                        query_idx[is_match],
                        candidates.ids[candidate_idx[is_match]],
                        scores[is_match],
                    ],
                ]
            )
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            thresholds[top_k[0, rank == k - 1] - offset] = top_k[2, rank == k - 1]
            top_k, start = top_k[:, rank < k], end
        results.append(
            pa.table([queries.ids[top_k[0]], top_k[1], top_k[2]], schema=_MATCH_SCHEMA)
        )
    return pa.concat_tables(results)


def prune_candidates(
    queries: VectorBlock,
    query_idx: np.ndarray,
    candidates: VectorBlock,
    candidate_idx: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose upper bound meets the query's threshold at every resolution."""
    cutoffs = (
        thresholds
        - _BOUND_TOLERANCE
        * queries.norms[query_idx]
        * candidates.norms[candidate_idx].max()
    )
    levels = list(zip(queries.statistics, candidates.statistics))
    mask = np.ones((len(query_idx), len(candidate_idx)), bool)
    while levels and np.count_nonzero(mask) > _DENSITY_THRESHOLD * mask.size:
        left, right = levels.pop(0)
        mask &= ~(left[query_idx] @ right[candidate_idx].T < cutoffs[:, None])
    row, column = np.nonzero(mask)
    for left, right in levels:
        meets_cutoff = ~(
            _paired_products(
                left, query_idx[row], right, candidate_idx[column], np.float64
            )
            < cutoffs[row]
        )
        row = row[meets_cutoff]
        column = column[meets_cutoff]
    return query_idx[row], candidate_idx[column]


def _paired_products(
    left: np.ndarray,
    rows: np.ndarray,
    right: np.ndarray,
    right_rows: np.ndarray,
    dtype: type,
) -> np.ndarray:
    products = np.empty(len(rows), dtype)
    batch_size = max(_COMPONENT_BATCH_SIZE // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(rows[batch], 0),
            right.take(right_rows[batch], 0),
            dtype=dtype,
            casting="unsafe",
        )
    return products


def _exact_inner_products(
    left: VectorBlock, rows: np.ndarray, right: VectorBlock, right_rows: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, using Python ints clamped to `_INT64_LIMITS` if int64 could overflow."""
    scores = np.empty(len(rows), np.int64)
    fits_int64 = left.norms[rows] * right.norms[right_rows] < 2.0**62
    scores[fits_int64] = _paired_products(
        left.vectors, rows[fits_int64], right.vectors, right_rows[fits_int64], np.int64
    )
    for i in np.flatnonzero(~fits_int64):
        score = sum(
            int(a) * int(b)
            for a, b in zip(left.vectors[rows[i]], right.vectors[right_rows[i]])
        )
        scores[i] = min(max(score, _INT64_LIMITS.min), _INT64_LIMITS.max)
    return scores


def _rank_matches(matches: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_integral = isinstance(rows.schema["vector"].dataType.elementType, IntegralType)
    vector = (
        F.col("vector").cast("array<long>")
        if is_integral
        else quantize(F.col("vector"), 1)
    )
    typed_rows = evaluate_once(rows.select("vec_id", "vector"), whole=vector)
    valid_rows = typed_rows.where(F.forall("whole", F.isnotnull)).select(
        F.col("vec_id").cast("long"), "whole"
    )
    return valid_rows.toDF("vec_id", "vector").dropna()
