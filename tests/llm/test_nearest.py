"""Test the pruned nearest-neighbor search against a brute-force reference."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.nearest import (
    TiledSearch,
    VectorBlock,
    quantize,
    prune_candidates,
    top_inner_products,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import get_query_plan, collect_sorted_rows, run_in_duckdb

SCHEMA = "vec_id long, vector array<long>"


def reference_search(query_rows, candidates, k):
    matches = []
    for query_id, query in query_rows:
        scored = [
            (-sum(map(math.prod, zip(query, candidate))), n)
            for n, candidate in candidates
            if n != query_id
        ]
        matches += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(matches)


def _run_search(spark, query_rows, candidates, k, **options):
    dfs = (
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
        for rows in (query_rows, candidates)
    )
    return top_inner_products(*dfs, k, **options)


@pytest.mark.parametrize(("width", "largest"), [(3, 1), (37, 128), (5, 10**9)])
def test_search_over_many_blocks_is_exact(spark, width, largest):
    vectors = np.random.default_rng(width).integers(-largest, largest + 1, (600, width))
    vectors[::3] = vectors[0]
    candidates = list(enumerate(vectors.tolist()))
    matches_df = _run_search(
        spark, candidates[::4], candidates, 7, block_components=100 * width
    )
    assert get_query_plan(matches_df, "simple").count("Exchange") == 3
    assert collect_sorted_rows(matches_df) == reference_search(
        candidates[::4], candidates, 7
    )
    assert not re.search("Cartesian|Broadcast", get_query_plan(matches_df))


def test_prunes_most_tiles_for_clustered_vectors_without_losing_matches(spark):
    rng = np.random.default_rng(0)
    centroids = np.repeat(np.vstack([np.eye(4), -np.eye(4)]) * 100, 4, axis=1).astype(
        int
    )
    candidates = list(
        enumerate(
            (np.tile(centroids, (200, 1)) + rng.integers(-9, 10, (1600, 16))).tolist()
        )
    )
    dfs = (
        spark.createDataFrame(rows, SCHEMA) for rows in (candidates[::3], candidates)
    )
    search = TiledSearch(*dfs, 3, (8, 2), block_components=16 * 25)
    tiles = search.needed_tiles()
    assert tiles.count() < 0.5 * 22 * 64
    expected = {
        (query_id, *match)
        for query_id, _, *match in reference_search(candidates[::3], candidates, 3)
    }
    assert expected <= set(collect_sorted_rows(search.matches(tiles)))


def test_no_duplicate_or_missing_pairs_when_tile_bounds_are_equal(spark):
    candidates = [(n, [2, 1]) for n in range(60)]
    dfs = (
        spark.createDataFrame(rows, SCHEMA) for rows in (candidates[::5], candidates)
    )
    actual = collect_sorted_rows(
        TiledSearch(*dfs, 3, (2,), block_components=2 * 10).contenders()
    )
    assert len(set(actual)) == len(actual) == 12 * 6 * 3
    assert {
        (query_id, *match)
        for query_id, _, *match in reference_search(candidates[::5], candidates, 3)
    } < set(actual)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [0, 0, 0]),
        (3, [-1]),
        (4, []),
        (5, [3, 2, 1]),
        (-6, [3, 2, 1]),
    ]
    invalid_rows = [(None, [9, 9, 9]), (7, None), (8, [9, None, 9])]
    candidates = valid_rows + valid_rows[:1]
    matches_df = _run_search(
        spark, candidates + invalid_rows, candidates + invalid_rows, 20
    )
    assert collect_sorted_rows(matches_df) == reference_search(
        valid_rows, candidates, 20
    )


@pytest.mark.parametrize(
    ("asked", "offered"), [([], []), ([(1, [1])], []), ([], [(1, [1])])]
)
def test_empty_tables(spark, asked, offered):
    assert collect_sorted_rows(_run_search(spark, asked, offered, 3)) == []


def test_supports_large_values_unless_top_k_score_overflows(spark):
    candidates = list(
        enumerate(
            [[64, 0, 0], [2**40, 0, 0], [33, 0, 0], [0, 2**100, 0], [-(2**40), 0, 7]]
        )
    )
    as_doubles = [(n, list(map(float, vector))) for n, vector in candidates]
    vectors_df = spark.createDataFrame(as_doubles, "vec_id long, vector array<double>")
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 3)
    ) == reference_search(candidates, candidates, 3)
    with pytest.raises(Exception, match="exceeds 64 bits"):
        top_inner_products(vectors_df, vectors_df, 4).collect()


def test_quantize_handles_edge_case_values(spark):
    values = [[-0.01, 0.999, math.nan, math.inf, None, -(2.0**100)]]
    df = spark.createDataFrame([values, [None]], "embedding array<float>")
    expected = [-1, 63, None, None, None, -(2**106)]
    assert collect_sorted_rows(df.select(quantize(F.col("embedding"), 64))) == [
        (None,),
        (expected,),
    ]


def test_finer_resolutions_prune_more_without_losing_matches():
    vectors = np.random.default_rng(0).integers(-3, 4, (500, 64)).cumsum(axis=1)
    table = pa.table({"vec_id": range(500), "vector": vectors.tolist()})
    all_indices = np.arange(500)
    scores = vectors @ vectors.T
    tenth_best, counts = np.sort(scores)[:, -10], []
    for lengths in ([32], [32, 8], [32, 8, 2]):
        block = VectorBlock(table, 64, lengths)
        candidate_pairs = set(
            zip(*prune_candidates(block, all_indices, block, all_indices, tenth_best))
        )
        assert candidate_pairs >= set(zip(*np.nonzero(scores >= tenth_best[:, None])))
        counts.append(len(candidate_pairs))
    assert scores.size / 5 > counts[0] > counts[1] > counts[2]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_in_duckdb(queries.NEAREST_EMBEDDINGS_SQL, sample_dir)[1]
    assert collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir)) == sorted(
        expected
    )
