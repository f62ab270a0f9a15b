"""Tests for shard balance, contiguous slots and determinism, including a hot key with a third of the rows."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from skyledger.llm.sharding import SplitConfig, assign_shards, text_size, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, get_query_plan, collect_sorted_rows


def _run_assign_shards(docs_df, num_shards, **options):
    return assign_shards(
        docs_df,
        num_shards,
        text_size(),
        F.col("text"),
        F.col("doc_id"),
        SplitConfig(**options),
    )


def _validate_assignment(assigned_df, rows):
    """Assert that every row is assigned and slots are contiguous, then return the collected rows."""
    actual = collect_sorted_rows(assigned_df, "doc_id", "text", "shard", "slot")
    slots_by_shard = defaultdict(list)
    assert [row[:2] for row in actual] == sort_rows(rows)
    for *_, shard, slot in actual:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return actual


def test_balances_shards_under_skew_and_colocates_small_groups(spark):
    rng = random.Random(3)
    duplicated_texts = [
        f"{n} {generate_text(n, rng.randint(1, 20))}" for n in range(1500)
    ] * 2
    rows = [
        *enumerate(duplicated_texts + [generate_text(1, 10)] * 3000),
        *[(None, generate_text(2, 10))] * 3000,
    ]
    assigned_df = _run_assign_shards(documents(spark, rows), 8)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for _, text, shard, _ in _validate_assignment(assigned_df, rows):
        shard_sizes[shard] += len(text.encode()) + 1
        shards_by_text[text].add(shard)
    assert sorted(shard_sizes) == list(range(8))
    assert (
        max(abs(8 * size / shard_sizes.total() - 1) for size in shard_sizes.values())
        <= 2 / 128
    )
    assert all(len(shards_by_text[text]) == 1 for text in duplicated_texts)
    assert not re.search(
        "Python|Pandas|InArrow|SinglePartition", get_query_plan(assigned_df)
    )


def test_groups_spanning_many_ranges_stay_intact_and_match_sequential_reference(spark):
    rows = list(enumerate(f"text {n}" for n in range(70) for _ in range(20 + n % 9)))
    docs_df = documents(spark, rows)
    hash_col = F.xxhash64("text", F.lit(0)).alias("place")
    groups = (
        docs_df.groupBy("text", hash_col)
        .agg(F.sum(text_size()).alias("size"))
        .collect()
    )
    total_size = sum(group.size for group in groups)
    cumulative_size = 0
    expected = set()
    for group in sorted(groups, key=lambda group: group.place % 2**64):
        expected.add(
            (group.text, int((cumulative_size + group.size / 2) * 4 / total_size))
        )
        cumulative_size += group.size
    assert {
        (text, shard)
        for _, text, shard, _ in _validate_assignment(
            _run_assign_shards(docs_df, 4), rows
        )
    } == expected


def test_subdividing_ranges_compensates_for_undersampling(spark):
    rows = [(n, f"{n:09}") for n in range(1200)]
    assigned_df = _run_assign_shards(
        documents(spark, rows), 3, ranges_per_shard=40, samples_per_range=1
    )
    assert all(
        abs(count - 400) <= 20
        for count in Counter(
            row[2] for row in _validate_assignment(assigned_df, rows)
        ).values()
    )


def test_edge_case_assignment_is_independent_of_partitioning(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    assigned_df = _run_assign_shards(docs_df, 8)
    assert assigned_df.columns == docs_df.columns
    assert _validate_assignment(assigned_df, EDGE_CASE_ROWS) == _validate_assignment(
        _run_assign_shards(docs_df.coalesce(1), 8), EDGE_CASE_ROWS
    )


def test_written_shards_contain_every_document(spark, tmp_path):
    rows = [(n, generate_text(n, 10)) for n in range(200)] + [(None, None)]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 3)
    _validate_assignment(spark.read.parquet(str(tmp_path / "shards")), rows)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_empty_table(spark):
    assert collect_sorted_rows(_run_assign_shards(documents(spark, []), 8)) == []
