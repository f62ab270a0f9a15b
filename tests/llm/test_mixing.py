"""Test source targets against a reference allocation, quota splitting across shards, and the mixed output."""

import random
import re
import statistics
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from skyledger.llm import mixing
from skyledger.llm.documents import document_key
from skyledger.llm.mixing import (
    ShardLayout,
    plan_mix,
    split_quotas,
    weights_by_name,
    round_robin_weights,
    with_shard_positions,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, get_query_plan, collect_sorted_rows


def _count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes, weights, total):
    shares = {
        name: total * weight / sum(weights.values()) for name, weight in weights.items()
    }
    capped = {
        name: 2 * sizes[name]
        for name, share in shares.items()
        if share > 2 * sizes[name]
    }
    uncapped_weights = {
        name: weight for name, weight in weights.items() if name not in capped
    }
    return (
        capped
        | reference_targets(sizes, uncapped_weights, total - sum(capped.values()))
        if capped
        else shares
    )


def _ticket_hash(source, ticket, *int_values):
    """Compute Spark's signed `xxhash64` of a string, a long and integers, seeding each hash with the previous one."""
    state = 42
    for value in (
        source.encode(),
        struct.pack("<q", ticket),
        *(struct.pack("<i", n) for n in int_values),
    ):
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def reference_split(quotas, shards, seed, level=0):
    if len(shards) == 1:
        return [(shards[0], source, quota) for source, quota in quotas.items()]
    tickets = [
        (source, ticket) for source, quota in quotas.items() for ticket in range(quota)
    ]
    tickets.sort(key=lambda ticket: _ticket_hash(*ticket, shards[0], level, seed))
    midpoint = len(shards) // 2
    left_quotas = Counter(
        source for source, _ in tickets[: len(tickets) * midpoint // len(shards)]
    )
    left_rows = reference_split(left_quotas, shards[:midpoint], seed, level + 1)
    return left_rows + reference_split(
        quotas - left_quotas, shards[midpoint:], seed, level + 1
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    counts = {"B": 5, "a": 400, "b": 150, "\uffff": 200, "😀": 60, "🙂": 90, None: 250}
    sources = [name for name, count in counts.items() for _ in range(count)]
    return [
        (n, generate_text(n, rng.randint(1, 40)), None, source)
        for n, source in enumerate(sources)
    ]


def _build_mix_plan(docs):
    return plan_mix(
        docs,
        round_robin_weights([3, 1, 2]),
        1.5,
        2,
        ShardLayout(shard_words=8000, blocks_per_shard=30),
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return _build_mix_plan(documents(spark, rows))


def test_source_totals_are_within_half_a_document_of_targets(mix, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += _count_words(text)
    targets = reference_targets(
        sizes, dict(zip(sizes, [3, 1, 2] * 3)), 1.5 * sizes.total()
    )
    allocations = mix.accounts().collect()
    assert sorted(row[:2] for row in allocations) == [
        (row[0], _count_words(row[1])) for row in rows
    ]
    for row in allocations:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = targets[row.source] / sizes[row.source]
        assert row.taken / row.size in {int(epochs), min(int(epochs) + 1, 2)}
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 20 for source, target in targets.items()
    )


def test_shards_contain_planned_documents_in_shuffled_order(spark, mix, rows):
    mixed_df = mix.documents(documents(spark, rows))
    actual = mixed_df.select(
        "doc_id", "source", F.spark_partition_id().alias("shard")
    ).collect()
    expected_counts = {
        row.doc_id: row.taken // row.size
        for row in mix.accounts().where("taken > 0").collect()
    }
    assert Counter(row.doc_id for row in actual) == expected_counts
    shard_sizes = Counter(row.shard for row in actual)
    assert len(shard_sizes) == mix.shards == 5 and max(
        shard_sizes.values()
    ) < 1.5 * min(shard_sizes.values())
    assert sum(a.source != b.source for a, b in zip(actual, actual[1:])) > 0.6 * len(
        actual
    )
    assert not re.search("Python|Pandas|InArrow", get_query_plan(mixed_df))


def test_planned_positions_match_written_shards(spark, mix, rows, tmp_path):
    mix.documents(documents(spark, rows)).write.parquet(str(tmp_path / "mix"))
    written = collect_sorted_rows(
        with_shard_positions(spark.read.parquet(str(tmp_path / "mix"))),
        "doc_id",
        "shard",
        "position",
    )
    allocations = mix.accounts().where("taken > 0").collect()
    planned = [
        (row.doc_id, *map(int, location.split(":")))
        for row in allocations
        for location in row.places.split(",")
    ]
    assert written == sorted(planned)
    shard_sources = {(shard, rows[doc_id][3]) for doc_id, shard, _ in written}
    assert shard_sources <= set(collect_sorted_rows(mix.quotas, "shard", "source"))


def test_mix_is_deterministic_across_partitioning_and_join_strategies(
    spark, mix, rows, without_broadcasts
):
    docs = documents(spark, rows[::-1]).coalesce(1)
    assert (
        _build_mix_plan(docs).documents(docs).collect() == mix.documents(docs).collect()
    )


def test_split_quotas_preserves_totals_and_samples_without_replacement(spark):
    quotas_df = spark.range(400).select(
        F.col("id").alias("source"), F.lit(30).alias("quota")
    )
    by_source = Counter()
    by_shard = Counter()
    first_shard_quotas = [0] * 400
    for shard, source, quota in collect_sorted_rows(split_quotas(quotas_df, 7, seed=1)):
        by_source[source] += quota
        by_shard[shard] += quota
        first_shard_quotas[source] += quota * (shard == 0)
    assert set(by_source.values()) == {30}
    assert sorted(by_shard) == list(range(7)) and set(by_shard.values()) == {1714, 1715}
    assert statistics.variance(first_shard_quotas) == pytest.approx(
        30 * (1 / 7) * (6 / 7), rel=0.2
    )


@pytest.mark.parametrize("shards", [1, 8, 11])
def test_split_quotas_matches_recursive_reference(spark, shards):
    quotas = Counter({"hot": 500, "b": 70, "é": 9, "lone": 1})
    quotas_df = spark.createDataFrame(list(quotas.items()), "source string, quota long")
    assert collect_sorted_rows(split_quotas(quotas_df, shards, seed=5)) == sort_rows(
        reference_split(quotas, range(shards), 5)
    )


def test_shard_block_counts_match_quotas(spark, mix, rows):
    blocks_by_source = dict(collect_sorted_rows(mix.sources, "source", "blocks"))
    mixed_df = mix.documents(documents(spark, rows))
    assignments = mixed_df.select(
        F.spark_partition_id(), "source", F.xxhash64(document_key(), F.lit(0))
    ).collect()
    sampled_blocks = {
        (shard, source, doc_hash % blocks_by_source[source], copy_index)
        for (shard, source, doc_hash), count in Counter(assignments).items()
        for copy_index in range(count)
    }
    block_counts = Counter(block[:2] for block in sampled_blocks)
    quotas = Counter(
        {(row.shard, row.source): row.quota for row in mix.quotas.collect()}
    )
    assert block_counts <= quotas
    # Only a source's last block can be empty, because it is truncated at the target.
    assert set(
        Counter(source for _, source in (quotas - block_counts).elements()).values()
    ) <= {1}


def test_split_seed_changes_positions_but_not_sampled_documents(
    spark, mix, rows, monkeypatch
):
    monkeypatch.setattr(
        mixing,
        "split_quotas",
        lambda quotas, shards, _: split_quotas(quotas, shards, 99),
    )
    original, reseeded = (
        sorted(plan.accounts().collect())
        for plan in (mix, _build_mix_plan(documents(spark, rows)))
    )
    assert [row.taken for row in original] == [row.taken for row in reseeded]
    assert sum(a.places != b.places for a, b in zip(original, reseeded)) > len(rows) / 2


def test_handles_edge_case_rows_and_source_dominated_by_one_row(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(70, "a b", None, "hot")] * 500,
        (71, "", None, "void"),
        (72, "a", None, "unwanted"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    mix = plan_mix(docs, weights_by_name({None: 99, "hot": 1, "void": 5}), 1.0, 2)
    allocations = mix.accounts().collect()
    assert sort_rows(row[:2] for row in allocations) == sort_rows(
        (row[0], _count_words(row[1])) for row in rows
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in allocations)
    targets = dict(collect_sorted_rows(mix.sources, "source", "target"))
    assert targets["void"] == targets["unwanted"] == 0
    assert (
        abs(
            sum(row.taken for row in allocations if row.source == "hot")
            - targets["hot"]
        )
        <= 1
    )
    mixed_rows = collect_sorted_rows(mix.documents(docs))
    assert set(mixed_rows) <= set(collect_sorted_rows(docs))
    assert sum(_count_words(row[1]) for row in mixed_rows) == sum(
        row.taken for row in allocations
    )


def test_source_with_mostly_empty_texts_is_balanced_across_shards(spark):
    docs = documents(
        spark, [(n, "" if n % 1000 else "word", None, "hollow") for n in range(4000)]
    )
    mix = plan_mix(
        docs, weights_by_name({"hollow": 1}), 2.0, 2, ShardLayout(shard_words=2000)
    )
    shard_sizes = dict(
        collect_sorted_rows(mix.documents(docs).groupBy(F.spark_partition_id()).count())
    )
    assert len(shard_sizes) == 4 and max(shard_sizes.values()) < 1.5 * min(
        shard_sizes.values()
    )
    assert collect_sorted_rows(mix.accounts().agg(F.sum("taken"))) == [(8,)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    mix = _build_mix_plan(docs)
    assert collect_sorted_rows(mix.accounts()) == [(1, 0, 0, 0.0, 0, None, "")] * len(
        rows
    )
    assert collect_sorted_rows(mix.documents(docs)) == []
