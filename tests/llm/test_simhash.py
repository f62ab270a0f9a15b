"""Tests for SimHash fingerprints, the grid join and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from skyledger.llm.simhash import (
    close_pairs,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
    popcount_cell,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, get_query_plan, collect_sorted_rows


def _to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def _hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return _to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_connected_components(rows):
    """Return connected components as lists of `(doc_id, fingerprint)`, linking rows within Hamming distance 2."""
    groups = []
    for doc_id, text in rows:
        simhash = plain_fingerprint(text)
        linked_groups = [
            group
            for group in groups
            if any(_hamming_distance(simhash, other) <= 2 for _, other in group)
        ]
        groups = [group for group in groups if group not in linked_groups] + [
            sum(linked_groups, [(doc_id, simhash)])
        ]
    return groups


def _min_doc_id(group):
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


@pytest.fixture(scope="module")
def corpus():
    """Return rows and their expected groups: edge cases, sliding-window texts and a hot text (a third of the rows)."""
    words = generate_text(7, 1200).split()
    sliding_window_rows = [(300 - n, " ".join(words[n : n + 1000])) for n in range(120)]
    rows = [
        *EDGE_CASE_ROWS,
        *sliding_window_rows,
        *((n, generate_text(8).upper()) for n in range(400, 470)),
        (-5, generate_text(8)),
    ]
    return rows, reference_connected_components(rows)


def test_groups_match_brute_force_reference(spark, corpus, without_broadcasts):
    rows, groups = corpus
    assert any(
        _hamming_distance(a, b) > 2
        for group in groups
        for (_, a), (_, b) in combinations(group, 2)
    )
    expected = [
        (doc_id, simhash, _min_doc_id(group))
        for group in groups
        for doc_id, simhash in group
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
    ) == sort_rows(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark, corpus):
    rows, groups = corpus
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_rows = collect_sorted_rows(drop_near_duplicates(docs_df))
    assert [row[:1] for row in deduplicated_rows] == sort_rows(
        (_min_doc_id(group),) for group in groups
    )
    assert set(deduplicated_rows) <= set(collect_sorted_rows(docs_df))


@pytest.mark.parametrize(("max_distance", "segments"), [(1, 8), (2, 32), (3, 16)])
def test_grid_join_finds_all_pairs_within_max_distance(spark, max_distance, segments):
    rng = random.Random(segments)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]

    def generate_flip_mask():
        return sum(
            1 << bit for bit in rng.sample([0, 1, 2, 3, 30, 62, 63], rng.randint(0, 4))
        )

    fingerprints = sorted(
        {
            _to_signed_int64(centre ^ generate_flip_mask())
            for centre in centres
            for _ in range(25)
        }
    )
    fingerprints_df = spark.createDataFrame(
        [(simhash,) for simhash in fingerprints], "fingerprint long"
    )
    cells_df = fingerprints_df.withColumn(
        "cell", popcount_cell(F.col("fingerprint"), segments)
    )
    pairs_df = close_pairs(cells_df, max_distance, segments)
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if _hamming_distance(a, b) <= max_distance
    ]
    assert collect_sorted_rows(pairs_df.distinct()) == expected
    assert not re.search("Cartesian|Broadcast", get_query_plan(pairs_df))


def test_empty_table(spark):
    assert collect_sorted_rows(drop_near_duplicates(documents(spark, []))) == []


def test_shingles_span_chunk_boundaries_in_long_text(spark):
    padding = " " * 300_000
    texts = [padding.join(generate_text(n, n).split()) for n in range(1, 8)] + [
        padding,
        "x" * 300_000 + " b c d",
    ]
    actual_df = documents(spark, enumerate(texts)).select(
        "doc_id", fingerprint(F.col("text"))
    )
    assert collect_sorted_rows(actual_df) == list(
        enumerate(map(plain_fingerprint, texts))
    )
