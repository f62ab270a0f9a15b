"""Test the pipeline stages individually and end to end. The email address in the test data is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from skyledger.llm.pieces import PieceModel
from skyledger.llm.queries import production_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_texts = {n: generate_text(n, 60, ("aa", "bb")[n % 2]) for n in range(40)}
    rows = [
        (n, text, ("aa", "bb")[n % 2], "ab"[n % 2]) for n, text in clean_texts.items()
    ]
    dirty_texts = [
        None,
        "12 34",
        "совсем другой язык",
        clean_texts[0],
        clean_texts[2] + "\n",
        f"{generate_text(77)} ann@mail.example",
    ]
    rows += [(n, text, None, "a") for n, text in enumerate(dirty_texts, 100)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decode = PieceModel.load().processor().decode
    expected = clean_texts | {105: f"{generate_text(77)} [EMAIL]"}
    assert all(
        decode(row.ids) == expected[row.doc_id] and row.n_tokens == len(row.ids)
        for row in result
    )

    def count_by_doc_id(source):
        return Counter(row.doc_id for row in result if row.source == source)

    assert count_by_doc_id("a") == {doc_id: 2 for doc_id in [*range(0, 40, 2), 105]}
    assert list(count_by_doc_id("b").values()) == [1] * 19
    shard_sizes = Counter(row.shard for row in result)
    contiguous_positions = [
        (shard, position)
        for shard in range(8)
        for position in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.position) for row in result) == contiguous_positions


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


def _assert_stage_output(spark, stage_name, docs, expected_rows):
    result_df = STAGES[stage_name](spark, docs, "unused")
    assert result_df.dtypes == docs.dtypes
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        with_clashing_columns(documents(spark, expected_rows))
    )


def test_language_stage_without_labels_keeps_texts_containing_letters(spark, odd_docs):
    rows_with_letters = [
        row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
    ]
    _assert_stage_output(spark, "language_id", odd_docs, rows_with_letters)


def test_deduplication_keeps_one_blank_row_and_one_row_per_text(spark, odd_docs):
    distinct_rows = {row for row in EDGE_CASE_ROWS if (row[1] or "").strip()} - {
        (None, generate_text(50))
    }
    _assert_stage_output(spark, "simhash_dedup", odd_docs, [(0, None), *distinct_rows])


def test_redaction_preserves_rows_without_pii(spark, odd_docs):
    _assert_stage_output(spark, "pii_redaction", odd_docs, EDGE_CASE_ROWS)


def test_single_source_mix_samples_each_row_once_or_twice_as_planned(spark, odd_docs):
    result_df = STAGES["source_mixing"](spark, odd_docs, "unused")
    input_counts = Counter(collect_sorted_rows(odd_docs))
    output_counts = Counter(collect_sorted_rows(result_df))
    assert result_df.dtypes == odd_docs.dtypes
    assert input_counts <= output_counts <= input_counts + input_counts
    allocations = collect_sorted_rows(
        production_mix(odd_docs).accounts(), "doc_id", "places"
    )
    planned_counts = Counter(
        doc_id for doc_id, locations in allocations for _ in locations.split(",")
    )
    assert Counter(row[0] for row in output_counts.elements()) == planned_counts


def test_encoding_stage_returns_token_ids_for_every_row(spark, odd_docs):
    encode = PieceModel.load().processor().encode
    encoded = STAGES["sentencepiece"](spark, odd_docs, "unused").collect()
    expected = [
        (doc_id, tuple(encode(text or "", add_eos=True)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows((row.doc_id, tuple(row.ids)) for row in encoded) == sort_rows(
        expected
    )


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
