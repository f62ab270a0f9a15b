"""Test encoding via the chunk lookup table against SentencePiece's encoding of full texts."""

import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm import pieces
from skyledger.llm.pieces import PieceModel, decode, encode
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted_rows, settings


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def _compute_expected_rows(model, rows):
    processor = model.processor()
    encoded = [
        (doc_id, processor.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    return sort_rows((doc_id, ids, processor.decode(ids)) for doc_id, ids in encoded)


def _round_trip(docs, model, **options):
    rows = collect_sorted_rows(
        encode(docs, model, **options).withColumn("text", decode(F.col("ids"), model))
    )
    assert rows == collect_sorted_rows(encode(docs, model, round_trip=True, **options))
    return rows


def test_token_ids_and_decoded_texts_match_sentencepiece(spark, model):
    rng = random.Random(2)
    parts = [
        *"    ▁\n\r\t;{}é😀ﬁＡ\x00",
        "the",
        "ing",
        "<s>",
        "</s>",
        "<0x0A>",
        "12",
        " " * 17,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(1500)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "▁", "a ", " a", "a" + " " * 1000], 100),
    ]
    assert _round_trip(
        with_clashing_columns(documents(spark, rows)), model
    ) == _compute_expected_rows(model, rows)


def test_small_blocks_and_full_chunk_table_do_not_affect_output(
    spark, model, monkeypatch
):
    rows = [(n, generate_text(n, n % 40, "cc")) for n in range(300)]
    monkeypatch.setattr(pieces, "_TABLE_CHUNKS", 10)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        result = _round_trip(documents(spark, rows), model, block_bytes=2000)
    assert result == _compute_expected_rows(model, rows)
    assert [(doc_id, text) for doc_id, _, text in result] == rows


def test_bucket_count_scales_with_input_size_beyond_shuffle_partitions(
    spark, model, monkeypatch, tmp_path
):
    rows = [(n, generate_text(n, n % 40, "cc")) for n in range(300)]
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    stored_bytes = sum(file.stat().st_size for file in tmp_path.glob("docs/*.parquet"))
    monkeypatch.setattr(pieces, "_STORED_BYTES_PER_BUCKET", stored_bytes // 7)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert pieces._bucket_count(docs, 2) == 7
        assert _round_trip(docs, model) == _compute_expected_rows(model, rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_chunks(spark, model, rows):
    assert _round_trip(documents(spark, rows), model) == _compute_expected_rows(
        model, rows
    )


def test_preserves_passthrough_columns(spark, model):
    docs = with_clashing_columns(documents(spark, [(1, "a", None, "web")]))
    encoded_df = encode(docs, model, keep=("lang", "source", "kept", "ids"))
    assert collect_sorted_rows(encoded_df) == [
        (None, "web", "extra", model.processor().encode("a", add_eos=True))
    ]


def test_decodes_null_and_empty_arrays(spark, model):
    ids_df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert collect_sorted_rows(ids_df.select(decode(F.col("ids"), model))) == [
        (None,),
        ("",),
    ]


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, model):
    # Patch one piece in the serialized model, preserving its byte length.
    invalid_model = PieceModel(
        model.proto.replace("▁because".encode(), "bec▁ause".encode())
    )
    with pytest.raises(ValueError, match="cross a whitespace marker"):
        encode(documents(spark, []), invalid_model)
