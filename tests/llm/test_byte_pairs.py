"""Test fragment-based byte-pair encoding against the `tokenizers` package. All texts are synthetic."""

import hashlib
import json
import os
import random
import struct
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import byte_pairs, queries
from skyledger.llm.byte_pairs import DEFAULT_MODEL, WORD_END, PairModel, decode, encode
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import sort_rows, get_query_plan, collect_sorted_rows

BYTE_MODEL = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| </w> 's 'LL ' don't qzx aaaaa 12 ½ Ⅷ !!! ... _".split(),
    *"e\u0301 \u0301 \u0338 İ ΑΣ ß ǅ 한 \u1100\u1161 漢字 😀 👩\u200d👩 \ufeff \U0001e4d0 \U0010ffff".split(),
    *" \t\n\r\v\f\x00\x1c\x1f\x85\xa0\u180e\u2000\u2028\u3000",
    "  ",
]


def _path(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def _generate_edge_case_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(count)
    ]


def _pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module", params=[DEFAULT_MODEL, BYTE_MODEL])
def models(request):
    return PairModel.load(_path(request.param)), Tokenizer.from_file(
        _path(request.param)
    )


def test_round_trip_matches_reference_on_edge_case_rows(spark, models):
    model, reference = models
    rows = [*EDGE_CASE_ROWS, *enumerate(_generate_edge_case_texts(300), start=100)]
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "encoded", F.lit("extra")
    )
    encoded_df = encode(docs_df, model, round_trip=True)
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (row[0], ids, reference.decode(ids, skip_special_tokens=False))
        for row, ids in zip(rows, expected_ids)
    ]
    assert collect_sorted_rows(encoded_df, "doc_id", "ids", "decoded") == sort_rows(
        expected
    )
    assert encoded_df.columns == [*docs_df.columns, "decoded"]


@pytest.mark.parametrize("longest", [3, 64])
def test_small_batches_match_reference_on_edge_cases_and_all_unicode_planes(
    models, monkeypatch, longest
):
    model, reference = models
    monkeypatch.setattr(byte_pairs, "_CHUNKS_AT_ONCE", 5000)
    monkeypatch.setattr(byte_pairs, "_LONGEST_SIDE_BY_SIDE", longest)
    code_points = [
        cp
        for cp in (*range(0x400), *range(0, 0x110000, 89))
        if not 0xD800 <= cp < 0xE000
    ]
    texts = [
        *_generate_edge_case_texts(2000),
        "".join(f"a{chr(cp)}1 .{chr(cp)} " for cp in code_points),
    ]
    expected = [
        _pack_token_ids(reference.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert model.encoded(map(str.encode, texts)) == expected
    assert (model.encoded([]), model.encoded([b""])) == ([], [b""])


def test_splits_words_exactly_at_byte_pairs_absent_from_all_tokens(models):
    model, reference = models
    tokens = "\n".join(token.removesuffix("</w>") for token in reference.get_vocab())
    word = b"the7qQing!~zzx"
    (fragments,) = model.fragments(pa.array([word])).to_pylist()
    parts = [fragment.removesuffix(WORD_END).decode() for fragment in fragments]
    assert b"".join(fragments) == word + WORD_END and 1 < len(parts) < len(word)
    assert not any(left[-1] + right[0] in tokens for left, right in pairwise(parts))
    assert all(a + b in tokens for part in parts for a, b in pairwise(part))
    assert (
        model.merged(pa.array(fragments)).flatten()
        == model.merged(pa.array([word + WORD_END])).flatten()
    )


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_model_round_trips_without_shuffle(spark, tmp_path, packed):
    model = PairModel.load(_path(BYTE_MODEL))
    documents(spark, EDGE_CASE_ROWS).write.parquet(str(tmp_path / "docs"))
    decoded_df = decode(
        encode(spark.read.parquet(str(tmp_path / "docs")), model, packed), model
    )
    assert collect_sorted_rows(decoded_df, "decoded") == sort_rows(
        (text or "",) for _, text in EDGE_CASE_ROWS
    )
    assert "Exchange" not in get_query_plan(decoded_df)


def test_decode_handles_invalid_ids_and_empty_input(spark, models):
    model, reference = models
    rows = [(1, [500, None, -1, 10**6, 160, 49407]), (2, None), (3, [])]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"), model
    )
    expected_text = reference.decode([500, 160, 49407], skip_special_tokens=False)
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (1, expected_text),
        (2, ""),
        (3, ""),
    ]
    assert decode(encode(documents(spark, []), model), model).collect() == []


def test_rejects_model_with_bpe_dropout():
    spec = json.loads(Path(_path(DEFAULT_MODEL)).read_text("utf-8"))
    with pytest.raises(ValueError, match="by rank alone"):
        PairModel(json.dumps(spec | {"model": spec["model"] | {"dropout": 0.1}}))


def test_round_trip_job_matches_reference_on_sample_data(spark, sample_dir):
    reference = Tokenizer.from_file(_path(DEFAULT_MODEL))
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            _pack_token_ids(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in payloads),
            )
        )
    assert collect_sorted_rows(
        queries.byte_pair_round_trip(spark, sample_dir)
    ) == sorted(expected)
