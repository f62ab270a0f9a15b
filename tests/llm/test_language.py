"""Test code lengths against a reference PPM coder, and language predictions on held-out texts."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from skyledger.llm import language
from skyledger.llm.language import (
    identify_languages,
    filter_by_language,
    train_languages,
)
from skyledger.llm.sampling import sample_per_label
from skyledger.storage.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted_rows

TRAINING_ROWS = [
    (n, generate_text(n, 60, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 8)
]


def reference_code_length(training_texts, text, order):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""

    def get_byte_contexts(value):
        data = b"\xff" * order + value.encode()
        return [
            ([data[n - k : n] for k in range(order, -1, -1)], data[n])
            for n in range(order, len(data))
        ]

    context_counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair for sample in training_texts for pair in get_byte_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in get_byte_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, None, "nothing"), (91, "", "nothing"), (92, "zzz", None)]
    return train_languages(
        with_clashing_columns(documents(spark, TRAINING_ROWS * 2 + invalid_rows))
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_across_blocks(spark, order, monkeypatch):
    trained_model = train_languages(documents(spark, TRAINING_ROWS), order)
    texts = [
        "",
        "a",
        "漢字 😀\x00",
        *(generate_text(99, 40, lang) for lang in SYLLABLES),
        TRAINING_ROWS[0][1],
    ]
    monkeypatch.setattr(language, "_BLOCK_BYTES", 37)
    for lang, actual in zip(
        trained_model.trees, trained_model.code_lengths(pa.array(texts)).T
    ):
        lang_texts = [text for _, text, label in TRAINING_ROWS if label == lang]
        assert list(actual) == pytest.approx(
            [reference_code_length(lang_texts, text, order) for text in texts]
        )


def test_identifies_held_out_documents_using_full_text(spark, model):
    rows = [
        (n, generate_text(n, 8, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20, 100)
    ]
    rows.append(
        (
            1,
            f"{generate_text(1, 100_000, 'aa')} {generate_text(1, 200_000, 'cc')}",
            "cc",
        )
    )
    assert list(model.trees) == list(SYLLABLES)
    predictions_df = identify_languages(documents(spark, rows), model)
    assert predictions_df.where("lang_pred = lang AND score > 0.99").count() == len(
        rows
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (60, "12 + 34"), (61, "совсем другой язык")]
    docs = with_clashing_columns(documents(spark, rows))
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert (
            0
            <= row.score
            <= (0 if row.lang_pred == "und" else 0.01 if row.doc_id == 61 else 1)
        )
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        row[:2] for row in predictions if row.score >= 0.5
    )


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, generate_text(1), "zz"), (2, generate_text(1), "aa")])
    predictions_df = identify_languages(docs, train_languages(docs))
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score")
        == [("aa", pytest.approx(0.5))] * 2
    )


def test_empty_table(spark, model):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "word"), (2, "12")])
    empty_model = train_languages(empty_df)
    assert collect_sorted_rows(identify_languages(empty_df, model)) == []
    assert (
        collect_sorted_rows(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(filter_by_language(docs, empty_model), "doc_id") == [
        (1,)
    ]


def test_sample_is_bounded_untruncated_and_not_dominated_by_duplicates(spark):
    rows = [(n, f"{max(n, 1000):0100}", "large") for n in range(3000)] + [
        (1, "few", "small"),
        (2, "x", None),
    ]
    rows += [(3, "y" * 20_000, "small"), (4, "z" * 60_000, "long")]
    rows += [(5, f"{n}" * 60_000, "large") for n in range(20)]
    with Scratch(spark) as scratch:
        sample = collect_sorted_rows(
            sample_per_label(documents(spark, rows), "lang", 50_000, scratch)
        )
    assert 500 <= len(sample) - 3 <= 520
    assert [len(text) for label, text in sample if label != "large"] == [
        60_000,
        3,
        20_000,
    ]
    assert set(sample) <= {(lang, text) for _, text, lang in rows if lang}
