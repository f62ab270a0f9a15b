"""Test joining results that are too large to broadcast back to documents. All addresses are synthetic."""

import pytest

from skyledger.llm.documents import wrap_rows, document_key, split_join_candidates
from skyledger.llm.pii import find_personal_data
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.operators import bloom
from skyledger.storage.scratch import Scratch, materialize
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("without_broadcasts")

CLEAN_ROWS = [
    *((i, generate_text(i, 200)) for i in range(600)),
    (None, generate_text(-700)),
    (600, None),
]


def _stored(spark, rows):
    return materialize(with_clashing_columns(documents(spark, rows)))


def _get_shuffle_bytes(plan):
    """Return the total data size, in bytes, of all shuffles in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _get_shuffle_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _get_shuffle_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        _get_shuffle_bytes(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def _assert_clean_texts_not_shuffled(actual_df, expected_df):
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )
    assert actual_df.dtypes == expected_df.dtypes
    shuffle_bytes = _get_shuffle_bytes(actual_df._jdf.queryExecution().executedPlan())
    assert 0 < shuffle_bytes < 0.1 * sum(len(text or "") for _, text in CLEAN_ROWS)


def test_redaction_avoids_shuffling_most_clean_documents(spark):
    doc_ids = [1, 700, 700, None]
    docs_df = _stored(
        spark, CLEAN_ROWS + [(doc_id, "é ann@mail.example") for doc_id in doc_ids]
    )
    expected_df = _stored(
        spark, CLEAN_ROWS + [(doc_id, "é [EMAIL]") for doc_id in doc_ids]
    )
    _assert_clean_texts_not_shuffled(
        find_personal_data(docs_df).redact(docs_df, "n_chars"), expected_df
    )


def test_deduplication_avoids_shuffling_most_unique_documents(spark):
    docs_df = _stored(
        spark,
        [
            *CLEAN_ROWS,
            CLEAN_ROWS[3],
            (700, CLEAN_ROWS[4][1]),
            (None, CLEAN_ROWS[5][1]),
            (None, None),
        ],
    )
    _assert_clean_texts_not_shuffled(
        drop_near_duplicates(docs_df), _stored(spark, CLEAN_ROWS)
    )


@pytest.mark.parametrize(
    ("keys", "capacity", "joined"), [(0, 100, 0), (10, 5, len(CLEAN_ROWS))]
)
def test_bloom_filter_passes_no_rows_when_empty_and_all_when_over_capacity(
    spark, monkeypatch, keys, capacity, joined
):
    monkeypatch.setattr(bloom, "CAPACITY", capacity)
    keyed_df = wrap_rows(documents(spark, CLEAN_ROWS), key=document_key())
    lookup_table = Scratch(spark).save(
        keyed_df.where(f"key.doc_id < {keys}").select("key")
    )
    assert [
        df.count() for df in split_join_candidates(keyed_df, lookup_table, "key")
    ] == [joined, len(CLEAN_ROWS) - joined]
