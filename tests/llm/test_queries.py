"""Test the built-in jobs on a realistic sample against reference implementations and held-out labels."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from skyledger.llm.pieces import PieceModel
from tests.llm.test_host_quality import reference_quality_metrics
from tests.llm.test_pii import REFERENCE_DETECTORS, reference_seeds
from tests.llm.test_simhash import reference_connected_components


def _read_rows_by_doc_id(sample_dir, table):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
    }


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def labels(sample_dir):
    return _read_rows_by_doc_id(sample_dir, "labels")


@pytest.fixture(scope="module")
def run(spark, sample_dir):
    """Return a function that runs a job and pairs each document with its single output row."""
    docs = _read_rows_by_doc_id(sample_dir, "documents")

    def run_job(job):
        rows = job(spark, sample_dir).collect()
        assert sorted(row.doc_id for row in rows) == sorted(docs)
        return [(docs[row.doc_id], row) for row in rows]

    return run_job


def test_personal_data_spans(run):
    for doc, row in run(queries.personal_data_spans):
        seeds = reference_seeds(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in seeds]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in seeds) for kind in REFERENCE_DETECTORS
        ]
        assert row.base_sha256 == _sha256(",".join(serialized_spans))
        assert row.spans.split(",")[: len(serialized_spans)] == serialized_spans


def test_simhash_components(run):
    results = run(queries.simhash_components)
    groups = reference_connected_components(
        (doc["doc_id"], doc["text"]) for doc, _ in results
    )
    expected = {
        (doc_id, f"{simhash % 2**64:016x}", min(group)[0])
        for group in groups
        for doc_id, simhash in group
    }
    assert {tuple(row) for _, row in results} == expected


def test_host_quality_verdicts(run, labels):
    confusion_matrix = Counter()
    for doc, row in run(queries.host_quality_verdicts):
        assert row[1:7] == reference_quality_metrics(doc["text"])
        if row.doc_id in labels and not row.base_failed:
            confusion_matrix[labels[row.doc_id]["quality"], row.kept] += 1
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_language_predictions(run):
    results = run(queries.language_predictions)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for _, row in results
    )
    is_correct = [row.lang_pred == doc["lang"] for doc, row in results if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_piece_round_trip(run):
    processor = PieceModel.load().processor()
    for doc, row in run(queries.piece_round_trip):
        ids = processor.encode(doc["text"], add_eos=True)
        assert row[1:] == (
            len(ids),
            _sha256(" ".join(map(str, ids))),
            _sha256(processor.decode(ids)),
        )


def test_shard_assignment(run):
    shard_sizes = Counter()
    for doc, row in run(queries.shard_assignment):
        data = doc["text"].encode()
        assert (*row[1:4], row.grown_shard) == (
            len(data) + 1,
            zlib.crc32(data),
            "bytes",
            None,
        )
        shard_sizes[row.shard] += row.size
    assert [shard_sizes[shard] for shard in range(8)] == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=0.1
    )


def test_source_mix(run):
    rows = [row for _, row in run(queries.source_mix)]
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    assert all(
        abs(words - key[1]) <= max(row.size for row in rows) / 2
        for key, words in sampled_words.items()
    )


def test_toxicity_scores(run, labels):
    rows = [row for _, row in run(queries.toxicity_scores)]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out = [
        (row.score, labels[row.doc_id]["toxic"])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    correctly_ranked = [
        pos_score > neg_score
        for pos_score, toxic in held_out
        if toxic
        for neg_score, other_toxic in held_out
        if not other_toxic
    ]
    assert sum(correctly_ranked) >= 0.9 * len(correctly_ranked)
