"""Test indexing and corruption detection on real WARC files. The pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from itertools import accumulate

from pyspark.sql import functions as F

from skyledger.llm import warc_files
from skyledger.llm.fixity import MerkleTrees, audit, build_trees
from skyledger.llm.queries import replica_findings
from skyledger.llm.warc import index_records, response_record, write_archives
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted_rows, settings

INDEX_SCHEMA = """replica string, file string, offset long, length long, record_id string, url string,
    digest string, stored_digest string, intact boolean"""


def record(name, block=None):
    block = (
        generate_text(name, 30, "cc").encode() + b"\xff\x00" if block is None else block
    )
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        f"WARC/1.0\r\nWARC-Record-ID: <{name}>\r\nWARC-Block-Digest: sha1:{digest}\r\n"
    )
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def _make_gzip_member(data):
    return gzip.compress(data, mtime=0)


def _flip_bit(data):
    return data[:-10] + bytes([data[-10] ^ 1]) + data[-9:]


def _build_index(spark, base_dir, **replicas):
    for replica, files in replicas.items():
        (base_dir / replica).mkdir()
        for name, records in files.items():
            path = base_dir / replica / name
            path.parent.mkdir(exist_ok=True)
            path.write_bytes(
                b"".join(
                    map(_make_gzip_member, records) if name.endswith(".gz") else records
                )
            )
    return index_records(
        spark, {replica: str(base_dir / replica) for replica in replicas}
    )


def test_indexes_record_offsets_and_digests_across_splits(spark, tmp_path):
    records = [
        b"junk",
        *map(record, range(40)),
        record(40, b""),
        record(41, b"x" * 50_000),
    ]
    records += [record(42, record(43) * 2), _flip_bit(record(44)), record(45)[:-20]]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        index_df = _build_index(
            spark, tmp_path, a={"plain.warc": records, "in/packed.warc.gz": records}
        )
    record_ids = [None, *map(str, range(43)), "44", "45"]
    for file, stored_records in {
        "plain.warc": records,
        "in/packed.warc.gz": map(_make_gzip_member, records),
    }.items():
        offsets = accumulate(map(len, stored_records), initial=0)
        expected = list(
            zip(
                offsets,
                map(len, records),
                record_ids,
                [False, *[True] * 42, None, False, False],
            )
        )
        file_index_df = index_df.where((F.col("file") == file) & F.isnotnull("digest"))
        actual = collect_sorted_rows(
            file_index_df, "offset", "length", "record_id", "intact", "digest"
        )
        assert [row[:4] for row in actual] == expected
        assert [row[4] for row in actual[1:43]] == [
            hashlib.sha256(data).hexdigest() for data in records[1:43]
        ]


def test_written_pages_read_back_intact(spark, tmp_path):
    url = F.when(F.col("doc_id") > 3, "https://a.example/\r\nx")
    record_col = response_record(
        F.col("doc_id"), url, F.col("text"), F.lit("2024-01-01T00:00:00Z")
    )
    write_archives(
        documents(spark, EDGE_CASE_ROWS).select(record_col.alias("record")),
        str(tmp_path / "out"),
    )
    index_df = index_records(spark, {"a": str(tmp_path / "out")}).where(
        "length > 0 AND digest IS NOT NULL"
    )
    assert collect_sorted_rows(index_df.groupBy("intact").count()) == [
        (True, len(EDGE_CASE_ROWS))
    ]
    assert set(collect_sorted_rows(index_df, "url")) == {
        (None,),
        ("https://a.example/x",),
    }
    uncompressed_size = sum(
        len(gzip.decompress(path.read_bytes())) for path in tmp_path.glob("out/*.gz")
    )
    assert collect_sorted_rows(index_df.agg(F.sum("length"))) == [(uncompressed_size,)]


def test_audit_traverses_only_mismatched_subtrees(spark, tmp_path):
    files = {f"{i}.warc": [record(100 * i + j) for j in range(30)] for i in range(1, 4)}
    file1, file2, file3 = files.values()
    flipped_files = files | {"1.warc": [*file1[:9], _flip_bit(file1[9]), *file1[10:]]}
    bad_id_record = file1[0].replace(b"<100>", b"<1X0>")
    diverged_files = {
        "1.warc": [bad_id_record, *file1[1:]],
        "2.warc": [*file2[:20], *file2[21:]],
        "3.warc": [*file3, record(7)],
    }
    index_df = _build_index(
        spark,
        tmp_path,
        origin=files,
        same=files,
        flipped=flipped_files,
        worse=diverged_files,
        void={},
    )
    trees = build_trees(index_df, range_bytes=1000, ranges_per_branch=4)
    roots = dict(collect_sorted_rows(trees.roots()))
    assert roots["origin"] == roots["same"] and len(set(roots.values())) == 3

    identical_audit = audit(trees, "origin", ["same"])
    assert (
        identical_audit.mismatches,
        collect_sorted_rows(identical_audit.findings),
    ) == ([0], [])

    bit_flip_audit = audit(trees, "flipped", ["origin"])
    offset_and_length = sum(map(len, file1[:9])), len(file1[9])
    assert bit_flip_audit.mismatches == [1] * 5
    assert collect_sorted_rows(bit_flip_audit.findings) == [
        (
            "origin",
            "1.warc",
            "altered",
            "109",
            None,
            *offset_and_length * 2,
            "primary",
            1,
        )
    ]

    findings_df = audit(trees, "origin", ["flipped", "worse", "void"]).findings
    assert collect_sorted_rows(
        findings_df.where("records > 1"), "finding", "records"
    ) == [("moved", 9)]
    assert collect_sorted_rows(
        findings_df, "replica", "record_id", "finding", "damaged"
    ) == sort_rows(
        [
            ("flipped", "109", "altered", "replica"),
            ("worse", "100", "altered", None),
            ("worse", "220", "missing", None),
            ("worse", "221", "moved", None),
            ("worse", "7", "unexpected", None),
            *(
                ("void", str(100 * i + j), "missing", None)
                for i in range(1, 4)
                for j in range(30)
            ),
        ]
    )


def test_corrupt_content_length_does_not_affect_later_records(spark, tmp_path):
    records = [record(i, b"x" * 1000) for i in range(12)]
    bad_length_record = records[2].replace(b"length: 1000", b"length: 9000")
    mirror_records = [*records[:2], bad_length_record, *records[3:]]
    index_df = _build_index(
        spark, tmp_path, origin={"1.warc": records}, mirror={"1.warc": mirror_records}
    )
    findings_df = audit(build_trees(index_df), "origin", ["mirror"]).findings
    assert collect_sorted_rows(findings_df, "record_id", "finding", "damaged") == [
        ("2", "altered", "replica")
    ]


def test_audit_handles_nulls_and_duplicate_index_rows(spark):
    shared_rows = [("f", 0, 9, "x", None, "aa", None, True), (None,) * 8]
    rows = (
        [("a", *row) for row in shared_rows * 2]
        + [("b", *row) for row in shared_rows]
        + [(None, *shared_rows[0])]
    )
    rows.append(("b", None, 5, *[None] * 6))
    trees = build_trees(
        with_clashing_columns(spark.createDataFrame(rows, INDEX_SCHEMA))
    )
    assert collect_sorted_rows(
        audit(trees, "a", ["b"]).findings, "finding", "replica_offset"
    ) == [("unexpected", 5)]


def test_audit_detects_changes_between_saved_trees(spark, tmp_path):
    for snapshot, digest in (("then", "aa"), ("now", "bb")):
        index_df = spark.createDataFrame(
            [(snapshot, "f", 0, 9, "x", None, digest, None, None)], INDEX_SCHEMA
        )
        build_trees(index_df).save(str(tmp_path / snapshot))
    trees = MerkleTrees.load(spark, str(tmp_path / "then"), str(tmp_path / "now"))
    assert collect_sorted_rows(
        audit(trees, "then", ["now"]).findings, "record_id", "finding"
    ) == [("x", "altered")]


def test_empty_replicas_have_no_roots_or_findings(spark, tmp_path):
    trees = build_trees(_build_index(spark, tmp_path, a={}, b={}))
    assert (
        collect_sorted_rows(trees.roots())
        == collect_sorted_rows(audit(trees, "a", ["b"]).findings)
        == []
    )


def test_every_bit_flip_and_truncation_changes_gzip_segments(monkeypatch):
    def read_segments(data):
        return list(warc_files.read_gzip_segments(io.BytesIO(data), len(data)))

    first, second, third = (_make_gzip_member(record(i)) for i in range(3))
    baseline = read_segments(first + second + third)
    for bit in range(8 * len(second)):
        flipped = (int.from_bytes(second) ^ 1 << bit).to_bytes(len(second))
        before, corrupted, after = read_segments(first + flipped + third)
        assert (before, after, corrupted["offset"]) == (
            baseline[0],
            baseline[2],
            len(first),
        ) and corrupted != baseline[1]
    assert len(
        {repr(read_segments(first + second[:length])) for length in range(len(second))}
    ) == len(second)
    monkeypatch.setattr(warc_files, "_CHUNK_BYTES", 5)
    assert read_segments(first + second + third) == baseline


def test_findings_match_direct_byte_comparison(spark, tmp_path):
    rng = random.Random(0)
    members = [_make_gzip_member(record(i)) for i in range(200)]
    mirror_members = [bytearray(member) for member in members]
    for member in rng.sample(mirror_members[:190:2], 30):
        member[rng.randrange(len(member))] ^= 1 << rng.randrange(8)
    mirror_members[195:] = [mirror_members[195][:50], *[b""] * 4]
    edge_case_files = {"_h.warc": record(1), ".empty": b"", "bad.warc.gz": b"?"}
    replicas = {
        "origin": {"a b.warc.gz": b"".join(members), **edge_case_files},
        "mirror": {
            "a b.warc.gz": b"".join(mirror_members),
            "_h.warc": _flip_bit(record(1)),
        },
    }
    for replica, files in replicas.items():
        (tmp_path / f"{replica} é").mkdir()
        for name, data in files.items():
            (tmp_path / f"{replica} é" / name).write_bytes(data)

    findings = replica_findings(
        spark, {name: str(tmp_path / f"{name} é") for name in replicas}
    ).collect()
    offsets = accumulate(map(len, members), initial=0)
    mismatches = [
        ("a b.warc.gz", offset)
        for offset, origin, mirror in zip(offsets, members, mirror_members)
        if origin != mirror
    ]
    expected = [(".empty", 0), ("_h.warc", 0), *mismatches, ("bad.warc.gz", 0)]
    assert sorted((row.file, row.primary_offset) for row in findings) == expected
    assert {row.damaged for row in findings if row.finding == "altered"} == {"replica"}
    assert sum(row.finding == "missing" for row in findings) == 4 + 2
