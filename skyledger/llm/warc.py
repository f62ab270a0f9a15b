"""Build, write and index WARC archive records (ISO 28500)."""

import hashlib
import io
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.batches import batch_by_size
from skyledger.llm.warc_files import (
    BLANK_LINE,
    RECORD_PREFIX,
    read_gzip_segments,
    read_plain_segments,
)
from skyledger.operators.ordered import with_running_aggregates
from skyledger.storage.files import Folder
from skyledger.storage.scratch import Scratch, materialize

RECORD_END = BLANK_LINE.decode()
RECORD_COLUMNS = (
    "offset",
    "length",
    "record_id",
    "url",
    "digest",
    "stored_digest",
    "intact",
)

_SPLIT_SCHEMA = pa.schema(
    dict.fromkeys(("replica", "folder", "file"), "string")
    | dict.fromkeys(("start", "end"), "int64")
)
_SEGMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("replica", "file", "record_id", "url", "digest", "stored_digest"), "string"
    )
    | dict.fromkeys(("member", "offset", "length", "declared"), "int64")
    | {"intact": "bool"}
)
_SEGMENT_BATCH_SIZE = 4096


def response_record(
    record_id: Column, url: Column, html: Column, date: Column
) -> Column:
    """Format a page as a WARC `response` record, without the `RECORD_END` that `write_archives` appends.

    Null HTML gives an empty body and a null URL an empty target URI. URL control characters are stripped.
    """
    block = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"),
        F.coalesce(html, F.lit("")),
    )
    headers = {
        "WARC-Type": F.lit("response"),
        "WARC-Record-ID": F.format_string("<%s>", record_id),
        "WARC-Date": date,
        "WARC-Target-URI": F.regexp_replace(url, r"\p{Cntrl}", ""),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(block, 256)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    header_lines = [
        F.concat_ws("", F.lit(f"{name}: "), value) for name, value in headers.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit(f"{RECORD_PREFIX.decode()}1"), *header_lines),
        F.lit(RECORD_END),
        block,
    )


def write_archives(records_df: DataFrame, path: str, compressed: bool = True) -> None:
    """Write the `record` column as one archive per partition, partitioning the output by any other columns."""
    options = {
        "lineSep": RECORD_END,
        "compression": "gzip" if compressed else "none",
        "zlib.compress.level": "BEST_SPEED",
    }
    partition_columns = [name for name in records_df.columns if name != "record"]
    records_df.write.options(**options).partitionBy(*partition_columns).text(path)


def index_records(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Build an index covering every byte of every file in each replica, including hidden and empty files.

    Each row has `replica`, `file` (relative to the replica folder), `offset`, uncompressed `length`,
    `record_id`, `url`, `digest` (a SHA-256 covering all of the record's bytes) and `intact`. `intact` says
    whether the content block matches its declared length and digest, and is null if the length matches but
    no digest can be verified. Missing headers are null. Non-record data, undecodable byte ranges and empty
    files are indexed like records.

    In a gzip file (`.gz`), the offset is the member's compressed offset plus the record's position within
    the member, and `stored_digest` covers the member's compressed bytes; see `read_gzip_segments`. Files of
    any size are streamed from any file system PyArrow supports, and uncompressed files are read in splits.
    An unreadable file fails the job. Folders without files produce no rows.
    """
    split_bytes, splits = spark._jconf.filesMaxPartitionBytes(), []
    for replica, path in replicas.items():
        folder = Folder(spark, path)
        uri = folder.uri().replace("s3a://", "s3://")
        for file, size, _ in folder.files(recursive=True):
            starts = (
                [0] if _is_gzipped(file) or not size else range(0, size, split_bytes)
            )
            splits += [
                (replica, uri, file, *bounds)
                for bounds in zip(starts, [*starts[1:], size])
            ]
    splits_table = pa.Table.from_pylist(
        [dict(zip(_SPLIT_SCHEMA.names, split)) for split in splits], _SPLIT_SCHEMA
    )
    tasks_by_size = sum(end - start for *_, start, end in splits) // split_bytes
    num_tasks = max(
        min(tasks_by_size, len(splits)), spark.sparkContext.defaultParallelism
    )
    segments_df = (
        spark.createDataFrame(splits_table)
        .repartition(num_tasks)
        .mapInArrow(_index_splits, from_arrow_schema(_SEGMENT_SCHEMA))
    )
    write_result = Scratch(spark).save(
        segments_df, cut_short=F.count_if(F.col("declared") > F.col("length"))
    )
    records_df = (
        _reassemble_records(write_result.rows)
        if write_result.metrics["cut_short"]
        else write_result.rows
    )
    return records_df.select("replica", "file", *RECORD_COLUMNS)


def _index_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        location = {"replica": split.pop("replica"), "file": split["file"], "member": 0}
        for segments in batch_by_size(
            _read_segments(**split), _SEGMENT_BATCH_SIZE, lambda _: 1
        ):
            yield pa.RecordBatch.from_pylist(
                [location | segment for segment in segments], _SEGMENT_SCHEMA
            )


def _read_segments(folder: str, file: str, start: int, end: int) -> Iterator[dict]:
    if not end:
        yield {"offset": 0, "length": 0, "digest": hashlib.sha256().hexdigest()}
        return
    file_system, root = FileSystem.from_uri(folder)
    with io.BufferedReader(
        file_system.open_input_file(f"{root}/{file}"), 8 * 2**20
    ) as stream:
        yield from (
            read_gzip_segments(stream, end)
            if _is_gzipped(file)
            else read_plain_segments(stream, start, end)
        )


def _is_gzipped(file: str) -> bool:
    return file.lower().endswith(".gz")


def _reassemble_records(segments_df: DataFrame) -> DataFrame:
    """Reassemble records that were split at a record prefix inside their content block, as in a nested WARC.

    A declared length is trusted only if it ends on a segment boundary, so a corrupt length does not absorb
    other records.
    """
    member_keys = ["replica", "file", "member"]
    offset = F.col("offset")
    members_df = segments_df.where(F.isnull("digest"))
    segments_df = segments_df.where(F.isnotnull("digest"))
    first_segment_columns = ("record_id", "url", "declared", "stored_digest", "intact")
    segment_ends_df = segments_df.select(
        *member_keys,
        (offset + F.col("length")).alias("end"),
        F.lit(True).alias("believed"),
    )
    declared_end = offset + F.coalesce("declared", "length")
    validated_df = segments_df.withColumn("end", declared_end).join(
        segment_ends_df, [*member_keys, "end"], "left"
    )
    record_span = F.when(
        F.col("believed"), F.struct("end", (-offset).alias("earliness"))
    )
    spans_df = with_running_aggregates(
        validated_df, member_keys, ["offset"], maxima={"claim": record_span}
    )
    is_within_span = offset + F.col("length") <= F.col("claim.end")
    record_offset = F.when(is_within_span, -F.col("claim.earliness")).otherwise(offset)
    reassembled_df = spans_df.groupBy(*member_keys, record_offset).agg(
        F.min(offset).alias("offset"),
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct(offset, "digest")))["digest"].alias(
            "digests"
        ),
        *(F.min_by(name, offset).alias(name) for name in first_segment_columns),
    )
    is_single_segment = F.size("digests") == 1
    digest = F.when(is_single_segment, F.col("digests")[0]).otherwise(
        F.sha2(F.array_join("digests", ""), 256)
    )
    intact = F.when(is_single_segment, F.col("intact")).when(
        F.col("declared") != F.col("length"), False
    )
    records_df = reassembled_df.withColumns(
        {"digest": digest, "intact": intact}
    ).select(*members_df.columns)
    return materialize(records_df.union(members_df))
