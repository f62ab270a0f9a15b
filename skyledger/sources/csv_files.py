"""Readers for raw CSV flight files that map columns by each file's header.

Spark's CSV reader binds columns by position and cannot distinguish a short record from one with empty
fields, so the files are parsed with regular expressions instead. A double-quoted field may contain
commas, line breaks and escaped (doubled) quotes. Backslashes and quotes in the middle of a field are
treated as literal characters.

Both readers return `file_name`, `received_at`, `record_no` (1-based within each file), the 17 feed
columns as strings with missing-value tokens set to null, `malformed`, and `raw_record` (populated only
for malformed records). A record is malformed if its field count differs from the header's, or if it is
one of the lines between an unclosed quote and the end of the file.
"""

import logging
import re
import zlib
from collections.abc import Collection, Sequence
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.temporal import timestamp_ntz_literal
from skyledger.functions.text import null_if_missing
from skyledger.operators.evaluation import evaluate_once
from skyledger.operators.joins import lookup
from skyledger.session import clone_session
from skyledger.sources.csv_splits import UNCLOSED_QUOTE_PATTERN, assemble_records
from skyledger.sources.tables import FEED_COLUMNS
from skyledger.storage.files import Folder, is_hidden, read_parquet
from skyledger.storage.scratch import materialize

WHOLE_FILE_BYTES = 16 * 2**20
CSV_PATTERNS = ("*.csv", "*.csv.gz", "*.csv.bz2")

# Spark's default file open cost is 4 MiB, which would launch one task per 32 files however small they are.
_OPEN_COST_BYTES = 64 * 2**10
_NAMES_PER_BUCKET = 64
_SCAN_SCHEMA = "file_name string, received_at timestamp_ntz, split bigint, value string"

_log = logging.getLogger(__name__)

_QUOTED_PATTERN = r'(?:"[^"]*+"?)*+'
_FIELD_PATTERN = _QUOTED_PATTERN + r"(?:[^,\r\n]++|\r(?!\n))*+"
_COMMA_AND_FIELD_PATTERN = rf",({_QUOTED_PATTERN}[^,]*+)"

# A record cannot start at a leading byte order mark or at the end of a line.
_RECORD_PATTERN = rf"(?!\A\uFEFF|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_documents(files_df: DataFrame) -> DataFrame:
    """Parse CSV files stored one per row as `file_name`, `received_at` and `content`."""
    # Field parsing dominates the cost, so repartition first to spread a large file's records across tasks.
    return _parse_feed_columns(
        _split_documents(files_df).repartition("file_name", "record_no")
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    patterns: Sequence[str] = CSV_PATTERNS,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Read the UTF-8 files matching `patterns` (case-insensitive) and log a warning for each skipped entry.

    `received_at` is the file's modification time in UTC. Uncompressed files up to `whole_file_bytes` are
    read whole, without a shuffle. Other files are read line by line, in parallel splits where possible,
    so there is no file size limit. Both paths produce the same records. If `only` is given, no other
    files are opened.
    """
    for name in unread_files(spark, folder, patterns):
        _log.warning("%s/%s is not read", folder, name)
    glob = "{" + ",".join(map(_case_insensitive_glob, patterns)) + "}"
    is_compressed = F.col("_metadata.file_name").rlike(
        r"(?i)\.(gz|gzip|bz2|zst|zstd|lz4|snappy|deflate)$"
    )
    is_small = (F.col("_metadata.file_size") <= whole_file_bytes) & ~is_compressed
    small_files_df = _scan(
        spark, folder, only, is_small, wholetext=True, pathGlobFilter=glob
    )
    large_files_df = _scan(
        spark, folder, only, ~is_small, lineSep="\n", pathGlobFilter=glob
    )
    lines_df = large_files_df.withColumnRenamed("value", "line")
    records_df = _split_documents(small_files_df.withColumnRenamed("value", "content"))
    return _parse_feed_columns(
        records_df
        if lines_df.isEmpty()
        else records_df.unionByName(_split_large_files(lines_df))
    )


def unread_files(
    spark: SparkSession, folder: str, patterns: Sequence[str] = CSV_PATTERNS
) -> list[str]:
    """Return the entries that `read_folder` skips: subfolders, hidden files and files matching no pattern."""
    listing = Folder(spark, folder).listing()
    return sorted(
        name
        for name, is_file in listing.items()
        if not (is_file and _should_read_file(name, patterns))
    )


def list_files(
    spark: SparkSession, folder: str, patterns: Sequence[str] = CSV_PATTERNS
) -> DataFrame:
    """Return `file_name`, `size` and `modified_millis` for matching non-hidden files, including empty ones."""
    schema = pa.schema(
        {"file_name": "string", "size": "int64", "modified_millis": "int64"}
    )
    files = [
        file
        for file in Folder(spark, folder).files()
        if _should_read_file(file[0], patterns)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, f)) for f in files], schema)
    )


def compute_content_digests(
    spark: SparkSession, folder: str, file_names: Collection[str]
) -> DataFrame:
    """Return `file_name` and `digest` for each given file with at least one line. No other files are opened.

    Like Fletcher's checksum, the digest combines the sum of the line hashes with their sum weighted by line
    number. Both can be merged from per-split partial sums, so files of any size are hashed in parallel and
    the digest is independent of split boundaries.
    """
    line_hashes_df = _scan(spark, folder, file_names, F.lit(True), lineSep="\n").select(
        "file_name",
        "split",
        F.expr(
            "cast(monotonically_increasing_id() % shiftleft(1L, 33) AS decimal(10,0)) AS place"
        ),
        F.expr("cast(shiftright(xxhash64(value), 12) AS decimal(16,0)) AS hash"),
    )
    split_sums_df = line_hashes_df.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"),
        F.sum("hash").alias("plain"),
        F.expr("sum(place * hash) - min(place) * sum(hash) AS weighted"),
    )
    line_offset = F.expr(
        "sum(lines) OVER (PARTITION BY file_name ORDER BY split) - lines"
    )
    digest = F.expr(
        "concat_ws(':', sum(lines), sum(plain), sum(weighted + before * plain)) AS digest"
    )
    return (
        split_sums_df.withColumn("before", line_offset).groupBy("file_name").agg(digest)
    )


def split_records(content: Column) -> Column:
    """Split a file's content into an array of raw records, including the header."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)


def with_header(files_df: DataFrame) -> DataFrame:
    """Add `header`, the column names parsed from each file's `content`, or null if it has no records."""
    first_record = F.regexp_substr("content", F.lit(_RECORD_PATTERN))
    return evaluate_once(files_df, header=_fields(first_record))


def _case_insensitive_glob(pattern: str) -> str:
    def to_char_class(match: re.Match) -> str:
        letters = match["set"] or match.group()
        return f"[{match['not'] or ''}{letters.lower()}{letters.upper()}]"

    return re.sub(r"\[(?P<not>!)?(?P<set>[^]]+)]|[^\W\d_]", to_char_class, pattern)


def _should_read_file(name: str, patterns: Sequence[str]) -> bool:
    return not is_hidden(name) and any(
        fnmatchcase(name.lower(), pattern.lower()) for pattern in patterns
    )


def _file_name() -> Column:
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def _scan(
    spark: SparkSession,
    folder: str,
    file_names: Collection[str] | None,
    predicate: Column,
    **options: str | bool,
) -> DataFrame:
    """Read the given files as text if their metadata matches `predicate`, packing many small files per task.

    The file open cost is set on a cloned session to leave the caller's configuration unchanged. The result
    is bound to the caller's session.
    """
    empty_df = read_parquet(spark, StructType.fromDDL(_SCAN_SCHEMA), [])
    if file_names is not None and not file_names:
        return empty_df
    scan_session = clone_session(
        spark, {"spark.sql.files.openCostInBytes": _OPEN_COST_BYTES}
    )
    text_df = scan_session.read.text(folder, **options).where(
        _build_file_name_filter(file_names) & predicate
    )
    return empty_df.union(
        text_df.select(*_file_columns(), "_metadata.file_block_start", "value")
    )


def _build_file_name_filter(file_names: Collection[str] | None) -> Column:
    """Build a metadata-only predicate on file names, which Spark uses to prune its file listing.

    The names are hashed into buckets and encoded in one string literal, delimited by slashes, which file names
    cannot contain. One literal per name would have to be individually built, planned and deserialised by
    every task.
    """
    if file_names is None:
        return F.lit(True)
    buckets = [[] for _ in range(len(file_names) // _NAMES_PER_BUCKET + 1)]
    for name in file_names:
        buckets[zlib.crc32(name.encode()) % len(buckets)].append(f"/{name}/.")
    hash_table = F.split(
        F.lit("//".join("." + "".join(bucket) for bucket in buckets)), "//"
    )
    bucket = hash_table[(F.crc32(_file_name()) % len(buckets)).cast("int")]
    return bucket.contains(F.concat(F.lit("/"), _file_name(), F.lit("/")))


def _file_columns() -> list[Column]:
    epoch_seconds = (
        F.unix_micros("_metadata.file_modification_time").cast("decimal(24,6)")
        / 1_000_000
    )
    return [
        _file_name().alias("file_name"),
        (
            timestamp_ntz_literal("1970-01-01") + F.make_dt_interval(secs=epoch_seconds)
        ).alias("received_at"),
    ]


def _split_documents(files_df: DataFrame) -> DataFrame:
    df = evaluate_once(files_df, _records=split_records(F.col("content")))
    last_record = F.try_element_at("_records", F.lit(-1))
    record_count = F.size("_records")
    df = evaluate_once(
        df, _closed=record_count - last_record.rlike(UNCLOSED_QUOTE_PATTERN).cast("int")
    )
    resplit_records = F.concat(
        F.slice("_records", 1, record_count - 1), F.split(last_record, r"\r?\n|\r\z")
    )
    df = evaluate_once(
        df,
        _all=F.when(F.col("_closed") < record_count, resplit_records).otherwise(
            F.col("_records")
        ),
    )
    records_df = _with_layout(df, F.get("_all", 0)).select(
        "file_name",
        "received_at",
        F.posexplode("_all").alias("record_no", "raw_record"),
        "_layout",
        "_closed",
    )
    records_df = records_df.withColumn(
        "unclosed", F.col("record_no") >= F.col("_closed")
    ).drop("_closed")
    return records_df.where((F.col("record_no") > 0) & (F.col("raw_record") != ""))


def _split_large_files(lines_df: DataFrame) -> DataFrame:
    records_df = assemble_records(lines_df)
    is_header = F.col("record_no") == 0
    layouts_df = _with_layout(records_df.where(is_header), F.col("raw_record")).select(
        "file_name", "_layout"
    )
    return lookup(
        records_df.where(~is_header),
        materialize(layouts_df),
        ["file_name"],
        "record_no",
    )


def _with_layout(df: DataFrame, header: Column) -> DataFrame:
    """Add `_layout`: the header's field count and the index of each feed column, or -1 if it is absent."""
    with_names_df = evaluate_once(df, _names=_fields(header))
    column_indices = [
        (F.array_position("_names", name) - 1).cast("int").alias(name)
        for name in FEED_COLUMNS
    ]
    return with_names_df.withColumn(
        "_layout", F.struct(F.size("_names").alias("width"), *column_indices)
    )


def _parse_feed_columns(records_df: DataFrame) -> DataFrame:
    is_malformed = F.col("unclosed") | (F.size("_fields") != F.col("_layout.width"))
    return evaluate_once(records_df, _fields=_fields(F.col("raw_record"))).select(
        "file_name",
        "received_at",
        F.col("record_no").cast("bigint"),
        *(
            null_if_missing(F.get("_fields", F.col("_layout")[name])).alias(name)
            for name in FEED_COLUMNS
        ),
        is_malformed.alias("malformed"),
        F.when(is_malformed, F.col("raw_record")).alias("raw_record"),
    )


def _fields(record: Column) -> Column:
    """Split a record into unquoted fields. Most records contain no quotes and are simply split on commas."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_COMMA_AND_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)
