"""SentencePiece encoding and decoding. Encoding uses a lookup table of the corpus's distinct chunks.

A chunk is a run of whitespace markers and the word after it. If no piece in the model crosses a chunk
boundary, a text's token ids are the concatenation of its chunks' ids, so each distinct chunk in the
corpus needs to be tokenized only once:

1. Texts are grouped into blocks. Each block dictionary-encodes its chunks and sends the distinct ones
   to their hash buckets.
2. Each bucket tokenizes its partition of the distinct chunks and responds to every block.
3. Each block is grouped with its responses and looks up the token ids by dictionary index.

This avoids skew: even a word that makes up a third of the corpus is sent only once per block. Each request
or response between a block and a bucket is shuffled as one compressed row instead of one row per word.
"""

import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from skyledger.llm.batches import (
    batch_by_size,
    limit_arrow_batches,
    lengths_to_offsets,
    release_memory,
    iter_utf8_bytes,
)
from skyledger.llm.documents import document_text
from skyledger.llm.packing import compress, decompress, pack, unpack
from skyledger.operators.evaluation import estimated_bytes, estimate_source_bytes
from skyledger.storage.scratch import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"

_MARKER = "▁"
# Delimits the chunks in a request. This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
# Cap the number of hash buckets so that requests stay large enough to be worth packing.
_MAX_BUCKETS = 2**16
_STORED_BYTES_PER_BUCKET = 64 * 2**20
_STORED_BYTES_PER_TASK = 8 * 2**20
# Stride between a partition's block ids. It is prime so that blocks are distributed evenly across tasks.
_BLOCK_STRIDE = 2**31 - 1
# A bucket resets its cache once it exceeds this many distinct chunks. This does not affect results.
_TABLE_CHUNKS = 1_000_000
_CHUNKS_AT_ONCE = 2**16
_MESSAGE_FIELDS = "block long, bucket int, payload binary"


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model, shipped to executors in the task closure."""

    proto: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        """Create a SentencePiece processor for this model."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.proto)

    def require_separable_chunks(self) -> None:
        """Raise ValueError if pieces span words or normalization does more than mark whitespace."""
        processor = self.processor()
        probe = " ﬁ  Ａ\tb "
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        if any(_MARKER in piece.lstrip(_MARKER) for piece in pieces):
            raise ValueError("The model has pieces that cross a whitespace marker")
        if processor.normalize(probe) != _MARKER + probe.replace(" ", _MARKER):
            raise ValueError(
                "The model must keep the text as it is and add a leading marker"
            )


def encode(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
    block_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return the `keep` columns and each full text's token `ids`, matching SentencePiece with EOS appended.

    Setting `round_trip` adds the `decoded` text in the same pass, which is cheaper than a later `decode`.
    Null or empty text encodes to just the EOS id. Rows are encoded independently, even if their id is null
    or duplicated. Other columns are not read, and output columns replace `keep` columns of the same name.
    A task holds all ids of a text in memory, however long it is. Empty input returns no rows.
    """
    model.require_separable_chunks()
    limit_arrow_batches(docs.sparkSession)
    result_schema = StructType.fromDDL(
        "ids array<int>, decoded string" if round_trip else "ids array<int>"
    )
    passthrough = F.struct(*(name for name in keep if name not in result_schema.names))
    texts = docs.select(passthrough.alias("kept"), document_text().alias("text"))
    message_schema = StructType.fromDDL(_MESSAGE_FIELDS).add(
        "kept", ArrayType(texts.schema["kept"].dataType)
    )
    num_tasks = _task_count(docs)
    num_buckets = _bucket_count(docs, num_tasks)
    split_blocks = partial(
        _split_into_blocks, block_bytes=block_bytes, buckets=num_buckets
    )
    messages = materialize(texts.mapInArrow(split_blocks, message_schema))

    processor = model.processor()
    eos_id = processor.eos_id()
    id_type = np.min_scalar_type(processor.get_piece_size())
    requests = (
        messages.where(F.col("bucket").isNotNull())
        .drop("kept")
        .repartitionById(num_buckets, "bucket")
    )
    responses = requests.mapInArrow(
        partial(_tokenize_requests, model=model, id_type=id_type), _MESSAGE_FIELDS
    )
    layouts = messages.where(F.col("bucket").isNull())

    def assemble_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = model.processor() if round_trip else None
        for batch in _gather_ids(pa.Table.from_batches(batches), eos_id, id_type):
            yield (
                batch.append_column("decoded", _decode_ids(batch["ids"], decoder))
                if round_trip
                else batch
            )

    schema = StructType(
        [
            StructField("kept", messages.schema["kept"].dataType.elementType),
            *result_schema,
        ]
    )
    task_id = (F.col("block") % num_tasks).cast("int")
    block_messages = layouts.unionByName(
        responses, allowMissingColumns=True
    ).withColumn("task", task_id)
    by_block = block_messages.repartitionById(num_tasks, "task").groupBy(
        "task", "block"
    )
    return by_block.applyInArrow(assemble_block, schema).select(
        "kept.*", *result_schema.names
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode each array of token ids to text with SentencePiece. A null array decodes to null."""

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        return (_decode_ids(id_lists, processor) for id_lists in batches)

    return decode_ids(ids)


def _decode_ids(
    id_lists: pa.Array, processor: sentencepiece.SentencePieceProcessor
) -> pa.Array:
    texts = [
        processor.decode(ids.values.to_numpy().tolist()) or "" if ids.is_valid else None
        for ids in id_lists
    ]
    return pa.array(texts, pa.string())


def _task_count(docs: DataFrame) -> int:
    """Choose a fixed task count. Packed rows are expensive for their size, so tasks are never coalesced."""
    spark = docs.sparkSession
    target_tasks = max(
        estimated_bytes(docs) // _STORED_BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    return min(target_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _bucket_count(docs: DataFrame, num_tasks: int) -> int:
    """Scale the bucket count with corpus size, even past the shuffle partition count, so each cache fits."""
    return min(
        max(estimate_source_bytes(docs) // _STORED_BYTES_PER_BUCKET, num_tasks),
        _MAX_BUCKETS,
    )


@dataclass(frozen=True)
class _ChunkedBatch:
    """A batch of texts stored as dictionary-encoded `chunks`, which use far less memory than the raw text."""

    kept: pa.Array
    chunks: pa.DictionaryArray
    chunks_per_text: np.ndarray
    size: int


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    chunked = (
        _ChunkedBatch(
            pa.concat_arrays([batch["kept"]]),
            *_split_into_chunks(batch["text"]),
            batch.nbytes,
        )
        for batch in batches
    )
    block_ids = count(TaskContext.get().partitionId(), _BLOCK_STRIDE)
    for block_id, parts in zip(
        block_ids, batch_by_size(chunked, block_bytes, lambda part: part.size)
    ):
        unified = (
            pa.chunked_array([part.chunks for part in parts])
            .unify_dictionaries()
            .chunks
        )
        parts[:] = [replace(part, chunks=unified.pop(0)) for part in parts]
        release_memory()
        yield _build_block_messages(block_id, parts, buckets)
        parts.clear()
        release_memory()


def _build_block_messages(
    block: int, parts: Sequence[_ChunkedBatch], buckets: int
) -> pa.RecordBatch:
    """Build a layout per batch, a map from dictionary index to bucket, and a request per bucket.

    All batches in `parts` must share one dictionary.
    """
    dictionary = parts[0].chunks.dictionary
    counts = sum(
        np.bincount(part.chunks.indices.to_numpy(), minlength=len(dictionary))
        for part in parts
    )
    bucket_ids = (
        np.fromiter(
            map(zlib.crc32, iter_utf8_bytes(dictionary)), np.int64, len(dictionary)
        )
        % buckets
    )

    # Give frequent chunks low indices and keep similar chunks adjacent to improve compression.
    sort_order = np.lexsort((pc.rank(dictionary).to_numpy(), bucket_ids, -counts))
    index_map = np.argsort(sort_order).astype(np.int32)
    layouts = [
        pack(part.chunks_per_text, index_map[part.chunks.indices.to_numpy()])
        for part in parts
    ]
    target_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    sorted_chunks = dictionary.take(
        sort_order[np.argsort(bucket_ids[sort_order], kind="stable")]
    )
    chunks_by_bucket = pa.LargeListArray.from_arrays(
        lengths_to_offsets(bucket_sizes), sorted_chunks
    )
    requests = pc.binary_join(
        chunks_by_bucket, pa.scalar(_SEPARATOR, pa.large_binary())
    )

    payloads = [
        *layouts,
        pack(bucket_ids[sort_order]),
        *map(compress, iter_utf8_bytes(requests)),
    ]
    row_counts = [len(part.kept) for part in parts] + [0] * (1 + len(target_buckets))
    return pa.record_batch(
        {
            "block": pa.repeat(block, len(payloads)),
            "bucket": pa.array(
                [None] * (len(parts) + 1) + target_buckets.tolist(), pa.int32()
            ),
            "payload": pa.array(payloads, pa.binary()),
            "kept": pa.ListArray.from_arrays(
                lengths_to_offsets(row_counts),
                pa.concat_arrays([part.kept for part in parts]),
            ),
        }
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all chunks in order, with markers replaced by spaces, and the chunk count of each text."""
    release_memory()
    normalized = [
        b" " + text.replace(_MARKER.encode(), b" ") if text else b""
        for text in iter_utf8_bytes(texts)
    ]
    data = b"".join(normalized)
    text_offsets = lengths_to_offsets(map(len, normalized))
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(chunk_offsets) - 1,
        [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)],
    )
    return chunks.dictionary_encode(), np.diff(
        np.searchsorted(chunk_offsets, text_offsets)
    )


def _tokenize_requests(
    batches: Iterator[pa.RecordBatch], model: PieceModel, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Tokenize one bucket's requests, ending each chunk's ids with the `id_type` maximum as a sentinel."""
    processor, cache = model.processor(), {}
    marker_ids = [processor.piece_to_id(_MARKER)]
    sentinel = [np.iinfo(id_type).max]
    for batch in batches:
        responses = []
        for request in batch["payload"].to_pylist():
            if len(cache) > _TABLE_CHUNKS:
                cache = {}
            chunks = decompress(request).split(_SEPARATOR)
            uncached = [chunk for chunk in chunks if chunk not in cache]
            # SentencePiece restores the leading marker, but only for non-empty input.
            for chunk, ids in zip(
                uncached,
                processor.encode([c[1:].decode() for c in uncached], num_threads=1),
            ):
                cache[chunk] = np.array(
                    (ids or marker_ids) + sentinel, id_type
                ).tobytes()
            responses.append(compress(b"".join(map(cache.__getitem__, chunks))))
        yield batch.drop_columns("payload").append_column(
            "payload", pa.array(responses, pa.binary())
        )


def _gather_ids(
    messages: pa.Table, eos_id: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Assemble the token ids of a block's texts from its layouts and the bucket responses."""
    is_layout = pc.greater(pc.list_value_length(messages["kept"]).fill_null(0), 0)
    *responses, packed_bucket_ids = (
        messages.filter(pc.invert(is_layout)).sort_by("bucket")["payload"].to_pylist()
    )
    index_to_entry = np.argsort(np.argsort(unpack(packed_bucket_ids)[0], kind="stable"))

    # Append EOS as the last entry of the block's lookup table, and reference it after each text.
    sentinel = np.iinfo(id_type).max
    eos_entry = np.array([eos_id, sentinel], id_type).tobytes()
    values = np.frombuffer(b"".join([*map(decompress, responses), eos_entry]), id_type)
    lengths = np.diff(np.flatnonzero(values == sentinel), prepend=-1) - 1
    lookup = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), values[values != sentinel].astype(np.int32)
    )

    for passthrough, layout in zip(
        *messages.filter(is_layout).select(["kept", "payload"]).columns
    ):
        release_memory()
        chunks_per_text, chunk_indices = unpack(layout.as_py())
        offsets = lengths_to_offsets(chunks_per_text)
        for row_indices in batch_by_size(
            range(len(passthrough)), _CHUNKS_AT_ONCE, chunks_per_text.__getitem__
        ):
            start, end = row_indices[0], row_indices[-1] + 1
            batch_offsets = offsets[start : end + 1] - offsets[start]
            entries = index_to_entry[chunk_indices[offsets[start] : offsets[end]]]
            token_ids = lookup.take(
                np.insert(entries, batch_offsets[1:], len(lookup) - 1)
            )
            encoded_texts = pa.ListArray.from_arrays(
                token_ids.offsets.take(batch_offsets + np.arange(len(batch_offsets))),
                token_ids.values,
            )
            yield pa.record_batch(
                [passthrough.values[start:end], encoded_texts], ["kept", "ids"]
            )
