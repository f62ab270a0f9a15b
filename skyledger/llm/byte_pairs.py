"""Byte-pair encoding (BPE) with forced-boundary splitting, and decoding.

Every merge produces a vocabulary token. If two bytes are not adjacent in any token, no merge can join them,
so the two sides of that boundary are independent. Words are split at all such boundaries, each fragment is
merged separately, and the token ids are concatenated. Only a word's last fragment gets the end-of-word
suffix. Fragments are shorter than words and repeat more often, and since they are independent, merging is
vectorised across all distinct fragments in a batch of texts.

Models are `tokenizer.json` files. The `tokenizers` package runs the normaliser, and also the pre-tokenizer
for non-Latin text, so that every character is classified as it was when the model was trained.
"""

import heapq
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from skyledger.llm.batches import (
    batch_by_size,
    limit_arrow_batches,
    lengths_to_offsets,
    iter_utf8_bytes,
    word_slices,
)
from skyledger.llm.documents import wrap_rows, document_text

DEFAULT_MODEL = "word_bpe_49k.json"
# Sentinel that terminates a word, and therefore its last fragment. This byte never occurs in UTF-8.
WORD_END = b"\xff"

# Vocabularies map printable Latin-1 bytes to themselves, and all other bytes to code points starting at 256.
_PRINTABLE = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
_CODE_POINT_TO_BYTE = {
    256 + n: byte for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
# Default pre-tokenizer pattern for byte-level models that do not define their own.
_STANDARD_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# These characters are classified the same way in all Unicode versions.
_ALL_LATIN = "^[\\n -~¡-ɏ]*$"
# Even if the model preserves whitespace, no word spans a visible ASCII character followed by whitespace.
_UP_TO_SPACE = re.compile(rb".*?[!-~](?=\s)|.+", re.DOTALL)
_TOKEN_ID_DTYPE = np.dtype("<i4")
_BINARY_LIST_TYPE = pa.list_(pa.binary())
_CHUNKS_AT_ONCE = 2**19
_BATCH_BYTES = 2**18
# Vectorised merging takes one pass per merge, so longer fragments are merged individually using a heap.
_LONGEST_SIDE_BY_SIDE = 64


class PairModel:
    """A byte-level BPE model with an optional end-of-word suffix."""

    def __init__(self, description: str):
        spec = json.loads(description)
        _require_supported(spec)
        model = spec["model"]
        self.description = description
        self._ids = model["vocab"]
        self._mark = model.get("end_of_word_suffix") or ""
        self._special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        special_patterns = sorted(
            map(re.escape, self._special_ids), key=len, reverse=True
        )
        self._special = re.compile(b"(%s)" % (b"|".join(special_patterns) or b"(?!)"))
        self._joins_bytes = spec["decoder"] is not None

        spec_without_vocab = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._front = tokenizers.Tokenizer.from_str(json.dumps(spec_without_vocab))
        self._word = regex.compile(_word_pattern(spec))
        self._drops_spaces = self._word.findall(" a \t\n\v\f\rb ") == ["a", "b"]

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        left, right, self._merged_ids = np.array(
            [[self._ids[t] for t in (a, b, a + b)] for a, b in pairs]
        ).T
        self._pairs = left << 32 | right
        self._byte_ids = np.zeros((2, 256), np.int64)
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, ord(WORD_END)] = True
        for token, token_id in self._ids.items():
            token_bytes = _token_to_bytes(token.removesuffix(self._mark))
            self._joinable[list(token_bytes[:-1]), list(token_bytes[1:])] = True
            if len(token) == 1:
                self._byte_ids[:, token_bytes[0]] = (
                    token_id,
                    self._ids[token + self._mark],
                )
        self._joinable[ord(WORD_END)] = False

    @classmethod
    def load(cls, path: str | None = None) -> "PairModel":
        """Load a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_text(
                "utf-8"
            )
        )

    def encoded(self, texts: Iterable[bytes]) -> list[bytes]:
        """Encode each text as packed token ids, splitting it into chunks, then words, then fragments."""
        passages = (
            (i, *passage)
            for i, text in enumerate(texts)
            for passage in self._passages(text)
        )
        buffers_by_text = {}
        for batch in batch_by_size(
            passages, _CHUNKS_AT_ONCE, lambda passage: len(passage[1]) + 1
        ):
            text_indices, chunks, special_ids = zip(*batch)
            passage_ids = _joined(pa.array(chunks, _BINARY_LIST_TYPE), self._chunk_ids)
            for text_index, ids, special_id in zip(
                text_indices, passage_ids, special_ids
            ):
                buffers_by_text.setdefault(text_index, []).extend(
                    [ids.values.to_numpy().tobytes(), special_id]
                )
        return [b"".join(buffers) for buffers in buffers_by_text.values()]

    def fragments(self, words: pa.Array) -> pa.ListArray:
        """Append `WORD_END` to each word and split it between bytes that are not adjacent in any token."""
        data, word_offsets = _flatten_bytes(
            pc.binary_join_element_wise(words, WORD_END, b"")
        )
        splits = np.flatnonzero(
            np.concatenate(
                [[True], ~self._joinable[data[:-1], data[1:]], [len(data) > 0]]
            )
        )
        buffers = [None, pa.py_buffer(splits.astype(np.int32)), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(pa.binary(), len(splits) - 1, buffers)
        return pa.ListArray.from_arrays(
            np.searchsorted(splits, word_offsets), fragments
        )

    def merged(self, fragments: pa.Array) -> pa.ListArray:
        """Return each fragment's token ids after applying merges in rank order, leftmost first on ties."""
        data, input_offsets = _flatten_bytes(fragments)
        is_content = data != ord(WORD_END)
        ids = self._byte_ids[np.roll(~is_content, -1).astype(int), data][is_content]
        input_offsets = lengths_to_offsets(is_content)[input_offsets]
        fragment_indices = np.repeat(np.arange(len(fragments)), np.diff(input_offsets))
        is_long = np.diff(input_offsets) > _LONGEST_SIDE_BY_SIDE

        is_short = ~is_long[fragment_indices]
        parts = [
            (fragment_indices[:0], ids[:0]),
            *self._merge_side_by_side(fragment_indices[is_short], ids[is_short]),
        ]
        for i in np.flatnonzero(is_long):
            merged_ids = self._merge_alone(
                ids[input_offsets[i] : input_offsets[i + 1]].tolist()
            )
            parts.append((np.full(len(merged_ids), i), merged_ids))
        fragment_indices, ids = map(np.concatenate, zip(*parts))
        offsets = lengths_to_offsets(
            np.bincount(fragment_indices, minlength=len(fragments))
        )
        return pa.ListArray.from_arrays(
            offsets,
            ids[np.argsort(fragment_indices, kind="stable")].astype(_TOKEN_ID_DTYPE),
        )

    def decoded(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Without a byte-level decoder, tokens are joined by spaces."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        separator = b"" if self._joins_bytes else b" "
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in iter_utf8_bytes(joined)],
            pa.string(),
        )

    def _passages(self, text: bytes) -> Iterator[tuple[list[bytes], bytes]]:
        """Yield lists of word-aligned chunks, each with the packed special token id that follows, if any."""
        *parts, last_part = self._special.split(text)
        special_ids = [
            np.array(self._special_ids[token], _TOKEN_ID_DTYPE).tobytes()
            for token in parts[1::2]
        ]
        for part, special_id in zip([*parts[::2], last_part], [*special_ids, b""]):
            if self._drops_spaces:
                slices = word_slices(part)
            else:
                slices = batch_by_size(
                    (match.group() for match in _UP_TO_SPACE.finditer(part)),
                    _BATCH_BYTES,
                )
            yield from ((chunks, b"") for chunks in slices)
            yield [], special_id

    def _chunk_ids(self, chunks: pa.Array) -> pa.ListArray:
        return _joined(
            self._words(chunks),
            lambda words: _joined(self.fragments(words), self.merged),
        )

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words. Calls to `tokenizers` are costly, so Latin chunks are batched into one."""
        normalise = (
            self._front.normalizer.normalize_str if self._front.normalizer else str
        )
        texts = chunks.cast(pa.string())
        is_latin = pc.and_(
            pc.match_substring_regex(texts, _ALL_LATIN),
            pc.less(pc.binary_length(texts), 256),
        )
        latin_words = map(
            self._word.findall,
            normalise("\0".join(texts.filter(is_latin).to_pylist())).split("\0"),
        )
        other_words = (
            [
                _token_to_bytes(word)
                for word, _ in self._front.pre_tokenizer.pre_tokenize_str(
                    normalise(text)
                )
            ]
            for text in texts.filter(pc.invert(is_latin)).to_pylist()
        )
        return pa.array(
            [
                next(latin_words if latin else other_words)
                for latin in np.asarray(is_latin).tolist()
            ],
            _BINARY_LIST_TYPE,
        )

    def _merge_side_by_side(
        self, fragment_indices: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Merge each fragment's best-ranked pair per pass, yielding indices and token ids of finished fragments."""
        pairs_by_rank = pa.array(self._pairs)
        no_merge_rank = len(self._pairs)
        while len(ids):
            ranks = np.array(
                pc.index_in(ids << 32 | np.roll(ids, -1), pairs_by_rank).fill_null(
                    no_merge_rank
                )
            )
            starts = np.flatnonzero(np.diff(fragment_indices, prepend=-1))
            ranks[starts - 1] = no_merge_rank
            best_merges = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ids)), starts
            )
            can_merge = best_merges >> 32 < no_merge_rank
            is_active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            yield fragment_indices[~is_active], ids[~is_active]
            rank, left = np.divmod(best_merges[can_merge], 2**32)
            ids[left], is_active[left + 1] = self._merged_ids[rank], False
            fragment_indices = fragment_indices[is_active]
            ids = ids[is_active]

    def _merge_alone(self, ids: list[int]) -> list[int]:
        ranks, ids = self._ranks, [*ids, None]
        prev_index = list(range(-1, len(ids)))
        next_index = list(range(1, len(ids) + 1))
        heap = sorted(
            (ranks[pair], i) for i, pair in enumerate(pairwise(ids)) if pair in ranks
        )
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_index[left]
            if ranks.get((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = int(self._merged_ids[rank]), None
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for start in (prev_index[left], left):
                if (
                    start >= 0
                    and (pair := (ids[start], ids[next_index[start]])) in ranks
                ):
                    heapq.heappush(heap, (ranks[pair], start))
        return [token_id for token_id in ids if token_id is not None]

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, 2**32): rank for rank, pair in enumerate(self._pairs.tolist())
        }

    @cached_property
    def _tokens(self) -> pa.Array:
        to_bytes = _token_to_bytes if self._joins_bytes else str.encode
        tokens_by_id = {
            token_id: to_bytes(token) for token, token_id in self._ids.items()
        }
        tokens_by_id |= {
            token_id: token for token, token_id in self._special_ids.items()
        }
        return pa.array(
            [tokens_by_id.get(token_id) for token_id in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )


def encode(
    docs: DataFrame, model: PairModel, packed: bool = False, round_trip: bool = False
) -> DataFrame:
    """Encode each row's full `text` into an `ids` column, and add the `decoded` text if `round_trip` is set.

    The ids match the output of the `tokenizers` package without added special tokens, truncation or padding.
    They are returned as an array or, if `packed` is set, as little-endian unsigned 32-bit integers that data
    loaders can memory-map.

    Null or empty text produces no ids. Rows are encoded independently, without a shuffle: duplicates are
    preserved and empty input gives empty output. Other columns are kept unless they share a name with an
    output column. Very long texts are processed in slices, so apart from the text and its results a task
    holds only a bounded number of words in memory.
    """
    limit_arrow_batches(docs.sparkSession)
    get_model = _broadcast_model(docs.sparkSession, model)
    output_types = {"ids": "binary" if packed else "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in output_types.items())
    )
    def encode_batch(texts: pa.Array) -> pa.Array:
        packed_ids = get_model().encoded(iter_utf8_bytes(texts))
        results = [
            (
                pa.array(packed_ids, pa.binary())
                if packed
                else _unpack_token_ids(packed_ids)
            )
        ]
        if round_trip:
            results.append(get_model().decoded(_unpack_token_ids(packed_ids)))
        return pa.StructArray.from_arrays(results, list(output_types))

    row = F.col("row")
    for name in output_types:
        row = row.withField(name, F.col("encoded")[name])
    return (
        wrap_rows(docs, encoded=encode_batch(document_text()))
        .select(row.alias("row"))
        .select("row.*")
    )


def decode(rows: DataFrame, model: PairModel) -> DataFrame:
    """Decode each row's `ids` (an array or packed binary) into a `decoded` text column.

    Special tokens are included. Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    limit_arrow_batches(rows.sparkSession)
    get_model = _broadcast_model(rows.sparkSession, model)
    is_packed = rows.schema["ids"].dataType == BinaryType()

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return get_model().decoded(
            _unpack_token_ids(list(iter_utf8_bytes(ids))) if is_packed else ids
        )

    return rows.withColumn("decoded", decode_batch("ids"))


def _broadcast_model(spark: SparkSession, model: PairModel) -> Callable[[], PairModel]:
    """Broadcast the model JSON and return a getter that parses it once per worker and caches the result."""
    broadcast = spark.sparkContext.broadcast({"description": model.description})

    def get_model() -> PairModel:
        if "model" not in broadcast.value:
            broadcast.value["model"] = PairModel(broadcast.value["description"])
        return broadcast.value["model"]

    return get_model


def _joined(
    lists: pa.ListArray, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Concatenate the token ids of each list's items, encoding each distinct item only once."""
    items = lists.flatten().dictionary_encode()
    ids = encode_fn(items.dictionary).take(items.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's concatenated bytes and the offsets of its values."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[: offsets[-1]], offsets


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _unpack_token_ids(packed_ids: list[bytes]) -> pa.ListArray:
    offsets = lengths_to_offsets(map(len, packed_ids)) // _TOKEN_ID_DTYPE.itemsize
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed_ids), _TOKEN_ID_DTYPE)
    )


def _word_pattern(spec: dict) -> str:
    """Return the pre-tokenizer pattern. The model must split words with one regex, then map them to bytes."""
    match (spec["pre_tokenizer"] or {}).get("pretokenizers", [spec["pre_tokenizer"]]):
        case [
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        ] if not spec["normalizer"]:
            return _STANDARD_WORD
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not re.search(r"\s", "".join(regex.findall(pattern, " a. 1\n!\n"))):
            return pattern
    raise ValueError(
        "The model must work on bytes, and drop white space or split in the standard way"
    )


def _require_supported(spec: dict) -> None:
    """Raise ValueError unless the model supports encoding chunks and fragments independently."""
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if spec["model"]["type"] != "BPE" or any(
        map(spec["model"].get, unsupported_options)
    ):
        raise ValueError("The model must merge pairs by rank alone")
    for step in (
        spec["normalizer"].get("normalizers", [spec["normalizer"]])
        if spec["normalizer"]
        else []
    ):
        if not re.fullmatch("NFK?[CD]|Lowercase", step["type"]) and step.get(
            "pattern"
        ) != {"Regex": r"\s+"}:
            raise ValueError(
                "The model may normalise only Unicode forms, case and white space"
            )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("The model must have a byte-level decoder or none")
    for token in spec["added_tokens"]:
        has_options = any(
            map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
        )
        if has_options or re.search(r"\s", token["content"]):
            raise ValueError(
                "The model's special tokens must match as written and have no spaces"
            )
