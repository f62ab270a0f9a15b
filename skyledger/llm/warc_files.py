"""Split a WARC file into hashed segments in bounded memory, tolerating arbitrary corruption.

A segment runs from one record prefix to the next. Every stored byte is covered by some segment's digests.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO

RECORD_PREFIX = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"

_FIELD = re.compile(rb"\n([\w-]+):([^\r]*)")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_CHUNK_BYTES = 2**16
# A header still unterminated after this many bytes is hashed as non-record data.
_MAX_HEADER_BYTES = 2**20


def read_plain_segments(file: BinaryIO, start: int, end: int) -> Iterator[dict]:
    """Yield the segments of an uncompressed file that begin in the byte range [`start`, `end`)."""
    file.seek(start)
    for segment in _split_segments(iter(partial(file.read, _CHUNK_BYTES), b""), start):
        if segment.offset >= end:
            return
        if segment.has_opening or not start:
            yield segment.row()


def read_gzip_segments(file: BinaryIO, size: int) -> Iterator[dict]:
    """Yield the segments of each gzip member, along with the `stored_digest` of its compressed bytes.

    A single-segment member yields one row; any other member gets an extra row for that digest. Undecodable
    data yields one row with `intact` false, spanning from the start of the corrupt member to the next member
    that begins with a record.
    """
    start = 0
    while start < size:
        pending_row, segment_count = None, 0
        try:
            for segment_count, segment in enumerate(
                _split_segments(_decompress_member(file, start), start), start=1
            ):
                if pending_row:
                    yield pending_row
                pending_row = segment.row() | {"member": start}
        except (zlib.error, EOFError):
            end = _find_next_member(file, start + 1, size)
            member_row = {
                "length": end - start,
                "digest": _hash_byte_range(file, start, end),
                "intact": False,
            }
        else:
            end = file.tell()
            member_row = {
                "length": end - start,
                "stored_digest": _hash_byte_range(file, start, end),
            }
            if segment_count == 1:
                pending_row, member_row = None, member_row | pending_row
        yield from filter(
            None, [pending_row, {"member": start, "offset": start} | member_row]
        )
        start = end


class _SegmentHasher:
    """Incrementally hashes a segment and the content block declared by its header."""

    def __init__(self, offset: int, has_opening: bool):
        self.offset = offset
        self.has_opening = has_opening
        self.length = 0
        self._digest = hashlib.sha256()
        self._head = b""
        self._fields = {}
        self._block, self._block_digest = None, None

    def add(self, data: bytes) -> None:
        if self.has_opening and not self._fields and self.length < _MAX_HEADER_BYTES:
            self._head += data
            self._read_header()
        if self._block_digest:
            start, end = (max(bound - self.length, 0) for bound in self._block)
            self._block_digest.update(data[start:end])
        self._digest.update(data)
        self.length += len(data)

    def row(self) -> dict:
        declared_length = self._block and self._block[1] + len(BLANK_LINE)
        return {
            "offset": self.offset,
            "length": self.length,
            "declared": declared_length,
            "record_id": self._fields.get("warc-record-id", "").strip("<>") or None,
            "url": self._fields.get("warc-target-uri") or None,
            "digest": self._digest.hexdigest(),
            "intact": declared_length == self.length and self._has_claimed_digest(),
        }

    def _read_header(self) -> None:
        if (end := self._head.find(BLANK_LINE)) < 0:
            return
        for name, value in _FIELD.findall(self._head, 0, end):
            self._fields.setdefault(
                name.decode().lower(), value.decode(errors="replace").strip()
            )
        if re.fullmatch(
            "[0-9]{1,18}", length := self._fields.get("content-length", "")
        ):
            self._block = end + len(BLANK_LINE), end + len(BLANK_LINE) + int(length)
            algorithm = (
                self._fields.get("warc-block-digest", "")
                .partition(":")[0]
                .lower()
                .replace("-", "")
            )
            self._block_digest = (
                hashlib.new(algorithm) if algorithm in ("sha1", "sha256") else None
            )

    def _has_claimed_digest(self) -> bool | None:
        if not self._block_digest:
            return None
        expected = (
            self._fields["warc-block-digest"].partition(":")[2].rstrip("=").upper()
        )
        actual = self._block_digest.digest()
        return expected in (
            actual.hex().upper(),
            base64.b32encode(actual).decode().rstrip("="),
        )


def _split_segments(chunks: Iterable[bytes], offset: int) -> Iterator[_SegmentHasher]:
    segment = _SegmentHasher(offset, has_opening=False)
    carryover = b""
    for chunk in chunks:
        *complete_parts, remainder = (carryover + chunk).split(RECORD_PREFIX)
        for data in complete_parts:
            segment.add(data)
            if segment.length:
                yield segment
            segment = _SegmentHasher(segment.offset + segment.length, has_opening=True)
            segment.add(RECORD_PREFIX)
        # Carry over the trailing bytes, since a record prefix may span two chunks.
        segment.add(remainder[: 1 - len(RECORD_PREFIX)])
        carryover = remainder[1 - len(RECORD_PREFIX) :]
    segment.add(carryover)
    if segment.length:
        yield segment


def _decompress_member(file: BinaryIO, start: int) -> Iterator[bytes]:
    """Yield decompressed chunks of the gzip member at `start`, leaving the file positioned at the member's end."""
    file.seek(start)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or file.read(_CHUNK_BYTES)
        decompressed = decompressor.decompress(compressed, _CHUNK_BYTES)
        if not compressed and not decompressed:
            raise EOFError
        yield decompressed
    file.seek(file.tell() - len(decompressor.unused_data))


def _find_next_member(file: BinaryIO, start: int, size: int) -> int:
    for position in range(start, size, _CHUNK_BYTES):
        file.seek(position)
        window = file.read(2 * _CHUNK_BYTES)
        for magic in re.finditer(
            _GZIP_MAGIC, window[: _CHUNK_BYTES + len(_GZIP_MAGIC) - 1]
        ):
            if _starts_with_record(window[magic.start() :]):
                return position + magic.start()
    return size


def _starts_with_record(compressed: bytes) -> bool:
    try:
        return (
            zlib.decompressobj(_GZIP_WBITS).decompress(compressed, len(RECORD_PREFIX))
            == RECORD_PREFIX
        )
    except zlib.error:
        return False


def _hash_byte_range(file: BinaryIO, start: int, end: int) -> str:
    file.seek(start)
    digest = hashlib.sha256()
    for position in range(start, end, _CHUNK_BYTES):
        digest.update(file.read(min(_CHUNK_BYTES, end - position)))
    return digest.hexdigest()
