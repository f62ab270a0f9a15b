"""Compact binary encoding for arrays of small non-negative integers that are stored or shuffled in bulk.

Values are varint-encoded: each byte holds seven data bits and a continuation bit. The bytes are arranged in
planes, with every value's lowest byte in the first plane, its next byte (if any) in the second, and so on.
Grouping bytes of equal significance compresses better than writing the values one after another.
"""

import numpy as np
import zstandard

from skyledger.llm.batches import lengths_to_offsets

MAX_VALUE = 2**31 - 1

_COMPRESSION_LEVEL = 9
_COUNT_BYTES = 4


def compress(data: bytes) -> bytes:
    """Compress the data into a single Zstandard frame."""
    return zstandard.compress(data, _COMPRESSION_LEVEL)


def decompress(frame: bytes) -> bytes:
    """Decompress a frame produced by `compress`."""
    return zstandard.decompress(frame)


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize integer arrays, which may be empty. Raise ValueError for values outside 0 to `MAX_VALUE`."""
    if any(
        array.min(initial=0) < 0 or array.max(initial=0) > MAX_VALUE for array in arrays
    ):
        raise ValueError(f"Only numbers from 0 to {MAX_VALUE} can be packed")
    numbers = np.concatenate(
        [[len(arrays), *map(len, arrays)], *arrays], dtype=np.int32
    )
    planes = [len(numbers).to_bytes(_COUNT_BYTES)]
    while len(numbers):
        has_more = numbers > 127
        planes.append(
            (numbers.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7).tobytes()
        )
        numbers = numbers[has_more] >> 7
    return compress(b"".join(planes))


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of `pack` into int32 arrays."""
    data = decompress(packed)
    planes = np.frombuffer(data, np.uint8, offset=_COUNT_BYTES)
    numbers = _read_planes(planes, int.from_bytes(data[:_COUNT_BYTES]))
    lengths = numbers[1 : 1 + numbers[0]]
    values = numbers[1 + numbers[0] :]
    return np.split(values, lengths_to_offsets(lengths)[1:])[:-1]


def _read_planes(planes: np.ndarray, count: int) -> np.ndarray:
    values = (planes[:count] & 127).astype(np.int32)
    has_more = planes[:count] > 127
    if has_more.any():
        values[has_more] |= (
            _read_planes(planes[count:], np.count_nonzero(has_more)) << 7
        )
    return values
