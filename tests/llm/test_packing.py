"""Test that array packing is lossless and stores small integers compactly."""

import numpy as np
import pytest

from skyledger.llm.packing import MAX_VALUE, decompress, pack, unpack

PLANE_BOUNDARY_VALUES = [
    0,
    *(2**bits + offset for bits in (7, 14, 21, 28) for offset in (-1, 0, 1)),
    MAX_VALUE,
]


def _round_trip(lists):
    return [
        array.tolist()
        for array in unpack(pack(*(np.array(values, np.int64) for values in lists)))
    ]


@pytest.mark.parametrize(
    "lists",
    [
        [],
        [[]],
        [[], [], []],
        [PLANE_BOUNDARY_VALUES],
        [[], [5], [], PLANE_BOUNDARY_VALUES, []],
    ],
)
def test_round_trips_empty_arrays_and_plane_boundary_values(lists):
    assert _round_trip(lists) == lists


def test_round_trips_arrays_with_mixed_bit_widths():
    rng = np.random.default_rng(1)
    sizes = rng.integers(0, 300, 200)
    lists = [
        (rng.integers(0, MAX_VALUE, size) >> rng.integers(0, 31, size)).tolist()
        for size in sizes
    ]
    assert _round_trip(lists) == lists


def test_stores_least_significant_plane_first():
    count = [0, 0, 0, 4]
    first_plane = [1, 2, 128 + 300 % 128, 5]
    second_plane = [300 // 128]
    assert (
        list(decompress(pack(np.array([300, 5])))) == count + first_plane + second_plane
    )


@pytest.mark.parametrize("value", [-1, MAX_VALUE + 1])
def test_rejects_out_of_range_values(value):
    with pytest.raises(ValueError, match="can be packed"):
        pack(np.array([1]), np.array([value]))


def test_word_ranks_compress_to_under_one_byte_each():
    ranks = np.random.default_rng(2).zipf(1.5, 100_000).clip(max=MAX_VALUE)
    assert len(pack(ranks)) < len(ranks)
