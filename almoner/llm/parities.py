"""Parity bitmaps that give a lower bound on the symmetric difference of two sets (Sandes, Teodoro and Melo, 2020).

Each element toggles one bit. Shared elements toggle the same bits in both bitmaps, so every differing bit
implies an element that is in only one of the sets. The bound always holds; hash collisions only loosen it.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import product

import numpy as np

# With 4 to 8 bits per element, the bound captures about 95% of the differences between near-duplicate sets.
_BITS_PER_ELEMENT = 4
_LEAST_BITS = 1 << 7
_MOST_BITS = 1 << 17


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build the parity bitmap of distinct 64-bit hashes. Its length is a power of two, from 16 bytes to 16 KiB."""
    num_bits = min(
        max(1 << (_BITS_PER_ELEMENT * len(hashes) - 1).bit_length(), _LEAST_BITS),
        _MOST_BITS,
    )
    return np.packbits(
        np.bincount((hashes % num_bits).astype(np.int64), minlength=num_bits) & 1
    ).tobytes()


def min_symmetric_differences(
    left: Sequence[bytes], right: Sequence[bytes]
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for every pair of left and right bitmaps."""
    differences = np.empty((len(left), len(right)), np.int32)
    for (rows, left_bitmaps), (columns, right_bitmaps) in product(
        _by_length(left), _by_length(right)
    ):
        num_words = min(left_bitmaps.shape[1], right_bitmaps.shape[1])
        right_bitmaps = _fold_bitmaps(right_bitmaps, num_words)
        for row, bitmap in zip(
            rows, _fold_bitmaps(left_bitmaps, num_words), strict=True
        ):
            differences[row, columns] = np.bitwise_count(right_bitmaps ^ bitmap).sum(
                axis=1, dtype=np.int32
            )
    return differences


def _by_length(bitmaps: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group bitmaps by length, returning each group's indices and a matrix of its 64-bit words."""
    indices_by_length = defaultdict(list)
    for index, bitmap in enumerate(bitmaps):
        indices_by_length[len(bitmap)].append(index)
    return [
        (
            np.array(indices),
            np.stack([np.frombuffer(bitmaps[i], np.uint64) for i in indices]),
        )
        for indices in indices_by_length.values()
    ]


def _fold_bitmaps(bitmaps: np.ndarray, num_words: int) -> np.ndarray:
    """XOR-fold bitmaps to `num_words` 64-bit words, which is equivalent to building them at that length."""
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, num_words), axis=1)
