"""NumPy helpers for ragged arrays (flattened values plus offsets) and 64-bit hashes."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_list(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal values in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


class InvertedIndex:
    """Index from hashes to entries. A bitmap prefilter rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self._entries = np.argsort(hashes, kind="stable")
        self._hashes = hashes[self._entries]
        self._shift = 64 - min(24, len(hashes).bit_length() + 7)
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (probe, entry) pairs with matching hashes as two parallel index arrays."""
        candidates = np.flatnonzero(
            self._occupied[(probes >> self._shift).view(np.int64)]
        )
        starts, ends = (
            np.searchsorted(self._hashes, probes[candidates], side)
            for side in ("left", "right")
        )
        offsets = lengths_to_offsets(ends - starts)
        candidate_idx = parent_indices(offsets)
        return (
            candidates[candidate_idx],
            self._entries[starts[candidate_idx] + positions_in_list(offsets)],
        )
