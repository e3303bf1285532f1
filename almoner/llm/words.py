"""Vectorized word splitting and hashing. A word is a case-insensitive run of letters, marks and digits."""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almoner.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    parent_indices,
)

_HASH_BASE = 0xD1342543DE82EF95


class Words(NamedTuple):
    """Flattened words for a batch of texts: text `i` spans `offsets[i]` to `offsets[i + 1]`.

    `owners` holds each word's text index. `starts` and `ends` are code point offsets within that text.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def of_text(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of every n-gram of `length` words that lies within a single text."""
        return ngram_hashes(self.hashes, self.owners, length)


def ngram_hashes(
    word_hashes: np.ndarray, text_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every n-gram of `length` words that share the same text index."""
    count = max(0, len(word_hashes) - length + 1)
    hashes = word_hashes[:count].copy()
    for offset in range(1, length):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + count]
    starts = np.flatnonzero(
        text_indices[:count] == text_indices[length - 1 : length - 1 + count]
    )
    return hashes[starts], starts


def split_words(texts: Sequence[str], categories: str = "LMN") -> Words:
    """Find and hash the runs of characters in the given major Unicode categories."""
    code_points = np.frombuffer(
        (" ".join(texts) + " ").encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    occurrences = np.bincount(code_points)
    char_hashes = np.zeros(len(occurrences), np.uint64)
    distinct_code_points = np.flatnonzero(occurrences)
    for code_point in distinct_code_points.tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            char_hashes[code_point] = ord(chr(code_point).lower()[0])
    char_hashes[distinct_code_points] = mix64(char_hashes[distinct_code_points])
    values = char_hashes[code_points]
    starts, ends = np.flatnonzero(np.diff(values != 0, prepend=False)).reshape(-1, 2).T

    # Non-word characters have the value 0, so summing up to the next word gives a polynomial hash of this
    # word's characters. Dividing by the power at the word's start makes the hash independent of position.
    values *= _powers(_HASH_BASE, len(code_points))
    hashes = mix64(
        np.add.reduceat(values, starts)
        * _powers(pow(_HASH_BASE, -1, 1 << 64), len(code_points))[starts]
    )

    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(starts, text_starts)
    text_indices = parent_indices(offsets)
    return Words(
        hashes,
        offsets,
        text_indices,
        starts - text_starts[text_indices],
        ends - text_starts[text_indices],
    )


def _powers(base: int, count: int) -> np.ndarray:
    """Return `count` consecutive powers of `base` modulo 2 ** 64, as the outer product of two small tables."""
    low_powers = np.cumprod(np.full(1024, base, np.uint64))
    return np.outer(
        np.cumprod(np.full(count // 1024 + 1, low_powers[-1])), low_powers
    ).ravel()[:count]


class WordCache:
    """Caches per-word results, since most words in a block have already appeared in an earlier one.

    Keys and values are stored in two Arrow arrays. Above `capacity_bytes`, the newer half is evicted,
    as those words tend to be rarer.
    """

    def __init__(
        self,
        key_type: pa.DataType,
        value_type: pa.DataType,
        capacity_bytes: int = 48 << 20,
    ):
        self._keys = pa.array([], key_type)
        self._values = pa.array([], value_type)
        self._capacity_bytes = capacity_bytes

    def values(
        self, keys: pa.Array, compute: Callable[[np.ndarray], object]
    ) -> pa.Array:
        """Look up `keys`, which must be distinct. `compute` takes the indices of cache misses and returns their values."""
        if self._keys.nbytes + self._values.nbytes > self._capacity_bytes:
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        request_indices = (
            pc.index_in(self._keys, value_set=keys).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(keys), -1)
        cache_indices[request_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._keys) + np.arange(len(misses))
            self._values = pa.concat_arrays(
                [self._values, pa.array(compute(misses), self._values.type)]
            )
            self._keys = pa.concat_arrays([self._keys, keys.take(misses)])
        return self._values.take(cache_indices)
