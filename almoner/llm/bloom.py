"""A size-bounded Bloom filter for pre-filtering rows before a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_BYTES = 16 << 20

# Each key sets six bits in one 64-bit word. The key's high bits select the word, and these shifts select the bits.
_SHIFTS = range(0, 36, 6)


class BloomFilter:
    """A Bloom filter over a single-column DataFrame of uniformly distributed 64-bit hashes.

    The filter is built in Spark, and only its 64-bit words are collected to the driver. It is sized by
    `words_per_key` and capped at `max_bytes`. There are no false negatives, but the false positive rate grows
    once the cap is reached, so the filter must always be followed by an exact join.
    """

    def __init__(
        self,
        keys: DataFrame,
        words_per_key: float = 0.25,
        max_bytes: int = FILTER_BYTES,
    ):
        max_words = int(min(2 * words_per_key * keys.count(), max_bytes // 8))
        self._shift = 64 - max(1, max_words.bit_length() - 1)
        key = F.col(keys.columns[0])
        indices, words = (
            keys.groupBy(self._place(key))
            .agg(F.bit_or(_bit_mask(key)))
            .toArrow()
            .columns
        )
        self._words = np.zeros(1 << (64 - self._shift), np.int64)
        self._words[indices.to_numpy()] = words.to_numpy()

    def passes(self, spark: SparkSession, key: Column) -> Column:
        """Return a boolean column, evaluated in the JVM, that is true if the filter might contain `key`."""
        words = spark.createDataFrame(
            pa.table({"words": pa.array([self._words])})
        ).scalar()
        return (
            _bit_mask(key).bitwiseAND(F.bitwise_not(F.get(words, self._place(key))))
            == 0
        )

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned `keys` that the filter might contain."""
        words = self._words.view(np.uint64)[(keys >> self._shift).view(np.int64)]
        indices = np.flatnonzero(words)
        for shift in _SHIFTS:
            indices = indices[words[indices] >> (keys[indices] >> shift & 63) & 1 > 0]
        return indices

    def _place(self, key: Column) -> Column:
        return F.shiftrightunsigned(key, self._shift).cast("int")


def _bit_mask(key: Column) -> Column:
    mask = F.lit(0)
    for shift in _SHIFTS:
        bit = F.shiftrightunsigned(key, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask
