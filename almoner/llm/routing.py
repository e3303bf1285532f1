"""Multi-level shuffle of 64-bit integer key-value pairs, compressed to about six bytes per pair.

Each sender sorts its pairs and packs them into one payload row per destination. With as many partitions as
senders, payloads would get more numerous and smaller as the data grows. Each sender is therefore limited to
`fan_out` destinations: if there are more partitions, relay tasks merge the payloads for a range of partitions
and split them again. Each level is one Spark shuffle of at most `fan_out` rows per sender.
"""

from collections.abc import Iterator
from itertools import count, pairwise
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from almoner.llm.arrays import mix64, run_offsets
from almoner.llm.blocks import arrow_schema, to_record_batch

PAYLOAD_SCHEMA = "node int, keys binary, values binary"


class Route(NamedTuple):
    """Range partitioning plan. Each partition covers `width` consecutive values of the keys' upper 32 bits."""

    partitions: int
    width: int
    fan_out: int

    @classmethod
    def of_hashes(cls, partitions: int, fan_out: int) -> Self:
        """Create a route with equal-width ranges for uniformly distributed keys."""
        return cls(partitions, ceil(2**32 / partitions), fan_out)

    def partition_of(self, key: Column) -> Column:
        """Return a key's partition id, for co-partitioning regular rows with the payloads."""
        return F.call_function(
            "div", F.shiftrightunsigned(key, 32), F.lit(self.width)
        ).cast("int")

    def spans(self) -> list[int]:
        """Return the number of partitions that a node covers at each level. The last is always 1."""
        n_levels = next(
            level for level in count(1) if self.fan_out**level >= self.partitions
        )
        branching_factor = next(
            factor for factor in count(1) if factor**n_levels >= self.partitions
        )
        return [branching_factor**level for level in reversed(range(n_levels))]

    def parcels(
        self, sender_id: int, keys: np.ndarray, values: np.ndarray, level: int = 0
    ) -> Iterator[tuple]:
        """Yield the payload rows for one shuffle level. The pairs must be sorted by unsigned key.

        Each partition range has as many relays as partitions, and a hash of `sender_id` selects one of them.
        """
        span = self.spans()[level]
        range_ids = (keys >> 32) // (self.width * span)
        relay_offset = (
            int(mix64(np.array([sender_id << 8 | level], np.uint64))[0]) % span
        )
        for start, end in pairwise(run_offsets(range_ids).tolist()):
            deltas = np.diff(keys[start:end], prepend=np.uint64(0))
            yield int(range_ids[start]) * span + relay_offset, pack(deltas), pack(
                values[start:end]
            )

    def relayed(self, payloads: DataFrame, add_up: bool = False) -> DataFrame:
        """Relay payloads until `node` is their final partition. With `add_up`, relays sum the values by key."""
        for level in range(1, len(self.spans())):
            payloads = self._relay(payloads, level, add_up)
        return payloads

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group rows by `node`, which must be a partition id, with one task per partition."""
        return df.repartitionById(self.partitions, "node").groupBy("node")

    def _relay(self, payloads: DataFrame, level: int, add_up: bool) -> DataFrame:
        schema = arrow_schema(PAYLOAD_SCHEMA)
        span = self.spans()[level - 1]

        def forward_payloads(incoming: pa.Table) -> pa.Table:
            rows = self.parcels(
                incoming["node"][0].as_py(), *unpack_payloads(incoming, add_up), level
            )
            return pa.table(to_record_batch(zip(*rows, strict=True), schema))

        repartitioned = payloads.repartitionById(
            ceil(self.partitions / span) * span, "node"
        )
        return repartitioned.groupBy("node").applyInArrow(
            forward_payloads, PAYLOAD_SCHEMA
        )


def unpack_payloads(
    payloads: pa.Table, add_up: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode payloads into keys and values, sorted by unsigned key. With `add_up`, sum the values by key."""
    keys = np.concatenate(
        [
            np.empty(0, np.int64),
            *(unpack(deltas).cumsum() for deltas in payloads["keys"].to_pylist()),
        ]
    )
    values = np.concatenate(
        [np.empty(0, np.int64), *map(unpack, payloads["values"].to_pylist())]
    )
    order = np.argsort(keys.view(np.uint64))
    keys = keys.view(np.uint64)[order]
    values = values[order]
    if not add_up:
        return keys, values
    run_starts = run_offsets(keys)[:-1]
    return keys[run_starts], np.add.reduceat(values, run_starts)


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with Zstandard, one byte plane at a time, so that small values compress well."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=8 * len(values))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    chunks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack` into signed 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).view("<i8").ravel()
