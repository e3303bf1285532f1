"""Document fingerprinting with closed syncmers (Edgar, 2021), and pairwise fingerprint comparison.

A k-mer (k consecutive characters) is an anchor if its first or last s-mer has the minimum hash of all its s-mers.
Selection depends only on the k-mer itself, so an edit affects only the anchors that overlap it.
Anchors are at most k - s positions apart, so they cover the whole text, and two texts with a common substring of
2k - s - 1 characters share an anchor. Texts are padded by k - 1 at each end so that short texts also have anchors.

A fingerprint encodes the hash and position of each anchor. All functions here operate per row and need no shuffle.
"""

from base64 import b64decode, b64encode
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions import ColumnOrName, as_column
from almoner.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    positions_in_list,
    run_offsets,
)
from almoner.llm.blocks import split_into_blocks, to_strings, to_utf8_bytes

# Serialized anchor: its hash and its distance from the previous anchor. Records follow a two-byte header (k, s).
_RECORD_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])

# The 32-bit multipliers from the MurmurHash3 finalizer.
_MULTIPLIERS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)

_PASSAGES_TYPE = "array<struct<left_start: long, right_start: long, length: long>>"


class SyncmerParams(NamedTuple):
    """K-mer and s-mer lengths. Anchor density is about 2 / (k - s + 1), or 1 in a run of one repeated character."""

    k: int = 48
    s: int = 8


DEFAULT_SYNCMER_PARAMS = SyncmerParams()


class Anchors(NamedTuple):
    """Flattened anchors for a batch of texts. `ends` are in code points and can extend into the padding."""

    hashes: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def fingerprint_documents(
    docs: DataFrame, shape: SyncmerParams = DEFAULT_SYNCMER_PARAMS
) -> DataFrame:
    """Return only `doc_id`, `n_chars` and `fingerprint` for each row. Duplicate rows and null ids are preserved."""
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars")
    return docs.select(
        F.col("doc_id").cast("long"),
        n_chars,
        fingerprint("text", shape).alias("fingerprint"),
    )


def fingerprint(
    text: ColumnOrName, shape: SyncmerParams = DEFAULT_SYNCMER_PARAMS
) -> Column:
    """Encode the anchors of a full text of any length as Base64. Deterministic; null is treated as empty text."""
    if not 0 < shape.s < shape.k < 256:
        raise ValueError("s must be positive and below k, and k below 256")

    def encode(texts: pa.Array) -> pa.Array:
        hashes, ends, offsets = find_closed_syncmers(to_strings(texts), shape)
        records = np.empty(len(hashes), _RECORD_DTYPE)
        records["hash"], records["gap"] = hashes, np.where(
            ends == 1, 1, np.diff(ends, prepend=0)
        )
        payloads = (
            bytes(shape) + records[start:end].tobytes()
            for start, end in pairwise(offsets.tolist())
        )
        return pa.array(map(b64encode, payloads), pa.string())

    return _apply_batched_udf(encode, "string", text)


def fingerprint_similarity(
    left: ColumnOrName,
    right: ColumnOrName,
    shape: SyncmerParams = DEFAULT_SYNCMER_PARAMS,
) -> Column:
    """Compare two fingerprints and return the fraction (0 to 1) of both texts' characters covered by matched anchors.

    The n-th occurrence of an anchor matches its n-th occurrence in the other text, so occurrence counts matter.
    Identical texts score 1, including empty ones. A null fingerprint is treated as that of an empty text.
    """

    def compute_similarity(*sides: Anchors) -> pa.Array:
        covered = lengths = 0
        for anchors, matched in zip(sides, _match_anchors(*sides), strict=True):
            text_idx, starts, ends = _anchor_spans(anchors, np.sort(matched), shape)
            is_first = np.diff(text_idx, prepend=-1) > 0
            starts = np.where(is_first, starts, np.maximum(starts, np.roll(ends, 1)))
            covered = covered + np.bincount(
                text_idx, ends - starts, len(anchors.offsets) - 1
            )
            lengths = lengths + _text_lengths(anchors, shape)
        return pa.array(
            np.divide(covered, lengths, out=np.ones(len(lengths)), where=lengths > 0)
        )

    return _apply_batched_udf(
        partial(_decode_and_apply, compute_similarity, shape), "double", left, right
    )


def shared_passages(
    left: ColumnOrName,
    right: ColumnOrName,
    shape: SyncmerParams = DEFAULT_SYNCMER_PARAMS,
) -> Column:
    """Return the passages two fingerprints share, as `left_start`, `right_start` and `length` in code points.

    A passage is a run of overlapping anchors with the same shift between the texts. Anchors that are unique in both
    texts seed the alignment, so a line repeated elsewhere does not split the surrounding passage. Each anchor matches
    at most once. Passages are ordered by position in the left text. A null or empty text has no shared passages.
    """

    def find_passages(left_anchors: Anchors, right_anchors: Anchors) -> pa.Array:
        left_idx, right_idx = _match_anchors_by_position(left_anchors, right_anchors)
        (text_idx, starts, ends), shifts = (
            _anchor_spans(left_anchors, left_idx, shape),
            right_anchors.ends[right_idx] - left_anchors.ends[left_idx],
        )
        runs = run_offsets(text_idx, shifts, np.cumsum(starts > np.roll(ends, 1)))
        first, last = runs[:-1], runs[1:] - 1
        starts = starts[first]
        fields = {
            "left_start": starts,
            "right_start": starts + shifts[first],
            "length": ends[last] - starts,
        }
        offsets = np.searchsorted(
            text_idx[first], np.arange(len(left_anchors.offsets))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )

    return _apply_batched_udf(
        partial(_decode_and_apply, find_passages, shape), _PASSAGES_TYPE, left, right
    )


def find_closed_syncmers(
    texts: Sequence[str], shape: SyncmerParams = DEFAULT_SYNCMER_PARAMS
) -> Anchors:
    """Find the anchors in a batch of texts. Every s-mer tied for the minimum hash counts as a minimum."""
    k, s = shape
    lengths = np.array([len(text) for text in texts])
    # Pad with an invalid code point. Adjacent texts share their padding, so each k-mer belongs to exactly one text.
    padding = b"\xff" * 4 * (k - 1)
    code_points = np.frombuffer(
        padding.join([b"", *(text.encode("utf-32-le") for text in texts), b""]), "<u4"
    )
    smers = window_min = smer_hashes(code_points, s)
    width = 1
    while step := min(width, k - s + 1 - width):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    starts = np.flatnonzero(np.minimum(smers[: s - k], smers[k - s :]) == window_min)

    text_offsets = lengths_to_offsets(lengths + k - 1)
    starts = starts[
        np.repeat(lengths > 0, np.diff(np.searchsorted(starts, text_offsets)))
    ]
    offsets = np.searchsorted(starts, text_offsets)
    hashes = np.zeros(len(starts), np.uint64)
    for pos in (*range(0, k - s, s), k - s):
        hashes = mix64(hashes + smers[starts + pos])
    return Anchors(
        hashes.astype(np.uint32),
        starts - text_offsets[parent_indices(offsets)] + 1,
        offsets,
    )


def smer_hashes(code_points: np.ndarray, s: int) -> np.ndarray:
    """Hash every window of `s` code points. A window containing only padding gets the maximum hash."""
    symbols = (code_points + np.uint32(1)) * _MULTIPLIERS[1]
    symbols ^= symbols >> 16
    hashes = symbols[: len(code_points) - s + 1].copy()
    for pos in range(1, s):
        hashes *= _MULTIPLIERS[0]
        hashes += symbols[pos : pos + len(hashes)]
    hashes ^= hashes >> 16
    hashes *= _MULTIPLIERS[1]
    return np.invert(hashes, out=hashes)


def _apply_batched_udf(
    work: Callable[..., pa.Array], return_type: str, *columns: ColumnOrName
) -> Column:
    def process_batch(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(arrays), list(map(str, range(len(arrays)))))
        return pa.concat_arrays(
            [
                work(*block.columns)
                for block in split_into_blocks([batch], measured=batch.column_names)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not recompute a fingerprint for every expression that uses it.
    udf = F.arrow_udf(process_batch, return_type).asNondeterministic()
    return udf(*(as_column(column).cast("string") for column in columns))


def _decode_and_apply(
    work: Callable[..., pa.Array], shape: SyncmerParams, *sides: pa.Array
) -> pa.Array:
    def decode(fingerprints: pa.Array) -> Anchors:
        payloads = [
            b64decode(encoded) or bytes(shape)
            for encoded in to_utf8_bytes(fingerprints)
        ]
        if any(payload[:2] != bytes(shape) for payload in payloads):
            raise ValueError(f"A fingerprint was not made with {shape}")
        records = np.frombuffer(
            b"".join(payload[2:] for payload in payloads), _RECORD_DTYPE
        )
        offsets = lengths_to_offsets(
            [len(payload) // _RECORD_DTYPE.itemsize for payload in payloads]
        )
        cumulative_gaps = lengths_to_offsets(records["gap"])
        return Anchors(
            records["hash"],
            cumulative_gaps[1:]
            - np.repeat(cumulative_gaps[offsets[:-1]], np.diff(offsets)),
            offsets,
        )

    return work(*map(decode, sides))


def _match_anchors(left: Anchors, right: Anchors) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of matching anchors. Matching is one-to-one, even for repeated anchors."""
    return _pair_by_occurrence(_keys(left), _keys(right))


def _match_anchors_by_position(
    left: Anchors, right: Anchors
) -> tuple[np.ndarray, np.ndarray]:
    """Return as many pairs as `_match_anchors`, in `left` order, aligning repeated anchors with a unique neighbour.

    Anchor selection is context-free, so a shared passage has the same anchor sequence in both texts. Unique matches
    serve as seeds: a repeated anchor is tried at the same index offset from the previous seed, then from the next.
    """
    left_keys, right_keys = _keys(left), _keys(right)
    (left_singletons, left_singleton_idx), (right_singletons, right_singleton_idx) = (
        _find_singleton_keys(left_keys),
        _find_singleton_keys(right_keys),
    )
    _, left_idx, right_idx = np.intersect1d(
        left_singletons, right_singletons, assume_unique=True, return_indices=True
    )
    matches = np.full(len(left_keys), -1)
    is_available = np.ones(len(right_keys), bool)
    (
        matches[left_singleton_idx[left_idx]],
        is_available[right_singleton_idx[right_idx]],
    ) = (right_singleton_idx[right_idx], False)

    seeds = np.flatnonzero(matches >= 0)
    for seed_offset in (-1, 0) if len(seeds) else ():
        unmatched = np.flatnonzero(matches < 0)
        seed = seeds.take(np.searchsorted(seeds, unmatched) + seed_offset, mode="clip")
        candidates = np.clip(matches[seed] + unmatched - seed, 0, len(right_keys) - 1)
        is_aligned = (
            right.ends[candidates] - left.ends[unmatched]
            == right.ends[matches[seed]] - left.ends[seed]
        )
        is_match = (
            is_aligned
            & (right_keys[candidates] == left_keys[unmatched])
            & is_available[candidates]
            & (left_keys[seed] >> 32 == left_keys[unmatched] >> 32)
        )
        assigned, first_idx = np.unique(candidates[is_match], return_index=True)
        matches[unmatched[is_match][first_idx]], is_available[assigned] = (
            assigned,
            False,
        )

    left_unmatched = np.flatnonzero(matches < 0)
    right_unmatched = np.flatnonzero(is_available)
    left_idx, right_idx = _pair_by_occurrence(
        left_keys[left_unmatched], right_keys[right_unmatched]
    )
    matches[left_unmatched[left_idx]] = right_unmatched[right_idx]
    return np.flatnonzero(matches >= 0), matches[matches >= 0]


def _keys(anchors: Anchors) -> np.ndarray:
    """Build a composite key per anchor, with the text index in the high 32 bits and the hash in the low 32 bits."""
    return parent_indices(anchors.offsets) << 32 | anchors.hashes


def _find_singleton_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct_keys, indices, counts = np.unique(
        keys, return_index=True, return_counts=True
    )
    return distinct_keys[counts == 1], indices[counts == 1]


def _pair_by_occurrence(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner join two key arrays on (key, occurrence number) and return the matching indices into each."""
    orders = [np.argsort(side, kind="stable") for side in keys]
    left_sorted = keys[0][orders[0]]
    right_sorted = keys[1][orders[1]]
    candidates = np.searchsorted(right_sorted, left_sorted) + positions_in_list(
        run_offsets(left_sorted)
    )
    is_match = candidates < np.searchsorted(right_sorted, left_sorted, "right")
    return orders[0][is_match], orders[1][candidates[is_match]]


def _text_lengths(anchors: Anchors, shape: SyncmerParams) -> np.ndarray:
    last_ends = np.append(anchors.ends, 0)[anchors.offsets[1:] - 1]
    return np.where(np.diff(anchors.offsets) > 0, last_ends - shape.k + 1, 0)


def _anchor_spans(
    anchors: Anchors, indices: np.ndarray, shape: SyncmerParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of the anchors at `indices`, clipped to exclude padding."""
    text_idx = parent_indices(anchors.offsets)[indices]
    ends = anchors.ends[indices]
    return (
        text_idx,
        np.maximum(ends - shape.k, 0),
        np.minimum(ends, _text_lengths(anchors, shape)[text_idx]),
    )
