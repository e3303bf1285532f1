"""Tests for harmonic packing: each token lands in exactly one piece, and sequences meet the padding limit."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, batched
from math import ceil

import numpy as np
import pytest

from almoner.llm.packing import (
    HarmonicPacker,
    Piece,
    assemble_sequences,
    pack_documents,
    packed_piece_digests,
)
from almoner.llm.tokens import WORD_BPE, vocabulary_path
from tests.builders import read_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_reference_token_ids,
    generate_words,
)


def grouped(pieces, key_field, offset_field):
    """Group pieces by `key_field` and assert that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_field]):
        groups[piece[key_field]].append(piece)
    for group in groups.values():
        assert [piece[offset_field] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group[:-1]),
        ]
    return groups


def pack_lengths(lengths, capacity, max_padding):
    packer = HarmonicPacker(capacity, max_padding)
    sequences = [
        sequence
        for length in lengths
        for sequence in packer.add(Piece(0, 0, length, bytes(4 * length)))
    ]
    return [
        (size_class, [piece.length for piece in pieces])
        for size_class, pieces in [*sequences, *packer.close()]
    ]


def test_size_class_k_sequence_holds_k_documents():
    actual = pack_lengths([7, 5, 4, 6, 4, 4, 15, 5, 3, 4], capacity=12, max_padding=0.5)
    assert actual == [
        (1, [7]),
        (2, [5, 6]),
        (3, [4, 4, 4]),
        (1, [12]),
        (None, [3, 3, 4, 2]),
        (None, [3]),
    ]


def test_splits_documents_to_fit_size_classes():
    assert pack_lengths([10, 10, 4], capacity=12, max_padding=0) == [
        (2, [6, 6]),
        (3, [4, 4, 4]),
    ]


@pytest.mark.parametrize(
    ("capacity", "max_padding"), [(2048, 0.02), (50, 0.1), (64, 0.5)]
)
def test_packs_edge_case_rows_without_losing_tokens(spark, capacity, max_padding):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + seed, " ".join(generate_words(seed, seed % 40)))
            for seed in range(300)
        ),
    ]
    pieces = pack_documents(
        documents(spark, rows), vocabulary_path(WORD_BPE), 1, capacity, max_padding
    ).collect()
    reference_ids = get_reference_token_ids(WORD_BPE, (text for _, text in rows))
    expected = Counter(
        (row[0], len(ids) + 1, *token)
        for row, ids in zip(rows, reference_ids)
        for token in enumerate([*ids, 1])
    )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    )
    sequences = grouped(pieces, "sequence_id", "offset").values()
    sequence_lengths = sorted(
        sum(piece.length for piece in sequence) for sequence in sequences
    )
    assert (1 - max_padding) * capacity <= sequence_lengths[3] and sequence_lengths[
        -1
    ] <= capacity
    for sequence in sequences:
        if size_class := sequence[0].size_class:
            assert [capacity // piece.length for piece in sequence] == [
                size_class
            ] * size_class


@pytest.mark.parametrize("max_padding", [0, 0.1, 0.5])
def test_sequences_match_reference_packer(spark, max_padding):
    rows = [(seed, " ".join(generate_words(seed, seed % 60))) for seed in range(200)]
    capacity = 60
    pieces_by_class = defaultdict(list)
    for (doc_id, _), ids in zip(
        rows, get_reference_token_ids(WORD_BPE, (text for _, text in rows))
    ):
        remaining = [(doc_id, position) for position in range(len(ids) + 1)]
        while remaining:
            candidate_lengths = range(1, min(len(remaining), capacity) + 1)
            length = max(
                length
                for length in candidate_lengths
                if capacity % length <= max_padding * capacity
            )
            pieces_by_class[capacity // length].append(remaining[:length])
            remaining = remaining[length:]
    bins = [
        (size, group)
        for size, pieces in pieces_by_class.items()
        for group in batched(pieces, size)
    ]
    leftover_tokens = sorted(
        token
        for size, group in bins
        if len(group) < size
        for piece in group
        for token in piece
    )

    packed = pack_documents(
        documents(spark, rows, 1), vocabulary_path(WORD_BPE), 1, capacity, max_padding
    ).collect()
    actual = [
        (
            pieces[0].size_class,
            [
                (piece.doc_id, piece.start + offset)
                for piece in pieces
                for offset in range(piece.length)
            ],
        )
        for pieces in grouped(packed, "sequence_id", "offset").values()
    ]
    full_sequences = sorted(
        (size, sum(group, [])) for size, group in bins if len(group) == size
    )
    assert sorted(sequence for sequence in actual if sequence[0]) == full_sequences
    assert (
        sorted(token for size, tokens in actual if not size for token in tokens)
        == leftover_tokens
    )
    assert len(actual) == len(full_sequences) + ceil(len(leftover_tokens) / capacity)


def test_assembles_and_pads_sequences(spark):
    pieces = pack_documents(
        documents(spark, [(1, "a b"), (2, "c d")], 1),
        vocabulary_path(WORD_BPE),
        1,
        8,
        0.5,
    )
    (row,) = assemble_sequences(pieces, pad_id=300, capacity=8).collect()
    first, second = get_reference_token_ids(WORD_BPE, ["a b", "c d"])
    assert (np.frombuffer(row.token_ids, "<u4").tolist(), row.lengths) == (
        [*first, 1, *second, 1, 300, 300],
        [3, 3],
    )


def test_handles_empty_input(spark):
    assert (
        pack_documents(documents(spark, []), vocabulary_path(WORD_BPE), 1).collect()
        == []
    )


def test_packed_piece_digests_match_reference(spark, sample_folder):
    rows = read_rows(sample_folder, "documents")
    pieces = packed_piece_digests(spark, sample_folder).collect()
    pieces_by_doc = grouped(pieces, "doc_id", "start")
    for row, reference_ids in zip(
        rows, get_reference_token_ids(WORD_BPE, (row["text"] for row in rows))
    ):
        ids, doc_pieces = (
            np.array([*reference_ids, 1], "<u4"),
            pieces_by_doc[row["doc_id"]],
        )
        assert (
            sum(piece.length for piece in doc_pieces)
            == doc_pieces[0].doc_tokens
            == len(ids)
        )
        assert all(
            piece.ids_crc32 == zlib.crc32(ids[piece.start : piece.start + piece.length])
            for piece in doc_pieces
        )
    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(
        grouped(pieces, "sequence_id", "offset")
    )
