"""Tests for syncmer fingerprints against a reference that selects and matches anchors on raw code points."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from almoner.llm.fingerprints import (
    DEFAULT_SYNCMER_PARAMS,
    SyncmerParams,
    find_closed_syncmers,
    fingerprint,
    fingerprint_documents,
    smer_hashes,
    fingerprint_similarity,
    shared_passages,
)
from almoner.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    counted,
    documents,
    apply_random_edits,
    generate_words,
)


def compute_reference_anchors(text, params):
    """Return the end offset and code points of each anchor (closed syncmer)."""
    padding = [2**32 - 1] * (params.k - 1)
    code_points = [*padding, *map(ord, text), *padding] if text else []
    kmers = (
        (start + 1, tuple(code_points[start : start + params.k]))
        for start in range(len(code_points) - params.k + 1)
    )
    hashed_kmers = (
        (end, kmer, smer_hashes(np.array(kmer, np.uint32), params.s))
        for end, kmer in kmers
    )
    return [
        (end, kmer)
        for end, kmer, hashes in hashed_kmers
        if hashes.min() in (hashes[0], hashes[-1])
    ]


def compute_reference_similarity(texts, params=DEFAULT_SYNCMER_PARAMS):
    ends_by_kmer = defaultdict(lambda: ([], []))
    for side, text in enumerate(texts):
        for end, kmer in compute_reference_anchors(text, params):
            ends_by_kmer[kmer][side].append(end)
    matched_ends = (
        pair for ends_by_side in ends_by_kmer.values() for pair in zip(*ends_by_side)
    )
    covered = {
        (side, offset)
        for pair in matched_ends
        for side, end in enumerate(pair)
        for offset in range(end - params.k, end)
    }
    return (
        sum(0 <= offset < len(texts[side]) for side, offset in covered)
        / sum(map(len, texts))
        if any(texts)
        else 1
    )


def compare(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "left string, right string").coalesce(2)
    pairs_df = pairs_df.withColumns(
        {"a": fingerprint("left"), "b": fingerprint("right")}
    )
    return pairs_df.select(
        "left", "right", fingerprint_similarity("a", "b"), shared_passages("a", "b")
    ).collect()


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00😀", max_size=40), min_size=1, max_size=4),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_anchors_are_closed_syncmers_with_bounded_gaps(texts, s, max_gap):
    params = SyncmerParams(s + max_gap, s)
    actual = find_closed_syncmers(texts, params)
    expected = [compute_reference_anchors(text, params) for text in texts]
    ends_by_text = np.split(actual.ends, actual.offsets[1:-1])
    assert [ends.tolist() for ends in ends_by_text] == [
        [end for end, _ in anchors] for anchors in expected
    ]
    assert all((np.diff(ends) <= max_gap).all() for ends in ends_by_text)
    kmers = [kmer for anchors in expected for _, kmer in anchors]
    assert (
        len(set(kmers))
        == len(set(actual.hashes))
        == len(set(zip(kmers, actual.hashes)))
    )


def test_similarity_matches_reference_and_passages_occur_in_both_texts(spark):
    words = generate_words(1, 300)
    unrelated_text = " ".join(generate_words(2, 300))
    text = " ".join(words)
    midpoint = len(text) // 2
    variants = [
        text,
        unrelated_text,
        text[:midpoint] + unrelated_text[:midpoint],
        text[midpoint:] + text[:midpoint],
    ]
    variants += [" ".join(apply_random_edits(words, 5, 0)), text * 2]
    short_texts = [
        edge_case for edge_case in EDGE_CASE_TEXTS if len(edge_case or "") < 999
    ] + ["a" * 200, "a" * 300, "the " * 90]
    actual = compare(
        spark,
        [
            *((text, variant) for variant in variants),
            *((a, b) for a in short_texts for b in short_texts),
        ],
    )
    for left, right, score, passages in actual:
        assert score == pytest.approx(
            compute_reference_similarity([left or "", right or ""])
        )
        assert all(
            length and left[a : a + length] == right[b : b + length]
            for a, b, length in passages
        )
    assert [row[2] for row in actual[:4]] == pytest.approx([1, 0, 0.5, 1], abs=0.06)
    assert actual[0][3] == [(0, 0, len(text))]


def test_finds_passage_of_guaranteed_length_at_any_offset_including_long_texts(spark):
    length = 2 * DEFAULT_SYNCMER_PARAMS.k - DEFAULT_SYNCMER_PARAMS.s - 1
    source = " ".join(generate_words(3, 99, "de"))
    prefixes = [
        " ".join(generate_words(4, 250_000)),
        *(" ".join(generate_words(seed, 30)) for seed in range(60)),
    ]
    actual = compare(
        spark,
        [
            (source, f"{prefix}{source[offset : offset + length]}!")
            for offset, prefix in enumerate(prefixes, 1)
        ],
    )
    for offset, (prefix, row) in enumerate(zip(prefixes, actual, strict=True), 1):
        assert [b - a for a, b, size in row[3] if size >= DEFAULT_SYNCMER_PARAMS.k] == [
            len(prefix) - offset
        ]


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(spark):
    actual = fingerprint_documents(documents(spark, EDGE_CASE_ROWS)).collect()
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    assert [row[:2] for row in actual] == [
        (doc_id, len(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    fingerprints = [row.fingerprint for row in actual]
    assert (
        len(set(texts)) == len(set(fingerprints)) == len(set(zip(texts, fingerprints)))
    )
    assert counted(
        fingerprint_documents(documents(spark, EDGE_CASE_ROWS[::-1], 1))
    ) == counted(spark.createDataFrame(actual))
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_rejects_mismatched_or_invalid_syncmer_params(spark):
    fingerprints_df = fingerprint_documents(
        documents(spark, [(1, "a")]), SyncmerParams(9, 3)
    )
    with pytest.raises(PythonException, match="not made with"):
        fingerprints_df.select(
            fingerprint_similarity("fingerprint", "fingerprint")
        ).collect()
    with pytest.raises(ValueError, match="below k"):
        fingerprint("text", SyncmerParams(8, 8))


def test_repeated_line_does_not_split_shared_passage(spark):
    footer = " ".join(generate_words(5, 40, "de"))
    pages = [
        f"{' '.join(generate_words(seed, 60))}\n{footer}\n" for seed in range(10, 15)
    ]
    book = "".join([*pages, "The end"])
    start = len(pages[0]) + len(pages[1]) - len(footer)
    excerpt = "".join(pages[:4])[start:]
    periodic_text = "ab" * 200
    pairs = [
        (book, excerpt),
        (excerpt, book),
        (periodic_text, periodic_text),
        (None, book),
        ("", ""),
    ]
    (passage,), (swapped_passage,), *other_passages = (
        row[3] for row in compare(spark, pairs)
    )
    assert passage.left_start - passage.right_start == start
    assert passage.length >= len(excerpt) - 2 * (
        DEFAULT_SYNCMER_PARAMS.k - DEFAULT_SYNCMER_PARAMS.s
    )
    assert swapped_passage == (passage.right_start, passage.left_start, passage.length)
    assert other_passages == [[(0, 0, len(periodic_text))], [], []]


def test_reordered_repeated_lines_yield_valid_passages_regardless_of_batch_size(spark):
    rng = random.Random(0)
    lines = [" ".join(generate_words(seed, 25)) for seed in range(6)] + ["=" * 70]
    pairs = [
        tuple("\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in "ab")
        for _ in range(150)
    ]
    batched_results = compare(spark, pairs)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        assert compare(spark, pairs) == batched_results
    for left, right, score, passages in batched_results:
        assert bool(passages) == (score > 0 and left != "")
        assert all(
            length and left[a : a + length] == right[b : b + length]
            for a, b, length in passages
        )
