"""Tests for benchmark decontamination against a full dynamic programming edit distance table."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm.contamination import (
    benchmark_leaks,
    find_best_match,
    count_candidate_pairs,
    drop_contaminated,
    find_contamination,
    select_rarest_pieces,
)
from tests.builders import read_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    counted,
    documents,
    apply_random_edits,
    generate_words,
    words_of,
)
from tests.test_scaling import capture_query_plans


def compute_edit_distances_by_end(pattern, text, anchored=False):
    row = list(range(len(text) + 1)) if anchored else [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for end, text_token in enumerate(text, 1):
            row.append(
                min(
                    prev_row[end - 1] + (pattern_token != text_token),
                    prev_row[end] + 1,
                    row[-1] + 1,
                )
            )
    return row


def benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, "extra") for item in items], "item_id long, text string, doc_id string"
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    pattern=st.lists(st.integers(0, 2), min_size=1, max_size=80),
    text=st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distances = compute_edit_distances_by_end(pattern, text)
    assert find_best_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize(
    ("error_rate", "filter_bytes"), [(0, 10**6), (0.2, 16), (0.5, 10**6)]
)
def test_finds_all_and_only_matches_within_error_rate(spark, error_rate, filter_bytes):
    rng = random.Random(1)
    items = [
        rng.choices("abcd", k=length)
        for length in (1, 2, 4, 5, 7, 9, 10, 11, 14, 20, 70)
    ]
    texts = [rng.choices("abcd", k=rng.randrange(30)) for _ in range(60)]
    texts += [
        [*texts[num_edits], *apply_random_edits(item, num_edits, num_edits)]
        for item in items[5:]
        for num_edits in range(6)
    ]
    expected = {
        (doc_id, item_id): distance
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := min(compute_edit_distances_by_end(item, text)))
        <= len(item) * error_rate
    }
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    actual = find_contamination(
        docs_df, benchmark_df, error_rate, filter_bytes
    ).collect()
    assert (
        len(actual) == len(expected)
        and {row[:2]: row.distance for row in actual} == expected
    )
    for row in actual:
        passage = " ".join(texts[row.doc_id])[row.start : row.end].split()
        assert (
            compute_edit_distances_by_end(items[row.item_id], passage, anchored=True)[
                -1
            ]
            == row.distance
        )


@pytest.mark.parametrize("count", [1, 2, 3, 7])
def test_selected_pieces_minimize_total_frequency(count):
    frequencies = np.random.default_rng(count).random((3, 7))

    def compute_cost(pieces):
        has_overlap = any(left[1] > right[0] for left, right in pairwise(pieces))
        return (
            np.inf
            if has_overlap
            else sum(frequencies[end - start - 1, start] for start, end in pieces)
        )

    candidate_spans = [
        (start, end)
        for start in range(7)
        for end in range(start + 1, min(start + 3, 7) + 1)
    ]
    actual = select_rarest_pieces(frequencies, count)
    assert len(actual) == count and compute_cost(actual) == pytest.approx(
        min(map(compute_cost, combinations(candidate_spans, count)))
    )


def test_common_prefix_yields_no_candidates_and_corpus_is_scanned_once(spark, tmp_path):
    prefix = "which of the following is"
    items = [
        f"{prefix} {' '.join(generate_words(seed, 24, 'de'))}" for seed in range(5000)
    ]
    texts = [
        *(f"{prefix} {' '.join(generate_words(seed, 200))}" for seed in range(30)),
        f"so, {items[4321]}",
    ]
    documents(spark, enumerate(texts)).write.parquet(str(tmp_path / "corpus"))
    docs_df = spark.read.parquet(str(tmp_path / "corpus"))
    benchmark_df = benchmark(spark, enumerate(items))
    actual = []
    assert count_candidate_pairs(docs_df.filter(docs_df.doc_id < 30), benchmark_df) == 0
    plans = capture_query_plans(
        spark,
        lambda: actual.extend(find_contamination(docs_df, benchmark_df).collect()),
    )
    assert [row[:2] for row in actual] == [(30, 4321)]
    assert sum("struct<doc_id:bigint,text:string>" in plan for plan in plans) == 1


def test_breaks_ties_by_first_shortest_passage_and_handles_long_items(spark):
    long_item = generate_words(8, 900, "es")
    docs_df = documents(
        spark,
        [
            (1, "z X b c d e z a b c d Y"),
            (2, " ".join(apply_random_edits(long_item, 150, 0))),
        ],
    )
    benchmark_df = benchmark(spark, [(7, "a b c d e"), (8, " ".join(long_item))])
    short_match, long_match = sorted(
        find_contamination(docs_df, benchmark_df).collect()
    )
    assert short_match == (1, 7, 5, 1, 4, 11)
    assert long_match[:4] == (
        2,
        8,
        900,
        min(
            compute_edit_distances_by_end(
                long_item, apply_random_edits(long_item, 150, 0)
            )
        ),
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_words(77, 20, "de")
    contaminated_text = (
        f"{' '.join(generate_words(5, 200_000))} 😀 {'!\n'.join(item).title()}"
    )
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (50, contaminated_text),
            (50, contaminated_text),
            (None, contaminated_text),
        ],
    )
    benchmark_df = benchmark(
        spark, [(1, None), (2, ""), (3, "?!"), *[(None, " ".join(item).title())] * 2]
    )
    expected_match = (
        None,
        20,
        0,
        contaminated_text.index("😀") + 2,
        len(contaminated_text),
    )
    assert counted(find_contamination(docs_df, benchmark_df)) == {
        (50, *expected_match): 2,
        (None, *expected_match): 1,
    }
    assert counted(
        drop_contaminated(docs_df, benchmark_df, filter_bytes=100)
    ) == counted(documents(spark, EDGE_CASE_ROWS))


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert find_contamination(docs_df, benchmark(spark, [])).collect() == []
    assert counted(drop_contaminated(docs_df, benchmark(spark, []))) == counted(docs_df)


def test_entry_point_finds_all_exact_matches(spark, sample_folder):
    texts, items = (
        {
            row[id_column]: f" {' '.join(words_of(row['text']))} "
            for row in read_rows(sample_folder, table_name)
        }
        for table_name, id_column in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    assert (
        expected
        and {
            row[:2]
            for row in benchmark_leaks(spark, sample_folder).collect()
            if not row.distance
        }
        == expected
    )
