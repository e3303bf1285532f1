"""Tests for Stupid Backoff scoring against hand-computed values, a reference implementation and SQL."""

from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm.backoff import (
    LANGUAGE_MODEL_SCORES_SQL,
    PartitionSizes,
    compute_backoff_scores,
    count_ngrams,
    language_model_scores,
    phrase_hash,
)
from almoner.llm.routing import Route, unpack_payloads
from tests.comparing import assert_tables_equal, connect
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words, words_of


def ngram_counts(texts, order):
    """Count all n-grams up to the given order. The empty n-gram holds the total word count."""
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[start : start + n])
            for n in range(1, order + 1)
            for start in range(len(words) - n + 1)
        )
    return counts


def compute_reference_score(text, counts, held_out_counts, order):
    def score_ngram(ngram):
        ngram_count, context_count = (
            counts[key] - held_out_counts[key] for key in (ngram, ngram[:-1])
        )
        if len(ngram) == 1:
            return (ngram_count + 1) / (context_count + 1)
        return (
            ngram_count / context_count if ngram_count else 0.4 * score_ngram(ngram[1:])
        )

    words = words_of(text)
    return sum(
        log10(score_ngram(tuple(words[max(0, end - order) : end])))
        for end in range(1, len(words) + 1)
    )


def test_scores_against_reference_corpus_match_hand_computed_values(spark):
    reference_df = documents(spark, [(1, "a b c"), (2, "a b d"), (3, "x b c")])
    (row,) = compute_backoff_scores(
        documents(spark, [(9, "A, b c? b z")]), count_ngrams(reference_df)
    ).collect()
    expected = [3 / 10, 2 / 2, 1 / 2, 0.4 * 0.4 * 4 / 10, 0.4 * 0.4 * 1 / 10]
    assert row[:4] == (9, 5, 4, 1)
    assert row.log10_score == pytest.approx(sum(map(log10, expected)))
    assert row.perplexity == pytest.approx(10 ** (-row.log10_score / 5))


@pytest.mark.parametrize(
    ("order", "sizes"),
    [
        (1, PartitionSizes()),
        (3, PartitionSizes(4000, fan_out=3)),
        (5, PartitionSizes()),
    ],
)
def test_leave_one_out_scores_match_reference(spark, many_tasks, order, sizes):
    hot_phrase = " ".join(generate_words(0, 12))
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + seed, f"{' '.join(generate_words(seed % 25, 40))} {hot_phrase}")
            for seed in range(40)
        ),
    ]
    counts = ngram_counts((text for _, text in rows), order)
    expected = [
        (
            doc_id,
            len(words_of(text)),
            compute_reference_score(text, counts, ngram_counts([text], order), order),
        )
        for doc_id, text in rows
    ]
    actual = compute_backoff_scores(
        documents(spark, rows, 8), order=order, sizes=sizes
    ).collect()
    assert all((row.perplexity is None) == (row.n_words == 0) for row in actual)
    actual = [(row.doc_id, row.n_words, row.log10_score) for row in actual]
    assert sorted(actual, key=str) == [
        (*key, pytest.approx(score)) for *key, score in sorted(expected, key=str)
    ]


def test_saved_ngram_counts_can_be_queried_and_reused(spark, tmp_path):
    rows = [
        (0, " ".join(generate_words(0, 9) * 30_000)),
        *((seed, " ".join(generate_words(seed % 9, 50))) for seed in range(1, 13)),
    ]
    counts = ngram_counts((text for _, text in rows), 2)
    docs_df = documents(spark, rows)
    count_ngrams(docs_df, order=2).write.partitionBy("n").parquet(
        str(tmp_path / "counts")
    )
    counts_df = spark.read.parquet(str(tmp_path / "counts"))
    expected = [
        (len(ngram), phrase_hash(" ".join(ngram)), count)
        for ngram, count in counts.items()
    ]
    assert sorted(counts_df.select("n", "hash", "count").collect()) == sorted(expected)

    actual = compute_backoff_scores(
        docs_df.filter(docs_df.doc_id < 5), counts_df, order=2, leave_out=True
    ).collect()
    expected = [
        compute_reference_score(text, counts, ngram_counts([text], 2), 2)
        for _, text in rows[:5]
    ]
    assert [row.log10_score for row in sorted(actual)] == pytest.approx(expected)


def count_shuffled_rows(num_blocks, fan_out):
    """Simulate routing 2,000 keys per block to `num_blocks` partitions and return the row count of each exchange."""
    route = Route.of_hashes(num_blocks, fan_out)
    rng = np.random.default_rng(0)
    row_counts = []
    data_by_node = {
        node: (np.sort(rng.integers(0, 2**64, 2000, np.uint64)), np.ones(2000, int))
        for node in range(num_blocks)
    }
    for level in range(len(route.spans())):
        payloads_by_node = defaultdict(list)
        for sender, pairs in data_by_node.items():
            for node, keys, values in route.parcels(sender, *pairs, level):
                payloads_by_node[node].append({"keys": keys, "values": values})
        data_by_node = {
            node: unpack_payloads(pa.Table.from_pylist(payloads))
            for node, payloads in payloads_by_node.items()
        }
        row_counts.append(sum(map(len, payloads_by_node.values())))
    assert all(
        ((keys >> 32) // route.width == node).all()
        for node, (keys, _) in data_by_node.items()
    )
    assert sum(len(keys) for keys, _ in data_by_node.values()) == 2000 * num_blocks
    return row_counts


def test_bounded_fan_out_scales_shuffled_rows_near_linearly_with_blocks():
    assert count_shuffled_rows(64, fan_out=64) == [
        16 * count_shuffled_rows(16, fan_out=64)[0]
    ]
    small_counts = count_shuffled_rows(256, fan_out=4)
    large_counts = count_shuffled_rows(1024, fan_out=4)
    assert max(small_counts) == 4 * 256 and max(large_counts) == 4 * 1024
    assert sum(large_counts) <= 5.2 * sum(small_counts)


def test_handles_empty_tables_and_null_text(spark):
    assert compute_backoff_scores(documents(spark, [])).collect() == []
    assert compute_backoff_scores(documents(spark, [(1, None)])).first() == (
        1,
        0,
        0,
        0,
        0.0,
        None,
    )
    empty_counts_df = count_ngrams(documents(spark, []))
    assert compute_backoff_scores(
        documents(spark, [(1, "a")]), empty_counts_df
    ).first() == (1, 1, 0, 1, 0.0, 1.0)


def test_entry_point_matches_sql(spark, sample_folder):
    with connect(sample_folder) as connection:
        expected = connection.sql(LANGUAGE_MODEL_SCORES_SQL).to_arrow_table()
    assert_tables_equal(language_model_scores(spark, sample_folder), expected)
