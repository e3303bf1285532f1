"""Tests for word splitting, block processing and other helpers shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from almoner.llm.arrays import InvertedIndex, mix64
from almoner.llm.blocks import map_blocks, to_strings
from almoner.llm.words import WordCache, split_words
from tests.llm.corpus import documents, words_of


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(st.text("abAB1 .é\u0301İΣ水😀\n", max_size=14), max_size=5))
def test_word_hashes_match_only_for_equal_words(texts):
    words = split_words(texts)
    expected = [word for text in texts for word in words_of(text)]
    actual = [
        words_of(texts[text_index][start:end])
        for text_index, start, end in zip(words.owners, words.starts, words.ends)
    ]
    assert actual == [[word] for word in expected]
    assert (
        len(set(words.hashes))
        == len(set(expected))
        == len(set(zip(words.hashes, expected)))
    )


def test_ngrams_respect_text_boundaries_and_word_order():
    hashes, positions = split_words(["a b a", "", "b", "A, b"]).ngrams(2)
    assert list(positions) == [0, 1, 4]
    assert hashes[0] == hashes[2] != hashes[1]


def test_inverted_index_returns_all_entries_for_hash():
    index = InvertedIndex(mix64(np.array([7, 8, 7], np.uint64)))
    probes, entries = index.find(mix64(np.array([9, 7, 8], np.uint64)))
    assert list(zip(probes, entries)) == [(1, 0), (1, 2), (2, 1)]


def test_cache_computes_each_key_once_and_stays_correct_after_eviction():
    def get_squares(cache, keys):
        def compute(indices):
            computed_keys.extend(np.array(keys)[indices])
            return np.array(keys)[indices] ** 2

        return cache.values(pa.array(keys), compute).to_pylist()

    for capacity, expected_misses in ((1000, 4), (1, 6)):
        cache, computed_keys = WordCache(pa.int64(), pa.int64(), capacity), []
        assert [get_squares(cache, [1, 2, 3]), get_squares(cache, [3, 4, 2, 1])] == [
            [1, 4, 9],
            [9, 16, 4, 1],
        ]
        assert len(computed_keys) == expected_misses


def test_blocks_respect_size_limits_without_splitting_texts(spark):
    def get_text_lengths(blocks):
        yield [[[len(text) for text in to_strings(block["text"])] for block in blocks]]

    lengths = [900] * 20 + [50_000] + [0] * 30
    docs = documents(
        spark, enumerate("x" * length for length in lengths), partitions=1
    ).select("doc_id", "text")
    lengths_by_block = [
        row.sizes
        for row in map_blocks(
            docs, get_text_lengths, "sizes array<int>", block_bytes=4000
        ).collect()
    ]
    assert [size for block in lengths_by_block for size in block] == lengths
    assert all(
        sum(block[:-1]) < 4000 and len(block) <= 16 for block in lengths_by_block
    )


def test_replaces_invalid_utf8_bytes(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    decoded_df = map_blocks(
        malformed_df,
        lambda blocks: ([to_strings(block["text"])] for block in blocks),
        "text string",
    )
    assert decoded_df.first().text == "a\ufffdb"
