"""Tests for token counting and the per-word encoder, checked against the `tokenizers` library."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from almoner.llm.token_counts import count_merges, count_tokens, token_counts
from almoner.llm.tokens import BYTE_BPE, WORD_BPE, Encoder, vocabulary_path
from tests.builders import read_rows
from tests.llm.corpus import EDGE_CASE_ROWS, counted, documents, get_reference_token_ids

FRAGMENTS = [*"aZs1'.,!é× \n\t\r\x85\xa0\u1680\u2003\u2028\u3000\u0301Σ水😀\x1c"]
FRAGMENTS += ["  ", "'ll", " the", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def encoders(request):
    tokenizer_json = Path(vocabulary_path(request.param)).read_text()
    return Encoder(tokenizer_json, end_id=7), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize(
    ("word", "merges", "wanted"),
    [
        ("a", "", 0),
        ("aaaaa", "a+a aa+aa", 3),
        ("abc", "b+c a+b ab+c", 1),
        ("abc", "a+b b+c ab+c", 2),
        ("aaab", "a+a a+b", 2),
        ("abab", "ab+ab a+b", 3),
    ],
)
def test_merges_lowest_rank_first_and_leftmost_on_ties(word, merges, wanted):
    ranks = {tuple(merge.split("+")): rank for rank, merge in enumerate(merges.split())}
    assert count_merges(list(word), ranks) == wanted


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [list(ids) for ids in encoder.encode(pa.array(texts))] == expected


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(vocabulary_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = "One, two.\nThree"
    (ids,) = Encoder(tokenizer_json, 0).encode(pa.array([text]))
    assert list(ids[:-1]) == Tokenizer.from_str(tokenizer_json).encode(text).ids


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_counts_tokens_in_edge_case_rows(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        *((None, first + second + "x") for first in FRAGMENTS for second in FRAGMENTS),
    ]
    reference_ids = get_reference_token_ids(name, (text for _, text in rows))
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, reference_ids)
    ]
    actual = counted(count_tokens(documents(spark, rows), vocabulary_path(name)))
    assert sorted(actual.elements(), key=str) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert count_tokens(documents(spark, []), vocabulary_path(BYTE_BPE)).collect() == []


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(Path(vocabulary_path(BYTE_BPE)).read_text())
    config["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="ignore_merges"):
        count_tokens(documents(spark, []), str(tmp_path / "other.json"))


def test_token_counts_match_reference(spark, sample_folder):
    rows = read_rows(sample_folder, "documents")
    counts = map(len, get_reference_token_ids(BYTE_BPE, (row["text"] for row in rows)))
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 1024)
        for row, count in zip(rows, counts)
    ]
    assert sorted(token_counts(spark, sample_folder).collect()) == sorted(expected)
