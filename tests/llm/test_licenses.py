"""Tests for license scanning, with alignments checked against unbanded Smith-Waterman."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm.license_templates import MIT, TEMPLATES
from almoner.llm.licenses import (
    banded_smith_waterman,
    license_passages,
    scan_licenses,
    winnow,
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

FILLER_TEXT = " ".join(generate_words(3, 200))


def compute_local_alignment_score(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, a in enumerate(template, 1):
        for j, b in enumerate(text, 1):
            scores[i, j] = max(
                0,
                scores[i - 1, j - 1] + (2 if a == b else -1),
                scores[i - 1, j] - 1,
                scores[i, j - 1] - 1,
            )
    return scores.max()


@settings(max_examples=100, deadline=None, database=None)
@given(
    template=st.lists(st.integers(1, 4), min_size=1, max_size=9),
    text=st.lists(st.integers(1, 4), max_size=12),
)
def test_full_width_band_gives_optimal_local_alignment(template, text):
    padded_text = np.pad(np.array(text, int), len(template))
    assert banded_smith_waterman(
        np.array([template]), padded_text[None]
    ).max() == compute_local_alignment_score(template, text)


def test_winnowing_selects_rightmost_minimum_hash_per_window():
    hashes = np.array(
        [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    )
    assert list(winnow(hashes, 4)) == [3, 6, 8, 11, 15]


def test_each_template_matches_only_its_own_license(spark):
    license_texts = [text.replace("{", "").replace("}", "") for _, text in TEMPLATES]
    matches_df = scan_licenses(
        documents(
            spark,
            enumerate(f"{FILLER_TEXT} {text} {FILLER_TEXT}" for text in license_texts),
        )
    )
    expected = [
        (doc_id, name, 1.0, len(FILLER_TEXT) + 1)
        for doc_id, (name, _) in enumerate(TEMPLATES)
    ]
    assert (
        sorted(
            counted(
                matches_df.select("doc_id", "license", "coverage", "start")
            ).elements()
        )
        == expected
    )


def test_reports_coverage_and_spans_for_modified_notice(spark):
    text = "😀 one two three, NEW four five six seven OTHER nine ten!"
    templates = [("ten", "one two three four five six seven eight nine ten")]
    (row,) = scan_licenses(documents(spark, [(1, text)]), templates).collect()
    assert (row.coverage, row.matched_words, row.start, row.end) == (
        0.9,
        9,
        2,
        len(text) - 1,
    )
    assert [text[start:end] for start, end in row.spans] == [
        "one two three",
        "four five six seven",
        "nine ten",
    ]


def compute_unbanded_alignment(template, text, max_gap_penalty=16):
    """Return the score, matched word count and end position of the best unbanded local alignment.

    Each gap costs at most `max_gap_penalty`. Each cell is encoded as score * score_scale + matched word count.
    """
    score_scale, text = 2**20, np.array(text)
    gap_offsets, row, running_max, best = (
        score_scale * np.arange(len(text) + 1),
        *np.zeros((2, len(text) + 1), int),
        (0, 0),
    )
    for word in template:
        is_match = text == word
        diagonal_scores = np.where(
            is_match,
            np.maximum(row, running_max - max_gap_penalty * score_scale)[:-1]
            + 2 * score_scale
            + 1,
            row[:-1] - score_scale,
        )
        row = (
            np.maximum.accumulate(
                np.maximum(np.append(0, diagonal_scores), row - score_scale).clip(min=0)
                + gap_offsets
            )
            - gap_offsets
        )
        running_max = np.maximum(running_max, np.maximum.accumulate(row))
        best = max(best, (row.max(), -row.argmax()))
    return *divmod(best[0], score_scale), -best[1]


def test_scan_matches_unbanded_alignment_over_all_templates(spark):
    texts = {}
    for seed, name in enumerate(
        ["MIT", "CC0-1.0", "LGPL-2.0", "LGPL-3.0", "GPL-1.0", "BSD-3-Clause"]
    ):
        words = words_of(
            next(text for template_name, text in TEMPLATES if template_name == name)
        )
        split_index = len(words) * 2 // 3
        edited_tail = apply_random_edits(
            words[split_index + len(words) // 20 :], len(words) // 30, seed
        )
        texts[name] = [
            *generate_words(seed, 50),
            *words[:split_index],
            *generate_words(seed, 60, "de"),
            *edited_tail,
            *generate_words(seed, 50),
        ]
    actual = sorted(
        scan_licenses(
            documents(spark, enumerate(map(" ".join, texts.values())))
        ).collect()
    )
    assert [row.license for row in actual] == list(texts)
    for row, text in zip(actual, texts.values(), strict=True):
        word_hashes = list(map(hash, text))
        alignments = [
            (
                compute_unbanded_alignment(map(hash, words_of(template)), word_hashes),
                name,
            )
            for name, template in TEMPLATES
        ]
        (_, matched_words, end), name = max(alignments)
        assert (row.license, row.start, row.end) == (
            name,
            len(" ".join(text[:50])) + 1,
            len(" ".join(text[:end])),
        )
        assert row.matched_words == pytest.approx(matched_words, abs=2)


def test_finds_notice_nested_in_split_license_and_does_not_merge_distant_halves(spark):
    first_half, second_half = MIT.split("The above")
    notice = "All rights reserved."
    rows = [(2, f"{first_half} {FILLER_TEXT * 3} {second_half}")]
    rows += [
        (
            1,
            f"{FILLER_TEXT * 1000} {first_half} {FILLER_TEXT} {notice} {FILLER_TEXT} The above {second_half}",
        )
    ]
    actual = sorted(scan_licenses(documents(spark, rows)).collect())
    assert [row[:3] for row in actual] == [
        (1, "LicenseRef-All-Rights-Reserved", 1.0),
        (1, "MIT", 1.0),
    ]
    assert len(actual[1].spans) == 2


def test_braced_phrases_must_be_contiguous_and_ties_break_alphabetically(spark):
    templates = [
        ("later", "use under {plain terms} of this kind"),
        ("first", "use under {plain terms} of this sort"),
    ]
    docs_df = documents(
        spark,
        [
            (1, "use under plain terms of this"),
            (2, "use under plain other terms of this kind"),
        ],
    )
    assert [row[:2] for row in scan_licenses(docs_df, templates).collect()] == [
        (1, "first")
    ]


def test_handles_edited_truncated_and_repeated_licenses(spark):
    words = MIT.split()
    texts = [
        apply_random_edits(words, 25, 1),
        words[: len(words) * 3 // 4],
        words[: len(words) // 3],
        [*words, FILLER_TEXT, *words],
    ]
    rows = [
        (doc_id, f"{FILLER_TEXT * 50} {' '.join(text).upper()}")
        for doc_id, text in enumerate(texts)
    ]
    actual = sorted(scan_licenses(documents(spark, rows)).collect())
    assert [(row.doc_id, row.license) for row in actual] == [
        (0, "MIT"),
        (1, "MIT"),
        (3, "MIT"),
        (3, "MIT"),
    ]
    assert 1 - 25 / len(words) <= actual[0].coverage < 1
    assert actual[1].matched_words == len(words_of(" ".join(texts[1])))


@pytest.mark.parametrize(
    "templates", [TEMPLATES, [], [("blank", "..."), ("short", "absent")]], ids=len
)
def test_edge_cases_and_near_misses_yield_no_matches(spark, templates):
    near_misses = [
        (50, "Released under the Acme License."),
        (51, "all rights are reserved"),
        (52, "all"),
        (53, "rights"),
    ]
    assert (
        scan_licenses(
            documents(spark, [*EDGE_CASE_ROWS, *near_misses, (54, "reserved")], 1),
            templates,
        ).collect()
        == []
    )


def test_handles_duplicate_rows_null_ids_and_empty_table(spark):
    matches_df = scan_licenses(documents(spark, [(None, "All rights reserved")] * 2))
    assert counted(matches_df.select("doc_id", "start", "end")) == {(None, 0, 19): 2}
    assert scan_licenses(documents(spark, [])).collect() == []


def test_entry_point_finds_license_notices_in_sample_data(spark, sample_folder):
    license_by_phrase = {
        "mit license": "MIT",
        "apache license": "Apache-2.0",
        "cc by nc 4 0": "CC-BY-NC-4.0",
    }
    texts = {
        row["doc_id"]: " ".join(words_of(row["text"]))
        for row in read_rows(sample_folder, "documents")
    }
    expected = {
        (doc_id, name)
        for doc_id, text in texts.items()
        for phrase, name in license_by_phrase.items()
        if phrase in text
    }
    actual = {
        row[:2]
        for row in license_passages(spark, sample_folder).collect()
        if row.license in license_by_phrase.values()
    }
    assert expected and actual == expected
