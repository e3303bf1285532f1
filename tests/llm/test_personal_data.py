"""Tests for PII base rules, the label model and redaction. All names, numbers and keys are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm.personal_data import (
    BASE_KINDS,
    DETECTORS,
    Candidate,
    Gazetteers,
    build_candidate_profile,
    estimate_reliabilities,
    find_candidates,
    find_personal_data,
    fit_span_model,
    personal_data_spans,
    redact_personal_data,
    train_span_model,
)
from tests.builders import read_rows
from tests.llm.corpus import EDGE_CASE_ROWS, counted, documents, generate_words

# Maps each input text to its expected redacted output.
REDACTION_CASES = {
    "Write to ann.lee@mail.example.org today": "Write to [EMAIL] today",
    "😀 from 93.184.216.34 and 010.0.0.1": "😀 from [IP] and [IP]",
    "paid with 4111 1111 1111 1111.": "paid with [CARD].",
    "call +1 (555) 010-9999 now": "call [PHONE] now",
    "+4111111111111111 or +30569309025904": "+[CARD] or [PHONE]",
    "my phone: (555) 010-2233": "my phone: [PHONE]",
    "mail ann [at] example [dot] org": "mail [EMAIL]",
    "IBAN GB82 WEST 1234 5698 7654 32 please": "IBAN [IBAN] please",
    "SSN 219-09-9999": "SSN [NATIONAL_ID]",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
    "password: hunter2!x": "password: [SECRET]",
    "was born 03.04.1980 in": "was born [BIRTH_DATE] in",
    "who lives at 12 Maple Street now": "who lives at [ADDRESS] now",
    "Yesterday Dr. Maria Garcia spoke": "Yesterday Dr. [NAME] spoke",
    "ask John Q. Smith about it": "ask [NAME] about it",
    "wohnt in der Hauptstraße 12 in": "wohnt in der [ADDRESS] in",
    "was born on 3 April 1980 or was born April 4, 1980": "was born on [BIRTH_DATE] or was born [BIRTH_DATE]",
}
PII_FREE_TEXTS = [
    "version 1.2.300.4 is out",
    "order 4111111111111112 shipped",
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9",
    "part 555-010-2233-7",
    "the GNU General Public License",
    "Martin Martin Martin",
    "the Carmen Opera opened on 3 April 1980",
    "published 2020-01-02 in Upper Thalune",
]
ROWS = [*enumerate([*REDACTION_CASES, *PII_FREE_TEXTS], 100), *EDGE_CASE_ROWS]


def passes_luhn(digits):
    weighted_digits = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def find_reference_spans(text):
    """Return the spans matched by the base rules, using simple, unoptimized regexes."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module", params=[ROWS, []], ids=["trained", "untrained"])
def model(request, spark):
    return train_span_model(documents(spark, request.param))


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(
                [
                    *"a@.+- (é٣",
                    "0",
                    "1.",
                    "255",
                    "256",
                    "0000000",
                    "a@b.c",
                    "1.2.3.4",
                    "4111111111111111",
                ]
            ),
            max_size=14,
        ).map("".join),
        max_size=10,
    )
)
def test_base_spans_match_reference(texts):
    for text, candidates in zip(texts, find_candidates(texts)):
        assert sorted(span[:3] for span in candidates if span.base) == sorted(
            find_reference_spans(text)
        )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a.", "+1 ", "a@", "Ab ", "a-", "1:", "a(at)"]
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    text = unit * 60_000 + " a1 x@y.z 1.1.1.1"
    assert any(
        span.base and span.end == len(text) for span in find_candidates([text])[0]
    )


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65])
    labels = np.where(rng.random((40_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((40_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((40_000, 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), 0.3
    ) == pytest.approx(true_reliabilities, abs=0.02)


def test_classifier_generalizes_to_spans_without_labeler_votes(spark):
    keys = [hashlib.sha1(bytes([i])).hexdigest() for i in range(100)]
    docs_without_cues = documents(
        spark, [(1, f'other = "{keys[0]}"'), (2, "see file_number_2_of_the_set")]
    )
    models = (
        train_span_model(
            documents(spark, enumerate(f'token = "{key}"' for key in training_keys))
        )
        for training_keys in ([], keys)
    )
    span_counts = [
        [
            len(row.spans)
            for row in sorted(find_personal_data(docs_without_cues, model).collect())
        ]
        for model in models
    ]
    assert span_counts == [[0, 0], [1, 0]]


def test_rejects_invalid_check_digit_when_trained_only_on_valid_cards(spark):
    model = train_span_model(documents(spark, [(1, "paid 4111111111111111")] * 1000))
    assert (
        find_personal_data(documents(spark, [(1, "paid 4111111111111112")]), model)
        .first()
        .spans
        == []
    )


def test_redaction_replaces_only_personal_data(spark, model):
    docs = documents(spark, ROWS)
    expected = [
        (row.doc_id, REDACTION_CASES.get(row.text, row.text), *row[2:])
        for row in docs.collect()
    ]
    assert sorted(
        counted(redact_personal_data(docs, model)).elements(), key=str
    ) == sorted(expected, key=str)


def test_returns_all_rows_and_base_spans_regardless_of_threshold(spark, model):
    actual = find_personal_data(documents(spark, ROWS), model, threshold=2).collect()
    expected = [
        (doc_id, find_reference_spans(text) if text in REDACTION_CASES else [])
        for doc_id, text in ROWS
    ]
    assert sorted(
        ((row.doc_id, [span[:3] for span in row.spans]) for row in actual), key=str
    ) == sorted(expected, key=str)


def test_spans_match_brute_force_search(spark):
    def find_reference_candidates(text):
        candidates = {
            Candidate(
                detector.kind,
                *match.span(1),
                bool(detector.is_base and detector.is_base(match[1])),
            )
            for detector in DETECTORS
            for match in re.finditer(detector.pattern, text)
            if match[1]
        }
        return [
            a
            for a in candidates
            if a.base
            or not any(
                b.base and a.start < b.end and b.start < a.end for b in candidates
            )
        ]

    rng = random.Random(0)
    fragments = [*REDACTION_CASES, *PII_FREE_TEXTS, *generate_words(0, 20)]
    texts = [
        rng.choice(["", " ", "\n"]).join(rng.choices(fragments, k=4))
        for _ in range(300)
    ]
    texts.append(f"{'plain words ' * 400_000}{texts[0]}")
    spans = [
        (doc_id, *span, build_candidate_profile(text, span))
        for doc_id, text in enumerate(texts)
        for span in find_reference_candidates(text)
    ]
    profile_counts = Counter(span[-1] for span in spans)
    reference_model = fit_span_model(
        list(profile_counts), np.array(list(profile_counts.values()), float), 0.3
    )
    expected = [
        span[:5]
        for span in spans
        if span[4] or reference_model.probabilities([span[5]])[0] >= 0.5
    ]

    docs = documents(spark, enumerate(texts))
    actual = find_personal_data(docs, train_span_model(docs)).collect()
    assert len(expected) < len(spans)
    assert sorted(
        (row.doc_id, *span[:4]) for row in actual for span in row.spans
    ) == sorted(expected)


@pytest.mark.parametrize(("listed", "recall"), [(0, 0.25), (100, 0.625), (200, 1)])
def test_detects_unknown_names_by_context_cue_or_custom_gazetteer(
    spark, listed, recall
):
    words = [f"{word}o" for word in dict.fromkeys(generate_words(1, 9999, "es"))]
    people = list(zip(words[:200], words[200:400]))
    places = list(zip(words[400:600], words[600:800]))
    cues = ["signed", "with", "then", "for"] * 50 + ["near"] * 200
    texts = [
        f"{cue} {first.title()} {second.title()} today"
        for cue, (first, second) in zip(cues, people + places)
    ]
    docs = documents(spark, enumerate(texts))
    gazetteers = Gazetteers(given_names=frozenset(words[:listed]))
    rows = find_personal_data(
        docs, train_span_model(docs, gazetteers=gazetteers)
    ).collect()
    flagged_ids = [row.doc_id for row in rows if row.spans]
    assert len(flagged_ids) == recall * len(people) and max(flagged_ids) < len(people)


def test_handles_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert (
        find_personal_data(empty_df, model).collect()
        == redact_personal_data(empty_df, model).collect()
        == []
    )


def test_personal_data_spans_match_reference(spark, sample_folder):
    results_by_doc = {
        row.doc_id: row for row in personal_data_spans(spark, sample_folder).collect()
    }
    for row in read_rows(sample_folder, "documents"):
        spans, result = find_reference_spans(row["text"]), results_by_doc[row["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(result[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        ]
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in result.spans.split(",")
            if span and not span.startswith("secret")
        ] == serialized_spans
        assert result.spans.count("secret") == len(
            re.findall(r'(?i)"[0-9a-f]{40}"', row["text"])
        )
