"""Tests for the source divergence audit against hand-computed values, a reference implementation and SQL."""

import random
import re
from collections import Counter, defaultdict

import pytest

from almoner.llm.divergence import (
    SOURCE_DIVERGENCES_SQL,
    audit_sources,
    source_divergences,
)
from tests.comparing import assert_tables_equal, connect
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, generate_words
from tests.test_scaling import capture_query_plans


def table(spark, rows):
    extra_columns_ddl = "".join(
        f", `{name}` string"
        for name in (*CONFLICTING_COLUMN_NAMES, "term", "count", "value")
    )
    rows = [(*row, *["extra"] * extra_columns_ddl.count(",")) for row in rows]
    return spark.createDataFrame(
        rows, f"lang string, source string, text string{extra_columns_ddl}"
    ).coalesce(3)


def compute_reference_audit(rows, min_documents, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for lang, source, text in rows:
        terms = [
            term.encode().lower().decode()
            for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        ]
        term_counts[lang or ""][source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))

    def compute_smoothed_distribution(counts, vocabulary):
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    results = []
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term
            for term, count in doc_frequencies[lang].items()
            if count >= min_documents
        ]
        p = {
            name: compute_smoothed_distribution(counts, vocabulary)
            for name, counts in counts_by_source.items()
        }
        q = compute_smoothed_distribution(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        for name, counts in counts_by_source.items():
            l1_distances = {
                other: sum(abs(p[name][term] - p[other][term]) for term in vocabulary)
                for other in p
                if other != name
            }
            terms = {
                term: p[name][term] - q[term]
                for term in vocabulary
                if counts[term] and p[name][term] > q[term]
            }
            for part, values, limit in (
                ("pair", l1_distances, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                results += [
                    (lang, name, part, item, values[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(results)


def test_two_sources_match_hand_computed_values(spark):
    # 'a' and 'b' meet min_documents but 'c' does not. Their smoothed counts are 8 and 6 of 14 for x,
    # 6 and 6 of 12 for y, and 9 and 7 of 16 for the whole language.
    actual = audit_sources(
        table(spark, [("en", "x", "A a_a b"), ("en", "y", "a1B c")]), min_documents=2
    ).collect()
    assert sorted(actual) == [
        ("en", "x", "pair", "y", 71_428_571 + 71_428_572, 1),
        ("en", "x", "term", "a", 571_428_571 - 562_500_000, 1),
        ("en", "y", "pair", "x", 71_428_571 + 71_428_572, 1),
        ("en", "y", "term", "b", 500_000_000 - 437_500_000, 1),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"digest_bits": 9, "tile": (2, 16)}],
    ids=["usual", "collisions and tiles"],
)
def test_edge_cases_ties_and_skewed_source_match_reference(spark, many_tasks, options):
    random_choice = random.Random(0).choice
    langs = ["en", "ru"] * 40
    sources = ["hot"] * 4 + ["b", "Ä", "😀", "￮", "", None]
    rows = [
        (lang, random_choice(sources), " ".join(generate_words(seed, 60, lang)).title())
        for seed, lang in enumerate(langs)
    ]
    rows += [
        (lang, random_choice(sources), text)
        for text in EDGE_CASE_TEXTS
        for lang in (None, "", "", "en")
    ]
    rows += (
        [("ties", "t", "😀 ￮ z é É Z y x w v u")] * 3
        + [("ties", "u", "other")] * 3
        + [("ties", "v", None)]
    )
    rows += [
        ("rare", source, text)
        for source, text in (("😀", "once"), ("￮", None), ("z", "12"))
    ]
    actual = audit_sources(
        table(spark, rows), min_documents=3, top_terms=9, **options
    ).collect()
    assert sorted(actual) == compute_reference_audit(rows, 3, 9)


def test_handles_empty_tables_and_texts_without_terms(spark):
    assert audit_sources(table(spark, [])).collect() == []
    actual = audit_sources(
        table(spark, [(None, None, None), (None, "a", "")])
    ).collect()
    assert sorted(actual) == [("", "", "pair", "a", 0, 1), ("", "a", "pair", "", 0, 1)]


def test_entry_point_matches_sql_without_shuffling_text_or_terms(spark, sample_folder):
    with connect(sample_folder) as connection:
        expected = connection.sql(SOURCE_DIVERGENCES_SQL).to_arrow_table()
    plans = capture_query_plans(
        spark,
        lambda: assert_tables_equal(source_divergences(spark, sample_folder), expected),
    )
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "\n".join(plans))
    assert exchanges and not [
        columns for columns in exchanges if re.search(r"\b(text|term)#", columns)
    ]
    assert sum("text:string" in plan for plan in plans) == 1
