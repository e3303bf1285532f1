"""Tests for column expressions using hand-picked values."""

import math
import sys
from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from almoner.functions.fields import NULL_TOKENS, infer_column_type, cast_field
from almoner.functions.goals import declared_goals
from almoner.functions.money import exact_sum
from almoner.functions.numbers import (
    finite,
    parse_number,
    percent,
    round_half_even,
    whole_part,
)
from almoner.functions.periods import whole_years
from almoner.functions.rows import fingerprint
from almoner.functions.text import (
    WHITESPACE,
    comparison_form,
    contains_any,
    label,
    pieces,
    words,
)


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of `cases` to its value."""

    def assert_cases(expression, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        results = [row[0] for row in df.select(expression(F.col("value"))).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITESPACE)
        == {char for char in map(chr, range(sys.maxunicode)) if char.isspace()}
        - separators
    )


def test_labels_are_trimmed_and_missing_values_become_null(check):
    valid_cases = {
        "\tArdia ": "Ardia",
        f"{WHITESPACE}a  B{WHITESPACE}": "a  B",
        "NaN": "NaN",
        "\u200bx": "\u200bx",
        "à": "à",
    }
    check(label, valid_cases | dict.fromkeys([" nan ", "  ", "", None]))


def test_parse_number_accepts_only_decimal_and_scientific_notation(check):
    valid_cases = {
        "1.5": 1.5,
        "1e3": 1000,
        "5.": 5,
        ".5": 0.5,
        "+2": 2,
        "\xa0-1500E-6\n": -0.0015,
        "1e-999": 0,
        "007": 7,
    }
    invalid_inputs = [
        "1,500",
        "$0.25",
        "pending",
        "3d",
        "2f",
        "3.d",
        "0x1p3",
        "NaN",
        "inf",
        "３",
        "1e999",
        ".",
        "e5",
        "1 2",
        "",
    ]
    check(parse_number, valid_cases | dict.fromkeys([*invalid_inputs, "1\x00", None]))


def test_non_finite_doubles_become_null(check):
    check(
        finite,
        {
            1.5: 1.5,
            sys.float_info.max: sys.float_info.max,
            math.nan: None,
            -math.inf: None,
        },
        "double",
    )


def test_codes_are_truncated_toward_zero(check):
    check(
        whole_part,
        {
            "54711.9": 54711,
            "-0.5": 0,
            "1.302e4": 13020,
            "9223372036854775808": None,
            "1;2": None,
        },
    )
    check(
        lambda year: whole_part(year, "int"),
        {"2147483647.5": 2147483647, "2147483648": None, "-3e9": None},
    )


def test_parses_durations_as_whole_years(check):
    year_ranges = {
        "2020-2025": 5,
        " 2019\xa0– 2022 ": 3,
        "2021-2021": 0,
        "2021-2024 (ext.)": 3,
        "2021-20245": 3,
    }
    year_counts = {"4 YEARS": 4, "1year": 1, "2021 years": 2021, "2021": 1}
    invalid_inputs = [
        "2024-2021",
        "2021-24",
        "2021.0",
        "1.5 years",
        "18 months",
        "about 3 years",
        "9999999999 years",
        None,
    ]
    check(whole_years, year_ranges | year_counts | dict.fromkeys(invalid_inputs))


def test_declared_goals(check):
    check(
        declared_goals,
        {
            "4.2;13.1;6.4": [4, 6, 13],
            "3.1; 3.9;;": [3],
            "0.9;18;17.19;-1": [17],
            "3.a;3.d;17.f;5": [5],
            "1e1;170e-1;+02.;.5e1": [2, 5, 10, 17],
            "0.99999999999999999999;17.99999999999999999999": [1],
            "\u20037\n;\xa08.1": [7, 8],
            "3.1,5.6": [],
            "3 4;1e999;nan": [],
            None: [],
        },
    )


def test_text_splitting_tokenization_normalization_and_search(check):
    check(pieces, {"a; b ;;a": ["a", "b"], " ; ": [], None: None})
    check(words, {"Naïve, 水源 R&D": ["naïve", "水源", "r", "d"], None: []})
    check(comparison_form, {"Big \xa0\tFÚND": "big fúnd"})
    check(
        lambda text: contains_any(text, ["a.b", "É"]),
        {"xA.Bx": True, "axb": False, "café": True},
    )


def test_rounding_matches_numpy_on_near_ties(check):
    values = (np.arange(-500, 500) + 0.5) / 1e4
    check(
        lambda value: round_half_even(value, 4),
        dict(zip(values.tolist(), values.round(4).tolist())),
        "double",
    )


def test_percentages_round_half_to_even(check):
    expected_percentages = {
        count: float(round(Fraction(100 * count, 2000), 1)) for count in range(2001)
    }
    check(lambda count: percent(count, F.lit(2000)), expected_percentages, "bigint")
    check(lambda count: percent(count, count), {0: None}, "bigint")


def test_exact_sum_avoids_floating_point_error(spark):
    amounts_df = spark.createDataFrame(
        [(1e15,), (0.1,), (0.2,), (-1e15,), (-0.3,), (None,)], "amount double"
    )
    assert amounts_df.agg(exact_sum("amount")).first()[0] == 0
    assert amounts_df.limit(0).agg(exact_sum("amount")).first()[0] == 0


def test_cast_field_returns_typed_value_or_null(check):
    check(
        lambda text: cast_field(text, StringType()),
        dict.fromkeys(["", *NULL_TOKENS]) | {" NA": " NA", "na": "na"},
    )
    check(
        lambda text: cast_field(text, LongType()),
        {" -7 ": -7, "9007199254740993": 2**53 + 1, "1e30": None},
    )
    timestamp_cases = {
        "2021-03-14 02:30:00.5": datetime(2021, 3, 14, 2, 30, 0, 500000),
        "2021-02-30 00:00:00": None,
        "2021": None,
    }
    check(lambda text: cast_field(text, TimestampNTZType()), timestamp_cases)


def test_infers_narrowest_type(spark):
    values_by_type = {
        "empty": [None],
        "bigint": ["1", " +2 ", None],
        "double": ["1", "9223372036854775808"],
        "boolean": ["TRUE", "false"],
        "string": ["true", "1"],
    }
    df = spark.createDataFrame(
        [(dtype, v) for dtype, values in values_by_type.items() for v in values],
        "kind string, v string",
    )
    assert all(
        dtype == inferred
        for dtype, inferred in df.groupBy("kind")
        .agg(infer_column_type(F.col("v")))
        .collect()
    )


def test_fingerprints_uniquely_identify_distinct_rows(spark):
    texts = [None, "", "a", "aa", "null", "þ", "ÿ"]
    rows = [
        (a, b, number)
        for a in texts
        for b in texts
        for number in (None, 0.0, -0.0, math.nan, 0.3, 0.1 + 0.2)
    ]
    df = spark.createDataFrame(rows, "a string, b string, number double")
    assert df.select(fingerprint(df.schema)).distinct().count() == len(texts) ** 2 * 5
