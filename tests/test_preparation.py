"""Tests for tagging, cleaning and enrichment."""

import pytest
from pyspark.sql import functions as F

from almoner.operators import cleaning, enrichment, tagging
from almoner.schema import (
    AMOUNT,
    COMMITMENT,
    GOAL,
    GOALS,
    INDICATORS,
    MARKERS,
    InputError,
)
from tests.builders import make_df, make_prepared_grants
from tests.comparing import assert_tables_equal


def test_assign_goals_prefers_declared_targets_and_falls_back_to_codes(spark, odd):
    cases = [
        ("4.2;13.1;6.4", "12262", "120", [4, 6, 13]),
        ("3.1,5.6", "12262", "120", []),
        ("  ", "13020", "130", [3, 5]),
        (None, "11250.0", "110", [2, 4]),
        (None, "11250.9", "110", [2, 4]),
        (None, "99810", "120", []),
        (None, "55555", "430", [1, 10, 17]),
        (None, "11110;12110", "720", [1, 13]),
        (None, "40000", None, [7]),
        (None, None, "998", []),
        (None, None, None, []),
    ]
    grants = spark.createDataFrame(
        cases, "sdg_focus string, subsector string, sector string, wanted array<int>"
    )
    rows = tagging.assign_goals(grants, odd.goal_maps()).collect()
    assert len(rows) == len(cases)
    assert [row[GOALS] for row in rows] == [row.wanted for row in rows]


def test_tagging_requires_only_targets_and_preserves_other_columns(spark, odd):
    grants = spark.createDataFrame(
        [("2.1", "kept"), (None, "too")], ["sdg_focus", "note.with dot"]
    )
    tagged_df = tagging.tag_grants(grants, odd.goal_maps())
    assert tagged_df.columns == [*grants.columns, *INDICATORS]
    assert {row[1]: sum(row[2:]) for row in tagged_df.collect()} == {
        "kept": 1,
        "too": 0,
    }


def test_column_names_are_case_insensitive(spark, odd):
    grants = spark.createDataFrame(
        [(None, "120", " Ardia ")],
        "sdg_focus string, Sector string, Donor_country string",
    )
    row = cleaning.clean_labels(tagging.assign_goals(grants, odd.goal_maps())).first()
    assert (row[GOALS], row.donor_country) == ([3], "Ardia")


@pytest.mark.parametrize(
    "column", ["sdg_focus", AMOUNT, COMMITMENT, "year", "expected_duration"]
)
def test_missing_column_error_includes_column_name(odd, column):
    with pytest.raises(InputError, match=column):
        cleaning.clean_grants(
            tagging.tag_grants(odd.raw().drop(column), odd.goal_maps())
        )


def test_unpivoting_indicators_equals_exploding_goals(odd):
    unpivoted_df = tagging.unpivot_indicators(
        tagging.tag_grants(odd.raw(), odd.goal_maps()), ["row_id"]
    )
    assert_tables_equal(
        unpivoted_df, tagging.explode_goals(odd.with_goals()).select("row_id", GOAL)
    )


def test_unpivot_keeps_only_indicators_equal_to_one(spark):
    wide_df = spark.createDataFrame(
        [(7, 1, 2, None, 1)], "id int, goal_1 int, goal_2 int, goal_3 int, goal_12 int"
    )
    assert [
        tuple(row)
        for row in tagging.unpivot_indicators(
            wide_df, ["id"], wide_df.columns[1:]
        ).collect()
    ] == [
        (7, 1),
        (7, 12),
    ]


def test_thematic_score_counts_only_screened_markers(spark):
    cases = {
        (): None,
        (0,): 0.0,
        (2, 2): 1.0,
        (1, 0, 0): 0.1667,
        (2, 1, 0, 0, 1, 0, 1): 0.3571,
        (3,): 1.5,
        ("yes",): None,
    }
    grants = make_df(
        spark,
        "grants_raw",
        [dict(zip(MARKERS, map(str, markers))) for markers in cases],
    )
    assert [
        row.thematic_score for row in enrichment.thematic_score(grants).collect()
    ] == list(cases.values())


def test_thematic_score_ignores_missing_marker_columns(spark):
    grants = spark.createDataFrame([(1, "1")], "row_id int, nutrition string")
    assert enrichment.thematic_score(grants).first().thematic_score == 0.5
    assert (
        enrichment.thematic_score(grants.drop("nutrition")).first().thematic_score
        is None
    )


def test_country_code_join_matches_exactly_without_duplicating_rows(spark):
    expected_codes = {
        " Dünmark": "DUN",
        "D?nmark": "DUN",
        "ardia": None,
        "North, regional": None,
        "Ardia; Borea": None,
        None: None,
    }
    grants = make_prepared_grants(
        spark, ["row_id", "country"], enumerate(expected_codes)
    ).orderBy("row_id")
    assert [row.country_iso3 for row in grants.collect()] == list(
        expected_codes.values()
    )


def test_enrichment_is_idempotent(odd):
    enriched_df = enrichment.enrich_grants(odd.cleaned(), odd.lookup("country_codes"))
    assert_tables_equal(
        enrichment.enrich_grants(enriched_df, odd.lookup("country_codes")), enriched_df
    )


def test_filter_grants_excludes_nulls_only_in_filtered_columns(spark):
    grants = make_prepared_grants(
        spark,
        ["row_id", "year", "organization_name"],
        [(1, "2021", " A "), (2, None, "A"), (3, "2021", None)],
    )

    def get_matching_ids(**filters):
        return sorted(
            row.row_id for row in cleaning.filter_grants(grants, **filters).collect()
        )

    assert get_matching_ids() == [1, 2, 3]
    assert get_matching_ids(years=[2021]) == [1, 3]
    assert get_matching_ids(years=[2021], donors={"A"}) == [1]
    assert get_matching_ids(donors=[]) == []
    assert get_matching_ids(years=2021) == [1, 3]
    assert get_matching_ids(donors="AB") == []


def test_excluding_labels_keeps_nulls(spark):
    labels = spark.createDataFrame([("Ardia",), ("GLOBAL pool",), (None,)], ["country"])
    assert [
        row.country
        for row in cleaning.exclude_labels(labels, "country", ["global"]).collect()
    ] == ["Ardia", None]


def test_filter_single_year_keeps_unparseable_years(odd):
    filtered_df = cleaning.filter_single_year(odd.cleaned())
    assert filtered_df.filter(F.col("year").contains("2020-2023")).isEmpty()
    assert not filtered_df.filter(F.col("year") == "FY2021").isEmpty()
