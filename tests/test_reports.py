"""Tests for reports against hand-computed values, covering ties, nulls and boundaries. All grants are synthetic."""

from datetime import datetime

import pytest

from almoner.queries import discover_jobs
from almoner.schema import (
    AMOUNT,
    COMMITMENT,
    COUNTRY,
    DONOR,
    MACRO_REGION,
    SECTOR,
    TARGETS,
)
from almoner.session import temporary_settings
from almoner.sources.lookups import read_lookup
from tests.builders import write_tables


@pytest.fixture
def report(spark, tmp_path):
    """Run a job on grants with only the given columns populated and return its sorted rows."""

    def run_report(job_name, columns, rows, **parameters):
        folder = write_tables(
            tmp_path / "tables",
            grants_raw=[dict(zip(columns, row, strict=True)) for row in rows],
        )
        result_rows = map(
            tuple, discover_jobs()[job_name](spark, folder, **parameters).collect()
        )
        return sorted(
            result_rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_report


def about(*rows):
    return [pytest.approx(row) for row in rows]


def test_donor_concentration(report):
    donor_amounts = [
        ("b", 3.0),
        ("a", 1.0),
        ("a", 2.0),
        ("c", 2.0),
        ("d", -1.0),
        ("e", 0.0),
        (None, 50.0),
    ]
    rows = [("2021", "Ardia", *pair) for pair in donor_amounts]
    rows += [
        ("2021", "Borea", "b", 1.0),
        ("2021", "Borea", "a", 1.0),
        ("2021", "Corva", "a", None),
    ]
    assert report(
        "donor_concentration", ["year", COUNTRY, DONOR, AMOUNT], rows
    ) == about(
        (2021, "ARD", 3, 8, 22 / 64, "a", 3 / 8, 2),
        (2021, "BOR", 2, 2, 0.5, "a", 0.5, 1),
    )


def test_donor_search(report):
    rows = [
        ("Other", 9.0),
        ("Fundación A", 5.0),
        ("la FUNDACIÓN", 5.0),
        ("Fundacion", 4.0),
        ("fundación", None),
    ]
    assert report("donor_search", [DONOR, AMOUNT], [*rows, (None, 99.0)]) == [
        ("Fundación A", 5, 1, 2),
        ("fundación", 0, 1, 5),
        ("la FUNDACIÓN", 5, 1, 2),
    ]


def test_top_donors(report):
    rows = [("b", 2.0), ("a", 2.0), ("c", 1.0), (None, 5.0)]
    assert report("top_donors", [DONOR, AMOUNT], rows, count=2) == [
        (1, "a", 2, 1, 0.2),
        (2, "b", 2, 1, 0.2),
    ]


def test_donor_trend(report):
    rows = [
        ("a", "2018", 0.1),
        ("a", "2019", 0.3),
        ("a", "2021", None),
        ("a", "2020-2023", 9.0),
        (None, "2020", 1.0),
    ]
    assert report("donor_trend", [DONOR, "year", AMOUNT], rows) == [
        ("a", 2018, 0.1, 1, None, 0.1),
        ("a", 2019, 0.3, 1, 0.2, 0.4),
        ("a", 2021, 0, 1, None, 0.4),
    ]


def test_donor_profile(report):
    rows = [
        ("a", "2019", "Dünmark", "Water", "Borea", 1.0),
        ("a", "2022", "D?nmark", "Water", "Ardia", 4.0),
        ("a", "2020-2023", "Atlantis", "Care", None, 5.0),
        ("a", None, "Ardia", None, None, 1.0),
        ("b", None, None, None, None, None),
        *(("c", "2021", None, None, None, amount) for amount in (2.0, 2.0, 9.0)),
    ]
    assert report(
        "donor_profile", [DONOR, "year", COUNTRY, SECTOR, "donor_country", AMOUNT], rows
    ) == [
        ("a", 11, 4, 2, 2, 2019, 2022, 2.5, "Ardia", "Care"),
        ("b", 0, 1, 0, 0, None, None, None, None, None),
        ("c", 13, 3, 0, 0, 2021, 2021, 2, None, None),
    ]


def test_donor_delivery_with_extreme_amounts(report):
    rows = [
        ("a", "0.3", 0.1),
        ("a", "1", 5.0),
        ("a", "x", 7.0),
        ("b", "1e30", 1.0),
        ("c", "1e300", 1e300),
    ]
    rows += [("c", "-1e300", -1e300), ("c", "0", 0.5)]
    assert report("donor_delivery", [DONOR, COMMITMENT, AMOUNT], rows) == [
        ("a", 2, 1, 1.3, 5.1, 0.2, 5.1 / 1.3),
        ("b", 1, 1, 1e30, 1, 1e30, 1 / 1e30),
        ("c", 3, 0, 0, 0.5, 0, None),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_nested_sums_do_not_overflow_regardless_of_ansi_mode(spark, report, ansi):
    columns = ["year", DONOR, COUNTRY, SECTOR, AMOUNT]
    rows = [("2021", "a", "Ardia", "Water", 1e30), ("2021", "b", "Borea", "Water", 0.1)]
    rows += [("2021", "b", "Borea", "Care", 0.2)]
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert [row[4] for row in report("adequacy_totals", columns, rows)] == [
            1e30,
            0.3,
            0.2,
            1e30,
            1e30,
        ]
        assert report("donor_concentration", columns, rows)[0] == (
            2021,
            "ARD",
            1,
            1e30,
            1,
            "a",
            1,
            1,
        )


def test_donor_retention_reports_no_gains_in_first_year_or_churn_in_last(report):
    active_years = {
        "stays": (2021, 2022, 2023),
        "returns": (2021, 2023),
        "visits": (2022,),
    }
    rows = [
        (donor, str(year), "Ardia", 1.0)
        for donor in active_years
        for year in active_years[donor]
    ]
    expected_rows = [
        ("ARD", 2021, None, 0, 0, 1, 2, 1),
        ("ARD", 2022, 1, 1, 0, 1, 2, 1),
    ]
    expected_rows += [("ARD", 2023, 0, 1, 1, None, 2, None)]
    assert (
        report("donor_retention", [DONOR, "year", COUNTRY, AMOUNT], rows)
        == expected_rows
    )
    assert (
        report("donor_retention", [DONOR, "year", COUNTRY, AMOUNT], rows, years=[2022])
        == expected_rows[1:2]
    )


def test_reporting_lag_estimates_unreported_grants_for_recent_year(report):
    rows = [("2018", datetime(2018, 3, 1)), *[("2018", datetime(2019, 2, 1))] * 3]
    rows += [("2023", datetime(2023, 6, 1))] * 2
    assert report("reporting_lag", ["year", "reported_at"], rows) == [
        (2018, 2, 0, 1, 0.25, 1, 0, 0.25),
        (2018, 13, 0, 3, 1, 1, 0, 1),
        (2023, 5, 0, 2, 0.25, 0.25, 6, 0.25),
    ]
    assert report("reporting_lag", ["year", "reported_at"], rows[4:]) == [
        (2023, 5, 0, 2, None, None, None, None)
    ]


def test_underserved_spells(report):
    # Every country and sector totals 4 in each year, so Ardia's Water score is half of its Water funding.
    water_funding = {2016: 1.0, 2017: 0.0, 2018: 2.0, 2019: 0.5, 2021: 1.0}
    rows = [
        (
            str(year),
            country,
            sector,
            amount if (country == "Ardia") == (sector == "Water") else 4 - amount,
        )
        for year, amount in water_funding.items()
        for country in ("Ardia", "Atlantis")
        for sector in ("Water", "Care")
    ]
    assert report("underserved_spells", ["year", COUNTRY, SECTOR, AMOUNT], rows) == [
        ("Ardia", "Water", 2016, 2017, 2, 0, 1),
        ("Ardia", "Water", 2019, 2019, 1, 0.25, None),
        ("Ardia", "Water", 2021, 2021, 1, 0.5, None),
    ]


def test_goal_bundles(report):
    rows = [
        ("10.1; 3.1; 5.1",),
        ("3.2; 10.2; 3.3",),
        ("3.1",),
        ("4.1",),
        ("3.a",),
        (None,),
    ]
    assert report("goal_bundles", [TARGETS], rows, one_in=2) == about(
        ("3;10", 2, 2, 0.5, 4 / 3)
    )
    assert report("goal_bundles", [TARGETS], rows, one_in=4)[2] == pytest.approx(
        ("3;5;10", 3, 1, 0.25, 8 / 3)
    )


def test_goal_resourcing(report):
    rows = [
        ("2021", "1.1;2.1;3.1", 6.0),
        ("2021", "3.1", -2.0),
        ("2021", None, 9.0),
        ("2023", "1.1", None),
    ]
    rows += [("2022", "1.1", 0.1), ("2022", "1.1", 0.2), ("2022", "2.1", -0.3)]
    actual = report("goal_resourcing", ["year", TARGETS, AMOUNT], rows)
    assert len(actual) == 34
    assert actual[:4] == [
        (2021, 1, 2, 0.5, 8.5),
        (2021, 2, 2, 0.5, 8.5),
        (2021, 3, 0, 0, 0),
        (2021, 4, 0, 0, 0),
    ]
    assert actual[17:19] == [(2022, 1, 0.3, None, None), (2022, 2, -0.3, None, None)]


def test_explorer_cube(report):
    rows = [
        ("2021", "North", "Dünmark", 1.0),
        ("2021", None, "D?nmark", 2.0),
        ("2021", None, "Atlantis", None),
    ]
    actual = report("explorer_cube", ["year", MACRO_REGION, COUNTRY, AMOUNT], rows)
    assert len(actual) == 8 + 8 * 2
    assert actual[0] == ("----", None, None, None, None, 3, 3, 1)
    assert actual[-2:] == [
        ("yrsd", 2021, None, None, None, 2, 2, 1),
        ("yrsd", 2021, "North", None, None, 1, 1, 1),
    ]


def test_amount_outliers_are_strictly_outside_iqr_fences(report):
    amounts = [0.124, 0.125, 1.0, 2.0, 2.0, 2.0, 4.0, 32.0, 32.5, 0.0, -99.0, None]
    rows = [
        *((row_id, "Water", amount) for row_id, amount in enumerate(amounts)),
        (20, None, 1e9),
        (21, "Care", 1e9),
    ]
    assert report("amount_outliers", ["row_id", SECTOR, AMOUNT], rows) == [
        (0, None, "Water", 0.124, 1, 4, "low"),
        (8, None, "Water", 32.5, 1, 4, "high"),
    ]


def test_multi_country_allocation(report):
    rows = [
        ("Ardia; Ardia ;", 1.0),
        ("Ardia;Dünmark;D?nmark;Atlantis", 8.0),
        (";", 3.0),
        (None, 4.0),
        ("Borea", None),
    ]
    assert report("multi_country_allocation", [COUNTRY, AMOUNT], rows) == [
        (None, 7, 2, 1),
        ("ARD", 1, 2, 1),
        ("DUN", 0, 4, 2),
    ]


def test_learned_goal_map_is_compared_and_stored_as_lookup(spark, report, workspace):
    rows = [
        ("11250", "4.1;2.1"),
        ("11250.9", "4.1"),
        ("11250", "3.a"),
        ("99810", "9.1;8.1;7.1;6.1"),
    ]
    rows += [("7", "5.1"), ("7", "3.1"), ("7", "4.1"), ("x", "1.1")]
    assert report(
        "learn_goal_map", ["subsector", TARGETS], rows, output=workspace.folder
    ) == [
        (7, 3, "3", None, False),
        (11250, 2, "2;4", "2;4", True),
        (99810, 1, "6;7;8", "", False),
    ]
    lookup_df = read_lookup(spark, workspace.path("learned_lookups"), "subsector_goals")
    assert sorted(lookup_df.collect()) == [
        (7, [3]),
        (11250, [2, 4]),
        (99810, [6, 7, 8]),
    ]


def test_donor_exit_impact(report):
    rows = [
        ("Ardia", "Water", "a", 3.0),
        ("Ardia", "Water", None, 1.0),
        ("Ardia", "Care", "b", 2.0),
    ]
    rows += [
        ("Ardia", "Care", "a", 2.0),
        ("Borea", "Water", None, 4.0),
        ("Borea", "Care", "a", -1.0),
    ]
    actual = report(
        "donor_exit_impact",
        ["year", COUNTRY, SECTOR, DONOR, AMOUNT],
        [("2021", *row) for row in rows],
    )
    assert actual == about(
        (
            2021,
            "Ardia",
            "ARD",
            "Care",
            "a",
            2,
            4,
            (4 / 3) / (8 / 11),
            (2 / 1) / (6 / 9),
            False,
        ),
        (
            2021,
            "Ardia",
            "ARD",
            "Water",
            "a",
            3,
            4,
            (4 / 8) / (8 / 11),
            (1 / 5) / (5 / 8),
            True,
        ),
    )


def test_annotate_timeline(report):
    rows = [
        ("2021", 1.5),
        ("2021.0", 1.5),
        ("2022", 2.0),
        ("2022", -2.0),
        ("2023", None),
        ("2020-2023", 9.0),
    ]
    assert report("annotate_timeline", ["year", AMOUNT], [*rows, (None, 9.0)]) == [
        (2021, 3, 2, 'Big "Drought", II | Flood', "Weather | Weather"),
        (2022, 0, 2, None, None),
        (2023, 0, 1, None, None),
    ]


def test_highest_burden(report):
    # Of the total of 8, Care has 6 and Water 2. Ardia and Borea have half each; Corva totals zero, so it has no score.
    amounts = {
        "Ardia": (1.0, 3.0),
        "Borea": (3.0, 1.0),
        "Corva": (2.0, -2.0),
        None: (5.0, 5.0),
    }
    rows = [
        ("2021", country, *pair)
        for country in amounts
        for pair in zip(["Care", "Water"], amounts[country])
    ]
    assert report("highest_burden", ["year", COUNTRY, SECTOR, AMOUNT], rows) == [
        (2021, 1, "Ardia", "ARD", "Care", 3, 0.3333, 1, 1),
        (2021, 2, "Borea", "BOR", "Care", 1, 1, 3, 1),
        (2021, 3, "Borea", "BOR", "Water", 1, 1, 1, 1),
        (2021, 4, "Ardia", "ARD", "Water", 0.3333, 3, 3, 1),
    ]


def test_geography_drilldown(report):
    rows = [
        ("East", "Upper", "Ardia", 2.0),
        ("East", "Upper", "Borea", -2.0),
        (None, None, None, 2.0),
    ]
    assert report(
        "geography_drilldown", [MACRO_REGION, "region", COUNTRY, AMOUNT], rows
    ) == [
        ("country", None, None, None, 2, 1),
        ("country", "East", "Upper", "Ardia", 2, 1),
        ("country", "East", "Upper", "Borea", -2, 1),
        ("macro", None, None, None, 2, 1),
        ("macro", "East", None, None, 0, 2),
        ("region", None, None, None, 2, 1),
        ("region", "East", "Upper", None, 0, 2),
        ("world", None, None, None, 2, 3),
    ]


def test_goal_matrices(report):
    rows = [
        ("1.1;1.2;2.1", "x", 3.0),
        ("1.1", " nan", 3.0),
        ("2.1", "X", -3.0),
        ("2.1", "X", None),
        ("0", "x", 9.0),
    ]
    expected_rows = [
        (1, None, 3, 1, 0.5),
        (1, "x", 3, 1, 0.5),
        (2, "X", -3, 2, None),
        (2, "x", 3, 1, None),
    ]
    assert (
        report("goal_region_matrix", [TARGETS, MACRO_REGION, AMOUNT], rows)
        == expected_rows
    )
    assert report("goal_sector_matrix", [TARGETS, SECTOR, AMOUNT], rows) == [
        row[:4] for row in expected_rows
    ]


def test_donor_sector_mix_and_flows(report):
    rows = [
        ("a", "x", 1.0),
        (" a", "x", 1.0),
        ("a", None, 2.0),
        ("b", "x", 4.0),
        ("b", "x;y", -4.0),
        (None, "x", 9.0),
    ]
    expected_rows = [
        ("a", None, 2, 1, 0.5),
        ("a", "x", 2, 2, 0.5),
        ("b", "x", 4, 1, None),
        ("b", "x;y", -4, 1, None),
    ]
    assert report("donor_sector_mix", [DONOR, SECTOR, AMOUNT], rows) == expected_rows
    assert report("donor_flows", [DONOR, COUNTRY, AMOUNT], rows) == [
        row[:4] for row in expected_rows[1:]
    ]
