"""Tests for the adequacy index, checked against hand-computed values, and the reports derived from it."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from almoner.operators.adequacy import compute_adequacy_index
from almoner.queries import adequacy, estimates
from almoner.schema import AMOUNT, COUNTRY, SECTOR, YEAR
from tests.builders import make_prepared_grants
from tests.comparing import assert_tables_equal, expected

CELL_KEY_COLUMNS = [YEAR, COUNTRY, SECTOR]

GRANTS = [
    ("2021", "Borea", "Health", 20.0),
    ("2021", "Borea", "Health", 10.0),
    ("2021", "Borea", "Education", 10.0),
    ("2021", "Ardia", "Health", 10.0),
    ("2021", "Ardia", "Education", 30.0),
    ("2021", "Ardia", "Water", 0.0),
    ("2021", "Corva", "Health", 0.0),
    ("2021", "Atlantis", "Health", 20.0),
    ("2021", "North, regional", "Health", 500.0),
    ("2021", "Globalia", "Health", 500.0),
    ("2021", "Borea; Ardia", "Health", 500.0),
    ("2021", "Borea", None, 500.0),
    ("2020-2023", "Borea", "Health", 500.0),
    ("2022", "Borea", "Health", 0.0),
    ("2022", "Borea", "Education", 10.0),
    ("2022", "Ardia", "Health", 40.0),
    ("2022", "Ardia", "Health", None),
    ("2022", "Ardia", "Education", -5.0),
]

# Columns: year, country, sector, cell funding, country/sector/year totals, FAI score, burden score, grant count.
EXPECTED_INDEX = [
    (2021, "Ardia", "Education", 30, 40, 40, 100, 1.875, 0.5333, 1),
    (2021, "Ardia", "Health", 10, 40, 60, 100, 0.4167, 2.4, 1),
    (2021, "Ardia", "Water", 0, 40, 0, 100, None, None, 1),
    (2021, "Borea", "Education", 10, 40, 40, 100, 0.625, 1.6, 1),
    (2021, "Borea", "Health", 30, 40, 60, 100, 1.25, 0.8, 2),
    (2021, "Corva", "Health", 0, 0, 60, 100, None, None, 1),
    (2022, "Ardia", "Education", -5, 35, 5, 45, -1.2857, None, 1),
    (2022, "Ardia", "Health", 40, 35, 40, 45, 1.2857, 0.7778, 1),
    (2022, "Borea", "Education", 10, 10, 5, 45, 9.0, 0.1111, 1),
    (2022, "Borea", "Health", 0, 10, 40, 45, 0.0, None, 1),
]


@pytest.fixture(scope="module")
def grants(spark):
    return make_prepared_grants(spark, ["year", COUNTRY, SECTOR, AMOUNT], GRANTS)


def test_index_matches_hand_computed_values(grants):
    index = compute_adequacy_index(grants).drop(
        "country_iso3", "country_sector_share", "country_total_share"
    )
    assert [
        tuple(row) for row in index.orderBy(*CELL_KEY_COLUMNS).collect()
    ] == EXPECTED_INDEX


def test_summary_matches_hand_computed_values(grants):
    summary = adequacy.summarize_index(compute_adequacy_index(grants)).first()
    assert tuple(summary) == (10, 2, 3, 4, 0.9375, 2.4, 2021, "Ardia", "Health")


def test_scores_are_null_when_year_total_is_zero(spark):
    rows = [
        ("2021", "Ardia", "Health", 0.1),
        ("2021", "Ardia", "Health", 0.2),
        ("2021", "Borea", "Water", -0.3),
    ]
    index = compute_adequacy_index(
        make_prepared_grants(spark, ["year", COUNTRY, SECTOR, AMOUNT], rows)
    )
    assert {
        (row.g_funding, row.country_total_share, row.fai_score)
        for row in index.collect()
    } == {(0, None, None)}


def test_scores_are_independent_of_currency_unit_and_partitioning(sample):
    grants = sample.cleaned(codes=True)
    rescaled = grants.withColumn(AMOUNT, F.col(AMOUNT) * 1024).repartition(7)
    assert_tables_equal(
        *(
            compute_adequacy_index(df).select(
                *CELL_KEY_COLUMNS, "fai_score", "burden_score"
            )
            for df in (grants, rescaled)
        )
    )


def test_allocation_spends_full_budget_and_leaves_no_cell_below_floor(grants):
    top_ups = adequacy.allocate_budget(grants, budget_share=0.25).toPandas()
    assert top_ups.groupby(YEAR).top_up.sum().to_dict() == pytest.approx(
        {2021: 25, 2022: 11.25}
    )
    cells = (
        adequacy.expected_funding(grants)
        .toPandas()
        .merge(top_ups[[*CELL_KEY_COLUMNS, "top_up"]], how="left")
        .fillna(0)
    )
    floor = cells[YEAR].map(top_ups.groupby(YEAR).floor_level.max())
    assert (
        (cells.cs_funding + cells.top_up) / cells.expected_funding >= floor - 1e-12
    ).all()


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_balanced_adequacy_matches_iterative_proportional_fitting(request, tables):
    dataset = request.getfixturevalue(tables)
    cells = (
        expected(dataset.folder, "build_adequacy_index")
        .to_pandas()
        .query("cs_funding > 0")
        .assign(fit=1.0)
    )
    for margin in [COUNTRY, SECTOR] * 20:
        margin_totals = cells.groupby([YEAR, margin])[["cs_funding", "fit"]].transform(
            "sum"
        )
        cells["fit"] *= margin_totals.cs_funding / margin_totals.fit
    balanced = adequacy.balanced_adequacy(dataset.spark, dataset.folder).toPandas()
    joined = balanced.merge(
        cells[[*CELL_KEY_COLUMNS, "fit"]], how="outer", on=CELL_KEY_COLUMNS
    )
    np.testing.assert_allclose(
        joined.expected_funding, joined.fit, rtol=1e-9, equal_nan=False
    )
    np.testing.assert_allclose(
        joined.balanced_score, joined.cs_funding / joined.fit, rtol=1e-9
    )


def test_intervals_agree_with_grant_level_poisson_bootstrap(sample):
    intervals = estimates.adequacy_uncertainty(sample.spark, sample.folder)
    scored = sample.index().where(F.col("fai_score").isNotNull())
    assert_tables_equal(
        *(
            df.select(*CELL_KEY_COLUMNS, "fai_score", "grant_count")
            for df in (intervals, scored)
        )
    )

    rows = expected(sample.folder, "eligible_grants").to_pandas()
    weights = np.random.default_rng(0).poisson(size=(len(rows), 2000))
    cell_totals = (
        pd.DataFrame(
            weights * rows[[AMOUNT]].to_numpy(),
            pd.MultiIndex.from_frame(rows[CELL_KEY_COLUMNS]),
        )
        .groupby(CELL_KEY_COLUMNS)
        .sum()
    )
    country_totals, sector_totals, year_totals = (
        cell_totals.groupby(keys).transform("sum")
        for keys in ([YEAR, COUNTRY], [YEAR, SECTOR], [YEAR])
    )
    actual = intervals.toPandas().set_index(CELL_KEY_COLUMNS)
    scores = (
        ((cell_totals / sector_totals) / (country_totals / year_totals))
        .where((country_totals > 0) & (sector_totals > 0))
        .loc[actual.index]
    )
    p1, p12, p88, p99 = np.nanpercentile(scores, [1, 12, 88, 99], axis=1)
    within_tolerance = actual.fai_low.between(
        p1 - 1e-9, p12 + 1e-9
    ) & actual.fai_high.between(p88 - 1e-9, p99 + 1e-9)
    assert within_tolerance.mean() >= 0.97
    assert (actual.fai_low <= actual.fai_high).all()


def test_intervals_are_identical_after_repartitioning(odd):
    grants = odd.cleaned(codes=True)
    first, second = (
        sorted(estimates.bootstrap_intervals(df).collect())
        for df in (grants, grants.repartition(5))
    )
    assert first == second
