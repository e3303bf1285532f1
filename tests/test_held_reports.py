"""Tests for reports generated from a caller-supplied DataFrame."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from almoner.plans.held_reports import REPORTS, unpivot_reports, write_reports
from almoner.queries import stages
from almoner.schema import AMOUNT, InputError
from tests.builders import write_tables


def test_reports_require_only_used_columns_and_ignore_extras(spark, workspace):
    rows = [
        ("2021", " Ardia", "Water", 1.5),
        ("2021", "Ardia", "Care", 2.0),
        ("2020-2023", "Ardia", "Care", 9.0),
    ]
    input_df = spark.createDataFrame(
        rows, f"Year string, country string, sector_description string, {AMOUNT} double"
    )
    input_df = input_df.withColumns(
        {"year_clean": F.lit("mine"), "level": F.lit(1), "a.b": F.lit([1])}
    )
    metrics = unpivot_reports(
        write_reports(workspace, input_df, {}, ["adequacy_totals", "period_summary"])
    ).collect()
    assert ("adequacy_totals", "year|2021||", "funding", 3.5, None) in metrics
    assert ("adequacy_totals", "sector|2021||Care", "grant_count", 1, None) in metrics
    assert ("period_summary", "", "pooled_rows", 1, None) in metrics
    assert (
        write_reports(workspace, input_df, {}, ["thematic_summary"])["thematic_summary"]
        .first()
        .unscored_rows
        == 3
    )


@pytest.mark.parametrize(
    ("dropped", "name", "fault"),
    [
        (
            "usd_commitment_defl",
            "gap_summary",
            "gap_summary needs columns that the input lacks: usd_commitment_defl",
        ),
        ("sdg_focus", "column_completeness", "lacks: sdg_focus"),
        ("currency", "highest_burden", "highest_burden needs the lookup country_codes"),
        ("currency", "gap_sumary", "no report gap_sumary"),
    ],
)
def test_missing_column_lookup_or_report_raises_before_writing(
    odd, workspace, dropped, name, fault
):
    with pytest.raises(InputError, match=fault):
        write_reports(workspace, odd.raw().drop(dropped), {}, ["period_summary", name])
    assert not Path(workspace.folder).exists()
