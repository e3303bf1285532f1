"""Tests for the four-stage pipeline: output files, validation and restarts."""

import dataclasses

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from almoner.plans import stages
from tests.builders import make_df, write_tables


def test_tagging_preserves_extra_columns_of_any_name_and_type(spark, odd, workspace):
    raw_df = make_df(spark, "grants_raw", [{"sector": "110"}])
    raw_df = raw_df.withColumns({"sdg_goals": F.lit("mine"), "list": F.lit([7])})
    (row,) = stages.tag(workspace, raw_df, odd.goal_maps()).publish().collect()
    assert (row.sdg_goals, row.list, row.sdg_goal_4) == ("mine", [7], 1)
    assert workspace.exported("tagged").select("sdg_goals", "list").first() == (
        "mine",
        "[7]",
    )
    distribution = workspace.exported("reports/goal_distribution")
    assert distribution.filter(F.col("grant_count") > 0).collect() == [
        ("4", "1", "100.0")
    ]
