"""Tests for grant version history and point-in-time snapshots."""

from datetime import timedelta

from pyspark.sql import functions as F

from almoner.operators.ordering import add_next_value
from almoner.plans.revisions import read_grants_as_of
from almoner.queries import stages
from tests.builders import DST_GAP_TIMESTAMP, read_rows, write_tables
from tests.comparing import assert_tables_equal, expected


def test_as_of_snapshot_matches_revisions_merged_up_to_cutoff(
    spark, odd_folder, workspace, tmp_path, many_tasks
):
    stages.grant_history(spark, odd_folder, workspace.folder)
    grants, revisions = (
        read_rows(odd_folder, name) for name in ("grants_raw", "grant_revisions")
    )
    for offset in range(-1, 3):
        cutoff = DST_GAP_TIMESTAMP + timedelta(microseconds=offset)
        revisions_to_cutoff = [row for row in revisions if row["revised_at"] <= cutoff]
        folder = write_tables(
            tmp_path / str(offset),
            grants_raw=grants,
            grant_revisions=revisions_to_cutoff,
        )
        assert_tables_equal(
            read_grants_as_of(workspace, cutoff), expected(folder, "merge_revisions")
        )
    assert not spark.read.parquet(workspace.path("quarantine", "revisions")).isEmpty()


def test_add_next_value_crosses_partition_boundaries_for_skewed_key(spark, many_tasks):
    df = spark.range(0, 900, 1, 4).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    )
    actual = {
        row.id: row.following for row in add_next_value(df, "key", "id").collect()
    }
    assert actual == {
        row_id: None if row_id % 2 or row_id == 898 else row_id + 2
        for row_id in range(900)
    }
