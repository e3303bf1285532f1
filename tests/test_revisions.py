"""Tests for applying revisions to the stored grants and the stored index."""

import random
import re
from collections import Counter
from datetime import datetime

import pytest

from almoner.plans import revisions
from almoner.plans.revisions import GrantStore
from almoner.queries import stages
from almoner.queries.adequacy import revision_impact
from almoner.schema import AMOUNT, COUNTRY, SECTOR, YEAR
from tests.builders import make_df, read_rows, write_tables
from tests.comparing import assert_tables_equal, expected, get_final_plan


def bands(index):
    band_names = ("under_served", "between", "over_served")
    return {
        (row[YEAR], row[COUNTRY], row[SECTOR]): band_names[(score > 0.5) + (score > 1)]
        for row in index.to_pylist()
        if (score := row["fai_score"]) is not None
    }


def test_merge_is_independent_of_batching_order_and_duplicates(spark, odd, workspace):
    changelog = read_rows(odd.folder, "grant_revisions") * 2
    random.Random(0).shuffle(changelog)
    store, num_batches = GrantStore(workspace), 24
    store.load(odd.raw(), rows_per_part=40)
    for batch_id in range(num_batches):
        store.revise(
            make_df(spark, "grant_revisions", changelog[batch_id::num_batches])
        )
    assert_tables_equal(store.read(), expected(odd.folder, "merge_revisions"))


def test_overlay_compaction_preserves_all_revisions(spark, odd, workspace):
    changelog = read_rows(odd.folder, "grant_revisions")
    random.Random(1).shuffle(changelog)
    store = GrantStore(workspace)
    store.load(odd.raw(), rows_per_part=40)
    for batch_id, max_overlay_ratio in enumerate((10, 10, 0, 10)):
        store.revise(
            make_df(spark, "grant_revisions", changelog[batch_id::4]), max_overlay_ratio
        )
        assert ("Join" in get_final_plan(store.read())) == (max_overlay_ratio > 0)
    assert_tables_equal(store.read(), expected(odd.folder, "merge_revisions"))


def test_single_revision_rewrites_one_partition_and_reads_without_join_or_shuffle(
    spark, workspace
):
    ids = [*range(1000), None, None, -(2**63), 2**63 - 1]
    store = GrantStore(workspace)
    store.load(
        make_df(spark, "grants_raw", [{"row_id": row_id} for row_id in ids]),
        rows_per_part=100,
    )
    deletion = {
        "revision_id": 1,
        "change_type": "delete",
        "revised_at": datetime(2024, 1, 1),
        "row_id": 500,
    }
    files = [set(store.read().inputFiles())]
    for _ in range(2):
        store.revise(make_df(spark, "grant_revisions", [deletion]))
        files.append(set(store.read().inputFiles()))
    assert (
        len(files[0]) > 10
        and len(files[0] - files[1]) == len(files[1] - files[0]) == 1
        and files[2] == files[1]
    )
    assert Counter(row.row_id for row in store.read().collect()) == Counter(
        ids
    ) - Counter([500])
    assert not re.search("Join|Exchange", get_final_plan(store.read()))


def test_invalid_revisions_are_quarantined_with_reason(spark, odd_folder, workspace):
    stages.merge_revisions(spark, odd_folder, workspace.folder)
    expected_counts = Counter(
        (
            row["revision_id"],
            "no_row_id" if row["row_id"] is None else "unknown_change_type",
        )
        for row in read_rows(odd_folder, "grant_revisions")
        if row["row_id"] is None or row["change_type"] not in ("upsert", "delete")
    )
    quarantined_df = spark.read.parquet(workspace.path("quarantine", "revisions"))
    assert (
        Counter(map(tuple, quarantined_df.select("revision_id", "reason").collect()))
        == expected_counts
    )


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_incremental_refresh_and_impact_match_full_index_rebuild(
    request, spark, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    merged_rows = expected(folder, "merge_revisions").to_pylist()
    merged_folder = write_tables(
        tmp_path,
        grants_raw=merged_rows,
        country_codes=read_rows(folder, "country_codes"),
    )
    index_before, index_after = (
        expected(path, "build_adequacy_index") for path in (folder, merged_folder)
    )
    index = stages.refresh_revised_years(spark, folder)
    assert_tables_equal(index.drop("refreshed"), index_after)

    changelog = read_rows(folder, "grant_revisions")
    revised_ids = {
        row["row_id"] for row in changelog if row["change_type"] in ("upsert", "delete")
    } - {None}
    grant_rows = (
        row
        for path in (folder, merged_folder)
        for row in expected(path, "flag_pooled_period").to_pylist()
    )
    affected_years = {row[YEAR] for row in grant_rows if row["row_id"] in revised_ids}
    assert all(
        row.refreshed == (row[YEAR] in affected_years) for row in index.collect()
    )

    old, new = bands(index_before), bands(index_after)
    changed = {
        cell: (old.get(cell), new.get(cell))
        for cell in old | new
        if old.get(cell) != new.get(cell)
    }
    assert {
        row[:3]: (row.band_before, row.band_after)
        for row in revision_impact(spark, folder).collect()
    } == changed


def test_deleting_large_amounts_preserves_cell_precision(spark, tmp_path):
    grant = {"year": "2021", COUNTRY: "Ardia", SECTOR: "Water"}
    grants = [
        grant | {"row_id": row_id, AMOUNT: amount}
        for row_id, amount in enumerate([0.1, 1e30, 1e13])
    ]
    deletion = {"change_type": "delete", "revised_at": datetime(2024, 1, 1)}
    changelog = [
        deletion | {"revision_id": row_id, "row_id": row_id} for row_id in (1, 2)
    ]
    folder = write_tables(tmp_path, grants_raw=grants, grant_revisions=changelog)
    (cell,) = stages.refresh_revised_years(spark, folder).collect()
    assert (cell.cs_funding, cell.grant_count) == (0.1, 1)


def test_only_affected_years_are_rewritten(spark, workspace):
    def make_grant(row_id, year, country="Ardia"):
        return {
            "row_id": row_id,
            "year": year,
            COUNTRY: country,
            SECTOR: "Water",
            AMOUNT: 1.0,
        }

    def make_revision(seq_num, change_type, row):
        return row | {
            "revision_id": seq_num,
            "change_type": change_type,
            "revised_at": datetime(2024, 1, seq_num),
        }

    raw_df = make_df(
        spark,
        "grants_raw",
        [make_grant(year - 2018, str(year)) for year in range(2018, 2022)],
    )
    changelog = [
        make_revision(1, "upsert", make_grant(1, "2018")),
        make_revision(2, "upsert", make_grant(1, "2022")),
        make_revision(3, "delete", {"row_id": 2}),
        make_revision(4, "upsert", make_grant(9, "2021", "North, regional")),
    ]
    codes = make_df(spark, "country_codes")
    table = workspace.table(revisions.INDEX_BY_YEAR)
    revisions.write_index_by_year(workspace, raw_df, codes)
    original_files = table.read([2018]).inputFiles()
    for _ in range(2):
        index = revisions.refresh_revised_years(
            workspace, raw_df, make_df(spark, "grant_revisions", changelog), codes
        )
        assert sorted(map(tuple, index.select(YEAR, "refreshed").collect())) == [
            (2018, False),
            (2021, True),
            (2022, True),
        ]
    assert table.read([2018]).inputFiles() == original_files
