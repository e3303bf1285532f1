"""Tests for the command-line interface."""

import shutil

import pytest

from almoner.cli import main
from almoner.plans.revisions import GrantStore
from almoner.queries import discover_jobs
from almoner.sources.csv_tables import read_csv
from tests.comparing import assert_tables_equal, expected

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )


def test_query_with_parameters(spark, odd_folder, tmp_path):
    options = [
        "--set",
        "count=1",
        "--set",
        'donors=["Zeta"]',
        "--csv",
        str(tmp_path / "out"),
    ]
    assert main(["query", "top_donors", "--data", odd_folder, *options]) == 0
    (row,) = read_csv(spark, str(tmp_path / "out")).collect()
    assert (row.organization_name, row.funding_share) == ("Zeta", 1)


def test_query_reports_unknown_parameter_or_missing_table(odd_folder, tmp_path, capsys):
    assert main(["query", "top_donors", "--data", odd_folder, "--set", "limit=3"]) == 2
    assert (
        "no parameter limit; it takes count, years, regions, sectors, donors"
        in capsys.readouterr().err
    )
    assert main(["query", "top_donors", "--data", str(tmp_path)]) == 2
    assert "grants_raw.parquet" in capsys.readouterr().err


def test_stream_with_drain_processes_available_input(odd_folder, workspace, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_folder}/grants_raw.parquet", tmp_path / "inbox")
    path_options = [
        "--inbox",
        str(tmp_path / "inbox"),
        "--lookups",
        odd_folder,
        "--output",
        workspace.folder,
    ]
    assert main(["stream", "goal-funding", *path_options, "--drain"]) == 0
    assert_tables_equal(
        workspace.table("goal_funding").read(),
        expected(odd_folder, "stream_goal_funding"),
    )


def test_revision_stream_starts_from_initial_grants_snapshot(
    odd_folder, workspace, tmp_path
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{odd_folder}/grant_revisions.parquet", tmp_path / "inbox")
    command = [
        "stream",
        "revisions",
        "--inbox",
        str(tmp_path / "inbox"),
        "--output",
        workspace.folder,
        "--drain",
    ]
    assert main(command) == 2
    assert main([*command, "--parquet", f"{odd_folder}/grants_raw.parquet"]) == 0
    assert_tables_equal(
        GrantStore(workspace).read(), expected(odd_folder, "merge_revisions")
    )


def test_invalid_input_prints_error_and_returns_exit_code_2(
    odd_folder, tmp_path, capsys
):
    grants_path = f"{odd_folder}/grants_raw.parquet"
    assert (
        main(
            [
                "run",
                "--parquet",
                grants_path,
                "--lookups",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 2
    )
    assert "subsector_goals" in capsys.readouterr().err
