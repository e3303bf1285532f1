"""Crash recovery tests for streaming jobs. Graceful stops and restarts are covered by the entry point tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from almoner.plans.revisions import GrantStore
from almoner.queries import files, streams
from almoner.schema import AMOUNT, InputError
from almoner.sources.deliveries import unpack_deliveries, watch_deliveries
from almoner.streaming import grants
from almoner.streaming.control import drain, read_appended, watch_parquet
from almoner.streaming.inbox import (
    INBOX_ROWS,
    load_workbook_stream,
    read_workbook_ledger,
)
from almoner.streaming.revisions import apply_revision_stream
from tests.builders import make_arrow_table, make_df, read_rows, write_tables
from tests.comparing import assert_tables_equal, expected


def delete_last_commit(workspace):
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(workspace.path("checkpoints")).rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, odd, workspace, tmp_path):
    """Stream a table through a job in two halves, later rows first, with a simulated crash in between."""

    def run_with_crash(table, job, *lookups, before_crash=lambda folder: None):
        inbox = tmp_path / "inbox"
        rows = read_rows(odd.folder, table)
        inbox.mkdir()
        stream = watch_parquet(spark, str(inbox), odd.table(table).schema)
        first_batch = rows[len(rows) // 2 :]
        second_batch = rows[: len(rows) // 2]
        pq.write_table(make_arrow_table(table, first_batch), inbox / "first.parquet")
        drain(job(stream, workspace, *lookups))
        before_crash(write_tables(tmp_path / "midway", **{table: first_batch}))
        delete_last_commit(workspace)
        pq.write_table(make_arrow_table(table, second_batch), inbox / "second.parquet")
        drain(job(stream, workspace, *lookups))

    return run_with_crash


def test_main_and_long_tables(odd, workspace, feed):
    feed(
        "grants_raw",
        grants.append_enriched_grants,
        odd.goal_maps(),
        odd.lookup("goal_names"),
        odd.lookup("country_codes"),
    )
    assert_tables_equal(
        read_appended(workspace, grants.LIVE_MAIN),
        expected(odd.folder, "enrich_main_table"),
    )
    assert_tables_equal(
        read_appended(workspace, grants.LIVE_GOAL_LONG),
        expected(odd.folder, "build_goal_long"),
    )


def test_goal_funding(odd, workspace, feed):
    def check_output(folder):
        assert_tables_equal(
            workspace.table(grants.GOAL_FUNDING).read(),
            expected(folder, "stream_goal_funding"),
        )

    feed(
        "grants_raw",
        grants.track_goal_funding,
        odd.goal_maps(),
        before_crash=check_output,
    )
    check_output(odd.folder)


def test_adequacy_index(odd, workspace, feed):
    def check_output(folder):
        assert_tables_equal(
            workspace.table(grants.LIVE_INDEX).read(),
            expected(folder, "build_adequacy_index"),
        )

    feed(
        "grants_raw",
        grants.track_adequacy_index,
        odd.lookup("country_codes"),
        before_crash=check_output,
    )
    check_output(odd.folder)


def test_monthly_intake(odd, workspace, feed):
    def check_output(folder):
        assert_tables_equal(
            workspace.table(grants.MONTHLY_INTAKE).read(),
            expected(folder, "stream_monthly_intake"),
        )

    feed("grants_raw", grants.track_monthly_intake, before_crash=check_output)
    check_output(odd.folder)
    undated_df = odd.raw().filter(F.col("reported_at").isNull())
    assert_tables_equal(
        read_appended(workspace, grants.UNDATED).drop("reason"), undated_df
    )


def test_small_revision_batches_do_not_rewrite_base_files(
    spark, odd, workspace, feed, tmp_path
):
    rows = [
        *read_rows(odd.folder, "grants_raw"),
        *({"row_id": 10**6 + i} for i in range(5000)),
    ]
    folder = write_tables(
        tmp_path / "more",
        grants_raw=rows,
        grant_revisions=read_rows(odd.folder, "grant_revisions"),
    )
    store = GrantStore(workspace)
    store.load(spark.read.parquet(f"{folder}/grants_raw.parquet"))
    base_files = set(store.read().inputFiles())
    feed("grant_revisions", apply_revision_stream)
    assert base_files < set(store.read().inputFiles())
    assert_tables_equal(store.read(), expected(folder, "merge_revisions"))


def compute_expected_ledger(spark, folder):
    statuses = {
        row.file_id: row.status
        for row in files.validate_workbooks(spark, folder).collect()
    }
    rows = files.read_workbooks(spark, folder).select("file_id", AMOUNT).collect()
    files_by_content = {}
    for file in read_rows(folder, "grant_workbooks"):
        files_by_content.setdefault(file["content"], []).append(file)
    ledger = []
    for copies in files_by_content.values():
        file_id, received_at = (
            min(file[name] for file in copies) for name in ("file_id", "received_at")
        )
        amounts = [row[AMOUNT] or 0 for row in rows if row.file_id == file_id]
        ledger.append(
            (
                file_id,
                len(copies),
                received_at,
                statuses[file_id],
                len(amounts),
                pytest.approx(sum(amounts)),
            )
        )
    return sorted(ledger)


def test_workbook_inbox(spark, odd_folder, workspace, tmp_path):
    inbox = str(tmp_path / "inbox")
    workbooks = read_rows(odd_folder, "grant_workbooks")
    for batch in (workbooks[3:], workbooks[:3]):
        unpack_deliveries(make_df(spark, "grant_workbooks", batch), inbox, "xlsx")
        drain(load_workbook_stream(watch_deliveries(spark, inbox, "xlsx"), workspace))
        delete_last_commit(workspace)

    assert sorted(
        map(tuple, read_workbook_ledger(workspace).collect())
    ) == compute_expected_ledger(spark, odd_folder)
    row_counts_df = (
        spark.read.parquet(workspace.path(INBOX_ROWS)).groupBy("file_id").count()
    )
    quarantined_df = spark.read.parquet(
        workspace.path("quarantine", "streamed_workbooks")
    )
    assert sorted(map(tuple, row_counts_df.collect())) == [(2, 30), (3, 30), (4, 30)]
    assert sorted(row.file_id for row in quarantined_df.collect()) == [6, 7, 8, 9]


def test_replay_populates_ledger_and_rejects_rerun_into_same_folder(
    spark, sample_folder, workspace
):
    ledger = streams.stream_workbook_inbox(spark, sample_folder, workspace.folder)
    assert sorted(map(tuple, ledger.collect())) == compute_expected_ledger(
        spark, sample_folder
    )
    with pytest.raises(InputError, match="twice"):
        streams.stream_workbook_inbox(spark, sample_folder, workspace.folder)
