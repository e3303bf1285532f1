"""Backfills for the streaming jobs: each replays a stored table through a job and returns the job's output."""

from pyspark.sql import DataFrame, SparkSession

from almoner.plans.revisions import GrantStore
from almoner.schema import CODE_LEVELS
from almoner.sources.lookups import read_lookup
from almoner.sources.workspace import Workspace
from almoner.streaming import grants
from almoner.streaming.control import read_appended, replay_files, replay_table
from almoner.streaming.inbox import load_workbook_stream, read_workbook_ledger
from almoner.streaming.revisions import apply_revision_stream


def stream_enrich_grants(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Tag, clean and enrich grants as they arrive, appending them to the main and long tables."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    goal_names = read_lookup(spark, folder, "goal_names")
    country_codes = read_lookup(spark, folder, "country_codes")
    workspace = Workspace.for_job(spark, "stream_enrich_grants", output)
    replay_table(
        raw,
        grants.append_enriched_grants,
        workspace,
        goal_maps,
        goal_names,
        country_codes,
    )
    return read_appended(workspace, grants.LIVE_MAIN)


def stream_goal_funding(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update yearly funding per goal as grants arrive."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    workspace = Workspace.for_job(spark, "stream_goal_funding", output)
    replay_table(raw, grants.track_goal_funding, workspace, goal_maps)
    return workspace.table(grants.GOAL_FUNDING).read()


def stream_adequacy_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the adequacy index, recomputing the years affected by each micro-batch."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    workspace = Workspace.for_job(spark, "stream_adequacy_index", output)
    replay_table(raw, grants.track_adequacy_index, workspace, country_codes)
    return workspace.table(grants.LIVE_INDEX).read()


def stream_monthly_intake(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate grant count and funding by reporting month and macro-region, deduplicating redelivered rows."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    workspace = Workspace.for_job(spark, "stream_monthly_intake", output)
    replay_table(raw, grants.track_monthly_intake, workspace)
    return workspace.table(grants.MONTHLY_INTAKE).read()


def stream_apply_revisions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge a stream of revisions, which may arrive out of order, into the stored grants."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    revision_log = spark.read.parquet(f"{folder}/grant_revisions.parquet")
    workspace = Workspace.for_job(spark, "stream_apply_revisions", output)
    store = GrantStore(workspace)
    if not store.exists():
        store.load(raw)
    replay_table(revision_log, apply_revision_stream, workspace)
    return store.read()


def stream_workbook_inbox(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest each delivered workbook once and return the ledger of loaded and rejected files."""
    deliveries = spark.read.parquet(f"{folder}/grant_workbooks.parquet")
    workspace = Workspace.for_job(spark, "stream_workbook_inbox", output)
    replay_files(deliveries, "xlsx", load_workbook_stream, workspace)
    return read_workbook_ledger(workspace)
