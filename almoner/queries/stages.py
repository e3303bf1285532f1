"""Jobs that run the four pipeline stages, individually or end to end, and read or update the published tables."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.rows import format_key_values
from almoner.operators import tagging
from almoner.operators.cleaning import clean_grants
from almoner.operators.enrichment import map_country_iso3
from almoner.operators.revisions import apply_revisions, moment
from almoner.plans import (
    dashboard,
    full_run,
    lookup_edits,
    rehearsals,
    revisions,
    stages,
)
from almoner.plans.edition_reports import csv_shapes, prune_and_list
from almoner.plans.held_reports import unpivot_reports, write_reports
from almoner.plans.landing import CsvLayout, ingest_workbooks
from almoner.queries.audits import add_suggested_aliases
from almoner.queries.goal_maps import map_from_declarations, merge_goal_maps
from almoner.queries.overview import DEFAULT_REGIONS, DEFAULT_SECTORS, DEFAULT_YEARS
from almoner.schema import ADDED_COLUMNS, CODE_LEVELS, GRANT_COLUMNS
from almoner.session import run_concurrently
from almoner.sources.deliveries import read_deliveries, unpack_deliveries
from almoner.sources.editions import PublishedFolder
from almoner.sources.lookups import Lookups, read_lookup, read_available_lookups
from almoner.sources.scratch import create_scratch_folder
from almoner.sources.workspace import Workspace

# Known header variants in source files, mapped to their canonical column names.
DEFAULT_ALIASES = {
    "Sector": "sector",
    "Donor_country": "donor_country",
    "checked_by": "reviewer",
}


def _repartition_if_small(raw: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Stages preserve partitioning, so too few partitions idle cores."""
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    return (
        raw.repartition(parallelism)
        if 2 * raw.rdd.getNumPartitions() <= parallelism
        else raw
    )


def _publish(
    spark: SparkSession, folder: str, job_name: str, output: str | None
) -> tuple[PublishedFolder, Lookups]:
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    lookups = Lookups.read(spark, folder)
    published = PublishedFolder.for_job(spark, job_name, output)
    full_run.run_stages(published, _repartition_if_small(raw), lookups)
    return published, lookups


def tag_grants(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage 1: add 17 goal indicators to the raw grants from their targets, falling back to their sector codes."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    return stages.tag(
        Workspace.for_job(spark, "tag_grants", output),
        _repartition_if_small(raw),
        goal_maps,
    ).publish()


def tag_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the delivered workbooks and run stage 1 on their grants."""
    deliveries = spark.read.parquet(f"{folder}/grant_workbooks.parquet")
    input_dir = create_scratch_folder(spark, "grant_workbooks")
    unpack_deliveries(deliveries, input_dir, "xlsx")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    workspace = Workspace.for_job(spark, "tag_workbooks", output)
    ingested = ingest_workbooks(workspace, read_deliveries(spark, input_dir, "xlsx"))
    return stages.tag(workspace, ingested, goal_maps).publish()


def prepare_main_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage 2: write the tagged grants, then cast and clean them to build the main table."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    workspace = Workspace.for_job(spark, "prepare_main_table", output)
    tagged = workspace.store(
        stages.TAGGED, tagging.tag_grants(_repartition_if_small(raw), goal_maps)
    )
    return stages.prepare_main(workspace, tagged).publish()


def build_goal_long(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage 2: write the tagged grants, then reshape them into one row per grant and goal."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    goal_names = read_lookup(spark, folder, "goal_names")
    workspace = Workspace.for_job(spark, "build_goal_long", output)
    tagged = workspace.store(
        stages.TAGGED, tagging.tag_grants(_repartition_if_small(raw), goal_maps)
    )
    return stages.prepare_goal_long(workspace, tagged, goal_names).publish()


def enrich_main_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage 3: write the main table, then enrich it with country codes, thematic scores and commitment gaps."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    country_codes = read_lookup(spark, folder, "country_codes")
    timeline_events = read_lookup(spark, folder, "timeline_events")
    workspace = Workspace.for_job(spark, "enrich_main_table", output)
    main = workspace.store(
        stages.MAIN,
        stages.build_main_table(
            tagging.tag_grants(_repartition_if_small(raw), goal_maps)
        ),
    )
    enriched = stages.enrich(workspace, main, country_codes)
    return run_concurrently(
        spark,
        enriched.publish,
        lambda: stages.timeline(workspace, timeline_events).publish(),
    )[0]


def build_adequacy_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage 4: score each country's share of a sector against its share of all funding, per year."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = map_country_iso3(clean_grants(raw), country_codes)
    return stages.build_index(
        Workspace.for_job(spark, "build_adequacy_index", output), grants
    ).publish()


def run_all_stages(
    spark: SparkSession, folder: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Publish the tagged, main, long, adequacy and timeline tables, and return statistics on the written CSV files."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    lookups = Lookups.read(spark, folder)
    published = PublishedFolder.for_job(spark, "run_all_stages", output)
    full_run.run_stages(published, _repartition_if_small(raw), lookups, resume)
    return published.store("published_shapes", csv_shapes(published.edition()))


def resume_stopped_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Simulate failure recovery: interrupt a run in stage 3, resume it, and report which outputs were reused."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    lookups = Lookups.read(spark, folder)
    return rehearsals.simulate_restart(
        PublishedFolder.for_job(spark, "resume_stopped_run", output), raw, lookups
    )


def workbooks_to_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run all four stages on the delivered workbooks and return the adequacy index."""
    deliveries = spark.read.parquet(f"{folder}/grant_workbooks.parquet")
    input_dir = create_scratch_folder(spark, "grant_workbooks")
    unpack_deliveries(deliveries, input_dir, "xlsx")
    lookups = Lookups.read(spark, folder)
    return full_run.run_from_workbooks(
        PublishedFolder.for_job(spark, "workbooks_to_index", output), input_dir, lookups
    )


def csv_files_to_main(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    """Run all four stages on the delivered CSV files and return the main table with extra columns in `extra_values`."""
    deliveries = spark.read.parquet(f"{folder}/grant_csv_files.parquet")
    input_dir = create_scratch_folder(spark, "grant_csv_files")
    unpack_deliveries(deliveries, input_dir, "csv")
    lookups = Lookups.read(spark, folder)
    published = PublishedFolder.for_job(spark, "csv_files_to_main", output)
    full_run.run_from_csv_files(
        published, input_dir, lookups, CsvLayout(aliases, keep_extras=True)
    )
    main = published.edition().table(stages.MAIN)
    base_cols = [
        "file_id",
        *(name for name in main.columns if name in (*GRANT_COLUMNS, *ADDED_COLUMNS)),
    ]
    return main.select(
        *base_cols,
        format_key_values(sorted(set(main.columns) - set(base_cols))).alias(
            "extra_values"
        ),
    )


def dashboard_from_published(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    years: Collection[int] | None = DEFAULT_YEARS,
    regions: Collection[str] | None = DEFAULT_REGIONS,
    sectors: Collection[str] | None = DEFAULT_SECTORS,
    donors: Collection[str] | None = None,
) -> DataFrame:
    """Publish the tables once, then build all thirteen dashboard views from them with the same filters."""
    published, _ = _publish(spark, folder, "dashboard_from_published", output)
    filters = {"years": years, "regions": regions, "sectors": sectors, "donors": donors}
    views = dashboard.write_views(
        published.edition(), Workspace(spark, published.path("views")), **filters
    )
    return dashboard.union_views(views)


def rerun_after_map_edit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the tables, add the suggested aliases to the country lookup, and rerun only stages 3 and 4."""
    published, lookups = _publish(spark, folder, "rerun_after_map_edit", output)
    updated_codes = add_suggested_aliases(
        published.edition().table(stages.MAIN), lookups.country_codes
    )
    return lookup_edits.apply_country_codes(
        published, lookups, published.store("edited_country_codes", updated_codes)
    )


def retag_with_learned_map(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the tables, retag with a subsector mapping learned from them, and report gains and losses per goal."""
    published, lookups = _publish(spark, folder, "retag_with_learned_map", output)
    learned_map = map_from_declarations(published.edition().table(stages.TAGGED))
    merged_map = published.store(
        "revised_subsector_goals", merge_goal_maps(lookups.subsector_goals, learned_map)
    )
    return lookup_edits.apply_subsector_goals(published, lookups, merged_map)


def publish_revised_edition(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Simulate publishing a revised edition with an interruption in stage 4, and report what readers see."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    revision_log = spark.read.parquet(f"{folder}/grant_revisions.parquet")
    published, lookups = _publish(spark, folder, "publish_revised_edition", output)
    return rehearsals.simulate_interrupted_publish(
        published, _repartition_if_small(raw), revision_log, lookups
    )


def prune_old_editions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    keep: int = 1,
    cutoffs: Sequence[str] = ("2023-01-01",),
) -> DataFrame:
    """Publish the raw grants, a snapshot before each cutoff and the latest state, then prune and list all editions."""
    raw = _repartition_if_small(spark.read.parquet(f"{folder}/grants_raw.parquet"))
    revision_log = spark.read.parquet(f"{folder}/grant_revisions.parquet")
    published, lookups = _publish(spark, folder, "prune_old_editions", output)
    for log in (
        *(
            revision_log.filter(F.col("revised_at") < moment(cutoff))
            for cutoff in cutoffs
        ),
        revision_log,
    ):
        full_run.publish_revised(published, raw, log, lookups)
    return prune_and_list(published, keep)


def report_on_held_grants(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    reports: Sequence[str] | None = None,
) -> DataFrame:
    """Run the quality and adequacy reports on the ingested workbooks and the revised grants, publishing neither."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    revision_log = spark.read.parquet(f"{folder}/grant_revisions.parquet")
    deliveries = spark.read.parquet(f"{folder}/grant_workbooks.parquet")
    input_dir = create_scratch_folder(spark, "grant_workbooks")
    unpack_deliveries(deliveries, input_dir, "xlsx")
    lookups = read_available_lookups(spark, folder)
    workspace = Workspace.for_job(spark, "report_on_held_grants", output)

    def run_reports(source: str, grants: DataFrame) -> DataFrame:
        report_tables = write_reports(
            Workspace(spark, workspace.path(source)), grants, lookups, reports
        )
        return unpivot_reports(report_tables).select(F.lit(source).alias("source"), "*")

    landed_metrics, revised_metrics = run_concurrently(
        spark,
        lambda: run_reports(
            "landed",
            ingest_workbooks(workspace, read_deliveries(spark, input_dir, "xlsx")),
        ),
        lambda: run_reports(
            "revised", apply_revisions(_repartition_if_small(raw), revision_log)
        ),
    )
    return landed_metrics.union(revised_metrics)


def grant_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write every grant version with its validity period (SCD Type 2), so that past results can be reproduced."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    revision_log = spark.read.parquet(f"{folder}/grant_revisions.parquet")
    return revisions.write_history(
        Workspace.for_job(spark, "grant_history", output), raw, revision_log
    )


def merge_revisions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the raw grants into a table, then merge in the updates, deletes and inserts from the revision log."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    revision_log = spark.read.parquet(f"{folder}/grant_revisions.parquet")
    workspace = Workspace.for_job(spark, "merge_revisions", output)
    revisions.GrantStore(workspace).load(raw)
    return revisions.merge_revisions(workspace, revision_log)


def refresh_revised_years(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recompute the adequacy index only for years affected by revisions, building it first if it does not exist."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    revision_log = spark.read.parquet(f"{folder}/grant_revisions.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    workspace = Workspace.for_job(spark, "refresh_revised_years", output)
    if not workspace.table(revisions.INDEX_BY_YEAR).version():
        revisions.write_index_by_year(workspace, raw, country_codes)
    return revisions.refresh_revised_years(workspace, raw, revision_log, country_codes)
