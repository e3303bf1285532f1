"""Inject failures at a run's most critical steps to verify recovery without data loss on a given cluster and storage."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.plans.edition_reports import csv_shapes
from almoner.plans.full_run import OUTPUT_STAGES, publish_revised, run_stages
from almoner.plans.stages import ADEQUACY, CLEANED, MAIN
from almoner.queries.quality import summarize_tables
from almoner.sources.editions import PublishedFolder
from almoner.sources.lookups import Lookups


class SimulatedFailure(Exception):
    """Raised to interrupt a run at an injected failure point."""


def inject_failure_at(published: PublishedFolder, failure_step: str) -> PublishedFolder:
    """Return a handle to the folder that raises `SimulatedFailure` at a step, e.g. 'wrote main' or 'exported adequacy'."""

    def fail_on_step(step: str) -> None:
        if step == failure_step:
            raise SimulatedFailure(step)

    return PublishedFolder(published.spark, published.folder, fail_on_step)


def simulate_restart(
    published: PublishedFolder, raw: DataFrame, lookups: Lookups
) -> DataFrame:
    """Fail an initial run in stage 3, with the enriched rows written but uncommitted, then resume and list its outputs."""
    run = partial(run_stages, raw=raw, lookups=lookups, store_cleaned=True)
    _run_until_failure(run, published, f"wrote {MAIN}")
    built_tables = run(published, resume=True)

    edition = published.edition()
    table_name = F.col("table_name")
    table_stats_df = csv_shapes(edition).union(
        summarize_tables({CLEANED: edition.table(CLEANED)})
    )
    stage = F.map_from_arrays(
        F.lit(list(OUTPUT_STAGES)), F.lit(list(OUTPUT_STAGES.values()))
    )[table_name]
    outputs_df = table_stats_df.select(
        table_name,
        stage.alias("stage"),
        (~table_name.isin(built_tables)).alias("reused"),
        "row_count",
        "funding",
    )
    return published.store("rehearsed_restart", outputs_df)


def simulate_interrupted_publish(
    published: PublishedFolder, raw: DataFrame, revisions: DataFrame, lookups: Lookups
) -> DataFrame:
    """Fail a publish of revised grants in stage 4, then resume it.

    Returns statistics for the CSV files visible to readers in three phases: 'before', 'stopped' and 'after'.
    """

    def snapshot_stats(phase: str) -> DataFrame:
        table_stats_df = csv_shapes(published.edition()).drop("column_count")
        return published.store(
            f"rehearsed_{phase}",
            table_stats_df.select(F.lit(phase).alias("moment"), "*"),
        )

    publish = partial(publish_revised, raw=raw, revisions=revisions, lookups=lookups)
    before_df = snapshot_stats("before")
    _run_until_failure(publish, published, f"wrote {ADEQUACY}")
    interrupted_df = snapshot_stats("stopped")
    publish(published, resume=True)
    return reduce(DataFrame.union, (before_df, interrupted_df, snapshot_stats("after")))


def _run_until_failure(
    run: Callable[[PublishedFolder], object],
    published: PublishedFolder,
    failure_step: str,
) -> None:
    try:
        run(inject_failure_at(published, failure_step))
    except SimulatedFailure:
        return
    raise RuntimeError(f"The attempt never came to the step {failure_step!r}")
