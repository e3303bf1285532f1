"""The four pipeline stages that transform raw grants into the dashboard tables.

    1  tag      raw grants        -> tagged
    2  prepare  tagged            -> main, goal_long
    3  enrich   main              -> main, timeline
    4  index    main              -> adequacy

Each stage writes a typed table for the next. Publishing a stage exports CSV files and writes its reports.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions import ColumnOrName
from almoner.operators import figures
from almoner.operators.adequacy import aggregate_cells_by_outcome, score_cells
from almoner.operators.cleaning import clean_grants, drop_columns
from almoner.operators.enrichment import enrich_grants
from almoner.operators.tagging import (
    GoalMaps,
    collapse_goal_indicators,
    goal_long,
    tag_grants,
)
from almoner.queries import quality
from almoner.queries.adequacy import summarize_index
from almoner.schema import (
    AMOUNT,
    COMMITMENT,
    COUNTRY,
    DONOR,
    GOAL,
    INDICATORS,
    ISO3,
    MACRO_REGION,
    SECTOR,
    YEAR,
    get_present_columns,
    require_columns,
)
from almoner.session import run_concurrently
from almoner.sources.files import Clustering, is_large
from almoner.sources.scratch import materialize
from almoner.sources.workspace import Workspace

log = logging.getLogger(__name__)

TAGGED = "tagged"
MAIN = "main"
GOAL_LONG = "goal_long"
ADEQUACY = "adequacy"
TIMELINE = "timeline"

# The main table after stage 2. An edition always includes its reports, but stores its rows only on request.
CLEANED = "cleaned"

# Stored alongside the long table so that views can label goals that have no grants.
GOAL_NAMES = "goal_names"

LONG_TABLE_ORDER = (GOAL, MACRO_REGION)
INDEX_ORDER = (YEAR, COUNTRY, SECTOR)

# The main and long tables are partitioned and sorted on the dashboard's four filter columns.
FILTER_CLUSTERING = Clustering(
    folders=[YEAR], order=[SECTOR, MACRO_REGION, DONOR], bloom=[DONOR]
)

_MAX_NAMES_IN_WARNING = 20


@dataclass(frozen=True)
class StoredStage:
    """A stage's output table, ready for the next stage, and its pending export actions."""

    table: DataFrame
    exports: Sequence[Callable[[], object]]

    def publish(self) -> DataFrame:
        """Write the CSV tables and reports, and return the stored table."""
        run_concurrently(self.table.sparkSession, *self.exports)
        return self.table


def tag(workspace: Workspace, raw: DataFrame, goal_maps: GoalMaps) -> StoredStage:
    """Stage 1: add goal indicator columns to each grant."""
    tagged = workspace.store(TAGGED, tag_grants(raw, goal_maps))

    def write_reports() -> None:
        goal_flags = [F.col(indicator) == 1 for indicator in INDICATORS]
        assignment_metrics = figures.goal_assignment_metrics(F.greatest(*goal_flags))
        _write_summary_reports(
            workspace,
            tagged,
            assignment_summary=assignment_metrics,
            goal_distribution=figures.goal_count_metrics(goal_flags),
        )

    return StoredStage(
        tagged, [partial(workspace.export, TAGGED, tagged), write_reports]
    )


def build_main_table(tagged: DataFrame) -> DataFrame:
    """Cast and clean the tagged grants, and drop the columns that the dashboard does not show."""
    return drop_columns(clean_grants(tagged))


def prepare_main(workspace: Workspace, tagged: DataFrame) -> StoredStage:
    """Stage 2, standalone: clean the tagged table into the main table."""
    main = workspace.store(MAIN, build_main_table(tagged))
    return StoredStage(
        main,
        [
            partial(workspace.export, MAIN, main),
            *_cleaning_report_actions(workspace, tagged, main),
        ],
    )


def run_cleaning_stage(
    workspace: Workspace, tagged: DataFrame, store: bool
) -> StoredStage:
    """Stage 2, when followed by stage 3: clean the rows without exporting them, and store them only if requested."""
    cleaned = (
        workspace.store(CLEANED, build_main_table(tagged))
        if store
        else build_main_table(tagged)
    )
    return StoredStage(cleaned, _cleaning_report_actions(workspace, tagged, cleaned))


def prepare_goal_long(
    workspace: Workspace, tagged: DataFrame, goal_names: DataFrame
) -> StoredStage:
    """Stage 2, second output: reshape the tagged table into one row per grant and goal."""
    require_columns(tagged, [MACRO_REGION], "The long table")
    long_table = _write_clustered(
        workspace,
        GOAL_LONG,
        goal_long(clean_grants(collapse_goal_indicators(tagged)), goal_names),
    )
    report_actions = _report_write_actions(
        workspace,
        long_goal_counts=partial(quality.long_goal_counts, long_table, goal_names),
    )
    export_action = partial(
        workspace.export,
        GOAL_LONG,
        long_table,
        get_export_sort_keys(GOAL_LONG, long_table),
    )
    return StoredStage(
        long_table,
        [
            export_action,
            partial(workspace.store, GOAL_NAMES, goal_names),
            *report_actions,
        ],
    )


def enrich(
    workspace: Workspace, main: DataFrame, country_codes: DataFrame
) -> StoredStage:
    """Stage 3: enrich and store the main table. The input may be the table being overwritten."""
    main = _write_clustered(workspace, MAIN, enrich_grants(main, country_codes))

    def write_reports() -> None:
        coverage = figures.completeness((ISO3, "thematic_score", "commitment_gap"))
        scores = figures.thematic_scores()
        gaps = figures.commitment_gaps()
        _write_summary_reports(
            workspace,
            main,
            enrichment_coverage=coverage,
            thematic_summary=scores,
            gap_summary=gaps,
        )

    report_unmatched = partial(
        _report_unmatched_countries, workspace, main, country_codes
    )
    return StoredStage(
        main, [partial(workspace.export, MAIN, main), report_unmatched, write_reports]
    )


def timeline(workspace: Workspace, timeline_events: DataFrame) -> StoredStage:
    """Stage 3, second output: store the events used to annotate yearly charts."""
    events = workspace.store(TIMELINE, timeline_events)
    return StoredStage(
        events,
        [
            partial(
                workspace.export,
                TIMELINE,
                events,
                get_export_sort_keys(TIMELINE, events),
            )
        ],
    )


def build_index(workspace: Workspace, grants: DataFrame) -> StoredStage:
    """Stage 4: build the adequacy index from cleaned grants with country codes, such as the enriched main table."""
    cells = materialize(aggregate_cells_by_outcome(grants))
    index = workspace.store(ADEQUACY, score_cells(cells))
    report_actions = _report_write_actions(
        workspace,
        index_eligibility=partial(quality.totals_by_outcome, cells),
        adequacy_summary=partial(summarize_index, index),
    )
    return StoredStage(
        index,
        [
            partial(
                workspace.export, ADEQUACY, index, get_export_sort_keys(ADEQUACY, index)
            ),
            *report_actions,
        ],
    )


def get_export_sort_keys(name: str, table: DataFrame) -> Sequence[ColumnOrName]:
    """Return the sort keys for a stored table's CSV export; empty if order does not matter."""
    if name == GOAL_LONG:
        # Rows with equal sort keys go to one task; the file row index breaks ties so Spark can split them.
        return (*LONG_TABLE_ORDER, table.metadataColumn("_metadata")["row_index"])
    return {TIMELINE: table.columns, ADEQUACY: INDEX_ORDER}.get(name, ())


def _write_clustered(workspace: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Write a clustered table, compacting it only if small: the shuffle would write four times a large table's size."""
    sort_columns, bloom_columns = (
        get_present_columns(df, columns)
        for columns in (FILTER_CLUSTERING.order, FILTER_CLUSTERING.bloom)
    )
    return workspace.store(
        name,
        df,
        FILTER_CLUSTERING._replace(
            order=sort_columns, bloom=bloom_columns, gather=not is_large(df)
        ),
    )


def _cleaning_report_actions(
    workspace: Workspace, tagged: DataFrame, main: DataFrame
) -> list[Callable[[], None]]:
    def write_reports() -> None:
        usable_values = figures.completeness((AMOUNT, COMMITMENT, "duration_years"))
        _write_summary_reports(
            workspace,
            main,
            usable_values=usable_values,
            period_summary=figures.periods(),
        )

    grouped_report_actions = _report_write_actions(
        workspace,
        duration_histogram=partial(quality.count_durations, main),
        label_cardinality=partial(quality.count_labels, tagged),
    )
    return [write_reports, *grouped_report_actions]


def _write_summary_reports(
    workspace: Workspace, table: DataFrame, **reports: Column
) -> None:
    """Write all reports from one column-pruned scan. Observing metrics during the write would cost far more per row."""
    for name, report_df in figures.build_reports(table, **reports).items():
        workspace.report(name, report_df)


def _report_write_actions(
    workspace: Workspace, **report_builders: Callable[[], DataFrame]
) -> list[Callable[[], None]]:
    def write_report(name: str) -> None:
        workspace.report(name, report_builders[name]())

    return [partial(write_report, name) for name in report_builders]


def _report_unmatched_countries(
    workspace: Workspace, main: DataFrame, country_codes: DataFrame
) -> None:
    unmatched = workspace.store(
        "unmatched_countries", quality.find_unmatched_countries(main, country_codes)
    )
    workspace.report("unmatched_countries", unmatched.orderBy(COUNTRY))
    if most_frequent := unmatched.orderBy(
        unmatched["grant_count"].desc(), COUNTRY
    ).take(_MAX_NAMES_IN_WARNING):
        log.warning(
            "The country lookup lacks some recipients, which get no code. The commonest are %s; all are in %s",
            [row[COUNTRY] for row in most_frequent],
            workspace.path("reports", "unmatched_countries"),
        )
