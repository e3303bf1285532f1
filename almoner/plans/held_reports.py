"""Run the pipeline's quality and adequacy reports on any DataFrame of raw grants, without publishing it."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from almoner.operators import figures
from almoner.operators.adequacy import (
    compute_adequacy_index,
    aggregate_cells_by_outcome,
)
from almoner.operators.cleaning import (
    clean_labels,
    coerce_numeric,
    duration_years,
    flag_pooled_period,
)
from almoner.operators.enrichment import (
    commitment_gap,
    map_country_iso3,
    thematic_score,
)
from almoner.operators.tagging import assign_goals
from almoner.queries import adequacy, quality
from almoner.schema import (
    AMOUNT,
    CODE_LEVELS,
    COMMITMENT,
    COUNTRY,
    GOAL,
    GOALS,
    LABELS,
    LOOKUP_SCHEMAS,
    MARKERS,
    SECTOR,
    TARGETS,
    YEAR,
    InputError,
    get_present_columns,
    require_columns,
)
from almoner.session import run_concurrently
from almoner.sources.scratch import materialized
from almoner.sources.workspace import Workspace

LookupTables = Mapping[str, DataFrame]

_GOAL_MAPS = tuple(f"{level}_goals" for level in CODE_LEVELS)
_RAW_LABELS = "raw_labels"


class PreparationStep(NamedTuple):
    """A preparation step with its required `columns` and `lookups`, and the `optional` columns it uses if present."""

    prepare: Callable[..., DataFrame]
    columns: tuple[str, ...] = ()
    lookups: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()


def _add_goals(grants: DataFrame, *goal_maps: DataFrame) -> DataFrame:
    return assign_goals(grants, dict(zip(CODE_LEVELS, goal_maps, strict=True)))


# Listed in execution order.
_STEPS = {
    "labels": PreparationStep(
        lambda grants: grants.withColumn(_RAW_LABELS, F.struct(*LABELS)), LABELS
    ),
    "goals": PreparationStep(_add_goals, (TARGETS,), _GOAL_MAPS, CODE_LEVELS),
    "amount": PreparationStep(partial(coerce_numeric, columns=[AMOUNT]), (AMOUNT,)),
    "duration": PreparationStep(duration_years, ("expected_duration",)),
    "period": PreparationStep(flag_pooled_period, ("year",)),
    "country": PreparationStep(partial(clean_labels, columns=[COUNTRY]), (COUNTRY,)),
    "sector": PreparationStep(partial(clean_labels, columns=[SECTOR]), (SECTOR,)),
    "code": PreparationStep(map_country_iso3, (COUNTRY,), ("country_codes",)),
    "themes": PreparationStep(thematic_score, optional=MARKERS),
    "gap": PreparationStep(commitment_gap, (COMMITMENT, AMOUNT)),
}


class Report(NamedTuple):
    """A report definition: its `rows` function, preparation `steps`, row `key`, and extra `lookups` and `columns`."""

    rows: Callable[..., DataFrame]
    steps: tuple[str, ...]
    key: tuple[str, ...] = ()
    lookups: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()


def _make_ungrouped_report(
    build_metrics: Callable[[], Column],
) -> Callable[[DataFrame], DataFrame]:
    return lambda grants: figures.build_report(grants, build_metrics())


_CELL_STEPS = ("amount", "period", "country", "sector")
_INDEX_STEPS = (*_CELL_STEPS, "code")

REPORTS = {
    "column_completeness": Report(
        _make_ungrouped_report(partial(figures.completeness, quality.TRACKED_COLUMNS)),
        ("duration", "country", "code", "themes", "gap"),
        ("column_name",),
        columns=(TARGETS,),
    ),
    "assignment_summary": Report(
        _make_ungrouped_report(
            lambda: figures.goal_assignment_metrics(F.size(GOALS) > 0)
        ),
        ("goals",),
    ),
    "goal_distribution": Report(
        quality.count_goals, ("goals",), (GOAL,), ("goal_names",)
    ),
    "duration_histogram": Report(
        quality.count_durations, ("duration",), ("duration_years",)
    ),
    "period_summary": Report(_make_ungrouped_report(figures.periods), ("period",)),
    "label_cardinality": Report(
        lambda grants: quality.count_labels(grants.select(f"{_RAW_LABELS}.*")),
        ("labels",),
        ("column_name",),
    ),
    "unmatched_countries": Report(
        quality.number_unmatched, ("country",), (COUNTRY,), ("country_codes",)
    ),
    "thematic_summary": Report(
        _make_ungrouped_report(figures.thematic_scores), ("themes",)
    ),
    "gap_summary": Report(_make_ungrouped_report(figures.commitment_gaps), ("gap",)),
    "index_eligibility": Report(
        lambda df: quality.totals_by_outcome(aggregate_cells_by_outcome(df)),
        _INDEX_STEPS,
        ("outcome",),
    ),
    "adequacy_totals": Report(
        adequacy.margin_totals, _CELL_STEPS, ("level", YEAR, COUNTRY, SECTOR)
    ),
    "adequacy_summary": Report(
        lambda df: adequacy.summarize_index(compute_adequacy_index(df)), _INDEX_STEPS
    ),
    "highest_burden": Report(
        lambda df: adequacy.get_highest_burden_cells(compute_adequacy_index(df)),
        _INDEX_STEPS,
        (YEAR, "position"),
    ),
}


def write_reports(
    output: Workspace,
    grants: DataFrame,
    lookups: LookupTables,
    names: Iterable[str] | None = None,
) -> dict[str, DataFrame]:
    """Write the named `REPORTS` (all by default) as tables in `output`, and return them by name.

    Only the columns and lookups used by those reports are required; if any is missing, nothing is written.
    `grants` may be expensive to compute, such as a merge, so it is evaluated once: the required columns are
    prepared and materialized in scratch space, and each report reads only the columns it needs.
    """
    names = list(names or REPORTS)
    for name in names:
        _validate_report_inputs(name, grants, lookups)
    selected_reports = [REPORTS[name] for name in names]
    steps = [
        step
        for step_name, step in _STEPS.items()
        if any(step_name in report.steps for report in selected_reports)
    ]
    columns = {column for step in steps for column in (*step.columns, *step.optional)}
    columns = sorted(columns.union(*(report.columns for report in selected_reports)))
    prepared_df = grants.select(
        *(
            F.col(column).alias(column)
            for column in get_present_columns(grants, columns)
        )
    )
    for step in steps:
        prepared_df = step.prepare(
            prepared_df, *(lookups[lookup] for lookup in step.lookups)
        )

    with materialized(prepared_df) as materialized_df:

        def write_report(name: str, report: Report) -> DataFrame:
            return output.store(
                name,
                report.rows(
                    materialized_df, *(lookups[lookup] for lookup in report.lookups)
                ),
            )

        report_dfs = run_concurrently(
            output.spark,
            *(partial(write_report, name, REPORTS[name]) for name in names),
        )
    return dict(zip(names, report_dfs, strict=True))


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot reports to one row per metric: `report`, `row_key`, `figure`, and `number_value` or `text_value`.

    `row_key` is the row's key values joined by '|', with nulls as empty strings.
    """

    def to_metric_struct(field: StructField) -> Column:
        is_string = isinstance(field.dataType, StringType)
        value = F.col(field.name)
        return F.struct(
            F.lit(field.name).alias("figure"),
            (F.lit(None) if is_string else value).cast("double").alias("number_value"),
            (value if is_string else F.lit(None)).cast("string").alias("text_value"),
        )

    def unpivot_report(name: str, df: DataFrame) -> DataFrame:
        key_cols = REPORTS[name].key
        row_key = F.concat_ws(
            "|",
            *(
                F.coalesce(F.col(column).cast("string"), F.lit(""))
                for column in key_cols
            ),
        )
        metrics = F.array(
            *(
                to_metric_struct(field)
                for field in df.schema
                if field.name not in key_cols
            )
        )
        return df.select(
            F.lit(name).alias("report"), row_key.alias("row_key"), F.inline(metrics)
        )

    return reduce(
        DataFrame.union, (unpivot_report(name, df) for name, df in reports.items())
    )


def _validate_report_inputs(
    name: str, grants: DataFrame, lookups: LookupTables
) -> None:
    if name not in REPORTS:
        raise InputError(f"There is no report {name}; there are {', '.join(REPORTS)}")
    specs = [REPORTS[name], *(_STEPS[step] for step in REPORTS[name].steps)]
    require_columns(
        grants,
        dict.fromkeys(column for spec in specs for column in spec.columns),
        f"The report {name}",
    )
    for lookup in (lookup for spec in specs for lookup in spec.lookups):
        if lookup not in lookups:
            raise InputError(f"The report {name} needs the lookup {lookup}")
        require_columns(
            lookups[lookup], LOOKUP_SCHEMAS[lookup].names, f"The lookup {lookup}"
        )
