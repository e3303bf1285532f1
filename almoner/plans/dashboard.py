"""Views for the dashboard's four tabs, built from the published tables without reprocessing grants."""

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.operators.cleaning import filter_grants
from almoner.operators.tagging import collapse_goal_indicators
from almoner.plans.stages import ADEQUACY, GOAL_LONG, GOAL_NAMES, MAIN, TIMELINE
from almoner.queries import adequacy, donors, goals, overview
from almoner.schema import (
    COUNTRY,
    DONOR,
    GOAL,
    GOAL_NAME,
    ISO3,
    MACRO_REGION,
    SECTOR,
    YEAR,
    InputError,
)
from almoner.session import run_concurrently
from almoner.sources.editions import Edition
from almoner.sources.workspace import Workspace


class View(NamedTuple):
    """A view definition: its `report` function, published input `tables`, row `key` and `detail` label column."""

    report: Callable[..., DataFrame]
    tables: tuple[str, ...]
    key: tuple[str, ...]
    detail: str | None = None


def _build_funding_kpis(main: DataFrame) -> DataFrame:
    return overview.headline_metrics(collapse_goal_indicators(main))


def _build_annotated_years(main: DataFrame, events: DataFrame) -> DataFrame:
    return overview.add_yearly_events(overview.yearly_funding(main), events)


VIEWS = {
    "funding_kpis": View(_build_funding_kpis, (MAIN,), ()),
    "funding_map": View(overview.funding_by_geography, (MAIN,), (ISO3,)),
    "sector_trend": View(overview.funding_by_year_and_sector, (MAIN,), (YEAR, SECTOR)),
    "top_donors": View(donors.rank_donors, (MAIN,), ("position",), DONOR),
    "annotate_timeline": View(
        _build_annotated_years, (MAIN, TIMELINE), (YEAR,), "event_labels"
    ),
    "goal_funding": View(
        goals.funding_by_goal, (GOAL_LONG, GOAL_NAMES), (GOAL,), GOAL_NAME
    ),
    "goal_sector_matrix": View(
        goals.funding_by_goal_and_sector, (GOAL_LONG,), (GOAL, SECTOR)
    ),
    "goal_region_matrix": View(
        goals.funding_by_goal_and_region, (GOAL_LONG,), (GOAL, MACRO_REGION)
    ),
    "donor_profile": View(donors.profile_donors, (MAIN,), (DONOR,), "top_sector"),
    "donor_sector_mix": View(
        donors.funding_by_donor_and_sector, (MAIN,), (DONOR, SECTOR)
    ),
    "donor_trend": View(donors.funding_by_donor_and_year, (MAIN,), (DONOR, YEAR)),
    "donor_flows": View(
        donors.funding_by_donor_and_recipient, (MAIN,), (DONOR, COUNTRY)
    ),
    "adequacy_view": View(
        adequacy.scored_cells, (ADEQUACY,), (YEAR, COUNTRY, SECTOR), "band"
    ),
}


def read_view(edition: Edition, name: str, **filters: Collection | None) -> DataFrame:
    """Read one view with the `filter_grants` filters applied, pruning non-matching files and row groups.

    The adequacy index is filtered only by year and sector, and its scores are not recomputed.
    """
    tables = _read_view_tables(edition, name, filters)
    return VIEWS[name].report(*tables)


def write_views(
    edition: Edition,
    output: Workspace,
    names: Iterable[str] | None = None,
    **filters: Collection | None,
) -> dict[str, DataFrame]:
    """Write the named views (all by default) as tables in `output`. Nothing is written if any view is unavailable."""
    view_inputs = {
        name: _read_view_tables(edition, name, filters) for name in names or VIEWS
    }

    def write_view(name: str) -> DataFrame:
        return output.store(name, VIEWS[name].report(*view_inputs[name]))

    return dict(
        zip(
            view_inputs,
            run_concurrently(
                output.spark, *(partial(write_view, name) for name in view_inputs)
            ),
            strict=True,
        )
    )


def union_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Union views into a common schema: `view_name`, up to three string keys, the main metrics and a label."""

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        def first_present_column(*columns: str | None) -> Column:
            return next(
                (F.col(column) for column in columns if column in df.columns),
                F.lit(None),
            )

        return df.select(
            F.lit(name).alias("view_name"),
            *(
                first_present_column(*VIEWS[name].key[i : i + 1])
                .cast("string")
                .alias(f"key_{i + 1}")
                for i in range(3)
            ),
            first_present_column("funding", "cs_funding").alias("funding"),
            "grant_count",
            first_present_column("fai_score").cast("double").alias("fai_score"),
            first_present_column(VIEWS[name].detail).cast("string").alias("detail"),
        )

    return reduce(
        DataFrame.union, (align_schema(name, df) for name, df in views.items())
    )


def read_filtered_table(
    edition: Edition, name: str, filters: Mapping[str, Collection | None]
) -> DataFrame:
    """Read a published table with its applicable filters. Only years and sectors apply to the adequacy index."""
    index_filters = {key: filters.get(key) for key in ("years", "sectors")}
    filters_by_table = {MAIN: filters, GOAL_LONG: filters, ADEQUACY: index_filters}
    files = edition.files(GOAL_LONG if name == GOAL_NAMES else name)
    return filter_grants(files.table(name).read(), **filters_by_table.get(name, {}))


def _read_view_tables(
    edition: Edition, view_name: str, filters: Mapping[str, Collection | None]
) -> list[DataFrame]:
    if view_name not in VIEWS:
        raise InputError(f"There is no view {view_name}; there are {', '.join(VIEWS)}")
    return [
        read_filtered_table(edition, name, filters) for name in VIEWS[view_name].tables
    ]
