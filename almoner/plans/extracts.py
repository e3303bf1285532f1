"""Export the dashboard's four tables to one folder whose path is stable across editions.

    <folder>/main/  goal_long/  adequacy/  timeline/    CSV tables from one edition, with one set of filters
    <folder>/_source/                                   lineage metadata: the source builds and filters

The whole extract is written to a sibling staging folder and then swapped in, so it never mixes two editions.
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import SparkSession

from almoner.plans.dashboard import read_filtered_table
from almoner.plans.stages import (
    ADEQUACY,
    GOAL_LONG,
    MAIN,
    TIMELINE,
    get_export_sort_keys,
)
from almoner.schema import InputError
from almoner.session import run_concurrently
from almoner.sources.csv_tables import write_csv
from almoner.sources.editions import Edition
from almoner.sources.files import (
    Journal,
    exists,
    commit_pending_replacement,
    get_folder_size,
    replace_folder,
)

DASHBOARD_TABLES = (MAIN, GOAL_LONG, ADEQUACY, TIMELINE)

_SOURCE = "_source"


def write_extract(edition: Edition, folder: str, **filters: Collection | None) -> bool:
    """Export an edition's `DASHBOARD_TABLES` to `folder`. Return False if the extract was already up to date.

    Accepts the `filter_grants` filters and prunes non-matching files. The adequacy index is filtered only by year
    and sector, and its scores are not recomputed. Raises `InputError` if `folder` is non-empty and not an extract.
    """
    spark = edition.published.spark
    folder = folder.rstrip("/")
    tables = {
        name: read_filtered_table(edition, name, filters) for name in DASHBOARD_TABLES
    }
    lineage = {
        "builds": {name: edition.builds[name].folder for name in tables},
        "filters": _normalize_filters(filters),
    }

    commit_pending_replacement(spark, folder)
    if exists(spark, folder):
        stored_metadata = Journal(spark, f"{folder}/{_SOURCE}").read()
        if stored_metadata is None and get_folder_size(spark, folder)["files"]:
            raise InputError(
                f"{folder} holds other files than an extract; choose a new or empty folder"
            )
        if stored_metadata == lineage | {"sizes": _get_table_sizes(spark, folder)}:
            return False

    def export_table(staging_folder: str, name: str) -> None:
        write_csv(
            tables[name],
            f"{staging_folder}/{name}",
            get_export_sort_keys(name, tables[name]),
        )

    def stage_extract(staging_folder: str) -> None:
        run_concurrently(
            spark, *(partial(export_table, staging_folder, name) for name in tables)
        )
        Journal(spark, f"{staging_folder}/{_SOURCE}").append(
            lineage | {"sizes": _get_table_sizes(spark, staging_folder)}
        )

    replace_folder(spark, folder, stage_extract)
    return True


def _get_table_sizes(spark: SparkSession, folder: str) -> dict[str, dict[str, int]]:
    paths = {name: f"{folder}/{name}" for name in DASHBOARD_TABLES}
    return {
        name: get_folder_size(spark, path)
        for name, path in paths.items()
        if exists(spark, path)
    }


def _normalize_filters(
    filters: Mapping[str, Collection | None],
) -> dict[str, list[str]]:
    """Return the active filters in a canonical form, with their values deduplicated and sorted."""
    filter_values = {
        name: [values] if isinstance(values, str | int) else values
        for name, values in filters.items()
    }
    return {
        name: sorted(set(map(repr, values)))
        for name, values in filter_values.items()
        if values is not None
    }
