"""Ingest folders of delivered files into typed landing tables, parsing each file once."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.schema import ADDED_COLUMNS, GRANT_COLUMNS, InputError
from almoner.session import run_concurrently
from almoner.sources.csv_deliveries import (
    RECORD_COLUMNS,
    DEFAULT_DIALECT,
    Dialect,
    get_accepted_records,
    split_csv_files,
    parse_records,
    get_rejected_records,
)
from almoner.sources.scratch import ScratchSpace, materialized
from almoner.sources.workbooks import (
    DEFAULT_SHEET_LAYOUT,
    SheetLayout,
    get_accepted_rows,
    get_rejected_workbooks,
    scan_workbooks,
)
from almoner.sources.workspace import Workspace

log = logging.getLogger(__name__)

LANDED = "landed"

# More distinct header names than this indicates files without a header row, and would make the table too wide.
MAX_HEADER_NAMES = 5000


@dataclass(frozen=True)
class CsvLayout:
    """CSV ingestion options. `aliases` renames headers; `keep_extras` keeps remaining non-grant columns as strings.

    With `strict`, records that would lose data are also quarantined; see `parse_records`.
    """

    aliases: Mapping[str, str] = field(default_factory=dict)
    keep_extras: bool = False
    dialect: Dialect = DEFAULT_DIALECT
    strict: bool = False


DEFAULT_CSV_LAYOUT = CsvLayout()


def ingest_workbooks(
    workspace: Workspace,
    deliveries: DataFrame,
    layout: SheetLayout = DEFAULT_SHEET_LAYOUT,
) -> DataFrame:
    """Ingest the grants from all valid workbooks, and quarantine the other workbooks with a rejection reason.

    `deliveries` comes from `read_deliveries`, or is a table of files if there are too many to list.
    """
    with materialized(scan_workbooks(deliveries, layout)) as scan_df:
        headers_df = scan_df.filter(F.col("status").isNotNull()).select(
            F.explode(F.map_keys("extras"))
        )
        extra_columns = (
            _map_extra_columns(headers_df, ["sheet_row", *layout.schema.names])
            if layout.keep_extras
            else {}
        )
        landed_df, _ = run_concurrently(
            workspace.spark,
            lambda: workspace.store(
                LANDED, get_accepted_rows(scan_df, layout, extra_columns)
            ),
            lambda: workspace.quarantine("workbooks", get_rejected_workbooks(scan_df)),
        )
    return landed_df


def ingest_csv_files(
    workspace: Workspace, folder: str, layout: CsvLayout = DEFAULT_CSV_LAYOUT
) -> DataFrame:
    """Ingest the grants from all CSV files in a folder, and quarantine records that do not match their header.

    Grant columns missing from a file are null for its rows, and a warning is logged.
    """
    with ScratchSpace() as scratch:
        files = split_csv_files(workspace.spark, folder, scratch, layout.dialect)
        layouts_df = files.layouts(layout.aliases)

        def ingest_records() -> None:
            extra_columns = (
                _map_extra_columns(layouts_df.select(F.explode("names")))
                if layout.keep_extras
                else {}
            )
            records_df = parse_records(
                files,
                scratch.store(layouts_df),
                extras=extra_columns,
                strict=layout.strict,
            )
            landed_df = workspace.store(LANDED, records_df)
            workspace.quarantine("csv_records", get_rejected_records(landed_df))

        run_concurrently(
            workspace.spark, ingest_records, lambda: _warn_missing_columns(layouts_df)
        )
    return read_landed_grants(workspace)


def read_landed_grants(workspace: Workspace) -> DataFrame:
    """Read the accepted grants from the latest workbook or CSV ingestion."""
    landed_df = workspace.table(LANDED).read()
    return (
        get_accepted_records(landed_df)
        if "refused_record" in landed_df.columns
        else landed_df
    )


def _map_extra_columns(
    headers_df: DataFrame, reserved_names: Iterable[str] = ()
) -> dict[str, str]:
    """Map each extra header to a column name, prepending 'extra_' until the name no longer collides."""
    names = {name for (name,) in headers_df.distinct().take(MAX_HEADER_NAMES + 1)}
    if len(names) > MAX_HEADER_NAMES:
        raise InputError(
            f"The headers hold over {MAX_HEADER_NAMES} different names, too many to keep as columns"
        )
    used_names = {
        name.lower()
        for name in (
            "",
            *reserved_names,
            *RECORD_COLUMNS,
            *GRANT_COLUMNS,
            *ADDED_COLUMNS,
        )
    }
    column_mapping = {}
    for name in sorted(names - set(GRANT_COLUMNS)):
        column_mapping[name] = name
        while column_mapping[name].lower() in used_names:
            column_mapping[name] = f"extra_{column_mapping[name]}"
        used_names.add(column_mapping[name].lower())
    return column_mapping


def _warn_missing_columns(layouts_df: DataFrame) -> None:
    missing_df = layouts_df.withColumn(
        "name", F.explode(F.array_except(F.lit(list(GRANT_COLUMNS)), "names"))
    )
    if file_counts := dict(missing_df.groupBy("name").sum("file_count").collect()):
        summary = ", ".join(
            f"{name} ({file_counts[name]})"
            for name in GRANT_COLUMNS
            if name in file_counts
        )
        log.warning(
            "These columns are null for so many CSV files, whose headers lack them: %s",
            summary,
        )
