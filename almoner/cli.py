"""Command-line interface to publish and update tables, read views and reports, and run streaming or batch jobs."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from almoner.operators.cleaning import filter_grants
from almoner.operators.revisions import apply_revisions
from almoner.plans import dashboard, edition_reports, extracts, full_run, held_reports
from almoner.plans.landing import CsvLayout
from almoner.plans.revisions import GrantStore
from almoner.queries import discover_jobs
from almoner.schema import CODE_LEVELS, GRANT_SCHEMA, REVISION_SCHEMA, InputError
from almoner.session import build_session
from almoner.sources.csv_deliveries import ENCODINGS, DEFAULT_DIALECT, Dialect
from almoner.sources.csv_tables import write_csv
from almoner.sources.deliveries import watch_deliveries
from almoner.sources.editions import PublishedFolder
from almoner.sources.lookups import Lookups, read_lookup, read_available_lookups
from almoner.sources.scratch import create_scratch_folder
from almoner.sources.workbooks import DEFAULT_SHEET_LAYOUT, SheetLayout
from almoner.sources.workspace import Workspace
from almoner.streaming import grants
from almoner.streaming.control import drain, watch_parquet
from almoner.streaming.inbox import load_workbook_stream
from almoner.streaming.revisions import apply_revision_stream

STREAMS = ("enrich", "goal-funding", "adequacy", "intake", "revisions", "workbooks")

_FILTERS = {"years": int, "regions": str, "sectors": str, "donors": str}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 on invalid input."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("almoner").setLevel(logging.INFO)
    try:
        options.action(build_session(options.master), options)
    except InputError as error:
        print(f"almoner: {error}", file=sys.stderr)
        return 2
    except PySparkException as error:
        if error.getCondition() == "USER_RAISED_EXCEPTION":
            print(
                f"almoner: {error.getMessageParameters()['errorMessage']}",
                file=sys.stderr,
            )
        elif error.getCondition() == "PATH_NOT_FOUND":
            print(
                f"almoner: {error.getMessageParameters()['path']} does not exist",
                file=sys.stderr,
            )
        else:
            raise
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "almoner", description="Prepare and analyse grant records on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the entry points that `query` accepts")

    query = subparsers.add_parser(
        "query", help="run one entry point on a folder of tables"
    )
    query.set_defaults(action=_run_query)
    query.add_argument("name", choices=discover_jobs(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="folder with grants_raw.parquet and the lookups"
    )
    query.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter",
    )
    query.add_argument(
        "--csv", help="write the whole result to this folder instead of showing it"
    )
    query.add_argument("--rows", type=int, default=20, help="rows to show")

    run = subparsers.add_parser("run", help="take grants through all four stages")
    run.set_defaults(action=_run_pipeline)
    source_group = run.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--parquet", help="raw grants as Parquet")
    source_group.add_argument("--workbooks", help="a folder of .xlsx files")
    source_group.add_argument("--csv-files", help="a folder of .csv files")
    run.add_argument("--lookups", required=True, help="folder with the five lookups")
    run.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that the last attempt finished",
    )
    run.add_argument(
        "--revisions",
        help="a log of revisions as Parquet, to apply to the grants of --parquet",
    )
    run.add_argument(
        "--keep-extras",
        action="store_true",
        help="keep the files' other columns, and their file_id",
    )
    csv_group = run.add_argument_group("for --csv-files")
    csv_group.add_argument(
        "--separator",
        default=DEFAULT_DIALECT.separator,
        help="',' by default, or ';', '|' or 'tab'",
    )
    csv_group.add_argument(
        "--encoding",
        default=DEFAULT_DIALECT.encoding,
        type=str.upper,
        choices=ENCODINGS,
    )
    csv_group.add_argument(
        "--decimal",
        default=DEFAULT_DIALECT.decimal,
        help="the decimal mark of the amounts: '.' or ','",
    )
    csv_group.add_argument(
        "--strict",
        action="store_true",
        help="set aside records that would lose a column or a value",
    )

    rerun = subparsers.add_parser(
        "rerun",
        help="run some stages again on a published folder, after editing a lookup",
    )
    rerun.set_defaults(action=_rerun_stages)
    rerun.add_argument("--output", required=True, help="the folder of a finished run")
    rerun.add_argument("--lookups", required=True, help="folder with the five lookups")
    rerun.add_argument(
        "--stages",
        type=int,
        nargs="+",
        default=[3, 4],
        metavar="NUMBER",
        help="by default 3 and 4",
    )

    update = subparsers.add_parser(
        "update",
        help="find the published tables that are out of date, and rebuild them",
    )
    update.set_defaults(action=_update_tables)
    update.add_argument("--output", required=True, help="the folder of a finished run")
    update.add_argument("--lookups", required=True, help="folder with the five lookups")
    update.add_argument(
        "--parquet", help="the raw grants, if they may have changed too"
    )
    update.add_argument(
        "--dry-run", action="store_true", help="only list the stale tables"
    )

    editions = subparsers.add_parser(
        "editions", help="list the editions of a published folder"
    )
    editions.set_defaults(action=_list_editions)
    editions.add_argument(
        "--published", required=True, help="the folder of a finished run"
    )
    action_group = editions.add_mutually_exclusive_group()
    action_group.add_argument(
        "--prune",
        type=int,
        metavar="KEEP",
        help="first withdraw all but so many replaced editions",
    )
    action_group.add_argument(
        "--changes-since",
        type=int,
        metavar="EDITION",
        help="compare the current edition with this one",
    )
    action_group.add_argument(
        "--restore",
        type=int,
        metavar="EDITION",
        help="first publish this edition again, as the newest",
    )

    locate = subparsers.add_parser(
        "locate", help="print the CSV folder of each published table and report"
    )
    locate.set_defaults(action=_print_paths)
    locate.add_argument(
        "--published", required=True, help="the folder of a finished run"
    )
    locate.add_argument("--edition", type=int, help="by default the current one")

    report = subparsers.add_parser(
        "report", help="show or store reports on grants without publishing them"
    )
    report.set_defaults(action=_run_reports)
    report.add_argument(
        "names",
        nargs="*",
        metavar="REPORT",
        help=f"by default {', '.join(held_reports.REPORTS)}",
    )
    report.add_argument("--parquet", required=True, help="raw grants as Parquet")
    report.add_argument(
        "--revisions", help="a log of revisions as Parquet, to apply first"
    )
    report.add_argument(
        "--lookups", help="folder with the lookups that the reports need"
    )
    report.add_argument(
        "--output",
        help="store and export the whole reports in this folder instead of showing them",
    )
    report.add_argument("--rows", type=int, default=20, help="rows to show")

    view = subparsers.add_parser(
        "view", help="show or store dashboard views of a published folder"
    )
    view.set_defaults(action=_show_views)
    view.add_argument(
        "names",
        nargs="*",
        metavar="VIEW",
        help=f"by default all of {', '.join(dashboard.VIEWS)}",
    )
    view.add_argument("--published", required=True, help="the folder of a finished run")
    view.add_argument("--edition", type=int, help="by default the current one")
    view.add_argument(
        "--output",
        help="store and export the whole views in this folder instead of showing them",
    )
    view.add_argument("--rows", type=int, default=20, help="rows to show")

    extract = subparsers.add_parser(
        "extract",
        help="put the dashboard's four CSV tables side by side in a fixed folder",
    )
    extract.set_defaults(action=_extract_edition)
    extract.add_argument(
        "--published", required=True, help="the folder of a finished run"
    )
    extract.add_argument("--edition", type=int, help="by default the current one")
    extract.add_argument(
        "--output", required=True, help="a new folder, or that of an earlier extract"
    )

    for subparser in (view, extract):
        for name, value_type in _FILTERS.items():
            subparser.add_argument(
                f"--{name}", type=value_type, nargs="+", help=f"only these {name}"
            )

    stream = subparsers.add_parser(
        "stream", help="keep a table current as files arrive"
    )
    stream.set_defaults(action=_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files or workbooks arrive",
    )
    stream.add_argument(
        "--lookups", help="folder with the lookups, for the jobs that use them"
    )
    stream.add_argument(
        "--parquet",
        help="raw grants that the revisions job starts from, if none are stored yet",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--drain",
        action="store_true",
        help="stop once all files that have arrived are processed",
    )

    for subparser in (run, stream):
        subparser.add_argument("--output", required=True)
        subparser.add_argument(
            "--sheet",
            default=DEFAULT_SHEET_LAYOUT.sheet,
            help="the sheet that holds a workbook's grants",
        )
        subparser.add_argument(
            "--alias",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="HEADER=COLUMN",
            help="read a column of the delivered files under another name",
        )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _parse_parameter(text: str) -> Any:
    """Parse a value as JSON to support numbers, lists and null, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    params = {name: _parse_parameter(value) for name, value in options.set}
    job = discover_jobs()[options.name]
    valid_params = list(inspect.signature(job).parameters)[2:]
    if "filters" in valid_params:
        valid_params[-1:] = list(inspect.signature(filter_grants).parameters)[1:]
    if unknown_params := params.keys() - valid_params:
        raise InputError(
            f"{options.name} has no parameter {min(unknown_params)}; it takes {', '.join(valid_params) or 'none'}"
        )
    result_df = job(spark, options.data, **params)
    if options.csv:
        write_csv(result_df, options.csv)
    else:
        result_df.show(options.rows, truncate=60)


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    published = PublishedFolder(spark, options.output)
    lookups = Lookups.read(spark, options.lookups)
    if options.parquet and options.alias:
        raise InputError("--alias applies to --workbooks and --csv-files")
    if options.revisions and not options.parquet:
        raise InputError("--revisions applies to --parquet")
    dialect = Dialect(
        "\t" if options.separator == "tab" else options.separator,
        options.encoding,
        options.decimal,
    )
    if (dialect != DEFAULT_DIALECT or options.strict) and not options.csv_files:
        raise InputError(
            "--separator, --encoding, --decimal and --strict apply to --csv-files"
        )
    if options.workbooks:
        layout = SheetLayout(
            options.sheet, aliases=dict(options.alias), keep_extras=options.keep_extras
        )
        full_run.run_from_workbooks(
            published, options.workbooks, lookups, layout, options.resume
        )
    elif options.csv_files:
        layout = CsvLayout(
            dict(options.alias), options.keep_extras, dialect, options.strict
        )
        full_run.run_from_csv_files(
            published, options.csv_files, lookups, layout, options.resume
        )
    elif options.revisions:
        raw_df = spark.read.parquet(options.parquet)
        revisions_df = spark.read.parquet(options.revisions)
        full_run.publish_revised(
            published, raw_df, revisions_df, lookups, options.resume
        )
    else:
        full_run.run_stages(
            published, spark.read.parquet(options.parquet), lookups, options.resume
        )


def _rerun_stages(spark: SparkSession, options: argparse.Namespace) -> None:
    full_run.rerun_stages(
        PublishedFolder(spark, options.output),
        Lookups.read(spark, options.lookups),
        options.stages,
    )


def _update_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    published = PublishedFolder(spark, options.output)
    lookups = Lookups.read(spark, options.lookups)
    raw_df = spark.read.parquet(options.parquet) if options.parquet else None
    if options.dry_run:
        stale_tables = full_run.stale_tables(published, raw_df, lookups)
        lines = [
            (
                f"{table} has lost files"
                if reasons == [full_run.LOST_FILES]
                else f"{table} is older than {', '.join(reasons)}"
            )
            for table, reasons in stale_tables.items()
        ]
    else:
        rebuilt_tables = full_run.update_tables(published, raw_df, lookups)
        lines = [
            f"rebuilt {table}"
            for table in rebuilt_tables
            if table in full_run.PUBLISHED_TABLES
        ]
    print("\n".join(lines) or "all tables are up to date")


def _list_editions(spark: SparkSession, options: argparse.Namespace) -> None:
    published = PublishedFolder(spark, options.published)
    if options.restore is not None:
        published.restore(options.restore)
    if options.changes_since is not None:
        df = edition_reports.edition_changes(
            published.edition(options.changes_since), published.edition()
        )
    elif options.prune is not None:
        df = edition_reports.prune_and_list(published, options.prune)
    else:
        df = edition_reports.list_editions(published)
    df.orderBy(*df.columns).show(
        len(published.editions()) * len(full_run.PUBLISHED_TABLES)
    )


def _print_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    edition = PublishedFolder(spark, options.published).edition(options.edition)
    table_paths = {
        name: edition.files(name).path(name) for name in full_run.PUBLISHED_TABLES
    }
    for name, path in (table_paths | edition.report_paths()).items():
        print(f"{name}\t{path}")


def _extract_edition(spark: SparkSession, options: argparse.Namespace) -> None:
    edition = PublishedFolder(spark, options.published).edition(options.edition)
    was_written = extracts.write_extract(
        edition, options.output, **{name: getattr(options, name) for name in _FILTERS}
    )
    print(
        f"{options.output} {'now' if was_written else 'already'} holds edition {edition.number}"
    )


def _run_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    grants_df = spark.read.parquet(options.parquet)
    if options.revisions:
        grants_df = apply_revisions(grants_df, spark.read.parquet(options.revisions))
    lookups = read_available_lookups(spark, options.lookups) if options.lookups else {}
    workspace = Workspace(
        spark, options.output or create_scratch_folder(spark, "reports")
    )
    for name, report_df in held_reports.write_reports(
        workspace, grants_df, lookups, options.names
    ).items():
        if options.output:
            workspace.export(name, report_df, held_reports.REPORTS[name].key)
        else:
            _show_table(name, report_df, held_reports.REPORTS[name].key, options.rows)


def _show_views(spark: SparkSession, options: argparse.Namespace) -> None:
    edition = PublishedFolder(spark, options.published).edition(options.edition)
    filters = {name: getattr(options, name) for name in _FILTERS}
    if options.output:
        workspace = Workspace(spark, options.output)
        for name, view_df in dashboard.write_views(
            edition, workspace, options.names, **filters
        ).items():
            workspace.export(name, view_df, dashboard.VIEWS[name].key)
        return
    for name in options.names or dashboard.VIEWS:
        _show_table(
            name,
            dashboard.read_view(edition, name, **filters),
            dashboard.VIEWS[name].key,
            options.rows,
        )


def _show_table(
    name: str, df: DataFrame, sort_columns: Sequence[str], num_rows: int
) -> None:
    print(name)
    df.orderBy(*sort_columns or df.columns).show(num_rows, truncate=60)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    queries = _start_stream(spark, options)
    if options.drain:
        drain(queries)
    else:
        spark.streams.awaitAnyTermination()


def _start_stream(
    spark: SparkSession, options: argparse.Namespace
) -> list[StreamingQuery]:
    workspace = Workspace(spark, options.output)
    if options.job == "workbooks":
        files_df = watch_deliveries(
            spark, options.inbox, "xlsx", options.files_per_batch
        )
        return load_workbook_stream(
            files_df, workspace, SheetLayout(options.sheet, aliases=dict(options.alias))
        )
    if options.job == "revisions":
        if options.parquet and not (store := GrantStore(workspace)).exists():
            store.load(spark.read.parquet(options.parquet))
        revisions_df = watch_parquet(
            spark, options.inbox, REVISION_SCHEMA, options.files_per_batch
        )
        return apply_revision_stream(revisions_df, workspace)

    grants_df = watch_parquet(
        spark, options.inbox, GRANT_SCHEMA, options.files_per_batch
    )
    if options.job == "intake":
        return grants.track_monthly_intake(grants_df, workspace)
    if not options.lookups:
        raise InputError(f"The job {options.job} needs --lookups")
    if options.job == "adequacy":
        return grants.track_adequacy_index(
            grants_df, workspace, read_lookup(spark, options.lookups, "country_codes")
        )
    goal_maps = {
        level: read_lookup(spark, options.lookups, f"{level}_goals")
        for level in CODE_LEVELS
    }
    if options.job == "goal-funding":
        return grants.track_goal_funding(grants_df, workspace, goal_maps)
    goal_names_df = read_lookup(spark, options.lookups, "goal_names")
    country_codes_df = read_lookup(spark, options.lookups, "country_codes")
    return grants.append_enriched_grants(
        grants_df, workspace, goal_maps, goal_names_df, country_codes_df
    )
