"""Ingestion and validation of delivered files and lookup tables, and CSV export."""

from pyspark.sql import DataFrame, SparkSession

from almoner.plans.landing import ingest_csv_files, ingest_workbooks
from almoner.sources.csv_deliveries import infer_column_types, split_file_contents
from almoner.sources.csv_tables import read_csv
from almoner.sources.deliveries import read_deliveries, unpack_deliveries
from almoner.sources.lookups import Lookups
from almoner.sources.scratch import create_scratch_folder
from almoner.sources.workbooks import (
    flag_duplicates,
    get_rejected_workbooks,
    scan_workbooks,
    get_validation_results,
)
from almoner.sources.workspace import Workspace


def read_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the grant sheets of all valid workbooks into one typed table."""
    deliveries = spark.read.parquet(f"{folder}/grant_workbooks.parquet")
    landing_dir = create_scratch_folder(spark, "grant_workbooks")
    unpack_deliveries(deliveries, landing_dir, "xlsx")
    workspace = Workspace.for_job(spark, "read_workbooks", output)
    return ingest_workbooks(workspace, read_deliveries(spark, landing_dir, "xlsx"))


def validate_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate that each workbook opens and has the grant sheet and required columns, and flag duplicates."""
    workspace = Workspace.for_job(spark, "validate_workbooks", output)
    deliveries = spark.read.parquet(f"{folder}/grant_workbooks.parquet")
    scan = scan_workbooks(deliveries, with_rows=False)
    validation_results = workspace.store(
        "workbook_verdicts", get_validation_results(scan)
    )
    workspace.quarantine("workbooks", get_rejected_workbooks(validation_results))
    return flag_duplicates(validation_results).select(
        "file_id", "status", "missing_columns", "data_rows", "copy_of"
    )


def read_grant_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the delivered CSV files, whose headers may differ, into one typed table."""
    deliveries = spark.read.parquet(f"{folder}/grant_csv_files.parquet")
    landing_dir = create_scratch_folder(spark, "grant_csv_files")
    unpack_deliveries(deliveries, landing_dir, "csv")
    workspace = Workspace.for_job(spark, "read_grant_csv", output)
    return ingest_csv_files(workspace, landing_dir)


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each delivered CSV file's column types, to reveal schema mismatches between files."""
    deliveries = spark.read.parquet(f"{folder}/grant_csv_files.parquet")
    return infer_column_types(split_file_contents(deliveries))


def csv_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the raw grants as CSV and read them back with the original schema."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    workspace = Workspace.for_job(spark, "csv_round_trip", output)
    workspace.export("grants", raw)
    return read_csv(spark, workspace.path("grants"), raw.schema)


def load_lookups(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate, deduplicate and publish the five lookup tables, and return their row counts."""
    lookups = Lookups.read(spark, folder)
    lookups.publish(Workspace.for_job(spark, "load_lookups", output).path("lookups"))
    return lookups.summary()
