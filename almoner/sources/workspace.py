"""The layout of a job's output folder."""

import logging
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from almoner.functions import ColumnOrName
from almoner.sources.csv_tables import read_csv_text, write_csv
from almoner.sources.files import (
    Clustering,
    exists,
    commit_pending_replacement,
    is_large,
    write_parquet,
)
from almoner.sources.scratch import create_output_folder
from almoner.sources.snapshots import DEFAULT_PART, SnapshotTable

log = logging.getLogger(__name__)

# Config key for the compression codec of large CSV tables: gzip by default, or 'none' to disable compression.
CSV_COMPRESSION = "spark.almoner.csvCompression"


class Workspace:
    """A job's output folder, with this layout:

        <name>/              CSV tables for the dashboard
        reports/<name>/      CSV reports on those tables
        store/<name>/        typed tables that pass data between stages losslessly
        quarantine/<name>/   rejected input, with the rejection reason

    `on_step` is a progress callback invoked after each step. It can abort the job by raising an exception.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        on_step: Callable[[str], None] = log.info,
    ):
        self.spark = spark
        self.folder = folder
        self._on_step = on_step

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, folder: str | None = None
    ) -> Self:
        """Return a workspace in `folder`, defaulting to a new folder for the job in the cluster's shared storage."""
        folder = folder or create_output_folder(spark, job_name)
        log.info("Writing %s to %s", job_name, folder)
        return cls(spark, folder)

    def path(self, *segments: str) -> str:
        """Return a path inside the workspace folder."""
        return "/".join((self.folder, *segments))

    def table(self, name: str) -> SnapshotTable:
        """Return the named snapshot table under `store/`."""
        return SnapshotTable(self.spark, self.path("store", name))

    def store(
        self, name: str, df: DataFrame, clustering: Clustering | None = None
    ) -> DataFrame:
        """Overwrite a snapshot table and return it read back from storage."""
        table = self.table(name)
        staged = table.draft(df, clustering)
        self._on_step(f"wrote {name}")
        table.commit(df.schema, {DEFAULT_PART: staged})
        self._on_step(f"stored {name}")
        return table.read()

    def export(
        self, name: str, df: DataFrame, order_by: Sequence[ColumnOrName] = ()
    ) -> None:
        """Overwrite a CSV table. Large tables are compressed, since plain text takes several times the space."""
        compression = (
            self.spark.conf.get(CSV_COMPRESSION, "gzip") if is_large(df) else "none"
        )
        write_csv(df, self.path(name), order_by, compression)
        self._on_step(f"exported {name}")

    def exported(self, name: str) -> DataFrame:
        """Read an exported CSV table, with every column as a string."""
        if not exists(self.spark, self.path(name)):
            commit_pending_replacement(self.spark, self.path(name))
        return read_csv_text(self.spark, self.path(name))

    def report(self, name: str, df: DataFrame) -> None:
        """Overwrite a report. Reports are always uncompressed CSV."""
        write_csv(df, self.path("reports", name))
        self._on_step(f"exported reports/{name}")

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Overwrite a quarantine table with rejected rows."""
        write_parquet(df, self.path("quarantine", name))
        self._on_step(f"set aside {name}")
