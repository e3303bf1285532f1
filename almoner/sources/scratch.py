"""Scratch storage in the shared folder configured by `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from almoner.session import temporary_settings
from almoner.sources.files import ManagedFolder, fill_parquet, unique_name

# A materialized table's shuffle files are never read again, but Spark would keep them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="almoner-"))
    return sc.getCheckpointDir()


def create_output_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique default output path for a job. The folder is not deleted when the application exits."""
    return f"{get_shared_folder(spark)}/almoner/output/{unique_name(job_name)}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = _new_folder(spark, prefix)
    folder.remove_at_exit()
    return folder.path


def materialize(table: DataFrame) -> DataFrame:
    """Compute a table once and truncate its lineage by writing it to scratch space.

    The data survives executor loss, and downstream joins are planned using its actual size.
    """
    return _written(table, create_scratch_folder(table.sparkSession, "table"))


@contextmanager
def materialized(table: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the block exits, so that long-running jobs do not leak storage."""
    with ScratchSpace() as scratch:
        yield scratch.store(table)


class ScratchSpace:
    """A context manager for materialized intermediate tables. Any that remain are deleted on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.free(*self._folders)

    def store(self, table: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize a table in this scratch space. Once the write succeeds, free the `replacing` table, if any."""
        folder = _new_folder(table.sparkSession, "table")
        try:
            with temporary_settings(table.sparkSession, _SHUFFLE_CLEANUP_CONF):
                materialized_df = _written(table, folder.path)
        except BaseException:
            folder.remove()
            raise
        self._folders[materialized_df] = folder
        self.free(replacing)
        return materialized_df

    def free(self, *tables: DataFrame | None) -> None:
        """Delete the files of tables that are no longer needed. Tables not stored here are ignored."""
        for table in tables:
            if folder := self._folders.pop(table, None):
                folder.remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a stored table beyond the `with` block, until the application exits."""
        self._folders.pop(table).remove_at_exit()
        return table


def _new_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    return ManagedFolder(spark, f"{get_shared_folder(spark)}/almoner/scratch", prefix)


def _written(table: DataFrame, path: str) -> DataFrame:
    fill_parquet(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
