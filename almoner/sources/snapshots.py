"""Versioned Parquet tables with snapshot isolation, which can be updated while they are being read."""

from collections import deque
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from almoner.functions import ColumnOrName, as_column
from almoner.session import SPLIT_BYTES
from almoner.sources.files import (
    Clustering,
    Journal,
    ManagedFolder,
    fill_parquet,
    list_subfolders,
)

DEFAULT_PART = "all"
RETAINED_VERSIONS = 10

# Write compact files with row groups small enough to be split across tasks.
_FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": SPLIT_BYTES}


class SnapshotTable:
    """A versioned table of named partitions (`parts`), each an immutable Parquet folder.

    An update writes new folders and then commits a journal entry that lists the current ones. Updates are
    therefore atomic: readers see either the old or the new snapshot, and a failed update is never visible.
    Folders written by this instance are deleted once none of its last ten versions references them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/versions")
        self._written: dict[str, ManagedFolder] = {}
        self._recently_used: deque[set[str]] = deque()

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been committed."""
        return self._journal.last_number()

    def parts(self, version: int | None = None) -> dict[str, str]:
        """Return a mapping from partition name to folder."""
        return (self._journal.read(version) or {}).get("parts", {})

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the commit metadata of a version, by default the latest."""
        return (self._journal.read(version) or {}).get("notes", {})

    def read(
        self, parts: Iterable[object] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions, using the schema committed with that version."""
        entry = self._journal.read(version)
        if entry is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        partition_names = (
            entry["parts"].keys()
            if parts is None
            else entry["parts"].keys() & map(str, parts)
        )
        folders = [
            f"{self.path}/data/{entry['parts'][name]}"
            for name in sorted(partition_names)
        ]
        schema = StructType.fromJson(entry["schema"])
        df = self.spark.read.schema(schema).parquet(*folders)
        # Restore the column order, since Spark moves partition columns to the end.
        return (
            df
            if df.columns == schema.names
            else df.select(*map(as_column, schema.names))
        )

    def draft(self, rows: DataFrame, clustering: Clustering | None = None) -> str:
        """Stage rows in a new folder and return its name. They are not visible until it is passed to `commit`."""
        folder = self._new_folder()
        fill_parquet(rows, folder.path, clustering, **_FILE_OPTIONS)
        return folder.name

    def commit(
        self, schema: StructType, parts: Mapping[str, str], **notes: Any
    ) -> None:
        """Commit the given folders as the table's new version, and delete expired folders."""
        self._journal.append(
            {"parts": dict(parts), "notes": notes, "schema": schema.jsonValue()}
        )
        self._recently_used.append(
            {folder.partition("/")[0] for folder in parts.values()}
        )
        if len(self._recently_used) > RETAINED_VERSIONS:
            expired_folders = self._recently_used.popleft().difference(
                *self._recently_used
            )
            for name in expired_folders & self._written.keys():
                self._written.pop(name).remove()

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.version():
            self.commit(schema, {})

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table. `rows` may be derived from the table itself."""
        self.commit(rows.schema, {DEFAULT_PART: self.draft(rows)})

    def replace_parts(
        self,
        rows: DataFrame,
        partition_column: ColumnOrName,
        values: Iterable[int] | None = None,
        **notes: Any,
    ) -> None:
        """Write rows partitioned by an integer column, overwriting the partitions for `values`.

        The files of other partitions are left untouched. Without `values`, all partitions are replaced.
        """
        folder = self._new_folder()
        partitioned_df = rows.withColumn("part", as_column(partition_column)).hint(
            "rebalance", "part"
        )
        partitioned_df.write.mode("append").partitionBy("part").parquet(folder.path)
        parts = {} if values is None else self.parts()
        for value in values or ():
            parts.pop(str(value), None)
        for subfolder in list_subfolders(self.spark, folder.path):
            parts[subfolder.removeprefix("part=")] = f"{folder.name}/{subfolder}"
        self.commit(rows.schema, parts, **notes)

    def _new_folder(self) -> ManagedFolder:
        folder = ManagedFolder(self.spark, f"{self.path}/data", "rows")
        self._written[folder.name] = folder
        return folder
