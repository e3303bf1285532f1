"""File utilities built on the Hadoop FileSystem API, so that they work wherever Spark can write."""

import json
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import accumulate
from typing import Any, NamedTuple
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from almoner.session import WIDE_ROW_CONF, get_small_split_conf, temporary_settings

# Config key and default for the size in bytes of typed input files above which a table is considered large.
LARGE_TABLE_BYTES = "spark.almoner.largeTableBytes"
_USUALLY_LARGE = 8 * 2**20

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


class Clustering(NamedTuple):
    """The physical layout of a table's Parquet files, used for data skipping.

    The table is partitioned by `folders`. Rows are colocated by the first `order` column and sorted by the
    rest. Each row group of `group_rows` rows then spans a narrow range, which its min/max statistics
    reflect. The `bloom` columns, whose cardinality is too high for that, also get a Bloom filter,
    unless Parquet already dictionary-encodes them.

    Without `gather`, there is no shuffle and rows are only sorted within each partition. Row groups then span
    wider ranges, so they are written with small pages, which readers can skip using Parquet's page index.
    """

    folders: Sequence[str]
    order: Sequence[str]
    bloom: Sequence[str] = ()
    group_rows: int = 50_000
    gather: bool = True


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name(prefix: str) -> str:
    """Generate a file name that is unique across runs and sorts chronologically."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's immediate subfolders, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [status.getPath().getName() for status in statuses if status.isDirectory()]


def get_folder_size(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the total `files` and `bytes` in a folder and its subfolders, using only file system metadata."""
    file_system, hadoop_path = _resolve_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return {"files": summary.getFileCount(), "bytes": summary.getLength()}


def is_large(table: DataFrame) -> bool:
    """Return whether a table's input files exceed `LARGE_TABLE_BYTES` in total, stopping as soon as they do."""
    spark = table.sparkSession
    threshold = int(spark.conf.get(LARGE_TABLE_BYTES, str(_USUALLY_LARGE)))
    file_sizes = (
        get_folder_size(spark, unquote(uri))["bytes"] for uri in table.inputFiles()
    )
    return any(total > threshold for total in accumulate(file_sizes))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise `FileExistsError` if the target already exists."""
    file_system, destination = _resolve_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], destination):
        raise OSError(f"Could not move {source} to {target}")


class ManagedFolder:
    """A uniquely named folder created by this run. These are the only paths that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = unique_name(prefix)
        self.path = f"{parent}/{self.name}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._file_system.deleteOnExit(self._location)


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call `write_fn` on a staging folder, then swap it in for any existing folder at `path`.

    The existing folder stays in place until the new one is complete, so it survives a failed write and
    can be used as that write's input. It is then archived in a sibling `_replaced` folder.
    """
    commit_pending_replacement(spark, path)
    parent, name = _split_path(spark, path)
    staging_path = f"{parent}/_{unique_name(name)}"
    write_fn(staging_path)
    move(spark, staging_path, f"{parent}/_next-{name}")
    commit_pending_replacement(spark, path)


def commit_pending_replacement(spark: SparkSession, path: str) -> None:
    """Swap in a fully written replacement folder, if any. This also recovers from a crash between renames."""
    parent, name = _split_path(spark, path)
    if exists(spark, pending_path := f"{parent}/_next-{name}"):
        if exists(spark, path):
            move(spark, path, f"{parent}/_replaced/{unique_name(name)}")
        move(spark, pending_path, path)


def _split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    file_system, hadoop_path = _resolve_path(spark, path)
    # Spark would treat a hidden folder with '=' in its name as a partition.
    return file_system.makeQualified(
        hadoop_path
    ).getParent().toString(), hadoop_path.getName().replace("=", "-")


def fill_parquet(
    table: DataFrame, path: str, clustering: Clustering | None = None, **options: object
) -> None:
    """Write Parquet files into a new or empty folder."""
    writer, conf = table.write, WIDE_ROW_CONF
    if clustering:
        partition_columns, sort_columns, bloom_columns, rows_per_group, rebalance = (
            clustering
        )
        # Unlike range partitioning, rebalancing needs no sampling pass, and it splits skewed keys by size.
        sorted_df = (
            table.hint("rebalance", *partition_columns, *sort_columns[:1])
            if rebalance
            else table
        ).sortWithinPartitions(*partition_columns, *sort_columns)
        bloom_options = {
            f"parquet.bloom.filter.expected.ndv#{name}": rows_per_group
            for name in bloom_columns
        }
        writer = sorted_df.write.partitionBy(*partition_columns).options(
            **bloom_options, **{"parquet.block.row.count.limit": rows_per_group}
        )
        if not rebalance:
            writer = writer.options(**_SMALL_PAGE_OPTIONS)
            conf = conf | get_small_split_conf(table.sparkSession)
    with temporary_settings(table.sparkSession, conf):
        writer.mode("append").options(**options).parquet(path)


def write_parquet(table: DataFrame, path: str) -> DataFrame:
    """Write a Parquet folder, replacing any existing one, and return a DataFrame that reads it."""
    replace_folder(table.sparkSession, path, partial(fill_parquet, table))
    return table.sparkSession.read.schema(table.schema).parquet(path)


class Journal:
    """A single-writer, append-only log of JSON files, numbered from 1. Each entry is written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known = 0

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Exponential search avoids listing a long journal."""
        step = 1
        while step:
            if exists(self._spark, self._path(candidate := self._known + step)):
                self._known, step = candidate, step * 2
            else:
                step //= 2
        return self._known

    def read(self, number: int | None = None) -> dict[str, Any] | None:
        """Return the given entry (the latest by default), or None if the journal is empty."""
        number = number or self.last_number()
        if not number:
            return None
        file_system, hadoop_path = _resolve_path(self._spark, self._path(number))
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append(self, entry: dict[str, Any], after: int | None = None) -> int:
        """Append an entry and return its number. Raise `FileExistsError` if entry `after` is no longer the latest."""
        number = (self.last_number() if after is None else after) + 1
        temp_path = f"{self._folder}/_{unique_name('draft')}"
        file_system, hadoop_path = _resolve_path(self._spark, temp_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(json.dumps(entry, indent=1).encode())
        finally:
            stream.close()
        move(self._spark, temp_path, self._path(number))
        return number

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:08d}.json"
