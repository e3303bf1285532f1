"""Read and write delivered files as rows of `file_id`, `file_name`, `received_at` and `content`.

For a file named `<id>@<yyyyMMddTHHmmss.SSSSSS>.<extension>`, the ID and delivery time are parsed from the name.
Any other file uses a hash of its path and its modification time. Rows read from a folder also include
the file's `length`, `uri` and `modified_at`.
"""

import io
import re
import string
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from almoner.sources.files import make_folder

# Pickle this module's functions by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TIME_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"
_NAME_PATTERN = r"\A(-?\d+)@(\d{8}T\d{6}\.\d{6})(\.empty)?\.\w+\z"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_READ_BYTES = 2**20


def read_deliveries(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Recursively read the files with the given extension. Filtering on `length` skips files without reading them."""
    return _load_deliveries(spark.read, folder, extension)


def watch_deliveries(
    spark: SparkSession, folder: str, extension: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like `read_deliveries`, but stream files as they arrive in the folder."""
    trigger_options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _load_deliveries(
        spark.readStream.options(**trigger_options), folder, extension
    )


def open_files(files: Iterable[dict]) -> Iterator[tuple[dict, BinaryIO]]:
    """Yield each row with an open stream for its `uri`. Runs on executors; each stream closes on the next iteration."""
    file_system_cache = {}
    for file in files:
        parent, _, name = file["uri"].rpartition("/")
        if parent not in file_system_cache:
            file_system_cache[parent] = get_arrow_file_system(parent)
        file_system, folder = file_system_cache[parent]
        with io.BufferedReader(
            file_system.open_input_file(f"{folder}/{unquote(name)}"), _READ_BYTES
        ) as stream:
            yield file, stream


def load_contents(files_df: DataFrame) -> DataFrame:
    """Load each delivery's `content` from its `uri`, so that upstream filtering can work on metadata alone."""

    def append_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, (_, stream) in enumerate(
                open_files(batch.select(["uri"]).to_pylist())
            ):
                yield batch.slice(row_index, 1).append_column(
                    "content", pa.array([stream.read()], pa.binary())
                )

    schema = files_df.withColumn("content", F.lit(None).cast("binary")).schema
    return files_df.mapInArrow(append_content, schema).withColumn(
        "content", _content(F.col("uri"))
    )


def get_arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Spark URI."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


def get_listing_options(extension: str) -> dict[str, object]:
    """Return the file source options for recursively listing files with the given extension."""
    return {
        "pathGlobFilter": f"*.{{{extension},{extension.upper()}}}",
        "recursiveFileLookup": True,
    }


def _extract_name_part(path: Column, group: int) -> Column:
    return F.nullif(
        F.regexp_extract(F.substring_index(path, "/", -1), _NAME_PATTERN, group),
        F.lit(""),
    )


def delivery_id(path: Column) -> Column:
    """Extract the ID from the file name, falling back to a hash of the path."""
    return F.coalesce(_extract_name_part(path, 1).try_cast("bigint"), F.xxhash64(path))


def _content(path: Column) -> Column:
    return F.when(_extract_name_part(path, 3).isNull(), F.col("content")).otherwise(
        F.lit(b"")
    )


def _load_deliveries(
    reader: DataFrameReader | DataStreamReader, folder: str, extension: str
) -> DataFrame:
    files_df = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**get_listing_options(extension))
        .load(folder)
    )
    path = F.col("path")
    received_at = F.to_timestamp_ntz(_extract_name_part(path, 2), F.lit(_TIME_FORMAT))
    return files_df.select(
        delivery_id(path).alias("file_id"),
        F.substring_index(path, "/", -1).alias("file_name"),
        F.coalesce(received_at, F.col("modificationTime").cast("timestamp_ntz")).alias(
            "received_at"
        ),
        _content(path).alias("content"),
        "length",
        F.col("_metadata.file_path").alias("uri"),
        F.col("modificationTime").alias("modified_at"),
    )


def unpack_deliveries(
    deliveries_df: DataFrame,
    folder: str,
    extension: str,
    partition_column: str | None = None,
) -> None:
    """Write each delivery row to its own file, from the executors.

    With `partition_column`, files are partitioned into subfolders by that column. Spark's file sources skip
    zero-byte files, so an empty delivery is written as one byte and marked `.empty` in its name.
    """
    content = F.col("content").cast("binary")
    is_empty = F.length(content) == 0
    # date_format would convert through the session time zone and shift timestamps that fall in a DST gap.
    timestamp = F.to_csv(F.struct("received_at"), {"timestampNTZFormat": _TIME_FORMAT})
    name = F.format_string(
        f"%d@%s%s.{extension}",
        "file_id",
        timestamp,
        F.when(is_empty, ".empty").otherwise(""),
    )
    if partition_column:
        name = F.concat(
            F.lit(f"{partition_column}="),
            F.col(partition_column).cast("string"),
            F.lit("/"),
            name,
        )
    files_df = deliveries_df.select(
        name.alias("name"),
        F.when(is_empty, F.lit(b"\n")).otherwise(content).alias("content"),
    )
    write_batches = partial(
        _write_files, make_folder(deliveries_df.sparkSession, folder)
    )
    files_df.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a hidden temp path and rename it, so that failed or retried tasks expose no partial files."""
    file_system, folder = get_arrow_file_system(folder_uri)
    for batch in batches:
        for name, content in zip(
            batch["name"].to_pylist(), batch["content"], strict=True
        ):
            parent = f"{folder}/{name}".rpartition("/")[0]
            file_system.create_dir(parent)
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            file_system.move(temp_path, f"{folder}/{name}")
        yield batch.select(["name"])
