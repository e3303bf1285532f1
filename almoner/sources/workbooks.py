"""Validate and load delivered workbooks, in parallel across files.

Spark has no spreadsheet data source, so tasks extract the cell values of each file as strings. Type
casting and all later processing are done by Spark.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from almoner.functions.fields import cast_field
from almoner.schema import GRANT_SCHEMA, REQUIRED_COLUMNS
from almoner.sources import xlsx
from almoner.sources.deliveries import read_deliveries

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = "ok"

_ROWS_PER_BATCH = 5000
_SCAN_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "digest": pa.string(),
        "status": pa.string(),
        "missing_columns": pa.string(),
        "data_rows": pa.int64(),
        "content": pa.binary(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
        "extras": pa.map_(pa.string(), pa.string()),
    }
)


@dataclass(frozen=True)
class SheetLayout:
    """The sheet name and schema of a workbook's grants. `aliases` maps alternative headers to schema columns.

    With `keep_extras`, ingestion also keeps columns that are not in the schema after aliasing, as strings.
    """

    sheet: str = "complete_p4d3_df"
    schema: StructType = field(default_factory=lambda: GRANT_SCHEMA)
    required: Sequence[str] = REQUIRED_COLUMNS
    aliases: Mapping[str, str] = field(default_factory=dict)
    keep_extras: bool = False


DEFAULT_SHEET_LAYOUT = SheetLayout()


def content_digest() -> Column:
    """Return the SHA-256 content hash, which identifies a workbook across redeliveries and renames."""
    return F.sha2("content", 256)


def scan_workbooks(
    deliveries: DataFrame,
    layout: SheetLayout = DEFAULT_SHEET_LAYOUT,
    with_rows: bool = True,
) -> DataFrame:
    """Parse each workbook once. Split the result with `get_validation_results` and `get_accepted_rows`."""
    files_df = deliveries.select(
        "file_id", "file_name", content_digest().alias("digest"), "content"
    )
    return files_df.mapInArrow(
        partial(_scan_files, layout, with_rows), from_arrow_schema(_SCAN_SCHEMA)
    )


def get_validation_results(scan_df: DataFrame) -> DataFrame:
    """Return one row per workbook. `status` is 'unreadable', 'no_sheet', 'missing_columns' or 'ok'."""
    return scan_df.where(F.col("status").isNotNull()).drop(
        "sheet_row", "cells", "extras"
    )


def get_rejected_workbooks(scan_df: DataFrame) -> DataFrame:
    """Return the validation results of rejected workbooks. Only these retain the file's `content`."""
    return get_validation_results(scan_df).where(F.col("status") != OK)


def get_accepted_rows(
    scan_df: DataFrame,
    layout: SheetLayout = DEFAULT_SHEET_LAYOUT,
    extra_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return `file_id`, `sheet_row` and the schema columns for each data row of the accepted workbooks.

    `extra_columns` maps additional headers to output string columns, which are null if a sheet lacks the header.
    """
    cells = F.col("cells")
    columns = [
        cast_field(cells[i], column.dataType).alias(column.name)
        for i, column in enumerate(layout.schema)
    ]
    for header, name in (extra_columns or {}).items():
        columns.append(
            cast_field(F.try_element_at("extras", F.lit(header)), StringType()).alias(
                name
            )
        )
    return scan_df.where(F.col("sheet_row").isNotNull()).select(
        "file_id", "sheet_row", *columns
    )


def read_workbooks(
    spark: SparkSession, folder: str, layout: SheetLayout = DEFAULT_SHEET_LAYOUT
) -> DataFrame:
    """Lazily read the typed rows of all valid workbooks in a folder."""
    return get_accepted_rows(
        scan_workbooks(read_deliveries(spark, folder, "xlsx"), layout), layout
    )


def flag_duplicates(validation_df: DataFrame) -> DataFrame:
    """Add `copy_of` to validation results: the lowest `file_id` with the same content, null for that file itself."""
    originals_df = validation_df.groupBy(F.col("digest").alias("original")).agg(
        F.min("file_id").alias("copy_of")
    )
    joined_df = validation_df.join(
        originals_df, F.equal_null("digest", "original")
    ).drop("original")
    return joined_df.withColumn("copy_of", F.nullif("copy_of", "file_id"))


def _scan_files(
    layout: SheetLayout, with_rows: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in batch.to_pylist())
    records = chain.from_iterable(
        _scan_file(layout, with_rows, **file) for file in files
    )
    for chunk in batched(records, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, _SCAN_SCHEMA)


def _scan_file(
    layout: SheetLayout,
    with_rows: bool,
    file_id: int,
    file_name: str,
    digest: str,
    content: bytes,
) -> list[dict]:
    """Return a validation result, then the data rows. Rows are buffered until the whole sheet parses successfully.

    `extras` holds the names of the non-schema columns in the validation result, and their values in each data row.
    """
    file_metadata = {"file_id": file_id, "file_name": file_name, "digest": digest}
    rejection = file_metadata | {"content": content}
    missing, column_indices, rows, row_count = (
        layout.required,
        [None] * len(layout.schema),
        [],
        0,
    )
    extra_indices = {}
    try:
        for row_number, cells in xlsx.iter_sheet_rows(content, layout.sheet):
            if row_number == 1:
                header = {
                    layout.aliases.get(name, name): index
                    for index, name in reversed(cells.items())
                }
                missing = [name for name in layout.required if name not in header]
                column_indices = [header.get(name) for name in layout.schema.names]
                if layout.keep_extras:
                    extra_indices = {
                        name: header[name]
                        for name in header
                        if name not in layout.schema.names
                    }
                continue
            row_count += 1
            if with_rows and not missing:
                values = [cells.get(index) for index in column_indices]
                extras = {
                    name: cells.get(index) for name, index in extra_indices.items()
                }
                rows.append(
                    {
                        "file_id": file_id,
                        "sheet_row": row_number,
                        "cells": values,
                        "extras": extras,
                    }
                )
    except xlsx.SheetNotFoundError:
        return [rejection | {"status": "no_sheet"}]
    except xlsx.CORRUPT_FILE_ERRORS:
        return [rejection | {"status": "unreadable"}]
    if missing:
        return [
            rejection
            | {
                "status": "missing_columns",
                "missing_columns": ",".join(missing),
                "data_rows": row_count,
            }
        ]
    return [
        file_metadata
        | {
            "status": OK,
            "data_rows": row_count,
            "extras": dict.fromkeys(extra_indices),
        },
        *rows,
    ]
