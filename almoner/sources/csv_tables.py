"""Read and write CSV folders whose files share one header, such as the tables that the jobs export."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from almoner.functions import ColumnOrName, as_column
from almoner.functions.fields import normalize_null, infer_column_type, cast_field
from almoner.functions.numbers import finite
from almoner.sources.files import is_large, replace_folder

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Higher gzip levels are much slower and save little space.
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "THREE"}

# Target rows per partition when sorting a large table. For the long table, this takes about 130 MB of memory.
_ROWS_PER_SORT_PARTITION = 400_000

_INFERRED_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[ColumnOrName] = (),
    compression: str = "none",
) -> None:
    """Write a folder of CSV files, each with a header, replacing any existing folder.

    Nulls, NaN and infinities are written as empty fields, and nested values as JSON. With `order_by`,
    rows are sorted ascending, nulls last, across the files in file name order.
    """
    if order_by:
        df = _sort_for_export(df, order_by)
    formatted_columns = {}
    for field in df.schema:
        if isinstance(field.dataType, DoubleType | FloatType):
            formatted_columns[field.name] = finite(field.name)
        elif isinstance(field.dataType, TimestampNTZType):
            formatted_columns[field.name] = as_column(field.name).cast("string")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            formatted_columns[field.name] = F.to_json(as_column(field.name))
    writer = df.withColumns(formatted_columns).write.options(
        **CSV_OPTIONS, **_FAST_GZIP_OPTIONS, lineSep="\n", emptyValue=""
    )
    replace_folder(df.sparkSession, path, writer.option("compression", compression).csv)


def _sort_for_export(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally. Large tables get partitions in proportion to their rows, as the session default would spill."""
    sort_keys = [as_column(key).asc_nulls_last() for key in order_by]
    if not is_large(df):
        return df.orderBy(*sort_keys)
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / _ROWS_PER_SORT_PARTITION),
    )
    return df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV files that share a header and line ending, with every column as a string.

    A file with a different header or line ending fails the scan, since its values would land in the wrong columns;
    use `csv_deliveries` for such folders. Disable `multi_line` if no value contains a line break, so that Spark can
    split large files.
    """
    reader = _build_reader(spark, path, multi_line)
    raw_df = reader.csv(path)
    return (
        reader.csv(path, raw_df.schema, enforceSchema=False)
        if len(raw_df.inputFiles()) > 1
        else raw_df
    )


def find_overlong_records(
    spark: SparkSession, path: str, num_columns: int
) -> DataFrame:
    """Return the raw `record` text of rows that have more than `num_columns` fields due to an unquoted comma.

    Extra trailing empty fields are harmless on their own. But in `Africa, regional,` an unquoted comma has shifted an
    empty value past the last column, so such rows are also returned if a field starts with a space.
    """
    column_names = [f"field_{index}" for index in range(num_columns)]
    reader = _build_reader(spark, path, multi_line=True).option(
        "columnNameOfCorruptRecord", "record"
    )
    raw_df = reader.csv(
        path,
        StructType(
            [StructField(name, StringType()) for name in (*column_names, "record")]
        ),
    )
    fields = F.split(
        F.regexp_replace(F.replace("record", F.lit('""')), '"[^"]*+"', "quoted"),
        ",",
        num_columns + 1,
    )
    extra_fields = F.get(fields, num_columns)
    has_leading_space = F.exists(
        F.array(*column_names), lambda field: field.startswith(" ")
    )
    return raw_df.filter(
        extra_fields.rlike(r"[^,\r\n]") | (extra_fields.isNotNull() & has_leading_space)
    ).select("record")


def _build_reader(spark: SparkSession, path: str, multi_line: bool) -> DataFrameReader:
    # Set the line ending explicitly, since Spark's auto-detection also rewrites line breaks inside values.
    first_line = spark.read.text(path, lineSep="\n").first()
    line_ending = "\r\n" if first_line and first_line.value.endswith("\r") else "\n"
    return spark.read.options(**CSV_OPTIONS, multiLine=multi_line, lineSep=line_ending)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Like `read_csv_text`, but with typed columns. Empty fields, null markers and unparseable values become null.

    Schema columns are matched to the header by name, and are null if missing from it. Without a schema,
    types are inferred from all rows.
    """
    raw_df = read_csv_text(spark, path, multi_line)
    schema = schema or infer_schema(raw_df)
    null_column = F.lit(None).cast("string")
    columns = {
        name: as_column(name) if name in raw_df.columns else null_column
        for name in schema.names
    }
    return raw_df.select(
        *(
            cast_field(columns[field.name], field.dataType).alias(field.name)
            for field in schema
        )
    )


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the narrowest type of each string column in one pass over all rows; empty columns remain strings."""
    if not raw_df.columns:
        return StructType()
    type_names = raw_df.agg(
        *(infer_column_type(normalize_null(as_column(name))) for name in raw_df.columns)
    ).first()
    data_types = (
        _INFERRED_TYPES.get(type_name, StringType()) for type_name in type_names
    )
    return StructType(list(map(StructField, raw_df.columns, data_types)))
