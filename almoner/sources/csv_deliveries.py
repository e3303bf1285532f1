"""Read donor-delivered CSV files, where each file has its own header.

Spark's CSV source applies one header to a whole folder, and cannot distinguish a missing trailing field from an
empty one. It is therefore used only to read raw records, which it streams from files of any size. Each distinct
header is then resolved once and joined to its files' records. Everything runs in the JVM, with the same parsing
rules regardless of file size.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from almoner.functions.fields import normalize_null, infer_column_type, cast_field
from almoner.schema import (
    AMOUNT,
    COMMITMENT,
    GRANT_SCHEMA,
    REQUIRED_COLUMNS,
    InputError,
)
from almoner.session import temporary_settings
from almoner.sources.csv_tables import CSV_OPTIONS
from almoner.sources.deliveries import delivery_id, get_listing_options
from almoner.sources.scratch import ScratchSpace

RECORD_COLUMNS = ("file_id", "record_number", "refusal_reason", "refused_record")

SEPARATORS = (",", ";", "\t", "|")
ENCODINGS = ("UTF-8", "UTF-16", "UTF-16LE", "UTF-16BE", "ISO-8859-1", "WINDOWS-1252")
DECIMAL_MARKS = (".", ",")

_BYTE_ORDER_MARK = "\ufeff"

# Without this, Spark rejects Windows-1252, a common encoding for spreadsheet exports.
_LEGACY_CHARSETS_CONF = {"spark.sql.legacy.javaCharsets": "true"}


@dataclass(frozen=True)
class Dialect:
    """The CSV format of a folder's files. The `decimal` mark applies to the two amount columns.

    With a decimal comma, an amount containing a point is unparseable, since the point may be a thousands separator.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    decimal: str = "."

    def __post_init__(self) -> None:
        choices = (
            (self.separator, SEPARATORS),
            (self.encoding.upper(), ENCODINGS),
            (self.decimal, DECIMAL_MARKS),
        )
        for value, allowed in choices:
            if value not in allowed:
                raise InputError(
                    f"CSV files cannot be read with {value!r}; choose one of {list(allowed)}"
                )

    @property
    def field_pattern(self) -> str:
        """Regex for one field. Possessive quantifiers keep matching linear in time and avoid stack overflows."""
        return rf'(?:"[^"]*+")*+(?:[^{self.separator}\r\n]++|\r(?!\n))*+'

    def quoted_fields(self, record: Column) -> Column:
        """Split a record into raw fields, preserving their quotes."""
        pattern = rf"\G({self.field_pattern})[{self.separator}]"
        return F.regexp_extract_all(
            F.concat(record, F.lit(self.separator)), F.lit(pattern)
        )

    def fields(self, record: Column) -> Column:
        """Split a record into unquoted field values."""
        return F.transform(self.quoted_fields(record), _unquote)

    def text_of(self, field: Column, column_name: str) -> Column:
        """Unquote a raw field of `column_name`, normalizing amounts to use a decimal point."""
        has_decimal_comma = self.decimal == "," and column_name in (AMOUNT, COMMITMENT)
        return (
            F.translate(_unquote(field), ",.", ".,")
            if has_decimal_comma
            else _unquote(field)
        )


DEFAULT_DIALECT = Dialect()

_RECORD_PATTERN = rf"(?!\r?\n|\z)({DEFAULT_DIALECT.field_pattern}(?:,{DEFAULT_DIALECT.field_pattern})*+)"


class SplitFiles(NamedTuple):
    """The raw records and headers of a set of CSV files.

    `records` has each record's `file`, `file_id`, raw `record` text and `place`, which increases within a file.
    `headers` has one row per non-empty file: `file`, `header_place`, `header` and its hash, `layout`.
    """

    records: DataFrame
    headers: DataFrame
    dialect: Dialect

    def layouts(self, aliases: Mapping[str, str] | None = None) -> DataFrame:
        """Return one row per distinct header: `layout`, `file_count` and column `names` with aliases applied."""
        alias_literals = (
            F.lit(name) for pair in (aliases or {}).items() for name in pair
        )
        alias_map = F.create_map(*alias_literals).cast("map<string, string>")
        raw_names = self.dialect.fields(F.col("header"))
        names = F.transform(
            raw_names, lambda name: F.coalesce(F.try_element_at(alias_map, name), name)
        )
        distinct_headers_df = self.headers.groupBy("layout", "header").agg(
            F.count("*").alias("file_count")
        )
        return distinct_headers_df.select("layout", "file_count", names.alias("names"))


def split_csv_files(
    spark: SparkSession,
    folder: str,
    scratch: ScratchSpace,
    dialect: Dialect = DEFAULT_DIALECT,
) -> SplitFiles:
    """Split the CSV files in a folder and its subfolders into records, and materialize them in `scratch`.

    Each file is streamed by a single task, since quoted values may contain line breaks. Materializing the records
    restores parallelism for large files. Byte-order marks and empty lines are skipped.
    """
    num_fields = 127
    with temporary_settings(spark, _LEGACY_CHARSETS_CONF):
        records_df = scratch.store(
            _read_raw_records(spark, folder, num_fields, dialect)
        )
        while records_df.filter(F.col("record").isNull()).count():
            num_fields = 2 * num_fields + 1
            records_df = scratch.store(
                _read_raw_records(spark, folder, num_fields, dialect),
                replacing=records_df,
            )

    # Materialize both tables so that Spark knows their size before deciding whether to shuffle the records.
    header_positions_df = scratch.store(
        records_df.groupBy("file").agg(F.min("place").alias("place")).select("place")
    )
    headers_df = records_df.join(header_positions_df, "place", "left_semi").select(
        "file", "place", "record", F.xxhash64("record")
    )
    return SplitFiles(
        records_df,
        scratch.store(headers_df.toDF("file", "header_place", "header", "layout")),
        dialect,
    )


def _read_raw_records(
    spark: SparkSession, folder: str, num_fields: int, dialect: Dialect
) -> DataFrame:
    """Read each record's raw text through the corrupt record column.

    Spark only fills that column on a schema mismatch, so `record` is null for rows with exactly `num_fields` fields.
    """
    column_names = [*(f"field_{index}" for index in range(num_fields)), "record"]
    options = (
        CSV_OPTIONS
        | get_listing_options("csv")
        | {"header": False, "columnNameOfCorruptRecord": "record"}
    )
    options |= {"sep": dialect.separator, "encoding": dialect.encoding}
    # This line separator handles both LF and CRLF endings, and preserves line breaks inside values.
    reader = spark.read.options(**options, multiLine=True, lineSep="\n")
    raw_df = reader.csv(
        folder, StructType([StructField(name, StringType()) for name in column_names])
    )
    path = F.col("_metadata.file_path")
    return raw_df.filter(~F.col("record").eqNullSafe("")).select(
        F.xxhash64(path).alias("file"),
        delivery_id(path).alias("file_id"),
        F.monotonically_increasing_id().alias("place"),
        "record",
        # Spark disallows queries that reference only the corrupt record column.
        F.isnull("field_0").alias("starts_empty"),
    )


def parse_records(
    files: SplitFiles,
    layouts_df: DataFrame,
    schema: StructType = GRANT_SCHEMA,
    extras: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse each data record into a row with `RECORD_COLUMNS` and the schema's columns.

    Columns are matched by exact name against `layouts_df`; those missing from the header or from a short record are
    null. `extras` maps additional header names to output string columns. A record is rejected, with its raw text
    retained, for an 'unclosed_quote' that consumed later lines, or for 'too_many_fields' relative to its header.

    With `strict`, a record is also rejected to prevent silent data loss: 'missing_columns' if its header lacks a
    required column, as in a file with a different dialect; 'garbled_text' if it contains the Unicode replacement
    character; and 'unreadable_value' if a non-string column cannot be parsed. The first matching reason is reported,
    and 'missing_columns' takes precedence over all others.
    """
    source_columns = [*schema.names, *(extras or {})]
    schema = StructType(
        [
            *schema,
            *(StructField(name, StringType()) for name in (extras or {}).values()),
        ]
    )
    positions = F.transform(
        F.lit(source_columns),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    resolved_layouts_df = layouts_df.select(
        "layout", F.size("names").alias("width"), positions.alias("places")
    )

    fields = F.col("fields")
    record = F.col("record")
    reason = F.col("refusal_reason")
    dialect = files.dialect
    text_columns = {
        f"text_{index}": dialect.text_of(F.get(fields, F.col("places")[index]), name)
        for index, name in enumerate(source_columns)
    }
    rejection_expr = F.when(
        F.array_join(fields, dialect.separator) != record, "unclosed_quote"
    ).when(F.size(fields) > F.col("width"), "too_many_fields")
    if strict:
        rejection_expr = _strict_rejection_reason(
            rejection_expr, schema, list(map(F.col, text_columns))
        )
    return (
        files.records.join(files.headers.drop("header"), "file")
        .filter(F.col("place") > F.col("header_place"))
        .join(resolved_layouts_df, "layout")
        .withColumn("fields", dialect.quoted_fields(record))
        .withColumns(text_columns)
        .withColumn("refusal_reason", rejection_expr)
        .select(
            "file_id",
            (F.col("place") - F.col("header_place")).alias("record_number"),
            reason,
            F.when(reason.isNotNull(), record).alias("refused_record"),
            *(
                cast_field(F.col(name), field.dataType).alias(field.name)
                for name, field in zip(text_columns, schema)
            ),
        )
    )


def get_accepted_records(records_df: DataFrame) -> DataFrame:
    """Return `file_id` and the data columns of the records that `parse_records` accepted."""
    return records_df.filter(F.col("refusal_reason").isNull()).drop(*RECORD_COLUMNS[1:])


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the file ID, record number, reason and raw text of the records that `parse_records` rejected."""
    return records_df.select(*RECORD_COLUMNS).filter(
        F.col("refusal_reason").isNotNull()
    )


def _strict_rejection_reason(
    structural_reason: Column, schema: StructType, text_columns: list[Column]
) -> Column:
    has_missing_columns = has_unparseable_value = F.lit(False)
    for index, (field, text) in enumerate(zip(schema, text_columns, strict=True)):
        if field.name in REQUIRED_COLUMNS:
            has_missing_columns |= F.col("places")[index] < 0
        if field.dataType != StringType():
            has_unparseable_value |= (F.trim(normalize_null(text)) != "") & cast_field(
                text, field.dataType
            ).isNull()
    return F.coalesce(
        F.when(has_missing_columns, "missing_columns"),
        structural_reason,
        F.when(F.col("record").contains("\N{REPLACEMENT CHARACTER}"), "garbled_text"),
        F.when(has_unparseable_value, "unreadable_value"),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def split_file_contents(deliveries_df: DataFrame) -> DataFrame:
    """Explode the whole files in the `content` column into one row per record. The header is record number 0."""
    text = F.ltrim(F.col("content").cast("string"), F.lit(_BYTE_ORDER_MARK))
    return (
        deliveries_df.select(
            "file_id",
            F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)).alias("records"),
        )
        .withColumn("header", DEFAULT_DIALECT.fields(F.get("records", 0)))
        .select(
            "file_id",
            "header",
            F.posexplode_outer("records").alias("record_number", "record"),
        )
    )


def infer_column_types(records_df: DataFrame) -> DataFrame:
    """Count the files and non-null values for each column name and inferred type.

    A column name appears in multiple rows when its inferred type differs between files.
    """
    is_data_record = (F.col("record_number") > 0) & (
        F.size("fields") <= F.size("header")
    )
    values_df = (
        records_df.withColumn("fields", DEFAULT_DIALECT.fields(F.col("record")))
        .withColumn("fields", F.when(is_data_record, F.col("fields")))
        .select(
            "file_id",
            "fields",
            F.posexplode_outer("header").alias("place", "column_name"),
        )
        .filter(F.col("place").isNotNull())
        .withColumn("value", normalize_null(F.get("fields", F.col("place"))))
    )
    column_stats_df = values_df.groupBy("file_id", "column_name", "place").agg(
        F.struct(
            infer_column_type(F.col("value")).alias("type"),
            F.count("value").alias("count"),
        ).alias("found")
    )
    # If a header has duplicate column names, only the first occurrence is loaded.
    deduplicated_df = column_stats_df.groupBy("file_id", "column_name").agg(
        F.min_by("found", "place").alias("found")
    )
    return deduplicated_df.groupBy(
        "column_name", F.col("found.type").alias("inferred_type")
    ).agg(F.count("*").alias("file_count"), F.sum("found.count").alias("value_count"))
