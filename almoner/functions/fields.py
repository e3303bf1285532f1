"""Type casting and inference for string fields from CSV files and spreadsheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from almoner.functions.numbers import parse_integer, parse_number
from almoner.functions.text import matches_pattern, trim

# Tokens that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"

_INTEGER, _DECIMAL, _BOOLEAN, _TEXT = 1, 2, 4, 8


def normalize_null(text: Column) -> Column:
    """Replace empty strings and null tokens with null."""
    return F.when(~text.isin("", *NULL_TOKENS), text)


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a string field to the given type, returning null if it cannot be parsed."""
    match data_type:
        case StringType():
            return normalize_null(text)
        case DoubleType():
            return parse_number(text)
        case IntegralType():
            return parse_integer(text).try_cast(data_type)
        case TimestampNTZType():
            return F.when(
                matches_pattern(text, TIMESTAMP_PATTERN), trim(text).try_cast(data_type)
            )
        case _:
            return normalize_null(text).try_cast(data_type)


def infer_column_type(value: Column) -> Column:
    """Aggregate to the first of 'empty', 'bigint', 'double', 'boolean' and 'string' that fits all values."""
    type_mask = F.bit_or(
        F.when(value.isNull(), 0)
        .when(parse_integer(value).isNotNull(), _INTEGER)
        .when(parse_number(value).isNotNull(), _DECIMAL)
        .when(value.rlike(BOOLEAN_PATTERN), _BOOLEAN)
        .otherwise(_TEXT)
    )
    return (
        F.when(type_mask > _BOOLEAN, "string")
        .when(type_mask == _BOOLEAN, "boolean")
        .when(type_mask >= _DECIMAL, "double")
        .when(type_mask == _INTEGER, "bigint")
        .otherwise("empty")
    )
