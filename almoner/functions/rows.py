"""Expressions that serialize or hash multiple columns of a row into a single value."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from almoner.functions import as_column


def format_key_values(columns: Iterable[str]) -> Column:
    """Format string columns as `name=value;name=value`, skipping nulls. Return null if all values are null."""
    entries = (F.concat(F.lit(f"{name}="), as_column(name)) for name in columns)
    return F.nullif(F.concat_ws(";", *entries), F.lit(""))


def fingerprint(schema: StructType) -> Column:
    """Compute a SHA-256 row hash over primitive columns. Hashes match exactly when rows are null-safe equal."""
    parts = []
    for field in schema:
        value = as_column(field.name)
        if isinstance(field.dataType, DoubleType):
            value = (
                value + 0.0
            )  # Normalize -0.0, which equals 0.0 but casts to a different string.
        parts.append(F.coalesce(value.cast("string"), F.lit(b"\xfe").cast("string")))
    # Bytes 0xFE and 0xFF never occur in valid UTF-8, so they are safe as the null sentinel and field delimiter.
    return F.unhex(
        F.sha2(F.call_function("concat_ws", F.lit(b"\xff").cast("string"), *parts), 256)
    )
