"""Joins against manually maintained lookup tables, which may contain duplicate or conflicting entries.

No broadcast hint is used. Spark broadcasts a lookup table if its size is within
`spark.sql.autoBroadcastJoinThreshold`, and falls back to a shuffle join otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_lookup(df: DataFrame, join_key: Column, lookup: DataFrame) -> DataFrame:
    """Left-join `lookup`, matching its first column to `join_key`. Unmatched rows get null values.

    Duplicate keys never multiply rows, and conflicting values raise an error; see `deduplicate_lookup`.
    """
    lookup = deduplicate_lookup(lookup).toDF("_listed", *lookup.columns[1:])
    return df.join(lookup, join_key == F.col("_listed"), "left").drop("_listed")


def deduplicate_lookup(lookup: DataFrame) -> DataFrame:
    """Return one row per non-null key in the first column. A key with conflicting values fails the job."""
    key_col, *value_cols = lookup.columns
    grouped = (
        lookup.filter(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.collect_set(F.struct(*value_cols)).alias("_found"))
    )
    conflict_error = F.raise_error(
        F.format_string(
            f"The lookup key {key_col}[%s] has two different values", key_col
        )
    )
    unique_value = F.when(F.size("_found") > 1, conflict_error).otherwise(
        F.col("_found")[0]
    )
    return grouped.select(
        key_col, *(unique_value[name].alias(name) for name in value_cols)
    )
