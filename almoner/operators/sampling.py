"""Deterministic sampling based on row content, independent of row order, partitioning and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions import ColumnOrName
from almoner.operators.ordering import top_n_per_group


def deterministic_uniform(*columns: ColumnOrName) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` rows from each stratum, uniformly and without replacement.

    Adds `stratum_rows` and `weight`, the number of rows that each sampled row represents. Every row gets an
    exponentially distributed sort key, and the smallest keys are selected. Duplicate rows hash identically, so
    the smallest keys among n duplicates are built from exponential spacings: the i-th has rate n - i + 1.
    """
    duplicate_count = F.col("_copies")
    distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))

    def add_spacing(acc: Column, i: Column) -> Column:
        return acc - F.log(deterministic_uniform("_seed", i)) / (
            duplicate_count - i + 1
        )

    keyed_df = (
        distinct_df.withColumn("_seed", F.xxhash64(F.lit(seed), *df.columns))
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(F.lit(1), F.least(duplicate_count, F.lit(sample_size)))
            ),
        )
        .withColumn(
            "_time", F.aggregate(F.sequence(F.lit(1), "_copy"), F.lit(0.0), add_spacing)
        )
    )
    sample_df = top_n_per_group(
        keyed_df, strata, ["_time", *df.columns], sample_size
    ).select(*df.columns)
    stratum_sizes_df = df.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))
    join_condition = [F.equal_null(f"drawn.{key}", f"stratum.{key}") for key in strata]
    joined_df = sample_df.alias("drawn").join(
        stratum_sizes_df.alias("stratum"), join_condition
    )
    return joined_df.select("drawn.*", "stratum_rows").withColumn("weight", weight)
