"""Share profiles: dense vectors of an entity's weight distribution over a fixed list of categories."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from almoner.functions.numbers import safe_divide


def collect_categories(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct non-null values of a column with bounded cardinality, such as a lookup code."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def build_share_profiles(
    weights_df: DataFrame,
    entity_col: str,
    category_col: str,
    weight_col: str,
    categories: list,
) -> DataFrame:
    """Return each entity's `total` and `profile` of shares, given one positive weight per entity and category."""
    aggregated_df = weights_df.groupBy(entity_col).agg(
        F.sum(weight_col).alias("total"),
        F.map_from_entries(F.collect_list(F.struct(category_col, weight_col))).alias(
            "weights"
        ),
    )
    shares = F.transform(
        F.lit(categories).cast(ArrayType(weights_df.schema[category_col].dataType)),
        lambda category: F.coalesce(
            safe_divide(F.try_element_at("weights", category), "total"), F.lit(0.0)
        ),
    )
    return aggregated_df.select(entity_col, "total", shares.alias("profile"))


def compute_gram_matrix(profiles_df: DataFrame, size: int) -> np.ndarray:
    """Sum the profiles' outer products. Each task pre-aggregates, so only partial Gram matrices are shuffled."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            shares = np.stack(batch["profile"])
            total += shares.T @ shares
        yield pd.DataFrame(
            {"place": np.flatnonzero(total), "overlap": total[total != 0]}
        )

    partial_sums_df = profiles_df.select("profile").mapInPandas(
        sum_partition, "place bigint, overlap double"
    )
    flat_indices, sums = (
        partial_sums_df.groupBy("place").sum("overlap").toArrow().columns
    )
    flat_matrix = np.zeros(size * size)
    flat_matrix[flat_indices.to_numpy()] = sums.to_numpy()
    return flat_matrix.reshape(size, size)
