"""Funding aggregations: totals, rollups, shares and top-ranked names."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from almoner.functions import ColumnOrName, as_column
from almoner.functions.money import exact_sum
from almoner.functions.numbers import safe_divide


def aggregate_funding(
    grants: DataFrame, *keys: ColumnOrName, **measures: Column
) -> DataFrame:
    """Group by `keys` and compute exact `funding`, `grant_count` and any additional measures."""
    return grants.groupBy(*keys).agg(
        exact_sum().alias("funding"),
        F.count("*").alias("grant_count"),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def roll_up_totals(grouped_totals: GroupedData, **measures: Column) -> DataFrame:
    """Roll up grouped `aggregate_funding` results to a coarser grain."""
    return grouped_totals.agg(
        exact_sum("funding").alias("funding"),
        F.sum("grant_count").alias("grant_count"),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def top_name_by(name_col: ColumnOrName, measure_col: str) -> Column:
    """Aggregate to the non-null name with the highest measure, breaking ties by ascending name."""
    name_col = as_column(name_col)
    return F.min(
        F.when(
            name_col.isNotNull(), F.struct(-F.col(measure_col), name_col.alias("name"))
        )
    )["name"]


def funding_share_within(*keys: str) -> Column:
    """Return each row's share of the total `funding` of all rows with the same keys.

    This uses a window function, so apply it only to aggregates with few rows per key, never to grant-level data.
    """
    return safe_divide("funding", exact_sum("funding", over=Window.partitionBy(*keys)))
