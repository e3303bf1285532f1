"""Skew-resistant ranks, running totals and exact quantiles that avoid shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from almoner.functions import ColumnOrName, as_column
from almoner.functions.money import add_amounts_exact, exact_sum
from almoner.sources.scratch import materialize

QUANTILE_BANDS_PER_DOUBLING = 128


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position` column.

    Spark applies the limit in every task before the shuffle, so skewed groups are reduced map-side.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def add_running_total(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    weight: ColumnOrName,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `weight_before`, the sum over the group's preceding rows, and `weight_total`, the sum over the group.

    Rows are range-partitioned evenly, regardless of group size. Each partition is summed independently,
    and only the per-partition subtotals are combined. The partitioned data is materialized because range
    boundaries are sampled, and both downstream branches must see the same ones. Double weights are
    treated as monetary amounts, and other weights as counts.
    """
    partitioned_df = materialize(
        df.withColumn("_weight", as_column(weight))
        .repartitionByRange(*group_cols, *order)
        .withColumns({"_slice": F.spark_partition_id(), "_all": F.lit(0)})
    )
    group_cols = list(group_cols) or ["_all"]
    is_money = isinstance(partitioned_df.schema["_weight"].dataType, DoubleType)

    def sum_weight(window: WindowSpec) -> Column:
        return (
            exact_sum("_weight", over=window)
            if is_money
            else F.coalesce(F.sum("_weight").over(window), F.lit(0))
        )

    group_window = Window.partitionBy(*group_cols)
    partition_window = Window.partitionBy(*group_cols, "_slice")
    subtotals_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        (exact_sum if is_money else F.sum)("_weight").alias("_weight")
    )
    offset = sum_weight(_preceding_rows_window(group_window.orderBy("_slice"))).alias(
        "_offset"
    )
    offsets_df = subtotals_df.select(
        *group_cols, "_slice", offset, sum_weight(group_window).alias("weight_total")
    )
    local_sums_df = partitioned_df.withColumn(
        "_within", sum_weight(_preceding_rows_window(partition_window.orderBy(*order)))
    )
    weight_before = (
        add_amounts_exact("_offset", "_within")
        if is_money
        else F.col("_offset") + F.col("_within")
    )
    join_condition = [
        F.equal_null(f"entry.{key}", f"subtotal.{key}")
        for key in (*group_cols, "_slice")
    ]
    return (
        local_sums_df.alias("entry")
        .join(offsets_df.alias("subtotal"), join_condition)
        .select("entry.*", "weight_total", weight_before.alias("weight_before"))
        .drop("_weight", "_slice", "_all", "_within")
    )


def add_row_number(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add `position`, a global 1-based row number in the given order."""
    running_count_df = add_running_total(df, order, F.lit(1).cast("bigint"))
    return running_count_df.withColumn("position", F.col("weight_before") + 1).drop(
        "weight_before", "weight_total"
    )


def add_next_value(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add `following`, the next higher value of `value_col` in the row's group, or null for the last row.

    Values must be unique within a group. As in `add_running_total`, large groups are range-partitioned, and
    only the first value of each partition is joined to the preceding partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, value_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    first_values_df = partitioned_df.groupBy(group_col, "_slice").agg(
        F.min(value_col).alias("_first")
    )
    next_partition_min = (
        F.lead("_first")
        .over(Window.partitionBy(group_col).orderBy("_slice"))
        .alias("_beyond")
    )
    boundaries_df = first_values_df.select(
        group_col, "_slice", next_partition_min
    ).filter(F.col("_beyond").isNotNull())
    local_lead_df = partitioned_df.withColumn(
        "following",
        F.lead(value_col).over(
            Window.partitionBy(group_col, "_slice").orderBy(value_col)
        ),
    )
    joined_df = local_lead_df.join(boundaries_df, [group_col, "_slice"], "left")
    return joined_df.select(
        *map(as_column, df.columns),
        F.coalesce("following", "_beyond").alias("following"),
    )


def weighted_median(
    df: DataFrame, group_cols: Sequence[str], column: str, count_col: str
) -> DataFrame:
    """Return the exact median of a column's non-null values per group, using `count_col` as frequency weights."""
    values_df = df.filter(F.col(column).isNotNull()).select(
        *group_cols, column, count_col
    )
    weight_before = F.col("weight_before")
    weight_total = F.col("weight_total")
    is_median_row = (2 * weight_before <= weight_total) & (
        weight_total <= 2 * (weight_before + F.col(count_col))
    )
    median_rows_df = add_running_total(
        values_df, [column], count_col, group_cols
    ).filter(is_median_row)
    return median_rows_df.groupBy(*group_cols).agg(F.avg(column).alias(column))


def log_bucket(value: ColumnOrName, buckets_per_doubling: int) -> Column:
    """Return a non-decreasing, log-scale bucket index with `buckets_per_doubling` buckets per factor of two."""
    value = as_column(value)
    shifted_log = (
        F.log2(F.abs(value)) + 1100
    )  # Positive even for the smallest double, 2 ** -1074.
    return F.when(value == 0, 0).otherwise(
        (F.signum(value) * shifted_log * buckets_per_doubling).cast("int")
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the finite values: one row per group, one column per quantile.

    A log-scale histogram, aggregated map-side, identifies the narrow buckets that contain the target
    ranks. Only the distinct values in those buckets are sorted. The buckets are materialized so that
    Spark knows their small size and does not shuffle all values for the join.
    """
    values_df = df.filter(F.col(column).isNotNull()).select(
        *group_cols,
        F.col(column).alias("value"),
        log_bucket(column, QUANTILE_BANDS_PER_DOUBLING).alias("band"),
    )
    ranks = {
        name: (F.col("group_size") - 1) * fraction
        for name, fraction in quantiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (F.col("before") <= rank) & (rank < F.col("before") + F.col("count"))

    group_window = Window.partitionBy(*group_cols)
    target_ranks = F.array(
        *(round_fn(rank) for rank in ranks.values() for round_fn in (F.floor, F.ceil))
    )
    target_buckets_df = (
        values_df.groupBy(*group_cols, "band")
        .count()
        .withColumn("before", _sum_preceding("count", group_window.orderBy("band")))
        .withColumn("group_size", F.sum("count").over(group_window))
        .filter(F.exists(target_ranks, contains_rank))
        .drop("count")
    )
    bucket_window = Window.partitionBy(*group_cols, "band").orderBy("value")
    join_condition = [
        F.equal_null(f"entry.{key}", f"wanted.{key}") for key in (*group_cols, "band")
    ]
    candidates_df = (
        values_df.alias("entry")
        .join(materialize(target_buckets_df).alias("wanted"), join_condition)
        .select("entry.*", "group_size", "before")
        .groupBy(*group_cols, "group_size", "band", "before", "value")
        .count()
        .withColumn("before", F.col("before") + _sum_preceding("count", bucket_window))
    )

    def interpolate(rank: Column) -> Column:
        lower, upper = (
            F.max(F.when(contains_rank(round_fn(rank)), F.col("value")))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (rank - F.floor(rank))

    quantile_exprs = [interpolate(rank).alias(name) for name, rank in ranks.items()]
    return (
        candidates_df.groupBy(*group_cols, "group_size")
        .agg(*quantile_exprs)
        .drop("group_size")
    )


def _sum_preceding(column: str, ordered_window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(column).over(_preceding_rows_window(ordered_window)), F.lit(0)
    )


def _preceding_rows_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)
