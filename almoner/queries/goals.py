"""Funding by development goal.

Unless a report says otherwise, a grant's full amount counts under each of its goals, so goal totals
add up to more than total funding.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.goals import format_goals, empty_goal_set
from almoner.functions.money import exact_sum
from almoner.functions.numbers import safe_divide
from almoner.operators.cleaning import clean_grants, drop_null_rows, filter_grants
from almoner.operators.tagging import (
    build_goal_dimension,
    assign_goals,
    explode_goals,
    add_goal_names,
)
from almoner.operators.totals import aggregate_funding, funding_share_within
from almoner.schema import (
    AMOUNT,
    CODE_LEVELS,
    DONOR,
    GOAL,
    GOAL_NUMBERS,
    GOALS,
    MACRO_REGION,
    SECTOR,
    YEAR,
)
from almoner.sources.lookups import read_lookup


def goal_funding(spark: SparkSession, folder: str, **filters: Collection) -> DataFrame:
    """Return funding, grant count and donor count for each of the 17 goals."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    goal_names = read_lookup(spark, folder, "goal_names")
    grants = filter_grants(clean_grants(raw), **filters)
    grants = assign_goals(grants, goal_maps)
    return funding_by_goal(explode_goals(grants), goal_names)


def funding_by_goal(long_table: DataFrame, goal_names: DataFrame) -> DataFrame:
    """Aggregate funding, grant count and distinct donors for all 17 goals, including those with no grants."""
    totals = aggregate_funding(long_table, GOAL, donor_count=F.count_distinct(DONOR))
    return add_goal_names(
        build_goal_dimension(long_table.sparkSession)
        .join(totals, GOAL, "left")
        .fillna(0),
        goal_names,
    )


def goal_sector_matrix(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Return funding by goal and sector."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    grants = filter_grants(clean_grants(raw), **filters)
    grants = assign_goals(grants, goal_maps)
    return funding_by_goal_and_sector(explode_goals(grants))


def funding_by_goal_and_sector(long_table: DataFrame) -> DataFrame:
    """Aggregate funding and grant counts by goal and sector."""
    return aggregate_funding(long_table, GOAL, SECTOR)


def goal_region_matrix(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Return funding by goal and macro-region, with each region's share of the goal's total."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    grants = filter_grants(clean_grants(raw), **filters)
    grants = assign_goals(grants, goal_maps)
    return funding_by_goal_and_region(explode_goals(grants))


def funding_by_goal_and_region(long_table: DataFrame) -> DataFrame:
    """Aggregate funding and grant counts by goal and macro-region, with each region's share of the goal's total."""
    return aggregate_funding(long_table, GOAL, MACRO_REGION).withColumn(
        "goal_share", funding_share_within(GOAL)
    )


def yearly_goal_funding(long_table: DataFrame) -> DataFrame:
    """Aggregate funding and grant counts by year and goal. Also supports streaming DataFrames."""
    return aggregate_funding(drop_null_rows(long_table, [YEAR]), YEAR, GOAL)


def goal_resourcing(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Compute each goal's share of yearly funding, splitting every grant equally among its goals.

    `parity_ratio` is 1 for a goal that receives exactly 1/17 of the total. To limit rounding error,
    amounts are grouped by their number of goals and summed exactly before they are divided.
    """
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    grants = filter_grants(clean_grants(raw), **filters)
    grants = assign_goals(grants, goal_maps)

    exploded = explode_goals(
        drop_null_rows(grants, [YEAR, AMOUNT]).withColumn("sharers", F.size(GOALS))
    )
    is_first_goal = (F.col(GOAL) == F.get(GOALS, 0)).alias("leads")
    totals = aggregate_funding(exploded, YEAR, GOAL, "sharers", is_first_goal)
    funding_per_goal = safe_divide("funding", "sharers")
    allocations = (
        F.sum(F.when(F.col(GOAL) == goal, funding_per_goal).otherwise(0))
        for goal in GOAL_NUMBERS
    )
    year_totals = totals.groupBy(YEAR).agg(
        exact_sum(F.when(F.col("leads"), F.col("funding"))).alias(
            "total"
        ),  # Count each grant once, under its first goal.
        F.map_from_arrays(F.lit(list(GOAL_NUMBERS)), F.array(*allocations)).alias(
            "allocations"
        ),
    )
    year_share = F.when(F.col("total") > 0, safe_divide("allocated_funding", "total"))
    return (
        year_totals.select(
            YEAR, "total", F.explode("allocations").alias(GOAL, "allocated_funding")
        )
        .withColumns(
            {"year_share": year_share, "parity_ratio": year_share * len(GOAL_NUMBERS)}
        )
        .drop("total")
    )


def goal_bundles(
    spark: SparkSession, folder: str, one_in: int = 200, **filters: Collection
) -> DataFrame:
    """Find frequent itemsets of two or three goals, with support of at least 1 / `one_in` among grants with goals.

    `lift` above 1 means the goals co-occur more often than expected under independence. Subsets are
    enumerated per distinct goal set, of which there are at most 2**17, rather than per grant.
    """
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    grants = filter_grants(clean_grants(raw), **filters)
    grants = assign_goals(grants, goal_maps)

    subsets = grants.groupBy(GOALS).count().withColumn("bundle", empty_goal_set())
    for size in range(3):
        higher_goals = F.filter(
            GOALS, lambda goal: goal > F.coalesce(F.array_max("bundle"), F.lit(0))
        )
        extended = F.transform(
            higher_goals, lambda goal: F.array_append("bundle", goal)
        )
        candidates = F.when(
            F.size("bundle") == size, F.array_append(extended, F.col("bundle"))
        ).otherwise(F.array("bundle"))
        subsets = subsets.withColumn("bundle", F.explode(candidates))
    counts = subsets.groupBy("bundle").agg(
        F.sum(F.when(F.size(GOALS) > 0, F.col("count"))).alias("grant_count")
    )

    # At most 834 itemsets are collected. The empty itemset counts all grants with goals and uses map key 0.
    key = F.coalesce(F.get("bundle", 0), F.lit(0))
    singletons = F.map_from_entries(
        F.collect_list(F.when(F.size("bundle") <= 1, F.struct(key, "grant_count")))
    )
    collected = counts.agg(
        singletons.alias("singles"),
        F.collect_list(F.struct("bundle", "grant_count")).alias("all"),
    )
    counts = collected.select("singles", F.inline("all"))
    goal_counts = F.col("singles")
    total = F.col("singles")[0]
    expected_support = F.aggregate(
        "bundle",
        F.lit(1.0),
        lambda acc, goal: acc * safe_divide(goal_counts[goal], total),
    )
    support = safe_divide("grant_count", total)
    return counts.filter(
        (F.size("bundle") >= 2) & (F.col("grant_count") * one_in >= total)
    ).select(
        format_goals("bundle").alias("goals"),
        F.size("bundle").alias("goal_count"),
        "grant_count",
        support.alias("support"),
        safe_divide(support, expected_support).alias("lift"),
    )
