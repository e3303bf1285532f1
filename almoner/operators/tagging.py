"""Tag grants with development goals and reshape the result into wide and long tables.

Goals are held in a single array column, `sdg_goals`; the 17 indicator columns are generated only for export.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.goals import (
    declared_goals,
    goal_set,
    goals_from_indicators,
    empty_goal_set,
)
from almoner.functions.numbers import whole_part
from almoner.functions.text import is_blank
from almoner.operators.joins import join_lookup
from almoner.schema import (
    AMOUNT,
    COUNTRY,
    DONOR,
    GOAL,
    GOAL_NAME,
    GOAL_NUMBERS,
    GOALS,
    INDICATOR_PREFIX,
    INDICATORS,
    MACRO_REGION,
    POOLED,
    SECTOR,
    SUBSECTOR,
    TARGETS,
    YEAR,
    get_present_columns,
    require_columns,
    unique_column_name,
)

# Maps each grant code column to its (code, goals) lookup table, most specific level first.
GoalMaps = Mapping[str, DataFrame]

# The grant columns that the long table repeats for each goal.
LONG_TABLE_COLUMNS = (
    "row_id",
    YEAR,
    POOLED,
    MACRO_REGION,
    "region",
    COUNTRY,
    SECTOR,
    SUBSECTOR,
    DONOR,
    "donor_country",
    AMOUNT,
    "type_of_flow",
)


def parse_goals(
    grants: DataFrame, column: str = TARGETS, separator: str = ";"
) -> DataFrame:
    """Add `declared_goals`, parsed from the targets listed by the donor."""
    return grants.withColumn("declared_goals", declared_goals(column, separator))


def infer_goals(
    grants: DataFrame, goal_maps: GoalMaps, output: str = "inferred_goals"
) -> DataFrame:
    """Add the goals from the first lookup level that matches the grant's code, or an empty array if none does.

    An entry with an empty goal list counts as a match and prevents fallback. Missing code columns are skipped.
    """
    goal_cols = []
    for level in get_present_columns(grants, goal_maps):
        goal_cols.append(unique_column_name(grants, f"goals_of_{level}"))
        lookup_df = goal_maps[level].select(
            "code", goal_set("goals").alias(goal_cols[-1])
        )
        grants = join_lookup(grants, whole_part(level), lookup_df)
    return grants.withColumn(output, F.coalesce(*goal_cols, empty_goal_set())).drop(
        *goal_cols
    )


def assign_goals(
    grants: DataFrame, goal_maps: GoalMaps, column: str = TARGETS, output: str = GOALS
) -> DataFrame:
    """Add each grant's goals, using the precedence defined by `resolve_goals`."""
    require_columns(grants, [column], "Goal tagging")
    return infer_goals(grants, goal_maps, output).withColumn(
        output, resolve_goals(output, column)
    )


def resolve_goals(inferred_col: str, column: str = TARGETS) -> Column:
    """Return the declared goals if the targets column is not blank, otherwise the inferred goals.

    A non-blank value that yields no goals does not fall back to inference.
    """
    return F.when(is_blank(column), F.col(inferred_col)).otherwise(
        declared_goals(column)
    )


def multi_hot_encode(
    grants: DataFrame,
    column: str = GOALS,
    domain: Sequence[int] = GOAL_NUMBERS,
    prefix: str = INDICATOR_PREFIX,
) -> DataFrame:
    """Replace an array column with one 0/1 indicator column per value in `domain`, including unused values."""
    values = F.col(column)
    indicators = {
        f"{prefix}{value}": F.array_contains(values, value).cast("int")
        for value in domain
    }
    return grants.withColumns(indicators).drop(column)


def tag_grants(grants: DataFrame, goal_maps: GoalMaps) -> DataFrame:
    """Add the indicator columns `sdg_goal_1` to `sdg_goal_17`, leaving the other columns unchanged."""
    goals_col = unique_column_name(grants, GOALS)
    return multi_hot_encode(
        assign_goals(grants, goal_maps, output=goals_col), goals_col
    )


def collapse_goal_indicators(
    tagged_df: DataFrame, indicator_cols: Sequence[str] = INDICATORS
) -> DataFrame:
    """Replace the indicator columns with the `sdg_goals` array, reversing `multi_hot_encode`."""
    require_columns(tagged_df, indicator_cols, "Reading goal indicators")
    return tagged_df.withColumn(GOALS, goals_from_indicators(indicator_cols)).drop(
        *indicator_cols
    )


def explode_goals(grants: DataFrame, column: str = GOALS) -> DataFrame:
    """Explode the goals into one row per grant and `sdg_goal`, dropping grants without goals."""
    # A plain explode would make Spark add a size filter that evaluates the goals expression a second time.
    return grants.withColumn(GOAL, F.explode_outer(column)).filter(
        F.col(GOAL).isNotNull()
    )


def unpivot_indicators(
    tagged_df: DataFrame,
    id_cols: Sequence[str],
    indicator_cols: Sequence[str] = INDICATORS,
) -> DataFrame:
    """Return `id_cols` and `sdg_goal` for each indicator equal to 1, without generating rows for zeros."""
    return explode_goals(collapse_goal_indicators(tagged_df, indicator_cols)).select(
        *id_cols, GOAL
    )


def build_goal_dimension(spark: SparkSession) -> DataFrame:
    """Return one row per goal number, for reports that must also list unused goals."""
    return spark.range(GOAL_NUMBERS.start, GOAL_NUMBERS.stop, 1, 1).select(
        F.col("id").cast("int").alias(GOAL)
    )


def add_goal_names(df: DataFrame, goal_names: DataFrame) -> DataFrame:
    """Join the goal names, placing `sdg_goal` first and its name second. Unmatched goals get a null name."""
    other_cols = [name for name in df.columns if name != GOAL]
    return join_lookup(df, F.col(GOAL), goal_names.select(GOAL, GOAL_NAME)).select(
        GOAL, GOAL_NAME, *other_cols
    )


def goal_long(
    grants: DataFrame,
    goal_names: DataFrame,
    passthrough_cols: Sequence[str] = LONG_TABLE_COLUMNS,
) -> DataFrame:
    """Build the long table: one row per cleaned grant and goal, each with the grant's full amount."""
    return add_goal_names(
        explode_goals(grants).select(
            GOAL, *get_present_columns(grants, passthrough_cols)
        ),
        goal_names,
    )
