"""Goal tagging maintenance: tokens dropped by parsing, and gaps and errors in the code-to-goal maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.goals import declared_goals, goal_set, format_goals, is_goal
from almoner.functions.money import exact_sum
from almoner.functions.numbers import parse_number, safe_divide, whole_part
from almoner.functions.text import is_blank, pieces
from almoner.operators.joins import join_lookup
from almoner.operators.tagging import (
    GoalMaps,
    build_goal_dimension,
    assign_goals,
    explode_goals,
    collapse_goal_indicators,
    infer_goals,
    parse_goals,
)
from almoner.schema import (
    AMOUNT,
    CODE_LEVELS,
    GOAL,
    GOALS,
    TARGETS,
    get_present_columns,
)
from almoner.sources.files import write_parquet
from almoner.sources.lookups import read_lookup
from almoner.sources.workspace import Workspace


def goal_map_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maps' precision and recall per goal, evaluated on the grants that declare goals."""
    grants = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }

    tagged = infer_goals(parse_goals(grants), goal_maps)
    combined_goals = F.when(
        F.size("declared_goals") > 0, F.array_union("declared_goals", "inferred_goals")
    )
    is_declared = F.array_contains("declared_goals", F.col(GOAL))
    is_inferred = F.array_contains("inferred_goals", F.col(GOAL))
    counts = (
        explode_goals(tagged.withColumn(GOALS, combined_goals))
        .groupBy(GOAL)
        .agg(
            F.count_if(is_declared & is_inferred).alias("both_count"),
            F.count_if(~is_inferred).alias("declared_only"),
            F.count_if(~is_declared).alias("inferred_only"),
        )
    )
    true_positives = F.col("both_count")
    metrics = {
        "map_precision": safe_divide(
            true_positives, true_positives + F.col("inferred_only")
        ),
        "map_recall": safe_divide(
            true_positives, true_positives + F.col("declared_only")
        ),
    }
    return (
        build_goal_dimension(spark)
        .join(counts, GOAL, "left")
        .fillna(0)
        .withColumns(metrics)
    )


def dropped_target_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """List invalid target tokens, counting the grants that contain each and those with no valid declared goal."""
    grants = spark.read.parquet(f"{folder}/grants_raw.parquet")

    has_no_goals = (F.size(declared_goals()) == 0).alias("goalless")
    invalid_tokens = F.filter(
        pieces(TARGETS), lambda token: ~is_goal(parse_number(token)).eqNullSafe(True)
    )
    reason = F.when(parse_number("token").isNull(), "not_a_number").otherwise(
        "out_of_range"
    )
    return (
        grants.select(F.explode(invalid_tokens).alias("token"), has_no_goals)
        .groupBy("token")
        .agg(
            reason.alias("reason"),
            F.count("*").alias("grant_count"),
            F.count_if("goalless").alias("goalless_count"),
        )
    )


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """List codes missing from their goal map, counting all their grants, undeclared ones and those left with no goal."""
    grants = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }

    levels = get_present_columns(grants, goal_maps)
    combinations = grants.groupBy(
        *levels, is_blank(TARGETS).alias("undeclared")
    ).count()
    combinations = infer_goals(combinations, goal_maps)
    level_code_pairs = []
    for level in levels:
        mapped_codes = goal_maps[level].select(
            "code", F.lit(True).alias(f"{level}_listed")
        )
        combinations = join_lookup(combinations, whole_part(level), mapped_codes)
        level_code_pairs += [
            F.lit(level),
            F.when(F.col(f"{level}_listed").isNull(), whole_part(level)),
        ]
    undeclared_count = F.when(F.col("undeclared"), F.col("count")).otherwise(0)
    return (
        combinations.select(
            "*", F.explode(F.create_map(*level_code_pairs)).alias("level", "code")
        )
        .filter(F.col("code").isNotNull())
        .groupBy("level", "code")
        .agg(
            F.sum("count").alias("grant_count"),
            F.sum(undeclared_count).alias("undeclared_count"),
            F.sum(
                F.when(F.size("inferred_goals") == 0, undeclared_count).otherwise(0)
            ).alias("goalless_count"),
        )
    )


def learn_goal_map(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Learn the subsector map from declared goals, store it as a lookup, and compare it with the curated map."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    curated = read_lookup(spark, folder, "subsector_goals")

    workspace = Workspace.for_job(spark, "learn_goal_map", output)
    learned = workspace.store("learned_goal_map", map_from_declarations(raw))
    write_parquet(
        learned.select("code", "goals"),
        workspace.path("learned_lookups", "subsector_goals.parquet"),
    )

    mapped = curated.select(
        "code", format_goals(goal_set("goals")).alias("mapped_goals")
    )
    entries = learned.select(
        "code", "grant_count", format_goals("goals").alias("learned_goals")
    )
    return join_lookup(entries, F.col("code"), mapped).withColumn(
        "agrees", F.equal_null("learned_goals", "mapped_goals")
    )


def map_from_declarations(grants: DataFrame, level: str = "subsector") -> DataFrame:
    """Learn a `code` to `goals` map from declared goals, with the `grant_count` supporting each entry.

    Each code maps to its most frequently declared goal, plus each of the next two that at least half
    of its grants declare.
    """
    declarations = grants.select(
        whole_part(level).alias("code"),
        F.posexplode(declared_goals()).alias("place", GOAL),
    )
    votes = (
        declarations.filter(F.col("code").isNotNull())
        .groupBy("code", GOAL)
        .agg(
            F.count("*").alias("votes"),
            F.count_if(F.col("place") == 0).alias("grants_led"),
        )
    )
    ranking = F.sort_array(F.collect_list(F.struct(-F.col("votes"), GOAL, "votes")))
    codes = votes.groupBy("code").agg(
        F.sum("grants_led").alias("grant_count"), F.slice(ranking, 1, 3).alias("top")
    )
    selected_goals = F.filter(
        "top", lambda entry, i: (i == 0) | (entry["votes"] * 2 >= F.col("grant_count"))
    )
    return codes.select(
        "code", F.sort_array(selected_goals[GOAL]).alias("goals"), "grant_count"
    )


def merge_goal_maps(curated: DataFrame, learned: DataFrame) -> DataFrame:
    """Upsert learned entries into the curated map. Empty curated goal lists are intentional and are preserved."""
    upserts = learned.select("code", "goals").join(
        curated.filter(F.size("goals") == 0), "code", "left_anti"
    )
    return (
        curated.select("code", "goals")
        .join(upserts, "code", "left_anti")
        .union(upserts)
    )


def compute_retagging_impact(tagged: DataFrame, goal_maps: GoalMaps) -> DataFrame:
    """Compute the grants and funding each goal would gain and lose if the grants were retagged with `goal_maps`."""
    retagged = assign_goals(
        collapse_goal_indicators(tagged), goal_maps, output="new_goals"
    )
    changed_goals = F.concat(
        F.array_except("new_goals", GOALS), F.array_except(GOALS, "new_goals")
    )
    is_gained = F.array_contains("new_goals", F.col(GOAL))
    aggregations = []
    for name, condition in (("gained", is_gained), ("lost", ~is_gained)):
        funding = exact_sum(F.when(condition, F.col(AMOUNT)))
        aggregations += [
            F.count_if(condition).alias(f"{name}_count"),
            funding.alias(f"{name}_funding"),
        ]
    return (
        explode_goals(retagged.withColumn(GOALS, changed_goals))
        .groupBy(GOAL)
        .agg(*aggregations)
    )
