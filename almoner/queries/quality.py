"""Data quality reports for each grant preparation stage."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.money import exact_sum
from almoner.functions.text import label
from almoner.operators import figures
from almoner.operators.adequacy import aggregate_cells_by_outcome
from almoner.operators.cleaning import (
    clean_grants,
    coerce_numeric,
    duration_years,
    flag_pooled_period,
)
from almoner.operators.enrichment import (
    commitment_gap,
    enrich_grants,
    map_country_iso3,
    thematic_score,
)
from almoner.operators.ordering import add_row_number
from almoner.operators.tagging import build_goal_dimension, assign_goals, add_goal_names
from almoner.operators.totals import roll_up_totals
from almoner.schema import (
    AMOUNT,
    CODE_LEVELS,
    COMMITMENT,
    COUNTRY,
    GOAL,
    GOAL_NUMBERS,
    GOALS,
    ISO3,
    LABELS,
    TARGETS,
    get_present_columns,
)
from almoner.sources.lookups import read_lookup

TRACKED_COLUMNS = (
    TARGETS,
    AMOUNT,
    COMMITMENT,
    "duration_years",
    ISO3,
    "thematic_score",
    "commitment_gap",
)


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, column count and total funding (null if it has no amount column)."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        amount_cols = get_present_columns(df, (AMOUNT, "cs_funding"))
        funding = exact_sum(amount_cols[0]) if amount_cols else F.lit(None)
        return coerce_numeric(df, amount_cols).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            funding.cast("double").alias("funding"),
        )

    return reduce(
        DataFrame.union, (summarize_table(name, df) for name, df in tables.items())
    )


def column_completeness(
    spark: SparkSession, folder: str, columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Count the grants with a usable value in each of `columns` after cleaning and enrichment."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = enrich_grants(clean_grants(raw), country_codes)
    return figures.build_report(grants, figures.completeness(columns))


def assignment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the grants with declared goals, inferred goals and no goals."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    grants = assign_goals(raw, goal_maps)
    return figures.build_report(
        grants, figures.goal_assignment_metrics(F.size(GOALS) > 0)
    )


def goal_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, grant count and percentage of all grants for each of the 17 goals."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    goal_names = read_lookup(spark, folder, "goal_names")
    return count_goals(assign_goals(raw, goal_maps), goal_names)


def count_goals(grants: DataFrame, goal_names: DataFrame) -> DataFrame:
    """Compute the grant count and percentage for each of the 17 goals from `sdg_goals`, and add goal names."""
    goal_conditions = [F.array_contains(GOALS, goal) for goal in GOAL_NUMBERS]
    return add_goal_names(
        figures.build_report(grants, figures.goal_count_metrics(goal_conditions)),
        goal_names,
    )


def long_goal_counts(long_table: DataFrame, goal_names: DataFrame) -> DataFrame:
    """Count the long table's rows for each of the 17 goals, including zero counts, and add goal names."""
    counts = long_table.groupBy(GOAL).agg(F.count("*").alias("row_count"))
    return add_goal_names(
        build_goal_dimension(long_table.sparkSession)
        .join(counts, GOAL, "left")
        .fillna(0),
        goal_names,
    )


def duration_histogram(spark: SparkSession, folder: str, count: int = 15) -> DataFrame:
    """Return a histogram of grant durations, limited to the `count` shortest durations."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    return count_durations(duration_years(raw), count)


def count_durations(grants: DataFrame, count: int = 15) -> DataFrame:
    """Count the grants for each of the `count` shortest non-null durations."""
    valid = grants.filter(F.col("duration_years").isNotNull())
    return (
        valid.groupBy("duration_years")
        .agg(F.count("*").alias("grant_count"))
        .orderBy("duration_years")
        .limit(count)
    )


def period_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count pooled rows, regular rows and regular rows with an unparseable year, and report the year range."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = flag_pooled_period(raw)
    return figures.build_report(grants, figures.periods())


def label_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Report the cardinality of each label column before and after cleaning."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    return count_labels(raw)


def count_labels(raw: DataFrame, columns: Sequence[str] = LABELS) -> DataFrame:
    """Compute the exact distinct count of each label column before and after cleaning.

    Raw values are deduplicated first, so cleaning runs once per distinct value instead of once per row.
    """
    columns = get_present_columns(raw, columns)
    counts = (
        raw.unpivot([], columns, "column_name", "value")
        .filter(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(
            F.count("*").alias("distinct_before"),
            F.count_distinct(label("value")).alias("distinct_after"),
        )
    )
    column_names = raw.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(columns)).alias("column_name")
    )
    return column_names.join(counts, "column_name", "left").fillna(0)


def find_unmatched_countries(grants: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Count grants per single-country label missing from the lookup. Lookup rows with a null code still match."""
    counts = (
        grants.filter(~F.col(COUNTRY).contains(";"))
        .groupBy(COUNTRY)
        .agg(F.count("*").alias("grant_count"))
    )
    return counts.join(country_codes, COUNTRY, "left_anti")


def unmatched_countries(spark: SparkSession, folder: str) -> DataFrame:
    """List the recipient names missing from the country lookup, numbered in code point order for review."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    return number_unmatched(clean_grants(raw), country_codes)


def number_unmatched(grants: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Return the output of `find_unmatched_countries` with a `position` row number in code point order."""
    numbered = add_row_number(
        find_unmatched_countries(grants, country_codes), [COUNTRY]
    )
    return numbered.withColumn("position", F.col("position").cast("int"))


def thematic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count screened grants and grants scoring exactly 0 or 1, and report the mean thematic score."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = thematic_score(raw)
    return figures.build_report(grants, figures.thematic_scores())


def gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the grants whose disbursement is below, above and equal to their commitment."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = commitment_gap(raw)
    return figures.build_report(grants, figures.commitment_gaps())


def index_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Break down all grants and funding by adequacy index outcome: included, or the reason for exclusion."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = map_country_iso3(clean_grants(raw), country_codes)
    return totals_by_outcome(aggregate_cells_by_outcome(grants))


def totals_by_outcome(cells: DataFrame) -> DataFrame:
    """Roll up the output of `aggregate_cells_by_outcome` to grant count and funding per eligibility outcome."""
    return roll_up_totals(cells.groupBy("outcome")).select(
        "outcome", "grant_count", "funding"
    )
