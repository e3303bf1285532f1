"""Row-level output of individual preparation steps, for tracing how values in the main table are derived."""

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.goals import format_goals
from almoner.operators import adequacy, cleaning, enrichment, tagging
from almoner.schema import (
    AMOUNT,
    CODE_LEVELS,
    COMMITMENT,
    COUNTRY,
    GOALS,
    ISO3,
    LABELS,
    MARKERS,
    POOLED,
    SECTOR,
    TARGETS,
    YEAR,
)
from almoner.sources.lookups import read_lookup


def coerce_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Cast both amount columns and the seven markers to numbers. Invalid values become null."""
    columns = (AMOUNT, COMMITMENT, *MARKERS)
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    return cleaning.coerce_numeric(raw.select("row_id", *columns), columns)


def parse_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each grant's free-text duration and its parsed value in whole years."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    return cleaning.duration_years(raw.select("row_id", "expected_duration"))


def flag_pooled_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return each grant's raw year, pooled-period flag and parsed year."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    return cleaning.flag_pooled_period(raw).select("row_id", "year", POOLED, YEAR)


def clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each grant's eight label columns after trimming."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    return cleaning.clean_labels(raw.select("row_id", *LABELS))


def assign_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each grant's targets and sector codes with its declared, inferred and resolved goals."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    with_candidate_goals = tagging.infer_goals(tagging.parse_goals(raw), goal_maps)
    grants = with_candidate_goals.withColumn(
        GOALS, tagging.resolve_goals("inferred_goals")
    )
    goal_cols = (
        format_goals(name).alias(name)
        for name in ("declared_goals", "inferred_goals", GOALS)
    )
    return grants.select("row_id", TARGETS, "subsector", "sector", *goal_cols)


def map_country_iso3(spark: SparkSession, folder: str) -> DataFrame:
    """Return each grant's cleaned recipient country and its ISO3 code."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = enrichment.map_country_iso3(cleaning.clean_grants(raw), country_codes)
    return grants.select("row_id", COUNTRY, ISO3)


def thematic_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each grant's markers and the thematic score computed from them."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    return enrichment.thematic_score(raw.select("row_id", *MARKERS))


def commitment_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each grant's commitment, disbursement and the difference between them."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    return enrichment.commitment_gap(raw.select("row_id", COMMITMENT, AMOUNT))


def eligible_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Return grants eligible for the adequacy index: those with a single year and country, a sector and an amount."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = enrichment.map_country_iso3(cleaning.clean_grants(raw), country_codes)
    return adequacy.filter_eligible_grants(grants).select(
        "row_id", YEAR, COUNTRY, ISO3, SECTOR, AMOUNT
    )
