"""Funding overview queries: KPIs, geographic breakdowns, trends and pre-aggregated dashboard totals."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.numbers import safe_divide
from almoner.functions.text import pieces
from almoner.operators import cleaning
from almoner.operators.cleaning import clean_grants, coerce_numeric, drop_null_rows
from almoner.operators.enrichment import map_country_iso3
from almoner.operators.joins import join_lookup
from almoner.operators.profiles import collect_categories
from almoner.operators.tagging import assign_goals
from almoner.operators.totals import (
    roll_up_totals,
    aggregate_funding,
    funding_share_within,
)
from almoner.schema import (
    AMOUNT,
    CODE_LEVELS,
    COUNTRY,
    DONOR,
    GOALS,
    ISO3,
    MACRO_REGION,
    MARKERS,
    SECTOR,
    YEAR,
)
from almoner.sources.lookups import read_lookup
from almoner.sources.workspace import Workspace

# Dashboard filter columns, keyed by their one-letter code in `grouped_by`.
CUBE_DIMENSIONS = {"y": YEAR, "r": MACRO_REGION, "s": SECTOR, "d": DONOR}

# Default dashboard filter values.
DEFAULT_YEARS = (2021, 2022, 2023)
DEFAULT_REGIONS = ("Kessamar", "Thalune", "Veldara")
DEFAULT_SECTORS = ("Clinics and Care", "Schooling", "Civic Life")


def filter_grants(
    spark: SparkSession,
    folder: str,
    years: Collection[int] | None = DEFAULT_YEARS,
    regions: Collection[str] | None = DEFAULT_REGIONS,
    sectors: Collection[str] | None = DEFAULT_SECTORS,
    donors: Collection[str] | None = None,
) -> DataFrame:
    """Return the grants that match the dashboard filters. Pass None to disable a filter."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = cleaning.filter_grants(
        clean_grants(raw), years=years, regions=regions, sectors=sectors, donors=donors
    )
    return grants.select("row_id", YEAR, MACRO_REGION, COUNTRY, SECTOR, DONOR, AMOUNT)


def funding_kpis(spark: SparkSession, folder: str, **filters: Collection) -> DataFrame:
    """Compute the dashboard KPIs: total funding, grant, donor, country and goal counts, and the year range."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    grants = cleaning.filter_grants(clean_grants(raw), **filters)
    grants = map_country_iso3(grants, country_codes)
    grants = assign_goals(grants, goal_maps)
    return headline_metrics(grants)


def headline_metrics(grants: DataFrame) -> DataFrame:
    """Aggregate funding, grant count, year range and distinct counts of donors, country labels, codes and goals."""
    goal_bitmask = F.aggregate(
        GOALS,
        F.lit(0),
        lambda acc, goal: acc + F.call_function("shiftleft", F.lit(1), goal),
    )
    return aggregate_funding(
        grants.withColumn("goal_bits", goal_bitmask),
        donor_count=F.count_distinct(DONOR),
        country_label_count=F.count_distinct(COUNTRY),
        country_code_count=F.count_distinct(ISO3),
        goal_count=F.coalesce(F.bit_count(F.bit_or("goal_bits")), F.lit(0)).cast(
            "bigint"
        ),
        first_year=F.min(YEAR),
        last_year=F.max(YEAR),
    )


def funding_map(
    spark: SparkSession, folder: str, level: str = ISO3, **filters: Collection
) -> DataFrame:
    """Aggregate funding, grant count and donor count by country code or another geographic column."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = cleaning.filter_grants(clean_grants(raw), **filters)
    grants = map_country_iso3(grants, country_codes)
    return funding_by_geography(grants, level)


def funding_by_geography(grants: DataFrame, level: str = ISO3) -> DataFrame:
    """Aggregate funding, grant count and donor count by a geographic column, excluding rows where it is null."""
    return aggregate_funding(
        drop_null_rows(grants, [level]), level, donor_count=F.count_distinct(DONOR)
    )


def geography_drilldown(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Roll up totals at the 'world', 'macro', 'region' and 'country' levels. Each level covers every grant."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = cleaning.filter_grants(clean_grants(raw), **filters)

    geo_cols = (MACRO_REGION, "region", COUNTRY)
    level = F.get(
        F.lit(["country", "region", "macro", "world"]), F.bit_count(F.grouping_id())
    )
    subtotals = roll_up_totals(
        _add_zero_row(aggregate_funding(grants, *geo_cols)).rollup(*geo_cols),
        level=level,
    )
    non_empty = subtotals.filter(
        (F.col("grant_count") > 0) | (F.col("level") == "world")
    )
    return non_empty.select("level", *geo_cols, "funding", "grant_count")


def sector_trend(spark: SparkSession, folder: str, **filters: Collection) -> DataFrame:
    """Return filtered funding by year and sector, with each sector's share of the yearly total."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = cleaning.filter_grants(clean_grants(raw), **filters)
    return funding_by_year_and_sector(grants)


def funding_by_year_and_sector(grants: DataFrame) -> DataFrame:
    """Aggregate funding by year and sector, and add each sector's share of the yearly total."""
    totals = aggregate_funding(drop_null_rows(grants, [YEAR]), YEAR, SECTOR)
    return totals.withColumn("year_share", funding_share_within(YEAR))


def yearly_funding(grants: DataFrame) -> DataFrame:
    """Aggregate funding and grant count by year, excluding pooled rows and unparseable years."""
    return aggregate_funding(drop_null_rows(grants, [YEAR]), YEAR)


def annotate_timeline(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Return yearly funding annotated with each year's world events."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    timeline_events = read_lookup(spark, folder, "timeline_events")
    grants = cleaning.filter_grants(clean_grants(raw), **filters)
    return add_yearly_events(yearly_funding(grants), timeline_events)


def add_yearly_events(time_series: DataFrame, events: DataFrame) -> DataFrame:
    """Left join event labels and categories to a yearly series, concatenated per year to avoid join fan-out."""
    sorted_events = F.sort_array(
        F.collect_list(F.struct("event_label", "event_category"))
    )
    yearly_events = events.groupBy(F.col("year").alias(YEAR)).agg(
        F.array_join(sorted_events["event_label"], " | ").alias("event_labels"),
        F.array_join(sorted_events["event_category"], " | ").alias("event_categories"),
    )
    return time_series.join(yearly_events, YEAR, "left")


def explorer_cube(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a cube of funding, grant count and distinct country count for all 16 dashboard filter combinations.

    `grouped_by` has a letter for each grouped dimension and '-' for each rolled-up one. Countries are encoded
    as bitmaps with one bit per code in the lookup, so distinct counts roll up exactly. Grants are
    pre-aggregated to the finest grain, so the cube expands only the aggregated rows.
    """
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = clean_grants(raw)

    iso3_codes = collect_categories(country_codes, ISO3)
    bitmaps = {}
    for start in range(0, len(iso3_codes), 64):
        position = F.array_position(
            F.lit(iso3_codes[start : start + 64]), F.col(ISO3)
        ).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position - 1)
        bitmaps[f"countries_{start}"] = F.when(position > 0, bit)
    with_bitmaps = join_lookup(
        grants,
        F.col(COUNTRY),
        country_codes.withColumns(bitmaps).select(COUNTRY, *bitmaps),
    )

    dimensions = CUBE_DIMENSIONS.values()
    cells = _add_zero_row(
        aggregate_funding(
            with_bitmaps, *dimensions, **{name: F.bit_or(name) for name in bitmaps}
        )
    )
    group_flags = (
        F.when(F.grouping(name) == 0, letter).otherwise("-")
        for letter, name in CUBE_DIMENSIONS.items()
    )
    zero = F.lit(0).cast("bigint")
    country_count = sum(
        (F.coalesce(F.bit_count(F.bit_or(name)), zero) for name in bitmaps), zero
    )
    cube = roll_up_totals(
        cells.cube(*dimensions),
        grouped_by=F.concat(*group_flags),
        country_count=country_count,
    )
    non_empty = cube.filter(
        (F.col("grant_count") > 0) | (F.col("grouped_by") == "----")
    )
    totals = non_empty.select(
        "grouped_by", *dimensions, "funding", "grant_count", "country_count"
    )
    return Workspace.for_job(spark, "explorer_cube", output).store(
        "explorer_cube", totals
    )


def multi_country_allocation(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Aggregate funding by country code, allocating each grant equally among its recipient countries.

    Unmatched recipients are grouped under a null code, so the rows sum to total disbursements. Grants are
    pre-aggregated by recipient list, so each distinct list is split only once.
    """
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = cleaning.filter_grants(clean_grants(raw), **filters)

    list_totals = aggregate_funding(
        drop_null_rows(grants, [AMOUNT]), COUNTRY
    ).withColumn("listed", pieces(COUNTRY))
    recipients = list_totals.select(
        "funding",
        "grant_count",
        F.greatest(F.size("listed"), F.lit(1)).alias("recipients"),
        F.explode_outer("listed").alias(COUNTRY),
    )
    by_recipient_count = roll_up_totals(
        map_country_iso3(recipients, country_codes).groupBy(ISO3, "recipients")
    )
    is_shared = F.col("recipients") > 1
    allocation = safe_divide("funding", "recipients")
    return by_recipient_count.groupBy(ISO3).agg(
        F.sum(F.when(is_shared, 0).otherwise(allocation)).alias("direct_funding"),
        F.sum(F.when(is_shared, allocation).otherwise(0)).alias("shared_funding"),
        F.sum(F.when(is_shared, F.col("grant_count")).otherwise(0)).alias(
            "shared_count"
        ),
    )


def thematic_funding(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Aggregate grant count and funding by year, marker and aim. 'not_screened' (null) is distinct from 'none' (0)."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = cleaning.filter_grants(clean_grants(raw), **filters)

    def classify_aim(marker: Column) -> Column:
        return (
            F.when(marker.isNull(), "not_screened")
            .when(marker == 0, "none")
            .when(marker == 1, "significant")
            .when(marker == 2, "principal")
            .otherwise("out_of_range")
        )

    with_year = coerce_numeric(drop_null_rows(grants, [YEAR]), MARKERS)
    by_aims = aggregate_funding(
        with_year,
        YEAR,
        *(classify_aim(F.col(marker)).alias(marker) for marker in MARKERS),
    )
    by_marker = by_aims.unpivot(
        [YEAR, "funding", "grant_count"], list(MARKERS), "marker", "aim"
    )
    totals = roll_up_totals(by_marker.groupBy(YEAR, "marker", "aim"))
    return totals.select(YEAR, "marker", "aim", "grant_count", "funding")


def _add_zero_row(totals: DataFrame) -> DataFrame:
    """Append a row of zeros, because Spark's rollup and cube return no grand total for empty input."""
    zero_row = totals.sparkSession.range(0, 1, 1, 1).select(
        F.lit(0).alias("funding"), F.lit(0).alias("grant_count")
    )
    return totals.unionByName(zero_row, allowMissingColumns=True)
