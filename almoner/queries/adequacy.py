"""Adequacy index queries, including funding shortfalls and budget allocation.

Window partitions here hold at most one year's cells, bounded by the number of coded countries times sectors.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.money import ONE_DOLLAR, add_amounts_exact
from almoner.functions.numbers import safe_divide
from almoner.operators.adequacy import (
    OVER_SERVED_THRESHOLD,
    UNDER_SERVED_THRESHOLD,
    compute_adequacy_index,
    aggregate_cells_by_outcome,
    filter_eligible_grants,
    compute_index_from_raw,
    country_if_coded,
    location_quotient,
    add_margins_by_window,
)
from almoner.operators.cleaning import clean_grants, drop_null_rows
from almoner.operators.enrichment import map_country_iso3
from almoner.operators.ordering import top_n_per_group
from almoner.operators.revisions import apply_revisions
from almoner.operators.tagging import assign_goals, explode_goals
from almoner.operators.totals import roll_up_totals, aggregate_funding, top_name_by
from almoner.schema import CODE_LEVELS, COUNTRY, DONOR, GOAL, ISO3, SECTOR, YEAR
from almoner.sources.lookups import read_lookup
from almoner.sources.scratch import materialize


def score_band(score_column: str = "fai_score") -> Column:
    """Classify a score as 'under_served', 'between' or 'over_served'; null if the score is null."""
    score = F.col(score_column)
    return (
        F.when(score <= UNDER_SERVED_THRESHOLD, "under_served")
        .when(score > OVER_SERVED_THRESHOLD, "over_served")
        .when(score.isNotNull(), "between")
    )


def adequacy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the index in one row: cell counts per band, the median score and the highest burden."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    index = compute_adequacy_index(map_country_iso3(clean_grants(raw), country_codes))
    return summarize_index(index)


def summarize_index(index: DataFrame) -> DataFrame:
    """Summarize an index in one row: cell counts per band, the median score and the cell with the highest burden."""
    burden = F.col("burden_score")
    max_burden_cell = F.min(
        F.when(burden.isNotNull(), F.struct(-burden, YEAR, COUNTRY, SECTOR))
    )
    return index.agg(
        F.count("*").alias("cell_count"),
        F.count_if(F.col("fai_score").isNull()).alias("null_cells"),
        F.count_if(score_band() == "under_served").alias("under_served"),
        F.count_if(score_band() == "over_served").alias("over_served"),
        F.median("fai_score").alias("median_fai"),
        F.max(burden).alias("max_burden"),
        max_burden_cell[YEAR].alias("max_year"),
        max_burden_cell[COUNTRY].alias("max_country"),
        max_burden_cell[SECTOR].alias("max_sector"),
    )


def adequacy_view(
    spark: SparkSession,
    folder: str,
    year: int | None = 2023,
    sector: str | None = "Clinics and Care",
) -> DataFrame:
    """Return the scored cells of one year and sector, for the map and dot plot. Pass None to skip a filter."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    index = compute_adequacy_index(map_country_iso3(clean_grants(raw), country_codes))
    return scored_cells(index, year, sector)


def scored_cells(
    index: DataFrame, year: int | None = None, sector: str | None = None
) -> DataFrame:
    """Return the scored cells with their band. Filtering by year or sector does not affect the scores."""
    cells = drop_null_rows(index, ["fai_score"])
    for column, filter_value in ((YEAR, year), (SECTOR, sector)):
        if filter_value is not None:
            cells = cells.filter(F.col(column) == filter_value)
    measures = ("fai_score", "burden_score", "cs_funding", "grant_count")
    return cells.select(
        YEAR, COUNTRY, ISO3, SECTOR, *measures, score_band().alias("band")
    )


def adequacy_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 'country', 'sector' and 'year' totals of eligible grants, including countries without a code."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    return margin_totals(clean_grants(raw))


def margin_totals(grants: DataFrame) -> DataFrame:
    """Return yearly funding and counts of eligible grants by country, by sector and overall. Expects cleaned grants."""
    cells = aggregate_funding(filter_eligible_grants(grants), YEAR, COUNTRY, SECTOR)
    level = (
        F.when(F.grouping(COUNTRY) == 0, "country")
        .when(F.grouping(SECTOR) == 0, "sector")
        .otherwise("year")
    )
    margins = cells.groupingSets(
        [(YEAR, COUNTRY), (YEAR, SECTOR), (YEAR,)], YEAR, COUNTRY, SECTOR
    )
    return roll_up_totals(margins, level=level).select(
        "level", YEAR, COUNTRY, SECTOR, "funding", "grant_count"
    )


def highest_burden(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the most under-served cells per year, breaking ties by country, then sector."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    index = compute_adequacy_index(map_country_iso3(clean_grants(raw), country_codes))
    return get_highest_burden_cells(index, count)


def get_highest_burden_cells(index: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` cells per year by burden score, with their rank in `position`."""
    sort_keys = [F.desc("burden_score"), COUNTRY, SECTOR]
    ranked = top_n_per_group(
        drop_null_rows(index, ["burden_score"]), [YEAR], sort_keys, count
    )
    measures = ("burden_score", "fai_score", "cs_funding", "grant_count")
    return ranked.select(YEAR, "position", COUNTRY, ISO3, SECTOR, *measures)


def goal_adequacy_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unrounded index by goal instead of sector. A grant counts in full under each of its goals."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    goal_maps = {
        level: read_lookup(spark, folder, f"{level}_goals") for level in CODE_LEVELS
    }
    grants = map_country_iso3(clean_grants(raw), country_codes)
    grants = assign_goals(grants, goal_maps)

    cells = add_margins_by_window(
        aggregate_cells_by_outcome(explode_goals(grants), GOAL), COUNTRY, GOAL
    )
    return drop_null_rows(cells, [ISO3]).select(
        YEAR,
        COUNTRY,
        ISO3,
        GOAL,
        F.col("funding").alias("cell_funding"),
        F.col("entity_total").alias("country_funding"),
        F.col("category_total").alias("goal_funding"),
        F.col("period_total").alias("year_funding"),
        location_quotient().alias("adequacy"),
        "grant_count",
    )


def expected_funding(grants: DataFrame) -> DataFrame:
    """Compute the funding each coded country would get per sector at a score of 1, including unfunded cells.

    Only covers years, countries and sectors with positive totals.
    """
    cells = materialize(
        add_margins_by_window(aggregate_cells_by_outcome(grants), COUNTRY, SECTOR)
    )
    coded_cells = cells.filter(
        F.col(ISO3).isNotNull() & (F.least("entity_total", "period_total") > 0)
    )
    countries = coded_cells.select(
        YEAR, COUNTRY, ISO3, "entity_total", "period_total"
    ).distinct()
    sectors = (
        cells.filter(F.col("category_total") > 0)
        .select(YEAR, SECTOR, "category_total")
        .distinct()
    )
    join_keys = [YEAR, COUNTRY, SECTOR]
    actual_funding = F.col("funding")
    grid = countries.join(sectors, YEAR).join(
        cells.select(*join_keys, "funding"), join_keys, "left"
    )
    return grid.select(
        YEAR,
        COUNTRY,
        ISO3,
        SECTOR,
        safe_divide(
            F.col("entity_total") * F.col("category_total"), "period_total"
        ).alias("expected_funding"),
        F.coalesce(actual_funding, F.lit(0.0)).alias("cs_funding"),
        actual_funding.isNull().alias("unfunded"),
        F.col("period_total").alias("g_funding"),
    )


def funding_shortfalls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells funded below expectation and their shortfall. `unfunded` cells have no row in the index."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = map_country_iso3(clean_grants(raw), country_codes)

    cells = expected_funding(grants).withColumn(
        "shortfall", F.col("expected_funding") - F.col("cs_funding")
    )
    measures = ("expected_funding", "cs_funding", "shortfall", "unfunded")
    return cells.filter(F.col("shortfall") > ONE_DOLLAR).select(
        YEAR, COUNTRY, ISO3, SECTOR, *measures
    )


def next_dollar_allocation(
    spark: SparkSession, folder: str, budget_share: float = 0.1
) -> DataFrame:
    """Allocate additional funding to the lowest-scoring cells first."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = map_country_iso3(clean_grants(raw), country_codes)
    return allocate_budget(grants, budget_share)


def allocate_budget(grants: DataFrame, budget_share: float) -> DataFrame:
    """Allocate a budget, given as a share of each year's funding, to the lowest-scoring cells by water-filling.

    Spending the budget on only the k lowest-scoring cells raises their score to (budget + their funding) /
    their expected funding. The achievable floor is the minimum of these levels over all k.
    """
    funding = F.col("cs_funding")
    expected = F.col("expected_funding")
    year_window = Window.partitionBy(YEAR)
    score_window = year_window.orderBy(safe_divide(funding, expected), COUNTRY, SECTOR)
    budget = budget_share * F.col("g_funding")
    level = safe_divide(
        budget + F.sum(funding).over(score_window), F.sum(expected).over(score_window)
    )
    return (
        expected_funding(grants)
        .withColumn("level", level)
        .withColumn("floor_level", F.min("level").over(year_window))
        .withColumn("top_up", F.col("floor_level") * expected - funding)
        .filter(F.col("top_up") > ONE_DOLLAR)
        .select(
            YEAR,
            COUNTRY,
            SECTOR,
            "cs_funding",
            "expected_funding",
            "floor_level",
            "top_up",
        )
    )


def underserved_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run of consecutive under-served years per country and sector, with the following year's score."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    index = compute_adequacy_index(map_country_iso3(clean_grants(raw), country_codes))

    series_window = Window.partitionBy(COUNTRY, SECTOR).orderBy(YEAR)
    year = F.col(YEAR).cast("bigint")
    next_score = F.when(
        F.lead(YEAR).over(series_window) == year + 1,
        F.lead("fai_score").over(series_window),
    )
    return (
        index.withColumn("next_fai", next_score)
        .filter(F.col("fai_score") <= UNDER_SERVED_THRESHOLD)
        .withColumn("spell", year - F.row_number().over(series_window))
        .groupBy(COUNTRY, SECTOR, "spell")
        .agg(
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
            F.count("*").cast("int").alias("year_count"),
            F.min("fai_score").alias("lowest_fai"),
            F.max_by("next_fai", YEAR).alias("next_fai"),
        )
        .drop("spell")
    )


def balanced_adequacy(spark: SparkSession, folder: str, sweeps: int = 20) -> DataFrame:
    """Rescore the funded cells against expected funding fitted over only each country's funded sectors.

    Expected funding comes from iterative proportional fitting: cells start equal, and each sweep scales them
    to the country totals and then to the sector totals. All sweeps reuse the same partitioning by year.
    """
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    index = compute_adequacy_index(map_country_iso3(clean_grants(raw), country_codes))

    margin_windows = {
        "country_target": Window.partitionBy(YEAR, COUNTRY),
        "sector_target": Window.partitionBy(YEAR, SECTOR),
    }
    cells = (
        index.filter(F.col("cs_funding") > 0)
        .select(
            YEAR, COUNTRY, SECTOR, "cs_funding", F.lit(1.0).alias("expected_funding")
        )
        .repartition(YEAR)
        .withColumns(
            {
                target: F.sum("cs_funding").over(window)
                for target, window in margin_windows.items()
            }
        )
    )
    expected = F.col("expected_funding")
    scaling_steps = [
        expected * F.try_divide(target, F.sum(expected).over(window))
        for target, window in margin_windows.items()
    ]
    for scaled in scaling_steps * sweeps:
        cells = cells.withColumn("expected_funding", scaled)
    return cells.drop(*margin_windows).withColumn(
        "balanced_score", safe_divide("cs_funding", expected)
    )


def revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the cells whose band the revisions would change, including cells that gain or lose a score."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    revisions = spark.read.parquet(f"{folder}/grant_revisions.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    index_before = compute_index_from_raw(raw, country_codes)
    index_after = compute_index_from_raw(apply_revisions(raw, revisions), country_codes)

    cell_keys = [YEAR, COUNTRY, SECTOR]
    bands_before, bands_after = (
        index.select(
            *cell_keys,
            F.col("fai_score").alias(f"fai_{suffix}"),
            score_band().alias(f"band_{suffix}"),
        )
        for index, suffix in ((index_before, "before"), (index_after, "after"))
    )
    return bands_before.join(bands_after, cell_keys, "full").filter(
        ~F.equal_null("band_before", "band_after")
    )


def donor_exit_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cell's unrounded score with and without its largest donor's funding to that cell.

    `at_risk` flags cells that only this donor keeps from being under-served. Cells without a score,
    or without a named donor whose funding is positive, are excluded.
    """
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = map_country_iso3(clean_grants(raw), country_codes)

    cell_keys = [YEAR, COUNTRY, ISO3, SECTOR]
    donor_totals = aggregate_funding(
        filter_eligible_grants(grants), YEAR, country_if_coded(), ISO3, SECTOR, DONOR
    )
    cells = roll_up_totals(
        donor_totals.groupBy(*cell_keys),
        top_donor=top_name_by(DONOR, "funding"),
        donor_funding=F.max(F.when(F.col(DONOR).isNotNull(), F.col("funding"))),
    )
    total_columns = ("funding", "entity_total", "category_total", "period_total")
    score = F.col("adequacy")
    score_without_donor = F.col("adequacy_without")
    report = (
        add_margins_by_window(cells, COUNTRY, SECTOR)
        .withColumns({"cs_funding": F.col("funding"), "adequacy": location_quotient()})
        .filter(
            F.col(ISO3).isNotNull() & score.isNotNull() & (F.col("donor_funding") > 0)
        )
        .withColumns(
            {
                column: add_amounts_exact(column, -F.col("donor_funding"))
                for column in total_columns
            }
        )
        .withColumn("adequacy_without", location_quotient())
        .withColumn(
            "at_risk",
            (score > UNDER_SERVED_THRESHOLD)
            & ~(score_without_donor > UNDER_SERVED_THRESHOLD).eqNullSafe(True),
        )
    )
    return report.select(
        *cell_keys,
        "top_donor",
        "donor_funding",
        "cs_funding",
        score,
        score_without_donor,
        "at_risk",
    )
