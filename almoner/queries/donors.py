"""Donor reports: funding totals, allocation and reliability.

Donor cardinality grows with the data and the donor key can be heavily skewed, so every report
pre-aggregates the grants before any per-donor analysis. Spelling variants of a name are not merged.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.goals import declared_goals
from almoner.functions.money import add_amounts_exact, exact_sum
from almoner.functions.numbers import parse_number, safe_divide
from almoner.operators.adequacy import add_margins_by_join, location_quotient
from almoner.operators.cleaning import (
    clean_grants,
    drop_null_rows,
    filter_grants,
    filter_paid_grants,
)
from almoner.operators.enrichment import map_country_iso3
from almoner.operators.neighbours import nearest_neighbours
from almoner.operators.ordering import weighted_median, add_running_total
from almoner.operators.totals import (
    roll_up_totals,
    aggregate_funding,
    top_name_by,
    funding_share_within,
)
from almoner.schema import (
    AMOUNT,
    CHANNEL,
    COMMITMENT,
    COUNTRY,
    DONOR,
    ISO3,
    MARKERS,
    SECTOR,
    SUBSECTOR,
    YEAR,
)
from almoner.sources.lookups import read_lookup
from almoner.sources.scratch import materialize


def top_donors(
    spark: SparkSession, folder: str, count: int = 10, **filters: Collection
) -> DataFrame:
    """Return the top donors by funding, with their share of total funding."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = filter_grants(clean_grants(raw), **filters)
    return rank_donors(grants, count)


def rank_donors(grants: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` donors by funding, ties broken by name. Shares are of all funding, null donors included."""
    # Sort the grand total first so it is collected with the top donors and one scan yields both.
    is_total = F.col("is_total")
    totals = roll_up_totals(
        aggregate_funding(grants, DONOR).rollup(DONOR), is_total=F.grouping(DONOR) == 1
    )
    sorted_totals = totals.filter(is_total | F.col(DONOR).isNotNull()).orderBy(
        ~is_total, F.desc("funding"), DONOR
    )
    sorted_rows = F.sort_array(
        F.collect_list(
            F.struct(~is_total, -F.col("funding"), DONOR, "funding", "grant_count")
        )
    )
    collected = sorted_totals.limit(count + 1).agg(sorted_rows.alias("rows"))
    ranked = collected.select(
        "rows", F.posexplode("rows").alias("position", "donor")
    ).filter(F.col("position") > 0)
    return ranked.select(
        "position",
        f"donor.{DONOR}",
        "donor.funding",
        "donor.grant_count",
        safe_divide(F.col("donor.funding"), F.col("rows")[0]["funding"]).alias(
            "funding_share"
        ),
    )


def donor_profile(spark: SparkSession, folder: str, **filters: Collection) -> DataFrame:
    """Return each donor's funding, reach, active years, home country and top sector."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = filter_grants(clean_grants(raw), **filters)
    grants = map_country_iso3(grants, country_codes)
    return profile_donors(grants)


def profile_donors(grants: DataFrame) -> DataFrame:
    """Compute each donor's funding, reach, active years, median grant, most frequent home country and top sector.

    The grants are scanned once, using a grouping set for the donor and each of four dimensions.
    """
    dimensions = (SECTOR, ISO3, "donor_country", AMOUNT)
    donor_grants = drop_null_rows(grants, [DONOR]).select(
        DONOR, YEAR, *dimensions, F.col(AMOUNT).alias("paid")
    )
    counts = materialize(
        donor_grants.groupingSets(
            [(DONOR, dimension) for dimension in dimensions], DONOR, *dimensions
        ).agg(
            exact_sum("paid").alias("funding"),
            F.count("*").alias("grant_count"),
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
            (F.grouping(SECTOR) == 0).alias("by_sector"),
        )
    )
    # Each grouping set covers all of a donor's grants, and its dimension is null in the other three sets.
    donor_stats = counts.groupBy(DONOR).agg(
        exact_sum(F.when(F.col("by_sector"), F.col("funding"))).alias("funding"),
        F.sum(F.when(F.col("by_sector"), F.col("grant_count"))).alias("grant_count"),
        F.count(ISO3).alias("country_count"),
        F.count(SECTOR).alias("sector_count"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        top_name_by("donor_country", "grant_count").alias("donor_country"),
        top_name_by(SECTOR, "funding").alias("top_sector"),
    )
    median = weighted_median(counts, [DONOR], AMOUNT, "grant_count").withColumnRenamed(
        AMOUNT, "median_grant"
    )
    profile = donor_stats.join(median, DONOR, "left")
    return profile.select(
        DONOR,
        "funding",
        "grant_count",
        "country_count",
        "sector_count",
        "first_year",
        "last_year",
        "median_grant",
        "donor_country",
        "top_sector",
    )


def donor_search(
    spark: SparkSession, folder: str, text: str = "FUNDACIÓN", **filters: Collection
) -> DataFrame:
    """Return donors whose name contains `text` (case-insensitive), with their overall rank; ties share a rank."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = filter_grants(clean_grants(raw), **filters)

    totals = materialize(aggregate_funding(drop_null_rows(grants, [DONOR]), DONOR))
    cumulative_counts = add_running_total(
        totals.groupBy("funding").count(), [F.desc("funding")], "count"
    )
    ranks = cumulative_counts.select(
        "funding", (F.col("weight_before") + 1).alias("overall_rank")
    )
    matches = totals.filter(F.lower(DONOR).contains(text.lower()))
    return matches.join(ranks, "funding").select(
        DONOR, "funding", "grant_count", "overall_rank"
    )


def donor_sector_mix(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Return each donor's funding by sector."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = filter_grants(clean_grants(raw), **filters)
    return funding_by_donor_and_sector(grants)


def funding_by_donor_and_sector(grants: DataFrame) -> DataFrame:
    """Aggregate funding by donor and sector, with each sector's share of the donor's total."""
    totals = aggregate_funding(drop_null_rows(grants, [DONOR]), DONOR, SECTOR)
    return totals.withColumn("donor_share", funding_share_within(DONOR))


def donor_trend(spark: SparkSession, folder: str, **filters: Collection) -> DataFrame:
    """Return each donor's funding by year, with the year-over-year change and a running total."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = filter_grants(clean_grants(raw), **filters)
    return funding_by_donor_and_year(grants)


def funding_by_donor_and_year(grants: DataFrame) -> DataFrame:
    """Aggregate funding by donor and year, with the change from the previous calendar year and a running total."""
    donor_window = Window.partitionBy(DONOR).orderBy(YEAR)
    is_consecutive = F.lag(YEAR).over(donor_window) + 1 == F.col(YEAR)
    trend_columns = {
        "funding_change": F.when(
            is_consecutive,
            add_amounts_exact("funding", -F.lag("funding").over(donor_window)),
        ),
        "cumulative_funding": exact_sum("funding", over=donor_window),
    }
    return aggregate_funding(
        drop_null_rows(grants, [DONOR, YEAR]), DONOR, YEAR
    ).withColumns(trend_columns)


def donor_retention(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Count new, retained and returning donors per country code and year.

    `leaving_donors` counts donors with no grant in that country the next year. Metrics that cannot be
    determined are null: new donors in the earliest year, and churn when the next year has no grants at all.
    Because the metrics depend on other years, the `years` filter is applied to the result, not the input.
    """
    years = filters.pop("years", None)
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = filter_grants(clean_grants(raw), **filters)
    grants = map_country_iso3(grants, country_codes)

    keys = (ISO3, DONOR, YEAR)
    donor_window = Window.partitionBy(ISO3, DONOR).orderBy(YEAR)
    year = F.col(YEAR).cast("bigint")
    years_since_prev = F.col("since")
    years_until_next = F.col("until")
    donor_years = aggregate_funding(drop_null_rows(grants, keys), *keys).withColumns(
        {
            "since": year - F.lag(YEAR).over(donor_window),
            "until": F.lead(YEAR).over(donor_window) - year,
        }
    )
    is_leaving = ~years_until_next.eqNullSafe(1)
    report = donor_years.groupBy(ISO3, YEAR).agg(
        F.count_if(years_since_prev.isNull()).alias("new_donors"),
        F.count_if(years_since_prev == 1).alias("staying_donors"),
        F.count_if(years_since_prev > 1).alias("returning_donors"),
        F.count_if(is_leaving).alias("leaving_donors"),
        exact_sum("funding").alias("funding"),
        exact_sum(F.when(is_leaving, F.col("funding"))).alias("leaving_funding"),
    )
    # Unpartitioned windows are safe here: the report has at most one row per lookup country code and year.
    year_window = Window.orderBy(year)
    has_history = F.rank().over(year_window) > 1
    has_next_year = F.count("*").over(year_window.rangeBetween(1, 1)) > 0
    conditions = {
        "new_donors": has_history,
        "leaving_donors": has_next_year,
        "leaving_funding": has_next_year,
    }
    report = report.withColumns(
        {name: F.when(condition, F.col(name)) for name, condition in conditions.items()}
    )
    return filter_grants(report, years)


def donor_flows(spark: SparkSession, folder: str, **filters: Collection) -> DataFrame:
    """Return funding from each donor to each recipient, for the flow diagram."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = filter_grants(clean_grants(raw), **filters)
    return funding_by_donor_and_recipient(grants)


def funding_by_donor_and_recipient(grants: DataFrame) -> DataFrame:
    """Aggregate funding and grant counts by donor and recipient label."""
    return aggregate_funding(drop_null_rows(grants, [DONOR, COUNTRY]), DONOR, COUNTRY)


def donor_delivery(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Compare each donor's commitments and disbursements where both are known. Overpayments do not offset `outstanding`."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = filter_grants(clean_grants(raw), **filters)

    is_underpaid = F.col(COMMITMENT) > F.col(AMOUNT)
    totals = (
        drop_null_rows(grants, [DONOR, COMMITMENT, AMOUNT])
        .groupBy(DONOR)
        .agg(
            F.count("*").alias("grant_count"),
            F.count_if(is_underpaid).alias("under_delivered"),
            exact_sum(COMMITMENT).alias("committed"),
            exact_sum(AMOUNT).alias("disbursed"),
            exact_sum(
                F.when(is_underpaid, F.col(COMMITMENT)),
                F.when(is_underpaid, -F.col(AMOUNT)),
            ).alias("outstanding"),
        )
    )
    delivery_rate = F.when(
        F.col("committed") > 0, safe_divide("disbursed", "committed")
    )
    return totals.withColumn("delivery_rate", delivery_rate)


def donor_concentration(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Measure donor concentration per country and year, among donors with positive funding.

    `concentration` is the Herfindahl-Hirschman index (the sum of squared donor shares), and
    `donors_for_half` is the minimum number of donors that account for half of the funding.
    """
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = filter_grants(clean_grants(raw), **filters)
    grants = map_country_iso3(grants, country_codes)

    keys = (YEAR, ISO3)
    donor_totals = aggregate_funding(
        drop_null_rows(grants, [*keys, DONOR]), *keys, DONOR
    ).filter(F.col("funding") > 0)
    ranked = add_running_total(
        donor_totals.drop("grant_count"), [F.desc("funding"), DONOR], "funding", keys
    )
    share = safe_divide("funding", "weight_total")
    preceding_funding = F.col("weight_before")
    return ranked.groupBy(*keys).agg(
        F.count("*").alias("donor_count"),
        exact_sum("funding").alias("funding"),
        F.sum(share * share).alias("concentration"),
        F.max(F.when(preceding_funding == 0, F.col(DONOR))).alias("top_donor"),
        F.max(share).alias("top_share"),
        F.count_if(preceding_funding + preceding_funding < F.col("weight_total")).alias(
            "donors_for_half"
        ),
    )


def donor_specialization(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Compute each donor's yearly location quotient by subsector; values above 1 indicate specialization."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = filter_grants(clean_grants(raw), **filters)

    keys = (YEAR, DONOR, SUBSECTOR)
    cells = aggregate_funding(drop_null_rows(grants, [*keys, AMOUNT]), *keys)
    return add_margins_by_join(cells, DONOR, SUBSECTOR).select(
        *keys,
        F.col("funding").alias("cell_funding"),
        F.col("entity_total").alias("donor_funding"),
        F.col("category_total").alias("subsector_funding"),
        F.col("period_total").alias("year_funding"),
        location_quotient().alias("specialization"),
    )


def donor_reporting_quality(
    spark: SparkSession, folder: str, **filters: Collection
) -> DataFrame:
    """Count the grants that report goals, a commitment, a duration, a channel and markers, per donor and year."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = filter_grants(clean_grants(raw), **filters)

    is_screened = F.exists(
        F.array(*MARKERS).cast("array<string>"),
        lambda marker: parse_number(marker).isNotNull(),
    )
    return (
        drop_null_rows(grants, [DONOR])
        .groupBy(DONOR, YEAR)
        .agg(
            F.count("*").alias("grant_count"),
            F.count_if(F.size(declared_goals()) > 0).alias("with_goals"),
            F.count(COMMITMENT).alias("with_commitment"),
            F.count("duration_years").alias("with_duration"),
            F.count(CHANNEL).alias("with_channel"),
            F.count_if(is_screened).alias("screened"),
            F.max("reported_at").alias("last_reported"),
        )
    )


def similar_donors(
    spark: SparkSession, folder: str, count: int = 5, **filters: Collection
) -> DataFrame:
    """Find each donor's nearest neighbours by cosine similarity of funding per country and sector."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = filter_grants(clean_grants(raw), **filters)
    grants = map_country_iso3(grants, country_codes)

    portfolios = (
        filter_paid_grants(grants, [DONOR, ISO3, SECTOR])
        .groupBy(DONOR, F.xxhash64(ISO3, SECTOR))
        .agg(F.sum(AMOUNT))
    )
    features = portfolios.toDF("item", "feature", "weight")
    return nearest_neighbours(features, count).select(
        F.col("item").alias(DONOR), "peer", "position", "similarity"
    )
