"""Data quality audits that flag grants and names for manual review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.money import exact_sum
from almoner.functions.numbers import finite, safe_divide
from almoner.functions.rows import fingerprint
from almoner.functions.text import comparison_form
from almoner.operators.cleaning import clean_grants, drop_null_rows, filter_paid_grants
from almoner.operators.enrichment import map_country_iso3
from almoner.operators.graph import connected_components
from almoner.operators.joins import deduplicate_lookup
from almoner.operators.ordering import exact_quantiles, top_n_per_group
from almoner.operators.sampling import stratified_sample
from almoner.operators.spelling import fuzzy_join, find_single_edit_links
from almoner.operators.totals import aggregate_funding, top_name_by
from almoner.queries.quality import find_unmatched_countries
from almoner.schema import (
    AMOUNT,
    COUNTRY,
    DONOR,
    ISO3,
    LABELS,
    MACRO_REGION,
    SECTOR,
    TARGETS,
    YEAR,
    get_present_columns,
)
from almoner.sources.lookups import read_lookup
from almoner.sources.scratch import materialize


def repeated_grant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate ids in the raw grants: distinct rows, total funding, and the surplus from exact duplicates.

    Rows are compared by fingerprint to avoid shuffling their text columns.
    """
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")

    variants = (
        drop_null_rows(raw, ["row_id"])
        .select(
            "row_id",
            fingerprint(raw.schema).alias("variant"),
            finite(AMOUNT).alias(AMOUNT),
        )
        .groupBy("row_id", "variant", AMOUNT)
        .agg(F.count("*").alias("copies"), exact_sum().alias("paid"))
    )
    report = variants.groupBy("row_id").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        exact_sum("paid").alias("funding"),
        exact_sum("paid", -F.col(AMOUNT)).alias("surplus_funding"),
    )
    return report.filter(F.col("row_count") > 1)


def amount_outliers(spark: SparkSession, folder: str, spread: float = 1.5) -> DataFrame:
    """Return positive amounts that are 'high' or 'low' outliers for their sector, using log-scale IQR fences."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = clean_grants(raw)

    paid_grants = filter_paid_grants(grants, [SECTOR]).select(
        "row_id", DONOR, SECTOR, AMOUNT
    )
    quartiles = materialize(
        exact_quantiles(paid_grants, [SECTOR], AMOUNT, {"q1": 0.25, "q3": 0.75})
    )
    factor = F.pow(F.col("q3") / F.col("q1"), spread)
    fences = quartiles.withColumns(
        {"lowest": F.col("q1") / factor, "highest": F.col("q3") * factor}
    )
    outlier_side = F.when(F.col(AMOUNT) > F.col("highest"), "high").when(
        F.col(AMOUNT) < F.col("lowest"), "low"
    )
    flagged = paid_grants.join(fences, SECTOR).select(
        *paid_grants.columns, "q1", "q3", outlier_side.alias("side")
    )
    return flagged.filter(F.col("side").isNotNull())


def audit_sample(
    spark: SparkSession, folder: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample stratified by year and macro-region."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    return draw_audit_sample(clean_grants(raw), size, seed)


def draw_audit_sample(grants: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of grants for manual review, stratified by year and macro-region."""
    strata = [YEAR, MACRO_REGION]
    return stratified_sample(
        grants.select(*strata, "row_id", DONOR, TARGETS, AMOUNT), strata, size, seed
    )


def suggest_country_aliases(
    spark: SparkSession, folder: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest country lookup label for each misspelled or garbled recipient."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    return find_closest_country_labels(clean_grants(raw), country_codes, max_distance)


def find_closest_country_labels(
    grants: DataFrame, country_codes: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find each unmatched recipient's closest lookup label within `max_distance` edits, ignoring case; null if none."""
    unmatched = materialize(find_unmatched_countries(grants, country_codes))
    unmatched_names = unmatched.select(COUNTRY, F.lower(COUNTRY).alias("written"))
    lookup = deduplicate_lookup(country_codes.select(COUNTRY, ISO3))
    lookup_labels = lookup.select(
        F.col(COUNTRY).alias("suggestion"), ISO3, F.lower(COUNTRY).alias("listed")
    )
    matches = fuzzy_join(
        unmatched_names, "written", lookup_labels, "listed", max_distance
    )
    best_matches = top_n_per_group(matches, [COUNTRY], ["distance", "suggestion"], 1)
    return unmatched.join(
        best_matches.select(COUNTRY, "suggestion", ISO3, "distance"), COUNTRY, "left"
    )


def add_suggested_aliases(grants: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Extend the country lookup with each unmatched recipient that `find_closest_country_labels` resolves."""
    suggestions = drop_null_rows(
        find_closest_country_labels(grants, country_codes), ["suggestion"]
    )
    return country_codes.select(COUNTRY, ISO3).union(suggestions.select(COUNTRY, ISO3))


def donor_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster donor names that differ by case, whitespace or chains of single edits, under the most frequent name."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = clean_grants(raw)

    donor_counts = (
        drop_null_rows(grants, [DONOR])
        .groupBy(DONOR)
        .agg(F.count("*").alias("grant_count"))
    )
    names = materialize(
        donor_counts.withColumn("form", comparison_form(DONOR)).withColumn(
            "node", F.md5("form")
        )
    )
    components = connected_components(
        find_single_edit_links(names.select("form", "node").distinct(), "form", "node")
    )
    clustered = materialize(
        names.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    clusters = clustered.groupBy(F.col("component").alias("cluster")).agg(
        top_name_by(DONOR, "grant_count").alias("canonical_name"),
        F.count("*").alias("cluster_size"),
    )
    return clustered.join(clusters, F.equal_null("component", "cluster")).drop(
        "form", "node", "component", "cluster"
    )


def label_variants(
    spark: SparkSession, folder: str, columns: Sequence[str] = LABELS
) -> DataFrame:
    """Return cleaned labels that differ from a more frequent label only in case or whitespace, splitting its totals."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = clean_grants(raw)

    label_counts = (
        grants.unpivot([], get_present_columns(grants, columns), "column_name", "label")
        .filter(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("grant_count"))
        .withColumn("form", comparison_form("label"))
    )
    canonical_labels = label_counts.groupBy("column_name", "form").agg(
        top_name_by("label", "grant_count").alias("usual_label")
    )
    variants = label_counts.join(canonical_labels, ["column_name", "form"]).filter(
        F.col("label") != F.col("usual_label")
    )
    return variants.select("column_name", "label", "usual_label", "grant_count")


def region_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grant counts and funding recorded under a macro-region other than the country's most frequent one."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = map_country_iso3(clean_grants(raw), country_codes)

    totals = aggregate_funding(
        drop_null_rows(grants, [ISO3, MACRO_REGION]), ISO3, MACRO_REGION
    )
    top_region = F.first(MACRO_REGION).over(
        Window.partitionBy(ISO3).orderBy(F.desc("grant_count"), MACRO_REGION)
    )
    with_top_region = totals.select(
        ISO3, MACRO_REGION, top_region.alias("usual_region"), "grant_count", "funding"
    )
    return with_top_region.filter(F.col(MACRO_REGION) != F.col("usual_region"))


def reporting_lag(
    spark: SparkSession, folder: str, mature_months: int = 48
) -> DataFrame:
    """Count each year's grants by reporting lag, in months since the year began, and estimate the unreported ones.

    A year is mature if it began at least `mature_months` before the latest report in the data. `usual_share` is
    the cumulative share of the mature years' grants reported by the same month. An immature year is assumed to be
    as complete as the mature years were at its current age, which gives its `completeness`, its `missing_grants`,
    and the `share_known` by each month. These are null if no mature year had a grant reported by that age.
    """
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = clean_grants(raw)

    reported_at = F.col("reported_at")
    grant_count = F.col("grant_count")
    start_month = F.col(YEAR).cast("bigint") * 12
    lag_months = (
        F.year(reported_at) * 12 + F.month(reported_at) - 1 - start_month
    ).alias("months_in")
    totals = aggregate_funding(
        drop_null_rows(grants, [YEAR, "reported_at"]), YEAR, lag_months
    )

    # These windows run over the aggregated totals, which have only one row per year and month.
    global_window = Window.partitionBy()
    year_window = Window.partitionBy(YEAR)
    is_mature = F.col("age") >= mature_months
    history = F.collect_list(
        F.when(is_mature, F.struct("months_in", "grant_count"))
    ).over(global_window)

    def mature_share_at(age: Column) -> Column:
        def sum_grant_counts(entries: Column) -> Column:
            return F.aggregate(
                entries["grant_count"], F.lit(0.0), lambda acc, x: acc + x
            )

        reported_by_age = F.filter("history", lambda entry: entry["months_in"] <= age)
        return safe_divide(
            sum_grant_counts(reported_by_age), sum_grant_counts(F.col("history"))
        )

    completeness = F.col("completeness")
    reported_count = F.sum(grant_count).over(year_window)
    return (
        totals.withColumn(
            "age",
            F.max(start_month + F.col("months_in")).over(global_window) - start_month,
        )
        .withColumn("history", history)
        .withColumn("usual_share", mature_share_at(F.col("months_in")))
        .withColumn(
            "completeness",
            F.when(is_mature, 1.0).otherwise(
                F.nullif(mature_share_at(F.col("age")), F.lit(0.0))
            ),
        )
        .withColumn("missing_grants", reported_count / completeness - reported_count)
        .withColumn(
            "share_known",
            completeness
            * safe_divide(
                F.sum(grant_count).over(year_window.orderBy("months_in")),
                reported_count,
            ),
        )
        .drop("age", "history")
    )
