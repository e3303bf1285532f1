"""Funding forecasts by country and sector."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.money import exact_sum
from almoner.functions.numbers import safe_divide
from almoner.models import TEST_YEAR
from almoner.operators.cleaning import clean_grants, drop_null_rows
from almoner.operators.enrichment import map_country_iso3
from almoner.operators.totals import aggregate_funding
from almoner.schema import ISO3, SECTOR, YEAR
from almoner.sources.lookups import read_lookup
from almoner.sources.workspace import Workspace

# Grant count at which a country-sector pair's mean grant size is weighted equally with the sector mean.
CREDIBILITY_GRANT_COUNT = 30


def forecast_funding(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Forecast each country's funding per sector for the test year and the year after."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = map_country_iso3(clean_grants(raw), country_codes)
    workspace = Workspace.for_job(spark, "forecast_funding", output)
    forecasts = workspace.store("forecasts", funding_forecasts(grants, test_year))
    workspace.report("forecast_errors", forecast_errors(forecasts))
    return forecasts


def funding_forecasts(grants: DataFrame, test_year: int = TEST_YEAR) -> DataFrame:
    """Forecast funding per country-sector pair for `test_year` and the year after, each using only prior years.

    Yearly totals are dominated by a few large grants, but grant counts are stable. The forecast is therefore
    the pair's historical share of the latest year's grant count, discounted for unseen pairs (the
    Good-Turing estimate), multiplied by its mean grant size shrunk toward the sector mean.
    """
    year = F.col(YEAR)
    target_year = F.col("target_year")
    group_keys = (ISO3, SECTOR)
    year_window = Window.partitionBy(target_year)
    sector_window = Window.partitionBy(target_year, SECTOR)
    is_prior_year = year < target_year
    histories = (
        aggregate_funding(
            drop_null_rows(grants, [*group_keys, YEAR]), *group_keys, YEAR
        )
        .withColumn("target_year", F.explode(F.lit([test_year, test_year + 1])))
        .withColumn("latest_year", F.max(F.when(is_prior_year, year)).over(year_window))
        .groupBy(*group_keys, target_year)
        .agg(
            F.sum(F.when(is_prior_year, F.col("grant_count"))).alias("grants"),
            F.sum(F.when(year == F.col("latest_year"), F.col("grant_count"))).alias(
                "latest_grants"
            ),
            exact_sum(F.when(is_prior_year, F.col("funding"))).alias("funding"),
            exact_sum(F.when(year == target_year - 1, F.col("funding"))).alias(
                "previous_funding"
            ),
            F.when(
                target_year == test_year,
                exact_sum(F.when(year == target_year, F.col("funding"))),
            ).alias("actual_funding"),
        )
        .filter(F.col("grants") > 0)
    )
    pair_grants = F.col("grants")
    total_grants = F.sum("grants").over(year_window)
    seen_pair_share = 1 - F.count_if(pair_grants == 1).over(year_window) / (
        total_grants + 1
    )
    expected_grants = (
        pair_grants
        / total_grants
        * F.sum("latest_grants").over(year_window)
        * seen_pair_share
    )
    sector_mean = F.sum("funding").over(sector_window) / F.sum("grants").over(
        sector_window
    )
    smoothed_mean = (F.col("funding") + CREDIBILITY_GRANT_COUNT * sector_mean) / (
        pair_grants + CREDIBILITY_GRANT_COUNT
    )
    forecast = F.greatest(expected_grants * smoothed_mean, F.lit(0.0))
    return histories.select(
        *group_keys,
        target_year,
        "previous_funding",
        "actual_funding",
        forecast.alias("forecast"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row comparing the test-year mean absolute error of the forecasts with a naive prior-year baseline."""
    actual = F.col("actual_funding")
    forecast_mae, baseline_mae = (
        F.avg(F.abs(F.col(prediction_col) - actual))
        for prediction_col in ("forecast", "previous_funding")
    )
    return drop_null_rows(forecasts, ["actual_funding"]).agg(
        F.count("*").alias("test_pairs"),
        forecast_mae.alias("forecast_error"),
        baseline_mae.alias("repeat_error"),
        safe_divide(forecast_mae, baseline_mae).alias("relative_error"),
        safe_divide(F.sum("forecast"), F.sum(actual)).alias("relative_total"),
    )
