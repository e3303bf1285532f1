"""Approximate aggregates from bounded-size sketches, and bootstrap intervals for the adequacy scores."""

from collections.abc import Collection

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.numbers import safe_divide
from almoner.operators.adequacy import (
    filter_eligible_grants,
    country_if_coded,
    score_cells,
)
from almoner.operators.cleaning import clean_grants, drop_null_rows, filter_grants
from almoner.operators.enrichment import map_country_iso3
from almoner.operators.ordering import log_bucket
from almoner.operators.totals import roll_up_totals, aggregate_funding
from almoner.schema import AMOUNT, CHANNEL, COUNTRY, DONOR, ISO3, SECTOR, YEAR
from almoner.sources.lookups import read_lookup
from almoner.sources.scratch import materialize
from almoner.sources.workspace import Workspace

# A sketch retains the 2**13 smallest hashes (at most 64 kB): exact below that cardinality, about 1.1% error above.
SKETCH_SIZE_LOG2 = 13

# Amounts within 9% of each other are bucketed for resampling, which understates the variance by less than 0.1%.
RESAMPLING_BANDS_PER_DOUBLING = 8


def approx_reach(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store sketches per country and year, and use them to estimate distinct donor and channel counts."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = map_country_iso3(clean_grants(raw), country_codes)
    workspace = Workspace.for_job(spark, "approx_reach", output)
    sketches = workspace.store("reach_sketches", reach_sketches(grants))
    return estimate_reach(sketches)


def reach_sketches(grants: DataFrame) -> DataFrame:
    """Compute the grant count and the `donors` and `channels` theta sketches per country code and year.

    A theta sketch depends only on the set of distinct values, so row order and duplicates do not affect it.
    """
    return (
        drop_null_rows(grants, [ISO3, YEAR])
        .groupBy(ISO3, YEAR)
        .agg(
            F.count("*").alias("grant_count"),
            F.theta_sketch_agg(DONOR, SKETCH_SIZE_LOG2).alias("donors"),
            F.theta_sketch_agg(CHANNEL, SKETCH_SIZE_LOG2).alias("channels"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct donors and channels per country code from `reach_sketches`, for each year and for 'all'."""
    periods = sketches.withColumn(
        "period", F.explode(F.array(F.col(YEAR).cast("string"), F.lit("all")))
    )
    return periods.groupBy(ISO3, "period").agg(
        F.sum("grant_count").alias("grant_count"),
        F.theta_sketch_estimate(F.theta_union_agg("donors", SKETCH_SIZE_LOG2)).alias(
            "donor_estimate"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("channels", SKETCH_SIZE_LOG2)).alias(
            "channel_estimate"
        ),
    )


def approx_grant_size_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 10_000, **filters: Collection
) -> DataFrame:
    """Estimate the p50, p90 and p99 amount per year and sector, with a relative rank error of 1 / `accuracy`."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = filter_grants(clean_grants(raw), **filters)

    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(AMOUNT, list(quantiles.values()), accuracy)
    return (
        drop_null_rows(grants, [YEAR, SECTOR, AMOUNT])
        .groupBy(YEAR, SECTOR)
        .agg(
            F.count("*").alias("grant_count"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def approx_busiest_channels(
    spark: SparkSession, folder: str, one_in: int = 200, **filters: Collection
) -> DataFrame:
    """Return the delivery organizations that are heavy hitters by grant count."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = filter_grants(clean_grants(raw), **filters)
    return find_frequent_channels(grants, one_in)


def find_frequent_channels(grants: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the channels that handle at least 1 / `one_in` of the grants with a non-null channel.

    A frequent-items sketch with `2 * one_in` counters finds every such channel, plus some false positives.
    A second pass counts only these candidates, so the long tail of small channels is never shuffled.
    """
    channels = drop_null_rows(grants, [CHANNEL]).select(CHANNEL)
    frequent_items = channels.freqItems([CHANNEL], support=0.5 / one_in).toDF("names")
    candidates = frequent_items.select(F.explode("names").alias("candidate"))
    counts = (
        channels.join(candidates, F.col(CHANNEL) == F.col("candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    entries = F.collect_list(
        F.struct(
            F.col("candidate").alias(CHANNEL), F.col("count").alias("grant_estimate")
        )
    )
    return (
        counts.agg(entries.alias("entries"), F.sum("count").alias("total_grants"))
        .select(F.inline("entries"), "total_grants")
        .where(
            F.col(CHANNEL).isNotNull()
            & (F.col("grant_estimate") * one_in >= F.col("total_grants"))
        )
    )


def adequacy_uncertainty(
    spark: SparkSession, folder: str, coverage: float = 0.9, resamples: int = 200
) -> DataFrame:
    """Return a confidence interval for each adequacy score, to show which are based on only a few grants."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = map_country_iso3(clean_grants(raw), country_codes)
    return bootstrap_intervals(grants, coverage, resamples)


def bootstrap_intervals(
    grants: DataFrame, coverage: float = 0.9, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Compute a Poisson bootstrap confidence interval, `fai_low` to `fai_high`, for each adequacy score.

    Each resample gives every eligible grant a Poisson(1) weight, so n grants of similar size have a
    combined Poisson(n) weight. Weights are therefore drawn per bucket of each cell's amount histogram,
    and the sampling cost does not grow with the number of grants.
    """
    cell_keys = (YEAR, COUNTRY, ISO3, SECTOR)
    bucket = log_bucket(AMOUNT, RESAMPLING_BANDS_PER_DOUBLING).alias("band")
    bucket_totals = aggregate_funding(
        filter_eligible_grants(grants), YEAR, country_if_coded(), ISO3, SECTOR, bucket
    )
    bucket_stats = F.struct(
        "band", "grant_count", safe_divide("funding", "grant_count").alias("amount")
    )
    histograms = roll_up_totals(
        bucket_totals.groupBy(*cell_keys),
        histogram=F.sort_array(F.collect_list(bucket_stats)),
    )
    resampled_sums = _resampled_sums(
        F.xxhash64(F.lit(seed), *cell_keys), F.col("histogram"), resamples
    )
    cells = materialize(histograms.withColumn("cs", resampled_sums).drop("histogram"))

    country_totals = cells.groupBy(YEAR, COUNTRY).agg(
        _ordered_vector_sum("cs", SECTOR).alias("c")
    )
    sector_totals = cells.groupBy(YEAR, SECTOR).agg(
        _ordered_vector_sum("cs", COUNTRY).alias("s")
    )
    year_totals = country_totals.groupBy(YEAR).agg(
        _ordered_vector_sum("c", COUNTRY).alias("g")
    )
    total_shares = F.zip_with("c", "g", lambda c, g: F.when(c > 0, F.try_divide(c, g)))
    country_totals = country_totals.join(year_totals, YEAR).select(
        YEAR, COUNTRY, total_shares.alias("total_shares")
    )

    sector_shares = F.zip_with("cs", "s", lambda cs, s: F.when(s > 0, cs / s))
    scores = F.sort_array(
        F.array_compact(F.zip_with(sector_shares, "total_shares", F.try_divide))
    )
    tail_idx = F.floor(F.size("scores") * round((1 - coverage) / 2, 12)).cast("int")
    intervals = (
        cells.join(country_totals, [YEAR, COUNTRY])
        .join(sector_totals, [YEAR, SECTOR])
        .withColumn("scores", scores)
        .select(
            *cell_keys,
            F.get("scores", tail_idx).alias("low"),
            F.get(F.reverse("scores"), tail_idx).alias("high"),
        )
    )
    return (
        drop_null_rows(score_cells(cells), ["fai_score"])
        .join(intervals, list(cell_keys))
        .select(
            YEAR,
            COUNTRY,
            SECTOR,
            "fai_score",
            "grant_count",
            F.coalesce("low", "fai_score").alias("fai_low"),
            F.coalesce("high", "fai_score").alias("fai_high"),
        )
    )


def _resampled_sums(seed: Column, histogram: Column, resamples: int) -> Column:
    @F.pandas_udf("array<double>")
    def sample_sums(
        seeds: pd.Series, counts: pd.Series, amounts: pd.Series
    ) -> pd.Series:
        return pd.Series(
            (
                np.random.default_rng(int(row_seed) % 2**64).poisson(
                    count, (resamples, len(count))
                )
                * amount
            ).sum(axis=1)
            for row_seed, count, amount in zip(seeds, counts, amounts, strict=True)
        )

    return sample_sums(seed, histogram["grant_count"], histogram["amount"])


def _ordered_vector_sum(vector_col: str, order: str) -> Column:
    """Sum a small group of arrays element-wise. Sorting by `order` makes the floating-point result deterministic."""
    vectors = F.sort_array(F.collect_list(F.struct(order, vector_col)))[vector_col]
    rest = F.slice(vectors, 2, F.size(vectors))
    return F.aggregate(
        rest,
        vectors[0],
        lambda acc, vector: F.zip_with(acc, vector, lambda a, b: a + b),
    )
