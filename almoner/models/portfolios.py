"""Donor segmentation by sector, and country recommendations for donors."""

import numpy as np
import pandas as pd
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.functions.numbers import safe_divide
from almoner.models import TEST_YEAR
from almoner.models.clustering import cluster
from almoner.operators.cleaning import clean_grants, filter_paid_grants
from almoner.operators.enrichment import map_country_iso3
from almoner.operators.ordering import add_row_number
from almoner.operators.profiles import (
    collect_categories,
    compute_gram_matrix,
    build_share_profiles,
)
from almoner.schema import AMOUNT, DONOR, ISO3, SECTOR, YEAR
from almoner.sources.lookups import read_lookup
from almoner.sources.scratch import materialize
from almoner.sources.workspace import Workspace


def donor_segments(
    spark: SparkSession, folder: str, output: str | None = None, segments: int = 8
) -> DataFrame:
    """Read the raw grants and cluster donors by their funding distribution across sectors."""
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    grants = clean_grants(raw)
    workspace = Workspace.for_job(spark, "donor_segments", output)
    return segment_donors(grants, workspace, segments)


def segment_donors(
    grants: DataFrame, workspace: Workspace, num_segments: int = 8, num_runs: int = 3
) -> DataFrame:
    """Cluster donors by their funding share per sector, keeping the best of `num_runs` k-means runs.

    `distance` is the Euclidean distance from a donor's shares to its segment's centroid. Also writes the
    `segment_profiles` table with each segment's size and mean share per sector. Each sector is one feature
    dimension, and donor vectors are sparse, so they store only the sectors that the donor funds.
    """
    shares = (
        filter_paid_grants(grants, [DONOR, SECTOR])
        .groupBy(DONOR, SECTOR)
        .agg(F.sum(AMOUNT).alias("paid"))
    )
    shares = shares.withColumn("funding", F.sum("paid").over(Window.partitionBy(DONOR)))
    shares = materialize(
        shares.select(
            DONOR, SECTOR, "funding", safe_divide("paid", "funding").alias("share")
        )
    )
    assignments = materialize(_assign_segments(shares, num_segments, num_runs))
    shares = shares.join(assignments, DONOR)

    segment_sizes = assignments.groupBy("segment").agg(
        F.count("*").alias("donor_count")
    )
    centroids = (
        shares.groupBy("segment", SECTOR)
        .agg(F.sum("share").alias("shares"))
        .join(segment_sizes, "segment")
    )
    mean_share = safe_divide("shares", "donor_count").alias("mean_share")
    centroids = workspace.store(
        "segment_profiles",
        centroids.select("segment", "donor_count", SECTOR, mean_share),
    )

    def norm_aggs(prefix: str) -> list[Column]:
        return [
            F.sum(F.pow("mean_share", 2)).alias(f"{prefix}_squares"),
            F.count("*").alias(f"{prefix}_sectors"),
        ]

    sse = F.sum(F.pow(F.col("share") - F.col("mean_share"), 2)).alias("gaps")
    donors = (
        shares.join(centroids, ["segment", SECTOR])
        .groupBy(DONOR, "funding", "segment")
        .agg(sse, *norm_aggs("own"))
    )
    unfunded_sse = F.when(
        F.col("own_sectors") < F.col("all_sectors"),
        F.col("all_squares") - F.col("own_squares"),
    )
    distance = F.sqrt(F.col("gaps") + F.greatest(unfunded_sse, F.lit(0.0))).alias(
        "distance"
    )
    centroid_norms = centroids.groupBy("segment").agg(*norm_aggs("all"))
    return donors.join(centroid_norms, "segment").select(
        DONOR, "funding", "segment", distance
    )


def _assign_segments(shares: DataFrame, num_segments: int, num_runs: int) -> DataFrame:
    sectors = add_row_number(shares.select(SECTOR).distinct(), [SECTOR])
    if not (num_sectors := sectors.count()):
        return shares.select(DONOR, F.lit(0).alias("segment"))
    indexed = shares.join(
        sectors.select(SECTOR, (F.col("position") - 1).alias("axis")), SECTOR
    )
    profiles = indexed.groupBy(DONOR).agg(
        F.sort_array(F.collect_list(F.struct("axis", "share"))).alias("entries")
    )
    features = _sparse_vector(
        num_sectors, F.col("entries.axis"), F.col("entries.share")
    ).alias("features")
    donor_vectors = materialize(
        profiles.select(DONOR, features).sortWithinPartitions(DONOR)
    )
    return cluster(donor_vectors, num_segments, "segment", num_runs).select(
        DONOR, "segment"
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via a JSON round trip, since Spark has no built-in function for it."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    )["vector"]


def recommend_countries(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    count: int = 5,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Recommend countries that each donor did not fund before `test_year`, ranked by descending score.

    A country's score is the probability of reaching it in a three-hop random walk (donor -> country ->
    donor -> country). The last two hops collapse into a small country-by-country transition matrix, which
    avoids a donor self-join. The evaluation report compares the hits with a random baseline.
    """
    raw = spark.read.parquet(f"{folder}/grants_raw.parquet")
    country_codes = read_lookup(spark, folder, "country_codes")
    grants = map_country_iso3(clean_grants(raw), country_codes)
    workspace = Workspace.for_job(spark, "recommend_countries", output)

    is_history = (F.col(YEAR) < test_year).alias("is_history")
    edges = materialize(
        filter_paid_grants(grants, [DONOR, ISO3, YEAR])
        .groupBy(DONOR, ISO3, is_history)
        .count()
    )
    train_edges = edges.where(F.col("is_history"))
    countries = collect_categories(train_edges, ISO3)
    profiles = materialize(
        build_share_profiles(train_edges, DONOR, ISO3, "count", countries)
    )
    gram_matrix = compute_gram_matrix(profiles, len(countries))
    transition_matrix = gram_matrix / gram_matrix.sum(axis=1, keepdims=True)

    @F.pandas_udf("array<double>")
    def score_countries(shares: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(shares) @ transition_matrix))

    candidates = F.arrays_zip("score", ISO3, "profile")
    ranked_unfunded = F.sort_array(
        F.filter(candidates, lambda candidate: candidate["profile"] == 0), asc=False
    )
    top_candidates = (
        profiles.withColumns(
            {
                "score": score_countries("profile"),
                ISO3: F.lit(countries).cast("array<string>"),
            }
        )
        .select(
            DONOR,
            F.posexplode(F.slice(ranked_unfunded, 1, count)).alias("offset", "pick"),
        )
        .select(
            DONOR, (F.col("offset") + 1).alias("position"), f"pick.{ISO3}", "pick.score"
        )
    )
    recommendations = workspace.store("recommendations", top_candidates)
    workspace.report(
        "recommendation_hits",
        _evaluate_recommendations(recommendations, edges, countries, count),
    )
    return recommendations


def _evaluate_recommendations(
    recommendations: DataFrame, edges: DataFrame, countries: list[str], k: int
) -> DataFrame:
    """Return one row counting new donor-country pairs, recommendation hits and expected hits for a random baseline."""
    pairs = (
        edges.where(F.col(ISO3).isin(countries))
        .groupBy(DONOR, ISO3)
        .agg(F.bool_or("is_history").alias("known"))
    )
    donor_stats = (
        pairs.join(recommendations, [DONOR, ISO3], "left")
        .groupBy(DONOR)
        .agg(
            F.count_if("known").alias("known"),
            F.count_if(~F.col("known")).alias("new"),
            F.count("position").alias("hits"),
        )
    )
    num_candidates = len(countries) - F.col("known")
    return donor_stats.where(F.col("known") > 0).agg(
        F.sum("new").alias("new_pairs"),
        F.sum("hits").alias("hits"),
        F.sum(
            F.col("new")
            * safe_divide(F.least(num_candidates, F.lit(k)), num_candidates)
        ).alias("hits_at_random"),
    )
