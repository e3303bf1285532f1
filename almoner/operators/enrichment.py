"""Enrichment of cleaned grants with country codes, thematic scores and commitment gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.numbers import safe_divide, round_half_even
from almoner.operators.cleaning import coerce_numeric
from almoner.operators.joins import join_lookup
from almoner.schema import (
    AMOUNT,
    COMMITMENT,
    COUNTRY,
    ISO3,
    MARKERS,
    get_present_columns,
    require_columns,
)

SCORE_DECIMALS = 4


def map_country_iso3(
    table: DataFrame, country_codes: DataFrame, column: str = COUNTRY
) -> DataFrame:
    """Add or replace `country_iso3` using an exact-match lookup on the cleaned label.

    The code is null for unmatched labels, ';'-separated lists, and regions, which have no code in the lookup.
    """
    joined = join_lookup(
        table, F.col(column), country_codes.select(COUNTRY, F.col(ISO3).alias("_code"))
    )
    return joined.withColumn(ISO3, F.col("_code")).drop("_code")


def thematic_score(
    grants: DataFrame, markers: Sequence[str] = MARKERS, top: int = 2
) -> DataFrame:
    """Cast the markers to double and add `thematic_score`, their sum divided by the maximum possible sum.

    Only screened (non-null) markers count toward the maximum, so a grant with no screened markers gets null
    rather than 0. A missing marker column is treated as not screened.
    """
    markers = get_present_columns(grants, markers)
    zero = F.lit(0)
    marker_sum = sum((F.coalesce(marker, zero) for marker in markers), zero)
    screened_count = sum((F.isnotnull(marker).cast("int") for marker in markers), zero)
    score = round_half_even(
        safe_divide(marker_sum, screened_count * top), SCORE_DECIMALS
    )
    return coerce_numeric(grants, markers).withColumn("thematic_score", score)


def commitment_gap(
    grants: DataFrame, promised: str = COMMITMENT, paid: str = AMOUNT
) -> DataFrame:
    """Add `commitment_gap` as `promised` minus `paid`. Positive means under-delivered; null means unknown."""
    return coerce_numeric(grants, (promised, paid)).withColumn(
        "commitment_gap", F.col(promised) - F.col(paid)
    )


def enrich_grants(grants: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Add or replace `country_iso3`, `thematic_score` and `commitment_gap`. This operation is idempotent."""
    require_columns(grants, (COUNTRY, AMOUNT, COMMITMENT), "Enrichment")
    return (
        grants.transform(map_country_iso3, country_codes)
        .transform(thematic_score)
        .transform(commitment_gap)
    )
