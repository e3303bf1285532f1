"""The funding adequacy index, a location quotient computed per year:

    (country's funding in a sector / the sector's funding) / (country's funding / all funding)

A score below 1 means a country receives less of a sector's funding than its overall share predicts.
Grants are scanned once and pre-aggregated into (year, country, sector) cells before the first shuffle;
all marginal totals are then computed from the cells.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.money import exact_sum
from almoner.functions.numbers import safe_divide, round_half_even
from almoner.functions.text import contains_any
from almoner.operators.cleaning import (
    clean_grants,
    drop_null_rows,
    exclude_labels,
    filter_grants,
    filter_single_year,
)
from almoner.operators.enrichment import SCORE_DECIMALS, map_country_iso3
from almoner.operators.totals import aggregate_funding
from almoner.schema import AMOUNT, COUNTRY, ISO3, POOLED, SECTOR, YEAR, require_columns

# A recipient label containing any of these terms does not refer to a single country.
NON_COUNTRY_TERMS = (
    "regional",
    "unspecified",
    "global",
    "bilateral",
    "ex-yugoslavia",
    ";",
)

UNDER_SERVED_THRESHOLD = 0.5
OVER_SERVED_THRESHOLD = 1.0


def filter_eligible_grants(grants: DataFrame) -> DataFrame:
    """Keep the cleaned grants with a single year, a single country, a sector and an amount of any sign."""
    non_null_columns = (YEAR, COUNTRY, SECTOR, AMOUNT)
    require_columns(grants, (POOLED, *non_null_columns), "The adequacy index")
    return exclude_labels(
        drop_null_rows(filter_single_year(grants), non_null_columns),
        COUNTRY,
        NON_COUNTRY_TERMS,
    )


def country_if_coded() -> Column:
    """Return the country if it has an ISO3 code, otherwise null.

    Countries without a code contribute only to the totals. Grouping them under null bounds each year's
    country cardinality by the size of the lookup table, however many misspellings the grants contain.
    """
    return F.when(F.col(ISO3).isNotNull(), F.col(COUNTRY)).alias(COUNTRY)


def index_outcome() -> Column:
    """Return a grant's first exclusion reason, or 'indexed'. 'no_code' grants still count toward the index totals."""
    return (
        F.when(F.col(POOLED), "pooled")
        .when(F.col(YEAR).isNull(), "no_year")
        .when(F.col(COUNTRY).isNull(), "no_country")
        .when(F.col(SECTOR).isNull(), "no_sector")
        .when(F.col(AMOUNT).isNull(), "no_amount")
        .when(contains_any(COUNTRY, NON_COUNTRY_TERMS), "excluded_label")
        .when(F.col(ISO3).isNull(), "no_code")
        .otherwise("indexed")
    )


def aggregate_cells_by_outcome(
    grants: DataFrame, category_col: str = SECTOR
) -> DataFrame:
    """Exact funding and count by `outcome`, and for eligible grants also by year, country and category.

    The other grants are gathered under a null year, where they touch no year's totals. One pass thus
    yields both the cells of the index and the account of what it leaves out. Countries without a code
    are pooled as in `indexed_country`.
    """
    require_columns(
        grants, (POOLED, YEAR, COUNTRY, ISO3, SECTOR, AMOUNT), "The adequacy index"
    )
    is_indexed = F.col("outcome") == "indexed"
    is_eligible = is_indexed | (F.col("outcome") == "no_code")
    key_conditions = {
        YEAR: is_eligible,
        COUNTRY: is_indexed,
        ISO3: is_indexed,
        category_col: is_eligible,
    }
    group_keys = (
        F.when(condition, F.col(name)).alias(name)
        for name, condition in key_conditions.items()
    )
    return aggregate_funding(
        grants.withColumn("outcome", index_outcome()), "outcome", *group_keys
    )


def cell_funding(grants: DataFrame) -> DataFrame:
    """Exact funding and count of the eligible grants by year, country and sector."""
    return aggregate_funding(
        filter_eligible_grants(grants), YEAR, country_if_coded(), ISO3, SECTOR
    )


def add_margins_by_window(
    cells: DataFrame, entity_col: str, category_col: str, period_col: str = YEAR
) -> DataFrame:
    """Add `entity_total`, `category_total` and `period_total` using a single shuffle.

    All cells of a period land in one partition, so both entity and category must have bounded cardinality.
    """
    window_keys = {
        "entity_total": (period_col, entity_col),
        "category_total": (period_col, category_col),
        "period_total": (period_col,),
    }
    return cells.repartition(period_col).withColumns(
        {
            name: exact_sum("funding", over=Window.partitionBy(*keys))
            for name, keys in window_keys.items()
        }
    )


def add_margins_by_join(
    cells: DataFrame, entity_col: str, category_col: str, period_col: str = YEAR
) -> DataFrame:
    """Add the same totals as `add_margins_by_window`, for entities with unbounded cardinality such as donors."""
    category_totals = (
        cells.groupBy(period_col, category_col)
        .agg(exact_sum("funding").alias("category_total"))
        .withColumn(
            "period_total",
            exact_sum("category_total", over=Window.partitionBy(period_col)),
        )
    )
    cells = cells.withColumn(
        "entity_total",
        exact_sum("funding", over=Window.partitionBy(period_col, entity_col)),
    )
    join_conditions = [
        F.equal_null(f"cell.{key}", f"margin.{key}")
        for key in (period_col, category_col)
    ]
    joined = cells.alias("cell").join(category_totals.alias("margin"), join_conditions)
    return joined.select("cell.*", "category_total", "period_total")


def location_quotient() -> Column:
    """Return a cell's unrounded location quotient, or null unless all three marginal totals are positive."""
    return F.when(
        F.least("entity_total", "category_total", "period_total") > 0,
        safe_divide(
            safe_divide("funding", "category_total"),
            safe_divide("entity_total", "period_total"),
        ),
    )


def score_cells(cells: DataFrame) -> DataFrame:
    """Compute the index rows from aggregated cells. The input must contain every cell of each year it covers."""
    sector_share = safe_divide("funding", "category_total")
    total_share = safe_divide("entity_total", "period_total")
    fai_score = F.when(
        F.least("entity_total", "category_total") > 0,
        safe_divide(sector_share, total_share),
    )
    burden_score = F.when(fai_score > 0, safe_divide(F.lit(1), fai_score))
    return (
        add_margins_by_window(cells, COUNTRY, SECTOR)
        .filter(F.col(ISO3).isNotNull())
        .select(
            YEAR,
            COUNTRY,
            ISO3,
            SECTOR,
            F.col("funding").alias("cs_funding"),
            F.col("entity_total").alias("c_funding"),
            F.col("category_total").alias("s_funding"),
            F.col("period_total").alias("g_funding"),
            sector_share.alias("country_sector_share"),
            total_share.alias("country_total_share"),
            round_half_even(fai_score, SCORE_DECIMALS).alias("fai_score"),
            round_half_even(burden_score, SCORE_DECIMALS).alias("burden_score"),
            "grant_count",
        )
    )


def compute_adequacy_index(grants: DataFrame) -> DataFrame:
    """Return one scored row per combination of year, ISO3-coded country and sector with at least one grant.

    `fai_score` is null unless the country and sector totals are both positive. Its reciprocal,
    `burden_score`, is null unless the score is positive.
    """
    return score_cells(aggregate_cells_by_outcome(grants))


def compute_index_from_raw(
    raw: DataFrame, country_codes: DataFrame, years: Collection[int] | None = None
) -> DataFrame:
    """Clean raw grants, add ISO3 codes and compute the index, optionally only for `years`."""
    return compute_adequacy_index(
        map_country_iso3(filter_grants(clean_grants(raw), years=years), country_codes)
    )
