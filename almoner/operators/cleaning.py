"""Type casting, cleaning and filtering of grants. All transformations are shuffle-free and support streaming."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from almoner.functions import as_column
from almoner.functions.numbers import finite, parse_number, whole_part
from almoner.functions.periods import whole_years
from almoner.functions.text import contains_any, label, trim
from almoner.schema import (
    AMOUNT,
    COMMITMENT,
    DONOR,
    LABELS,
    MACRO_REGION,
    POOLED,
    SECTOR,
    YEAR,
    get_present_columns,
    require_columns,
)

# The period value used by donors under confidentiality agreements, who aggregate several years into one row.
POOLED_PERIOD = "2020-2023"

# Identifier, code and free-text columns that the dashboard does not show.
INTERNAL_COLUMNS = ("row_id", "additional_info", "channel_code", "sector", "subsector")


def coerce_numeric(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given columns to double, if present. Non-numeric and non-finite values become null."""
    numeric_columns = {
        field.name.lower()
        for field in table.schema
        if isinstance(field.dataType, NumericType)
    }
    return table.withColumns(
        {
            name: (
                finite(as_column(name).cast("double"))
                if name.lower() in numeric_columns
                else parse_number(name)
            )
            for name in get_present_columns(table, columns)
        }
    )


def clean_labels(table: DataFrame, columns: Iterable[str] = LABELS) -> DataFrame:
    """Trim the given label columns, if present. Blank and `nan` labels become null."""
    return table.withColumns(
        {name: label(name) for name in get_present_columns(table, columns)}
    )


def duration_years(grants: DataFrame, column: str = "expected_duration") -> DataFrame:
    """Add `duration_years` by parsing the free-text duration into whole years."""
    return grants.withColumn("duration_years", whole_years(column))


def flag_pooled_period(
    grants: DataFrame, column: str = "year", period: str = POOLED_PERIOD
) -> DataFrame:
    """Add the non-null flag `is_nda_aggregate`, and `year_clean`, which is null unless the year is a single number."""
    return grants.withColumns(
        {POOLED: trim(column).eqNullSafe(period), YEAR: whole_part(column, "int")}
    )


def drop_columns(
    table: DataFrame, columns: Iterable[str] = INTERNAL_COLUMNS
) -> DataFrame:
    """Drop the given columns, if present."""
    return table.drop(*columns)


def clean_grants(grants: DataFrame) -> DataFrame:
    """Cast both amount columns, parse the duration and year, and clean the labels. No rows are dropped."""
    require_columns(
        grants, (AMOUNT, COMMITMENT, "year", "expected_duration"), "Cleaning"
    )
    return (
        grants.transform(coerce_numeric, (AMOUNT, COMMITMENT))
        .transform(duration_years)
        .transform(flag_pooled_period)
        .transform(clean_labels)
    )


def filter_single_year(grants: DataFrame) -> DataFrame:
    """Drop rows that aggregate multiple years."""
    return grants.filter(~F.col(POOLED))


def drop_null_rows(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, these filters are pushed down to the Parquet scan."""
    for name in columns:
        table = table.filter(as_column(name).isNotNull())
    return table


def filter_paid_grants(grants: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep grants with a positive amount and no nulls in `columns`."""
    return drop_null_rows(grants.filter(F.col(AMOUNT) > 0), columns)


def exclude_labels(table: DataFrame, column: str, terms: Sequence[str]) -> DataFrame:
    """Drop rows whose label contains any of `terms`, ignoring case. Rows with a null label are kept."""
    return table.filter(~contains_any(column, terms).eqNullSafe(True))


def filter_grants(
    grants: DataFrame,
    years: Collection[int] | int | None = None,
    regions: Collection[str] | None = None,
    sectors: Collection[str] | None = None,
    donors: Collection[str] | None = None,
) -> DataFrame:
    """Apply the dashboard's four filters to cleaned grants. Null values are kept only if that filter is unset.

    Each filter accepts a single value or a collection of allowed values.
    """
    for name, allowed in (
        (YEAR, years),
        (MACRO_REGION, regions),
        (SECTOR, sectors),
        (DONOR, donors),
    ):
        if allowed is not None:
            values = [allowed] if isinstance(allowed, str | int) else list(allowed)
            grants = grants.filter(F.col(name).isin(values))
    return grants
