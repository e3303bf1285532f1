"""Numeric parsing, division and rounding that avoid NaN results and runtime errors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.functions import ColumnOrName, as_column, built_once
from almoner.functions.text import matches_pattern, trim

# Decimal or scientific notation only. Spark's cast alone would also accept '3.d', '0x1p3', 'NaN' and 'inf'.
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
INTEGER_PATTERN = r"[+-]?\d++"


@built_once
def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and maps the rest to NaN, while evaluating the input only once.
    return F.nanvl(as_column(number) % math.inf, F.lit(None))


@built_once
def parse_number(text: ColumnOrName) -> Column:
    """Parse the trimmed string as a finite double, returning null if it is invalid."""
    return F.when(
        matches_pattern(text, NUMBER_PATTERN), finite(trim(text).try_cast("double"))
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse the trimmed string as a 64-bit integer, returning null if it is invalid."""
    return F.when(matches_pattern(text, INTEGER_PATTERN), trim(text).try_cast("bigint"))


@built_once
def whole_part(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a number and truncate toward zero, e.g. '54711.0' gives 54711. Return null if invalid or out of range."""
    number = trim(text).try_cast("double")
    if data_type == "bigint":
        number = F.when(
            number < 2.0**63, number
        )  # Spark would clamp 2**63 to the maximum bigint.
    return F.when(matches_pattern(text, NUMBER_PATTERN), number.try_cast(data_type))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in double precision, returning null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def round_half_even(number: ColumnOrName, decimals: int) -> Column:
    """Round half to even by scaling, rounding and unscaling in double precision, matching NumPy."""
    scale = 10.0**decimals
    return F.rint(as_column(number) * scale) / scale


def percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Compute a percentage, rounded half to even to one decimal place. Scaling before dividing preserves exact ties."""
    return F.rint(safe_divide(as_column(count) * 1000, total)) / 10
