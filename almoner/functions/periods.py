"""Parsing for years and durations, which donors report as free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.functions import ColumnOrName, built_once
from almoner.functions.text import SPACE_PATTERN, trim

# Supported duration formats: '2021-2024' (hyphen or en dash), '3 years' and '2021'.
YEAR_RANGE_PATTERN = rf"\A(\d{{4}}){SPACE_PATTERN}*[-–]{SPACE_PATTERN}*(\d{{4}})"
YEAR_COUNT_PATTERN = rf"\A(\d++){SPACE_PATTERN}*(?i:year)"
SINGLE_YEAR_PATTERN = r"\A\d{4}\z"


@built_once
def whole_years(duration: ColumnOrName) -> Column:
    """Parse a duration into years: end minus start for a range, the stated count, or 1 for a single year.

    Return null for reversed ranges and unsupported formats.
    """
    text = trim(duration)

    def extract_int(pattern: str, group: int) -> Column:
        return F.regexp_extract(text, pattern, group).try_cast("int")

    year_span = extract_int(YEAR_RANGE_PATTERN, 2) - extract_int(YEAR_RANGE_PATTERN, 1)
    return (
        F.when(text.rlike(YEAR_RANGE_PATTERN), F.when(year_span >= 0, year_span))
        .when(text.rlike(YEAR_COUNT_PATTERN), extract_int(YEAR_COUNT_PATTERN, 1))
        .when(text.rlike(SINGLE_YEAR_PATTERN), 1)
    )
