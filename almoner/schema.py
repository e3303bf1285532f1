"""Column names and schema definitions for the grant tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = "usd_disbursements_defl"
COMMITMENT = "usd_commitment_defl"
DONOR = "organization_name"
CHANNEL = "channel_name"
COUNTRY = "country"
ISO3 = "country_iso3"
MACRO_REGION = "region_macro"
SECTOR = "sector_description"
SUBSECTOR = "subsector_description"
YEAR = "year_clean"
POOLED = "is_nda_aggregate"
TARGETS = "sdg_focus"
GOAL = "sdg_goal"
GOAL_NAME = "sdg_goal_name"
GOALS = "sdg_goals"

GOAL_NUMBERS = range(1, 18)
INDICATOR_PREFIX = "sdg_goal_"
INDICATORS = tuple(f"{INDICATOR_PREFIX}{goal}" for goal in GOAL_NUMBERS)

# Code columns used to infer goals, in order of lookup precedence.
CODE_LEVELS = ("subsector", "sector")

# Free-text columns that are trimmed before being used as grouping keys.
LABELS = (
    DONOR,
    "donor_country",
    MACRO_REGION,
    "region",
    COUNTRY,
    SECTOR,
    SUBSECTOR,
    CHANNEL,
)

# Thematic markers: 0 = not targeted, 1 = significant objective, 2 = principal objective, null = not screened.
MARKERS = (
    "gender_marker",
    "climate_change_mitigation",
    "climate_change_adaptation",
    "environment",
    "biodiversity",
    "desertification",
    "nutrition",
)

GRANT_COLUMNS = (
    "row_id",
    "year",
    DONOR,
    "donor_country",
    MACRO_REGION,
    "region",
    COUNTRY,
    "sector",
    SECTOR,
    "subsector",
    SUBSECTOR,
    TARGETS,
    AMOUNT,
    COMMITMENT,
    "expected_duration",
    "type_of_flow",
    "channel_code",
    CHANNEL,
    "additional_info",
    *MARKERS,
    "project_title",
    "project_description",
    "instrument",
    "support_kind",
    "currency",
    "reported_at",
)

# Derived columns that the pipeline stages add to the main table.
ADDED_COLUMNS = (
    *INDICATORS,
    "duration_years",
    POOLED,
    YEAR,
    ISO3,
    "thematic_score",
    "commitment_gap",
)

# Input columns required to run the four pipeline stages.
REQUIRED_COLUMNS = (
    COUNTRY,
    "expected_duration",
    MACRO_REGION,
    TARGETS,
    SECTOR,
    COMMITMENT,
    AMOUNT,
    "year",
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_GRANT_TYPES = dict.fromkeys(GRANT_COLUMNS, StringType()) | {
    "row_id": LongType(),
    AMOUNT: DoubleType(),
    "reported_at": TimestampNTZType(),
}

GRANT_SCHEMA = _schema(**_GRANT_TYPES)

REVISION_SCHEMA = _schema(
    revision_id=LongType(),
    change_type=StringType(),
    revised_at=TimestampNTZType(),
    **_GRANT_TYPES,
)

# The first column of each lookup table is its join key.
LOOKUP_SCHEMAS = {
    "subsector_goals": _schema(code=LongType(), goals=ArrayType(IntegerType())),
    "sector_goals": _schema(code=LongType(), goals=ArrayType(IntegerType())),
    "goal_names": _schema(sdg_goal=LongType(), sdg_goal_name=StringType()),
    "country_codes": _schema(country=StringType(), country_iso3=StringType()),
    "timeline_events": _schema(
        year=IntegerType(), event_label=StringType(), event_category=StringType()
    ),
}


class InputError(ValueError):
    """Raised when the input is invalid. The message describes what to correct."""


def get_present_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that exist as columns in `df`, matching case-insensitively as Spark does."""
    columns = {column.lower() for column in df.columns}
    return [name for name in names if name.lower() in columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    while get_present_columns(df, [name]):
        name = f"_{name}"
    return name


def require_columns(df: DataFrame, names: Iterable[str], operation: str) -> None:
    """Raise `InputError` listing every column required by `operation` that is missing from `df`."""
    columns = {column.lower() for column in df.columns}
    missing = [name for name in names if name.lower() not in columns]
    if missing:
        raise InputError(
            f"{operation} needs columns that the input lacks: {', '.join(missing)}"
        )
