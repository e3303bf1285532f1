"""Read, validate and publish the five manually maintained lookup tables, which callers supply as data."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.goals import is_goal
from almoner.functions.numbers import parse_integer
from almoner.functions.text import pieces
from almoner.schema import GOAL, ISO3, LOOKUP_SCHEMAS, InputError, require_columns
from almoner.session import run_concurrently
from almoner.sources.csv_tables import find_overlong_records, read_csv_text
from almoner.sources.files import exists, write_parquet

_MAX_CONFLICTS_SHOWN = 10


def read_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the folder, falling back to `<name>.csv`, where goal lists are written as '3;5'."""
    schema = LOOKUP_SCHEMAS[name]
    if exists(spark, f"{folder}/{name}.parquet"):
        return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
    if not exists(spark, f"{folder}/{name}.csv"):
        raise InputError(f"{folder} holds neither {name}.parquet nor {name}.csv")
    raw_df = read_csv_text(spark, f"{folder}/{name}.csv")
    require_columns(raw_df, schema.names, f"The lookup {name}")
    if overlong_row := find_overlong_records(
        spark, f"{folder}/{name}.csv", len(raw_df.columns)
    ).first():
        raise InputError(
            f"The lookup {name} has too many fields in '{overlong_row.record}'; quote values with a comma"
        )
    if "goals" in schema.names:
        raw_df = raw_df.withColumn(
            "goals", F.transform(pieces(F.coalesce("goals", F.lit(""))), parse_integer)
        )
    return raw_df.select(
        *(F.col(field.name).try_cast(field.dataType) for field in schema)
    )


def read_available_lookups(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the lookup tables present in the folder, keyed by name."""
    available = (
        name
        for name in LOOKUP_SCHEMAS
        for ext in ("parquet", "csv")
        if exists(spark, f"{folder}/{name}.{ext}")
    )
    return {name: read_lookup(spark, folder, name) for name in available}


@dataclass(frozen=True)
class Lookups:
    """The lookup tables for a run. Use `dataclasses.replace` to override a table."""

    subsector_goals: DataFrame
    sector_goals: DataFrame
    goal_names: DataFrame
    country_codes: DataFrame
    timeline_events: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Lookups":
        """Read all five lookup tables from a folder."""
        return cls(
            **{name: read_lookup(spark, folder, name) for name in LOOKUP_SCHEMAS}
        )

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The lookup tables, keyed by name."""
        return {name: getattr(self, name) for name in LOOKUP_SCHEMAS}

    @property
    def goal_maps(self) -> dict[str, DataFrame]:
        """The code-to-goal mappings, keyed by code column, in order of precedence."""
        return {"subsector": self.subsector_goals, "sector": self.sector_goals}

    def check(self) -> None:
        """Raise `InputError` if a key is null or has conflicting values. A year may have multiple timeline events."""
        invalid_key_dfs = []
        for name, df in self.tables.items():
            columns = LOOKUP_SCHEMAS[name].names
            require_columns(df, columns, f"The lookup {name}")
            key = F.col(columns[0])
            has_conflict = F.lit(name != "timeline_events") & (F.col("count") > 1)
            invalid_df = (
                df.select(*columns)
                .distinct()
                .groupBy(key)
                .count()
                .filter(has_conflict | key.isNull())
            )
            invalid_key_dfs.append(
                invalid_df.select(F.format_string(f"{name}[%s]", key))
            )
        if invalid_rows := reduce(DataFrame.union, invalid_key_dfs).take(
            _MAX_CONFLICTS_SHOWN
        ):
            keys = ", ".join(row[0] for row in invalid_rows)
            raise InputError(
                f"Lookup keys that are null or have two different values: {keys}"
            )

    def publish(self, folder: str) -> "Lookups":
        """Validate the lookups, drop exact duplicates, and write them in the layout that `read` expects."""
        self.check()
        write_tasks = (
            partial(write_parquet, df.distinct(), f"{folder}/{name}.parquet")
            for name, df in self.tables.items()
        )
        return Lookups(*run_concurrently(self.goal_names.sparkSession, *write_tasks))

    def summary(self) -> DataFrame:
        """Return one row per lookup with counts of total, distinct, blank and invalid entries, and of distinct keys."""
        return reduce(
            DataFrame.union,
            (_summarize_lookup(name, df) for name, df in self.tables.items()),
        )


def _blank_and_invalid_conditions(name: str) -> tuple[Column, Column]:
    """Return predicates for blank entries (intentionally unmapped keys) and invalid entries (impossible values)."""
    match name:
        case "subsector_goals" | "sector_goals":
            return F.size("goals") == 0, F.exists(
                "goals", lambda goal: goal.isNull() | ~is_goal(goal)
            )
        case "goal_names":
            return F.lit(False), F.col(GOAL).isNull() | ~is_goal(F.col(GOAL))
        case "country_codes":
            return F.col(ISO3).isNull(), ~F.col(ISO3).rlike(r"\A[A-Z]{3}\z")
        case _:
            return F.lit(False), F.lit(False)


def _summarize_lookup(name: str, df: DataFrame) -> DataFrame:
    columns = LOOKUP_SCHEMAS[name].names
    is_blank, is_invalid = _blank_and_invalid_conditions(name)
    entry_counts_df = df.groupBy(*columns).count()
    return entry_counts_df.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("entry_count"),
        F.count("*").alias("distinct_entries"),
        F.count_distinct(columns[0]).alias("distinct_keys"),
        F.count_if(is_blank).alias("blank_entries"),
        F.count_if(is_invalid).alias("invalid_entries"),
    )
