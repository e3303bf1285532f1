"""Expressions for sets of development goals, represented as sorted arrays of distinct integers."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.functions import ColumnOrName, as_column, built_once
from almoner.functions.numbers import NUMBER_PATTERN
from almoner.functions.text import SPACE_PATTERN
from almoner.schema import GOAL_NUMBERS, INDICATORS, TARGETS


def is_goal(number: Column) -> Column:
    """Check whether the number, rounded down, is a valid goal number."""
    return (number >= GOAL_NUMBERS.start) & (number < GOAL_NUMBERS.stop)


@built_once
def goal_set(numbers: ColumnOrName) -> Column:
    """Return the distinct valid goals in an integer array, sorted in ascending order."""
    return F.sort_array(F.array_distinct(F.filter(numbers, is_goal)))


def empty_goal_set() -> Column:
    """Return an empty goal set."""
    return F.array().cast("array<int>")


@built_once
def declared_goals(
    targets: ColumnOrName = TARGETS, separator: str = ";", domain: range = GOAL_NUMBERS
) -> Column:
    """Parse a delimited target list into a goal set, e.g. '4.2; 13.1; 4.5' gives [4, 13]. Never returns null.

    Non-numeric targets such as '3.a' are skipped.
    """
    delimiter = re.escape(separator)
    whitespace = f"{SPACE_PATTERN}*+"
    numbers = F.regexp_extract_all(
        targets,
        F.lit(
            rf"(?:\A|{delimiter}){whitespace}({NUMBER_PATTERN}){whitespace}(?={delimiter}|\z)"
        ),
    )
    goals = F.array_intersect(
        F.lit(list(domain)), numbers.try_cast("array<double>").try_cast("array<int>")
    )
    return F.coalesce(F.sort_array(goals), empty_goal_set())


def goals_from_indicators(indicators: Sequence[str] = INDICATORS) -> Column:
    """Return the goals whose indicator column equals 1, using each column name's numeric suffix as the goal."""
    flagged_goals = [
        F.when(as_column(name) == 1, int(re.search(r"\d+$", name).group()))
        for name in indicators
    ]
    return F.array_except(F.array(*flagged_goals), F.array(F.lit(None)))


def format_goals(goals: ColumnOrName) -> Column:
    """Format a goal set as a semicolon-delimited string, such as '3;5;10'."""
    return F.array_join(as_column(goals).cast("array<string>"), ";")
