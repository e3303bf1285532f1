"""Summary reports, each defined as one global aggregate expression that returns its rows as an array of structs.

This allows any number of reports on a DataFrame to be computed in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.numbers import percent
from almoner.schema import GOAL, GOAL_NUMBERS, POOLED, TARGETS, YEAR


def build_report(df: DataFrame, report_expr: Column) -> DataFrame:
    """Evaluate a report expression on `df` and explode the result into rows."""
    return df.agg(report_expr.alias("rows")).select(F.inline("rows"))


def build_reports(df: DataFrame, **report_exprs: Column) -> dict[str, DataFrame]:
    """Evaluate several report expressions in a single pass over `df` and return the reports by name."""
    aggregated = df.agg(*(expr.alias(name) for name, expr in report_exprs.items()))
    reports = F.from_json(
        F.lit(aggregated.select(F.to_json(F.struct("*"))).first()[0]), aggregated.schema
    )
    return {
        name: df.sparkSession.range(0, 1, 1, 1).select(F.inline(reports[name]))
        for name in report_exprs
    }


def completeness(columns: Sequence[str]) -> Column:
    """Report the count and percentage of non-null and null values in each column."""

    def build_row(name: Column, filled_count: Column) -> Column:
        null_count = row_count - filled_count
        percentages = {
            "filled_pct": percent(filled_count, row_count),
            "null_pct": percent(null_count, row_count),
        }
        return _named_struct(
            column_name=name,
            filled_count=filled_count,
            null_count=null_count,
            **percentages
        )

    row_count = F.count("*")
    return F.array(*(build_row(F.lit(name), F.count(name)) for name in columns))


def goal_assignment_metrics(has_goal: Column) -> Column:
    """Count grants by how their goals were assigned.

    Any non-null target text counts as declared and covered, even if it yields no goals; `no_goal_rows` is
    the actual number of grants without a goal.
    """
    is_declared = F.col(TARGETS).isNotNull()
    return _single_row_array(
        total_rows=F.count("*"),
        declared_rows=F.count_if(is_declared),
        inferred_rows=F.count_if(~is_declared & has_goal),
        unassignable_rows=F.count_if(~is_declared & ~has_goal),
        covered_rows=F.count_if(is_declared | has_goal),
        no_goal_rows=F.count_if(~has_goal),
    )


def goal_count_metrics(goal_conditions: Sequence[Column]) -> Column:
    """Report each goal's grant count and percentage of all grants, given one condition per goal in goal order."""

    def build_row(count: Column, index: Column) -> Column:
        return _named_struct(
            **{GOAL: index + GOAL_NUMBERS.start},
            grant_count=count,
            grant_pct=percent(count, F.count("*"))
        )

    return F.transform(F.array(*map(F.count_if, goal_conditions)), build_row)


def periods() -> Column:
    """Report the counts of pooled rows, regular rows and regular rows with no parsable year, plus the year range."""
    is_pooled = F.col(POOLED)
    return _single_row_array(
        pooled_rows=F.count_if(is_pooled),
        regular_rows=F.count_if(~is_pooled),
        no_year_rows=F.count_if(~is_pooled & F.col(YEAR).isNull()),
        first_year=F.min(YEAR),
        last_year=F.max(YEAR),
    )


def thematic_scores() -> Column:
    """Report how many grants were screened, how many score exactly 0 or 1, and the mean score."""
    score = F.col("thematic_score")
    return _single_row_array(
        scored_rows=F.count(score),
        unscored_rows=F.count_if(score.isNull()),
        zero_rows=F.count_if(score == 0),
        perfect_rows=F.count_if(score == 1),
        scored_pct=percent(F.count(score), F.count("*")),
        mean_score=F.avg(score),
    )


def commitment_gaps() -> Column:
    """Count the grants that were paid less than, more than and exactly the committed amount."""
    gap = F.col("commitment_gap")
    return _single_row_array(
        gap_rows=F.count(gap),
        under_delivered=F.count_if(gap > 0),
        over_delivered=F.count_if(gap < 0),
        exact_match=F.count_if(gap == 0),
        gap_pct=percent(F.count(gap), F.count("*")),
    )


def _named_struct(**columns: Column) -> Column:
    return F.struct(*(column.alias(name) for name, column in columns.items()))


def _single_row_array(**columns: Column) -> Column:
    return F.array(_named_struct(**columns))
