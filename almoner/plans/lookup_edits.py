"""Apply an updated lookup table to a published folder without reprocessing the raw grants."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.operators.cleaning import coerce_numeric
from almoner.operators.tagging import build_goal_dimension
from almoner.operators.totals import aggregate_funding
from almoner.plans.full_run import rerun_stages, retag
from almoner.plans.stages import ADEQUACY, GOAL_LONG, INDEX_ORDER, TAGGED
from almoner.queries.goal_maps import compute_retagging_impact
from almoner.schema import AMOUNT, GOAL
from almoner.sources.editions import PublishedFolder
from almoner.sources.lookups import Lookups


def apply_country_codes(
    published: PublishedFolder, lookups: Lookups, country_codes: DataFrame
) -> DataFrame:
    """Rerun stages 3 and 4 and return the stored adequacy index, with `newly_coded` flagging the added rows."""
    previous_keys_df = (
        published.edition()
        .table(ADEQUACY)
        .select(*INDEX_ORDER, F.lit(False).alias("newly_coded"))
    )
    rerun_stages(published, replace(lookups, country_codes=country_codes), (3, 4))
    index_df = published.edition().table(ADEQUACY)
    return (
        index_df.join(previous_keys_df, list(INDEX_ORDER), "left")
        .select(*index_df.columns, "newly_coded")
        .fillna(True)
    )


def apply_subsector_goals(
    published: PublishedFolder, lookups: Lookups, subsector_goals: DataFrame
) -> DataFrame:
    """Retag the stored grants and return each goal's grant count and funding, with its gains and losses.

    The adequacy index does not depend on goals, so it is not rebuilt.
    """
    previous_tagged_df = published.edition().table(TAGGED)
    lookups = replace(lookups, subsector_goals=subsector_goals)
    retag(published, lookups)
    goal_long_df = published.edition().table(GOAL_LONG)
    totals_df = aggregate_funding(goal_long_df, GOAL).select(
        GOAL, "grant_count", "funding"
    )
    impact_df = compute_retagging_impact(
        coerce_numeric(previous_tagged_df, [AMOUNT]), lookups.goal_maps
    )
    return (
        build_goal_dimension(published.spark)
        .join(totals_df, GOAL, "left")
        .join(impact_df, GOAL, "left")
        .fillna(0)
    )
